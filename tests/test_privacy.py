"""Finding, tokenising and restoring personal data, against a plain-Python finder."""

import os

import pandas as pd
import pytest
import regex

from veilstream.functions import tokens as TK
from veilstream.operators import privacy as P
from veilstream.plans import privacy as PV

EMAIL = regex.compile(r"[\p{L}\p{Nd}._%+\-]+@(?:[\p{L}\p{Nd}\-]+\.)+\p{L}{2,}")
WORD = regex.compile(r"\p{L}+")


def brute_find(text, terms):
    out = []
    if not text:
        return out
    for m in EMAIL.finditer(text):
        out.append(("EMAIL_ADDRESS", m.start(), m.end(), m.group()))
    words = list(WORD.finditer(text))
    run = None
    for i, w in enumerate(words):
        if w.group() in terms:
            joined = run is not None and words[i - 1].group() in terms and text[words[i - 1].end():w.start()] == " "
            if joined:
                run[1] = w.end()
            else:
                if run:
                    out.append(("PERSON_NAME", run[0], run[1], text[run[0]:run[1]]))
                run = [w.start(), w.end()]
        elif run:
            out.append(("PERSON_NAME", run[0], run[1], text[run[0]:run[1]]))
            run = None
    if run:
        out.append(("PERSON_NAME", run[0], run[1], text[run[0]:run[1]]))
    return out


def exclude(found):
    emails = [(s, e) for t, s, e, _ in found if t == "EMAIL_ADDRESS"]
    return [f for f in found if f[0] == "EMAIL_ADDRESS" or not any(f[1] < e and s < f[2] for s, e in emails)]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_findings_match_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    texts = pd.read_parquet(os.path.join(d, "free_text.parquet"))
    terms = set(pd.read_parquet(os.path.join(d, "name_dictionary.parquet")).term)
    exp_all, exp_ex = set(), set()
    for r in texts.itertuples():
        f = brute_find(r.body, terms)
        exp_all |= {(r.text_id, *x) for x in f}
        exp_ex |= {(r.text_id, *x) for x in exclude(f)}
    got = {tuple(r) for r in PV.find_sensitive_spans(spark, d).select("text_id", "type", "start", "end", "quote").collect()}
    assert got == exp_all
    got_ex = {tuple(r) for r in PV.exclude_overlapping_findings(spark, d).select("text_id", "type", "start", "end", "quote").collect()}
    assert got_ex == exp_ex


def test_unknown_type_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        PV.find_sensitive_spans(spark, sf001, types=["CREDIT_CARD"])


@pytest.fixture(scope="module")
def keys(spark, tmp_path_factory):
    return TK.KeyRing.create(spark, str(tmp_path_factory.mktemp("secret") / "key"))


def test_round_trip_and_token_form(spark, odd, keys):
    texts = spark.read.parquet(os.path.join(odd, "free_text.parquet"))
    terms = spark.read.parquet(os.path.join(odd, "name_dictionary.parquet"))
    masked = P.deidentify(texts, terms, keys).select("text_id", "body", "n_email", "n_name").cache()
    back = P.reidentify(masked, keys).select("text_id", F_col("body").alias("restored"))
    j = texts.join(back, "text_id").collect()
    assert all((r.body == r.restored) or (r.body is None and r.restored is None) for r in j)
    counted = masked.select("text_id", P.count_tokens(F_col("body")).alias("n"), "n_email", "n_name")
    before = texts.select("text_id", P.count_tokens(F_col("body")).alias("n0"))
    for r in counted.join(before, "text_id").collect():
        assert r.n == r.n_email + r.n_name + r.n0


def F_col(name):
    from pyspark.sql import functions as F
    return F.col(name)


def test_tokens_are_deterministic_and_distinct(spark, keys):
    df = spark.createDataFrame([("Anna",), ("Anna",), ("Bert",), (None,)], "v string")
    toks = [r.t for r in df.select(TK.token(F_col("v"), keys).alias("t")).collect()]
    assert toks[0] == toks[1] and toks[0] != toks[2] and toks[3] is None
    n = int(toks[0].split("(")[1].split(")")[0])
    assert len(toks[0].split("):", 1)[1]) == n == 4 * -(-(28 + 4) // 3)


def test_altered_foreign_and_existing_tokens_stay(spark, keys, tmp_path):
    other = TK.KeyRing.create(spark, str(tmp_path / "other"))
    df = spark.createDataFrame([(1, "Anna"), (2, "x")], "text_id long, body string")
    tok = df.select(TK.token(F_col("body"), keys).alias("t")).first().t
    foreign = df.select(TK.token(F_col("body"), other).alias("t")).first().t
    altered = tok[:-3] + ("A" if tok[-3] != "A" else "B") + tok[-2:]
    # Made-up texts holding a good token, an altered one, a foreign one, and a token followed by letters.
    rows = [(1, f"hi {tok} there"), (2, f"{altered}!"), (3, f"{foreign}"), (4, f"{tok}abc"), (5, None), (6, "")]
    out = {r.text_id: r.body for r in P.reidentify(spark.createDataFrame(rows, "text_id long, body string"), keys).collect()}
    assert out == {1: "hi Anna there", 2: f"{altered}!", 3: foreign, 4: "Annaabc", 5: None, 6: ""}


def test_text_edge_cases(spark, keys):
    terms = spark.createDataFrame([("Anna",), ("Maria",), ("Lee",)], "term string")
    # Made-up texts: emoji before a name, names inside an address, a lower-case name, tabs.
    rows = [(1, "🙂Anna Maria wrote\t"), (2, "mail anna.maria@ex-ample.org."), (3, "anna and Lee  Anna"),
            (4, None), (5, ""), (6, "Anna-Maria")]
    texts = spark.createDataFrame(rows, "text_id long, body string")
    found = {(r.text_id, r.type, r.start, r.end, r.quote) for r in P.find_sensitive(texts, terms).collect()}
    assert found == {
        (1, "PERSON_NAME", 1, 11, "Anna Maria"),
        (2, "EMAIL_ADDRESS", 5, 28, "anna.maria@ex-ample.org"),
        (3, "PERSON_NAME", 9, 12, "Lee"), (3, "PERSON_NAME", 14, 18, "Anna"),
        (6, "PERSON_NAME", 0, 4, "Anna"), (6, "PERSON_NAME", 5, 10, "Maria"),
    }
    masked = {r.text_id: r for r in P.deidentify(texts, terms, keys).collect()}
    assert masked[4].body is None and masked[4].n_name == 0
    assert masked[5].body == "" and masked[1].body.startswith("🙂🔒DLP🔒(") and masked[1].body.endswith(" wrote\t")
