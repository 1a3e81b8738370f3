"""Finding, replacing and restoring personal data in free text.

Findings carry 0-based code-point offsets. Spark has no function that returns match positions, so
each text is cut by the same regex into matches and the gaps between them; the matches are
exploded with their index and a running sum of gap and match lengths (a window per text) gives
each start. Work is spread by text id; one text's rows are bounded by its length.

* ``EMAIL_ADDRESS``: ``local@domain`` by regex, leftmost and longest, without overlap.
* ``PERSON_NAME``: maximal runs of dictionary terms (exact case) joined by single spaces, each term
  a whole run of letters. Words are matched to the dictionary by an equi-join, which Spark
  broadcasts when the dictionary is small, so no per-row dictionary scan takes place.

Replacement splices tokens into the text in one pass per row with array functions; restoring
finds tokens by label and declared length and decrypts them, leaving anything that does not
decrypt unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilstream.functions import json as J
from veilstream.functions import tokens as TK

EMAIL = "EMAIL_ADDRESS"
PERSON = "PERSON_NAME"
TOKEN = "TOKEN"
KNOWN_TYPES = (EMAIL, PERSON)
DEFAULT_TYPES = (EMAIL, PERSON)

# local part: letters of any script, digits and . _ % + - ; domain: labels of letters, digits or
# hyphens joined by single dots, the last label two or more letters.
EMAIL_PATTERN = r"[\p{L}\p{Nd}._%+\-]+@(?:[\p{L}\p{Nd}\-]+\.)+\p{L}{2,}"
WORD_PATTERN = r"\p{L}+"


def check_types(types) -> tuple:
    types = tuple(types or DEFAULT_TYPES)
    unknown = [t for t in types if t not in KNOWN_TYPES]
    if unknown:
        raise ValueError(f"unknown finding type(s): {', '.join(unknown)}")
    return types


def regex_spans(texts: DataFrame, id_col: str, text_col: str, pattern: str) -> DataFrame:
    """``id, idx, start, end, quote, gap`` for every match of ``pattern``, left to right.

    ``gap`` is the text between the previous match (or the start) and this one.
    """
    text = F.col(text_col)
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), 0).alias("m"),
                         F.split(text, pattern, -1).alias("g"))
    ex = (texts.filter(text.isNotNull() & (F.length(text) > 0))
          .select(id_col, F.posexplode(parts).alias("idx", "p"))
          .filter(F.col("p.m").isNotNull())
          .select(id_col, "idx", F.col("p.m").alias("quote"), F.col("p.g").alias("gap")))
    w = Window.partitionBy(id_col).orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("gap") + F.length("quote")).over(w)
    return ex.withColumn("end", end.cast("int")).withColumn("start", (F.col("end") - F.length("quote")).cast("int"))


def email_findings(texts: DataFrame, id_col: str = "text_id", text_col: str = "body") -> DataFrame:
    return (regex_spans(texts, id_col, text_col, EMAIL_PATTERN)
            .select(id_col, F.lit(EMAIL).alias("type"), "start", "end", "quote"))


def name_findings(texts: DataFrame, terms: DataFrame, id_col: str = "text_id", text_col: str = "body") -> DataFrame:
    """Maximal runs of dictionary terms joined by single spaces."""
    words = regex_spans(texts, id_col, text_col, WORD_PATTERN)
    dictionary = terms.select(F.col("term").alias("quote")).distinct().withColumn("is_term", F.lit(True))
    marked = words.join(dictionary, "quote", "left").withColumn("is_term", F.coalesce("is_term", F.lit(False)))
    w = Window.partitionBy(id_col).orderBy("idx")
    prev_term = F.lag("is_term", 1, False).over(w)
    joined_to_prev = F.col("is_term") & prev_term & (F.col("gap") == " ")
    run_start = (F.col("is_term") & ~joined_to_prev).cast("int")
    runs = (marked.withColumn("run_start", run_start)
            .withColumn("run", F.sum("run_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .filter("is_term"))
    words_in_order = F.transform(F.array_sort(F.collect_list(F.struct("idx", "quote"))), lambda x: x["quote"])
    return (runs.groupBy(id_col, "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.array_join(words_in_order, " ").alias("quote"))
            .select(id_col, F.lit(PERSON).alias("type"), "start", "end", "quote"))


def by_text(texts: DataFrame, id_col: str) -> DataFrame:
    """Hash-partition texts by id once, so every later explode, per-text window, per-text
    aggregate and the final join back find their input already partitioned and add no shuffle.
    A text is bounded by its length, so no task holds more than whole texts."""
    from veilstream.session import default_parallelism

    n = max(default_parallelism(texts.sparkSession), texts.sparkSession.sparkContext.defaultParallelism)
    return texts.repartition(n, id_col)


def _core(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, partitioned by id: every finder branch shares this one exchange."""
    return by_text(texts.select(id_col, text_col), id_col)


def find_sensitive(texts: DataFrame, terms: DataFrame, types=None, id_col: str = "text_id",
                   text_col: str = "body", partitioned: bool = False) -> DataFrame:
    """All findings of the chosen types: ``id, type, start, end, quote`` (names inside addresses too)."""
    types = check_types(types)
    if not partitioned:
        texts = _core(texts, id_col, text_col)
    parts = []
    if EMAIL in types:
        parts.append(email_findings(texts, id_col, text_col))
    if PERSON in types:
        parts.append(name_findings(texts, terms, id_col, text_col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def existing_tokens(texts: DataFrame, id_col: str = "text_id", text_col: str = "body",
                    label: str = TK.DEFAULT_LABEL) -> DataFrame:
    """Spans of strings that already have the form of a token (label, length, that many characters)."""
    spans = regex_spans(texts, id_col, text_col, TK.token_pattern(label))
    n = F.regexp_extract("quote", TK.token_pattern(label), 1).try_cast("int")
    run = F.regexp_extract("quote", TK.token_pattern(label), 2)
    head_len = F.length("quote") - F.length(run)
    return (spans.filter(n.isNotNull() & (F.length(run) >= n))
            .select(id_col, F.lit(TOKEN).alias("type"), "start", (F.col("start") + head_len + n).cast("int").alias("end"),
                    F.lit(None).cast("string").alias("quote")))


def drop_overlapping(findings: DataFrame, blockers: dict, id_col: str = "text_id") -> DataFrame:
    """Drop findings that share a position with a blocking finding of the same text.

    ``blockers`` maps a finding type to the types that remove it. Rows of blocking-only types
    (not themselves kept) should be marked by the caller and filtered afterwards. Overlap is found
    with running extremes over the text's findings in start order, never by pairing findings.
    """
    by_start = Window.partitionBy(id_col).orderBy("start", "_blk_first")
    before = by_start.rowsBetween(Window.unboundedPreceding, 0)
    after = by_start.rowsBetween(1, Window.unboundedFollowing)
    df = findings
    kill = F.lit(False)
    for victim, blocking in blockers.items():
        is_b = F.col("type").isin(list(blocking))
        tag = victim.lower()
        df = (df.withColumn("_blk_first", F.when(is_b, 0).otherwise(1))
              .withColumn(f"_pe_{tag}", F.max(F.when(is_b, F.col("end"))).over(before))
              .withColumn(f"_ns_{tag}", F.min(F.when(is_b, F.col("start"))).over(after)))
        overlaps = (F.coalesce(F.col(f"_pe_{tag}") > F.col("start"), F.lit(False))
                    | F.coalesce(F.col(f"_ns_{tag}") < F.col("end"), F.lit(False)))
        kill = kill | ((F.col("type") == victim) & overlaps)
        df = df.withColumn("_kill", kill)
    return df.filter(~F.col("_kill")).select(*findings.columns)


def exclude_overlaps(findings: DataFrame, id_col: str = "text_id") -> DataFrame:
    """Remove person names that overlap an e-mail address of the same text."""
    return drop_overlapping(findings, {PERSON: [EMAIL]}, id_col)


def replaceable_findings(texts: DataFrame, terms: DataFrame, types=None, id_col: str = "text_id",
                         text_col: str = "body", label: str = TK.DEFAULT_LABEL, partitioned: bool = False) -> DataFrame:
    """Findings to replace: names overlapping an address removed, and anything inside a string
    that already looks like a token left alone."""
    if not partitioned:
        texts = _core(texts, id_col, text_col)
    found = find_sensitive(texts, terms, types, id_col, text_col, partitioned=True)
    marks = existing_tokens(texts, id_col, text_col, label)
    both = found.unionByName(marks)
    kept = drop_overlapping(both, {PERSON: [EMAIL, TOKEN], EMAIL: [TOKEN]}, id_col)
    return kept.filter(F.col("type") != TOKEN)


def splice(text: Column, spans: Column) -> Column:
    """Replace sorted, non-overlapping ``spans`` (structs ``start, end, repl``) in ``text``."""
    def piece(x, i):
        prev_end = F.when(i == 0, F.lit(0)).otherwise(F.try_element_at(spans, i)["end"])
        return F.concat(F.substring(text, prev_end + 1, x["start"] - prev_end), x["repl"])
    last_end = F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], F.lit(0))
    body = F.array_join(F.transform(spans, piece), "")
    return F.when(text.isNull(), text).otherwise(
        F.concat(F.coalesce(body, F.lit("")), F.substring(text, last_end + 1, F.length(text) + 1)))


def deidentify(texts: DataFrame, terms: DataFrame, keys: TK.KeyRing, types=None, id_col: str = "text_id",
               text_col: str = "body", label: str = TK.DEFAULT_LABEL) -> DataFrame:
    """Replace findings by tokens: ``id, <text_col>, n_email, n_name`` plus the other input columns."""
    found = replaceable_findings(_core(texts, id_col, text_col), terms, types, id_col, text_col, label,
                                 partitioned=True)
    tokens = found.withColumn("repl", TK.token(F.col("quote"), keys, label))
    per_text = (tokens.groupBy(id_col)
                .agg(F.array_sort(F.collect_list(F.struct("start", "end", "repl"))).alias("_spans"),
                     F.count_if(F.col("type") == EMAIL).cast("int").alias("n_email"),
                     F.count_if(F.col("type") == PERSON).cast("int").alias("n_name")))
    j = texts.join(per_text, id_col, "left")
    spans = F.coalesce(F.col("_spans"), F.array().cast("array<struct<start:int,end:int,repl:string>>"))
    return (j.withColumn(text_col, splice(F.col(text_col), spans))
            .withColumn("n_email", F.coalesce("n_email", F.lit(0)))
            .withColumn("n_name", F.coalesce("n_name", F.lit(0)))
            .drop("_spans"))


def _token_parts(text: Column, label: str):
    pat = TK.token_pattern(label)
    return (F.regexp_extract_all(text, F.lit(pat), 0), F.split(text, pat, -1), pat)


def count_tokens(text: Column, label: str = TK.DEFAULT_LABEL) -> Column:
    """Number of tokens (label, ``(n):``, then exactly n base64 characters) in ``text``; 0 for NULL."""
    matches, _, pat = _token_parts(text, label)
    def is_token(m):
        n = F.regexp_extract(m, pat, 1).try_cast("int")
        return F.coalesce(F.length(F.regexp_extract(m, pat, 2)) >= n, F.lit(False))
    return F.coalesce(F.size(F.filter(matches, is_token)), F.lit(0)).cast("int")


def reidentify(df: DataFrame, keys: TK.KeyRing, text_col: str = "body", label: str = TK.DEFAULT_LABEL) -> DataFrame:
    """Decrypt every token in ``text_col`` that opens under ``keys``; leave other text unchanged."""
    bound = df.withColumn("_enc", keys.enc_key())
    text = F.col(text_col)
    matches, gaps, pat = _token_parts(text, label)

    def restore(m):
        n = F.regexp_extract(m, pat, 1).try_cast("int")
        run = F.regexp_extract(m, pat, 2)
        head = F.substring(m, 1, F.length(m) - F.length(run))
        plain = TK.open_token_body(F.substring(run, 1, n), F.col("_enc"))
        ok = F.coalesce(F.length(run) >= n, F.lit(False)) & plain.isNotNull()
        return F.when(ok, F.concat(plain, F.substring(run, n + 1, F.length(run)))).otherwise(
            F.concat(head, run))

    restored = F.transform(matches, restore)
    joined = F.array_join(F.zip_with(gaps, F.concat(restored, F.array(F.lit(""))),
                                     lambda g, r: F.concat(g, F.coalesce(r, F.lit("")))), "")
    return bound.withColumn(text_col, F.when(text.isNull(), text).otherwise(joined)).drop("_enc")


def rotate_tokens(df: DataFrame, old: TK.KeyRing, new: TK.KeyRing, text_col: str = "body", label: str = TK.DEFAULT_LABEL) -> DataFrame:
    """Replace every token in ``text_col`` that opens under the old key by that of the new key for the
    same text. Adds ``n_rotated`` and ``n_left``, the tokens replaced and the other ones."""
    fresh = new.material()
    bound = df.withColumn("_old", old.enc_key()).withColumn("_new", fresh)
    text = F.col(text_col)
    matches, gaps, pat = _token_parts(text, label)

    def rotate(m):
        n = F.regexp_extract(m, pat, 1).try_cast("int")
        run = F.regexp_extract(m, pat, 2)
        whole = F.coalesce(F.length(run) >= n, F.lit(False))
        token = TK.token_from_parts(TK.open_token_body(F.substring(run, 1, n), F.col("_old")), F.col("_new.enc_key"), F.col("_new.ipad"),
                                    F.col("_new.opad"), label)
        token = F.when(whole, token)
        return F.struct(F.coalesce(F.concat(token, F.substring(run, n + 1, F.length(run))), m).alias("text"),
                        token.isNotNull().alias("rotated"), whole.alias("whole"))

    rows = bound.withColumn("_tokens", F.transform(matches, rotate))
    found = lambda kind: F.coalesce(F.size(F.filter("_tokens", kind)), F.lit(0)).cast("int")
    joined = F.array_join(F.zip_with(gaps, F.concat(F.transform("_tokens", lambda t: t["text"]), F.array(F.lit(""))),
                                     lambda g, t: F.concat(g, F.coalesce(t, F.lit("")))), "")
    return (rows.withColumn("n_rotated", F.greatest(found(lambda t: t["rotated"]), F.lit(0)))
            .withColumn("n_left", F.greatest(found(lambda t: t["whole"] & ~t["rotated"]), F.lit(0)))
            .withColumn(text_col, F.when(text.isNotNull(), joined)).drop("_old", "_new", "_tokens"))


def tokenize_fields(df: DataFrame, names: list[str], keys: TK.KeyRing, text_col: str = "payload", parsed_col: str = "parsed",
                    made: dict[str, str] | None = None) -> DataFrame:
    """Replace top-level fields of JSON objects by tokens of their text.

    Fields that are absent or JSON null stay as they are; the other fields keep their values. Adds
    ``tokens``, a map from field to token. ``made`` names, for some fields, a column with the tokens of
    their texts; where it is null, the text is encrypted here.
    """
    text, parsed = F.col(text_col), F.col(parsed_col)
    # Array functions don't take the subquery that reads the keys: it becomes a column first. Only fields
    # that a row has are encrypted, all by one expression, which stays small enough to be compiled.
    bound = df.withColumns({"_keys": keys.material()} | {f"_{name}": J.source_text(text, parsed, name) for name in names})
    ready = lambda name: F.col(made[name]) if name in (made or {}) else F.lit(None).cast("string")
    field = lambda name: F.struct(F.lit(name).alias("name"), F.col(f"_{name}").alias("text"), ready(name).alias("token"))
    found = F.array_compact(F.array(*[F.when(F.col(f"_{name}").isNotNull(), field(name)) for name in names]))
    token = lambda x: F.coalesce(x["token"], TK.token_from_parts(x["text"], *[F.col(f"_keys.{key}") for key in ("enc_key", "ipad", "opad")]))
    rows = (bound.withColumn("tokens", F.map_from_entries(F.transform(found, lambda x: F.struct(x["name"], token(x)))))
            .drop("_keys", *[f"_{name}" for name in names]))
    others = F.map_filter(J.fields(F.col(parsed_col)), lambda name, value: ~name.isin(names) | F.is_variant_null(value))
    hidden = F.transform_values("tokens", lambda _, token: token.cast("variant"))
    return rows.withColumn(text_col, F.to_json(F.map_concat(others, hidden)))
