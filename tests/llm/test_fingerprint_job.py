"""The fingerprint job on documents with null, repeated and empty values."""

from hashlib import sha256

from pyspark.sql import functions as F

from veilstream.llm.imatch import build_lexicon, fingerprints
from veilstream.llm.queries import fingerprint_documents


def test_edited_texts_take_the_next_documents_beginning(spark, tmp_path):
    rows = [(4, "one two three four"), (3, "five six"), (3, "seven eight nine"), (2, None), (1, "ten"), (1, "ten"),
            (None, "eleven twelve")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = fingerprint_documents(spark, str(tmp_path)).collect()
    assert len(found) == 6  # the repeated row is one document

    own = spark.createDataFrame([(i, t) for i, t in enumerate(["one two three four", "ten"])], "id long, text string")
    prints = {r.id: r.fingerprint for r in fingerprints(own, build_lexicon(spark.createDataFrame(rows, "doc_id long, text string")), ["id"]).collect()}
    assert {r.fingerprint for r in found if (r.doc_id, r.n_chars) in ((4, 18), (1, 3))} == set(prints.values())

    edited = {(r.doc_id, r.n_chars): r.edited_sha256 for r in found}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert edited[2, 0] == digest("")
    assert edited[1, 3] == digest("te" + "e")  # the null id comes last
    assert edited[None, 13] == digest("eleven " + "one tw")  # the last document takes from the first
    assert edited[4, 18] in (digest("one two t" + "five six"), digest("one two t" + "seven eig"))


def test_lexicon_is_the_same_by_key(spark):
    texts = [f"pair{i // 2} own{i} other{i}" for i in range(40)] + ["a text with copies"] * 5 + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    keyed = docs.withColumn("key", F.concat_ws(" ", "doc_id", F.hex(F.xxhash64("text"))))
    plain, by_key = build_lexicon(docs), build_lexicon(keyed, key_column="key")
    assert plain.count() > 0
    assert sorted(plain.collect()) == sorted(by_key.collect())


def test_other_columns_come_once_per_text_and_not_with_each_term(spark):
    rows = [(1, "one two three", "a"), (2, None, None), (3, "one two four", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    lexicon = build_lexicon(docs)
    with_labels = fingerprints(docs, lexicon, ["doc_id"], others=("label",)).collect()
    assert sorted((r.doc_id, r.label) for r in with_labels) == [(1, "a"), (2, None), (3, "c")]
    assert {(r.doc_id, r.fingerprint) for r in with_labels} == {tuple(r) for r in fingerprints(docs, lexicon, ["doc_id"]).collect()}
