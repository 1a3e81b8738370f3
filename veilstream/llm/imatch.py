"""Document fingerprints by I-Match.

Terms that are neither too common nor too rare say what a document is about. A fingerprint keeps a
text's distinct terms from such a band of inverse document frequency, sorts them and hashes those
that fall into each of several random parts of the lexicon. Texts that share most of these terms
agree in most parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilstream.llm.line_templates import pieces
from veilstream.llm.tables import store

END = 0
PARTS = 64  # random parts of the lexicon, eight hexadecimal digits of the fingerprint each
SAMPLE = 16  # pieces by which near copies of a text are found, and terms of a text without any of the lexicon
LEAST_SHARE, MOST_SHARE = 0.001, 0.01  # of the documents that hold a term of the lexicon


def _terms(text: Column) -> Column:
    words = F.split(F.lower(text), "[\\x20\\x09-\\x0D]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def _copies(docs: DataFrame, text: Column) -> DataFrame:
    """``content``, the hash of a text that has copies or near copies, and ``weight``, its share of one document.

    An edit changes few of a text's pieces, so half of them are found in no more texts than there are
    near copies of it.
    """
    texts = store(docs.select(F.xxhash64(text).alias("content"), pieces(text, SAMPLE).alias("pieces"))
                  .groupBy("content", "pieces").agg(F.count(F.lit(1)).alias("copies")), "text-pieces")
    rows = texts.select("content", F.explode("pieces").alias("piece"))
    common = rows.groupBy("piece").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    near = (rows.join(common, "piece").groupBy("content").agg(F.sort_array(F.collect_list("n"), asc=False).alias("n")))
    middle = F.coalesce(F.get("n", F.floor(F.size("pieces") / 2).cast("int")), F.lit(1))
    return (texts.join(near, "content", "left").select("content", (1 / (F.col("copies") * middle)).alias("weight")).filter("weight < 1"))


def build_lexicon(docs: DataFrame, text_column: str = "text", least_share: float = LEAST_SHARE,
                  most_share: float = MOST_SHARE, key_column: str | None = None) -> DataFrame:
    """Hashes of the terms in the band, as column ``term``.

    Copies and near copies of a text count as one document together, however many there are. A document
    with ``d`` distinct terms adds ``1 / (least_share * documents)`` of a place for each at most, so the
    lexicon has no more than ``d / least_share`` terms for the mean ``d``, however many documents there
    are. In small tables a term needs two documents.

    ``key_column`` names a column, never null, that tells different texts apart. Texts are then joined by
    it, so a job that joins the same rows by this column as well shuffles them once for both.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    copies = store(_copies(docs, text), "text-copies")
    documents = docs.count() - (docs.select(F.xxhash64(text).alias("content")).join(copies, "content")
                                .agg(F.coalesce(F.sum(1 - F.col("weight")), F.lit(0.0))).first()[0])
    content = F.xxhash64(text).alias("content")
    if key_column:
        weights = docs.select(key_column, content).distinct().join(copies, "content").select(key_column, "weight")
        weighed = docs.select(key_column, text.alias("text")).join(weights, key_column, "left")
    else:
        weighed = docs.select(content, text.alias("text")).join(copies, "content", "left")
    terms = (weighed
             .select(F.coalesce("weight", F.lit(1.0)).alias("weight"), F.explode(_terms(F.col("text"))).alias("term")))
    counts = terms.groupBy("term").agg(F.sum("weight").alias("n"))
    return counts.filter(F.col("n").between(max(2, least_share * documents) - 0.01, max(2, most_share * documents) + 0.01)).select("term")


def fingerprints(texts: DataFrame, lexicon: DataFrame, keys: list[str], text_column: str = "text", others: tuple[str, ...] = ()) -> DataFrame:
    """Fingerprint per row of ``texts``: ``keys`` (which tell the rows apart), ``others`` and ``fingerprint``.

    Parts of the lexicon of which the text has no term are zeros. A text without any term of the
    lexicon has those of its own terms with the lowest hashes instead, most of which its near copies
    have too. Texts without terms agree with each other. A null text counts as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    # The end mark is a term of every text, so that none gets lost in the join. Its row alone carries all but the keys.
    terms = (texts.select(*keys, F.struct(*others, F.slice(F.sort_array(_terms(text)), 1, SAMPLE).alias("_lowest")).alias("_once"),
                          F.array_append(_terms(text), F.lit(END)).alias("_terms"))
             .select(*keys, "_once", F.explode("_terms").alias("_term"))
             .withColumn("_once", F.when(F.col("_term") == END, F.col("_once"))))
    marked = lexicon.select(F.col("term").alias("_term")).unionByName(lexicon.sparkSession.range(END, END + 1).toDF("_term"))
    found = (terms.join(F.broadcast(marked), "_term").groupBy(*keys)
             .agg(F.first("_once", ignorenulls=True).alias("_once"),
                  F.sort_array(F.collect_set(F.when(F.col("_term") != END, F.col("_term")))).alias("_terms"))
             .select(*keys, "_once.*", "_terms"))
    found = found.withColumn("_terms", F.when(F.size("_terms") == 0, F.col("_lowest")).otherwise(F.col("_terms")))
    part = lambda k: F.filter("_terms", lambda t: F.pmod(t, F.lit(PARTS)) == k)
    digits = lambda a: F.when(F.size(a) == 0, "0" * 8).otherwise(F.substring(F.lpad(F.hex(F.xxhash64(a)), 16, "0"), 1, 8))
    hashed = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda k: digits(part(k))), "")
    return found.select(*keys, *others, F.lower(F.when(F.size("_terms") == 0, F.lit("f" * 8 * PARTS)).otherwise(hashed)).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the parts filled in either fingerprint in which both agree."""
    at = lambda x, k: F.substring(x, k * 8 + 1, 8)
    none = F.lit("0" * 8)
    filled = sum(((at(a, k) != none) | (at(b, k) != none)).cast("int") for k in range(PARTS))
    equal = sum(((at(a, k) != none) & (at(a, k) == at(b, k))).cast("int") for k in range(PARTS))
    return equal / F.greatest(filled, F.lit(1))
