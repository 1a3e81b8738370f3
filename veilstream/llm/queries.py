"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilstream.llm.byte_bpe import decode_texts, encode_texts
from veilstream.llm.chosen_path import chosen_path_groups
from veilstream.llm.context_mixing import score_documents
from veilstream.llm.imatch import build_lexicon, fingerprints, likeness
from veilstream.llm.line_templates import drop_recurring_lines
from veilstream.llm.mixing import mix_sources
from veilstream.llm.near_duplicates import near_duplicate_groups
from veilstream.llm.packed_tokens import read_token_files, write_token_files
from veilstream.llm.page_text import extract_main_text
from veilstream.llm.quality import judge_documents
from veilstream.llm.sharding import assign_shards
from veilstream.llm.tables import documents, store
from veilstream.llm.vector_codes import compress_vectors
from veilstream.llm.whitening import whiten_vectors
from veilstream.operators.paging import add_ordinals
from veilstream.session import run_dir, spread


def _digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix in which the sources keep their target weights throughout."""
    return mix_sources(documents(spark, data_dir))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of 3-word shingles have a Jaccard similarity of 0.9 or more."""
    return near_duplicate_groups(documents(spark, data_dir), words=3, threshold_pct=90)


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document by byte-level BPE and decode it again: token count and digests of both."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(documents(spark, data_dir).select("doc_id", "text"), ranks)
    decoded = decode_texts(encoded.select("doc_id", "token_ids"), ranks)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          _digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
                          _digest(F.col("decoded")).alias("decoded_sha256"))


def remove_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that recur as boilerplate in unrelated documents."""
    return drop_recurring_lines(documents(spark, data_dir))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a version whose latter half is exchanged for another text.

    The other text is the beginning of the next document by descending id (the first after the
    last), as long as the part it replaces or as long as that document is. ``near_edited`` and
    ``near_next`` say how much the fingerprint agrees with that of the edited text and of the next
    document. A null id is an id, the last one; rows with equal ids follow a hash of their texts, and
    rows equal in both are one document.
    """
    docs = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The lexicon and both joins below read the same two columns by the same key, so Spark shuffles the texts once,
    # and all that is done to a text afterwards stays in its task.
    key = F.concat_ws(" ", "doc_id", F.hex(F.xxhash64("text"))).alias("key")
    texts = docs.select(key, "text")
    order = add_ordinals(docs.select("doc_id", key, F.length("text").cast("long").alias("n_chars")).distinct(),
                         [F.col("doc_id").desc(), F.col("key")], f"{run_dir(spark, 'fingerprints')}/order")
    last = order.agg(F.max("ordinal")).first()[0] or 1
    following = order.select(F.col("key").alias("next_key"), F.when(F.col("ordinal") == 1, last).otherwise(F.col("ordinal") - 1)
                             .alias("ordinal"))
    pairs = order.join(following, "ordinal").select(F.col("key").alias("own_key"), "doc_id", "n_chars", F.col("next_key").alias("key"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    pieces = texts.join(pairs, "key").select(F.col("own_key").alias("key"), "doc_id", "n_chars", F.col("key").alias("next_key"),
                                             F.substring("text", F.lit(1), half).alias("piece"))
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.col("piece"))
    both = texts.join(pieces, "key").select(
        "key", F.inline(F.array(F.struct(F.lit(0).alias("version"), F.col("text").alias("text")),
                                F.struct(F.lit(1).alias("version"), edited.alias("text")))), "doc_id", "n_chars", "next_key")
    both = both.withColumn("sha256", F.when(F.col("version") == 1, _digest(F.col("text"))))
    prints = fingerprints(both, build_lexicon(texts, key_column="key"), ["key", "version"], others=("doc_id", "n_chars", "next_key", "sha256"))
    prints = prints.withColumn("fingerprint", F.unhex("fingerprint"))  # half the size to store and shuffle
    of = lambda version, column: F.max(F.when(F.col("version") == version, F.col(column)))
    rows = (prints.groupBy("key", "doc_id", "n_chars", "next_key")
            .agg(of(1, "sha256").alias("edited_sha256"), of(0, "fingerprint").alias("fingerprint"),
                 of(1, "fingerprint").alias("edited_fingerprint")))
    rows = store(rows, "fingerprints")
    after = rows.select(F.col("key").alias("next_key"), F.col("fingerprint").alias("next_fingerprint"))
    return (rows.join(after, "next_key")
            .withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint", "next_fingerprint")})
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))


def write_packed_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to packed files and read back what they hold."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out_dir = f"{run_dir(spark, 'tokens')}/files"
    write_token_files(documents(spark, data_dir), tokenizer, out_dir)
    return read_token_files(spark, out_dir)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 16 shards of nearly equal bytes, tokens and rows."""
    return assign_shards(documents(spark, data_dir), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document, by the labelled good ones."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return judge_documents(documents(spark, data_dir), labels.filter("quality = 1 and toxic = 0"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))


def score_document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; each fifth one, by a hash of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_documents(documents(spark, data_dir), held_out)


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code every embedding by 16 codebook entries, one for each part of it."""
    return compress_vectors(spread(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of 3-word shingles have a Jaccard similarity of 0.85 or more; keep one of each group."""
    groups = chosen_path_groups(documents(spark, data_dir), words=3, threshold_pct=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first eight principal components of all embeddings, at unit variance.

    The deviation is a whole number of type long; one beyond its range is null.
    """
    whitened = whiten_vectors(spread(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
