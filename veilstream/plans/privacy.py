"""De-identification jobs: findings, tokens, restore, and tokenising identifiers and columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilstream.functions import ff3
from veilstream.functions import json as J
from veilstream.functions import tokens as TK
from veilstream.functions.text import concat_dash, pad_min_length, render_prompt
from veilstream.operators import privacy as P
from veilstream.operators import validate as V
from veilstream.session import keep_table, run_dir
from veilstream.sources.tables import USER_SUBSCRIPTION, read_table

# Sample format-preserving key and tweak of the column tokenisation jobs (public test values, the
# published FF3-1 sample; production jobs pass their own key through a secret table).
SAMPLE_FPE_KEY = "2DE79D232DF5585D68CE47882AE256D6"
SAMPLE_FPE_TWEAK = "CBD09280979564"


def run_keys(spark: SparkSession, secret_path: str | None = None) -> TK.KeyRing:
    """The token key of a run: read from ``secret_path``, or a fresh random key in a new secret file."""
    if secret_path:
        return TK.KeyRing.from_file(spark, secret_path)
    return TK.KeyRing.create(spark, f"{run_dir(spark, 'secret')}/token-key")


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "free_text")


def terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_dictionary")


def find_sensitive_spans(spark: SparkSession, data_dir: str, types=None) -> DataFrame:
    """E-mail addresses and person names in free text, with positions and quotes."""
    return P.find_sensitive(texts(spark, data_dir), terms(spark, data_dir), types)


def exclude_overlapping_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings left after dropping names that overlap an address."""
    return P.exclude_overlaps(find_sensitive_spans(spark, data_dir))


def pii_findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and finding type: texts with such findings and the number of findings."""
    found = exclude_overlapping_findings(spark, data_dir)
    channel = texts(spark, data_dir).select("text_id", "channel")
    return (found.join(channel, "text_id").groupBy("channel", "type")
            .agg(F.countDistinct("text_id").alias("texts"), F.count(F.lit(1)).alias("findings")))


def deidentify_texts(spark: SparkSession, data_dir: str, keys: TK.KeyRing, output: str | None = None) -> DataFrame:
    """De-identified free text, written once to ``output`` and read back."""
    out = P.deidentify(texts(spark, data_dir), terms(spark, data_dir), keys).select(
        "text_id", "body", "n_email", "n_name")
    output = output or f"{run_dir(spark, 'deidentified')}/free_text"
    out.write.parquet(output)
    return spark.read.parquet(output)


def deidentify_free_text(spark: SparkSession, data_dir: str, secret_path: str | None = None) -> DataFrame:
    """Replace every address and name by a keyed deterministic token; keep all other text."""
    return deidentify_texts(spark, data_dir, run_keys(spark, secret_path))


def reidentify_free_text(spark: SparkSession, data_dir: str, secret_path: str | None = None) -> DataFrame:
    """Restore free text from its de-identified form made with the same key."""
    keys = run_keys(spark, secret_path)
    masked = deidentify_texts(spark, data_dir, keys)
    return P.reidentify(masked, keys).select("text_id", "body")


def find_surrogate_tokens(spark: SparkSession, data_dir: str, secret_path: str | None = None) -> DataFrame:
    """Tokens per de-identified text, found by label and declared length."""
    masked = deidentify_texts(spark, data_dir, run_keys(spark, secret_path))
    return masked.select("text_id", P.count_tokens(F.col("body")).alias("n_tokens"))


def pseudonymize_user_ids(spark: SparkSession, data_dir: str, secret_path: str | None = None) -> DataFrame:
    """A keyed deterministic token per user id of accepted user event messages."""
    from veilstream.plans.messages import valid_user_keys

    keys = run_keys(spark, secret_path)
    ids = valid_user_keys(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("messages"))
    return ids.select("user_id", TK.token(F.col("user_id"), keys).alias("token"), "messages")


def deidentify_question_bodies_before_inference(spark: SparkSession, data_dir: str,
                                                secret_path: str | None = None) -> DataFrame:
    """Summarisation prompts built from question bodies whose personal data is tokenised."""
    keys = run_keys(spark, secret_path)
    q = read_table(spark, data_dir, "questions").select("question_id", "body")
    masked = P.deidentify(q, terms(spark, data_dir), keys, id_col="question_id", text_col="body")
    return masked.select("question_id", render_prompt(F.col("body")).alias("prompt"), "n_email", "n_name")


def token_key_rotation(spark: SparkSession, data_dir: str, old_secret_path: str | None = None,
                       new_secret_path: str | None = None, masked_dir: str | None = None) -> DataFrame:
    """Batch job: re-encrypt the tokens of de-identified texts from an old key to a new one.

    ``masked_dir`` holds the de-identified texts; without it they are made with the old key first.
    """
    old, new = run_keys(spark, old_secret_path), run_keys(spark, new_secret_path)
    masked = spark.read.parquet(masked_dir) if masked_dir else deidentify_texts(spark, data_dir, old)
    return keep_table(P.rotate_tokens(masked.select("text_id", "body"), old, new).select("text_id", "body", "n_rotated", "n_left"), "rotated")


PERSONAL_FIELDS = ["user_id", "first_name", "last_name", "user_name"]


def share_deidentified_events(spark: SparkSession, data_dir: str, secret_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Batch job: copies of the messages and the user table for sharing, with tokens for user ids and names.

    Equal texts have equal tokens in both copies, so they still join. They go to the folders
    ``messages`` and ``user_profiles`` of ``out_dir``.
    """
    keys, out_dir = run_keys(spark, secret_path), out_dir or run_dir(spark, "shared")
    profiles = read_table(spark, data_dir, "user_profiles")
    hidden = [TK.token(F.col(c), keys).alias(c) if c in PERSONAL_FIELDS else c for c in profiles.columns]
    profiles.select(*hidden).write.parquet(f"{out_dir}/user_profiles")

    # A user's many messages take the token made once for the user table; other texts are encrypted row by row.
    users = profiles.select(F.col("user_id").alias("_user")).distinct().withColumn("_token", TK.token(F.col("_user"), keys))
    tagged = V.tag_then_dedupe(read_table(spark, data_dir, "messages"), ["publish_ts", "subscription", "payload", "status", "key_value"])
    user = F.when(F.col("subscription") == USER_SUBSCRIPTION, F.col("key_value"))
    rows = tagged.filter("status = 'ok'").select("msg_id", "publish_ts", "subscription", "payload", user.alias("_user")).join(users, "_user", "left")
    hidden = P.tokenize_fields(rows.withColumn("parsed", J.parse(F.col("payload"))), PERSONAL_FIELDS, keys, made={"user_id": "_token"})
    of_user = lambda value: F.when(F.col("_user").isNotNull(), value)
    (hidden.select("msg_id", "publish_ts", "subscription", of_user(F.col("tokens")["user_id"]).alias("user_token"), "payload",
                   F.size("tokens").alias("n_fields"), of_user(F.col("_token").isNotNull()).alias("known"))
     .write.parquet(f"{out_dir}/messages"))
    return spark.read.parquet(f"{out_dir}/messages")


# ---------------------------------------------------------------------------------------------
# Column tokenisation with format-preserving encryption.

def holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_holders")


def card_key(spark: SparkSession, key_hex: str = SAMPLE_FPE_KEY, tweak_hex: str = SAMPLE_FPE_TWEAK) -> ff3.FpeKey:
    return ff3.FpeKey(spark, key_hex, tweak_hex, ff3.DIGITS)


def encrypt_format_preserving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card numbers tokenised with FF3-1 over digits; invalid ones reported as rejected."""
    h = holders(spark, data_dir).select("holder_id", "card_no")
    out = ff3.encrypt(h, F.col("card_no"), card_key(spark), "card_token")
    rejected = F.col("card_no").isNotNull() & ~ff3.valid_input(F.col("card_no"), ff3.DIGITS)
    return out.select("holder_id", "card_token", rejected.alias("rejected"))


def decrypt_format_preserving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card numbers recovered from their format-preserving tokens."""
    tokens = encrypt_format_preserving(spark, data_dir)
    return ff3.decrypt(tokens, F.col("card_token"), card_key(spark), "card_no").select("holder_id", "card_no")


def sql_encrypt_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """``encrypt`` registered for SQL and used over the holder table."""
    ff3.register_sql_function(spark, card_key(spark), "encrypt")
    holders(spark, data_dir).createOrReplaceTempView("account_holders")
    return spark.sql("SELECT holder_id, encrypt(card_no) AS token FROM account_holders")


def pad_names_to_min_length(spark: SparkSession, data_dir: str, width: int = 6) -> DataFrame:
    """First names right-padded with spaces to at least ``width`` characters, never cut."""
    return holders(spark, data_dir).select("holder_id", pad_min_length(F.col("first_name"), width).alias("padded"))


def concat_name_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``first - last`` display names; NULL when either part is NULL."""
    return holders(spark, data_dir).select("holder_id", concat_dash(F.col("first_name"), F.col("last_name")).alias("display_name"))
