"""Keyed, deterministic, reversible tokens: ``LABEL(n):<base64>``.

A value's UTF-8 bytes are encrypted with AES-256-GCM under an IV derived from the value itself
(HMAC-SHA-256 under a separate key, first 12 bytes), so equal values give equal tokens and the
key decrypts every token back. GCM authenticates, so an altered or foreign token does not decrypt.
``n`` is the number of base64 characters after the colon.

The secret key never appears in query text or plans: it is read from a secret file into a one-row
table, and expressions reach it through scalar subqueries. Derived keys are computed by Spark on
that one row.
"""

from __future__ import annotations

import secrets as _secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The surrogate label written in front of every token.
DEFAULT_LABEL = "🔒DLP🔒"

_HEX_PAIRS = "transform(sequence(0, 63), i -> lpad(hex(cast(conv(substr({h}, 2 * i + 1, 2), 16, 10) AS INT) ^ {pad}), 2, '0'))"


def _xor_pad(mac_key_hex: str, pad: int) -> Column:
    """HMAC inner or outer key: the 32-byte key zero-padded to the 64-byte block, XOR ``pad``."""
    padded = f"rpad({mac_key_hex}, 128, '0')"
    return F.unhex(F.array_join(F.expr(_HEX_PAIRS.format(h=padded, pad=pad)), ""))


class KeyRing:
    """Derived key material of one secret, as a one-row table read through subqueries."""

    def __init__(self, secret: DataFrame):
        root = F.col("secret")
        enc = F.unhex(F.sha2(F.concat(root, F.lit(b"token-encryption")), 256))
        mac_hex = F.sha2(F.concat(root, F.lit(b"token-iv")), 256)
        self.table = secret.select(enc.alias("enc_key"), F.upper(mac_hex).alias("mac_hex")).select(
            "enc_key", _xor_pad("mac_hex", 0x36).alias("ipad"), _xor_pad("mac_hex", 0x5C).alias("opad"))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "KeyRing":
        """Read a secret file holding the key as hex text (32 bytes or more)."""
        raw = spark.read.text(path).select(F.unhex(F.trim(F.col("value"))).alias("secret")).limit(1)
        return cls(raw)

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "KeyRing":
        """Write a fresh random key to the secret file ``path`` and use it."""
        spark.createDataFrame([(_secrets.token_hex(32),)], "value string").coalesce(1).write.text(path)
        return cls.from_file(spark, path)

    def material(self) -> Column:
        """All derived keys as one struct, read by a single scalar subquery."""
        return self.table.select(F.struct("enc_key", "ipad", "opad")).scalar()

    def enc_key(self) -> Column:
        return self.table.select("enc_key").scalar()


def hmac_sha256(ipad: Column, opad: Column, data: Column) -> Column:
    """HMAC-SHA-256 from the padded inner and outer keys."""
    inner = F.unhex(F.sha2(F.concat(ipad, data), 256))
    return F.unhex(F.sha2(F.concat(opad, inner), 256))


def token_from_parts(text: Column, enc: Column, ipad: Column, opad: Column,
                     label: str = DEFAULT_LABEL) -> Column:
    """Token of ``text`` given key columns; NULL for NULL text."""
    data = F.encode(text, "UTF-8")
    iv = F.substring(hmac_sha256(ipad, opad, data), 1, 12)
    sealed = F.aes_encrypt(data, enc, F.lit("GCM"), F.lit("DEFAULT"), iv)
    b64 = F.translate(F.base64(sealed), "\r\n", "")
    # IV (12 bytes) + cipher text + tag (16 bytes), in base64: the length follows from the input
    # size, so the encryption runs once per value.
    n = (F.ceil((F.octet_length(data) + F.lit(28)) / F.lit(3)) * 4).cast("bigint")
    return F.when(text.isNotNull(), F.concat(F.lit(label), F.lit("("), n.cast("string"), F.lit("):"), b64))


def token(text: Column, keys: KeyRing, label: str = DEFAULT_LABEL) -> Column:
    """Token of ``text`` under ``keys``; usable anywhere except inside lambdas."""
    m = keys.material()
    return token_from_parts(text, m["enc_key"], m["ipad"], m["opad"], label)


def open_token_body(b64: Column, enc: Column) -> Column:
    """Plain text of a token's base64 part, NULL when it does not decrypt under the key."""
    sealed = F.try_to_binary(b64, F.lit("base64"))
    return F.decode(F.try_aes_decrypt(sealed, enc, F.lit("GCM")), "UTF-8")


def token_pattern(label: str = DEFAULT_LABEL) -> str:
    """Regex of a token head and the base64 run after it (the run may be longer than ``n``)."""
    import re
    return re.escape(label) + r"\(([0-9]+)\):([A-Za-z0-9+/=]*)"
