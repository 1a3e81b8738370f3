"""Format-preserving encryption, FF3-1 (NIST SP 800-38G Rev. 1), for columns and SQL.

The cipher runs over whole Arrow batches: in each of the eight Feistel rounds the AES blocks of all
values of a batch are encrypted together by numpy. Spark's own ``aes_encrypt`` sets up its cipher
anew for every block, and every value needs eight.

A 7-byte tweak gives FF3-1; an 8-byte tweak gives the original FF3 split, kept so published FF3
vectors can check the rounds. The key is never part of a plan's text: it comes in as a column
(see :class:`FpeKey`).

FF3-1 has published weaknesses; use it where the format must be kept, and the AES-GCM tokens of
:mod:`veilstream.functions.tokens` otherwise.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilstream.session import ship_package, spread

DIGITS = "0123456789"
# Alphabet for names: ASCII letters, the space, hyphen and apostrophe.
NAME_ALPHABET = " ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-'"


def length_bounds(radix: int) -> tuple[int, int]:
    """Shortest and longest input for a radix: ``radix^min >= 10^6``, ``max = 2 floor(log_radix 2^96)``."""
    lo = math.ceil(6 / math.log10(radix))
    while radix ** lo < 10 ** 6:
        lo += 1
    hi = 2 * int(math.floor(96 / math.log2(radix)))
    while radix ** (hi // 2) >= 2 ** 96:
        hi -= 2
    return max(lo, 2), hi


def tweak_halves(tweak_hex: str) -> tuple[bytes, bytes]:
    """Left and right 32-bit tweak halves."""
    t = bytes.fromhex(tweak_hex)
    if len(t) == 7:
        tl = t[0:3] + bytes([t[3] & 0xF0])
        tr = t[4:7] + bytes([(t[3] & 0x0F) << 4])
    elif len(t) == 8:
        tl, tr = t[0:4], t[4:8]
    else:
        raise ValueError("tweak must be 7 bytes (FF3-1) or 8 bytes (FF3)")
    return tl, tr


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _doubled(x: np.ndarray) -> np.ndarray:
    """Bytes times 2 in the field of AES."""
    return (x << 1) ^ (x >> 7) * np.uint8(0x1B)


def _substitutes() -> np.ndarray:
    """The substitution of AES: the inverse in the field, then an affine map of its bits."""
    powers = [1]  # of 3, which generates all field elements but 0
    for _ in range(254):
        powers.append(powers[-1] ^ int(_doubled(np.array([powers[-1]], np.uint8))[0]))
    out = np.full(256, 0x63, np.uint8)
    for i, x in enumerate(powers):
        inverse = powers[-i % 255] * 0x101
        out[x] ^= (inverse ^ inverse >> 4 ^ inverse >> 5 ^ inverse >> 6 ^ inverse >> 7) & 0xFF
    return out


_SUBSTITUTE = _substitutes()
_SHIFTED_ROWS = np.array([(i + 4 * (i % 4)) % 16 for i in range(16)])


@functools.lru_cache(4)
def _round_keys(key: bytes) -> np.ndarray:
    """The AES key schedule: one row of 16 bytes a round."""
    n = len(key) // 4
    words = list(np.frombuffer(key, np.uint8).reshape(n, 4))
    constant = np.array([1, 0, 0, 0], np.uint8)
    for i in range(n, 4 * (n + 7)):
        word = words[-1]
        if i % n == 0:
            word = _SUBSTITUTE[np.roll(word, -1)] ^ constant
            constant = _doubled(constant)
        elif n > 6 and i % n == 4:
            word = _SUBSTITUTE[word]
        words.append(words[i - n] ^ word)
    return np.array(words).reshape(-1, 16)


def aes_blocks(blocks: np.ndarray, key: bytes) -> np.ndarray:
    """Encrypt every row of 16 bytes by AES."""
    first, *middle, last = _round_keys(key)
    state = blocks ^ first
    for round_key in middle:
        column = _SUBSTITUTE[state][:, _SHIFTED_ROWS].reshape(-1, 4, 4)
        total = np.bitwise_xor.reduce(column, axis=2, keepdims=True)
        state = (column ^ total ^ _doubled(column ^ np.roll(column, -1, axis=2))).reshape(-1, 16) ^ round_key
    return _SUBSTITUTE[state][:, _SHIFTED_ROWS] ^ last


def transform(texts: list[str], reversed_key: bytes, tweak_hex: str, alphabet: str = DIGITS, decrypt: bool = False) -> list[str]:
    """FF3-1 of valid texts under the AES key whose bytes are given in reverse."""
    radix, digit = len(alphabet), {c: i for i, c in enumerate(alphabet)}

    def number(part: str) -> int:  # the first character counts least
        return functools.reduce(lambda n, c: n * radix + digit[c], reversed(part), 0)

    def spelled(n: int, length: int) -> str:
        out = []
        for _ in range(length):
            n, rest = divmod(n, radix)
            out.append(alphabet[rest])
        return "".join(out)

    halves = [(len(t) + 1) // 2 for t in texts]
    a, b = [number(t[:u]) for t, u in zip(texts, halves)], [number(t[u:]) for t, u in zip(texts, halves)]
    sizes = [[radix ** u for u in halves], [radix ** (len(t) - u) for t, u in zip(texts, halves)]]
    left, right = tweak_halves(tweak_hex)
    for i in reversed(range(8)) if decrypt else range(8):
        tweak = left if i % 2 else right
        tail = bytes([tweak[3] ^ i, *tweak[2::-1]])
        blocks = b"".join([n.to_bytes(12, "little") + tail for n in (a if decrypt else b)])
        mixed = aes_blocks(np.frombuffer(blocks, np.uint8).reshape(-1, 16), reversed_key).tobytes()
        added = (int.from_bytes(mixed[k:k + 16], "little") for k in range(0, len(mixed), 16))
        if decrypt:
            a, b = [(n - y) % m for n, y, m in zip(b, added, sizes[i % 2])], a
        else:
            a, b = b, [(n + y) % m for n, y, m in zip(a, added, sizes[i % 2])]
    return [spelled(n, u) + spelled(k, len(t) - u) for n, k, t, u in zip(a, b, texts, halves)]


def _cipher(key: FpeKey, decrypt: bool):
    """A function of a text column (null: null) and the column of the one key."""
    tweak, alphabet = key.tweak_hex, key.alphabet

    def run(texts: pd.Series, keys: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(texts), index=texts.index, dtype=object)
        given = texts.notna()
        if given.any():
            out[given] = transform(texts[given].tolist(), bytes(keys.iloc[0]), tweak, alphabet, decrypt)
        return out

    return F.pandas_udf(run, "string")


def _char_class(alphabet: str) -> str:
    """Regex character class body matching exactly the alphabet's characters."""
    return "".join("\\" + c if c in "\\^-[]&" else c for c in alphabet)


def valid_input(x: Column, alphabet: str = DIGITS) -> Column:
    """The text uses only the alphabet and has a length the cipher accepts."""
    lo, hi = length_bounds(len(alphabet))
    ok_chars = F.regexp(x, F.lit(f"^[{_char_class(alphabet)}]*\\z"))
    return ok_chars & F.length(x).between(lo, hi)


class FpeKey:
    """An FF3-1 key and tweak. The key enters Spark as a one-row table, never as query text."""

    def __init__(self, spark: SparkSession, key_hex: str, tweak_hex: str, alphabet: str = DIGITS):
        self.tweak_hex = tweak_hex
        self.alphabet = alphabet
        raw = bytes.fromhex(key_hex)
        if len(raw) not in (16, 24, 32):
            raise ValueError("AES key must be 16, 24 or 32 bytes")
        self.table = spark.createDataFrame([(raw[::-1],)], "revk binary")

    @classmethod
    def from_table(cls, spark: SparkSession, key_table: DataFrame, tweak_hex: str, alphabet: str = DIGITS) -> "FpeKey":
        """Use a one-row table with the key in column ``key`` (binary)."""
        obj = cls.__new__(cls)
        obj.tweak_hex, obj.alphabet = tweak_hex, alphabet
        obj.table = key_table.select(F.unhex(F.array_join(F.reverse(
            F.regexp_extract_all(F.hex("key"), F.lit("(..)"), 1)), "")).alias("revk")).limit(1)
        return obj

    def key_column(self) -> Column:
        return self.table.select("revk").scalar()

    def view(self, name: str) -> str:
        self.table.createOrReplaceTempView(name)
        return name


def _apply(df: DataFrame, col: Column, key: FpeKey, out: str, decrypt: bool) -> DataFrame:
    ship_package(df.sparkSession)
    bound = spread(df).withColumn("_fpe_in", F.when(valid_input(col, key.alphabet), col)).withColumn("_fpe_k", key.key_column())
    return bound.withColumn(out, _cipher(key, decrypt)("_fpe_in", "_fpe_k")).drop("_fpe_in", "_fpe_k")


def encrypt(df: DataFrame, col: Column, key: FpeKey, out: str) -> DataFrame:
    """Add ``out``: the encryption of ``col``; NULL for NULL or input outside the alphabet or length."""
    return _apply(df, col, key, out, decrypt=False)


def decrypt(df: DataFrame, col: Column, key: FpeKey, out: str) -> DataFrame:
    """Add ``out``: the decryption of ``col``; NULL for NULL or invalid input."""
    return _apply(df, col, key, out, decrypt=True)


def register_sql_function(spark: SparkSession, key: FpeKey, name: str = "encrypt", pad_to: int | None = None,
                          decrypt_fn: str | None = None) -> None:
    """Make ``name(s)`` callable from SQL for this session.

    The function body reads the key through a scalar subquery on a temporary view, so the key is in
    neither the query text nor the plan. With ``pad_to``, input is right-padded with spaces to that
    length first (never cut).
    """
    import uuid

    ship_package(spark)
    view = key.view(f"_fpe_key_{uuid.uuid4().hex[:8]}")
    lo, hi = length_bounds(len(key.alphabet))
    cls = _char_class(key.alphabet)
    src = "s" if not pad_to else f"rpad(s, greatest(char_length(s), {int(pad_to)}), ' ')"
    for fn, dec in ((name, False), (decrypt_fn, True)):
        if not fn:
            continue
        inner = f"_{fn}_fpe_{uuid.uuid4().hex[:6]}"
        spark.udf.register(inner, _cipher(key, dec))
        text = src if not dec else "s"
        valid = f"{text} RLIKE {_sql_str('^[' + cls + ']*\\z')} AND char_length({text}) BETWEEN {lo} AND {hi}"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {fn}(s STRING) RETURNS STRING RETURN "
                  f"{inner}(CASE WHEN {valid} THEN {text} END, (SELECT revk FROM {view}))")
