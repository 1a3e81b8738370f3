"""Format-preserving encryption: published vectors, round trips, format and rejection rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from veilstream.functions import ff3
from veilstream.plans import privacy as PV

# Published FF3 (NIST sample) and FF3-1 vectors: key, tweak, plain text, cipher text.
VECTORS = [
    ("EF4359D8D580AA4F7F036D6F04FC6A94", "D8E7920AFA330A73", "890121234567890000", "750918814058654607"),
    ("2DE79D232DF5585D68CE47882AE256D6", "CBD09280979564", "3992520240", "8901801106"),
]


@pytest.mark.parametrize("key,tweak,pt,ct", VECTORS)
def test_known_answers(spark, key, tweak, pt, ct):
    k = ff3.FpeKey(spark, key, tweak)
    df = ff3.encrypt(spark.createDataFrame([(pt,)], "x string"), F.col("x"), k, "c")
    df = ff3.decrypt(df, F.col("c"), k, "p")
    r = df.first()
    assert (r.c, r.p) == (ct, pt)


@pytest.mark.parametrize("length,block", [(16, "69c4e0d86a7b0430d8cdb78070b4c55a"), (24, "dda97ca4864cdfe06eaf70a0ec0d7191"),
                                          (32, "8ea2b7ca516745bfeafc49904b496089")])
def test_published_aes_blocks(length, block):
    plain = np.frombuffer(bytes.fromhex("00112233445566778899aabbccddeeff") * 2, np.uint8).reshape(2, 16)
    assert ff3.aes_blocks(plain, bytes(range(length))).tobytes().hex() == block * 2


def test_lengths_and_rejections(spark):
    k = PV.card_key(spark)
    rows = [("12345",), ("123456",), ("9" * 56,), ("9" * 57,), ("1234 5678",), (None,), ("",)]
    out = ff3.encrypt(spark.createDataFrame(rows, "x string"), F.col("x"), k, "c")
    out = ff3.decrypt(out, F.col("c"), k, "p").collect()
    got = {r.x: (r.c, r.p) for r in out}
    assert got["12345"] == (None, None) and got["9" * 57] == (None, None) and got["1234 5678"] == (None, None)
    assert got[None] == (None, None) and got[""] == (None, None)
    for x in ("123456", "9" * 56):
        c, p = got[x]
        assert p == x and len(c) == len(x) and c.isdigit() and c != x


def test_card_tokens(spark, sf001):
    enc = PV.encrypt_format_preserving(spark, sf001)
    dec = PV.decrypt_format_preserving(spark, sf001)
    src = PV.holders(spark, sf001).select("holder_id", "card_no")
    j = src.join(enc, "holder_id").join(dec.withColumnRenamed("card_no", "back"), "holder_id").collect()
    for r in j:
        if r.card_no is None:
            assert r.card_token is None and not r.rejected
        elif r.rejected:
            assert r.card_token is None and not (r.card_no.isdigit() and 6 <= len(r.card_no) <= 56)
        else:
            assert r.back == r.card_no and len(r.card_token) == len(r.card_no) and r.card_token.isdigit()
    toks = [r.card_token for r in j if r.card_token]
    assert len(set(toks)) == len({r.card_no for r in j if r.card_token})


def test_sql_function_matches_column_function(spark, sf001):
    a = {r.holder_id: r.token for r in PV.sql_encrypt_function(spark, sf001).collect()}
    b = {r.holder_id: r.card_token for r in PV.encrypt_format_preserving(spark, sf001).collect()}
    assert a == b
    plan = spark.sql("SELECT encrypt(card_no) FROM account_holders")._jdf.queryExecution().toString()
    assert "2DE79D232DF5585D68CE47882AE256D6".lower() not in plan.lower()


def test_sample_transform(spark, sf001, tmp_path):
    from veilstream.plans.sql_jobs import sql_transform_encrypt_job
    dst = str(tmp_path / "out")
    out = sql_transform_encrypt_job(spark, sf001, destination=dst).collect()
    src = PV.holders(spark, sf001).collect()
    assert len(out) == len(src)
    again = sql_transform_encrypt_job(spark, sf001, destination=dst).count()
    assert again == 2 * len(src)
    names = [r.name for r in out if r.name is not None]
    assert names and all(" - " in n for n in names)
    k = ff3.FpeKey(spark, PV.SAMPLE_FPE_KEY, PV.SAMPLE_FPE_TWEAK, ff3.NAME_ALPHABET)
    ff3.register_sql_function(spark, k, "enc_name", pad_to=6, decrypt_fn="dec_name")
    r = spark.sql("SELECT enc_name('Ann') e, dec_name(enc_name('Ann')) d, enc_name('Zoë') bad").first()
    assert r.d == "Ann   " and len(r.e) == 6 and r.bad is None


def test_name_encryption_round_trip_on_holders(spark, odd):
    k = ff3.FpeKey(spark, PV.SAMPLE_FPE_KEY, PV.SAMPLE_FPE_TWEAK, ff3.NAME_ALPHABET)
    ff3.register_sql_function(spark, k, "enc_first", pad_to=6, decrypt_fn="dec_first")
    PV.holders(spark, odd).createOrReplaceTempView("holders_odd")
    rows = spark.sql("SELECT first_name, enc_first(first_name) AS e, dec_first(enc_first(first_name)) AS d "
                     "FROM holders_odd").collect()
    seen = {}
    for r in rows:
        if r.first_name is None:
            assert r.e is None
            continue
        padded = r.first_name + " " * max(0, 6 - len(r.first_name))
        if r.e is None:
            assert any(c not in ff3.NAME_ALPHABET for c in padded) or len(padded) > ff3.length_bounds(len(ff3.NAME_ALPHABET))[1]
            continue
        assert r.d == padded and len(r.e) == len(padded) and all(c in ff3.NAME_ALPHABET for c in r.e)
        assert seen.setdefault(r.first_name, r.e) == r.e
    assert len(set(seen.values())) == len(seen)
