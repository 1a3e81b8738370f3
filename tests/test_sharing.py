"""Copies for sharing and exchanged keys: no clear text is stored, and the right key restores all of it."""

import json

from pyspark.sql import functions as F

from veilstream.functions.tokens import KeyRing
from veilstream.operators import privacy as P
from veilstream.operators import validate as V
from veilstream.plans import enrichment as EN
from veilstream.plans import privacy as PP


def test_rotated_tokens_open_under_the_new_key_only(spark, odd, tmp_path):
    paths = [str(tmp_path / name) for name in ("old", "new")]
    old, new = (KeyRing.create(spark, p) for p in paths)
    masked = PP.deidentify_texts(spark, odd, old, str(tmp_path / "masked"))
    rotated = PP.token_key_rotation(spark, odd, *paths, masked_dir=str(tmp_path / "masked"))
    texts = spark.read.parquet(f"{odd}/free_text.parquet").select("text_id", "body")
    restored = P.reidentify(rotated, new).select("text_id", "body")
    assert restored.exceptAll(texts).isEmpty() and texts.exceptAll(restored).isEmpty()
    assert P.reidentify(rotated, old).select("text_id", "body").exceptAll(rotated.select("text_id", "body")).isEmpty()
    counts = (rotated.join(masked.select("text_id", "n_email", "n_name", P.count_tokens(F.col("body")).alias("n")).distinct(), "text_id"))
    assert counts.filter("n_rotated <> n_email + n_name or n_rotated + n_left <> n").isEmpty()
    assert rotated.filter("n_rotated > 0").count() > 0 and rotated.filter("n_left > 0").count() > 0


def test_shared_copies_join_and_hide_all_names(spark, odd, tmp_path):
    secret = str(tmp_path / "key")
    keys = KeyRing.create(spark, secret)
    shared = PP.share_deidentified_events(spark, odd, secret, str(tmp_path / "out"))
    messages = spark.read.parquet(f"{odd}/messages.parquet")
    valid = V.tag_messages(V.first_deliveries(messages)).filter("status = 'ok'")
    clear = {r.msg_id: json.loads(r.payload) for r in valid.select("msg_id", "payload").collect()}
    known = {r.msg_id: r.matched for r in EN.enrich_table_batch(spark, odd).collect()}
    restored = {r.msg_id: r for r in P.reidentify(shared.withColumn("hidden", F.col("payload")), keys, "payload").collect()}
    assert set(restored) == set(clear)
    for msg_id, fields in clear.items():
        hidden, opened = json.loads(restored[msg_id].hidden), json.loads(restored[msg_id].payload)
        personal = {k for k in PP.PERSONAL_FIELDS if fields.get(k) is not None}
        assert restored[msg_id].n_fields == len(personal) and restored[msg_id].known == known.get(msg_id)
        assert all(hidden[k].startswith("🔒DLP🔒(") for k in personal)
        assert opened == {k: v if k not in personal or isinstance(v, str) else json.dumps(v, separators=(",", ":")) for k, v in fields.items()}
