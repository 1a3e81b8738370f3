"""The gender model: held-out accuracy and the shape of its predictions."""

from pyspark.sql import functions as F

from veilstream.plans import analytics as AN


def test_held_out_accuracy(spark, sf001):
    assert AN.gender_model_accuracy(spark, sf001) >= 0.70


def test_predictions_for_unanswered_names(spark, sf001):
    out = AN.infer_gender_for_unanswered_names(spark, sf001)
    rows = out.collect()
    assert rows and len(rows) == out.select("first_name").distinct().count()
    assert all(r.gender in ("male", "female") and 0.5 <= r.probability <= 1.0 for r in rows)
    replies = AN.read_table(spark, sf001, "name_service")
    answered = replies.filter((F.col("status") == 200) & F.col("gender").isNotNull()).select(F.col("name").alias("first_name"))
    assert out.join(answered, "first_name").count() == 0
