"""Time floors are UTC whatever the session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from veilstream.functions.time import floor_ts, utc_date, utc_hour


def test_floors_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.range(1).select(F.timestamp_micros(F.lit(1709337599_999_999)).alias("t"))
            r = df.select(F.unix_micros(utc_hour("t")).alias("h"), F.unix_micros(floor_ts("t", 60)).alias("m"),
                          F.unix_date(utc_date("t")).alias("d")).first()
            results.append((r.h, r.m, r.d))
        assert len(set(results)) == 1
        h, m, d = results[0]
        assert h == 1709334000_000_000 and m == 1709337540_000_000
        assert dt.date(1970, 1, 1) + dt.timedelta(days=d) == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
