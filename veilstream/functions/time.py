"""Time bucketing that does not depend on the session time zone.

All floors are computed on microseconds since the Unix epoch, so buckets, hours and dates are UTC
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def floor_ts(ts: Column | str, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    step = F.lit(seconds * MICROS).cast("bigint")
    return F.timestamp_micros(us - F.pmod(us, step))


def utc_hour(ts: Column | str) -> Column:
    return floor_ts(ts, 3600)


def utc_date(ts: Column | str) -> Column:
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    day = F.lit(86400 * MICROS).cast("bigint")
    return F.date_from_unix_date(((us - F.pmod(us, day)) / day).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference in seconds (fractional) between two timestamps."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(float(MICROS))
