import math


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same_rows(spark_df, expected_records, columns=None):
    columns = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    exp = rows_of(expected_records, columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    assert got == exp
