"""Expected-result SQL, in DuckDB's dialect, for the queries whose result SQL can state.

Each file in ``expected_sql`` is named after the query it checks and reads the tables as views
under their own names. The test suite runs each one with DuckDB over the same Parquet tables and
compares the result with the Spark query's.
"""

from __future__ import annotations

import os

EXPECTED_SQL_DIR = os.path.join(os.path.dirname(__file__), "expected_sql")


def load_expected_sql(folder: str = EXPECTED_SQL_DIR) -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(folder)):
        if name.endswith(".sql"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
