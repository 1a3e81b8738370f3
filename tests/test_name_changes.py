"""Name changes by field between versions of the user lookup."""

import os

from veilstream.plans.lookups import lookup_snapshot_diff_by_field, snapshot_changes


def test_fields_add_up_to_the_changed_users(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    changed = {(r["from_snapshot"], r["to_snapshot"]): r["count"] for r in
               snapshot_changes(spark, data_dir).filter("change = 'changed'").groupBy("from_snapshot", "to_snapshot").count().collect()}
    found = {(r["from_snapshot"], r["to_snapshot"]): r["first_only"] + r["last_only"] + r["both"]
             for r in lookup_snapshot_diff_by_field(spark, data_dir).collect()}
    assert changed and {k: n for k, n in found.items() if n} == changed
