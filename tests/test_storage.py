"""Atomically replaced tables: numbered versions, latest wins, merge by key."""

from veilstream.storage import VersionedTable


def test_versions_and_merge(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    assert t.versions() == [] and t.latest_path() is None
    t.replace(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    t.merge(spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string"), keys=["k"])
    assert t.versions() == [1, 2]
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, "a"), (2, "B"), (3, "c")]
    t.merge(spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string"), keys=["k"])
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, "a"), (2, "B"), (3, "c")]
