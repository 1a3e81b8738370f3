"""The command line lists every job and runs one."""

from veilstream.__main__ import main


def test_run_writes_result(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    assert main(["run", "top_k_name_totals", "--data", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
