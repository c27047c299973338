"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from tests.conftest import as_multiset, table_dir
from tillroll.__main__ import jobs, main
from tillroll.plans import sales


def test_run_writes_parquet(spark, tmp_path, capsys):
    out = str(tmp_path / "regions")
    assert main(["run", "sales_by_region", table_dir("sf0.001"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert as_multiset(written.collect()) == as_multiset(sales.sales_by_region(spark, table_dir("sf0.001")).collect())
    assert main(["list"]) == 0
    assert "sales_by_region" in capsys.readouterr().out
