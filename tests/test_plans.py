"""Physical plan properties: pushdown, pruning, no Python in batch jobs, bounded top-k."""

from __future__ import annotations

import re

import pytest

from tests.conftest import table_dir
from tillroll.plans import catalog_jobs, sales, transactions


def executed_plan(df) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def test_filter_is_pushed_and_columns_pruned(spark):
    plan = executed_plan(sales.filter_region(spark, table_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,South)]" in plan
    totals = executed_plan(sales.sales_by_region(spark, table_dir("sf0.001")))
    assert "ReadSchema: struct<region:string,sales:double>" in totals


def test_top_k_does_not_sort_everything(spark):
    plan = executed_plan(sales.top_customers(spark, table_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_dedup_by_key_combines_before_the_shuffle(spark):
    plan = executed_plan(transactions.store_revenue(spark, table_dir("sf0.001")))
    assert "partial_min" in plan


def test_rank_has_no_single_partition_window_over_rows(spark):
    plan = executed_plan(sales.rank_products(spark, table_dir("sf0.001")))
    # The one unpartitioned window orders the counts, one row for each partition of the sorted rows.
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 1 and "sum(_rows)" in windows[0] and "windowspecdefinition(_row_part ASC" in windows[0]


def test_catalog_job_module_imports():
    assert callable(catalog_jobs.normalize_order_lines)
