"""Operators on small hand-made frames whose results are worked out by hand."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tillroll.operators import aggregates, cleaning, ranking, selection, subqueries
from tillroll.plans.transactions import store_revenue_from


def test_impute_mean_integers_and_nan(spark):
    ints = spark.createDataFrame([(1,), (2,), (None,)], "x bigint")
    assert [r.x for r in cleaning.impute_mean(ints, ["x"]).collect()] == [1.0, 2.0, 1.5]
    doubles = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),)], "x double")
    assert [r.x for r in cleaning.impute_mean(doubles, ["x"]).collect()] == [1.0, 3.0, 2.0]
    empty = spark.createDataFrame([(None,), (None,)], "x double")
    assert [r.x for r in cleaning.impute_mean(empty, ["x"]).collect()] == [None, None]


def test_impute_mode_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    assert [r.s for r in cleaning.impute_mode(df, ["s"]).collect()] == ["b", "a", "b", "a", "a"]
    blank = spark.createDataFrame([(None,), (None,)], "s string")
    assert [r.s for r in cleaning.impute_mode(blank, ["s"]).collect()] == [None, None]
    case = spark.createDataFrame([("B",), ("b",), ("b",), ("",), ("",), ("",), (None,)], "s string")
    assert cleaning.impute_mode(case, ["s"]).collect()[-1].s == ""


def test_keep_one_per_key_prefers_price_then_city(spark):
    df = spark.createDataFrame(
        [("o1", None, "b"), ("o1", 9.0, "z"), ("o2", 5.0, "b"), ("o2", 5.0, "a"), ("o3", None, "c"), ("o3", None, "a")],
        "order_id string, price double, city string",
    )
    kept = cleaning.keep_one_per_key(df, ["order_id"], [cleaning.largest_first("price"), cleaning.smallest_first("city")])
    assert sorted(kept.collect()) == sorted([("o1", 9.0, "z"), ("o2", 5.0, "a"), ("o3", None, "a")])


def test_fill_and_drop(spark):
    df = spark.createDataFrame([("a", None, ""), (None, 2.0, "x"), ("c", float("nan"), "y")], "status string, price double, u string")
    filled = cleaning.fill_constants(df, {"status": "Unknown", "price": 0.0}).collect()
    assert [r.status for r in filled] == ["a", "Unknown", "c"]
    assert filled[0].price == 0.0 and math.isnan(filled[2].price) and filled[0].u == ""
    assert cleaning.drop_nulls(df).count() == 0
    assert cleaning.drop_nulls(df.where(F.col("status") == "a").fillna({"price": 1.0})).count() == 1


def test_cast_event_time_does_not_fail(spark):
    df = spark.createDataFrame([("a", "not a time"), ("b", "2023-01-02 03:00:00")], "id string, raw_timestamp string")
    out = cleaning.cast_event_time(df)
    assert out.columns == ["id", "event_time"]
    assert [r.event_time is None for r in out.collect()] == [True, False]


def test_monthly_revenue_groups_bad_dates_as_null(spark):
    df = spark.createDataFrame([("3/7/2019", 1.0), ("03/07/2019", 2.0), ("2/30/2019", 4.0), (None, 8.0)], "order_date string, sales double")
    assert aggregates.monthly_revenue(df).collect() == [(None, 12.0), ("2019-03", 3.0)]


def test_single_order_customer(spark):
    df = spark.createDataFrame([("ann", "o1"), ("ann", "o1"), ("ann", "o1"), ("bob", "o2"), ("bob", "o3")], "customer_name string, order_id string")
    assert aggregates.single_order_groups(df).collect() == [("ann", 1)]


def test_filters(spark):
    prices = spark.createDataFrame([(1500.0,), (1500.01,), (float("nan"),), (None,)], "p double")
    assert [r.p for r in selection.filter_above(prices, "p", 1500).collect()] == [1500.01]
    ages = spark.createDataFrame([(a, "Premium") for a in (17, 18, 30, 31, None)] + [(20, "premium")], "age int, subscription string")
    assert sorted(r.age for r in selection.filter_segment(ages).collect()) == [18, 30]
    contacts = spark.createDataFrame([("e", "x"), ("e", ""), ("e", None), (None, "y"), ("e", " ")], "email string, username string")
    assert [r.username for r in selection.valid_contacts(contacts).collect()] == ["x", " "]


def test_group_max_rows_keeps_ties_and_skips_null_values(spark):
    df = spark.createDataFrame(
        [("c1", 5.0, 1), ("c1", 5.0, 2), ("c1", 3.0, 3), ("c2", None, 4), (None, 9.0, 5)],
        "customer_id string, sales double, row_id int",
    )
    assert sorted(r.row_id for r in subqueries.group_max_rows(df).collect()) == [1, 2]


def test_group_max_rows_drops_small_rows_before_the_join(spark, monkeypatch):
    """Groups that share a hash bucket keep all their largest rows, and small rows are dropped without a shuffle."""
    monkeypatch.setattr(subqueries, "BUCKETS", 2)
    rows = [(f"c{i % 7}", float(i // 7 + i % 7 * 10)) for i in range(70)] + [("c6", 69.0), ("c0", None), (None, 99.0), ("n", float("nan")), ("n", 1.0)]
    df = spark.createDataFrame(rows, "customer_id string, sales double")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = subqueries.group_max_rows(df)
        found = sorted((r.customer_id, str(r.sales)) for r in got.collect())
        assert "BroadcastHashJoin" in got._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == sorted([(f"c{i}", str(9.0 + i * 10)) for i in range(7)] + [("c6", "69.0"), ("n", "nan")])



def test_above_average(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (6.0,), (None,)], "sales double")
    assert [r.sales for r in subqueries.above_average_rows(df).collect()] == [6.0]


def test_rank_with_ties_and_nulls(spark):
    df = spark.createDataFrame([("a", 9.0), ("b", 8.0), ("c", 7.0), ("d", 7.0), ("e", 1.0), ("f", None), ("g", None)], "name string, total double")
    ranked = {r.name: r.rank for r in ranking.rank_descending(df, "total", "rank").collect()}
    assert ranked == {"a": 1, "b": 2, "c": 3, "d": 3, "e": 5, "f": 6, "g": 6}
    assert sorted(r.name for r in ranking.rank_descending(df, "total", "rank").where("rank <= 3").collect()) == ["a", "b", "c", "d"]


def test_store_with_only_null_prices_reports_zero(spark):
    df = spark.createDataFrame(
        [("o1", "Tinytown", None), ("o2", "Tinytown", None), ("o2", "Tinytown", None)],
        "order_id string, city string, price double",
    )
    assert [(r.total_revenue, r.order_count) for r in store_revenue_from(df).collect()] == [(0.0, 2)]


def test_store_revenue_rounds_half_up_on_exact_sums(spark):
    df = spark.createDataFrame([("o1", "X", 0.125), ("o2", "X", 0.0)], "order_id string, city string, price double")
    assert store_revenue_from(df).collect()[0].total_revenue == 0.13


def test_distinct_and_dedup_idempotent(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    once = cleaning.dedup_rows(df)
    assert once.count() == 2 and cleaning.dedup_rows(once).count() == 2


def test_projection_helpers(spark):
    df = spark.createDataFrame([("a", 2.0, 1, "x"), ("b", None, 3, "y")], "id string, price double, n bigint, note string")
    assert selection.select_columns(df, ["note", "id"]).columns == ["note", "id"]
    assert selection.select_by_type(df, "numeric").columns == ["price", "n"]
    assert selection.select_by_type(df, "text").columns == ["id", "note"]
    renamed = selection.rename_drop(df, {"n": "count"}, ["note"])
    assert renamed.columns == ["id", "price", "count"]
    totals = selection.line_total(df, "price").collect()
    assert [(r.quantity, r.total_amount) for r in totals] == [(1.5, 3.0), (1.5, None)]


def test_sort_rows_puts_nulls_first_ascending_and_last_descending(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "x int")
    assert [r.x for r in ranking.sort_rows(df, ["x"]).collect()] == [None, 1, 2]
    assert [r.x for r in ranking.sort_rows(df, ["x"], descending=True).collect()] == [2, 1, None]
