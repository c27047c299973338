"""The sales history is deduplicated and sorted by one exchange, with the same rows as before sorting."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.functions.hashing import row_hash
from tillroll.operators.cleaning import dedup_rows
from tillroll.plans import history

LINES = "row_id long, order_id string, order_date string, ship_mode string, ship_date string, region string, city string, category string, sub_category string, sales double, quantity long, discount double"
SHOP = "order_id string, order_date string, region string, city string, product_category string, sub_category string, sale_amount double, quantity long, discount double, price double"


def save_tables(spark, folder: str) -> None:
    line = lambda row_id, mode, ship, sales=5.0, order="o1": (row_id, order, "1/2/2020", mode, ship, "east", " new YORK", "c", "s", sales, 1, 0.0)
    lines = [
        line(1, "x", None), line(1, "x", None), line(1, None, "x"), line(1, "y", None), line(2, "x", None), line(3, "x", None, None), line(3, "x", None, None),
        line(4, "x", "x", 0.0), line(4, "x", "x", -0.0), line(5, "x", "x", float("nan"), None), line(5, "x", "x", float("nan"), None),
    ]
    sent = lambda date, city, price: ("o1", date, "East", city, "c", "s", 5.0, 1, 0.0, price)
    shop = [sent("2020-01-02", "New York", 1.0), sent("1/2/2020", "NEW YORK ", 2.0), sent("01/02/2020", None, 1.0), sent("never", "New York", 1.0), sent(None, "new york", None)]
    spark.createDataFrame(lines, LINES).repartition(3).write.parquet(f"{folder}/order_lines.parquet")
    spark.createDataFrame(shop, SHOP).repartition(3).write.parquet(f"{folder}/shop_transactions.parquet")


def test_repeats_in_the_history(spark, tmp_path):
    """Lines that differ in any column stay, even where they look the same here; nulls and signed zeros are equal."""
    save_tables(spark, str(tmp_path))
    rows = history.combined_sales_history(spark, str(tmp_path), root=f"{tmp_path}/stored").collect()
    found = sorted((r["source"], str(r["order_id"]), str(r["order_date"]), str(r["city"]), str(r["sale_amount"]).lstrip("-")) for r in rows)
    look_alike = [("order_lines", "o1", "2020-01-02", "New York", "5.0")] * 4
    others = [("order_lines", "None", "2020-01-02", "New York", "nan"), ("order_lines", "o1", "2020-01-02", "New York", "None"), ("order_lines", "o1", "2020-01-02", "New York", "0.0")]
    shop = [("shop_transactions", "o1", date, city, "5.0") for date, city in (("2020-01-02", "New York"), ("2020-01-02", "None"), ("None", "New York"))]
    assert found == sorted(look_alike + others + shop)
    assert [str(r["order_date"]) for r in rows] == ["None"] + ["2020-01-02"] * 9 and rows[1]["order_id"] is None


def test_one_exchange_before_the_history_is_stored(spark, tmp_path, monkeypatch):
    save_tables(spark, str(tmp_path))
    plans = []
    keep_plan = lambda df, *args, **options: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df
    monkeypatch.setattr(history, "replace_table", keep_plan)
    history.combined_sales_history(spark, str(tmp_path), root=f"{tmp_path}/stored")
    assert plans[0].count("Exchange ") == plans[0].count("Sort [") == 1


def test_repeats_found_by_sorting(spark):
    values = [None, 0.0, -0.0, float("nan"), 1.0]
    rows = spark.createDataFrame([(a, b, t) for a in values for b in values for t in (None, "", "x")] * 2, "a double, b double, t string")
    plain = lambda df: sorted(str((abs(r["a"]) if r["a"] is not None else None, abs(r["b"]) if r["b"] is not None else None, r["t"])) for r in df.collect())
    assert plain(dedup_rows(rows, sort_by=["t", "a"])) == plain(dedup_rows(rows))
    assert dedup_rows(rows, sort_by=["t", "a"]).columns == rows.columns


def test_row_hash_counts_nulls(spark):
    rows = spark.createDataFrame([(None, "x", 0.0), ("x", None, 0.0), ("x", None, -0.0), ("", "x", 0.0)], "a string, b string, c double")
    first, second, signed, empty = (r[0] for r in rows.coalesce(1).select(row_hash(rows.columns)).collect())
    assert second == signed and len({first, second, empty}) == 3
    assert rows.select(F.xxhash64("a", "b")).distinct().count() < 3


def test_a_large_order_is_sorted_by_several_tasks(spark, tmp_path):
    """The ranges of the last sort can split an order, and the sort needs no exchange of its own."""
    save_tables(spark, str(tmp_path))
    plan = history.combined_sales_history(spark, str(tmp_path), root=f"{tmp_path}/stored")._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange " in line]
    assert len(exchanges) == 1 and "sub_category" in exchanges[0] and "quantity" in exchanges[0]
