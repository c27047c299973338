"""Data survives odd files and odd fractions: late files, reordered headers, line breaks, half units."""

from __future__ import annotations

import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.text import capitalize_words
from tillroll.operators.aggregates import round_ratio
from tillroll.operators.cleaning import impute_mode
from tillroll.plans import order_reports, price_history, sales
from tillroll.sources.catalog import create_table_as, replace_table
from tillroll.sources.files import validated_copy
from tillroll.sources.tables import read_table
from tests.conftest import duck_over, table_dir


def test_copy_keeps_line_breaks_and_refuses_other_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name\n1,"two\nlines"\n2,x\n')
    report = validated_copy(spark, str(tmp_path), ["a.csv"], str(tmp_path / "good")).collect()
    assert [r["copied_rows"] for r in report] == [2]
    (tmp_path / "b.csv").write_text("name,id\ny,3\n")
    with pytest.raises(Exception, match="(?i)header"):
        validated_copy(spark, str(tmp_path), ["a.csv", "b.csv"], str(tmp_path / "bad")).collect()
    assert not (tmp_path / "bad").exists()


@pytest.mark.parametrize(
    ("total", "parts", "digits", "expected"),
    [("199", "40000", 2, 0.0), ("1234496", "10000000", 4, 0.1234), ("-199", "40000", 2, 0.0), ("1", "200", 2, 0.01), ("-1", "200", 2, -0.01), ("7", "0", 2, None), ("10", "4", 1, 2.5)],
)
def test_ratios_are_rounded_once(spark, total, parts, digits, expected):
    row = spark.range(1).select(round_ratio(F.lit(Decimal(total)).cast("decimal(38,6)"), F.lit(Decimal(parts)).cast("decimal(38,6)"), digits))
    assert row.first()[0] == expected


def test_capitals_are_stable(spark):
    once = capitalize_words(F.lit("ßa éCOLE x"))
    assert spark.range(1).select(once, capitalize_words(once)).first()[:] == ("ßa École X", "ßa École X")


def test_table_is_rebuilt_from_itself(spark, tmp_path):
    replace_table(spark.range(3), "rebuilt", root=str(tmp_path))
    create_table_as(spark, "rebuilt", "SELECT id + 1 AS id FROM rebuilt", root=str(tmp_path))
    with pytest.raises(Exception):
        create_table_as(spark, "rebuilt", "SELECT raise_error('stop') AS id FROM rebuilt", root=str(tmp_path))
    assert sorted(r["id"] for r in spark.table("rebuilt").collect()) == [1, 2, 3]


def test_table_is_switched_in_one_step(spark, tmp_path, monkeypatch):
    """Rebuilding a table with the same columns never drops it; other columns replace it."""
    replace_table(spark.range(3), "switched", root=str(tmp_path))
    run, statements = type(spark).sql, []
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *rest, **more: statements.append(text) or run(self, text, *rest, **more))
    held = spark.table("switched")
    assert replace_table(spark.range(5), "switched", root=str(tmp_path)).count() == 5
    assert not any(text.startswith(("DROP", "CREATE")) for text in statements)
    assert held.count() == 3
    assert replace_table(spark.range(2).toDF("other"), "switched", root=str(tmp_path)).columns == ["other"]


def test_only_null_sales_are_missing(spark, tmp_path):
    """NaN sales are a value: they are not counted as missing and not set aside."""
    lines = read_table(spark, table_dir("sf0.001"), "order_lines").where("sales is not null").limit(3)
    sales_of = lambda value: lines.withColumn("sales", F.lit(value).cast("double"))
    sales_of(float("nan")).union(sales_of(None).withColumn("row_id", F.col("row_id") + 10**9)).write.parquet(f"{tmp_path}/order_lines.parquet")
    assert sales.order_lines_quality_report(spark, str(tmp_path)).first().missing_sales == 3
    cleaned = order_reports.clean_order_lines(spark, str(tmp_path), str(tmp_path / "tables"))
    assert not cleaned.where("isnan(sales) and quarantined and order_date is not null").count()
    assert cleaned.where("sales is null and quarantined").count() == cleaned.where("sales is null").count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_changes_add_up(spark, folder):
    """Per listing, the changes add up to its last price minus its first."""
    prices = {}
    rows = {tuple(r) for r in read_table(spark, table_dir(folder), "listing_scrapes").collect()}
    for scrape_id, listing, at, text, _ in sorted(rows, key=lambda r: (r[2], r[0])):
        try:
            price = float((text or "").replace('"', "").replace("₹", "").replace(",", "").strip())
            prices.setdefault(listing, []).append(price)
        except ValueError:
            continue
    got = price_history.listing_price_drift(spark, table_dir(folder)).groupBy("listing_id").agg(F.sum("price_change").alias("d"), F.count("*").alias("n"))
    expected = {k: (len(v) - 1, round(v[-1] - v[0], 4)) for k, v in prices.items() if len(v) > 1}
    assert {r["listing_id"]: (r["n"], round(r["d"], 4) + 0.0) for r in got.collect()} == expected


def test_clean_lines_and_order_values(spark, tmp_path):
    base = table_dir("odd")
    lines = read_table(spark, base, "order_lines")
    cleaned = order_reports.clean_order_lines(spark, base, str(tmp_path))
    assert cleaned.count() == lines.distinct().count()
    assert spark.table("quarantined_lines").count() == cleaned.where("quarantined").count() > 0
    order_reports.add_order_values(spark, lines.where("row_id % 3 = 0"), str(tmp_path), first=True)
    stored = order_reports.add_order_values(spark, lines.where("row_id % 3 <> 0"), str(tmp_path))
    sql = "SELECT order_id, COUNT(*), SUM(quantity), CAST(SUM(CAST(sales AS DECIMAL(30,6))) AS DOUBLE) FROM order_lines GROUP BY 1"
    got = {tuple(r)[:4] for r in order_reports.order_values(stored).collect()}
    assert got == set(duck_over(base).execute(sql).fetchall())


def test_mode_fills_only_columns_with_gaps(spark):
    rows = [("a", "x", None), ("b", None, None), ("c", "y", None), ("d", "y", None)]
    df = spark.createDataFrame(rows, "full string, gaps string, empty string")
    assert sorted(map(tuple, impute_mode(df).collect())) == [("a", "x", None), ("b", "y", None), ("c", "y", None), ("d", "y", None)]
    assert impute_mode(df.select("full")).count() == 4
