"""Pairs equal a plain count, also in one huge order; forecasts beat last year's months and see no later sales."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from tillroll.operators.pairs import count_pairs
from tillroll.plans import forecast
from tillroll.sources.tables import read_table


def test_pairs_with_one_huge_basket(spark):
    """One basket of 1,500 items beside small ones, with repeats, nulls and a lone item."""
    rows = [("huge", f"p{i:04}") for i in range(1500)] + [(f"o{i}", f"p{(i * k) % 50:04}") for i in range(100) for k in (1, 2, 2, 5)]
    rows += [("alone", "p0001"), ("alone", "p0001"), (None, "p0002"), ("o1", None)]
    baskets: dict[str, set] = {}
    for basket, item in rows:
        if basket and item:
            baskets.setdefault(basket, set()).add(item)
    held = Counter(item for items in baskets.values() for item in items)
    expected = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    got = count_pairs(spark.createDataFrame(rows, "basket string, item string")).collect()
    assert {(r["a"], r["b"]): r["together"] for r in got} == expected and len(got) == len(expected)
    for r in got[:1000]:
        assert (r["with_a"], r["with_b"]) == (held[r["a"]], held[r["b"]])
        assert r["lift"] == pytest.approx(r["together"] * len(baskets) / (held[r["a"]] * held[r["b"]]))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_of_the_past_year(spark, folder):
    rows = forecast.monthly_sales_forecast(spark, table_dir(folder)).collect()
    months = sorted({r["month"] for r in rows})
    assert len(months) == 24 and len(rows) == 24 * len({r["category"] for r in rows})
    assert all(math.isfinite(r["forecast_revenue"]) for r in rows)
    assert all((r["actual_revenue"] is None) == (r["month"] > months[11]) for r in rows)
    lines = read_table(spark, table_dir(folder), "order_lines")
    date = forecast.parse_mixed_dates("order_date", trim=False)
    totals = {(r[0], r[1]): r[2] for r in lines.groupBy("category", F.date_format(date, "yyyy-MM")).agg(F.sum("sales")).collect()}
    error = repeated = 0.0
    for r in rows:
        if r["month"] <= months[11]:
            actual = totals.get((r["category"], r["month"]), 0.0)
            assert r["actual_revenue"] == pytest.approx(actual)
            error += abs(actual - r["forecast_revenue"])
            repeated += abs(actual - totals.get((r["category"], f"{int(r['month'][:4]) - 1}{r['month'][4:]}"), 0.0))
    assert error < repeated


def write_lines(spark, folder, rows):
    spark.createDataFrame(rows, "category string, order_date string, sales double").write.parquet(f"{folder}/order_lines.parquet")
    return {(r["category"], r["month"]): r for r in forecast.monthly_sales_forecast(spark, str(folder)).collect()}


def test_later_sales_change_no_earlier_forecast(spark, tmp_path):
    """Seasons repeat exactly at twice the level; a category without dates or past is there, too."""
    rows = [("a", f"{m}/15/{y}", float(m * (y - 2020))) for y in (2021, 2022, 2023) for m in range(1, 13)]
    rows += [("a", "2023-12-31", None), ("undated", "soon", 5.0), ("young", "12/01/2023", 8.0)]
    before = write_lines(spark, tmp_path / "a", rows)
    after = write_lines(spark, tmp_path / "b", [(c, d, s and s * 1000 if d.endswith("2023") else s) for c, d, s in rows])
    assert len(before) == 3 * 24
    for (category, month), r in before.items():
        if month <= "2023-12":
            assert r["forecast_revenue"] == after[category, month]["forecast_revenue"]
    assert [before["a", f"2023-{m:02}"]["forecast_revenue"] for m in range(1, 13)] == pytest.approx([2.0 * m for m in range(1, 13)])
    assert [before["a", f"2024-{m:02}"]["forecast_revenue"] for m in range(1, 13)] == pytest.approx([3.0 * m for m in range(1, 13)])
    assert before["undated", "2024-05"]["forecast_revenue"] == before["young", "2023-05"]["forecast_revenue"] == 0
    assert before["young", "2024-12"]["forecast_revenue"] == 8.0


def test_forecast_without_dates(spark, tmp_path):
    assert write_lines(spark, tmp_path, [("a", "soon", 1.0)]) == {}
