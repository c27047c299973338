"""Only lines of IDs with conflicting attributes are counted."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.plans import history


def test_lines_without_conflict_are_left_out(spark):
    """Nulls and values that are equal once tidied are no conflict; a null ID can have one."""
    rows = [("a", "x", "East"), ("a", None, "EAST"), ("b", "x", "East"), ("b", "y", "East"), (None, "x", "East"), (None, "x", "West"), ("c", None, "East")]
    lines = spark.createDataFrame(rows, "customer_id string, city string, region string")
    found = history._lines_in_conflict(lines, {"region": F.lower("region")}, "customer_id", ("city", "region"))
    assert found.columns == lines.columns
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, (r for r in rows if r[0] in ("b", None))))
