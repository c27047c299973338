"""Streaming jobs survive restarts and agree with their batch versions."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import Row
from pyspark.sql import types as T

from tillroll.plans.transactions import store_revenue_from
from tillroll.streaming.store_revenue import CORRECTION_SCHEMA, OrderSurvivors, add_corrections, start_store_revenue, store_totals

RECORDS = T.StructType(
    [T.StructField("order_id", T.StringType()), T.StructField("city", T.StringType()), T.StructField("price", T.DoubleType())]
)


def test_stream_revenue_equals_batch_with_late_better_copies(spark, tmp_path):
    # Made-up records: copies of one order arrive in different batches, some with a better price.
    waves = [
        [("o1", "Alpha", None), ("o2", "Beta", 10.0), ("o3", "alpha", 5.0)],
        [("o1", "Alpha", 7.5), ("o2", "Gamma", 10.0), ("o4", "Beta", None)],
        [("o1", "Beta", 7.5), ("o2", "Beta", 12.25), ("o3", "alpha", 5.0), ("o5", "Delta", 0.005)],
    ]
    incoming, output, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    everything = []
    for rows in waves:
        everything += rows
        spark.createDataFrame(rows, RECORDS).coalesce(1).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(RECORDS).parquet(incoming)
        start_store_revenue(stream, output, checkpoint).awaitTermination()
        batch = store_revenue_from(spark.createDataFrame(everything, RECORDS))
        assert sorted(store_totals(spark, output).collect()) == sorted(batch.collect())


def test_stream_revenue_of_odd_records(spark, tmp_path):
    """NaN prices and null cities, in either order of arrival, give what the batch job gives."""
    nan = float("nan")
    rows = [("o1", "Alpha", nan), ("o1", "Alpha", 5.0), ("o2", None, 3.0), ("o2", "Beta", 3.0), ("o3", None, None)]
    batch = sorted(store_revenue_from(spark.createDataFrame(rows, RECORDS)).collect(), key=str)
    for name, order in (("up", rows), ("down", rows[::-1])):
        for row in order:
            spark.createDataFrame([row], RECORDS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}/in")
        stream = spark.readStream.schema(RECORDS).option("maxFilesPerTrigger", 3).parquet(f"{tmp_path}/{name}/in")
        start_store_revenue(stream, f"{tmp_path}/{name}/out", f"{tmp_path}/{name}/cp").awaitTermination()
        assert sorted(store_totals(spark, f"{tmp_path}/{name}/out").collect(), key=str) == batch


def test_replayed_batch_counts_once(spark, tmp_path):
    output = str(tmp_path / "out")
    batches = [[("S1", 10.0, 1), ("S2", 4.5, 1)], [("S1", -10.0, -1), ("S2", 12.25, 1)], [("S3", 0.005, 1)]]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            add_corrections(spark.createDataFrame(rows, CORRECTION_SCHEMA), batch_id, output)
    assert [tuple(r) for r in store_totals(spark, output).collect()] == [("S2", 16.75, 2), ("S3", 0.01, 1)]


def test_orders_of_a_group_share_one_read_and_one_write_of_state():
    calls, state = [], [None]

    class Value:
        def get(self):
            calls.append("get")
            return state[0]

        def update(self, value):
            calls.append("update")
            state[0] = value

    class Handle:
        def getValueState(self, name, schema):
            return Value()

    processor = OrderSurvivors()
    processor.init(Handle())
    # Made-up records of 1,000 orders and one without an ID.
    row = lambda order, price: Row(order_id=order, price=price, city="Alpha", store_id="STORE_1")
    first = list(processor.handleInputRows((0,), iter([row(f"o{i}", 1.0) for i in range(1000)] + [row(None, 2.0)]), None))
    assert len(first) == 1001 and calls == ["get", "update"]
    later = [tuple(r) for r in processor.handleInputRows((0,), iter([row("o5", 3.0), row("o6", 0.5), row(None, 2.0)]), None)]
    assert later == [("STORE_1", -1.0, -1), ("STORE_1", 3.0, 1)]
    assert list(processor.handleInputRows((0,), iter([row("o5", 3.0)]), None)) == []
    assert calls == ["get", "update"] * 2 + ["get"]
