"""Store revenue kept up to date while transaction records stream in.

The batch job keeps, per order ID, the record with the largest price (null
prices last, then the smallest raw city) and sums surviving prices per store.
Streaming, a later copy of an order can replace the survivor chosen earlier,
so the job works with corrections:

1. Records are grouped by a hash of their order ID and fed to a stateful
   processor (``transformWithState``).  The state of a group are the current
   survivors of its orders, read and written at once, as each call on the
   state costs more than thousands of orders do.  When a batch brings a better
   record, the processor retracts the price of the old survivor from its store
   and adds the new one; a record that does not win changes nothing.  Rows are
   folded one at a time, so an order with very many copies never has to fit in
   memory.
2. ``foreachBatch`` adds the corrections to the totals of the batch before and
   writes the new totals (one row per store) to ``totals/<batch>``, replacing
   that folder if the batch is replayed after a failure.  Replays therefore
   never count twice, and a batch costs the same however long the job has run.
3. The published report is written after each batch to ``latest/``.

Prices are summed as exact decimals, so the totals do not depend on arrival
order or batch sizes.  Order state lives in the RocksDB state store of the
checkpoint, which keeps large state on local disk and checkpoints it
incrementally.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tillroll.functions.hashing import hash_bucket

STORES = 10
#: Groups of orders that share a state; a checkpoint holds for one number of them.
ORDER_GROUPS = 4096
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

CORRECTION_SCHEMA = "store_id string, price double, orders bigint"
SURVIVORS_SCHEMA = "orders string"
TOTALS_SCHEMA = "store_id string, revenue decimal(38,6), orders bigint"
REPORT_SCHEMA = "store_id string, total_revenue double, order_count bigint"

# The processor runs in Python workers.  Pickling this module by value ships
# it with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _preference(record: tuple) -> tuple:
    """Sort key of (has_price, price, city, store): the preferred record of an order comes first.

    That is the largest price, NaN after all numbers and null last, then the smallest city, null
    last.
    """
    has_price, price, city, _ = record
    is_nan = has_price and math.isnan(price)
    return not has_price, is_nan, 0.0 if is_nan or not has_price else -price, city is None, city or ""


def _amount(record: tuple) -> float:
    """What a record adds to its store's revenue; prices that aren't finite add nothing."""
    return record[1] if record[0] and math.isfinite(record[1]) else 0.0


class OrderSurvivors(StatefulProcessor):
    """Keeps the surviving record of each order of a group and emits store corrections when some change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.survivors = handle.getValueState("survivors", SURVIVORS_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        best: dict[str | None, tuple] = {}
        for row in rows:
            record = (row.price is not None, row.price, row.city, row.store_id)
            if row.order_id not in best or _preference(record) < _preference(best[row.order_id]):
                best[row.order_id] = record
        state = self.survivors.get()
        held = {order: record for order, *record in json.loads(state[0])} if state is not None else {}
        changes = []
        for order, record in best.items():
            old = held.get(order)
            if old is not None and _preference(old) <= _preference(record):
                continue
            held[order] = record
            if old is not None:
                changes.append(Row(store_id=old[3], price=-_amount(old), orders=-1))
            changes.append(Row(store_id=record[3], price=_amount(record), orders=1))
        if changes:
            self.survivors.update((json.dumps([(order, *record) for order, record in held.items()]),))
        yield from changes

    def close(self) -> None:
        pass


def store_corrections(records: DataFrame, stores: int = STORES) -> DataFrame:
    """Per-order survivor changes of a stream of transaction records, as store corrections."""
    group = F.pmod(F.xxhash64("order_id"), F.lit(ORDER_GROUPS)).alias("order_group")
    keyed = records.select(group, "order_id", "price", "city", hash_bucket("city", stores, "STORE_").alias("store_id"))
    return keyed.groupBy("order_group").transformWithState(
        OrderSurvivors(), outputStructType=CORRECTION_SCHEMA, outputMode="Append", timeMode="None"
    )


def add_corrections(corrections: DataFrame, batch_id: int, output: str) -> None:
    """Write the totals after a batch and publish them; running a batch again changes nothing more."""
    spark, folder = corrections.sparkSession, f"{output}/totals/{batch_id}"
    changes = corrections.select("store_id", F.col("price").cast("decimal(30,6)").alias("revenue"), "orders")
    if batch_id:
        changes = changes.union(spark.read.schema(TOTALS_SCHEMA).parquet(f"{output}/totals/{batch_id - 1}"))
    totals = changes.groupBy("store_id").agg(
        F.sum("revenue").cast("decimal(38,6)").alias("revenue"), F.sum("orders").cast("bigint").alias("orders")
    )
    totals.write.mode("overwrite").parquet(folder)
    report = spark.read.schema(TOTALS_SCHEMA).parquet(folder).where("orders > 0")
    report.select(
        "store_id", F.round("revenue", 2).cast("double").alias("total_revenue"), F.col("orders").alias("order_count")
    ).write.mode("overwrite").parquet(f"{output}/latest")


def start_store_revenue(
    records: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Start the streaming store revenue job over a stream of transaction records.

    The session's state store provider is switched to RocksDB, which the
    stateful processor requires; the choice is recorded in the checkpoint.
    """
    spark = records.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    writer = (
        store_corrections(records)
        .writeStream.foreachBatch(lambda corrections, batch_id: add_corrections(corrections, batch_id, output))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def store_totals(spark: SparkSession, output: str) -> DataFrame:
    """Revenue and order count per store after the last finished batch."""
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{output}/latest").orderBy(F.col("total_revenue").desc())
