"""The distributed rank and numbering agree with a plain single-window computation.

Inputs are random with many ties, nulls and one group holding a third of the
rows; numbers of partitions differ so that groups and ties run on over many of them.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import ranking
from tillroll.operators.joins import measured_side


def random_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{rng.randint(0, 30)}")
        value = None if rng.random() < 0.08 else float(rng.choice([1, 2, 2, 3, 5, 8, 8, 8, 13]) * rng.randint(1, 4))
        rows.append((group, value, i // 2))
    return rows


@pytest.fixture
def split(spark):
    """Sorts into the given number of partitions, however small they are."""
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield lambda parts: spark.conf.set("spark.sql.shuffle.partitions", parts)
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("parts", [2, 5, 32])
def test_rank_descending_matches_window_rank(spark, split, seed, parts):
    split(parts)
    df = spark.createDataFrame(random_rows(seed), "g string, v double, row_id int")
    got = ranking.rank_descending(df, "v", "r")
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("parts", [3, 32])
def test_number_within_groups_matches_row_number(spark, split, seed, parts):
    split(parts)
    df = spark.createDataFrame(random_rows(seed), "g string, v double, row_id int")
    got = ranking.number_within_groups(df, "g", "v", "row_id", "n")
    window = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("row_id").asc())
    want = df.withColumn("n", F.row_number().over(window))
    # Rows equal in (g, v, row_id) may swap numbers, so compare the numbers each such row set gets.
    def keyed(frame):
        return sorted(
            frame.groupBy("g", "v", "row_id").agg(F.sort_array(F.collect_list("n")).alias("ns")).collect(), key=str
        )
    assert keyed(got) == keyed(want)


def test_top_k_and_tail(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(50)], "row_id int, v double")
    assert [r.row_id for r in ranking.head_rows(df, "row_id", 5).collect()] == [0, 1, 2, 3, 4]
    assert [r.row_id for r in ranking.tail_rows(df, "row_id", 5).collect()] == [45, 46, 47, 48, 49]
    top = ranking.top_k(df, [F.col("v").desc(), F.col("row_id").asc()], 3).collect()
    assert [r.row_id for r in top] == [6, 13, 20]


def test_hot_group_with_one_value_is_split(spark, split):
    split(8)
    rows = [("hot", 5.0, i) for i in range(300)] + [("hot", None, 1000 + i) for i in range(20)]
    rows += [(f"g{i % 7}", float(i % 3), 2000 + i) for i in range(80)] + [(None, 1.0, 5000), (None, 1.0, 5000)]
    df = spark.createDataFrame(rows, "g string, v double, row_id int")
    got = ranking.number_within_groups(df, "g", "v", "row_id", "n").persist()
    window = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("row_id").asc())
    want = df.withColumn("n", F.row_number().over(window))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    hot = got.where("g = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    assert len(hot) >= 5 and max(r["count"] for r in hot) <= 100
    got.unpersist()


def test_measured_side(spark):
    """Long values count with their length, nulls and nested values do not fail."""
    rows = [("x" * 1000, [b"y" * 500, None], {"a": "b"}, (None, 1)), (None, None, None, None)]
    side = spark.createDataFrame(rows, "t string, l array<binary>, m map<string, string>, s struct<a: string, b: int>")
    hinted = lambda most: "broadcast" in measured_side(side, most)._jdf.queryExecution().analyzed().toString()
    assert hinted(2000) and not hinted(1500)
    assert measured_side(side, 1500).count() == measured_side(side.limit(0)).count() + 2


@pytest.mark.parametrize("k", [1, 2, 3, 5, 9])
def test_top_ranked_agrees_with_full_ranking(spark, k):
    values = [5.0, 5.0, 3.0, 3.0, 3.0, 1.0, None, None]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v double")
    expected = [(i, v, 1 + sum(w is not None and (v is None or w > v) for w in values)) for i, v in enumerate(values)]
    assert sorted(map(tuple, ranking.top_ranked(df, "v", k).collect())) == [row for row in expected if row[2] <= k]
