"""Neighbours found are exact in score and order, and nearly all true neighbours are found."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import nearest, queries
from tillroll.sources.tables import read_table
from tests.conftest import table_dir


def usable(vector) -> bool:
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector) and any(vector)


def recall(found: list, vectors: dict, queries_: list, wanted: int = 20) -> float:
    """Check scores, ranks and ties; return the share of true neighbours found."""
    ids = np.array(sorted(vectors))
    rows = np.array([vectors[i] for i in ids], dtype=np.float64)
    hits = total = 0
    by_query = {q: sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q) for q in queries_}
    assert {r["query_id"] for r in found} <= set(queries_)
    for q, own in by_query.items():
        scores = rows @ np.array(vectors[q], dtype=np.float64)
        order = [i for i in np.lexsort((ids, -np.round(scores, 12))) if ids[i] != q][:wanted]
        assert [r for r, _, _ in own] == list(range(1, len(own) + 1))
        assert [s for _, _, s in own] == pytest.approx([scores[np.searchsorted(ids, v)] for _, v, _ in own])
        assert own == sorted(own, key=lambda r: (-r[2], r[1]))
        hits += len({v for _, v, _ in own} & set(ids[order].tolist()))
        total += len(order)
    return hits / max(total, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_recall_on_tables(spark, folder):
    table = read_table(spark, table_dir(folder), "embeddings").collect()
    vectors = {r["vec_id"]: r["embedding"] for r in table if usable(r["embedding"])}
    found = queries.nearest_embeddings(spark, table_dir(folder)).collect()
    assert recall(found, vectors, [i for i in vectors if i % 20 == 0]) >= 0.9


def test_lengths_ties_blocks_and_odd_vectors(spark, monkeypatch):
    """Vectors of many lengths, a large group of copies cut into blocks, and unusable rows."""
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 100)
    draw = np.random.default_rng(2)
    vectors = {i: (draw.normal(size=8) * draw.uniform(0.2, 3)).tolist() for i in range(900)}
    vectors |= {i: vectors[7] for i in range(900, 1200)}
    odd = {2000: None, 2001: [0.0] * 8, 2002: [None] * 8, 2003: [float("nan")] * 8, 2004: [float("inf")] * 8, 2005: [1.0], 2006: []}
    rows = [(i, v, "x") for i, v in [*vectors.items(), *odd.items()]]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>, bucket string")
    found = nearest.nearest_vectors(df, F.col("vec_id") % 50 == 0, wanted=5).collect()
    assert recall(found, vectors, [i for i in vectors if i % 50 == 0], 5) >= 0.9


@pytest.mark.parametrize("few", [0, 1_000])
def test_each_number_of_components_is_searched(spark, monkeypatch, few):
    """One vector with a component too many changes nothing for the others, and pairs of another size find each other."""
    monkeypatch.setattr(nearest, "FEW_VECTORS", few)
    draw = np.random.default_rng(5)
    vectors = {i: draw.normal(size=8).tolist() for i in range(300)}
    rows = [*vectors.items(), (1000, [1.0] * 9), (1010, [1.0, 2.0]), (1011, [3.0, 4.0])]
    found = nearest.nearest_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 10 == 0, wanted=5).collect()
    assert recall([r for r in found if r["query_id"] < 1000], vectors, [i for i in vectors if i % 10 == 0], 5) >= (0.9 if few == 0 else 1)
    assert [tuple(r) for r in found if r["query_id"] >= 1000] == [(1010, 1, 1011, 11.0)]


def test_isolated_queries_get_all_wanted(spark, monkeypatch):
    """Queries that point away from all other vectors still find the nearest ones."""
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 700)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 2)
    draw = np.random.default_rng(4)
    vectors = {i: (np.eye(8)[0] + draw.normal(size=8) * 0.05).tolist() for i in range(1, 2000)}
    vectors |= {-i: (-np.eye(8)[0] * i).tolist() for i in range(1, 6)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<double>")
    marked = df.withColumn("is_query", F.col("vec_id") < 0)
    by_tables = nearest.best_found(nearest.search_tables(marked, len(vectors), 5.0, 20, 0.95, 0), 20)
    assert by_tables.where("size(best) = 20").count() < 5
    found = nearest.nearest_vectors(df, F.col("vec_id") < 0).collect()
    assert len(found) == 5 * 20
    assert recall(found, vectors, [-i for i in range(1, 6)]) == 1


def test_few_vectors(spark):
    df = lambda rows: spark.createDataFrame(rows, "vec_id long, vector array<double>")
    assert nearest.nearest_vectors(df([]), F.lit(True)).collect() == []
    assert nearest.nearest_vectors(df([(1, [1.0, 2.0])]), F.lit(True)).collect() == []
    found = nearest.nearest_vectors(df([(1, [1.0, 2.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0])]), F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in sorted(found)] == [(1, 1, 3, 2.0), (1, 2, 2, 1.0)]


@pytest.mark.parametrize("rows", [200, 1500])
def test_repeated_rows_are_one_vector(spark, rows):
    """Thirty copies of the nearest vector take one place; of different vectors with one id, the smallest counts."""
    draw = np.random.default_rng(8)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(draw.normal(size=(rows, 8)))]
    vectors[0][1][0] = 1.0  # so that a smaller first component makes a vector less near
    near = [2 * x for x in vectors[0][1]]
    table = [*vectors, *[(9_000, near)] * 30, (9_001, near), (9_001, [-abs(near[0]) - 1, *near[1:]])]
    found = nearest.nearest_vectors(spark.createDataFrame(table, "vec_id long, vector array<double>"), F.col("vec_id") == 0).collect()
    assert sorted(r["rank"] for r in found) == list(range(1, 21))
    assert len({r["vec_id"] for r in found}) == 20
    assert next(r["vec_id"] for r in found if r["rank"] == 1) == 9_000


def test_memory_of_a_large_bucket_that_all_queries_visit():
    """Products of 3,000 queries and 20,000 vectors, a third of them copies, are never held together."""
    draw = np.random.default_rng(9)
    rows = draw.normal(size=(20_000, 8))
    rows[::3] = rows[0]
    vectors = pa.table({"vec_id": np.arange(20_000), "vector": list(rows), "bucket": pa.array(np.zeros(20_000), pa.int32())})
    queries_ = pa.table({
        "vec_id": np.arange(3_000), "vector": list(rows[:3_000]), "least": np.full(3_000, -np.inf),
        "buckets": pa.array([[0]] * 3_000, pa.list_(pa.int32())),
    })
    tracemalloc.start()
    found = nearest.search_part(vectors, queries_, 5).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 400e6
    assert len(found) == 3_000
    assert found[0]["ids"] == [i for i in np.lexsort((np.arange(20_000), -np.round(rows @ rows[0], 9))) if i != 0][:5]
