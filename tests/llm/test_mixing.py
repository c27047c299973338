"""The mix meets its targets, repeats itself, and shares sizes as a step-by-step calculation does."""

from __future__ import annotations

import pytest

from tillroll.llm import mixing, queries
from tests.conftest import table_dir

DOCS = "doc_id long, text string, source string, text_size long"


def shared(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the total by weight, then cap and share the excess again until none is above."""
    targets, capped = [0.0] * len(sizes), set()
    while True:
        left = sum(sizes) - sum(most * sizes[i] for i in capped)
        open_weight = sum(w for i, w in enumerate(weights) if i not in capped)
        targets = [most * s if i in capped else left * weights[i] / open_weight for i, s in enumerate(sizes)]
        above = {i for i, s in enumerate(sizes) if i not in capped and targets[i] > most * s}
        if not above:
            return targets
        capped |= above


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 50, 1000, 3], [5, 4000, 10, 0, 900], [7]])
def test_targets_match_repeated_sharing(spark, sizes):
    rows = [(f"s{i}", n) for i, n in enumerate(sizes)]
    sources = mixing.cycle_weights(spark.createDataFrame(rows, "source string, source_size long"), (5.0, 2.0, 1.0))
    got = {r["source"]: r["target"] for r in mixing.share_targets(sources, 3.0).collect()}
    expected = shared(sizes, [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sizes))], 3.0)
    assert [got[f"s{i}"] for i in range(len(sizes))] == pytest.approx(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_taken_words_meet_targets(spark, folder):
    rows = queries.source_mix(spark, table_dir(folder)).collect()
    assert rows == queries.source_mix(spark, table_dir(folder)).collect() or sorted(map(str, rows)) == sorted(
        map(str, queries.source_mix(spark, table_dir(folder)).collect())
    )
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
        assert all(r["taken"] <= 3 * r["size"] for r in own)


def test_odd_rows(spark):
    """Null ids, sources and texts, repeated rows and clashing column names keep one row each."""
    rows = [(1, "a b c", "x", 9), (1, "a b c", "x", 9), (None, None, None, 9), (2, "", "x", 9), (3, "d", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.plan_mix(docs, (5.0, 2.0)).collect()
    assert len(plan) == 5
    assert {r["size"] for r in plan if r["source"] is None} == {0, 1}
    repeated = mixing.repeat_documents(docs, (5.0, 2.0))
    assert repeated.columns == docs.columns
    counts = {(r["doc_id"], r["source"]): r["copies"] for r in plan}
    got = [(r["doc_id"], r["source"]) for r in repeated.collect()]
    assert sorted(map(str, got)) == sorted(str((r[0], r[2])) for r in rows for _ in range(counts[r[0], r[2]]))


def test_no_documents(spark):
    assert mixing.plan_mix(spark.createDataFrame([], DOCS), (1.0,)).collect() == []


def test_every_document_has_its_expected_share(spark):
    """Over many seeds, each document is taken about as often as its share says."""
    units = spark.createDataFrame([(i, "s", 10.0 + i % 7, 0.3) for i in range(40)], "id long, source string, mass double, share double")
    taken = [r["id"] for seed in range(40) for r in mixing.settle_shares(units, seed, fan_in=8).where("taken").collect()]
    assert len(taken) / 1600 == pytest.approx(0.3, abs=0.03)
    assert len(set(taken)) >= 38
