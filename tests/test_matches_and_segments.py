"""Matches equal a comparison of all pairs; segments are as good as a plain k-means with many starts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.conftest import table_dir
from tillroll.operators.similarity import best_matches, word_set
from tillroll.plans import segments
from tillroll.sources.tables import read_table


@pytest.mark.parametrize("least", [0.5, 0.7, 1.0])
def test_best_matches_of_random_texts(spark, least):
    draw = random.Random(4)
    text = lambda: draw.choice([" ", ", ", "-"]).join(draw.choice("a b C d é f 10 h i j".split()) for _ in range(draw.randrange(0, 8)))
    texts, choices = [None, "!", *(text() for _ in range(150))], [None, "", *(text() for _ in range(150))]
    words = lambda t: frozenset(w.lower() for w in re.findall(r"\w+", t or ""))
    expected = {}
    for t in filter(None, map(words, texts)):
        near = min(((-len(t & words(c)) / len(t | words(c)), c) for c in choices if words(c)))
        if -near[0] >= least:
            expected[t] = (near[1], -near[0])
    frame = lambda rows: spark.createDataFrame([(r,) for r in rows], "text string")
    got = best_matches(frame(texts), frame(choices), least).collect()
    assert {frozenset(r["words"]): (r["match"], r["similarity"]) for r in got} == expected and len(got) == len(expected)


def test_words_of_a_text(spark):
    row = spark.createDataFrame([("Rosé-Gold ROSÉ x2 ½ 日本_x2",)], "t string").select(word_set("t")).first()
    assert row[0] == ["gold", "rosé", "x2", "日本"]


def plain_k_means(points: np.ndarray, k: int, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(60):
        apart = ((points[:, None] - centres) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        centres = np.array([points[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(k)])
    return ((points - centres[own]) ** 2).sum()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments(spark, folder):
    lines = set(map(tuple, read_table(spark, table_dir(folder), "order_lines").select("customer_id", "sub_category", "row_id").collect()))
    kinds = sorted({kind for _, kind, _ in lines})
    shares = {customer: np.zeros(len(kinds)) for customer, _, _ in lines}
    for customer, kind, _ in lines:
        shares[customer][kinds.index(kind)] += 1
    rows = segments.customer_segments(spark, table_dir(folder)).collect()
    assert len(rows) == len(shares) and {r["customer_id"] for r in rows} == shares.keys()
    points = np.array([shares[r["customer_id"]] / shares[r["customer_id"]].sum() for r in rows])
    own = np.array([r["segment"] for r in rows])
    assert set(own) == {1, 2, 3, 4, 5}
    centres = np.array([points[own == i].mean(axis=0) for i in range(1, 6)])
    apart = np.sqrt(((points[:, None] - centres) ** 2).sum(axis=2))
    distance = np.array([r["distance"] for r in rows])
    assert distance == pytest.approx(apart[np.arange(len(rows)), own - 1])
    assert (distance <= apart.min(axis=1) + 1e-9).mean() >= 0.99
    assert (distance**2).sum() <= 1.05 * min(plain_k_means(points, 5, seed) for seed in range(60))
    seen = {}
    assert all(seen.setdefault(p.tobytes(), s) == s for p, s in zip(points, own))


def test_fewer_profiles_than_segments(spark, tmp_path):
    rows = [("a", "x", 1), ("a", "x", 2), ("b", "x", 3), ("c", None, 4)]
    spark.createDataFrame(rows, "customer_id string, sub_category string, row_id int").write.parquet(f"{tmp_path}/order_lines.parquet")
    got = {r["customer_id"]: (r["segment"], r["distance"]) for r in segments.customer_segments(spark, str(tmp_path)).collect()}
    assert got["a"] == got["b"] != got["c"] and {d for _, d in got.values()} == {0.0}
