"""Weights equal a plain count, ranks equal a full sort, and the draw comes closer to the target."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.llm import importance, queries
from tillroll.sources.tables import read_table
from tests.conftest import table_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def buckets(text: str | None) -> list[int]:
    words = WORD.findall((text or "").translate(LOWER))
    return [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from("aZ9 \n-é語`[{"), max_size=40), st.just("x" * 70 + " y")), max_size=8))
def test_buckets_of_any_text(texts):
    found, owners, n_words = importance.feature_buckets(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert sorted(found[owners == i]) == sorted(buckets(text))
        assert n_words[i] == len(WORD.findall((text or "").translate(LOWER)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    docs = {r["doc_id"]: buckets(r["text"]) for r in read_table(spark, table_dir(folder), "documents").collect()}
    target = Counter(b for r in read_table(spark, table_dir(folder), "benchmark").collect() for b in buckets(r["text"]))
    every = Counter(b for found in docs.values() for b in found)
    sums = sum(every.values()) + 10_000, sum(target.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * sums[0] / ((every[b] + 1) * sums[1]))) for b in every}
    expected = {}
    for doc_id, found in docs.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        expected[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long_enough = sorted((-score, i) for i, (n, _, score, _) in expected.items() if (n + 1) // 2 >= 20)
    for rank, (_, doc_id) in enumerate(long_enough[: len(long_enough) * 25 // 100], 1):
        expected[doc_id][3] = rank
    rows = queries.benchmark_like_documents(spark, table_dir(folder)).collect()
    assert {r["doc_id"]: list(r[1:]) for r in rows} == expected
    assert len(rows) == len(docs)


@pytest.mark.parametrize("parts", [3, 40])
def test_ranks_with_ties_and_repeated_rows(spark, parts):
    """A third of the rows are equal in everything, others in score; ids can be null."""
    rng = random.Random(parts)
    rows = [(7, 5, True) if i % 3 == 0 else (rng.choice([None, *range(400)]), rng.randint(0, 9), i % 11 > 0) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, score long, wanted boolean").repartition(5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    ranked = importance.rank_highest(df, F.col("wanted"), "score", "id", percent=60).collect()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    order = sorted((-score, i is not None, i or 0) for i, score, wanted in rows if wanted)
    drawn = sorted((r["rank"], (-r["score"], r["id"] is not None, r["id"] or 0)) for r in ranked if r["rank"])
    assert drawn == list(enumerate(order[: len(order) * 60 // 100], 1))
    assert len(ranked) == 900 and all(r["wanted"] for r in ranked if r["rank"])


def test_draw_resembles_the_target(spark):
    """Of two kinds of documents, the draw takes mostly the one that the target holds."""
    words = {"near": ["river", "stone", "water", "bridge"], "far": ["price", "order", "invoice", "total"]}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[("near", "far")[i % 2]], k=30))) for i in range(400)]
    target = spark.createDataFrame([(" ".join(rng.choices(words["near"], k=30)),) for _ in range(20)], "text string")
    drawn = importance.resample(spark.createDataFrame(rows, "doc_id long, text string"), target).where("rank is not null").collect()
    assert len(drawn) == 100 and sum(r["doc_id"] % 2 == 0 for r in drawn) > 90


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "a b", 3), (1, "a b", 3)], "doc_id long, text string, score long")
    rows = importance.resample(docs, docs.limit(0), percent=100, least_words=1).collect()
    assert sorted((r["n_features"], r["rank"] or 0) for r in rows) == [(0, 0), (0, 0), (3, 1), (3, 2)]
    assert importance.resample(docs.limit(0), docs).collect() == []
