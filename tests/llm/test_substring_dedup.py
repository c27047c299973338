"""Removed words equal those of a count of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import queries, substring_dedup
from tillroll.llm.sightings import FirstSightings
from tillroll.sources.tables import read_table
from tests.conftest import table_dir


def counted(texts: list[str | None], width: int) -> list[tuple]:
    split = [(t or "").encode().split() for t in texts]
    times = Counter(tuple(w[i : i + width]) for w in split for i in range(len(w) - width + 1))
    rows = []
    for words in split:
        gone = {i + k for i in range(len(words) - width + 1) if times[tuple(words[i : i + width])] > 1 for k in range(width)}
        rows.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    docs = read_table(spark, table_dir(folder), "documents").collect()
    expected = {d["doc_id"]: (n, m, hashlib.sha256(k).hexdigest()) for d, (n, m, k) in zip(docs, counted([d["text"] for d in docs], 35))}
    got = {r["doc_id"]: tuple(r[1:]) for r in queries.repeated_passages(spark, table_dir(folder)).collect()}
    assert got == expected
    assert any(0 < m < n for n, m, _ in got.values())


def test_random_texts_with_shared_passages(spark):
    """Passages at every offset to the blocks, within one text and across texts, and odd rows."""
    draw = random.Random(5)
    word = lambda: draw.choice("abcdefghijklmnopqrstuvwxyz") + str(draw.randrange(50))
    passages = [[word() for _ in range(draw.randrange(4, 14))] for _ in range(12)]
    texts = [None, "", "a b", "x " * 30, "x " * 6]
    for _ in range(150):
        parts = [draw.choice(passages) if draw.random() < 0.4 else [word() for _ in range(draw.randrange(1, 9))] for _ in range(6)]
        texts.append(" \n".join(w for p in parts for w in p))
    texts += texts[5:8]
    docs = spark.createDataFrame([(None if i % 4 == 0 else i, t, "n", i) for i, t in enumerate(texts)], "doc_id long, text string, kept string, content long")
    for width in (7, 8):
        got = sorted((r["n_words"], r["n_removed"], r["kept"].encode()) for r in substring_dedup.remove_repeats(docs, width).collect())
        assert got == sorted(counted(texts, width))


def test_no_documents(spark):
    assert substring_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sightings_across_chunks():
    draw = np.random.default_rng(1)
    hashes, owners = draw.integers(0, 300, 1000, dtype=np.uint64), draw.integers(0, 50, 1000)
    places, seen, first, found = np.arange(1000), FirstSightings(), {}, []
    for a in range(0, 1000, 170):
        found += zip(*(x.tolist() for x in seen.add(hashes[a : a + 170], owners[a : a + 170], places[a : a + 170])))
    expected = [(int(o), p, *first[h]) for h, o, p in zip(hashes.tolist(), owners, range(1000)) if first.setdefault(h, (int(o), p)) != (int(o), p)]
    assert sorted(found) == sorted(expected)
