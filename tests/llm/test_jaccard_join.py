"""Groups equal those of comparing all pairs of documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import jaccard_join, queries
from tillroll.llm.components import connected_components
from tillroll.sources.tables import read_table
from tests.conftest import table_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text: str | None, n: int) -> frozenset:
    words = WORD.findall((text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def all_pairs(texts: dict, n: int, percent: int) -> dict:
    sets = {i: shingles(t, n) for i, t in texts.items()}
    label = {i: i for i in texts}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    order = sorted((i for i in texts if sets[i]), key=lambda i: len(sets[i]))
    for k, i in enumerate(order):
        for j in order[k + 1 :]:
            if percent * len(sets[j]) > 100 * len(sets[i]):
                break
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                label[b] = a
    return {i: (len(sets[i]), top(i)) for i in texts}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, table_dir(folder), "documents").collect()}
    got = {r["doc_id"]: tuple(r[1:]) for r in queries.near_duplicates(spark, table_dir(folder)).collect()}
    expected = all_pairs(texts, 3, 90)
    assert got == expected
    assert sum(i != c for i, (_, c) in expected.items()) > 10


def edited(draw: random.Random) -> dict:
    """Texts of all sizes with copies that differ in a few words, near the limit of similarity."""
    texts = {}
    for _ in range(40):
        words = [f"w{draw.randrange(400)}" for _ in range(int(2 ** draw.uniform(0, 7)))]
        for _ in range(draw.randrange(1, 9)):
            copy = list(words)
            for _ in range(draw.randrange(0, 1 + len(words) // 12)):
                copy[draw.randrange(len(copy))] = "new" if draw.random() < 0.3 else f"w{draw.randrange(400)}"
            texts[len(texts)] = " ".join(copy)
    return texts


@pytest.mark.parametrize(("n", "percent", "block"), [(1, 80, 20_000), (2, 90, 20_000), (1, 80, 3), (5, 80, 20_000)])
def test_edited_copies(spark, n, percent, block):
    texts = edited(random.Random(n * percent))
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, key int")
    groups = jaccard_join.group_near_duplicates(docs, jaccard_join.Similarity(n, percent), block)
    assert {r["doc_id"]: tuple(r[1:]) for r in groups.collect()} == all_pairs(texts, n, percent)


def test_similar_sets_share_a_segment():
    """Sets at the limit of similarity always have an equal key, at every size."""
    draw = np.random.default_rng(3)
    for percent in (80, 90):
        similarity = jaccard_join.Similarity(1, percent)
        for size in [*range(1, 120), 500, 999]:
            for _ in range(6):
                pool = draw.integers(1, 2**63, 2 * size, dtype=np.uint64)
                common = -(-size * percent // 100)
                extra = draw.integers(0, size - common + 1)
                a, b = np.sort(pool[: common + extra]), np.sort(np.r_[pool[:common], pool[size + extra : 2 * size - common]])
                union = len(np.union1d(a, b))
                if 100 * len(np.intersect1d(a, b)) < percent * union or np.array_equal(a, b):
                    continue
                for part in (0, 2, size, 2 * size):  # none, some, most or all elements are common
                    common, first = np.sort(pool[:part]), np.array([0, len(a), len(a) + len(b)])
                    keys, owners = jaccard_join.segment_keys(np.r_[a, b], first, similarity, common)
                    assert set(keys[owners == 0]) & set(keys[owners == 1])


def test_sketch_distance_bounds_the_difference():
    """Sketches of any two lengths differ in no more bits than their sets in elements, and far sets stay apart."""
    draw = np.random.default_rng(8)
    for size, other in [(1, 1), (5, 6), (33, 40), (60, 70), (1000, 1100), (1000, 3000)]:
        for shared in (0, size // 2, size):
            pool = np.unique(draw.integers(1, 2**63, size + other, dtype=np.uint64))
            a, b = np.sort(pool[:size]), np.sort(pool[size - shared : size - shared + other])
            left, right = jaccard_join.bit_sketches(np.r_[a, b], np.array([0, len(a), len(a) + len(b)]))
            one, others = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)[None, :]
            distance, difference = jaccard_join.sketch_distances(one, others)[0], len(np.setxor1d(a, b))
            assert distance <= difference
            if size >= 1000 and not shared:
                assert distance > jaccard_join.Similarity(1, 80).most_different(size + other)


def test_sketches_split_clusters():
    """Sets near the limit of similarity stay together; others that came into their cluster leave it."""
    texts = [" ".join(f"{g}-{i if i % 25 else (i, copy)}" for i in range(200)) for g in range(20) for copy in range(3)]
    hashes, first = jaccard_join.shingle_sets(pa.array(texts), 1)
    component = jaccard_join.link_sketches(np.diff(first), jaccard_join.bit_sketches(hashes, first), jaccard_join.Similarity(1, 80))
    assert component.tolist() == [i - i % 3 for i in range(60)]


def test_left_out_segments_lose_no_meeting(spark):
    """Sets connected by equal segments stay connected; near copies add few pairs each."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(120)]
    texts = [*(t for t in edited(draw).values()), "", None]
    texts += [" ".join(draw.choice(words) if draw.random() < 0.02 else w for w in words) for _ in range(600)]
    hashes, first = jaccard_join.shingle_sets(pa.array(texts, pa.string()), 2)
    segments, owners = jaccard_join.segment_keys(hashes, first, jaccard_join.Similarity(2, 80))
    sent = jaccard_join.unshared_segments(hashes, first, segments, owners)

    def groups(segments, owners):
        label = np.arange(len(texts))
        while True:
            before = label.copy()
            for of in (segments, owners):  # smallest label over equal segments, then over a set's segments
                _, at = np.unique(of, return_inverse=True)
                lowest = np.full(at.max() + 1, len(texts))
                np.minimum.at(lowest, at, label[owners])
                np.minimum.at(label, owners, lowest[at])
            if (label == before).all():
                return label

    assert (groups(segments, owners) == groups(segments[sent], owners[sent])).all()
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    pairs = jaccard_join.candidate_pairs(docs, jaccard_join.Similarity(2, 80), np.zeros(0, np.uint64)).count()
    assert pairs < 10 * len(texts)  # each copy differs in about ten segments


def test_pairs_of_copies_do_not_grow_with_partitions(spark):
    """Near copies add few pairs each, although every partition sees some of their segments."""
    draw = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choice(words) if draw.random() < 0.01 else w for w in words) for _ in range(400)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(40)
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        pairs = jaccard_join.candidate_pairs(docs, jaccard_join.Similarity(5, 80), np.zeros(0, np.uint64)).count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert pairs < 8 * len(texts)


def test_odd_rows_and_survivors(spark):
    """Of repeated rows, null ids and copies, one row with the smallest id stays; names may clash."""
    rows = [(1, "a b c d e f", "k"), (1, "a b c d e f", "k"), (5, "A b c d e f", "k"), (None, "a b c d e f", "k"), (7, None, "k"), (8, "", "k"), (9, " ", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    groups = jaccard_join.group_near_duplicates(docs).collect()
    assert sorted((str(r["doc_id"]), r["component_id"]) for r in groups) == [("1", 1), ("1", 1), ("5", 1), ("7", 7), ("8", 8), ("9", 9), ("None", 1)]
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "7", "8", "9"]
    assert jaccard_join.group_near_duplicates(docs.limit(0)).collect() == []


def test_survivors_are_chosen_by_row(spark):
    """An id with two texts loses only the copy; of copies without ids one stays."""
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "u v w x y z"), (None, "g h i j k l"), (None, "g h i j k l"), (None, "m n o p q r")]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [("a b c d e f", 1), ("g h i j k l", None), ("m n o p q r", None), ("u v w x y z", 2)]


def test_text_without_id_links_others(spark):
    """Two texts that only a third one without an id resembles enough are one group."""
    words = [f"w{i}" for i in range(40)]
    texts = {1: words, None: ["x", "y", "z", *words[3:]], 2: ["x", "y", "z", *words[3:37], "x1", "y1", "z1"]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    groups = jaccard_join.group_near_duplicates(docs, jaccard_join.Similarity(1, 80)).collect()
    assert {r["doc_id"]: r["component_id"] for r in groups} == {1: 1, None: 1, 2: 1}


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 90), (90, 95), (70, 70)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 95: 90, 100: 90}
