"""Windows hold every token once, are nearly full, and cut documents only where room would stay empty."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillroll.llm import best_fit, queries
from tillroll.sources.tables import read_table
from tests.conftest import table_dir


def tightest_fit(lengths: list[int], capacity: int) -> list[int]:
    """Room left in each window when every piece, longest first, goes where the least room remains."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    return sorted(rooms)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=100))
def test_same_windows_as_a_search_through_all(lengths):
    windows = best_fit.best_fit_decreasing(np.array(lengths), 50)
    used = np.bincount(windows, weights=lengths)
    assert sorted(50 - used) == tightest_fit(lengths, 50)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 700), min_size=1, max_size=60), st.booleans())
def test_pieces_cover_their_documents(sizes, last):
    pieces = best_fit.cut_overlong(np.array(sizes), 200)
    placed, windows, left = best_fit.pack_pieces(pieces, 200, last)
    covered = sorted((d, s + i) for part in (placed, left) for d, s, n in zip(part.doc, part.start, part.length) for i in range(n))
    assert covered == [(d, i) for d, size in enumerate(sizes) for i in range(size)]
    assert left.length.sum() < (1 if last else 200)
    used = np.bincount(windows, weights=placed.length).astype(int)
    assert all(198 <= n <= 200 or (last and n & (n - 1) == 0) for n in used)


def check_sequences(rows, capacity: int) -> int:
    """Sequences have no gaps and fit; returns the padding they need."""
    sequences, padding = defaultdict(list), 0
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert 0 < at <= capacity
        padding += capacity - at if at & (at - 1) else 0
    return padding


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, table_dir(folder), "documents").collect()}
    pieces = defaultdict(list)
    rows = queries.packed_windows(spark, table_dir(folder)).collect()
    for r in rows:
        pieces[r["doc_id"]].append(r)
    assert pieces.keys() == texts.keys()
    total = cut = 0
    for doc_id, parts in pieces.items():
        ids, at = np.array([*own.encode(texts[doc_id], add_special_tokens=False).ids, 1], dtype="<u4"), 0
        for r in sorted(parts, key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
        total += at
        cut += len(parts) > -(-at // 2048)
    assert check_sequences(rows, 2048) <= total / 500
    assert cut <= len(texts) / 50 + 5


def test_odd_rows_in_small_groups(spark):
    """Null ids and texts, repeated rows, clashing columns, and documents of which no two fit together."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(None, None, 1), (1, "", 1), (1, "", 1), *((i, "word " * 39, 1) for i in range(300)), (7, "word " * 1000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long").coalesce(1)
    packed = best_fit.pack_windows(docs, path, capacity=64, end_id=7).collect()
    assert sum(r["length"] for r in packed) == 3 + 300 * 40 + 1001
    assert sum(len(r["token_ids"]) for r in packed) == 4 * (3 + 300 * 40 + 1001)
    assert check_sequences(packed, 64) == 0
    assert best_fit.pack_windows(docs.limit(0), path).collect() == []


def test_groups_carry_less_than_one_window():
    """Documents of 60% of a window never wait for a partner that does not come."""
    group = best_fit.Group(0, 100)
    written = []
    for n in range(5):
        ids = np.arange(60 * 50, dtype="<u4") + 3000 * n
        group.add(pa.array(range(50 * n, 50 * n + 50)), ids, np.full(50, 60))
        written += [b for b in group.write(last=n == 4)]
        assert group.tokens < 100
    pieces = [r for b in written for r in b.to_pylist()]
    assert sorted(i for r in pieces for i in np.frombuffer(r["token_ids"], "<u4")) == list(range(15000))
    assert all(np.frombuffer(r["token_ids"], "<u4")[0] == 60 * r["doc_id"] + r["start"] for r in pieces)
