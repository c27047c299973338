"""Sequences hold every token once, without gaps, and are nearly full."""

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

from tillroll.llm import packing, queries
from tillroll.llm.tokens import piece_tokenizer
from tillroll.sources.tables import read_table
from tests.conftest import table_dir


def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=120))
def test_any_lengths(lengths):
    lengths = np.array(lengths)
    sequences = packing.pack_lengths(lengths, 60)
    assert sorted(p for s in sequences for p in s) == list(range(len(lengths)))
    assert all(lengths[s].sum() <= 60 for s in sequences)
    assert len(sequences) <= 1 + 2 * lengths.sum() / 60


def test_smallest_is_swapped_for_two():
    """50 + 30 leaves a gap of 20 after greedy filling; 29 + 21 fills the place of 30 and the gap."""
    lengths = np.array([50, 30, 29, 21])
    assert sorted(lengths[packing.pack_lengths(lengths, 100)[0]].tolist()) == [21, 29, 50]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    own = tokenizer()
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, table_dir(folder), "documents").collect()}
    rows = queries.packed_sequences(spark, table_dir(folder)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert pieces.keys() == texts.keys()
    total = 0
    for doc_id, own_pieces in pieces.items():
        ids = np.array([*own.encode(texts[doc_id], add_special_tokens=False).ids, 1], dtype="<u4")
        total += len(ids)
        expected = [(i, a, len(ids[a : a + 4096]), zlib.crc32(ids[a : a + 4096].tobytes())) for i, a in enumerate(range(0, len(ids), 4096))]
        assert sorted(tuple(r[1:5]) for r in own_pieces) == expected
    for own_pieces in sequences.values():
        at = 0
        for r in sorted(own_pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 4096
    assert len(sequences) <= -(-total // 4096) * 1.01 + 1


def test_small_groups_and_odd_rows(spark, monkeypatch):
    """Null ids and texts, repeated rows, and groups that carry open sequences over."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(None, None, 1), (1, "", 1), (1, "", 1), *((i, "word " * (i % 40), 1) for i in range(300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long").coalesce(1)
    packed = packing.pack_documents(docs, path, capacity=64, end_id=7).collect()
    assert len(packed) == len(rows)
    assert sum(r["length"] for r in packed) == sum(1 + i % 40 for i in range(300)) + 3
    assert packing.pack_documents(docs.limit(0), path).collect() == []


def test_open_sequences_are_carried_over():
    """60 and 40 replace 70 and fill a sequence; 70 waits for the next group."""
    held = [pa.table({"length": pa.array([60, 40, 70])})]
    written, rest, next_id = packing._packed(held, 100, 5, last=False)
    assert sorted(written["length"].to_pylist()) == [40, 60]
    assert rest["length"].to_pylist() == [70]
    assert next_id == 6


def test_pieces_wait_for_one_group_only():
    """Documents of which no two fit together are written as they come."""
    held = pa.table({"length": pa.array([60] * 50)})
    written, rest, next_id = packing._packed([held], 100, 0, last=False)
    assert (len(written), len(rest)) == (0, 50)
    written, rest, _ = packing._packed([rest, held], 100, next_id, last=False, waited=len(rest))
    assert (len(written), len(rest)) == (50, 50)


def test_packing_takes_the_pieces_over():
    """The caller's list is emptied, so that a task does not hold its pieces twice."""
    held = [pa.table({"length": pa.array([60, 40])}), pa.table({"length": pa.array([100])})]
    written, rest, _ = packing._packed(held, 100, 0, last=True)
    assert (held, len(written), len(rest)) == ([], 3, 0)


def test_token_ids_are_held_once(monkeypatch):
    """While sequences are handed on, Arrow holds the ids of a few pieces, not those of the whole group again."""
    monkeypatch.setattr(packing, "BATCH_PIECES", 4)
    encoder = piece_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = pa.record_batch({"doc_id": pa.array(range(100)), "text": pa.array(["word " * 4095] * 100)})
    before, lengths = pa.total_allocated_bytes(), []
    for batch in packing.pack_batches(iter([docs]), encoder, capacity=4096, end_id=1):
        lengths += [len(ids) for ids in batch.column("token_ids").to_pylist()]
        assert pa.total_allocated_bytes() - before < 100 * 4096 * 4 // 4
    assert lengths == [4096 * 4] * 100
