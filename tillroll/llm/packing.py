"""Pack tokenized documents into sequences of fixed length by best-two-fit.

A sequence is first filled greedily, each time with the longest piece that fits.
If a gap remains, the shortest piece of the sequence is swapped for the two
unpacked pieces that fill its place and the gap most tightly.

Each partition is packed on its own, in groups of bounded size.  Pieces of a group's
sequences with a notable gap are not written but packed again with the next group, once.
So a task holds at most two groups, whatever the lengths.  Token ids stay in the arrays
that the tokenizer gave; only those of the pieces that are handed on or carried over are copied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.tokens import PieceTokenizer, piece_tokenizer
from tillroll.llm.words import text_slices

#: Tokens that a task holds before it packs and writes them (4 bytes each).
GROUP_TOKENS = 4_000_000
#: Bytes of text encoded at a time.
SLICE_BYTES = 1 << 20
#: Pieces handed to Spark at a time.
BATCH_PIECES = 512


class Stock:
    """Unpacked pieces by length; finds the longest one that fits."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        order = np.argsort(lengths, kind="stable")
        bounds = np.searchsorted(lengths[order], np.arange(capacity + 2))
        self.pieces = [order[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        self.left = np.diff(bounds)
        self.sizes = np.arange(capacity + 1)
        self.refit()

    def refit(self) -> None:
        """Recompute ``fits``: for each gap, the longest piece in stock that fits, or 0."""
        self.fits = np.maximum.accumulate(np.where(self.left > 0, self.sizes, 0))

    def take(self, length: int) -> int:
        self.left[length] -= 1
        if not self.left[length]:
            self.refit()
        return self.pieces[length].pop()

    def put_back(self, length: int, piece: int) -> None:
        self.pieces[length].append(piece)
        self.left[length] += 1
        if self.left[length] == 1:
            self.refit()

    def best_pair(self, room: int) -> tuple[int, int]:
        """Two lengths in stock that together come closest to ``room`` from below; zeros if none do."""
        first = np.flatnonzero(self.left[: room + 1])
        second = self.fits[room - first]
        alone = (second == first) & (self.left[first] < 2)
        second = np.where(alone, self.fits[np.maximum(first - 1, 0)], second)
        totals = np.where(second > 0, first + second, 0)
        if not totals.any():
            return 0, 0
        best = int(np.argmax(totals))
        return int(first[best]), int(second[best])


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Positions of the pieces in each sequence; lengths lie between 1 and ``capacity``."""
    stock, sequences = Stock(lengths, capacity), []
    while stock.fits[capacity]:
        sequence, gap = [], capacity
        while length := int(stock.fits[gap]):
            sequence.append(stock.take(length))
            gap -= length
        shortest = int(lengths[sequence[-1]])
        if gap:
            pair = stock.best_pair(gap + shortest)
            if sum(pair) > shortest:
                given_up = sequence.pop()
                sequence += [stock.take(length) for length in pair]
                stock.put_back(shortest, given_up)
        sequences.append(sequence)
    return sequences


def _packed(held: list[pa.Table], capacity: int, next_id: int, last: bool, waited: int = 0) -> tuple[pa.Table, pa.Table, int]:
    """Pack all held pieces: those in written sequences, those kept for later, and the next sequence id.

    Sequences with one of the first ``waited`` pieces are written, however full they are.
    Empties ``held``, so that no piece is in memory twice while they are packed.
    """
    pieces = pa.concat_tables(held).combine_chunks()
    held.clear()
    lengths = pieces["length"].to_numpy()
    sequences = pack_lengths(lengths, capacity)
    full = [s for s in sequences if last or min(s) < waited or capacity - lengths[s].sum() <= capacity // 100]
    order = np.array([p for s in full for p in s], dtype=np.int64)
    sizes = np.array([len(s) for s in full], dtype=np.int64)
    ends = np.cumsum(lengths[order])
    opened = np.repeat(np.r_[0, ends][np.cumsum(sizes) - sizes], sizes)
    written = pieces.take(pa.array(order)).append_column("sequence_id", pa.array(next_id + np.repeat(np.arange(len(full)), sizes)))
    written = written.append_column("offset", pa.array(ends - lengths[order] - opened))
    rest = pieces.take(pa.array(np.setdiff1d(np.arange(len(lengths)), order)))
    return written, rest, next_id + len(full)


def _ids_of(pieces: pa.Table | pa.RecordBatch, ids: list[np.ndarray]) -> list[np.ndarray]:
    """The token ids of each piece; ``ids_at`` is the place of its first one in all arrays of ``ids`` together."""
    firsts = np.r_[0, np.cumsum([len(part) for part in ids])]
    at, lengths = (pieces.column(name).to_numpy() for name in ("ids_at", "length"))
    part = np.searchsorted(firsts, at, side="right") - 1
    begin = at - firsts[part]
    return [ids[p][a:b] for p, a, b in zip(part.tolist(), begin.tolist(), (begin + lengths).tolist())]


def _cut(batch: pa.RecordBatch, encoder: PieceTokenizer, capacity: int, end_id: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Pieces of some documents at a time, and the ids of these pieces one after another."""
    for at, some in text_slices(batch.column("text"), SLICE_BYTES):
        ids, first = encoder.encode(some)
        ids = np.insert(ids, first[1:], end_id).astype("<u4", copy=False)
        sizes = np.diff(first) + 1
        n_pieces = -(-sizes // capacity)
        doc = np.repeat(np.arange(len(sizes)), n_pieces)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
        start = piece * capacity
        length = np.minimum(capacity, sizes[doc] - start)
        yield pa.table({
            "doc_id": batch.column("doc_id").slice(at, len(some)).take(pa.array(doc)),
            "piece": pa.array(piece, pa.int32()), "start": pa.array(start), "length": pa.array(length),
            "ids_at": pa.array(np.cumsum(length) - length),
        }), ids


def _moved(pieces: pa.Table, ids_at: np.ndarray) -> pa.Table:
    return pieces.set_column(pieces.schema.get_field_index("ids_at"), "ids_at", pa.array(ids_at))


def _with_ids(pieces: pa.Table, ids: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The pieces with their ``token_ids``, a few at a time."""
    for batch in pieces.to_batches(max_chunksize=BATCH_PIECES):
        token_ids = pa.array([part.tobytes() for part in _ids_of(batch, ids)], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("ids_at"), "token_ids", token_ids)


def pack_batches(
    batches: Iterator[pa.RecordBatch], encoder: PieceTokenizer, capacity: int, end_id: int, next_id: int = 0
) -> Iterator[pa.RecordBatch]:
    """Pack the documents of one partition; its sequences are numbered from ``next_id``."""
    held, ids, n_ids, tokens, waited = [], [], 0, 0, 0
    for batch in batches:
        for pieces, new_ids in _cut(batch, encoder, capacity, end_id):
            held.append(_moved(pieces, pieces["ids_at"].to_numpy() + n_ids))
            ids.append(new_ids)
            n_ids += len(new_ids)
            tokens += len(new_ids)
            if tokens >= GROUP_TOKENS:
                written, rest, next_id = _packed(held, capacity, next_id, last=False, waited=waited)
                yield from _with_ids(written, ids)
                ids = [np.concatenate([np.zeros(0, "<u4"), *_ids_of(rest, ids)])]
                lengths = rest["length"].to_numpy()
                held = [_moved(rest, np.cumsum(lengths) - lengths)]
                n_ids, tokens, waited = len(ids[0]), 0, len(rest)  # the next group is a full one, too
                del new_ids
    if held:
        yield from _with_ids(_packed(held, capacity, next_id, last=True)[0], ids)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token ids of all documents, cut into pieces and placed in sequences.

    ``docs`` has ``doc_id`` and ``text``; null text is empty.  A document is its
    ids, without added special tokens, followed by ``end_id``.  Only documents of
    more than ``capacity`` tokens are cut, into pieces of that length and a rest.
    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids
    before it), ``length``, ``token_ids`` (unsigned 32-bit integers, little-endian),
    ``sequence_id`` and ``offset`` (its place in the sequence, without gaps).
    Repeated rows are packed as often as they occur.
    """
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("token_ids", T.BinaryType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pack_batches(batches, piece_tokenizer(tokenizer_path), capacity, end_id, TaskContext.get().partitionId() << 36)
        pa.default_memory_pool().release_unused()  # the worker process stays for other tasks

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
