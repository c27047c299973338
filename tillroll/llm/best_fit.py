"""Pack tokenized documents into windows of fixed length by best-fit decreasing.

Documents longer than a window are first cut into full windows and a rest.  The pieces
are then placed from the longest to the shortest, each in the open window with the
least room that still holds it.  A segment tree over remaining room finds that window
in a few steps, however many are open.

Documents are cut for no other reason than room that would stay empty: windows that
are left with a notable gap are laid end to end and cut at window lengths.  The last of a
partition becomes sequences of 1, 2, 4, ... tokens, lengths that need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.tokens import piece_tokenizer
from tillroll.llm.words import text_slices

#: Tokens that a task packs at a time (4 bytes each).
GROUP_TOKENS = 4_000_000
#: Bytes of text encoded at a time.
SLICE_BYTES = 2 << 20
#: Tokens written at a time.
WRITE_TOKENS = 1 << 22
#: A window is closed if at most one token in so many is missing.
TIGHT = 100


class OpenWindows:
    """Open windows by remaining room, with a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int, filled: bool) -> None:
        node = room + self.leaves
        while node and self.filled[node] != filled:
            self.filled[node] = filled
            node //= 2
            filled = filled or self.filled[2 * node] or self.filled[2 * node + 1]

    def add(self, room: int, window: int) -> None:
        """Leave a window open with some room."""
        self.windows[room].append(window)
        self._mark(room, True)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the room and number of the tightest window that holds ``length``."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: everything above it in this subtree is too small or empty
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self._mark(room, False)
        return room, window


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece; lengths lie between 1 and ``capacity``."""
    open_windows, windows = OpenWindows(capacity), np.zeros(len(lengths), dtype=np.int64)
    opened = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = open_windows.take(length)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        room, windows[piece] = found
        if room > length:
            open_windows.add(room - length, int(windows[piece]))
    return windows


class Pieces(NamedTuple):
    """Parts of documents: the document, where the part starts in it and in the ids held, and its length."""

    doc: np.ndarray
    start: np.ndarray
    at: np.ndarray
    length: np.ndarray

    def take(self, order: np.ndarray) -> Pieces:
        return Pieces(*(column[order] for column in self))

    def cut(self, sizes: np.ndarray) -> tuple[Pieces, np.ndarray]:
        """Lay all pieces end to end, cut them into sequences of ``sizes``, and number the sequences."""
        starts = np.r_[0, np.cumsum(self.length)]
        edges = np.union1d(starts, np.r_[0, np.cumsum(sizes)])
        begin, end = edges[:-1], edges[1:]
        piece = np.searchsorted(starts, begin, side="right") - 1
        skipped = begin - starts[piece]
        parts = Pieces(self.doc[piece], self.start[piece] + skipped, self.at[piece] + skipped, end - begin)
        return parts, np.searchsorted(np.cumsum(sizes), begin, side="right")


def cut_overlong(sizes: np.ndarray, capacity: int) -> Pieces:
    """Cut consecutive documents into full windows and a rest each."""
    n_pieces = -(-sizes // capacity)
    doc = np.repeat(np.arange(len(sizes)), n_pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)) * capacity
    return Pieces(doc, start, (np.cumsum(sizes) - sizes)[doc] + start, np.minimum(capacity, sizes[doc] - start))


def powers_of_two(total: int) -> np.ndarray:
    """Different powers of two with a given sum, largest first."""
    return np.array([1 << bit for bit in range(total.bit_length() - 1, -1, -1) if total >> bit & 1], dtype=np.int64)


def pack_pieces(pieces: Pieces, capacity: int, last: bool) -> tuple[Pieces, np.ndarray, Pieces]:
    """Pieces in the order of their windows, the window of each, and the pieces left for the next group.

    Less than one window is left, and nothing if this is the ``last`` group.
    """
    windows = best_fit_decreasing(pieces.length, capacity)
    used = np.bincount(windows, weights=pieces.length).astype(np.int64)
    loose = (used < capacity - capacity // TIGHT)[windows]
    closed = np.flatnonzero(~loose)
    closed = closed[np.argsort(windows[closed], kind="stable")]
    numbers = np.unique(windows[closed], return_inverse=True)[1]

    rest = np.flatnonzero(loose)
    rest = pieces.take(rest[np.lexsort((windows[rest], -used[windows[rest]]))])
    full, left = divmod(int(rest.length.sum()), capacity)
    tail = powers_of_two(left) if last else np.full(min(left, 1), left)
    parts, sequence = rest.cut(np.r_[np.full(full, capacity), tail])
    done = np.ones(len(sequence), dtype=bool) if last else sequence < full
    placed = Pieces(*(np.r_[a, b[done]] for a, b in zip(pieces.take(closed), parts)))
    return placed, np.r_[numbers, sequence[done] + numbers.max(initial=-1) + 1], parts.take(~done)


def pack_windows(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Token ids of all documents, placed in sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; null text is empty, and repeated rows are packed
    as often as they occur.  A document is its ids, without added special tokens, followed
    by ``end_id``.  Returns one row per piece: ``doc_id``, ``start`` (the document's ids
    before it), ``length``, ``token_ids`` (unsigned 32-bit integers, little-endian),
    ``doc_tokens`` (all ids of the document), ``sequence_id`` and ``offset`` (its place in
    the sequence, without gaps).  Sequences shorter than 99% of ``capacity`` have a power of
    two as their length.

    Each partition is packed on its own, a bounded number of tokens at a time; less than
    one window is carried on.
    """
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("token_ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, encoder = Group(TaskContext.get().partitionId() << 36, capacity), piece_tokenizer(tokenizer_path)
        for batch in batches:
            for at, some in text_slices(batch.column("text"), SLICE_BYTES):
                ids, first = encoder.encode(some)
                group.add(batch.column("doc_id").slice(at, len(some)), np.insert(ids, first[1:], end_id).astype("<u4"), np.diff(first) + 1)
                if group.tokens >= GROUP_TOKENS:
                    yield from group.write(last=False)
        yield from group.write(last=True)

    return docs.select("doc_id", "text").mapInArrow(pack, schema)


class Group:
    """Documents that a task packs together."""

    def __init__(self, next_id: int, capacity: int):
        self.next_id, self.capacity = next_id, capacity
        self.clear()

    def clear(self) -> None:
        self.doc_ids, self.doc_tokens, self.ids, self.pieces = [], [], [], []
        self.tokens = self.rows = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Hold whole documents: their ids one after another, and how many belong to each."""
        self.hold(doc_ids, ids, sizes, cut_overlong(sizes, self.capacity))

    def hold(self, doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, pieces: Pieces) -> None:
        self.pieces.append(pieces._replace(doc=pieces.doc + self.rows, at=pieces.at + self.tokens))
        self.doc_ids.append(doc_ids)
        self.doc_tokens.append(doc_tokens)
        self.ids.append(ids)
        self.rows, self.tokens = self.rows + len(doc_ids), self.tokens + len(ids)

    def write(self, last: bool) -> Iterator[pa.RecordBatch]:
        """Pack what is held and write it, all but an open window."""
        if not self.rows:
            return
        doc_ids, doc_tokens, ids = pa.chunked_array(self.doc_ids), np.concatenate(self.doc_tokens), np.concatenate(self.ids)
        placed, windows, left = pack_pieces(Pieces(*map(np.concatenate, zip(*self.pieces))), self.capacity, last)
        ends = np.cumsum(placed.length)
        opened = np.flatnonzero(np.r_[True, windows[1:] != windows[:-1]][: len(windows)])
        offset = ends - placed.length - np.repeat((ends - placed.length)[opened], np.diff(np.r_[opened, len(windows)]))
        sequence_id = self.next_id + windows
        self.next_id += int(windows.max(initial=-1)) + 1
        self.clear()
        if len(left.doc):
            self.hold(
                doc_ids.take(pa.array(left.doc)).combine_chunks(), ids[_ranges(left.at, left.length)], doc_tokens[left.doc],
                left._replace(doc=np.arange(len(left.doc)), at=np.cumsum(left.length) - left.length),
            )
        step = max(1, WRITE_TOKENS // self.capacity)
        for at in range(0, len(placed.doc), step):
            some = placed.take(slice(at, at + step))
            buffers = [None, pa.py_buffer((4 * np.r_[0, np.cumsum(some.length)]).astype(np.int32)), pa.py_buffer(ids[_ranges(some.at, some.length)])]
            yield pa.record_batch({
                "doc_id": doc_ids.take(pa.array(some.doc)).combine_chunks(), "start": pa.array(some.start), "length": pa.array(some.length),
                "token_ids": pa.Array.from_buffers(pa.binary(), len(some.doc), buffers), "doc_tokens": pa.array(doc_tokens[some.doc]),
                "sequence_id": pa.array(sequence_id[at : at + step]), "offset": pa.array(offset[at : at + step]),
            })


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of all ranges, one range after another."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
