"""Find hashes that occur more than once in a corpus without one row per hash.

Tasks send arrays of hashes, compressed, to the partition that a hash belongs to;
there they are compared as a stream.  A partition keeps each different hash once, so
a hash that a third of all documents share costs no more memory than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

ROWS = "part int, kind int, data binary"

#: Hashes compared at a time.
CHUNK = 500_000


def pack(hashes: np.ndarray, *columns: np.ndarray) -> bytes:
    """Hashes and equally long columns of 64-bit integers, which mostly grow slowly, as bytes."""
    steps = [np.diff(c.astype(np.int64), prepend=np.int64(0)) for c in columns]
    planes = [s.view(np.uint8).reshape(-1, 8).T.tobytes() for s in steps]
    return zstandard.compress(b"".join([len(hashes).to_bytes(8, "little"), hashes.tobytes(), *planes]), 1)


def unpack(data: bytes, kind: type, columns: int) -> list[np.ndarray]:
    """The hashes and columns of :func:`pack`."""
    raw = zstandard.decompress(data)
    count = int.from_bytes(raw[:8], "little")
    hashes = np.frombuffer(raw, kind, count, 8)
    at = 8 + hashes.nbytes
    planes = [np.frombuffer(raw, np.uint8, 8 * count, at + 8 * count * i).reshape(8, count) for i in range(columns)]
    return [hashes, *(np.cumsum(np.ascontiguousarray(p.T).view(np.int64).ravel()) for p in planes)]


def scatter(parts: int, kind: int, hashes: np.ndarray, *columns: np.ndarray, short: bool = False) -> pa.RecordBatch:
    """One row per part with its hashes; short ones keep 32 bits besides the part."""
    part = (hashes % np.uint64(parts)).astype(np.uint16 if parts < 2**16 else np.int64)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    filled = np.flatnonzero(np.diff(bounds))
    sent = (hashes >> np.uint64(32)).astype(np.uint32) if short else hashes
    groups = [order[bounds[p] : bounds[p + 1]] for p in filled]
    return pa.record_batch({
        "part": pa.array(filled, pa.int32()), "kind": pa.array([kind] * len(filled), pa.int32()),
        "data": pa.array([pack(sent[g], *(c[g] for c in columns)) for g in groups], pa.binary()),
    })


def unique_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of two arrays, sorted."""
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])][: len(first)]
    return first[new], second[new]


class FirstSightings:
    """Remembers where each hash was seen first and reports all later sightings."""

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.owners = self.places = np.zeros(0, np.int64)

    def add(self, hashes: np.ndarray, owners: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """Owner and place of each repeated sighting, then those of the first sighting of its hash."""
        order = np.argsort(hashes, kind="stable")
        hashes, owners, places = hashes[order], owners[order], places[order]
        leads = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, np.int64)
        at = np.searchsorted(self.hashes, hashes[leads])
        known = np.zeros(len(leads), dtype=bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[leads[inside]]
        first_owner, first_place = owners[leads], places[leads]
        first_owner[known], first_place[known] = self.owners[at[known]], self.places[at[known]]
        repeated = np.ones(len(hashes), dtype=bool)
        repeated[leads] = known
        group = np.repeat(np.arange(len(leads)), np.diff(np.r_[leads, len(hashes)]))[repeated]
        new = leads[~known]
        self.owners = np.insert(self.owners, at[~known], owners[new])
        self.places = np.insert(self.places, at[~known], places[new])
        self.hashes = np.insert(self.hashes, at[~known], hashes[new])
        return owners[repeated], places[repeated], first_owner[group], first_place[group]


def repeated_sightings(
    rows: DataFrame, parts: int, report: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Compare all hashes of :func:`scatter` (with owner and place); ``report`` turns repeats into output rows."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held, waiting = FirstSightings(), [], 0
        for batch in batches:
            for data in batch.column("data"):
                held.append(unpack(data.as_py(), np.uint64, 2))
                waiting += len(held[-1][0])
                if waiting >= CHUNK:
                    yield report(*seen.add(*map(np.concatenate, zip(*held))))
                    held, waiting = [], 0
        if held:
            yield report(*seen.add(*map(np.concatenate, zip(*held))))

    return rows.repartition(parts, "part").select("data").mapInArrow(compare, schema)


def gather_places(rows: DataFrame, parts: int) -> DataFrame:
    """Collect the places that :func:`scatter` sent by owner: ``owner``, ``places`` (sorted 32-bit integers)."""

    def merge(held: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        owners, places = map(np.concatenate, zip(*held))
        return unique_pairs(owners, places)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [[np.zeros(0, np.uint64), np.zeros(0, np.int64)]], 0
        for batch in batches:
            for data in batch.column("data"):
                held.append(unpack(data.as_py(), np.uint64, 1))
                waiting += len(held[-1][0])
                if waiting >= CHUNK:
                    held, waiting = [merge(held)], 0
        owners, places = merge(held)
        starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]][: len(owners)])
        ends, places = np.r_[starts[1:], len(owners)], places.astype("<u4")
        for at in range(0, len(starts), 10_000):
            some = slice(at, at + 10_000)
            spans = [places[a:b].tobytes() for a, b in zip(starts[some], ends[some])]
            yield pa.record_batch({"owner": pa.array(owners[starts[some]].view(np.int64)), "places": pa.array(spans, pa.binary())})

    return rows.repartition(parts, "part").select("data").mapInArrow(collect, "owner long, places binary")


def shuffle_parts(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which is set to what fits in a task's memory."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
