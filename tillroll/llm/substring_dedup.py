"""Remove word sequences that occur more than once in a corpus.

A window of W words that occurs twice holds, wherever it lies, a whole block of
(W + 1) / 2 words at a fixed multiple of that length in its document.  So it is
enough to index the non-overlapping blocks of all documents and probe the index with
every rolling window of block length: where there is no hit, there is no repeat.  The
hits are then extended to exact repeats: all windows of W words around hits are
compared, and the runs of repeated windows are the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.joins import counted_side
from tillroll.llm.sightings import CHUNK, ROWS, gather_places, repeated_sightings, scatter, shuffle_parts, unique_pairs, unpack
from tillroll.llm.words import covered, find_words, hash_windows, hash_words, scramble, text_slices, window_starts

#: Bytes of text hashed at a time.
SLICE_BYTES = 4 << 20
#: Bits of a document's key that are enough to report hits.
SHORT_KEY = 2**32 - 1
#: Documents whose removed runs may be broadcast; a run is 8 bytes and covers a window of words at least.
BROADCAST_DOCUMENTS = 500_000

RUNS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())]))
KEPT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])


def _windows(batch: pa.RecordBatch, width: int, least_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Hash, document key and position of all windows in documents of enough words."""
    keys = batch.column("content").to_numpy()
    for at, some in text_slices(batch.column("text"), SLICE_BYTES):
        words = find_words(some)
        starts = window_starts(words.first, width)
        text_of = words.text_of()[starts]
        enough = np.diff(words.first)[text_of] >= least_words
        starts, text_of = starts[enough], text_of[enough]
        yield hash_windows(hash_words(words), starts, width), keys[at + text_of], starts - words.first[text_of]


def regions_with_hits(docs: DataFrame, width: int) -> DataFrame:
    """For each document key, the regions in which a rolling window hits a block at another place.

    Regions are as long as blocks, so a window's first half touches two at most.
    Returns ``short_key`` and ``regions``.  A few regions without repeats can be among
    them, as hits keep 32 bits of a document's key and the index 32 bits of a hash besides
    its partition; none with repeats is missing.
    """
    block, parts = (width + 1) // 2, shuffle_parts(docs)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, keys, places in _windows(batch, block, width):
                aligned, regions, keys = places % block == 0, places // block, keys & SHORT_KEY
                yield scatter(parts, 0, hashes[aligned], short=True)
                yield scatter(parts, 1, hashes[~aligned], keys[~aligned], regions[~aligned], short=True)
                yield scatter(parts, 2, hashes[aligned], keys[aligned], regions[aligned], short=True)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks, held, waiting = None, [], [], 0
        index = again = np.zeros(0, np.uint32)
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    part, blocks = row["part"], []
                    index = again = np.zeros(0, np.uint32)
                if row["kind"] == 0:
                    blocks.append(unpack(row["data"], np.uint32, 0)[0])
                    continue
                if blocks:
                    index, counts = np.unique(np.concatenate(blocks), return_counts=True)
                    again, blocks = index[counts > 1], []
                hashes, keys, regions = unpack(row["data"], np.uint32, 2)
                among = index if row["kind"] == 1 else again
                if len(among):
                    hit = among[np.minimum(np.searchsorted(among, hashes), len(among) - 1)] == hashes
                    held.append(unique_pairs(keys[hit], regions[hit]))
                    waiting += len(held[-1][0])
                if waiting >= CHUNK:
                    yield send(held)
                    held, waiting = [], 0
        if held:
            yield send(held)

    def send(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, regions = unique_pairs(*map(np.concatenate, zip(*held)))
        return scatter(parts, 0, keys.view(np.uint64), regions)

    rows = docs.mapInArrow(anchors, ROWS).repartition(parts, "part").sortWithinPartitions("part", "kind")
    return gather_places(rows.mapInArrow(probe, ROWS), parts).toDF("short_key", "regions")


def repeated_runs(docs: DataFrame, width: int) -> DataFrame:
    """For each document key, the runs of words covered by repeated windows.

    ``docs`` has ``content``, ``text`` and ``regions``; only windows that touch those
    regions with their first half are compared.
    """
    block, parts = (width + 1) // 2, shuffle_parts(docs)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regions = [np.frombuffer(r.as_py(), "<u4").astype(np.int64) for r in batch.column("regions")]
            sizes = np.array([len(r) for r in regions])
            keys = batch.column("content").to_numpy()
            wanted = np.unique(_mix(np.repeat(keys, sizes), np.concatenate(regions))) if len(regions) else keys
            for hashes, keys, places in _windows(batch, width, width):
                near = np.isin(_mix(keys, places // block), wanted) | np.isin(_mix(keys, (places + block - 1) // block), wanted)
                yield scatter(parts, 0, hashes[near], keys[near], places[near])

    def report(keys, places, first_keys, first_places) -> pa.RecordBatch:
        keys, places = unique_pairs(np.r_[keys, first_keys], np.r_[places, first_places])
        return scatter(parts, 0, keys.view(np.uint64), places)

    @F.arrow_udf(RUNS)
    def join_windows(lists: pa.Array) -> pa.Array:
        joined = []
        for places in lists:
            starts = np.frombuffer(places.as_py(), "<u4").astype(np.int64)
            inside = covered(starts, width, int(starts[-1]) + width)
            edges = np.flatnonzero(np.diff(np.r_[0, inside.astype(np.int8), 0])).reshape(-1, 2)
            joined.append([{"start": a, "stop": b} for a, b in edges.tolist()])
        return pa.array(joined, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))

    found = gather_places(repeated_sightings(docs.mapInArrow(windows, ROWS), parts, report, ROWS), parts)
    return found.select(F.col("owner").alias("content"), join_windows("places").alias("runs"))


def _mix(keys: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """One number for a document key and a region."""
    return keys ^ scramble(regions.astype(np.uint64)).view(np.int64)


@F.arrow_udf(KEPT)
def drop_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Words of a text, words in the runs, and the other words joined by one space."""
    rows = []
    for text, removed in zip(texts.to_pylist(), runs.to_pylist()):
        words = (text or "").encode().split()
        n_words = len(words)
        for run in reversed(removed or []):
            del words[run["start"] : run["stop"]]
        rows.append({"n_words": n_words, "n_removed": n_words - len(words), "kept": b" ".join(words).decode()})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def remove_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``.  Windows are judged on the input, so all
    copies of a passage go.  Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the other words joined by one space.  Null text has
    no words.  Equal texts are treated alike, whatever their ids.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    texts = keyed.select("content", "text")
    hits = counted_side(regions_with_hits(texts, width))
    suspects = texts.withColumn("short_key", F.col("content").bitwiseAND(F.lit(SHORT_KEY))).join(hits, "short_key")
    runs = counted_side(repeated_runs(suspects.drop("short_key"), width), BROADCAST_DOCUMENTS)
    result = keyed.join(runs, "content", "left").select("doc_id", drop_runs("text", "runs").alias("r"))
    return result.select("doc_id", "r.*")
