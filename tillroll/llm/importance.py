"""Draw documents so that their words are distributed as in a target corpus.

Words and word pairs are counted in hash buckets, over all documents and over the target.
A document's weight is the mean log ratio of the two over its buckets, looked up in one
array.  Adding Gumbel noise to the weights and keeping the highest sums draws documents
without replacement in proportion to the exponential of their weights.

The highest sums are found by parallel sorting with regular samples: every partition sorts
its own rows and gives each so many-th of them as a sample.  The samples, in order, split all
rows into segments of nearly equal size.  Counts per segment tell which segments the draw
reaches; only those are exchanged, sorted, and numbered on from the counts before them.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.words import find_words, text_slices
from tillroll.session import materialize

#: Hash buckets of words and word pairs.
BUCKETS = 10_000
#: Words of the longest feature.
LONGEST = 2
#: Bytes of text read at a time.
SLICE_BYTES = 2 << 20
#: Samples per segment, from which the bounds of the segments are chosen.
SAMPLES = 32
#: Bytes of a word up to which words are hashed together.
SHORT_WORD = 48

_BYTES = np.arange(256)
#: All but digits, small letters and characters beyond ASCII ends a word.
_BREAKS = ~(((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128))


def _crc_table() -> np.ndarray:
    """What each byte contributes to a CRC-32 (reflected polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of data[start:end] for each range, each continuing from a CRC ``before`` it."""
    sizes = np.minimum(ends - starts, SHORT_WORD + 1).astype(np.uint8)
    order = np.argsort(sizes, kind="stable")[::-1]
    left = len(order) - np.searchsorted(sizes[order[::-1]], np.arange(1, SHORT_WORD + 1))  # ranges with an n-th byte
    state, at = ~before[order], starts[order]
    for n, some in enumerate(left.tolist()):
        if not some:
            break
        state[:some] = _CRC[(state[:some] ^ data[at[:some] + n]) & 0xFF] ^ (state[:some] >> 8)
    result = np.empty(len(order), dtype=np.uint32)
    result[order] = ~state
    for i in np.flatnonzero(sizes > SHORT_WORD):
        result[i] = zlib.crc32(data[starts[i] : ends[i]], int(before[i]))
    return result


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features, the position of each one's text, and the number of words of each text.

    Features are all runs of one to ``LONGEST`` words, joined by a space, repeats included.
    """
    words = find_words(texts, lower=True, breaks=_BREAKS)
    text_of = words.text_of()
    sums = crc32_ranges(words.data, words.starts, words.ends, np.zeros(len(text_of), np.uint32))
    buckets, owners = [sums % BUCKETS], [text_of]
    for more in range(1, LONGEST):
        spaced = _CRC[(~sums[:-1] ^ 32) & 0xFF] ^ (~sums[:-1] >> 8)
        sums = crc32_ranges(words.data, words.starts[more:], words.ends[more:], ~spaced)
        inside = text_of[more:] == text_of[: len(sums)]
        buckets.append(sums[inside] % BUCKETS)
        owners.append(text_of[more:][inside])
    return np.concatenate(buckets), np.concatenate(owners), np.diff(words.first)


def count_features(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, some in text_slices(batch.column("text"), SLICE_BYTES):
                counts += np.bincount(feature_buckets(some)[0], minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": pa.array(filled), "n": pa.array(counts[filled])})

    totals = np.zeros(BUCKETS, dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[row[0]] = row[1]
    return totals


def bucket_gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log ratio of a bucket's share in the target and everywhere, rounded down."""
    scale = (float(everywhere.sum()) + BUCKETS, float(target.sum()) + BUCKETS)
    ratios = zip(everywhere.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * scale[0] / ((s + 1) * scale[1]))) for s, t in ratios])


def weigh(text: Column, gains: np.ndarray) -> Column:
    """``n_words``, ``n_features`` and ``weight``: the mean gain of a text's features rounded down, 0 without any."""
    fields = ("n_words", "n_features", "weight")

    @F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in fields]))
    def weighed(texts: pa.Array) -> pa.Array:
        found = [np.zeros((3, 0), dtype=np.int64)]
        for _, some in text_slices(texts, SLICE_BYTES):
            buckets, owners, n_words = feature_buckets(some)
            n_features = np.bincount(owners, minlength=len(some))
            sums = np.bincount(owners, weights=gains[buckets], minlength=len(some)).astype(np.int64)  # exact below 2**53
            found.append(np.stack([n_words, n_features, sums // np.maximum(n_features, 1)]))
        return pa.StructArray.from_arrays([pa.array(column) for column in np.concatenate(found, axis=1)], list(fields))

    return weighed.asNondeterministic()(text)  # so that Spark evaluates it once per text, not once per field


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """1,000 times a Gumbel variate, rounded down, that depends on the seed and the id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def rank_highest(rows: DataFrame, wanted: Column, score: str, tie: str, percent: int) -> DataFrame:
    """Add ``rank``: 1, 2, 3, ... for the highest scores among the wanted rows, null for all others.

    As many rows get a rank as ``percent`` of the wanted ones, rounded down.  Ties go to the smaller ``tie``,
    null first.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(score).desc(), F.col(tie).asc_nulls_first()]
    runs = rows.withColumn("_wanted", F.coalesce(wanted, F.lit(False))).sortWithinPartitions(F.col("_wanted").desc(), *order)
    # This id numbers the rows of a partition from 0 in its lower bits, and tells rows of equal score and tie apart.
    runs = materialize(runs.withColumn("_place", F.monotonically_increasing_id()))
    chosen = runs.where("_wanted")
    total = chosen.count()
    draw, stride = total * percent // 100, max(1, total // (parts * SAMPLES))

    sample = chosen.where(F.col("_place").bitwiseAND((1 << 33) - 1) % stride == 0).select(score, tie, "_place").collect()
    samples = sorted((-s, t is not None, t, place) for s, t, place in sample)
    bounds = samples[:: max(1, -(-len(samples) // parts))][1:]

    @F.arrow_udf("int")
    def segment_of(scores: pa.Array, ties: pa.Array, places: pa.Array) -> pa.Array:
        keys = zip(scores.to_pylist(), ties.to_pylist(), places.to_pylist())
        return pa.array([bisect_right(bounds, (-s, t is not None, t, place)) for s, t, place in keys], pa.int32())

    chosen = materialize(chosen.withColumn("_segment", segment_of(score, tie, "_place")))
    sizes = dict(chosen.groupBy("_segment").count().collect())
    before = [0]
    for segment in range(len(bounds) + 1):
        before.append(before[-1] + sizes.get(segment, 0))
    reached = sum(count < draw for count in before[:-1])

    ranked = chosen.where(F.col("_segment") < reached).repartitionById(max(1, reached), F.col("_segment"))
    ranked = ranked.sortWithinPartitions(*order, "_place").withColumn("_at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    starts = F.array(*map(F.lit, before)).cast("array<long>")
    rank = F.element_at(starts, F.col("_segment") + 1) + F.col("_at") + 1
    ranked = ranked.select(*rows.columns, F.when(rank <= draw, rank).alias("rank"))
    others = runs.where("not _wanted").select(*rows.columns).union(chosen.where(F.col("_segment") >= reached).select(*rows.columns))
    return ranked.union(others.withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 0) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, by their likeness to the target's texts.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; null text is empty.  Returns for every
    row ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` (the weight with noise) and ``rank``, null
    if it isn't drawn.  Rows with equal ids get equal noise.  Without a target or documents, weights are
    still defined: every bucket counts one feature more than it holds.
    """
    gains = bucket_gains(count_features(docs), count_features(target))
    scored = docs.select("doc_id", weigh(F.col("text"), gains).alias("found")).select("doc_id", "found.*")
    scored = scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    return rank_highest(scored, F.col("n_words") >= least_words, "score", "doc_id", percent)
