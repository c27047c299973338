"""Quality features of documents and thresholds that adapt to language and source.

A few base rules are absolute.  Everything else is judged against documents of the
same language and source: each feature's distribution is kept as a mergeable
quantile sketch (counts over logarithmic buckets), and a document fails if a
feature lies far outside the bulk of its group.  The fewer documents a group has, the
more it is judged like its language.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.joins import counted_side, join_on
from tillroll.llm.words import covered, find_words, hash_windows, hash_words, scramble, text_slices, utf8_buffers, window_starts
from tillroll.session import materialize

#: Bytes of text analysed at a time.
SLICE_BYTES = 1 << 20
#: Words of the window that must not repeat within a text.
WINDOW = 8

FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")

#: Ratios of a document that are compared within its group.
RATIOS = ("symbols_per_word", "chars_per_word", "capitals_per_char", "dup_lines_per_word")

#: Sketch buckets grow by this factor, which bounds the relative error of a quantile.
GROWTH = 1.002
#: Ratios below this are one bucket.
SMALLEST = 1e-4
#: How many times farther than its group's quartile a document may lie from the median.
SPREAD = 10.0
#: Stands for the distance between quartile and median where most documents of a group are equal, and
#: for the least one as a share of the median.
NO_SPREAD = 0.01
#: Weight, in documents, of its language beside each group's own documents.
LENT_DOCUMENTS = 100
#: Groups whose limits may be broadcast.
BROADCAST_GROUPS = 200_000

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets])


def _duplicate_lines(text: str | None) -> int:
    seen, repeats = set(), 0
    for line in (text or "").split("\n"):
        if line.strip(" \t\x0b\x0c\r"):
            repeats += line in seen
            seen.add(line)
    return repeats


def _features(texts: pa.Array) -> list[np.ndarray]:
    words = find_words(texts)
    data, offsets = utf8_buffers(texts)
    inside = _per_text((data & 0xC0) != 0x80, offsets) - _per_text((data == 32) | ((data >= 9) & (data <= 13)), offsets)
    starts = window_starts(words.first, WINDOW)
    text_of = words.text_of()
    repeated = np.zeros(len(starts), dtype=bool)
    if len(starts):
        windows = hash_windows(hash_words(words), starts, WINDOW) ^ scramble(text_of[starts].astype(np.uint64))
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    in_repeat = covered(starts[repeated], WINDOW, len(text_of))
    return [
        np.diff(words.first), inside, _per_text(_SYMBOL[data], offsets),
        np.fromiter(map(_duplicate_lines, texts.to_pylist()), np.int64, len(texts)),
        _per_text(in_repeat, words.first), _per_text(_CAPITAL[data], offsets),
    ]


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in FEATURES]))
def _text_features(texts: pa.Array) -> pa.Array:
    """Counts of a text: words, code points in them, symbols, repeated lines, repeated words and capitals."""
    parts = [_features(some) for _, some in text_slices(texts, SLICE_BYTES)] or [[np.zeros(0, np.int64)] * len(FEATURES)]
    return pa.StructArray.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)], list(FEATURES))


#: Declared as not deterministic so that Spark evaluates it once per text, not once per use.
text_features = _text_features.asNondeterministic()


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or more than 30% of the words lie in repeated windows."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def with_ratios(docs: DataFrame) -> DataFrame:
    """Add the ratios that are compared within a group; null without words."""
    per_word = lambda name: F.try_divide(F.col(name), F.col("n_words"))
    return docs.withColumns({
        "symbols_per_word": per_word("n_symbols"),
        "chars_per_word": per_word("word_chars"),
        "capitals_per_char": F.try_divide("n_capitals", "word_chars"),
        "dup_lines_per_word": per_word("n_dup_lines"),
    })


def sketch_ratios(docs: DataFrame) -> DataFrame:
    """Quantile sketches per language, source and ratio: ``bucket`` and its number ``n`` of documents.

    Sketches of parts of a corpus merge by adding ``n`` of equal buckets.
    """
    bucket = lambda name: F.ceil(F.log(F.greatest(F.col(name), F.lit(SMALLEST)) / SMALLEST) / F.log(F.lit(GROWTH))).cast("int")
    ratios = F.explode(F.array(*(F.struct(F.lit(n).alias("ratio"), bucket(n).alias("bucket")) for n in RATIOS)))
    return (
        docs.where("n_words > 0").select("lang", "source", ratios.alias("r"))
        .groupBy("lang", "source", "r.ratio", "r.bucket").agg(F.count(F.lit(1)).alias("n"))
    )


def quartiles(sketches: DataFrame, *keys: str) -> DataFrame:
    """``keys``, ``ratio``, its quartiles ``q1`` to ``q3`` and the number ``n`` of documents."""
    group = Window.partitionBy(*keys, "ratio")
    value = F.when(F.col("bucket") > 0, F.lit(SMALLEST) * F.pow(F.lit(GROWTH), F.col("bucket"))).otherwise(0.0)
    at = lambda share: F.min(F.when(F.col("below") >= share * F.col("total"), value))
    merged = sketches.groupBy(*keys, "ratio", "bucket").agg(F.sum("n").alias("n"))
    merged = merged.withColumn("below", F.sum("n").over(group.orderBy("bucket"))).withColumn("total", F.sum("n").over(group))
    return merged.groupBy(*keys, "ratio").agg(at(0.25).alias("q1"), at(0.5).alias("q2"), at(0.75).alias("q3"), F.sum("n").alias("n"))


def lean_on(own: DataFrame, wider: DataFrame, keys: list[str]) -> DataFrame:
    """Mix each group's quartiles with those of a wider group, as if that lent it a fixed number of documents."""
    wider = wider.select(*keys, *(F.col(q).alias(f"wider_{q}") for q in ("q1", "q2", "q3")))
    mixed = {q: (F.col("n") * F.col(q) + LENT_DOCUMENTS * F.col(f"wider_{q}")) / (F.col("n") + LENT_DOCUMENTS) for q in ("q1", "q2", "q3")}
    return join_on(own, wider, keys).withColumns(mixed).select(*own.columns)


def adaptive_limits(sketches: DataFrame, spread: float = SPREAD) -> DataFrame:
    """For each language and source, the accepted range of each ratio: ``limits``, a map to ``low`` and ``high``.

    A limit lies ``spread`` times as far beyond the group's quartile as that is from the median, so up to a
    quarter of bad documents on one side hardly moves it.  Groups lean on their language, and
    languages on the whole corpus: the fewer documents a group has, the more.
    """
    by_lang = lean_on(quartiles(sketches, "lang"), quartiles(sketches), ["ratio"])
    groups = lean_on(quartiles(sketches, "lang", "source"), by_lang, ["lang", "ratio"])
    measured = lambda distance: F.when(distance > 0, distance).otherwise(NO_SPREAD)
    beyond = lambda distance: spread * F.greatest(measured(distance), NO_SPREAD * F.col("q2"))
    low, high = F.col("q1") - beyond(F.col("q2") - F.col("q1")), F.col("q3") + beyond(F.col("q3") - F.col("q2"))
    limits = F.map_from_entries(F.collect_list(F.struct("ratio", F.struct(low.alias("low"), high.alias("high")))))
    return groups.groupBy("lang", "source").agg(limits.alias("limits"))


def measure_documents(docs: DataFrame, *keep: str | Column) -> DataFrame:
    """``lang``, ``source``, the columns to keep and the features of each text."""
    return docs.select(*keep, "lang", "source", text_features("text").alias("found__")).select("*", "found__.*").drop("found__")


def learn_limits(measured: DataFrame) -> DataFrame:
    """The limits of every language and source, from all measured documents."""
    return adaptive_limits(sketch_ratios(with_ratios(measured)))


def judge_documents(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    Null languages and sources are groups of their own.  A document without words
    has no ratios and fails the base rules.
    """
    within = reduce(and_, (F.coalesce(F.col(name).between(F.col("limits__")[name]["low"], F.col("limits__")[name]["high"]), F.lit(True)) for name in RATIOS))
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    limits = counted_side(limits.withColumnRenamed("limits", "limits__"), BROADCAST_GROUPS)
    judged = join_on(with_ratios(measured), limits, ["lang", "source"], "left")
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & within).drop("limits__")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with the columns of ``docs``.

    The limits need the features of all documents first, so texts are analysed
    twice; that is cheaper than shuffling them.
    """
    measured = measure_documents(docs, F.struct(*docs.columns).alias("row__"))
    return judge_documents(measured, learn_limits(measured.drop("row__"))).where("kept").select("row__.*")
