"""The most similar text for each text, by the words they share.

Two sets of words with a similarity of t have at least t times the words of the larger one
in common.  So if both are put in one order of all words, they share two words within
their first few.  Only sets that share such a pair of words are compared.  Rare words come
first in that order, which keeps the pairs selective, and words that only one side uses
are merely counted, which makes many sets equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import col_of
from tillroll.operators.joins import measured_side
from tillroll.session import materialize


def word_set(text: str | Column) -> Column:
    """The different words of a text in lower case, sorted; words are runs of Unicode letters and digits."""
    words = F.regexp_extract_all(col_of(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(words, F.lower)))


def _known_words(sets: DataFrame, other: DataFrame) -> DataFrame:
    """Sets of ``words`` with ``known``: their words that the other side has, too, those in few sets first.

    The other words only count for the size ``n``.
    """
    each = sets.union(other).select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    theirs = other.select(F.explode("words").alias("word")).distinct()
    counts = measured_side(each.join(theirs, "word", "left_semi"))
    ranked = F.sort_array(F.collect_list(F.struct("sets", "word")))["word"]
    single = sets.select("words", F.explode("words").alias("word")).join(counts, "word")
    return materialize(single.groupBy("words").agg(ranked.alias("known"), F.first(F.size("words")).alias("n")))


def _keys(known: Column, n: Column, least: float) -> Column:
    """Keys of which two similar sets share at least one.

    Sets of one or two words also have single words as keys, as one of them can be enough.
    """
    first = F.slice(known, 1, F.greatest(F.size(known) - F.ceil(n * least) + 2, F.lit(0)).cast("int"))
    pairs = F.flatten(F.transform(first, lambda a, i: F.transform(F.slice(first, i + 2, F.size(first)), lambda b: F.concat_ws(" ", a, b))))
    return F.when(n > 2, pairs).otherwise(F.concat(pairs, known))


def best_matches(texts: DataFrame, choices: DataFrame, least: float = 0.5) -> DataFrame:
    """For each different word set of ``texts``, the most similar of the ``choices``.

    Both have one column, ``text``.  The similarity is the number of common words divided by the
    number of different words in both.  Returns ``words``, ``match`` and ``similarity`` where that is
    ``least`` (0.5 or more) or above; ties go to the smallest text by code point.  Null texts and texts
    without words match nothing.
    """
    if not 0.5 <= least <= 1:
        raise ValueError("least must lie between 0.5 and 1")
    own = materialize(texts.select("text").distinct().select(word_set("text").alias("words")).where("size(words) > 0").distinct())
    offered = choices.select("text").distinct().select("text", word_set("text").alias("words")).where("size(words) > 0").groupBy("words").agg(F.min("text").alias("match"))
    offered = materialize(offered)
    own_known = _known_words(own, offered.select("words"))
    their_known = _known_words(offered.select("words"), own).join(offered, "words").groupBy("known", "n").agg(F.min("match").alias("match"))

    keyed = lambda sets: sets.withColumn("key", F.explode(_keys(F.col("known"), F.col("n"), least)))
    # A set meets many others, so the few and small rows are spread over all tasks.
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = keyed(own_known.select("known", "n").distinct()).repartition(parts, "key", "known")
    right = measured_side(keyed(their_known).select("key", "match", F.col("known").alias("their_known"), F.col("n").alias("their_n")))
    common = F.size(F.array_intersect("known", "their_known"))
    found = left.join(right, "key").select("known", "n", "match", (common / (F.col("n") + F.col("their_n") - common)).alias("similarity"))
    best = found.where(F.col("similarity") >= least).groupBy("known", "n").agg(F.min(F.struct((-F.col("similarity")).alias("rest"), "match")).alias("best"))
    return own_known.join(measured_side(best), ["known", "n"]).select("words", "best.match", (-F.col("best.rest")).alias("similarity"))
