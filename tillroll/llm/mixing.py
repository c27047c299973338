"""Mix sources to target weights by dependent rounding.

A mix takes each document of a source ``target / size`` times on average.  The
whole part of that rate is certain.  The fraction is settled between pairs of
documents: words move from one to the other, in a random direction, until one
of the two is fully in or fully out, and the other carries the rest on.  So the
words taken from a source stay constant at every step, and only the last
undecided document can miss the target, by less than its own size.

Pairs are settled inside small buckets of documents.  What each bucket leaves
undecided moves up a tree of buckets, a fan-in of 64 at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.joins import join_on
from tillroll.llm.words import WORD_PATTERN
from tillroll.session import materialize

#: Undecided documents that meet in one bucket, on average.
FAN_IN = 64

SETTLE_BUCKET = """
aggregate(
  slice(units, 2, size(units)),
  struct(units[0].id AS id, units[0].share AS share, units[0].mass AS mass,
         slice(transform(units, u -> struct(u.id AS id, true AS taken)), 1, 0) AS settled),
  (a, u) -> transform(
    array(struct(
      least((1 - a.share) * a.mass, u.share * u.mass) AS up,
      least(a.share * a.mass, (1 - u.share) * u.mass) AS down)),
    m -> IF(u.draw * (m.up + m.down) < m.down,
      IF((1 - a.share) * a.mass <= u.share * u.mass,
        struct(u.id AS id, u.share - m.up / u.mass AS share, u.mass AS mass,
               concat(a.settled, array(struct(a.id AS id, true AS taken))) AS settled),
        struct(a.id AS id, a.share + m.up / a.mass AS share, a.mass AS mass,
               concat(a.settled, array(struct(u.id AS id, false AS taken))) AS settled)),
      IF(a.share * a.mass <= (1 - u.share) * u.mass,
        struct(u.id AS id, u.share + m.down / u.mass AS share, u.mass AS mass,
               concat(a.settled, array(struct(a.id AS id, false AS taken))) AS settled),
        struct(a.id AS id, a.share - m.down / a.mass AS share, a.mass AS mass,
               concat(a.settled, array(struct(u.id AS id, true AS taken))) AS settled))))[0])
"""


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cycle_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources, in code point order with null last, the weights in turn (one row per source)."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return sources.withColumn("weight", pick.cast("double"))


def share_targets(sources: DataFrame, most_copies: float) -> DataFrame:
    """Add ``target``: the total size shared by weight, with no source above its cap.

    ``sources`` has one row per source with ``source_size`` and ``weight``.  A
    source whose share exceeds ``most_copies`` times its size stops there and the
    excess goes to the others by weight.  In order of cap per weight, the level
    that results from capping all earlier sources rises as long as capping is
    right and falls afterwards, so the largest level is the common one.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cap = F.col("source_size") * F.lit(float(most_copies))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    return (
        sources.withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(cap, F.col("weight") * F.col("level")))
        .drop("level")
    )


def settle_shares(units: DataFrame, seed: int, fan_in: int = FAN_IN) -> DataFrame:
    """Decide which units of each source are taken once more than their whole copies.

    ``units`` holds ``id``, ``source``, ``mass`` (above 0) and ``share`` (strictly
    between 0 and 1).  Returns ``id``, ``source`` and ``taken``.
    """
    draw = lambda salt: (F.xxhash64("id", "source", F.lit(f"{seed}/{salt}")).bitwiseAND(2**52 - 1)) / F.lit(2.0**52)
    buckets = max(1, -(-units.count() // fan_in))
    open_units = units.withColumn("bucket", F.pmod(F.xxhash64("id", "source", F.lit(f"{seed}/bucket")), F.lit(buckets)))
    settled = []
    level = 0
    while True:
        grouped = (
            open_units.withColumn("draw", draw(level))
            .groupBy("source", "bucket")
            .agg(F.sort_array(F.collect_list(F.struct("draw", "id", "share", "mass"))).alias("units"))
            .select("source", "bucket", F.expr(SETTLE_BUCKET).alias("state"))
        )
        grouped = materialize(grouped)
        settled.append(grouped.select("source", F.explode("state.settled").alias("unit")).select("unit.id", "source", "unit.taken"))
        open_units = grouped.select("state.id", "source", "state.share", "state.mass", "bucket")
        if buckets == 1:
            break
        buckets = -(-buckets // fan_in)
        open_units = open_units.withColumn("bucket", F.floor(F.col("bucket") / fan_in))
        level += 1
    settled.append(open_units.select("id", "source", (draw("last") < F.col("share")).alias("taken")))
    return reduce(DataFrame.unionByName, settled)


def mix_copies(sized: DataFrame, targets: DataFrame, seed: int = 0, fan_in: int = FAN_IN) -> DataFrame:
    """How many copies of each document the mix takes: ``doc_id``, ``source``, ``copies``.

    ``sized`` has ``doc_id``, ``source`` and ``size``; ``targets`` one row per
    source with ``source_size`` and ``target``.  Rows that share an id and a source
    are one unit and get the same number of copies.  Documents of size 0 carry
    nothing and are taken once.  The same input always gives the same mix.
    """
    units = sized.groupBy("doc_id", "source").agg(F.sum("size").cast("double").alias("mass"))
    rated = join_on(units, targets.select("source", F.try_divide("target", "source_size").alias("rate")), ["source"])
    units = materialize(
        rated.withColumn("whole", F.when(F.col("mass") > 0, F.floor("rate")).otherwise(1).cast("long"))
        .withColumn("share", F.when(F.col("mass") > 0, F.col("rate") - F.col("whole")).otherwise(0.0))
        .withColumnRenamed("doc_id", "id")
    )
    taken = settle_shares(units.where("share > 0").select("id", "source", "mass", "share"), seed, fan_in)
    more = taken.where("taken").select("id", "source", F.lit(1).alias("more"))
    return join_on(units, more, ["id", "source"], "left").select(
        F.col("id").alias("doc_id"), "source", (F.col("whole") + F.coalesce("more", F.lit(0))).alias("copies")
    )


def plan_mix(docs: DataFrame, weights: tuple[float, ...], most_copies: float = 3.0, seed: int = 0) -> DataFrame:
    """For each document its words, its source's words and target, and the copies the mix takes.

    Null text has no words.  The sources' weights are taken in turn from
    ``weights``.  The tables of sources hold one row per source, so ordering them
    in one task does not depend on the number of documents.
    """
    sized = materialize(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(share_targets(cycle_weights(sources, weights), most_copies))
    planned = join_on(sized, mix_copies(sized, targets, seed), ["doc_id", "source"])
    return join_on(planned, targets.drop("weight"), ["source"])


def repeat_documents(docs: DataFrame, weights: tuple[float, ...], most_copies: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed documents: every row as often as the mix takes it, with the columns of ``docs``."""
    copies = plan_mix(docs, weights, most_copies, seed).select("doc_id", "source", "copies").distinct()
    repeated = join_on(docs, copies.withColumnRenamed("copies", "copies__"), ["doc_id", "source"]).where("copies__ > 0")
    return repeated.withColumn("copies__", F.explode(F.sequence(F.lit(1), F.col("copies__").cast("int")))).select(*docs.columns)
