"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects vectors on a few random directions and cuts each projection into
intervals; the intervals a vector falls into are its bucket.  A query visits its own
bucket and those reached by moving to a neighbouring interval in some directions, in
order of the squared distance it has to move, which estimates how likely they hold a
near vector.  What the tables find is ranked by the exact inner product.

The largest inner product becomes the smallest distance by one more coordinate, which
gives all indexed vectors the same length.

Only vectors with equally many components have an inner product, so each number of
components is searched on its own.  Where few vectors share it, all are compared, and so
they are for queries for which the tables find fewer vectors than wanted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.sightings import shuffle_parts
from tillroll.session import materialize

#: Vectors that a bucket should hold, on average.
BUCKET_VECTORS = 200
#: Vectors compared in one task, on average; buckets that are larger on their own are cut into blocks.
BLOCK_VECTORS = 50_000
#: Up to so many vectors with equally many components are all compared with each other.
FEW_VECTORS = 1_000
#: Vectors and queries whose products are held at a time.
CHUNK_VECTORS, BLOCK_QUERIES = 1_000, 2_000
#: Pairs of query and vector that a task holds before it drops all but the best of each query.
HELD_PAIRS = 1_000_000
#: Queries whose moves to other buckets are put in order at a time.
MOVED_QUERIES = 200
#: Rows and queries of the sample on which the number of probes is fitted.
SAMPLE_ROWS, SAMPLE_QUERIES = 20_000, 100
#: Tables, each of which can find a vector once.
TABLES = 4
#: Slack for rounding in products of matrices; candidates within it are compared exactly.
SLACK = 1e-9

FOUND = "query_id long, ids array<long>, scores array<double>"


@dataclass(frozen=True)
class Tables:
    """Random directions (table, direction, coordinate), offsets, interval width and number of probes."""

    directions: np.ndarray
    offsets: np.ndarray
    width: float
    longest: float
    probes: int

    def places(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Positions of vectors in units of intervals, per table and direction."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        scale = norms if queries else self.longest
        extra = np.zeros_like(norms) if queries else np.sqrt(np.maximum(0, 1 - (norms / self.longest) ** 2))
        return np.einsum("nd,tkd->ntk", np.hstack([vectors / scale, extra]), self.directions) / self.width + self.offsets

    def keys(self, cells: np.ndarray) -> np.ndarray:
        """One number for each table's bucket; tables lie on the second last axis."""
        return self._short(self._sums(cells))

    def visited(self, vectors: np.ndarray, ordered: bool = False) -> np.ndarray:
        """Keys of the buckets that each query visits in each table, on request the likeliest first."""
        places = self.places(vectors, queries=True)
        moves = np.array(list(product((-1, 0, 1), repeat=places.shape[-1])))
        within = places - np.floor(places)
        cost = np.stack([within**2, np.zeros_like(within), (1 - within) ** 2], axis=-1)
        total = sum(cost[..., i, moves[:, i] + 1] for i in range(moves.shape[1]))
        if ordered:
            best = np.argsort(total, axis=-1, kind="stable")[..., : self.probes]
        else:
            best = np.argpartition(total, self.probes - 1, axis=-1)[..., : self.probes]
        return self._short(self._sums(np.floor(places))[..., None] + self._sums(moves)[best])

    @staticmethod
    def _sums(cells: np.ndarray) -> np.ndarray:
        """Sums of intervals with random weights; a move adds the same to the sum of every bucket."""
        weights = np.random.default_rng(1).integers(2**63, size=cells.shape[-1]) | 1
        return (cells.astype(np.int64) * weights).sum(-1)

    @staticmethod
    def _short(sums: np.ndarray) -> np.ndarray:
        return (sums.view(np.uint64) >> np.uint64(33)).astype(np.int32)


def make_tables(sample: np.ndarray, rows: int, longest: float, wanted: int, recall: float, tables: int = TABLES, seed: int = 0) -> Tables:
    """Draw the tables for ``rows`` vectors and fit the probes to a recall on a sample of them."""
    draw = np.random.default_rng(seed)
    n_directions = int(np.clip(round(np.log(max(rows, 1) / BUCKET_VECTORS) / np.log(3)), 1, min(7, sample.shape[1])))
    size = sample.shape[1] + 1
    directions = np.stack([np.linalg.qr(draw.normal(size=(size, n_directions)))[0].T for _ in range(tables)]) * np.sqrt(size)
    made = Tables(directions, draw.uniform(size=(tables, n_directions)), 1.5, longest, 3**n_directions)
    queries = sample[:SAMPLE_QUERIES]
    scores = queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argsort(-scores, axis=1)[:, : min(wanted, len(sample) - 1)]
    own, visited = made.keys(np.floor(made.places(sample, queries=False))), made.visited(queries, ordered=True)
    order = np.stack([
        np.where((hit := visited[q][:, None, :] == own[nearest[q]].T[:, :, None]).any(-1), hit.argmax(-1), made.probes).min(0)
        for q in range(len(queries))
    ])
    needed = int(np.quantile(order, recall, method="higher")) + 1 if order.size else made.probes
    return Tables(directions, made.offsets, made.width, longest, min(needed, made.probes))


def search_part(vectors: pa.Table, queries: pa.Table, wanted: int) -> pa.Table:
    """The best ``wanted`` vectors for each query among the buckets of one part.

    Vectors whose product with a query is below its ``least`` are left out.
    """
    schema = pa.schema([("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64()))])
    if not len(vectors) or not len(queries):
        return schema.empty_table()
    ids, rows, bucket = vectors.column("vec_id").to_numpy(), _matrix(vectors.column("vector")), vectors.column("bucket").to_numpy()
    order = np.argsort(bucket, kind="stable")
    ids, rows = ids[order], rows[order]
    buckets, starts = np.unique(bucket[order], return_index=True)
    bounds = np.r_[starts, len(ids)]
    blocks = (queries.slice(at, BLOCK_QUERIES) for at in range(0, len(queries), BLOCK_QUERIES))
    return pa.concat_tables([schema.empty_table(), *(_search_block(ids, rows, buckets, bounds, block, wanted, schema) for block in blocks)])


def _search_block(ids: np.ndarray, rows: np.ndarray, buckets: np.ndarray, bounds: np.ndarray, queries: pa.Table, wanted: int, schema: pa.Schema) -> pa.Table:
    """:func:`search_part` for a few queries; the vectors of ``buckets[i]`` begin at ``bounds[i]``."""
    asked, probes, least = queries.column("vec_id").to_numpy(), _matrix(queries.column("vector")), queries.column("least").to_numpy().copy()
    lists = queries.column("buckets").combine_chunks()
    visits, visitor = lists.flatten().to_numpy(), np.repeat(np.arange(len(asked)), lists.value_lengths().to_numpy())
    by_bucket = np.argsort(visits, kind="stable")
    low, high = (np.searchsorted(visits[by_bucket], buckets, side=side) for side in ("left", "right"))

    def best(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        """The best pairs of each query, sorted, with exact scores."""
        q, v = map(np.concatenate, zip(*found))
        other = asked[q] != ids[v]
        q, v = q[other], v[other]
        scores = np.concatenate([np.zeros(0), *(
            np.einsum("ij,ij->i", probes[q[i : i + 100_000]], rows[v[i : i + 100_000]]) for i in range(0, len(q), 100_000)
        )])
        order = np.lexsort((ids[v], -scores, q))
        q, v, scores = q[order], v[order], scores[order]
        place = np.arange(len(q)) - np.searchsorted(q, np.arange(len(asked)))[q]
        last = place == wanted - 1
        least[q[last]] = np.maximum(least[q[last]], scores[last])
        return q[place < wanted], v[place < wanted], scores[place < wanted]

    found, held = [(np.zeros(0, int), np.zeros(0, int))], 0
    for i in np.flatnonzero(high > low):
        who = visitor[by_bucket[low[i] : high[i]]]
        for start in range(bounds[i], bounds[i + 1], CHUNK_VECTORS):
            scores = probes[who] @ rows[start : min(start + CHUNK_VECTORS, bounds[i + 1])].T
            q, v = np.nonzero(scores >= least[who][:, None] - SLACK)
            found.append((who[q], v + start))
            held += len(q)
            if held > HELD_PAIRS:
                found = [best(found)[:2]]
                held = len(found[0][0])
    q, v, scores = best(found)
    present, first = np.unique(q, return_index=True)
    offsets = pa.array(np.r_[first, len(q)], pa.int32())
    return pa.table([pa.array(asked[present]), pa.ListArray.from_arrays(offsets, pa.array(ids[v])), pa.ListArray.from_arrays(offsets, pa.array(scores))], schema)


def compare_part(vectors: pa.Table, queries: pa.Table, wanted: int) -> pa.Table:
    """The best ``wanted`` vectors for each query among all vectors of one part."""
    vectors = vectors.append_column("bucket", pa.array(np.zeros(len(vectors), np.int32)))
    queries = queries.append_column("buckets", pa.array([[0]] * len(queries), pa.list_(pa.int32())))
    return search_part(vectors, queries.append_column("least", pa.array(np.full(len(queries), -np.inf))), wanted)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and is not zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def search_tables(vectors: DataFrame, rows: int, longest: float, wanted: int, recall: float, seed: int) -> DataFrame:
    """What the tables find for each query, in parts, among ``rows`` vectors with equally many components."""
    sample = _matrix(vectors.orderBy(F.xxhash64("vec_id", F.lit(seed))).select("vector").limit(SAMPLE_ROWS).toArrow().column("vector"))
    tables = make_tables(sample, rows, longest, wanted, recall, seed=seed)
    few = sample[: rows // 10]  # what is farther than the nearest of these is not among the nearest of all

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def own_buckets(vector: pa.Array) -> pa.Array:
        return pa.array(list(tables.keys(np.floor(tables.places(_matrix(vector), queries=False)))), pa.list_(pa.int32()))

    indexed = vectors.select("vec_id", "vector", F.posexplode(own_buckets("vector")).alias("table", "bucket"))
    fullest = indexed.groupBy("table", "bucket").count().agg(F.max("count")).first()[0]
    blocks, spread = -(-fullest // BLOCK_VECTORS), max(-(-shuffle_parts(vectors) // TABLES), -(-rows // BLOCK_VECTORS))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each query, table and group of buckets, with those that the query visits."""
        for batch in (b.slice(at, MOVED_QUERIES) for b in batches for at in range(0, len(b), MOVED_QUERIES)):
            asked = _matrix(batch.column("vector"))
            least = np.full(len(asked), -np.inf)
            if len(few) > wanted:  # one more, as the query may be in the sample
                least = np.partition(asked @ few.T, -wanted - 1, axis=1)[:, -wanted - 1]
            for table, keys in enumerate(tables.visited(asked).swapaxes(0, 1)):
                group = keys % spread + np.arange(len(asked))[:, None] * spread
                sizes = np.bincount(group.ravel(), minlength=len(asked) * spread)
                filled = np.flatnonzero(sizes)
                buckets = keys.ravel()[np.argsort(group.ravel(), kind="stable")]
                query = filled // spread
                yield pa.record_batch({
                    "table": pa.array(np.full(len(filled), table), pa.int32()), "group": pa.array(filled % spread, pa.int32()),
                    "vec_id": batch.column("vec_id").take(pa.array(query)), "vector": batch.column("vector").take(pa.array(query)),
                    "least": pa.array(least[query]),
                    "buckets": pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes[filled])], pa.int32()), pa.array(buckets, pa.int32())),
                })

    part = F.struct("table", "group", "block").alias("part")
    indexed = indexed.withColumns({"group": F.pmod("bucket", F.lit(spread)), "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks))})
    queries = vectors.where("is_query").select("vec_id", "vector")
    kind = queries.schema["vector"].dataType.simpleString()
    asked = queries.mapInArrow(visits, f"table int, group int, vec_id long, vector {kind}, least double, buckets array<int>")
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    indexed, asked = indexed.select(part, "vec_id", "vector", "bucket"), asked.select(part, "vec_id", "vector", "least", "buckets")
    return indexed.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(lambda left, right: search_part(left, right, wanted), FOUND)


def compare_all(vectors: DataFrame, asked: DataFrame, wanted: int, blocks: int = 1, asked_blocks: int = 1) -> DataFrame:
    """The best of all vectors with as many components as each query, in parts."""
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = F.struct(F.size("vector").alias("size"), "block", "asked_block").alias("part")
    indexed = vectors.withColumn("block", dealt(blocks)).withColumn("asked_block", every(asked_blocks)).select(part, "vec_id", "vector")
    asked = asked.withColumn("asked_block", dealt(asked_blocks)).withColumn("block", every(blocks)).select(part, "vec_id", "vector")
    return indexed.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(lambda left, right: compare_part(left, right, wanted), FOUND)


def best_found(found: DataFrame, wanted: int) -> DataFrame:
    """Merge what parts found: ``query_id`` and ``best``, sorted."""
    pairs = F.arrays_zip(F.transform("scores", lambda s: -s).alias("s"), F.col("ids").alias("id"))
    ranked = F.slice(F.sort_array(F.flatten(F.collect_list(pairs))), 1, TABLES * wanted)
    return found.groupBy("query_id").agg(F.slice(F.array_distinct(ranked), 1, wanted).alias("best"))


def search_many(vectors: DataFrame, rows: int, longest: float, wanted: int, recall: float, seed: int) -> DataFrame:
    """The best that the tables find; queries for which that is too little are compared with all ``rows`` vectors."""
    best = materialize(best_found(search_tables(vectors, rows, longest, wanted, recall, seed), wanted))
    full = best.where(F.size("best") >= min(wanted, rows - 1))
    short = materialize(vectors.where("is_query").join(full, F.col("vec_id") == F.col("query_id"), "left_anti"))
    n_short = short.count()
    if not n_short:
        return full
    compared = compare_all(vectors, short, wanted, -(-rows // BLOCK_VECTORS), -(-n_short // BLOCK_QUERIES))
    return full.union(best_found(compared, wanted))


def nearest_vectors(vectors: DataFrame, is_query: Column, wanted: int = 20, recall: float = 0.95, seed: int = 0) -> DataFrame:
    """The ``wanted`` vectors with the largest inner product found for each query.

    ``vectors`` has ``vec_id`` and ``vector`` (an array of numbers); ``is_query`` selects the
    queries among them.  Null and zero vectors and those with null or non-finite components
    take no part; the others are compared with those that have as many components.  Rows with
    one ``vec_id`` are one vector, the smallest if they differ.  The
    tables index every vector; ``recall`` is fitted on a sample of bounded size.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``, and a query never finds itself.
    """
    short = vectors.schema["vector"].dataType == T.ArrayType(T.FloatType(), vectors.schema["vector"].dataType.containsNull)
    kind = "array<float>" if short else "array<double>"  # products are taken in double precision
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast(kind).alias("vector"), is_query.alias("is_query"))
    vectors = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    vectors = materialize(vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.bool_or("is_query").alias("is_query")))
    length, size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))), F.size("vector")
    kinds = vectors.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("rows"), F.max(length).alias("longest")).collect()
    many = [k for k in kinds if k["rows"] > FEW_VECTORS]
    searched = [search_many(vectors.where(size == k["size"]), k["rows"], k["longest"], wanted, recall, seed) for k in many]
    if len(many) < len(kinds) or not kinds:
        rest = vectors.where(~size.isin([k["size"] for k in many]))
        searched.append(best_found(compare_all(rest, rest.where("is_query"), wanted), wanted))
    best = reduce(DataFrame.union, searched)
    return best.select("query_id", F.posexplode("best").alias("at", "b")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("b.id").alias("vec_id"), (-F.col("b.s")).alias("score")
    )
