"""Groups of near-duplicate documents by an exact Jaccard join of their word shingles.

Two sets with a Jaccard similarity of t or more and a and b elements differ in at most
(1 - t) / (1 + t) * (a + b) elements.  A parity sketch holds one bit per hash value,
flipped by each element with that value, so the Hamming distance of two sketches is at
most that difference.  A sketch is cut into more segments than elements may differ;
then two similar sets have an equal segment.  Sets of similar size use the same
segments: sizes form bands, each joined with itself and the next.

Documents that share no more than a common passage would often share a segment that
holds nothing else.  So segments of common shingles alone are compared only for sets that
have too few others for one of those to be equal for certain.  Which shingles count as
common is learned from a sample; it affects the work, never the result.

Near copies have most segments in common.  Each would connect the same sets again, so segments
are sent under a name that most copies share, and each set is connected with its name once.

Sets that share a segment are candidates, and candidates of candidates form clusters.
Inside a cluster, bit sketches of whole sets are compared first: sets whose Hamming distance
exceeds what similar sets may differ in are no longer candidates, which splits clusters
and spares their texts a second reading.  What remains is decided on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.joins import counted_side
from tillroll.llm.sightings import ROWS, repeated_sightings, scatter, shuffle_parts, unique_pairs, unpack
from tillroll.llm.words import find_words, hash_windows, hash_words, scramble, text_slices
from tillroll.session import materialize, scratch_dir

#: Bytes of text hashed at a time.
SLICE_BYTES = 2 << 20
#: Sets of a block, and the elements that they hold together.  A task compares two blocks; larger
#: clusters are cut into several, and all pairs of blocks are compared.
BLOCK_SETS, BLOCK_ELEMENTS = 20_000, 4_000_000
#: Documents sampled to learn common shingles, and how many of them must hold one.
SAMPLE_DOCUMENTS, COMMON_FROM = 50_000, 3


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words``-word shingles, linked from a similarity of ``percent`` / 100."""

    words: int = 5
    percent: int = 80

    def most_different(self, total: int | np.ndarray) -> int | np.ndarray:
        """The most elements in which two similar sets of ``total`` elements together differ."""
        return (100 - self.percent) * total // (100 + self.percent)


@lru_cache(maxsize=4)
def band_starts(percent: int) -> np.ndarray:
    """The smallest size of each band; similar sets lie in one band or in two neighbouring ones."""
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(100 * starts[-1] // percent + 1)
    return np.array(starts)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different shingle hashes of each text, and where each text's begin."""
    found = find_words(texts, lower=True)
    counts = np.diff(found.first)
    width = np.minimum(counts, words)
    n_shingles = np.where(counts > 0, counts - width + 1, 0)
    text_of = np.repeat(np.arange(len(counts)), n_shingles)
    starts = np.arange(len(text_of)) + np.repeat(found.first[:-1] - (np.cumsum(n_shingles) - n_shingles), n_shingles)
    hashes = hash_windows(hash_words(found), starts, width[text_of])
    order = np.lexsort((hashes, text_of))
    hashes, text_of = hashes[order], text_of[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])] if len(hashes) else np.zeros(0, bool)
    return hashes[new], np.searchsorted(text_of[new], np.arange(len(counts) + 1))


def set_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set, the same for equal sets."""
    sums = np.r_[np.uint64(0), np.cumsum(scramble(hashes ^ np.uint64(0xA5A5A5A5)))]
    return scramble((sums[first[1:]] - sums[first[:-1]]) + np.diff(first).astype(np.uint64)).view(np.int64)


def segment_keys(
    hashes: np.ndarray, first: np.ndarray, similarity: Similarity, common: np.ndarray = np.zeros(0, np.uint64)
) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sketch segments of all sets, and the position of each key's set.

    Each set is cut for its band joined with the next, and for the band before joined
    with its own.  Elements that fall on one bit cancel out.  If all segments with
    uncommon elements may differ, those with ``common`` ones alone are sent too, and if all
    segments with elements may differ, so are empty ones.  Equal segments are of one kind,
    so two similar sets always send an equal one.
    """
    rare = ~np.isin(hashes, common)
    sizes, starts = np.diff(first), band_starts(similarity.percent)
    band = np.searchsorted(starts, sizes, side="right") - 1
    differ = np.array([similarity.most_different(2 * int(n - 1)) for n in starts[2:]])
    keys, owners = [], []
    for pair in (band, band - 1):
        useful = (sizes > 0) & (pair >= 0)
        most = differ[np.maximum(pair, 0)]
        useful &= most > 0  # otherwise only equal sets are similar
        segments = np.where(useful, most + 4 + most // 5, 0)
        owner = np.repeat(np.arange(len(sizes)), np.where(useful, sizes, 0))
        elements = hashes[np.repeat(useful, sizes)]
        segment = ((elements >> np.uint64(32)) * segments[owner].astype(np.uint64)) >> np.uint64(32)
        slot = np.r_[0, np.cumsum(segments)][owner] + segment.astype(np.int64)
        words, strong = np.zeros(int(segments.sum()), dtype=np.uint64), np.zeros(int(segments.sum()), dtype=bool)
        strong[slot[rare[np.repeat(useful, sizes)]]] = True
        if len(slot):
            runs = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]])
            words[slot[runs]] = np.bitwise_xor.reduceat(scramble(elements), runs)
        of = np.repeat(np.arange(len(sizes)), segments)
        within = np.arange(len(of)) - np.repeat(np.cumsum(segments) - segments, segments)
        few = lambda kind: (np.bincount(of[kind], minlength=len(sizes)) <= most)[of]
        filled = words != 0
        sent = strong | (filled & few(strong)) | few(filled)
        place = scramble((pair[of].astype(np.uint64) << np.uint64(40)) + within.astype(np.uint64))
        keys.append(scramble(words ^ place)[sent])
        owners.append(of[sent])
    return np.concatenate(keys), np.concatenate(owners)


def unshared_segments(hashes: np.ndarray, first: np.ndarray, segments: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which segments to send so that sets still meet all the others that they share a segment with.

    Near copies mostly agree in their smallest or largest hash.  The first of the sets that
    agree leads the others.  Those with at least half of their segments in common with it leave
    these out, except for one by which they meet it.
    """
    sent, leading = np.ones(len(segments), dtype=bool), np.diff(first) > 0
    if not len(segments):
        return sent
    begin = np.minimum(first[:-1], len(hashes) - 1)
    for mark in (hashes[begin], hashes[first[1:] - 1], np.minimum.reduceat(scramble(hashes), begin)):
        sets = np.flatnonzero(leading)
        _, lead, group = np.unique(mark[sets], return_index=True, return_inverse=True)
        leader = np.arange(len(mark))
        leader[sets] = sets[lead[group]]
        compared = np.flatnonzero(leading[owners])
        of, own = leader[owners[compared]], owners[compared]
        of_leader = scramble(segments[compared] ^ scramble(of.astype(np.uint64)))
        shared = (of != own) & np.isin(of_leader, of_leader[of == own])
        close = 2 * np.bincount(own[shared], minlength=len(mark)) >= np.maximum(np.bincount(own, minlength=len(mark)), 1)
        left_out = compared[shared & close[own]]
        sent[left_out] = False
        sent[left_out[np.unique(owners[left_out], return_index=True)[1]]] = True
        leading &= ~close
    return sent


def shared_names(hashes: np.ndarray, first: np.ndarray, common: np.ndarray) -> np.ndarray:
    """A name of each set that most of its near copies have too: its smallest hash.

    If that is a ``common`` shingle, which other documents hold as well, the next hash is part of the name.
    """
    if not len(hashes):
        return np.zeros(len(first) - 1, np.int64)
    smallest = hashes[np.minimum(first[:-1], len(hashes) - 1)]
    following = hashes[np.minimum(first[:-1] + 1, np.maximum(first[1:], 1) - 1)]
    return scramble(scramble(smallest) ^ np.where(np.isin(smallest, common), following, np.uint64(0))).view(np.int64)


def bit_sketches(hashes: np.ndarray, first: np.ndarray) -> list[bytes]:
    """A parity sketch of each set, of two to four bits per element.

    Each element flips one bit.  The number of bits is a power of two, 64 at least; a sketch
    of half as many is the exclusive or of its halves.
    """
    sizes = np.diff(first)
    bits = 2 ** np.ceil(np.log2(np.maximum(2 * sizes, 64))).astype(np.int64)
    begin = np.r_[0, np.cumsum(bits)]
    flipped = (scramble(hashes ^ np.uint64(0x5A5A5A5A)) & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(flipped + np.repeat(begin[:-1], sizes), minlength=int(begin[-1])) & 1
    packed = np.packbits(odd.astype(np.uint8), bitorder="little")
    return [packed[a:b].tobytes() for a, b in zip(begin[:-1] // 8, begin[1:] // 8)]


def sketch_distances(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Hamming distances of a sketch to others of one length, all folded to the shorter length."""
    while one.shape[-1] > others.shape[-1]:
        one = one[: one.shape[-1] // 2] ^ one[one.shape[-1] // 2 :]
    while others.shape[-1] > one.shape[-1]:
        others = others[:, : others.shape[-1] // 2] ^ others[:, others.shape[-1] // 2 :]
    return np.bitwise_count(others ^ one).sum(axis=1, dtype=np.int64)


def link_sketches(sizes: np.ndarray, sketches: list[bytes], similarity: Similarity) -> np.ndarray:
    """For each set, the smallest position among the sets reachable by sketches that similar sets may have."""
    lengths, kind = np.unique([len(s) for s in sketches], return_inverse=True)
    tables = [np.frombuffer(b"".join(s for s, k in zip(sketches, kind) if k == i), np.uint64).reshape(-1, n // 8) for i, n in enumerate(lengths)]
    row = np.zeros(len(sizes), np.int64)
    for i in range(len(lengths)):
        row[kind == i] = np.arange((kind == i).sum())
    component = np.full(len(sizes), -1)
    open_sets = np.argsort(sizes, kind="stable")
    for start in range(len(sizes)):
        if component[start] >= 0:
            continue
        component[start], queue = start, [start]
        open_sets = open_sets[component[open_sets] < 0]
        while queue and len(open_sets):
            own = queue.pop()
            least, most = -(-sizes[own] * similarity.percent // 100), sizes[own] * 100 // similarity.percent
            near = open_sets[slice(*np.searchsorted(sizes[open_sets], [least, most + 1]))]
            reached = []
            for i in np.unique(kind[near]):
                some = near[kind[near] == i]
                apart = sketch_distances(tables[kind[own]][row[own]], tables[i][row[some]])
                reached += some[apart <= similarity.most_different(sizes[own] + sizes[some])].tolist()
            if reached:
                component[reached] = start
                queue += reached
                open_sets = open_sets[component[open_sets] < 0]
    return component


def link_sets(hashes: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the smallest position among the sets reachable by links.

    Each set is compared at once with all sets of fitting size that no link has
    reached yet, so a group of copies is gone after its first member.
    """
    sizes = np.diff(first)
    _, elements = np.unique(hashes, return_inverse=True)
    component = np.full(len(sizes), -1)
    marked = np.zeros(int(elements.max(initial=-1)) + 1, dtype=bool)
    open_sets = np.argsort(sizes, kind="stable")
    for start in range(len(sizes)):
        if component[start] >= 0:
            continue
        component[start], queue = start, [start]
        open_sets = open_sets[component[open_sets] < 0]
        while queue and len(open_sets):
            own = queue.pop()
            low, high = np.searchsorted(sizes[open_sets], [-(-sizes[own] * percent // 100), sizes[own] * 100 // percent + 1])
            near = open_sets[low:high]
            if not len(near):
                continue
            marked[elements[first[own] : first[own + 1]]] = True
            ends = np.cumsum(sizes[near])
            at = np.arange(ends[-1]) + np.repeat(first[near] - (ends - sizes[near]), sizes[near])
            common = np.add.reduceat(marked[elements[at]].astype(np.int64), ends - sizes[near])
            marked[elements[first[own] : first[own + 1]]] = False
            linked = near[100 * common >= percent * (sizes[own] + sizes[near] - common)]
            component[linked] = start
            queue += linked.tolist()
            if len(linked):
                open_sets = open_sets[component[open_sets] < 0]
    return component


def common_shingles(docs: DataFrame, similarity: Similarity, rows: int) -> np.ndarray:
    """Sorted hashes of the shingles that several sampled documents hold."""
    parts = shuffle_parts(docs)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, some in text_slices(batch.column("text"), SLICE_BYTES):
                yield scatter(parts, 0, shingle_sets(some, similarity.words)[0])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [unpack(data.as_py(), np.uint64, 0)[0] for batch in batches for data in batch.column("data")]
        if held:
            hashes, times = np.unique(np.concatenate(held), return_counts=True)
            yield pa.record_batch({"hashes": pa.array([hashes[times >= COMMON_FROM].tobytes()], pa.binary())})

    every = F.pmod(F.xxhash64("text"), F.lit(-(-rows // SAMPLE_DOCUMENTS) or 1)) == 0
    sample = docs.select("text").where(every).mapInArrow(shingles, ROWS)
    found = sample.repartition(parts, "part").select("data").mapInArrow(count, "hashes binary").collect()
    return np.sort(np.frombuffer(b"".join(bytes(r["hashes"]) for r in found), np.uint64))


def candidate_pairs(docs: DataFrame, similarity: Similarity, common: np.ndarray) -> DataFrame:
    """Pairs ``a`` and ``b`` of set keys and names that connect all sets with equal sketch segments."""
    parts = shuffle_parts(docs)

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, some in text_slices(batch.column("text"), SLICE_BYTES):
                hashes, first = shingle_sets(some, similarity.words)
                keys = set_keys(hashes, first)
                segments, owners = segment_keys(hashes, first, similarity, common)
                sent = unshared_segments(hashes, first, segments, owners)
                names, sets = shared_names(hashes, first, common), np.unique(owners)
                meeting = names[sets].view(np.uint64)  # sent twice, so a set and its name always meet
                segments = np.r_[segments[sent], meeting, meeting]
                of = np.r_[names[owners[sent]], names[sets], keys[sets]]
                yield scatter(parts, 0, segments, of, np.zeros(len(of), np.int64))

    def report(owners, _, first_owners, __) -> pa.RecordBatch:
        other = owners != first_owners
        owners, first_owners = unique_pairs(owners[other], first_owners[other])
        return pa.record_batch({"a": pa.array(owners), "b": pa.array(first_owners)})

    return repeated_sightings(docs.select("text").mapInArrow(sketches, ROWS), parts, report, "a long, b long")


def number_rows(docs: DataFrame) -> DataFrame:
    """Write documents once as ``row``, each with a ``row_key`` of its own, as ids may repeat or be null."""
    numbered = docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct(*docs.columns).alias("row"))
    folder = scratch_dir(docs.sparkSession, "numbered-documents")
    numbered.write.parquet(folder)
    return docs.sparkSession.read.schema(numbered.schema).parquet(folder)


def measure_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """``row_key``, ``doc_id``, the number of shingles, key and bit ``sketch`` of each document's set (no key if it has none)."""

    @F.arrow_udf("n_shingles long, key long, sketch binary")
    def measured(texts: pa.Array) -> pa.Array:
        sizes, keys, sketches = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        for _, some in text_slices(texts, SLICE_BYTES):
            hashes, first = shingle_sets(some, similarity.words)
            sizes.append(np.diff(first))
            keys.append(set_keys(hashes, first))
            sketches += bit_sketches(hashes, first)
        sizes, keys = np.concatenate(sizes), np.concatenate(keys)
        columns = [pa.array(sizes), pa.array(keys, mask=sizes == 0), pa.array(sketches, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "key", "sketch"])

    return docs.select("row_key", "doc_id", measured("text").alias("set")).select("row_key", "doc_id", "set.*")


def cluster_members(measured: DataFrame, clusters: DataFrame, block_sets: int, block_elements: int) -> DataFrame:
    """One row of each set in a cluster with others: ``row_key``, ``node``, ``component``, and its ``block`` among ``blocks``."""
    everyone = clusters.union(clusters.select(F.col("component").alias("node"), "component")).distinct()
    chosen = measured.where("key is not null").groupBy(F.col("key").alias("node")).agg(F.min("row_key").alias("row_key"), F.min("n_shingles").alias("n"))
    members = everyone.join(chosen, "node")
    needed = F.greatest(F.count(F.lit(1)) / block_sets, F.sum("n") / block_elements)
    sized = members.groupBy("component").agg(F.ceil(needed).cast("int").alias("blocks"), F.count(F.lit(1)).alias("sets"))
    sized = sized.where("sets > 1").drop("sets")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")
    return counted_side(members.join(sized, "component").select("row_key", "node", "component", "blocks", block))


def pairs_of_blocks(members: DataFrame) -> DataFrame:
    """Each member once for every pair of blocks of its cluster that it takes part in, grouped by pair."""
    paired = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return paired.drop("blocks", "block", "other").groupBy("component", "low", "high")


def similar_sketches(measured: DataFrame, clusters: DataFrame, similarity: Similarity, block_sets: int) -> DataFrame:
    """Edges between the sets of each cluster that close bit sketches connect: ``a``, ``b``."""

    def link(group: pa.Table) -> pa.Table:
        nodes, chosen = np.unique(group.column("node").to_numpy(), return_index=True)
        group = group.take(pa.array(chosen))
        component = link_sketches(group.column("n_shingles").to_numpy(), group.column("sketch").to_pylist(), similarity)
        linked = component != np.arange(len(nodes))
        return pa.table({"a": nodes[linked], "b": nodes[component[linked]]})

    members = cluster_members(measured, clusters, block_sets, 16 * BLOCK_ELEMENTS)  # a sketch has at most 4 bits an element, not 64
    sketches = measured.select("row_key", "n_shingles", "sketch").join(members, "row_key").drop("row_key")
    return pairs_of_blocks(sketches).applyInArrow(link, "a long, b long")


def linked_sets(docs: DataFrame, measured: DataFrame, clusters: DataFrame, similarity: Similarity, block_sets: int) -> DataFrame:
    """Edges between the sets of each cluster that links connect: ``a``, ``b``."""

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, some in text_slices(batch.column("text"), SLICE_BYTES):
                hashes, first = shingle_sets(some, similarity.words)
                sets = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                rest = {n: batch.column(n).slice(at, len(some)) for n in ("node", "component", "blocks", "block")}
                yield pa.record_batch({**rest, "elements": pa.array(sets, pa.binary())})

    def link(group: pa.Table) -> pa.Table:
        nodes, chosen = np.unique(group.column("node").to_numpy(), return_index=True)
        sets = [np.frombuffer(group.column("elements")[int(i)].as_py(), np.uint64) for i in chosen]
        first = np.r_[0, np.cumsum([len(s) for s in sets])]
        component = link_sets(np.concatenate(sets), first, similarity.percent)
        linked = component != np.arange(len(nodes))
        return pa.table({"a": nodes[linked], "b": nodes[component[linked]]})

    members = cluster_members(measured, clusters, block_sets, BLOCK_ELEMENTS)
    texts = docs.select("row_key", "text").join(members, "row_key").select("text", "node", "component", "blocks", "block")
    sets = texts.mapInArrow(read_sets, "node long, component long, blocks int, block int, elements binary")
    return pairs_of_blocks(sets).applyInArrow(link, "a long, b long")


def group_rows(numbered: DataFrame, similarity: Similarity, block_sets: int = BLOCK_SETS) -> DataFrame:
    """``row_key``, ``doc_id``, ``n_shingles`` and the ``key`` of the group of each row of :func:`number_rows`.

    Rows without words have a null key.
    """
    docs = numbered.select("row_key", "row.doc_id", "row.text")
    measured = materialize(measure_sets(docs, similarity))
    clusters = connected_components(candidate_pairs(docs, similarity, common_shingles(docs, similarity, measured.count())))
    clusters = connected_components(similar_sketches(measured, clusters, similarity, block_sets))
    links = connected_components(linked_sets(docs, measured, clusters, similarity, block_sets))
    return materialize(
        measured.join(counted_side(links.toDF("key", "joined")), "key", "left")
        .select("row_key", "doc_id", "n_shingles", F.coalesce("joined", "key").alias("key"))
    )


def group_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity(), block_sets: int = BLOCK_SETS) -> DataFrame:
    """Near-duplicate groups of documents: ``doc_id``, ``n_shingles``, ``component_id``.

    ``docs`` has ``doc_id`` and ``text``.  Words are compared with A-Z in lower case.  A
    document of fewer words than a shingle has one, all its words; one without words or
    text has none and stays alone.  ``component_id`` is the smallest ``doc_id`` that links
    reach, null if none of them has an id.  Every row gives one row.
    """
    grouped = group_rows(number_rows(docs.select("doc_id", "text")), similarity, block_sets)
    smallest = grouped.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
    shared = counted_side(smallest.where("n > 1").drop("n"))
    return grouped.join(shared, "key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Documents without the near-duplicates of another: of each group, one row stays.

    It is the one with the smallest id; a row without an id stays only if no other of
    its group has one.  Documents without words all stay.
    """
    numbered = number_rows(docs)
    grouped = group_rows(numbered, similarity)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    groups = grouped.where("key is not null").groupBy("key").agg(first.alias("kept_key"), F.count(F.lit(1)).alias("n"))
    dropped = grouped.join(counted_side(groups.where("n > 1").drop("n")), "key").where("row_key <> kept_key").select("row_key")
    return numbered.join(counted_side(dropped), "row_key", "left_anti").select("row.*")
