"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of one tree per group, in order.  Eight neighbouring nodes at a time
become one, until a single node, the group's subroot, is left; the subroots become the root
in the same way.  The siblings on the way from a leaf to the root prove that the row
belongs to the dataset, without any other row.

Digests travel by time-forward processing.  A node's label says after which leaf it is
complete, so children come before their parents.  Every node sends its digest to its
parent through a queue ordered by label; a sweep over the labels finds all digests of a
node waiting for it.  Spark's shuffle is the external part of that queue: it brings the
nodes of a block of a few hundred leaves together and takes the block's top node to the
next sweep.  A sweep in reverse then hands the upper part of each proof down.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_on, measured_side
from tillroll.operators.ranking import number_rows
from tillroll.session import materialize

#: Nodes that become one.
FAN = 8
#: Levels of one sweep; a block has at most ``FAN ** LEVELS`` nodes.
LEVELS = 3
BLOCK = FAN**LEVELS

PROOF = "array<struct<left:string,right:string>>"
_ARROW_PROOF = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its bytes in UTF-8, ``:`` and the value, or ``-`` if null."""
    texts = [column.cast("string") for column in columns]
    fields = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*fields), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, siblings: F.sha2(F.concat(siblings["left"], node, siblings["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's own level upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda siblings: F.concat(siblings["left"], siblings["right"])), ""), 256)


def sweep(digests: list[str], height: int) -> list[list[str]]:
    """Digests of all nodes of a block by level, from its leaves to ``height`` levels above."""
    levels, queue = [digests, *([] for _ in range(height))], []

    def send(place: int, level: int, digest: str) -> None:
        """Leave a digest for the parent, under the parent's label."""
        below = FAN ** (level + 1)
        last = min((place // FAN + 1) * below, len(digests)) - 1
        heappush(queue, (last, level + 1, place, digest))

    for leaf, digest in enumerate(digests if height else []):
        send(leaf, 0, digest)
        while queue and queue[0][0] == leaf:
            label, children = queue[0][:2], []
            while queue and queue[0][:2] == label:
                children.append(heappop(queue)[3])
            level, place = label[1], len(levels[label[1]])
            levels[level].append(hashlib.sha256("".join(children).encode()).hexdigest())
            if level < height:
                send(place, level, levels[level][-1])
    return levels


def proofs_below(levels: list[list[str]], above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of each leaf of a swept block, given that of its top node."""
    proofs = [above]
    for nodes in reversed(levels[:-1]):
        runs = [nodes[at : at + FAN] for at in range(0, len(nodes), FAN)]
        proofs = [
            [("".join(run[:i]), "".join(run[i + 1 :])), *proof] for run, proof in zip(runs, proofs) for i in range(len(run))
        ]
    return proofs


def _height(count: int) -> int:
    """Levels from ``count`` nodes to one, but at most those of one sweep."""
    return next((level for level in range(LEVELS) if FAN**level >= count), LEVELS)


def _swept(nodes: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    nodes = nodes.sort_by("place")
    return nodes, sweep(nodes["digest"].to_pylist(), _height(nodes["count"][0].as_py()))


def top_nodes(nodes: DataFrame) -> DataFrame:
    """The top node of each block, as the nodes of the next sweep: ``tree``, ``place``, ``count``, ``digest``."""

    def climb(block: pa.Table) -> pa.Table:
        nodes, levels = _swept(block)
        place, count = nodes["place"][0].as_py() // BLOCK, -(-nodes["count"][0].as_py() // BLOCK)
        return pa.table({"tree": nodes["tree"][:1], "place": [place], "count": [count], "digest": levels[-1]})

    blocks = nodes.select("tree", "place", "count", "digest").groupBy("tree", F.expr(f"place div {BLOCK}"))
    return blocks.applyInArrow(climb, "tree long, place long, count long, digest string")


def hand_down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Add to each node the ``proof`` and ``subroot`` that follow from those of its block's top node."""

    def deliver(block: pa.Table, top: pa.Table) -> pa.Table:
        nodes, levels = _swept(block)
        proof = [(s["left"], s["right"]) for s in top["proof"][0].as_py()]
        subroot = pa.array(top["subroot"].to_pylist() * len(nodes), pa.string())
        return nodes.append_column("proof", pa.array(proofs_below(levels, proof), _ARROW_PROOF)).append_column("subroot", subroot)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    blocks = nodes.groupBy("tree", F.expr(f"place div {BLOCK}"))
    return blocks.cogroup(above.groupBy("tree", "place")).applyInArrow(deliver, f"{fields}, proof {PROOF}, subroot string")


def sweeps(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The nodes of every sweep, the last with one node per tree; no tree has more than ``most`` leaves."""
    rounds = [nodes]
    while most > 1:
        rounds.append(materialize(top_nodes(rounds[-1])))
        most = -(-most // BLOCK)
    return rounds


def build_manifest(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows with a digest ``leaf``.

    Rows of one ``group`` (null is one, too) form a tree, in ascending ``order``, null
    first; rows that are equal in it are ordered by ``leaf``.  Trees are ordered by their group's
    bytes, null first.  A tree of one row has that row's digest as its subroot.  A proof lists
    for each level the digests left and right of the node, joined; both are empty for a
    node without siblings.  No rows give no rows.
    """
    rows = materialize(rows.select(F.struct(*rows.columns).alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), F.col("leaf").alias("digest")))
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("count"))
    trees = measured_side(number_rows(sizes, [F.col("group").asc_nulls_first()], number_col="tree"))
    most, n_trees = trees.agg(F.max("count"), F.count(F.lit(1))).first()
    numbered = number_rows(join_on(rows, trees, ["group"]), [F.col("order").asc_nulls_first(), F.col("digest").asc()], ["tree"], "number")
    leaves = numbered.select("row", "tree", (F.col("number") - 1).alias("place"), "count", "digest")

    rounds = sweeps(leaves, most or 0)
    subroots = rounds[-1].select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(n_trees).cast("long").alias("count"), "digest"
    )
    upper = sweeps(subroots, n_trees)
    root = upper[-1].select("digest").first()
    above = upper[-1].select("tree", "place", "digest", F.array().cast(PROOF).alias("proof"), F.lit("").alias("subroot"))
    for nodes in reversed(upper[:-1]):
        above = hand_down(nodes, above.select("tree", "place", "proof", "subroot"))
    above = above.select((F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"))
    for nodes in reversed(rounds[1:-1]):
        above = hand_down(nodes, above).select("tree", "place", "proof", "subroot")
    if len(rounds) == 1:  # every tree has one row
        proven = leaves.join(above.drop("place"), "tree")
    else:
        proven = hand_down(leaves, above)
    return proven.select("row.*", "subroot", F.lit(root and root["digest"]).alias("root"), "proof")
