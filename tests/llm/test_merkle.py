"""Roots and proofs equal those of a plain calculation, and a changed row no longer leads to the root."""

from __future__ import annotations

import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from tillroll.llm import merkle, queries
from tillroll.sources.tables import read_table
from tests.conftest import table_dir


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over some nodes, and for each node its siblings up to there, joined."""
    proofs, owners = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, own in enumerate(owners):
            start = i - i % 8
            siblings = "".join(nodes[start:i] + nodes[i + 1 : start + 8])
            for leaf in own:
                proofs[leaf] += siblings
        owners = [sum(owners[i : i + 8], []) for i in range(0, len(owners), 8)]
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected_manifest(leaves: dict) -> tuple[str, dict]:
    """The root, and subroot and digest of the proof by id; ``leaves`` has (lang, leaf) by id."""
    trees = defaultdict(list)
    for doc_id in sorted(leaves):
        trees[leaves[doc_id][0]].append(doc_id)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: climb([leaves[i][1] for i in trees[lang]]) for lang in order}
    root, upper = climb([built[lang][0] for lang in order])
    return root, {
        doc_id: (built[lang][0], digest(proof + above))
        for lang, above in zip(order, upper) for doc_id, proof in zip(trees[lang], built[lang][1])
    }


def as_field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    docs = {r["doc_id"]: r for r in read_table(spark, table_dir(folder), "documents").collect()}
    text_digest = lambda r, text: digest("".join(map(as_field, (r["doc_id"], r["source"], r["lang"], r["n_chars"], text))))
    leaves = {i: (r["lang"], text_digest(r, r["text"])) for i, r in docs.items()}
    root, expected = expected_manifest(leaves)
    rows = queries.document_manifest(spark, table_dir(folder)).collect()
    assert {r["doc_id"]: (r["subroot"], r["proof_sha256"]) for r in rows} == expected
    assert len(rows) == len(docs) and {r["root"] for r in rows} == {root}
    lower = {i: (docs[i]["text"] or "").translate({c: c + 32 for c in range(65, 91)}) for i in docs}
    for r in rows:
        changed = zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0 and lower[r["doc_id"]] != (docs[r["doc_id"]]["text"] or "")
        assert r["leaf"] == leaves[r["doc_id"]][1]
        assert r["verified"] == (not changed) == (r["folded_root"] == root)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, "b": 1}, {None: 9, "": 1, "b": 65}, {"a": 513, **{f"t{i}": 1 for i in range(600)}}, {"a": 4097, "b": 511}])
def test_trees_of_many_sizes(spark, sizes):
    """Single rows, lone last nodes, more leaves and more trees than one sweep holds."""
    leaves, groups = {}, [lang for lang, size in sizes.items() for _ in range(size)]
    for i, lang in enumerate(groups):
        leaves[i] = (lang, digest(str(i)))
    rows = spark.createDataFrame([(i, *leaf, "x") for i, leaf in leaves.items()], "doc_id long, lang string, leaf string, place string")
    built = merkle.build_manifest(rows, "lang", "doc_id")
    assert built.columns == [*rows.columns, "subroot", "root", "proof"]
    got = built.select("doc_id", "subroot", "root", merkle.proof_digest(built["proof"]), merkle.fold_proof(built["leaf"], built["proof"])).collect()
    root, expected = expected_manifest(leaves)
    assert {r[0]: (r[1], r[3]) for r in got} == expected
    assert {(r[2], r[4]) for r in got} == {(root, root)}


def test_odd_rows(spark):
    """Null and repeated ids keep a row each, and an empty table has no manifest."""
    rows = spark.createDataFrame([(None, None, "aa"), (1, "x", "bb"), (1, "x", "bb"), (1, "x", "ab")], "doc_id long, lang string, leaf string")
    built = merkle.build_manifest(rows, "lang", "doc_id").collect()
    assert sorted(r["leaf"] for r in built) == ["aa", "ab", "bb", "bb"]
    assert {r["root"] for r in built} == {digest("aa" + digest("abbbbb"))}
    assert merkle.build_manifest(rows.limit(0), "lang", "doc_id").collect() == []


def test_digest_of_a_row(spark):
    row = spark.createDataFrame([(12, None, "", "é")], "a int, b string, c string, d string")
    assert row.select(merkle.row_digest([row[c] for c in "abcd"])).first()[0] == digest("2:12-0:2:é")
