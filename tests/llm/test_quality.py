"""Features equal a word-by-word count; limits follow the bulk of a group; good documents stay."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import quality, queries
from tillroll.sources.tables import read_table
from tests.conftest import table_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_words string, kept string"


def counted(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_figures_match_plain_count(spark, folder):
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, table_dir(folder), "documents").collect()}
    rows = queries.quality_verdicts(spark, table_dir(folder)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row[1:7] == counted(texts[row["doc_id"]])
        assert not (row["base_failed"] and row["kept"])


def test_verdicts_follow_labels(spark):
    """Nearly all documents labelled good are kept if they pass the base rules, and few labelled bad."""
    base = table_dir("sf0.01")
    judged = queries.quality_verdicts(spark, base).where("not base_failed").join(read_table(spark, base, "labels"), "doc_id")
    share = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] >= 0.99
    assert share[0] <= 0.1


def test_odd_documents(spark):
    """Null columns, repeated rows, white space of other kinds and clashing names."""
    plain = " ".join(f"word{i}" for i in range(40))
    noisy = " ".join(f"$$$word{i}***" for i in range(40))
    texts = [None, "", " \n\n\t ", "  é　x", plain, plain, plain + "\x0b\x0c" + plain, noisy, "a\na\n\na\r\n a"]
    rows = [(None if i % 3 else i, t, None, "s" if i % 2 else None, "x", "y") for i, t in enumerate(texts)]
    rows += [(100 + i, f"{plain} {i}", None, None, "x", "y") for i in range(10)]
    docs = spark.createDataFrame(rows, DOCS)
    measured = quality.measure_documents(docs.drop("n_words", "kept"), "text").collect()
    assert len(measured) == len(rows)
    for row in measured:
        assert tuple(row[f] for f in quality.FEATURES[:5]) == counted(row["text"])[:5]
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted([plain, plain, *(f"{plain} {i}" for i in range(10))])


def test_sketches_merge(spark):
    """Sketches of two halves, added up, give the limits of the whole."""
    rows = [("en", f"s{i % 2}", float(i % 50) / 100, 5.0, 0.01, 0.0) for i in range(600)]
    rated = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{r} double" for r in quality.RATIOS)).withColumn("n_words", F.lit(9))
    halves = [quality.sketch_ratios(rated.where(f"int({'symbols_per_word'} * 100) % 2 = {k}")) for k in (0, 1)]
    as_set = lambda df: {str(r) for r in df.collect()}
    assert as_set(quality.adaptive_limits(halves[0].union(halves[1]))) == as_set(quality.adaptive_limits(quality.sketch_ratios(rated)))
    limits = {r["source"]: r["limits"]["symbols_per_word"] for r in quality.adaptive_limits(quality.sketch_ratios(rated), spread=2).collect()}
    assert limits["s0"]["high"] == pytest.approx(0.36 + 2 * 0.12, rel=0.05)


def ratings(values: dict) -> list[tuple]:
    """Rows of language, source and ratios; only the characters per word differ."""
    return [("en", source, 0.0, float(v), 0.01, 0.0) for source, found in values.items() for v in found]


def learned(spark, values: dict) -> dict:
    names = ", ".join(f"{r} double" for r in quality.RATIOS)
    rated = spark.createDataFrame(ratings(values), f"lang string, source string, {names}").withColumn("n_words", F.lit(9))
    return {r["source"]: r["limits"]["chars_per_word"] for r in quality.adaptive_limits(quality.sketch_ratios(rated)).collect()}


def test_limits_follow_exact_quartiles(spark):
    """Large groups have limits of their own, on both sides, and one group's bad documents move them little."""
    draw = np.random.default_rng(2)
    values = {"prose": draw.normal(5, 0.2, 20_000), "code": draw.normal(9, 0.8, 20_000)}
    limits = learned(spark, values)
    for source, found in values.items():
        q1, q2, q3 = np.quantile(found, [0.25, 0.5, 0.75])
        assert limits[source]["low"] == pytest.approx(q1 - quality.SPREAD * (q2 - q1), abs=quality.SPREAD * 0.04 * q2 / 5)
        assert limits[source]["high"] == pytest.approx(q3 + quality.SPREAD * (q3 - q2), abs=quality.SPREAD * 0.04 * q2 / 5)
    spoiled = learned(spark, {**values, "prose": np.r_[values["prose"], np.full(2_000, 30.0)]})
    assert spoiled["prose"]["high"] == pytest.approx(limits["prose"]["high"], rel=0.15)


def test_limits_change_smoothly_with_group_size(spark):
    """A small group is judged like its language; no number of documents makes its limits jump."""
    draw = np.random.default_rng(3)
    prose, code = draw.normal(5, 0.2, 5_000), draw.normal(9, 0.8, 400)
    sizes = [3, 99, 100, 101, 400]
    highs = [learned(spark, {"prose": prose, "code": code[:size]})["code"]["high"] for size in sizes]
    assert highs[1] == pytest.approx(highs[2], rel=0.1) and highs[2] == pytest.approx(highs[3], rel=0.1)
    assert highs[0] < 8 < 10 < highs[4]


def test_no_documents(spark):
    assert quality.keep_good_documents(spark.createDataFrame([], DOCS)).collect() == []
