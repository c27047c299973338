"""Scores equal a plain count of n-grams and tell held-out good documents from bad ones."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import lm_scoring, words
from tillroll.llm.queries import tokenizer_file
from tillroll.sources.tables import read_table
from tests.conftest import table_dir

DOCS = "doc_id long, text string, target boolean, n_tokens string, block string"
PATH = "byte_bpe_50k.json"


def plain_scores(rows: list[tuple]) -> list[tuple]:
    """Scores by counting all other documents anew for each one."""
    tokenizer = Tokenizer.from_file(tokenizer_file(PATH))
    end = tokenizer.get_vocab_size()
    texts = [[*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, end] for row in rows]
    pairs = [list(zip([end, *ids], ids)) for ids in texts]
    chosen = [i for i, row in enumerate(rows) if row[2]]
    scale = sum(len(texts[i]) for i in chosen) / sum(map(len, texts))

    def loss(own: int, corpus: list[int], scale: float) -> float:
        rest = [i for i in corpus if i != own]
        single, pair = Counter(t for i in rest for t in texts[i]), Counter(p for i in rest for p in pairs[i])
        size, total = scale * sum(single.values()), 0.0
        for before, token in pairs[own]:
            alone = (scale * single[token] + lm_scoring.UNSEEN) / (size + lm_scoring.UNSEEN * (end + 1))
            seen = scale * pair[before, token] + lm_scoring.BACKOFF * alone
            total -= math.log(seen / (scale * single[before] + lm_scoring.BACKOFF))
        return total / len(pairs[own])

    found = []
    for i, row in enumerate(rows):
        target, background = loss(i, chosen, 1.0), loss(i, list(range(len(rows))), scale)
        found.append((row[0] or -1, len(texts[i]), round(target, 6), round(background, 6), round(target - background, 6)))
    return sorted(found)


@pytest.mark.parametrize("block_tokens", [1, 40, 1_000_000])
def test_scores_match_plain_count(spark, block_tokens):
    texts = ["the cat sat on the mat", "the cat sat", None, "", "a dog sat on the cat", "the cat sat", "THE!! CAT!! " * 30, "é 漢字 \n\n x"]
    rows = [(i, text, flag, "x", "y") for i, (text, flag) in enumerate(zip(texts, [True, False, True, None, True, True, False, False]), 1)]
    rows += [rows[0], (None, "the mat", False, None, None)]  # a repeated row and a null id
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    scored = lm_scoring.score_documents(docs, tokenizer_file(PATH), block_tokens).collect()
    assert sorted((r[0] or -1, r[1], *(round(x, 6) for x in r[2:])) for r in scored) == plain_scores(rows)


def test_no_target_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "one two", False, None, None), (2, "one", None, None, None)], DOCS)
    assert {r["difference"] for r in lm_scoring.score_documents(docs, tokenizer_file(PATH)).collect()} == {0.0}
    assert lm_scoring.score_documents(docs.limit(0), tokenizer_file(PATH)).collect() == []


def test_held_out_good_documents_score_lower(spark):
    labels = read_table(spark, table_dir("sf0.01"), "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    docs = read_table(spark, table_dir("sf0.01"), "documents").join(labels, "doc_id", "left")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    target = (F.col("quality") == 1) & ~held_out
    scores = lm_scoring.score_documents(docs.withColumn("target", target), tokenizer_file(PATH))
    rows = scores.join(docs.where(held_out & F.col("quality").isNotNull()), "doc_id").select("quality", "difference").collect()
    good, bad = ([r["difference"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert len(good) > 50 and len(bad) > 10
    assert sum(b > g for b in bad for g in good) > 0.9 * len(good) * len(bad)


@pytest.mark.parametrize("values", [[], [5], [3, 0, 3, 7, 0], [2**62, 1, 2**62, 0], [2**60 + 1, 2**60, 2**60 + 1]])
def test_distinct_values_are_numbered(values):
    """Small values are sorted together with their places, large ones are not."""
    values = np.array(values, dtype=np.int64)
    distinct, number = words.number_distinct(values)
    assert distinct.tolist() == sorted(set(values.tolist()))
    assert distinct[number].tolist() == values.tolist()
