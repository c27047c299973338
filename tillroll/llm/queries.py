"""The corpus operations applied to whole tables, with one row of figures per input row.

Each job is a function of ``(spark, base_dir)`` and reads its table from
``<base_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    best_fit,
    importance,
    jaccard_join,
    lm_scoring,
    merkle,
    mixing,
    nearest,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    tokens,
    warc,
)
from tillroll.llm.joins import counted_side
from tillroll.session import materialize, scratch_dir
from tillroll.sources.tables import read_table

#: Weights of the sources in code point order, taken in turn.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    plan = mixing.plan_mix(read_table(spark, base_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds secrets, with a digest of the three base kinds."""
    docs = read_table(spark, base_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    scanned = secret_scan.scan_versions(docs, scratch_dir(spark, "secret-ledger"))
    base = F.filter("findings", lambda f: f["rule"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["rule"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda found: F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["rule"], f["start"], f["stop"])), ",")
    return scanned.select(
        F.col("path").alias("doc_id"),
        *map(count, ("assign", "access", "hex")),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    n_tokens = tokens.count_tokens(F.col("text"), tokenizer_file("byte_bpe_50k.json"))
    return (
        read_table(spark, base_dir, "documents")
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > 1024)
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality figures of every document and whether the adaptive rules keep it."""
    measured = materialize(quality.measure_documents(read_table(spark, base_dir, "documents"), "doc_id"))
    judged = quality.judge_documents(measured, quality.learn_limits(measured))
    figures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *figures, "lang", "source", *quality.RATIOS)


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more each document resembles those labelled good and harmless than the whole corpus."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = read_table(spark, base_dir, "labels").where("doc_id is not null").groupBy("doc_id").agg(F.bool_and(good).alias("target"))
    chosen = counted_side(labels.where("target"))
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text").join(chosen, "doc_id", "left")
    return lm_scoring.score_documents(docs, tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    docs = read_table(spark, base_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1)
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def packed_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each part of each document lies in tightly packed windows of 2,048 tokens."""
    docs = read_table(spark, base_dir, "documents")
    pieces = best_fit.pack_windows(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without sequences of 35 words that occur more than once."""
    kept = substring_dedup.remove_repeats(read_table(spark, base_dir, "documents"), width=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles, directly or by way of others."""
    return jaccard_join.group_near_duplicates(
        read_table(spark, base_dir, "documents"), jaccard_join.Similarity(words=3, percent=90)
    )


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words are distributed as in the benchmark texts."""
    docs, target = (read_table(spark, base_dir, name) for name in ("documents", "benchmark"))
    drawn = importance.resample(docs.select("doc_id", "text"), target, percent=25, least_words=20, seed=7)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, tested with a third of them changed.

    A changed document has A-Z of its text in lower case.  It must no longer lead to the
    root, unless its text has no such letters.
    """
    digest = lambda text: merkle.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = read_table(spark, base_dir, "documents").select(
        "doc_id", "lang", digest(F.col("text")).alias("leaf"), F.when(changed, digest(lower)).alias("changed_leaf")
    )
    manifest = merkle.build_manifest(leaves, group="lang", order="doc_id")
    folded = merkle.fold_proof(F.coalesce("changed_leaf", "leaf"), F.col("proof"))
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding, by inner product."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, wanted=20)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to compressed web archives and list the records that the archives hold."""
    archives = warc.write_archives(read_table(spark, base_dir, "pages"), scratch_dir(spark, "archives"))
    return warc.read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
