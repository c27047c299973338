"""Score documents by how much more a model of good text expects them than a model of all text.

Two bigram models over the tokens of one tokenizer are counted, one on target
documents and one on all.  Counts of all documents are scaled to the size of the
target, so that smoothing weighs alike in both.  A document's score is its mean loss
per token under the target model less that under the background model: the lower, the
more it resembles the target.  Its own tokens are taken out of both models first.

Documents are encoded once, in blocks of bounded size.  Each block sends the counts of
its different n-grams to the partitions they belong to and gets back their totals, so
no task holds a whole model and common n-grams cost one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sightings import shuffle_parts
from tillroll.llm.tokens import piece_tokenizer
from tillroll.llm.words import number_distinct, scramble, text_slices
from tillroll.session import materialize

#: Tokens of a block; only a longer document makes a larger one.
BLOCK_TOKENS = 1_000_000
#: Bytes of text encoded at a time.
SLICE_BYTES = 2 << 20
#: Occurrences that the single-token model counts for against those of a context.
BACKOFF = 20.0
#: Added to the count of every token of the vocabulary.
UNSEEN = 0.1


def shrink(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, all lowest bytes first."""
    return zstandard.compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def restore(data: bytes) -> np.ndarray:
    """The integers of :func:`shrink`."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def find_ngrams(ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys of the different bigrams and single tokens, and where those of each token are.

    Every document closes with ``end``, which is also what its first token follows.
    """
    pairs, pair = number_distinct(np.r_[end, ids[:-1]] * (end + 1) + ids)
    seen = np.bincount(ids, minlength=end + 1) > 0
    single = (np.cumsum(seen) + len(pairs) - 1)[ids]
    return np.r_[pairs, (end + 1) ** 2 + np.flatnonzero(seen)], pair, single


def deal(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys by the part they belong to, and where each part begins."""
    part = (scramble(keys.astype(np.uint64)) % np.uint64(parts)).astype(np.uint16 if parts < 2**16 else np.int64)
    return np.argsort(part, kind="stable"), np.r_[0, np.cumsum(np.bincount(part, minlength=parts))]


def count_within(at: np.ndarray, doc: np.ndarray, total: int) -> np.ndarray:
    """For each token, how often its n-gram occurs in its document."""
    _, where = number_distinct(doc * total + at)
    return np.bincount(where)[where]


def token_losses(pair: np.ndarray, context: np.ndarray, single: np.ndarray, size: np.ndarray, vocabulary: int) -> np.ndarray:
    """Negative log probability of each token, given how often its n-grams occur in a model's text."""
    alone = (single + UNSEEN) / (size + UNSEEN * vocabulary)
    return -np.log((pair + BACKOFF * alone) / (context + BACKOFF))


def encode_blocks(docs: DataFrame, tokenizer_path: str, parts: int, block_tokens: int) -> DataFrame:
    """Documents as token ids and, with a ``part``, the n-gram counts of each block of them."""
    fields = ("block", "part", "doc_id", "target", "n_tokens", "tokens", "keys", "in_target", "in_all")
    schema = (
        docs.limit(0)
        .select(
            F.lit(0).cast("long").alias("block"), F.lit(0).alias("part"), "doc_id", "target", F.lit(0).cast("long").alias("n_tokens"),
            *(F.lit(b"").alias(name) for name in fields[5:]),
        )
        .schema
    )
    for field in schema:
        field.nullable = True

    def as_batch(id_type: pa.DataType, rows: int, **columns: pa.Array) -> pa.RecordBatch:
        types = dict(zip(fields, (pa.int64(), pa.int32(), id_type, pa.bool_(), pa.int64(), *[pa.binary()] * 4)))
        return pa.record_batch({n: columns[n].cast(t) if n in columns else pa.nulls(rows, t) for n, t in types.items()})

    def count(block: int, end: int, held: list[tuple[np.ndarray, np.ndarray]], id_type: pa.DataType) -> pa.RecordBatch:
        ids, target = map(np.concatenate, zip(*held))
        keys, pair, single = find_ngrams(ids, end)
        everywhere = np.bincount(np.r_[pair, single], minlength=len(keys))
        chosen = np.bincount(np.r_[pair[target], single[target]], minlength=len(keys))
        order, bounds = deal(keys, parts)
        filled = np.flatnonzero(np.diff(bounds))
        groups = [order[bounds[p] : bounds[p + 1]] for p in filled]
        listed = lambda values: pa.array([shrink(v) for v in values], pa.binary())
        return as_batch(
            id_type, len(filled), block=pa.array([block] * len(filled)), part=pa.array(filled),
            keys=listed(np.diff(keys[g], prepend=0) for g in groups),
            in_target=listed(chosen[g] for g in groups), in_all=listed(everywhere[g] for g in groups),
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_tokenizer(tokenizer_path)
        end = encoder.tokenizer.get_vocab_size()
        block, held, waiting, id_type = TaskContext.get().partitionId() << 32, [], 0, None
        for batch in batches:
            id_type = batch.column("doc_id").type
            for at, some in text_slices(batch.column("text"), SLICE_BYTES):
                ids, first = encoder.encode(some)
                ids = np.insert(ids.astype(np.int64), first[1:], end)
                first = first + np.arange(len(first))
                target = batch.column("target").slice(at, len(some))
                yield as_batch(
                    id_type, len(some), block=pa.array([block] * len(some)), target=target,
                    doc_id=batch.column("doc_id").slice(at, len(some)), n_tokens=pa.array(np.diff(first)),
                    tokens=pa.array([shrink(ids[a:b]) for a, b in zip(first[:-1], first[1:])], pa.binary()),
                )
                held.append((ids, np.repeat(target.to_numpy(zero_copy_only=False).astype(bool), np.diff(first))))
                waiting += len(ids)
                if waiting >= block_tokens:
                    yield count(block, end, held, id_type)
                    block, held, waiting = block + 1, [], 0
        if held:
            yield count(block, end, held, id_type)

    return docs.select("doc_id", "text", "target").mapInArrow(encode, schema)


def total_counts(blocks: DataFrame) -> DataFrame:
    """For each block and part, how often the block's n-grams occur in the target and in all documents."""

    def merge(group: pa.Table) -> pa.Table:
        held = [np.cumsum(restore(data.as_py())) for data in group["keys"]]
        keys, at = np.unique(np.concatenate(held), return_inverse=True)
        bounds = np.cumsum([0, *map(len, held)])
        answers = {"block": group["block"], "part": group["part"]}
        for name in ("in_target", "in_all"):
            counts = np.concatenate([restore(data.as_py()) for data in group[name]])
            totals = np.bincount(at, counts, len(keys)).astype(np.int64)[at]
            answers[name] = pa.array([shrink(totals[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
        return pa.table(answers)

    counted = blocks.where("part is not null").select("block", "part", "keys", "in_target", "in_all")
    return counted.groupBy("part").applyInArrow(merge, "block long, part int, in_target binary, in_all binary")


def score_documents(docs: DataFrame, tokenizer_path: str, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Cross-entropy difference of every document: ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss``, ``difference``.

    ``docs`` has ``doc_id``, ``text`` and ``target``, which is true for documents of the
    target; null counts as false.  Losses are means per token in nats.  The end of a
    text counts as a token, so a null or empty text has one.  Without target documents,
    both models expect all tokens alike and every difference is zero.  Every row gives
    one row.
    """
    parts = shuffle_parts(docs)
    docs = docs.select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    blocks = materialize(encode_blocks(docs, tokenizer_path, parts, block_tokens))
    encoded = blocks.where("part is null").select("block", "doc_id", "target", "n_tokens", "tokens")
    sums = encoded.agg(F.sum(F.when(F.col("target"), F.col("n_tokens"))), F.sum("n_tokens")).first()
    target_size, full_size = (int(n or 0) for n in sums)
    scale = target_size / max(full_size, 1)

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        end = piece_tokenizer(tokenizer_path).tokenizer.get_vocab_size()
        ids = np.concatenate([restore(data.as_py()) for data in texts["tokens"]])
        sizes = texts["n_tokens"].to_numpy()
        first, doc = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
        keys, pair, single = find_ngrams(ids, end)
        order, _ = deal(keys, parts)
        totals = totals.sort_by("part")
        own_pair, own_single = count_within(pair, doc, len(keys)), count_within(single, doc, len(keys))

        def mean_loss(name: str, member: np.ndarray, size: int, scale: float) -> np.ndarray:
            counts = np.empty(len(keys), dtype=np.int64)
            counts[order] = np.concatenate([restore(data.as_py()) for data in totals[name]])
            others = scale * (counts[single] - own_single * member[doc])
            context = np.roll(others, 1)
            context[first] = others[first + sizes - 1]
            losses = token_losses(
                scale * (counts[pair] - own_pair * member[doc]), context, others,
                (scale * (size - sizes * member))[doc], end + 1,
            )
            return np.add.reduceat(losses, first) / sizes

        chosen = texts["target"].to_numpy().astype(np.int64)
        target_loss = mean_loss("in_target", chosen, target_size, 1.0)
        background_loss = mean_loss("in_all", np.ones_like(chosen), full_size, scale)
        return pa.table({
            "doc_id": texts["doc_id"], "n_tokens": texts["n_tokens"], "target_loss": target_loss,
            "background_loss": background_loss, "difference": target_loss - background_loss,
        })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, target_loss double, background_loss double, difference double"
    return encoded.groupBy("block").cogroup(total_counts(blocks).groupBy("block")).applyInArrow(score, schema)
