"""Token ids and counts of whole texts, as the tokenizer file's own library gives them.

Two ways lead to the same ids without ever encoding a long text in one go:

* :class:`PieceTokenizer` cuts texts where the tokenizer's split pattern always
  cuts them, and encodes each distinct piece once per worker process.
* :func:`count_spliced` encodes a huge text in overlapping chunks and splices
  their tokens at a boundary that both chunks agree on.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.words import find_words, hash_ranges, text_slices, utf8_buffers

#: Distinct pieces that a worker remembers; when there are more, it keeps those that the latest texts hold.
MOST_PIECES = 750_000
#: Bytes of text whose pieces are looked up at a time.
SLICE_BYTES = 1 << 20
#: Pieces encoded in one call.
LEARN_PIECES = 2_000

#: Characters of a chunk, and of the overlap between two chunks, of a huge text.
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
#: The last characters of a chunk, whose tokens may change with the text that follows.
UNSETTLED_CHARS = 32

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~((_BYTES >= 48) & (_BYTES <= 57))
#: First bytes of characters that are never white space; C2, E1, E2 and E3 begin some that are.
_SOLID = (_BYTES > 32) & (_BYTES != 127) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class PieceTokenizer:
    """Encodes texts piece by piece with a cache of the pieces seen.

    The cache holds the hashes in order, for each of them a position in ``ends``, and all
    pieces' ids one after another, in the smallest integers that the vocabulary fits in.

    Supports files whose split pattern separates letters, digits, marks and white
    space: byte-level ones, where a space belongs to the word after it, and
    lower-casing ones that drop white space.  Pieces are recognised by a 64-bit
    hash.  Texts that spell a special token are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.specials = [t["content"] for t in settings["added_tokens"]]
        split = settings["pre_tokenizer"]
        self.keeps_space = split["type"] == "ByteLevel"
        if self.keeps_space and (split["add_prefix_space"] or settings["normalizer"]):
            raise ValueError(f"{path}: a prefix space or a normalizer is not supported with byte-level splitting")
        steps = [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])]
        if not self.keeps_space and steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path}: pieces are known only for byte-level and lower-casing word splitting")
        self.known = np.zeros(0, dtype=np.uint64)
        self.positions = np.zeros(0, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int32)  # the first belongs to no piece
        self.ids = np.zeros(0, dtype=np.min_scalar_type(max(self.tokenizer.get_vocab().values())))

    def forget_others(self, hashes: np.ndarray) -> None:
        """Drop all pieces from the cache but those with one of the hashes."""
        kept = np.isin(self.known, hashes)
        self.ids, counts = self._ids_at(self.positions[kept])
        self.known, self.positions = self.known[kept], np.arange(1, len(counts) + 1, dtype=np.int32)
        self.ends = np.r_[0, np.cumsum(counts)].astype(np.int32)

    def _ids_at(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces at some positions one after another, and how many each piece has."""
        begin = self.ends[at - 1]
        counts = self.ends[at] - begin
        return self.ids[np.repeat(begin - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())], counts

    def pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes, starts and ends of all pieces, and the number of pieces before each text."""
        if not self.keeps_space:
            words = find_words(texts, lower=True)
            data, inner = words.data, _LETTER[words.data[:-1]] & _MARK[words.data[1:]]
            inner = np.flatnonzero(inner) + 1
            owner = np.searchsorted(words.starts, inner, side="right") - 1
            inner = inner[inner < words.ends[owner]] if len(words.starts) else inner[:0]
            inner = inner[~np.isin(inner, words.starts)]
            starts, ends = np.sort(np.r_[words.starts, inner]), np.sort(np.r_[words.ends, inner])
            _, offsets = utf8_buffers(texts)
            return data, starts, ends, np.searchsorted(starts, offsets)
        data, offsets = utf8_buffers(texts)
        opens = np.zeros(len(data) + 1, dtype=bool)
        opens[1:-1] = _LETTER[data[:-1]] & _MARK[data[1:]]
        opens[:-2] |= (data[:-1] == 32) & _SOLID[data[1:]]
        opens[offsets] = True
        cuts = np.flatnonzero(opens)
        return data, cuts[:-1], cuts[1:], np.searchsorted(cuts, offsets)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Append the ids of new pieces to the cache."""
        ids, counts, raw = [self.ids], [np.zeros(0, np.int64)], data.tobytes()
        for at in range(0, len(starts), LEARN_PIECES):
            some = slice(at, at + LEARN_PIECES)
            pieces = [raw[a:b].decode() for a, b in zip(starts[some].tolist(), ends[some].tolist())]
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            counts.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            ids.append(np.fromiter(chain.from_iterable(encoded), self.ids.dtype, int(counts[-1].sum())))
        self.ids = np.concatenate(ids)
        self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts))].astype(np.int32)

    def _lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The cache position of each piece."""
        hashes = hash_ranges(data, starts, ends)
        example = np.argsort(hashes)
        hashes = hashes[example]
        first = np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)]
        piece = np.empty(len(hashes), dtype=np.int64)
        piece[example] = np.cumsum(first) - 1
        hashes, example = hashes[first], example[first]
        if len(self.known) + len(hashes) > MOST_PIECES:
            self.forget_others(hashes)
        at = np.searchsorted(self.known, hashes)
        new = np.r_[self.known, np.uint64(0)][at] != hashes
        new |= at == len(self.known)
        size = len(self.ends)
        self._learn(data, starts[example[new]], ends[example[new]])
        self.known = np.insert(self.known, at[new], hashes[new])
        self.positions = np.insert(self.positions, at[new], np.arange(size, len(self.ends)))
        return self.positions[np.searchsorted(self.known, hashes)][piece]

    def _special(self, texts: pa.Array) -> np.ndarray:
        found = np.zeros(len(texts), dtype=bool)
        for special in self.specials:
            found |= pc.match_substring(texts, special, ignore_case=True).to_numpy(zero_copy_only=False)
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids begin; null is empty."""
        texts = texts.fill_null("")
        parts, counts = [], []
        for _, some in text_slices(texts, SLICE_BYTES):
            special = self._special(some)
            data, starts, ends, first = self.pieces(pc.if_else(pa.array(special), "", some) if special.any() else some)
            at = self._lookup(data, starts, ends)
            ids, sizes = self._ids_at(at)
            before = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
            lengths = np.diff(before[first])
            for i in np.flatnonzero(special)[::-1]:
                whole = np.array(self.tokenizer.encode(some[i].as_py(), add_special_tokens=False).ids, dtype=np.uint32)
                ids, lengths[i] = np.insert(ids, before[first[i]], whole), len(whole)
            parts.append(ids.astype(np.uint32))
            counts.append(lengths)
        return np.concatenate([np.zeros(0, np.uint32), *parts]), np.r_[0, np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))]


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer per file and worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceTokenizer(path)


def _splits(tokenizer: Tokenizer, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the split pattern opens a new part of text[begin:end], and the tokens before it."""
    encoding = tokenizer.encode(text[begin:end], add_special_tokens=False)
    if not len(encoding):
        return np.array([begin]), np.array([0])
    words = np.array([-1 if w is None else w for w in encoding.word_ids])
    places = np.array([a for a, _ in encoding.offsets])
    opens = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (words[1:] < 0)])
    return np.r_[places[opens] + begin, end], np.r_[opens, len(encoding)]


def count_spliced(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of a text, from overlapping chunks.

    The split pattern reads from left to right and looks only a few characters
    ahead.  So up to its last characters a chunk that starts at a true boundary is
    split as the whole text is.  From any such boundary that the next chunk also
    has, the next chunk is split as the whole text is, too: the counts are spliced
    there.  If no boundary is common, the overlap and the chunk are doubled, in the
    end to the whole text.
    """
    begin, end, total = 0, min(chunk, len(text)), 0
    places, counts = _splits(tokenizer, text, begin, end)
    while end < len(text):
        width = overlap
        while True:
            start = max(begin, end - width)
            until = min(len(text), start + max(chunk, 2 * width))
            next_places, next_counts = _splits(tokenizer, text, start, until)
            usable = next_places[1:-1]
            common = np.intersect1d(places[places <= end - UNSETTLED_CHARS], usable[usable > begin])
            if len(common) or start == begin:
                break
            width *= 2
        if not len(common):  # no boundary in the whole chunk: encode it again with more text
            end = min(len(text), end + 2 * max(chunk, end - begin))
            places, counts = _splits(tokenizer, text, begin, end)
            continue
        splice = common[-1]
        total += int(counts[np.searchsorted(places, splice)])
        kept = np.searchsorted(next_places, splice)
        begin, end = int(splice), until
        places, counts = next_places[kept:], next_counts[kept:] - next_counts[kept]
    return total + int(counts[-1])


def count_tokens(text: Column, path: str, chunk: int = CHUNK_CHARS) -> Column:
    """Number of tokens of each text, without begin, end or added special tokens; null is empty.

    Texts longer than ``chunk`` characters are encoded in overlapping chunks.  The
    tokenizer file must be readable under ``path`` on every executor.
    """

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        encoder = piece_tokenizer(path)
        huge = pc.fill_null(pc.greater(pc.utf8_length(texts), chunk), False)
        _, first = encoder.encode(pc.if_else(huge, "", texts))
        counts = np.diff(first)
        for i in np.flatnonzero(huge.to_numpy(zero_copy_only=False)):
            counts[i] = count_spliced(encoder.tokenizer, texts[int(i)].as_py(), chunk)
        return pa.array(counts)

    return counted(text)
