"""Words of Arrow text columns as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Words are found and hashed for a whole batch at
once, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Bytes or words hashed at a time; bounds the memory of a batch of any size.
BLOCK = 1 << 18

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(2027).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """Words of consecutive texts: byte positions and the number of words before each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the position of its text in the batch."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text array and the offsets of its texts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    where = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or where[-1] == where[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[where[0] : where[-1]], where - where[0]


def find_words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = _IS_SPACE) -> Words:
    """All words of a text array, with A-Z in lower case if asked; ``breaks`` tells for each byte if it ends a word."""
    data, offsets = utf8_buffers(texts)
    if lower:
        data = _LOWER[data]
    inside = ~breaks[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    at, until = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[at] = inside[at]
    closes[until] = inside[until]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _block_powers(base: int) -> np.ndarray:
    return _power_table(base, BLOCK + 1)


def _power_table(base: int, count: int) -> np.ndarray:
    """The first powers of a base modulo 2**64."""
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, lookup: np.ndarray | None = None) -> np.ndarray:
    """A hash of values[start:end] for each range, which depends on the values alone; starts and ends ascend."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(hashes):
        start = starts[at]
        until = max(at + 1, int(np.searchsorted(ends, start + BLOCK, side="right")))
        block = values[start : ends[until - 1]]
        block = block if lookup is None else lookup[block]
        powers = [_block_powers(b) if len(block) <= BLOCK else _power_table(b, len(block) + 1) for b in (_BASE, _BASE_INVERSE)]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(block * powers[0][: len(block)], out=sums[1:])
        first, last = starts[at:until] - start, ends[at:until] - start
        hashes[at:until] = scramble((sums[last] - sums[first]) * powers[1][first])
        at = until
    return hashes


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each range, the same in every process."""
    return _hash_ranges(data, starts, ends, _BYTE_VALUES)


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return hash_ranges(words.data, words.starts, words.ends)


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Positions of the words at which a window of ``width`` words of one text starts."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    total = int(counts.sum())
    return np.arange(total) + np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)


def hash_windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` consecutive words that start at each position."""
    return _hash_ranges(hashes, starts, starts + width)


def covered(starts: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window that starts at one of the positions."""
    edges = np.zeros(total + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, np.minimum(starts + width, total), 1)
    return np.cumsum(edges[:-1]) > 0


def sort_places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Integers from 0 in ascending order, and where each was; equal ones keep their order.

    Value and place are sorted as one number if both fit in it, which is many times
    faster than sorting places by their values.
    """
    bits = np.uint64(len(values).bit_length())
    if len(values) and int(values.max()).bit_length() + int(bits) > 64:
        order = np.argsort(values, kind="stable")
        return values[order], order
    both = values.astype(np.uint64) << bits
    both |= np.arange(len(values), dtype=np.uint64)
    both.sort()
    return (both >> bits).astype(values.dtype), (both & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def number_distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different integers (from 0) in ascending order, and the position of each value among them."""
    values, order = sort_places(values)
    new = np.r_[True, values[1:] != values[:-1]][: len(values)]
    number = np.empty(len(values), dtype=np.int64)
    number[order] = np.cumsum(new) - 1
    return values[new], number


def text_slices(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text array into runs of whole texts of about ``most_bytes`` at most, with their positions."""
    _, offsets = utf8_buffers(texts)
    at = 0
    while at < len(texts):
        until = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield at, texts.slice(at, until - at)
        at = until
