"""Vectorised views of text batches: UTF-8 buffers, word boundaries and word hashes.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.  Every byte of
a non-ASCII character is at least 0x80, so the rule can be applied to single bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C17
MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _fold_table() -> np.ndarray:
    fold = np.zeros(256, np.uint8)
    for lo, hi in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        fold[lo:hi + 1] = np.arange(lo, hi + 1)
    fold[0x41:0x5B] = np.arange(0x61, 0x7B)
    return fold


FOLD = _fold_table()
BYTE_VALUES = np.where(FOLD > 0, mix(FOLD.astype(np.uint64) + np.uint64(1)), np.uint64(0))


def _powers(n: int, base: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:n]


POWERS = _powers(2 * BLOCK_BYTES, BASE)
INVERSE_POWERS = _powers(2 * BLOCK_BYTES, pow(BASE, -1, 1 << 64))


@dataclass
class Texts:
    """Consecutive texts: their bytes, where each begins in them, and its place in the batch."""
    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about SLICE_BYTES each; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        end = min(max(end, start + 1), len(column))
        yield Texts(data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start], start)
        start = end


@dataclass
class Words:
    """Words of consecutive texts: hashes, byte ranges, and the first word of each text."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_of_text: np.ndarray


def words_of(texts: Texts, fold: np.ndarray = FOLD, values: np.ndarray = BYTE_VALUES) -> Words:
    """Find and hash all words; memory follows the words, not the bytes.

    ``fold`` maps each byte to the one it counts as, 0 between words; ``values`` holds the hash
    values of the bytes, 0 for 0.  Other tables give other units than words.
    """
    n = len(texts.data)
    cuts = np.unique(texts.offsets)
    hashes, starts, ends = [], [], []
    begin = 0
    while begin < n:
        stop = min(begin + BLOCK_BYTES, n)
        block = fold[texts.data[begin:stop]]
        while stop < n and block[-1]:  # end the block outside a word
            tail = np.flatnonzero(fold[texts.data[stop:stop + BLOCK_BYTES]] == 0)
            stop = stop + int(tail[0]) + 1 if len(tail) else min(stop + BLOCK_BYTES, n)
            block = fold[texts.data[begin:stop]]
        inside = np.zeros(len(block) + 2, np.int8)
        inside[1:-1] = block > 0
        begins = inside[1:] > inside[:-1]
        stops = inside[1:] < inside[:-1]
        here = cuts[np.searchsorted(cuts, begin):np.searchsorted(cuts, stop, "right")] - begin
        here = here[(here > 0) & (here < len(block))]
        both = here[(inside[here] > 0) & (inside[here + 1] > 0)]
        begins[both] = True
        stops[both] = True
        s, e = np.flatnonzero(begins), np.flatnonzero(stops)
        total = np.zeros(len(block) + 1, np.uint64)
        powers, inverse = POWERS, INVERSE_POWERS
        if len(block) > len(powers):
            powers, inverse = _powers(len(block), BASE), _powers(len(block), pow(BASE, -1, 1 << 64))
        np.cumsum(values[block] * powers[:len(block)], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * inverse[s]))
        starts.append(s + begin)
        ends.append(e + begin)
        begin = stop
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(texts) + 1, np.int64))
    starts = np.concatenate(starts)
    return Words(np.concatenate(hashes), starts, np.concatenate(ends), np.searchsorted(starts, texts.offsets))


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, repeats included, and where each text's begin.

    A text of fewer words, but not none, has one shingle made of all its words.
    """
    h, first = words.hashes, words.first_of_text
    counts = np.diff(first)
    value = np.zeros(len(h), np.uint64)
    for k in range(size):
        value *= np.uint64(BASE)
        value[:len(h) - k] += h[k:]
    keep = np.ones(len(h), bool)
    for k in range(1, size):
        keep[(first[1:] - k)[counts >= k]] = False
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        part = 0
        for x in h[first[text]:first[text + 1]].tolist():
            part = (part * BASE + x + 1) & MASK
        keep[first[text]], value[first[text]] = True, part
    kept = np.concatenate([[0], np.cumsum(keep)])
    return mix(value[keep]), kept[first]
