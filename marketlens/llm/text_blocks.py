"""Vectorised words, hashes and shingles over Arrow string columns.

Texts are handled as byte buffers, half a megabyte at a time, so NumPy finds and hashes every word
of many documents in one pass. A word is a run of bytes other than space and ``\\t`` to ``\\r``;
A-Z count as a-z. Hashes have 64 bits and do not depend on the process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15 | 1
SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)

VISIBLE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values; another salt gives an independent one."""
    x = x + np.uint64((salt * 0x632BE59BD9B4E019 + 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, b, np.uint64)])
                 for b in (BASE, inverse))


@dataclass
class Block:
    """Some documents of a batch: their bytes, and each one's first and last byte + 1."""

    first: int
    data: np.ndarray
    bounds: np.ndarray
    _sums: np.ndarray | None = None
    _inverses: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def word_spans(self, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """First byte and last byte + 1 of every word."""
        inside = (LETTERS if letters_only else VISIBLE)[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        before, after = np.r_[False, inside[:-1]], np.r_[inside[1:], False]
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends

    def word_hashes(self, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word, and for each document the number of words before it.

        With ``letters_only``, ASCII punctuation separates words too.
        """
        starts, ends = self.word_spans(letters_only)
        return self.hashes(starts, ends), np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of runs of bytes, A-Z taken as a-z."""
        if self._sums is None:
            upper = (self.data >= 65) & (self.data <= 90)
            lower = self.data.astype(np.uint64) + upper * np.uint64(32) + np.uint64(1)
            size = max(BLOCK_BYTES, 1 << len(lower).bit_length())
            powers, self._inverses = _powers(size)
            self._sums = np.r_[np.uint64(0), np.cumsum(lower * powers[:len(lower)], dtype=np.uint64)]
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts] + (ends - starts).astype(np.uint64))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cuts a string column into blocks of whole documents; nulls count as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        bounds = offsets[first:last + 1]
        yield Block(first, data[bounds[0]:bounds[-1]], bounds - bounds[0])
        first = last


def shingle_sets(texts: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """For every document the sorted distinct hashes of its runs of ``words`` words.

    A document with fewer words has one hash, of its whole sequence; one without words none.
    """
    for block in blocks(texts):
        hashes, firsts = block.word_hashes()
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            runs = runs * SHINGLE_BASE + hashes[k:k + len(runs)]
        runs = mix(runs, 1)
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= words:
                yield np.unique(runs[a:b - words + 1])
            elif b > a:
                whole = np.zeros(1, np.uint64)
                for h in hashes[a:b]:
                    whole = whole * SHINGLE_BASE + h
                yield mix(whole, 2 + int(b - a))
            else:
                yield np.zeros(0, np.uint64)
