"""Words and word shingles of whole texts as 64-bit hashes, computed batch-wise with numpy.

A batch of texts is one byte array with document boundaries; every step below is a few
array passes over it. Long batches are cut into pieces of a bounded number of bytes, at
document boundaries, so memory depends on the longest single text and not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 250_000
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if n > PIECE_BYTES + 1:  # a very long text, whose powers are not kept
        return _product(int(base), n)
    return _kept_powers(int(base))[:n]


def _product(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64, out=out)


@lru_cache(maxsize=4)
def _kept_powers(base: int) -> np.ndarray:
    return _product(base, PIECE_BYTES + 1)


def text_pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row boundaries) for runs of whole texts; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(bounds, bounds[first] + piece_bytes, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, raw[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def letters_lowered() -> np.ndarray:
    """Byte map that turns A-Z into a-z and leaves the rest."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = letters_lowered()


def word_spans(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and where each document's words begin in those lists.

    in_word: for each byte value, whether it belongs to a word. Words never cross documents.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    change = inside[1:] != inside[:-1]
    cuts = np.unique(bounds[1:-1])  # an empty document ends where it begins
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # a word would run on into the next document
    edges = np.flatnonzero(change)
    if len(joined):
        edges = np.sort(np.concatenate([edges, joined, joined]))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word, from prefix sums of byte codes times powers of an odd base."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n consecutive entries; entry i covers words i .. i+n-1."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = total * BASE + words[k : len(words) - n + 1 + k]
    return mix(total + np.uint64(n))
