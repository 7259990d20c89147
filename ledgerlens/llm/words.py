"""Vectorised word splitting and hashing over a column of texts.

A word is a maximal run of bytes other than the ASCII white space
``\\x20 \\x09-\\x0D``; words never cross texts.  Hashes are 64 bits wide, depend
on the bytes alone and are the same on every machine.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (wraps around)."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U(32))) * _U(0xCA9B0C1B6F2D7F4B)
    return h ^ (h >> _U(31))


_BYTE = mix(np.arange(1, 257, dtype=_U))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(n, factor, dtype=_U)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    up, down = _powers(1 << max(16, int(n).bit_length()))
    return up[:n], down[:n]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and where each text starts (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):  # no chunk at all
        column = pa.array([], pa.string())
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hash` gives the hash of any span of ``data``."""
    up, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=_U)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


class Words(NamedTuple):
    """Word hashes; text ``i`` holds the words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(column: pa.Array | pa.ChunkedArray, fold_case: bool = True) -> Words:
    """Words of every text; ``fold_case`` lower-cases A-Z first."""
    data, offsets = text_bytes(column)
    if fold_case:
        data = _LOWER[data]
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:-1]
    last[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(span_hash(running_hash(data), starts, ends), np.searchsorted(starts, offsets), starts, ends)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text, as (hashes, bounds), sorted within a text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    n, bounds = len(words.hashes), words.bounds
    lengths = np.diff(bounds)
    end = np.repeat(bounds[1:], lengths)
    at = np.arange(n)
    padded = np.concatenate([words.hashes, np.zeros(size, _U)])
    total = np.zeros(n, dtype=_U)
    factor = 1
    for k in range(size):
        factor = factor * 0xBF58476D1CE4E5B9 % (1 << 64)
        total += np.where(at + k < end, padded[k : n + k] * _U(factor), _U(0))
    short = np.minimum(end - at, size)
    keep = (short == size) | ((at == np.repeat(bounds[:-1], lengths)) & (np.repeat(lengths, lengths) < size))
    total = mix(total + short.astype(_U))
    kept = np.concatenate([[0], np.cumsum(keep)])[bounds]
    total = total[keep]
    parts = [np.unique(total[a:b]) for a, b in zip(kept[:-1], kept[1:])]
    return np.concatenate(parts) if parts else total, np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int64)


def text_slices(batches, text: str = "text", size: int = 2 << 20):
    """Cut record batches into runs of rows with about ``size`` bytes of text (a longer text alone)."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
