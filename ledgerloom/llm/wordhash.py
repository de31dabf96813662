"""Hashes of words and word sequences, computed for whole Arrow columns at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BLANK_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter unsigned 64-bit values over their whole range, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _byte_values() -> np.ndarray:
    """A random value per byte, alike for both cases of an ASCII letter and 0 for blanks."""
    lowered = np.arange(256)
    lowered[65:91] += 32
    values = mix(lowered.astype(np.uint64) + np.uint64(1))
    values[list(_BLANK_BYTES)] = 0
    return values


_VALUES = _byte_values()
_IS_BLANK = np.isin(np.arange(256), _BLANK_BYTES)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, _CHUNK_BYTES)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.multiply.accumulate(steps)
    return _powers, _inverses


@dataclass
class Words:
    """Words of consecutive rows: row ``r`` has those from ``bounds[r]`` to ``bounds[r + 1]``."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column, without a copy; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    if not wide and not pa.types.is_string(texts.type):
        texts, wide = texts.cast(pa.large_string()), True
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8), offsets.astype(np.int64)


def hashed_words(texts: pa.Array) -> Iterator[Words]:
    """Words (runs of characters other than ASCII white space) of ``texts`` as 64-bit hashes.

    ASCII letters hash alike in either case.  Works on about a megabyte of text at a
    time, or on one row if that is longer.
    """
    data, offsets = text_buffers(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        until = int(np.searchsorted(offsets, offsets[row] + _CHUNK_BYTES, side="right")) - 1
        until = min(max(until, row + 1), rows)
        part = data[offsets[row] : offsets[until]]
        starts = offsets[row : until + 1] - offsets[row]
        word = ~_IS_BLANK[part]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        edges = starts[:-1][starts[:-1] < len(part)]
        begins[edges] = word[edges]
        at = np.flatnonzero(begins)
        if len(at):
            powers, inverses = scales(len(part))
            sums = np.add.reduceat(_VALUES[part] * powers[: len(part)], at) * inverses[at]
        else:
            sums = np.zeros(0, np.uint64)
        yield Words(row, np.searchsorted(at, starts), mix(sums))
        row = until


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word sequences and their row bounds.

    A row with fewer words, but at least one, has its whole sequence as the only one.
    """
    h, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    joined = mix(h + np.uint64(1))[: max(len(h) - size + 1, 0)]
    for k in range(1, size):
        joined = joined * np.uint64(_BASE) + h[k : k + len(joined)]
    joined = mix(joined)
    full = np.maximum(counts - size + 1, 0)
    short = (counts > 0) & (counts < size)
    out_bounds = np.concatenate([[0], np.cumsum(full + short)])
    out = np.empty(out_bounds[-1], np.uint64)
    # Places of full shingles in the output and where each begins among the words.
    row_of = np.repeat(np.arange(len(counts)), full)
    within = np.arange(len(row_of)) - np.repeat(np.cumsum(full) - full, full)
    out[out_bounds[row_of] + within] = joined[bounds[row_of] + within]
    for r in np.flatnonzero(short):
        value = 0x5851F42D4C957F2D
        for x in h[bounds[r] : bounds[r + 1]].tolist():
            value = (value * _BASE + x) % (1 << 64)
        out[out_bounds[r]] = mix(np.array([value], np.uint64))[0]
    return out, out_bounds
