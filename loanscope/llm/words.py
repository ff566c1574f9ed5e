"""Words and word shingles of whole Arrow text columns as 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  The hashes are computed over the
column's buffer at once, so no Python string is made.  A hash is a polynomial
over randomly substituted bytes with a mixing step at the end; two different
words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BASE = int(_rng.integers(1 << 62, dtype=np.uint64)) * 8 + 3
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for at least ``n`` positions."""
    size = max(CHUNK_BYTES, 1 << max(0, n - 1).bit_length())
    if size not in _powers:
        tables = []
        for base in (_BASE % 2**64, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if size > CHUNK_BYTES:
            return tables[0], tables[1]
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits; a bijection on 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its row offsets; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), ends


def word_chunks(column: pa.Array, gaps: np.ndarray = _SPACE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, past last row, word hashes, word offsets per row)`` for runs of whole rows.

    A run holds about a megabyte of text, or one longer row.  Offsets have one
    entry more than the run has rows.  ``gaps`` tells for each of the 256 bytes
    whether it parts words.
    """
    data, ends = _buffers(column)
    row, rows = 0, len(ends) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK_BYTES, side="right")) - 1)
        part = data[ends[row]:ends[stop]]
        bounds = ends[row:stop + 1] - ends[row]
        yield row, stop, *_hash_words(part, bounds, gaps)
        row = stop


def _hash_words(part: np.ndarray, bounds: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(part)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~gaps[part]
    # A row's first byte starts a word of its own, even where the previous row ends in a word.
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | cut[1:n]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | cut[1:n]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    power, inverse = _power_tables(n)
    total = np.cumsum(_BYTE[part] * power[:n], dtype=np.uint64)
    before = np.where(first > 0, total[first - 1], np.uint64(0))
    return mix((total[last] - before) * inverse[first]), np.searchsorted(first, bounds)


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, in order, with row offsets.

    A row with fewer words, but at least one, has its whole sequence as its
    only shingle.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(made)])
    out = np.zeros(int(out_offsets[-1]), np.uint64)
    if len(words) >= size:
        run = words[:len(words) - size + 1].copy()
        for k in range(1, size):
            run = run * _STEP + words[k:len(words) - size + 1 + k]
        full = counts >= size
        where = np.repeat(offsets[:-1][full] - out_offsets[:-1][full], made[full])
        target = np.flatnonzero(np.repeat(full, made))
        out[target] = run[target + where]
    for length in range(1, min(size, int(counts.max(initial=0)) + 1)):
        short = np.flatnonzero(counts == length)
        at = offsets[:-1][short]
        run = words[at].copy()
        for k in range(1, length):
            run = run * _STEP + words[at + k]
        out[out_offsets[:-1][short]] = mix(run + np.uint64(length))
    return mix(out), out_offsets


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def text_hashes(text: str) -> np.ndarray:
    """Word hashes of one text."""
    return next(word_chunks(pa.array([text])))[2]
