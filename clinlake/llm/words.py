"""Words and word shingles of whole Arrow batches as 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z.  Hashing works on the UTF-8 bytes of a batch at once, so
no Python string is made.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19  # keeps a task's arrays to some 30 MB
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_CODES[65:91] = _CODES[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, for ``n`` positions at least."""
    if len(_powers[0]) < n:
        inverse = pow(int(_BASE), -1, 1 << 64)
        for k, base in enumerate((_BASE, np.uint64(inverse))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds ``max_bytes`` of text or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and where each row's words start (rows + 1 values)."""
    hashes, starts, _ = words_with_endings(column)
    return hashes, starts


def words_with_endings(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`word_hashes`, and a number from 0 to 255 for the last two bytes of each word."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64)
    inside = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)  # a row's first byte also starts a word
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes, done = np.empty(len(starts), np.uint64), 0
    while done < len(starts):  # in pieces of words, so that a very long text needs little memory
        at = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, at + SLICE_BYTES, "right")))
        size = int(ends[upto - 1] - at)
        powers, inverses = _power_tables(size)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODES[data[at:at + size]] * powers[:size], out=total[1:])
        a, b = starts[done:upto] - at, ends[done:upto] - at
        hashes[done:upto] = mix((total[b] - total[a]) * inverses[a] + (b - a).astype(np.uint64))
        done = upto
    last = _CODES[data[ends - 1]] * _BASE + np.where(ends - starts > 1, _CODES[data[ends - 2]], np.uint64(0))
    return hashes, np.searchsorted(starts, offsets), (mix(last) >> np.uint64(56)).astype(np.int64)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside a row, and their row numbers.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    counts = np.diff(rows)
    short = [_runs(words, rows[:-1][counts == k], k) for k in range(1, n)]
    short_rows = [np.flatnonzero(counts == k) for k in range(1, n)]
    row = np.repeat(np.arange(len(counts)), np.maximum(counts - n + 1, 0))
    skipped = np.cumsum(np.maximum(counts - n + 1, 0)) - np.maximum(counts - n + 1, 0)
    starts = np.arange(len(row)) - skipped[row] + rows[:-1][row]
    return np.concatenate([_runs(words, starts, n), *short]), np.concatenate([row, *short_rows])


def _runs(words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    out = np.full(len(starts), n, np.uint64)
    for k in range(n):
        out = out * _BASE + words[starts + k]
    return mix(out)


def distinct_per_row(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, value) pairs, sorted by row and value."""
    order = np.argsort(values)
    small = rows.astype(np.uint16) if len(rows) and rows.max() < 1 << 16 else rows  # sorted much faster
    order = order[np.argsort(small[order], kind="stable")]
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[new], rows[new]
