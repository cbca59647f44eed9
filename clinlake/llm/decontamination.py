"""Find benchmark items inside documents, by their rarest shingles and exact window similarity.

A window that reaches the required similarity lacks at most a fifth of an item's shingles, so it
holds at least one of any larger share of them.  Each item is looked up by such a share, taken
from the shingles that the fewest items have; no match can be missed.  Around each hit, the item
is compared with every window of as many words, weighted by how often shingles occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.tasks import map_arrow
from clinlake.llm.words import shingle_hashes, text_slices, word_hashes

WORDS = 5
SIMILARITY = 0.8
ITEMS_PER_PASS = 20_000  # so many items are sent to the tasks at once
_FILTER_BITS = np.uint64(22)
_indexes: dict[tuple, ItemIndex] = {}


class ItemIndex:
    """Benchmark items of at least ``WORDS`` words, ready to be found in documents."""

    def __init__(self, texts: tuple[str | None, ...]):
        words, starts = word_hashes(pa.array(texts, pa.large_string()))
        values, sizes = _shingles(words, starts)
        item = np.repeat(np.arange(len(sizes)), sizes)
        # How many items have each shingle, so that common phrases are looked up last.
        order = np.lexsort((item, values))
        new_value = _changes(values[order])
        new_pair = new_value | _changes(item[order])
        spread = np.empty(len(values), np.int64)
        spread[order] = np.add.reduceat(new_pair.astype(np.int64), np.flatnonzero(new_value))[np.cumsum(new_value) - 1] if len(values) else 0
        first = np.cumsum(sizes) - sizes
        self.shingles = [np.unique(values[a:a + n], return_counts=True) for a, n in zip(first, sizes)]
        self.sizes = sizes

        order = np.lexsort((values, spread, item))
        share = sizes - np.ceil(SIMILARITY * sizes - 1e-9).astype(np.int64) + 1
        keys = order[np.arange(len(order)) - first[item] < share[item]]
        order = np.lexsort((item[keys], values[keys]))
        self.keys, self.items = values[keys][order], item[keys][order]
        distinct = _changes(self.keys) | _changes(self.items)
        self.keys, self.items = self.keys[distinct], self.items[distinct]
        self.filter = np.zeros(1 << int(_FILTER_BITS), bool)
        self.filter[self.keys >> (np.uint64(64) - _FILTER_BITS)] = True

    def find(self, texts: pa.Array) -> dict[tuple[int, int], tuple[float, int]]:
        """By (row, item): the best similarity and the first word where it is reached."""
        values, sizes = _shingles(*word_hashes(texts))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.flatnonzero(self.filter[values >> (np.uint64(64) - _FILTER_BITS)])
        first = np.searchsorted(self.keys, values[at])
        times = np.searchsorted(self.keys, values[at], "right") - first
        item = self.items[np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)]
        at = np.repeat(at, times)
        row = np.searchsorted(starts, at, "right") - 1
        order = np.lexsort((at, item, row))
        row, item, at = row[order], item[order], at[order]
        # Hits further apart than an item is long share no window.
        new = _changes(row) | _changes(item)
        new[1:] |= np.diff(at) >= self.sizes[item[1:]]
        groups = np.flatnonzero(new)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for a, b in zip(groups.tolist(), [*groups[1:].tolist(), len(at)]):
            r, k = int(row[a]), int(item[a])
            begin = max(int(starts[r]), int(at[a] - self.sizes[k]) + 1)
            end = min(int(starts[r + 1]), int(at[b - 1] + self.sizes[k]))
            similarity = window_similarities(*self.shingles[k], values[begin:end])
            place = int(np.argmax(similarity))
            if similarity[place] >= SIMILARITY and similarity[place] > best.get((r, k), (0.0, 0))[0]:
                best[r, k] = float(similarity[place]), begin - int(starts[r]) + place
        return best


def _changes(x: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; the first one does."""
    return np.concatenate([np.ones(min(1, len(x)), bool), x[1:] != x[:-1]])


def _shingles(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of ``WORDS`` words in the order of the text, and how many each row has."""
    sizes = np.maximum(np.diff(starts) - WORDS + 1, 0)
    return shingle_hashes(words, starts, WORDS)[0][:sizes.sum()], sizes


def window_similarities(item: np.ndarray, counts: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of an item with each window of as many shingles of a text.

    ``item`` has the item's distinct shingles in order, ``counts`` how often each occurs.  A text
    with fewer shingles is one window.
    """
    size = int(counts.sum())
    width = min(size, len(text))
    windows = len(text) - width + 1
    place = np.minimum(np.searchsorted(item, text), len(item) - 1)
    at = np.flatnonzero(item[place] == text)
    order = np.argsort(place[at], kind="stable")
    at, place = at[order], place[at][order]
    # An occurrence counts in windows that hold it, but not yet ``counts`` earlier ones.
    earlier = np.arange(len(at)) - counts[place]
    full = (earlier >= 0) & (place[earlier] == place)
    first = np.maximum(np.where(full, at[earlier] + 1, 0), np.maximum(at - width + 1, 0))
    last = np.minimum(at, windows - 1)
    counted = first <= last
    shared = np.cumsum(np.bincount(first[counted], minlength=windows + 1)
                       - np.bincount(last[counted] + 1, minlength=windows + 1))[:windows]
    return shared / (size + width - shared)


def _index(texts: tuple[str | None, ...]) -> ItemIndex:
    if texts not in _indexes:  # kept for the worker's next tasks
        _indexes.clear()
        _indexes[texts] = ItemIndex(texts)
    return _indexes[texts]


def _leaks(batches: Iterator[pa.RecordBatch], ids: tuple, texts: tuple) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        docs = part.column("doc_id").to_pylist()
        rows = [(docs[row], ids[k], similarity, at)
                for (row, k), (similarity, at) in sorted(_index(texts).find(part.column("text")).items())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in rows], t) for i, t in enumerate([pa.int64(), pa.int64(), pa.float64(), pa.int64()])],
            ["doc_id", "item_id", "similarity", "first_word"])


def _clean(batches: Iterator[pa.RecordBatch], texts: tuple, text_col: str) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, text_col):
        clean = np.ones(part.num_rows, bool)
        clean[[row for row, _ in _index(texts).find(part.column(text_col))]] = False
        yield part.filter(pa.array(clean))


def _passes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[tuple, tuple]]:
    rows = benchmark.select(F.col(f"`{item_col}`").cast("long"), F.col(f"`{text_col}`")).distinct().toLocalIterator()
    while some := sorted(islice(rows, ITEMS_PER_PASS), key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        yield tuple(r[0] for r in some), tuple(r[1] for r in some)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Rows (doc_id, item_id, similarity, first_word): benchmark items found in documents.

    An item is found where as many words of a document have a weighted similarity of five-word
    shingles of at least 0.8 with it.  Null texts and items of fewer than five words match
    nothing.  Repeated items count once, repeated documents each.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    schema = "doc_id long, item_id long, similarity double, first_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, texts in _passes(benchmark, item_col, item_text_col):
        found = found.union(map_arrow(docs, _leaks, schema, ids=ids, texts=texts))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, in which :func:`find_leaks` finds nothing."""
    for _, texts in _passes(benchmark, item_col, item_text_col):
        docs = map_arrow(docs, _clean, docs.schema, texts=texts, text_col=text_col)
    return docs
