"""Runs of repeated words in texts: a phrase that follows itself several times.

A run is a stretch of words with a smallest period q that no neighbouring word extends.  Its first
q words rotated suitably are a Lyndon word, smaller than all its own endings, under the order of
words or the opposite one.  So each place in a text gives two candidates: the longest Lyndon word
that starts there, which reaches to the next smaller suffix.  Each is extended in both directions
by the longest common extension of two places.

Both questions are answered by a suffix tree, built in one pass from left to right.  A tour of the
tree meets the suffixes in order, and the highest node between two of them is their lowest common
ancestor, whose depth is their common extension.  A table of minima finds it in constant time.  A
tree of the reversed words extends to the left.

Most texts have no run.  Any five words of one occur again a period away, which hashes of whole
batches tell quickly, so trees are built only for stretches where that may be so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.tasks import map_arrow
from clinlake.llm.words import mix, shingle_hashes, text_slices, word_hashes

MIN_WORDS = 6
MIN_PERIODS = 4
_GRAM = 5  # consecutive words looked up by hash; a run holds each of its grams twice


def suffix_tree(symbols: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
    """Ukkonen's suffix tree of symbols from 1 up, with 0 as the last one only.

    Returns edges, and for each node where its edge starts and ends in ``symbols``.  The edge from a
    node by a symbol has the key ``node * base + symbol``, where ``base`` is the last result.  Leaves
    end at ``len(symbols)``.  They are numbered in the order of their suffixes.
    """
    base, size = max(symbols) + 1, len(symbols)
    edges: dict[int, int] = {}
    start, end, link = [0], [0], [0]
    node = offset = pending = 0  # where the next suffix ends: ``offset`` symbols below ``node``
    for i, symbol in enumerate(symbols):
        pending += 1
        unlinked = 0
        while pending:
            head = i - offset
            key = node * base + symbols[head]
            child = edges.get(key)
            if child is None:
                edges[key] = len(start)
                start.append(i)
                end.append(size)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                length = end[child] - start[child]
                if offset >= length:
                    node, offset = child, offset - length
                    continue
                if symbols[start[child] + offset] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    offset += 1
                    break
                inner = len(start)  # the edge is split here, and a leaf added
                middle = start[child] + offset
                start += [start[child], i]
                end += [middle, size]
                link += [0, 0]
                start[child] = middle
                edges[key] = inner
                edges[inner * base + symbols[middle]] = child
                edges[inner * base + symbol] = inner + 1
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
            pending -= 1
            if node:
                node = link[node]
            elif offset:
                offset -= 1
    return edges, start, end, base


class Extensions:
    """Ranks of all suffixes, and the common extension of any two of them in constant time."""

    def __init__(self, symbols: list[int], both: bool = False):
        edges, start, end, base = suffix_tree(symbols)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        child = np.fromiter(edges.values(), np.int64, len(edges))
        parent, symbol = keys // base, keys % base
        self.ranks = []
        for order in ((symbol, np.where(symbol, base - symbol, 0)) if both else (symbol,)):
            by_parent = np.lexsort((order, parent))
            first = np.searchsorted(parent[by_parent], np.arange(len(start) + 1)).tolist()
            rank, depths = self._tour(child[by_parent].tolist(), first, start, end, len(symbols))
            self.ranks.append(rank)
            if len(self.ranks) == 1:
                self.table = [depths]
        width = 1
        while 2 * width <= len(symbols):
            row = self.table[-1]
            self.table.append(np.minimum(row[:-width], row[width:]))
            width *= 2

    @staticmethod
    def _tour(children: list[int], first: list[int], start: list[int], end: list[int], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each suffix, and the depth of the highest node between each leaf and the one before."""
        rank, depths, highest, n = np.zeros(size, np.int64), np.zeros(size, np.int64), 0, 0
        stack = [(0, 0, -1)]  # node, its parent's depth, and whether the tour comes back to the parent first
        while stack:
            node, above, back = stack.pop()
            if back >= 0:
                highest = back
            a, b = first[node], first[node + 1]
            depth = above + end[node] - start[node]
            if a == b:
                rank[size - depth], depths[n] = n, highest
                n += 1
            else:
                stack += [(children[k], depth, depth) for k in range(b - 1, a, -1)]
                stack.append((children[a], depth, -1))
        return rank, depths

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``i`` and at ``j`` (never the same) have in common."""
        a, b = self.ranks[0][i], self.ranks[0][j]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((b - a).astype(float))[1] - 1
        out = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            row = self.table[k]
            out[at] = np.minimum(row[a[at]], row[b[at] - (1 << int(k))])
        return out


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each suffix but the last, the next one of smaller rank."""
    out, waiting = np.zeros(len(rank), np.int64), []
    for i, r in enumerate(rank.tolist()):
        while waiting and waiting[-1][0] > r:
            out[waiting.pop()[1]] = i
        waiting.append((r, i))
    return out[:-1]


def runs_of(words: list, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """All runs of a sequence as rows (start, length, period), by start and period.

    Counted are runs of at least ``min_words`` words and ``min_periods`` periods, two or more.
    """
    if not words:
        return np.zeros((0, 3), np.int64)
    numbers: dict = {}
    symbols = [numbers.setdefault(w, len(numbers) + 1) for w in words]
    ahead, back = Extensions([*symbols, 0], both=True), Extensions([*symbols[::-1], 0])
    found, n = [], len(words)
    for rank in ahead.ranks:
        i, after = np.arange(n), _next_smaller(rank)
        inside = after < n
        i, after = i[inside], after[inside]
        end = after + ahead.common(i, after)
        begin = i.copy()
        begin[i > 0] -= back.common(n - i[i > 0], n - after[i > 0])
        found.append(np.stack([begin, end - begin, after - i], 1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[(runs[:, 1] >= min_words) & (runs[:, 1] >= min_periods * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def possible_stretches(words: np.ndarray, rows: np.ndarray) -> list[tuple[int, int, int]]:
    """Row, first and last word (exclusive) of all stretches that may hold runs of the default size.

    ``words`` are hashes and ``rows`` says where each row's words start.  In a run of four periods
    and six words, every gram occurs again one period away, so at most a quarter of the stretch.
    """
    grams, row = shingle_hashes(words, rows, _GRAM)
    long = np.diff(rows)[row] >= _GRAM
    grams, row = grams[long], row[long]
    skipped = np.cumsum(np.bincount(row, minlength=len(rows) - 1))
    first = np.concatenate([[0], skipped[:-1]])
    place = np.arange(len(row)) - first[row] + rows[row]
    order = np.argsort(mix(grams ^ mix(row.astype(np.uint64))), kind="stable")
    same = (grams[order[1:]] == grams[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    gap = np.where(same, place[order[1:]] - place[order[:-1]], len(words) + 1)
    nearest = np.full(len(row), len(words) + 1)
    nearest[order[1:]] = gap
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gap)
    keep = np.flatnonzero(nearest <= len(words))
    place, nearest, row = place[keep], nearest[keep], row[keep]
    while len(place):
        new = np.ones(len(place), bool)
        new[1:] = (place[1:] != place[:-1] + 1) | (row[1:] != row[:-1])
        stretch = np.cumsum(new) - 1
        size = np.bincount(stretch) + _GRAM - 1
        fits = (size[stretch] >= MIN_WORDS) & (MIN_PERIODS * nearest <= size[stretch])
        if fits.all():
            begin = place[new] - rows[row[new]]
            return list(zip(row[new].tolist(), begin.tolist(), (begin + size).tolist()))
        place, nearest, row = place[fits], nearest[fits], row[fits]
    return []


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
    for part in text_slices(batches, "text"):
        texts = pc.fill_null(part.column("text"), "").to_pylist()
        split = [t.encode().split() for t in texts]  # at the same six characters as word_hashes
        runs: dict[int, list[np.ndarray]] = {}
        for row, begin, end in possible_stretches(*word_hashes(part.column("text"))):
            found = runs_of(split[row][begin:end])
            if len(found):
                runs.setdefault(row, []).append(found + np.array([begin, 0, 0]))
        lists = [[] for _ in texts]
        for row, found in runs.items():
            table, repeated = np.concatenate(found), np.zeros(len(split[row]) + 1, np.int64)
            np.add.at(repeated, table[:, 0] + table[:, 2], 1)
            np.add.at(repeated, table[:, 0] + table[:, 1], -1)
            split[row] = [split[row][k] for k in np.flatnonzero(np.cumsum(repeated[:-1]) == 0)]
            lists[row] = [dict(zip(("start", "length", "period"), r)) for r in table.tolist()]
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(lists, kind), pa.array([b" ".join(w).decode() for w in split], pa.string())],
            ["id", "runs", "collapsed"])


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, runs, collapsed), one per row of ``docs``.

    ``runs`` lists (start, length, period) of every run of at least six words and four periods, by
    start and period; words are what white space separates, counted from 0, and compared exactly.
    ``collapsed`` is the text's words joined by blanks, without those that a run repeats.  Runs may
    overlap.  Null, empty and blank texts have no runs and collapse to the empty text.  Repeated
    rows and null ids are kept as they are; other columns are ignored.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_arrow(rows, _run_rows, schema).withColumnRenamed("id", id_col)
