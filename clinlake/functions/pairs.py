"""Pairs of positions inside one patient's sequence, made with NumPy next to the sequence.

A sequence is short, so its pairs fit in memory; the tables of pairs that leave a task are
combined first or cut into chunks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickled by value, so that executors can run these functions without clinlake being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK = 1 << 20  # pairs held by a task before they are passed on
ORDER_DDL = "a int, b int, c_ab bigint, c_ba bigint"
CODE_DDL = "patient_id string, a int, b int, i int, j int"
VISIT_DDL = "patient_id string, a int, b int, u int, v int, n bigint"


def _chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting, size = [], 0
    for frame in frames:
        waiting.append(frame)
        size += len(frame)
        if size >= CHUNK:
            yield pd.concat(waiting)
            waiting, size = [], 0
    if waiting:
        yield pd.concat(waiting)


def eligible(tokens: np.ndarray, visits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j with different tokens and visits, in order; the summary token takes no part."""
    i, j = np.triu_indices(len(tokens), 1)
    fits = (i > 0) & (visits[i] != visits[j]) & (tokens[i] != tokens[j])
    return i[fits], j[fits]


def order_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For tokens a < b: in how many sequences the first a precedes the first b, and the reverse."""
    def of_sequence(tokens: np.ndarray) -> pd.DataFrame:
        found, first = np.unique(tokens[1:], return_index=True)
        x, y = np.triu_indices(len(found), 1)
        before = (first[x] < first[y]).astype(np.int64)
        return pd.DataFrame({"a": found[x], "b": found[y], "c_ab": before, "c_ba": 1 - before})

    for chunk in _chunks(of_sequence(tokens) for batch in batches for tokens in batch["tokens"]):
        yield chunk.groupby(["a", "b"], as_index=False).sum()


def code_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each sequence's eligible token pairs a < b with the first positions that hold them."""
    def of_sequence(patient: str, tokens: np.ndarray, visits: np.ndarray) -> pd.DataFrame:
        i, j = eligible(tokens, visits)
        pairs = pd.DataFrame({"patient_id": patient, "a": np.minimum(tokens[i], tokens[j]),
                              "b": np.maximum(tokens[i], tokens[j]), "i": i, "j": j})
        return pairs.drop_duplicates(["a", "b"])

    return _chunks(of_sequence(*row) for batch in batches for row in batch.itertuples(index=False))


def visit_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each token pair a < b lies across each pair of visits u < v of a sequence."""
    def of_sequence(patient: str, tokens: np.ndarray, visits: np.ndarray) -> pd.DataFrame:
        i, j = eligible(tokens, visits)
        pairs = pd.DataFrame({"a": np.minimum(tokens[i], tokens[j]), "b": np.maximum(tokens[i], tokens[j]),
                              "u": np.minimum(visits[i], visits[j]), "v": np.maximum(visits[i], visits[j])})
        counts = pairs.groupby(["a", "b", "u", "v"], as_index=False).size().rename(columns={"size": "n"})
        counts.insert(0, "patient_id", patient)
        return counts

    return _chunks(of_sequence(*row) for batch in batches for row in batch.itertuples(index=False))


def drawn_pairs(tokens: pd.Series, visits: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    """One eligible pair per sequence, drawn by two uniform numbers; positions are null where none exists.

    The first number picks i with a weight of its partners, the second one of those partners.
    """
    def draw(row_tokens: np.ndarray, row_visits: np.ndarray, u1: float, u2: float) -> tuple[int | None, int | None]:
        i, j = eligible(row_tokens, row_visits)
        if not len(i):
            return None, None
        chosen = i[int(u1 * len(i))]
        partners = j[i == chosen]
        return int(chosen), int(partners[int(u2 * len(partners))])

    return pd.DataFrame([draw(*row) for row in zip(tokens, visits, first, second)], columns=["i", "j"]).astype("Int32")
