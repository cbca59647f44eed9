"""A quality classifier trained on weak labels.

Simple heuristics vote on every document: some look for junk, others for abuse.  One of them knows
words that marked a bounded sample of documents labelled as toxic, in any language.  They overlap, so
expectation maximisation can estimate how often each is right and how likely a document is clean,
given its votes.  Those posteriors train a linear scorer on hashed words and shapes, which then
judges every document by its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.tasks import map_arrow
from clinlake.llm.words import distinct_per_row, mix, text_slices, word_hashes

SAMPLE = 20_000  # documents that the scorer is fitted on, about
FEATURES = 1 << 16
INSULTS = ("idiot", "moron", "loser", "clown", "stupid", "imbecile", "jerk", "fool")
CONTEMPT = ("trash", "scum", "worthless", "pathetic", "disgusting", "garbage", "vermin", "filth")
HEURISTICS = ("symbols", "capitals", "symbol runs", "table marks", "repeated words", "echoed words",
              "insults", "contempt", "abuse words", "dense abuse words")
LIMITS = np.array([.15, .4, .1, .05, .1, .1, 0, 0, 1, .01])  # a heuristic fires above its limit
# How often each heuristic fires on clean, noisy, repetitive and abusive texts: where the estimate starts.
START = np.array([[.05] * 10, [.5] * 4 + [.05] * 6, [.05] * 4 + [.8] * 2 + [.05] * 4, [.05] * 6 + [.4] * 2 + [.8] * 2])
CLASS_SHARES = np.array([.85, .05, .05, .05])
_TRUST = 20.0  # documents that the starting values count for


def _forms(words: tuple[str, ...]) -> np.ndarray:
    return np.sort(word_hashes(pa.array([w + end for w in words for end in ("", *".,!?;:")]))[0])


_LEXICONS = [_forms(INSULTS), _forms(CONTEMPT)]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "!#$%&*+/<=>@[]^_`{|}~\\"]] = True


def _shares(texts: pa.Array, words: np.ndarray, starts: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """What each heuristic looks at: shares of words or letters, and numbers of words from each lexicon."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]

    def per_row(hits: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(hits), bounds))

    offsets = offsets - offsets[0]
    symbol, capital = _SYMBOL[data], (data >= 65) & (data <= 90)
    letter = capital | (data >= 97) & (data <= 122)
    doubled = np.zeros(len(data), bool)
    doubled[1:] = symbol[1:] & (data[1:] == data[:-1])
    count = np.maximum(np.diff(starts), 1)
    again, echo = np.zeros((2, len(words)), bool)
    again[1:], echo[2:] = words[1:] == words[:-1], words[2:] == words[:-2]
    named = [per_row(table[np.minimum(np.searchsorted(table, words), len(table) - 1)] == words, starts)
             if len(table) else np.zeros(len(texts)) for table in (*_LEXICONS, learned)]
    return np.stack([per_row(symbol, offsets) / count, per_row(capital, offsets) / np.maximum(per_row(letter, offsets), 1),
                     per_row(doubled, offsets) / count, per_row(data == ord("|"), offsets) / count,
                     per_row(again, starts) / count, per_row(echo, starts) / count, *named, named[-1] / count], 1)


def _votes(batches: Iterator[pa.RecordBatch], learned: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        fired = _shares(part.column("text"), *word_hashes(part.column("text")), learned) > LIMITS
        yield pa.RecordBatch.from_arrays([pa.array(fired @ (1 << np.arange(len(HEURISTICS))))], ["votes"])


def label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """How often each heuristic fires on each kind of text, and each vote pattern's probability to be unclean."""
    fired = (votes[:, None] >> np.arange(len(HEURISTICS)) & 1).astype(float)
    rates, shares = START, CLASS_SHARES
    for _ in range(rounds):
        likely = np.exp(fired @ np.log(rates).T + (1 - fired) @ np.log(1 - rates).T) * shares
        kind = likely / likely.sum(1, keepdims=True)
        weight = kind * counts[:, None]
        rates = (weight.T @ fired + _TRUST * START) / (weight.sum(0)[:, None] + _TRUST)
        shares = (weight.sum(0) + _TRUST * CLASS_SHARES) / (weight.sum() + _TRUST)
    return rates, 1 - kind[:, 0]


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features and their rows: the distinct words of a text, and its shares in steps."""
    words, starts = word_hashes(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(starts))
    steps = np.minimum(_shares(texts, words, starts, words[:0])[:, :6] * 20, 15).astype(np.uint64)
    shapes = mix(steps + np.arange(6, dtype=np.uint64) * np.uint64(16) + np.uint64(1))
    values = np.concatenate([words, shapes.ravel()]) >> np.uint64(48)
    rows = np.concatenate([row, np.repeat(np.arange(len(texts)), 6)])
    found, rows = distinct_per_row(values.astype(np.uint16), rows)
    return found.astype(np.int64), rows


def _sampled(batches: Iterator[pa.RecordBatch], learned: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        values, rows = _features(part.column("text"))
        offsets = pa.array(np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32))
        votes = pa.concat_arrays([b.column(0) for b in _votes(iter([part]), learned)])
        yield pa.RecordBatch.from_arrays(
            [votes, pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32)))], ["votes", "features"])


def fit_scorer(values: np.ndarray, rows: np.ndarray, target: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression on binary features by gradient steps; the last weight is the constant."""
    often = np.bincount(values, minlength=FEATURES) >= max(5, len(target) / 500)
    values, rows = values[often[values]], rows[often[values]]
    weights, speed, moment = np.zeros((3, FEATURES + 1))
    for k in range(1, steps + 1):
        off = _sigmoid(np.bincount(rows, weights[values], len(target)) + weights[-1]) - target
        slope = np.append(np.bincount(values, off[rows], FEATURES), off.sum()) / max(1, len(target)) + 1e-5 * weights
        moment = .9 * moment + .1 * slope
        speed = .99 * speed + .01 * slope**2
        weights = weights - .05 * (moment / (1 - .9**k)) / (np.sqrt(speed / (1 - .99**k)) + 1e-6)
    weights[:-1][~often] = 0
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        words, starts = word_hashes(part.column("text"))
        words, rows = distinct_per_row(words, np.repeat(np.arange(part.num_rows), np.diff(starts)))
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), part.column("toxic").take(pa.array(rows))], ["word", "toxic"])


def abuse_words(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Hashes of at most 10,000 words that are over ten times as frequent in toxic documents.

    Learned from about ``SAMPLE`` rows of ``labels`` (id, toxic), chosen by a hash of their id.
    """
    labels = labels.select(F.col(f"`{id_col}`").alias("_id"), (F.col("toxic") == 1).alias("toxic")).filter("toxic is not null")
    chosen = _some(labels, "_id", labels.count())
    texts = docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("text")).join(chosen, "_id")
    toxic = chosen.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    n = F.count_if("toxic")
    words = (map_arrow(texts.select("text", "toxic"), _distinct_words, "word long, toxic boolean").groupBy("word")
             .agg(n.alias("n"), F.count_if(~F.col("toxic")).alias("clean"))
             .filter((F.col("n") >= 5) & (F.col("n") * (1 - toxic) > 10 * (F.col("clean") + 1) * toxic))
             .orderBy(F.desc("n"), "word").limit(10_000).select("word").toPandas())
    return np.sort(words["word"].to_numpy(np.int64).view(np.uint64))


def _some(rows: DataFrame, key: str, total: int) -> DataFrame:
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * min(1, SAMPLE / max(1, total))))


def fit(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Weights of the scorer.  Votes are counted over all documents; about ``SAMPLE`` of them,
    chosen by a hash of the text, train the scorer.  Null texts take no part."""
    learned = np.zeros(0, np.uint64) if labels is None else abuse_words(docs, labels, id_col, text_col)
    texts = docs.select(F.col(f"`{text_col}`").alias("text")).filter("text is not null")
    votes = map_arrow(texts, _votes, "votes long", learned=learned).groupBy("votes").count().toPandas()
    total = int(votes["count"].sum())
    if not total:
        return np.zeros(FEATURES + 1)
    _, unclean = label_model(votes["votes"].to_numpy(), votes["count"].to_numpy())
    rows = map_arrow(_some(texts, "text", total), _sampled, "votes long, features array<int>", learned=learned).toArrow()
    lists = rows.column("features").combine_chunks()
    target = dict(zip(votes["votes"], unclean))
    return fit_scorer(lists.flatten().to_numpy().astype(np.int64), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
                      np.array([target[v] for v in rows.column("votes").to_pylist()]))


def _cleanness(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    values, rows = _features(texts)
    return _sigmoid(-np.bincount(rows, weights[values], len(texts)) - weights[-1])


def _scored(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        score = _cleanness(part.column("text"), weights)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.array(score >= .5)],
                                         ["doc_id", "score", "kept"])


def _accepted(batches: Iterator[pa.RecordBatch], weights: np.ndarray, text_col: str) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, text_col):
        yield part.filter(pa.array(_cleanness(part.column(text_col), weights) >= .5))


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, score, kept), one per document: the probability to be clean, and whether it is
    one half at least.  Null and empty texts are scored by the constant and their empty shape."""
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return map_arrow(rows, _scored, "doc_id long, score double, kept boolean", weights=weights)


def accepted(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that a scorer fitted on them takes for clean."""
    return map_arrow(docs, _accepted, docs.schema, weights=fit(docs, labels, id_col, text_col), text_col=text_col)
