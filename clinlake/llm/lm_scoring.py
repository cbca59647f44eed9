"""Score texts with a class-based bigram model whose classes come from exchange clustering.

The probability of a token is that of its class after the class before it, times that of the word
in its class.  Every word seen at least ``MIN_COUNT`` times is clustered as itself.  Rarer and
unseen words are clustered by their ending, so every word has a class.  The most frequent words are
clustered first, one at a time.  Then all others move in parallel rounds, each to the class that
suits the classes around it best, for as long as the training text gets more likely.  These words
are scored where the text is; the rest are joined with the word counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.tasks import map_arrow
from clinlake.llm.words import text_slices, words_with_endings
from clinlake.session import materialize

CLASSES = 64
MIN_COUNT = 10  # words seen less often are clustered by their ending
FIRST_WORDS = 500  # words that are clustered one at a time, before the others
ROUNDS = 4
DISCOUNT = 0.3  # added to each word count within a class
PRIOR = 50.0  # weight of a class's overall share against its share after another class
_END, _ENDINGS = np.uint64(1), 256
_HELD_COUNTS = 1 << 20
_HELD_TOKENS = 1 << 21


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with one end token after each row, their endings, and where rows start."""
    words, starts, endings = words_with_endings(part.column("text"))
    return (np.insert(words, starts[1:], _END), np.insert(endings, starts[1:], _ENDINGS),
            starts + np.arange(len(starts)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summed(parts: list[np.ndarray]) -> np.ndarray:
        words, ending, times = np.concatenate(parts, 1)
        order = np.argsort(words)
        words, ending, times = words[order], ending[order], times[order]
        first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
        return np.stack([words[first], ending[first], np.add.reduceat(times, first)])

    held: list[np.ndarray] = []
    for part in text_slices(batches, "text"):
        words, endings, _ = _tokens(part)
        if len(words):
            held.append(summed([np.stack([words.view(np.int64), endings, np.ones(len(words), np.int64)])]))
        if sum(x.shape[1] for x in held) > _HELD_COUNTS:
            held = [summed(held)]
            if held[0].shape[1] > _HELD_COUNTS // 2:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], ["word", "ending", "n"])
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in summed(held)], ["word", "ending", "n"])


def _kinds(words: np.ndarray, endings: np.ndarray, own: np.ndarray) -> np.ndarray:
    """0 to 255: by ending; 256: end of text; from 257: the words in ``own``, which is sorted."""
    place = np.minimum(np.searchsorted(own, words), max(0, len(own) - 1))
    return np.where(own[place] == words, _ENDINGS + 1 + place, endings) if len(own) else endings


def _encode(batches: Iterator[pa.RecordBatch], own: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The kinds of each text's tokens, as 32-bit integers."""
    for part in text_slices(batches, "text"):
        words, endings, starts = _tokens(part)
        kinds = _kinds(words, endings, own).astype(np.int32)
        offsets = (4 * starts).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(
            pa.binary(), part.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(kinds)])], ["kinds"])


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for part in text_slices(batches, "kinds"):
        yield np.frombuffer(b"".join(part.column("kinds").to_pylist()), np.int32)


def _count_pairs(batches: Iterator[pa.RecordBatch], of: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    """How often a token of group j follows one of group i; ``of`` has the group of each kind."""
    total = np.zeros(size * size, np.int64)
    for kinds in _encoded(batches):
        groups = of[kinds].astype(np.int64)
        before = np.concatenate([[of[_ENDINGS]], groups[:-1]])
        total += np.bincount(before * size + groups, minlength=size * size)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])


def _pairs(encoded: DataFrame, of: np.ndarray, size: int) -> np.ndarray:
    summed = map_arrow(encoded, _count_pairs, "pair long, n long", of=of, size=size).groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(size * size, np.int64)
    pairs[summed.pair] = summed.n
    return pairs.reshape(size, size)


def _contexts(batches: Iterator[pa.RecordBatch], of: np.ndarray, moves: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each kind that may move is before a class, or (``CLASSES`` higher) after one."""
    def summed() -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys // (2 * CLASSES)), pa.array(keys % (2 * CLASSES)), pa.array(n)],
                                          ["kind", "context", "n"])

    held: list[np.ndarray] = []
    for kinds in _encoded(batches):
        classes, at = of[kinds].astype(np.int64), np.flatnonzero(moves[kinds])
        key = kinds[at].astype(np.int64) * (2 * CLASSES)
        before = np.where(at > 0, classes[at - 1], of[_ENDINGS])
        held += [key + classes[at + 1], key + CLASSES + before]  # an end of text follows every word
        if sum(map(len, held)) > _HELD_TOKENS:
            yield summed()
            held = []
    if held:
        yield summed()


def _times_log(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_classes(kind: np.ndarray, context: np.ndarray, n: np.ndarray, of: np.ndarray,
                 between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct kinds, and for each the class that makes its bigrams most likely if it alone moves.

    Takes the rows of :func:`_contexts` and the bigram counts of classes.
    """
    order = np.argsort(kind * (2 * CLASSES) + context)
    kind, context, n = kind[order], context[order], n[order]
    first = np.flatnonzero(np.diff(kind * (2 * CLASSES) + context, prepend=-1))
    kind, context, n = kind[first], context[first], np.add.reduceat(n, first).astype(float) if len(n) else n
    starts = np.flatnonzero(np.diff(kind, prepend=-1))
    found, ends = np.zeros(len(starts), np.int64), np.append(starts, len(kind))
    beside = np.concatenate([between.T, between]).astype(float)

    def gains(counts: np.ndarray, own: np.ndarray, more: np.ndarray) -> np.ndarray:
        counts[np.arange(len(own)), own] -= more  # without the word itself
        counts = np.maximum(counts, 0)
        return _times_log(counts + more[:, None]) - _times_log(counts)

    for k in range(0, len(starts), 256):
        some = slice(starts[k], ends[min(k + 256, len(starts))])
        at = starts[k:k + 256] - starts[k]
        own, times = of[kind[some]].astype(np.int64), np.add.reduceat(n[some], at) / 2
        gain = np.add.reduceat(gains(beside[context[some]], own, n[some]), at)
        for total in (between.sum(1), between.sum(0)):
            gain -= gains(np.tile(total.astype(float), (len(at), 1)), own[at], times)
        gain[:, 0] = -np.inf  # the class of the end of text
        found[k:k + 256] = np.argmax(gain, 1)
    return kind[starts], found


def _move(batches: Iterator[pa.RecordBatch], of: np.ndarray, between: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts = [[x.to_numpy() for x in part.columns] for part in batches]
    if parts:
        found = best_classes(*map(np.concatenate, zip(*parts)), of=of, between=between)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["kind", "class"])


def _cluster(encoded: DataFrame, of: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all kinds after the parallel rounds, from those in ``of``, and their bigram counts."""
    best, reached = (of, _pairs(encoded, of, CLASSES)), -np.inf
    for left in reversed(range(ROUNDS + 1)):
        between = _pairs(encoded, of, CLASSES) if of is not best[0] else best[1]
        likely = _times_log(between).sum() - _times_log(between.sum(0)).sum() - _times_log(between.sum(1)).sum()
        if likely <= reached:
            break
        best, reached = (of, between), likely
        if left:
            contexts = map_arrow(encoded, _contexts, "kind long, context long, n long", of=of, moves=moves)
            moved = map_arrow(contexts.repartition("kind"), _move, "kind long, class long", of=of, between=between).toPandas()
            of = of.copy()
            of[moved["kind"]] = moved["class"]
    return best


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = ROUNDS) -> np.ndarray:
    """Move one kind at a time to the class that makes the bigrams most likely.

    ``pairs[i, j]`` counts kind j after kind i.  The end of text keeps class 0 to itself.
    """
    g = _times_log
    order = [k for k in np.argsort(-pairs.sum(0), kind="stable") if k != _ENDINGS]
    of = np.zeros(len(pairs), np.int64)
    of[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.eye(classes, dtype=np.int64)[of]
    between = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for w in order:
            after, before, twice = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            k = of[w]
            after[k] -= twice
            before[k] -= twice
            between[k] -= after
            between[:, k] -= before
            between[k, k] -= twice
            diagonal = np.diag(between)
            rows = g(between + after) - g(between)
            columns = g(between + before[:, None]) - g(between)
            gain = rows.sum(1) - np.diag(rows) + columns.sum(0) - np.diag(columns)
            gain += g(diagonal + after + before + twice) - g(diagonal)
            for sums, own in ((between.sum(1), after), (between.sum(0), before)):
                gain -= g(sums + own.sum() + twice) - g(sums)
            gain[0] = -np.inf
            best = int(np.argmax(gain))
            moved += best != k
            member[w, k], member[w, best], of[w] = 0, 1, best
            between[best] += after
            between[:, best] += before
            between[best, best] += twice
        if not moved:
            break
    return of


def _score(batches: Iterator[pa.RecordBatch], own: np.ndarray, classes: np.ndarray, steps: np.ndarray,
           head: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Everything but what the counts of infrequent words add; those words and their numbers."""
    for part in text_slices(batches, "text"):
        words, endings, starts = _tokens(part)
        of = classes[_kinds(words, endings, own)]
        place = np.minimum(np.searchsorted(head, words), max(0, len(head) - 1))
        frequent = head[place] == words if len(head) else np.zeros(len(words), bool)
        count = np.where(frequent, counts[place], 0) if len(head) else np.zeros(len(words))
        score = steps[np.concatenate([[0], of[:-1]]), of] + np.where(frequent, np.log10(count + DISCOUNT), 0)
        rest = np.flatnonzero(~frequent)
        row = np.repeat(np.arange(part.num_rows), np.diff(starts))
        offsets = pa.array(np.searchsorted(row[rest], np.arange(part.num_rows + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), part.column("held_out"), pa.array(np.diff(starts)),
             pa.array(np.add.reduceat((count > 0).astype(np.int64), starts[:-1])),
             pa.array(np.add.reduceat(np.log10(count + 1), starts[:-1])), pa.array(np.add.reduceat(score, starts[:-1])),
             pa.ListArray.from_arrays(offsets, pa.array(words[rest].view(np.int64)))],
            ["id", "held_out", "n_tokens", "n_known", "base", "score", "rest"])


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document with a model of those for which ``held_out`` is false.

    Returns the id, ``held_out``, ``n_tokens`` (words and one end of text), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (add-one unigrams) and ``score``, both sums of
    log10 probabilities.  A null or blank text is the end token alone.  Repeated rows are scored
    each.  With no training documents all words are unseen.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(f"`{text_col}`").alias("text"))
    train = docs.filter(~F.col("held_out")).select("text")
    counts = materialize(map_arrow(train, _count_words, "word long, ending long, n long")
                         .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    common = (F.col("n") >= MIN_COUNT) & (F.col("word") != int(_END))
    by_ending = np.zeros((_ENDINGS + 1, 2))
    for ending, total, distinct in counts.filter(~common).groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        by_ending[ending] = total, distinct
    known = counts.filter(common).toPandas()
    known = known.assign(key=known.word.to_numpy(np.int64).view(np.uint64)).sort_values("key")
    own, times = known.key.to_numpy(), known.n.to_numpy(np.int64)
    tokens, vocabulary = (by_ending.sum(0).astype(np.int64) + [times.sum(), len(own)]).tolist()
    encoded = materialize(map_arrow(train, _encode, "kinds binary", own=own), "word-kinds")

    first = _ENDINGS + 1 + np.argsort(-times, kind="stable")[:FIRST_WORDS]
    rough = np.concatenate([np.arange(_ENDINGS + 1), known.ending.to_numpy(np.int64)])
    rough[first] = _ENDINGS + 1 + np.arange(len(first))
    moves = np.ones(len(rough), bool)
    moves[first] = moves[_ENDINGS] = False
    start = exchange_classes(_pairs(encoded, rough, _ENDINGS + 1 + len(first)), CLASSES)[rough]
    classes, between = _cluster(encoded, start.astype(np.uint8), moves)

    # Of each class: tokens, distinct words, and the probability of the step to it.
    by_kind = np.concatenate([by_ending, np.stack([times, np.ones(len(times))], 1)])
    inside = np.stack([np.bincount(classes, x, CLASSES) for x in by_kind.T], 1)
    share = (between.sum(0) + 1) / (between.sum() + CLASSES)
    steps = np.log10((between + PRIOR * share) / (between.sum(1, keepdims=True) + PRIOR))
    steps -= np.log10(inside[:, 0] + DISCOUNT * (inside[:, 1] + 1))

    end = np.searchsorted(own, _END)
    scored = map_arrow(docs, _score, "id long, held_out boolean, n_tokens long, n_known long, base double, score double, rest array<long>",
                       own=own, classes=classes, steps=steps, head=np.insert(own, end, _END), counts=np.insert(times, end, by_ending[_ENDINGS, 0]).astype(float))
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    n = F.coalesce("n", F.lit(0))
    rest = (scored.select("row", F.explode("rest").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
                F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("known"),
                F.sum(F.col("times") * F.log10(n + 1)).alias("rest_base"),
                F.sum(F.col("times") * F.log10(n + DISCOUNT)).alias("rest_score")))
    unseen = F.lit(float(np.log10(tokens + vocabulary + 1)))
    return scored.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest_base", F.lit(0.0)) - F.col("n_tokens") * unseen).alias("base_score"),
        (F.col("score") + F.coalesce("rest_score", F.lit(0.0))).alias("score"))
