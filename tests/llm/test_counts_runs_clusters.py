"""Token counts, runs of repeated words and clusters against direct versions, on rows made up for these tests."""

import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinlake.llm import centroids, jobs, periodic_runs, token_counts

ODD = ["a", "e", "'", "r", "re", "ll", "The", " ", "  ", "\n", "\t", " ", "　", "é", "日本", "1", "23", "!", "..", "🙂",
       "<|endoftext|>", "<|endof", "\x1c", "\x85", "՘", "ing", "x" * 60]
DOCS = "doc_id long, text string, id string, runs int, cluster string"


def frame(spark, texts):
    """One document a text; the other columns clash with names that the operators use."""
    return spark.createDataFrame([(k, t, "x", 1, "y") for k, t in enumerate(texts)], DOCS).repartition(3)


def test_token_counts_match_the_tokenizer_at_every_prefix(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(ODD) for _ in range(rng.randrange(14))) for _ in range(250)] + [None, "", " \n ", "we'll " * 3000, "=" * 700]
    tokenizer = Tokenizer.from_file(token_counts.byte_tokenizer_path())
    rows = {r.doc_id: r for r in token_counts.count_tokens(frame(spark, texts), 6).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        text = text or ""
        count = [len(tokenizer.encode(text[:n], add_special_tokens=False).ids) for n in range(min(len(text), 200) + 1)]
        inside = {p for m in re.finditer(re.escape("<|endoftext|>"), text) for p in range(m.start() + 1, m.end())}
        whole = len(tokenizer.encode(text, add_special_tokens=False).ids)
        fitting = max(n for n, c in enumerate(count) if c <= 6 and n not in inside)
        assert (rows[k].n_bytes, rows[k].n_tokens) == (len(text.encode()), whole), text
        if len(text) <= 200:
            assert rows[k].n_fitting == fitting, text


def test_token_counts_reject_other_tokenizers():
    with open(token_counts.byte_tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k"), encoding="utf-8") as file:
        definition = file.read()
    with pytest.raises(ValueError):
        token_counts.PrefixCounter(definition)


def all_runs(words):
    """Runs by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)  # a multiple of the period gives the same stretch
            i = max(j, i + 1)
    return sorted((i, n, q) for (i, n), q in found.items())


def test_runs_match_trying_every_period(spark):
    rng = random.Random(8)
    texts = [None, "", " \t ", "ha " * 5, "ha " * 6, "no No " * 4, "x y z " * 5000, "é é " * 7]
    for _ in range(300):
        words = []
        while len(words) < rng.randrange(70):
            words += [rng.choice("abc") for _ in range(rng.randrange(1, 6))] * rng.randrange(1, 8)
        texts.append(" ".join(words) + rng.choice(["", "\n", " \v "]))
    rows = {r.doc_id: r for r in periodic_runs.find_runs(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words) if len(words) < 5000 else [(0, 15000, 3)]
        dropped = {p for i, n, q in runs for p in range(i + q, i + n)}
        assert [tuple(r) for r in rows[k].runs] == runs, text
        assert rows[k].collapsed == " ".join(w for p, w in enumerate(words) if p not in dropped)


def test_clusters_match_comparing_all_distances(spark):
    rng = random.Random(6)
    vectors = [[rng.choice([-1.3, -0.5, 0.0, 0.25, 0.77]) for _ in range(3)] for _ in range(300)]
    odd = [None, [], [1.0], [1.0, None, 2.0], [float("nan")] * 3, [float("inf"), 0.0, 0.0], [1e30, 0.0, 0.0], [0.0] * 4]
    rows = [(k, v, "x") for k, v in enumerate(vectors + vectors[:40] + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(4)
    got = {r.vec_id: r for r in centroids.cluster(df, F.col("vec_id") % 7, k=6, rounds=3, size=3, scale=8).collect()}

    points = {k: [int(x * 8 // 1) for x in v] for k, v, _ in rows[:340]}
    centre = [points[k] for k in sorted(points, key=lambda k: (k % 7, k))[:6]]
    for turn in range(4):
        near = {k: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centre)) for k, p in points.items()}
        for n in range(6) if turn < 3 else ():
            own = [points[k] for k in points if near[k][1] == n]
            centre[n] = [sum(x) // len(own) for x in zip(*own)] if own else centre[n]
    assert {k: (r.distance, r.cluster) for k, r in got.items()} == near
    for r in got.values():
        assert r.centroid == centre[r.cluster] and r.inertia == sum(d for d, _ in near.values())
        assert r.cluster_inertia == sum(d for d, n in near.values() if n == r.cluster)


def test_few_or_no_rows(spark):
    empty = frame(spark, [])
    assert token_counts.count_tokens(empty, 5).count() == periodic_runs.find_runs(empty).count() == jobs.repeated_phrases(empty).count() == 0
    vectors = spark.createDataFrame([(1, [0.5] * 64), (2, None)], "vec_id long, embedding array<float>")
    found = centroids.cluster(vectors, F.col("vec_id")).collect()
    assert [(r.vec_id, r.cluster, r.distance) for r in found] == [(1, 0, 0)]
    assert centroids.cluster(vectors.filter("vec_id > 1"), F.col("vec_id")).columns == centroids.cluster(vectors, F.col("vec_id")).columns
