"""Mondrian buckets and conditional swaps against direct Python versions."""

import math
import random
from collections import Counter
from itertools import combinations



from clinlake.operators import privacy, trajectories


def _mondrian_python(rows, k, l, max_depth):
    included = [r for r in rows if None not in (r[1], r[2], r[3])]
    spans = [max(r[i] for r in included) - min(r[i] for r in included) for i in (1, 2)]
    out = {r[0]: "excluded" for r in rows if r not in included}

    def split(bucket, members):
        if len(bucket) - 1 >= max_depth:
            for r in members:
                out[r[0]] = bucket
            return
        norm = [((max(r[i] for r in members) - min(r[i] for r in members)) / spans[j]) if spans[j] > 0 else 0.0
                for j, i in enumerate((1, 2))]
        dim = 1 if norm[0] >= norm[1] else 2
        values = sorted(r[dim] for r in members)
        m = values[math.ceil(len(values) / 2) - 1]
        left = [r for r in members if r[dim] <= m]
        right = [r for r in members if r[dim] > m]
        ok = all(len(h) >= k and len({r[3] for r in h}) >= l for h in (left, right))
        if not ok:
            for r in members:
                out[r[0]] = bucket
            return
        split(bucket + "L", left)
        split(bucket + "R", right)

    split("R", included)
    return out


def test_mondrian_matches_recursive_definition(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        age = None if i % 41 == 0 else rng.randint(0, 95)
        sbp = None if i % 37 == 0 else float(rng.randint(90, 180))
        code = None if i % 53 == 0 else f"D{rng.randint(0, 6)}"
        rows.append((f"p{i:04d}", age, sbp, code))
    df = spark.createDataFrame(rows, "patient_id string, age_years int, systolic_bp double, primary_diagnosis_code string")
    got = {r.patient_id: (r.bucket_id, r.depth) for r in privacy.mondrian_buckets(df, k=10, l_value=3, max_depth=8).collect()}
    want = _mondrian_python(rows, 10, 3, 8)
    assert {p: b for p, (b, _) in got.items()} == want
    assert all(d == (-1 if b == "excluded" else len(b) - 1) for b, d in got.values())


def _sequences(spark):
    rng = random.Random(5)
    rows = []
    for p in range(60):
        n = rng.randint(1, 14)
        tokens = [1] + [rng.randint(3, 12) for _ in range(n)]
        visits, v = [0], 0
        for i in range(n):
            if i == 0 or rng.random() < 0.5:
                v += 1
            visits.append(v)
        rows.append((f"p{p:03d}", tokens, visits, list(range(n + 1)), n + 1))
    return spark.createDataFrame(rows, "patient_id string, tokens array<int>, visits array<int>, positions array<int>, n_tokens int"), rows


def _one_sided(rows):
    first = []
    for _, tokens, *_ in rows:
        f = {}
        for pos, t in enumerate(tokens):
            if pos >= 1 and t not in f:
                f[t] = pos
        first.append(f)
    c = Counter()
    for f in first:
        for a, b in combinations(f, 2):
            if f[a] < f[b]:
                c[(a, b)] += 1
            else:
                c[(b, a)] += 1
    return lambda a, b: abs(c[(a, b)] - c[(b, a)]) / (c[(a, b)] + c[(b, a)]) if c[(a, b)] + c[(b, a)] else 0.0


def test_conditional_code_swap_matches_definition(spark):
    df, rows = _sequences(spark)
    score = _one_sided(rows)
    got = {r.patient_id: (r.tokens, r.label) for r in trajectories.swap_conditional_codes(df).collect()}
    for pid, tokens, visits, *_ in rows:
        pairs = [(i, j) for i in range(1, len(tokens)) for j in range(i + 1, len(tokens))
                 if visits[i] != visits[j] and tokens[i] != tokens[j]]
        if not pairs:
            assert got[pid] == (tokens, 0)
            continue
        i, j = max(pairs, key=lambda ij: (score(tokens[ij[0]], tokens[ij[1]]), -ij[0], -ij[1]))
        want = list(tokens)
        want[i], want[j] = want[j], want[i]
        assert got[pid] == (want, 1), pid


def test_conditional_visit_swap_matches_definition(spark):
    df, rows = _sequences(spark)
    score = _one_sided(rows)
    got = {r.patient_id: (r.tokens, r.visits, r.label) for r in trajectories.swap_conditional_visits(df).collect()}
    for pid, tokens, visits, *_ in rows:
        nv = max(visits)
        if nv < 2:
            assert got[pid] == (tokens, visits, 0)
            continue
        weight = {}
        for u, v in combinations(range(1, nv + 1), 2):
            weight[(u, v)] = round(sum(score(tokens[p], tokens[q]) for p in range(1, len(tokens)) for q in range(1, len(tokens))
                                       if visits[p] == u and visits[q] == v and tokens[p] != tokens[q]), 9)
        u, v = max(weight, key=lambda uv: (weight[uv], -uv[0], -uv[1]))
        order = [v if x == u else u if x == v else x for x in range(1, nv + 1)]
        body = [(t, vis) for x in order for t, vis in zip(tokens[1:], visits[1:]) if vis == x]
        want_tokens = [1] + [t for t, _ in body]
        want_visits = [0] + [vis for _, vis in body]
        assert got[pid] == (want_tokens, want_visits, int(want_tokens != tokens)), pid

