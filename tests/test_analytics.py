"""Mutual information, co-occurrence, rollups and PCA against brute force."""

import math
from collections import Counter
from itertools import combinations

import numpy as np


from clinlake.operators import analytics, models


def _mi(xs, ys):
    n = len(xs)
    pxy, px, py = Counter(zip(xs, ys)), Counter(xs), Counter(ys)
    return sum(c / n * math.log(c * n / (px[x] * py[y])) for (x, y), c in pxy.items())


def test_mutual_information_brute_force(spark):
    rows = [(f"a{i % 3}" if i % 7 else None, f"b{(i * i) % 4}", f"c{i % 2}") for i in range(200)]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    got = {(r.a, r.b): r.mi for r in analytics.mutual_information(df, ["x", "y", "z"]).collect()}
    cols = list(zip(*rows))
    for (i, a), (j, b) in combinations(enumerate("xyz"), 2):
        assert abs(got[(a, b)] - _mi(cols[i], cols[j])) < 1e-9


def test_cooccurrence_matches_numpy(spark):
    patients = spark.createDataFrame([(f"p{i}",) for i in range(50)], "patient_id string")
    ev = [(f"p{i}", "diagnosis", code) for i in range(50) for code in
          (["E11.9"] if i % 2 else []) + (["I10"] if i % 3 == 0 else []) + (["C50"] if i == 7 else [])]
    events = spark.createDataFrame(ev, "patient_id string, kind string, code string")
    got = {(r.a, r.b): (r.n_both, r.r) for r in analytics.cooccurrence_correlation(patients, events).collect()}
    flags = {d: np.array([any(c.startswith(l) for (p, _, c) in ev if p == f"p{i}") for i in range(50)], dtype=float)
             for d, l in analytics.DISEASE_DOMAINS.items()}
    for (a, b), (n_both, r) in got.items():
        assert n_both == int((flags[a] * flags[b]).sum())
        if flags[a].std() == 0 or flags[b].std() == 0:
            assert r is None
        else:
            assert abs(r - np.corrcoef(flags[a], flags[b])[0, 1]) < 1e-9


def test_embedding_rollup_means(spark):
    rows = [(f"p{i}", "v1", [float(i), float(2 * i)], ["a", "b", None][i % 3], "d", None, 0, None) for i in range(9)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "patient_id string, model_version string, embedding array<float>, age_group string, "
                                     "diagnosis_category string, medication_class string, label_readmit_30d int, generated_at timestamp")
    out = {(r.level, r.age_group): (r.n, r.mean_embedding) for r in analytics.embedding_rollup(df).collect()}
    assert out[(0, None)] == (9, [4.0, 8.0])
    assert out[(1, "a")] == (3, [3.0, 6.0])
    assert out[(1, None)][0] == 3


def test_group_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(120, 32)) * np.linspace(3, 0.5, 32)
    rows = [(f"p{i}", "v1", [float(v) for v in x[i]], "18-34" if i < 80 else "80+", None, None, i % 2, None) for i in range(120)]
    df = spark.createDataFrame(rows, "patient_id string, model_version string, embedding array<float>, age_group string, "
                                     "diagnosis_category string, medication_class string, label_readmit_30d int, generated_at timestamp")
    got = {(r.patient_id, r.grp): r.pcs for r in models.group_pca(df).collect()}
    xf = np.array([np.float32(v) for row in x for v in row], dtype=np.float64).reshape(120, 32)

    def basis(m):
        vals, vecs = np.linalg.eigh(np.cov(m, rowvar=False))
        w = vecs[:, np.argsort(vals)[::-1][:4]]
        for j in range(4):
            if w[np.argmax(np.abs(w[:, j])), j] < 0:
                w[:, j] *= -1
        return w

    w_all, w_young = basis(xf), basis(xf[:80])
    for i in (0, 5, 100):
        assert np.allclose(got[(f"p{i}", "all")], xf[i] @ w_all, atol=1e-6)
    assert np.allclose(got[("p5", "age=18-34")], xf[5] @ w_young, atol=1e-6)
    # 40 rows is above the 32-row minimum, so the old group has its own basis too.
    assert np.allclose(got[("p100", "age=80+")], xf[100] @ basis(xf[80:]), atol=1e-6)



def test_readmission_matches_pairwise_definition(spark):
    import datetime as dt
    import random

    rng = random.Random(7)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for p in range(40):
        for i in range(rng.randint(1, 12)):
            start = base + dt.timedelta(days=rng.randint(0, 400), hours=rng.randint(0, 23))
            # Some stays end before they start, as dirty feeds do; some have no end.
            end = None if rng.random() < 0.1 else start + dt.timedelta(days=rng.choice([-1, 0, 2, 8, 29, 30, 31]))
            rows.append((f"e{p}_{i}", f"p{p}", rng.choice(["IMP", "IMP", "AMB"]), start, end))
    # An end and a start exactly 30 days apart, across a bucket boundary.
    rows += [("x1", "edge", "IMP", base, base + dt.timedelta(days=29, hours=23)),
             ("x2", "edge", "IMP", base + dt.timedelta(days=59, hours=23), base + dt.timedelta(days=60))]
    enc = spark.createDataFrame(rows, "encounter_id string, patient_id string, class_code string, period_start timestamp, period_end timestamp")
    ev = spark.createDataFrame([], "patient_id string, kind string, code string, ts timestamp")
    got = {r.patient_id: (r.readmit_30d, r.prolonged_stay) for r in analytics.endpoint_labels(enc, ev).collect()}
    for pid in {r[1] for r in rows}:
        imp = [r for r in rows if r[1] == pid and r[2] == "IMP"]
        readmit = any(a[4] is not None and a[0] != b[0] and a[4] < b[3] <= a[4] + dt.timedelta(days=30)
                      for a in imp for b in imp)
        prolonged = any(r[4] is not None and (r[4] - r[3]) > dt.timedelta(days=7) for r in imp)
        assert got[pid] == (int(readmit), int(prolonged)), pid
    assert got["edge"][0] == 1
