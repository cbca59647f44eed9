"""Most similar patients against a comparison of all with all."""

import numpy as np

from clinlake.operators.similarity import similar_patients

DDL = "patient_id string, model_version string, embedding array<float>"


def _brute_force(vectors, k):
    names = sorted(vectors)
    v = np.array([vectors[n] for n in names], np.float32).astype(float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    cosine = v @ v.T
    np.fill_diagonal(cosine, -np.inf)
    return names, cosine, -np.sort(-cosine, axis=1)[:, k - 1]


def test_finds_the_most_similar_patients(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(1500, 5)) @ rng.normal(size=(5, 12)) + 0.1 * rng.normal(size=(1500, 12))
    vectors = {f"p{i:04}": v[i].tolist() for i in range(1500)}
    for i in range(300):  # a group of equal vectors larger than the answer
        vectors[f"copy{i:03}"] = v[7].tolist()
    rows = [(name, "v1", x) for name, x in vectors.items()]
    rows += rows[:5] + [("p0001", "v0", [1.0] * 12)]
    names, cosine, tenth = _brute_force(vectors, 10)
    at = {n: i for i, n in enumerate(names)}
    for cell_rows in (2000, 40):  # all in one cell, and in 37
        got = similar_patients(spark.createDataFrame(rows, DDL), cell_rows=cell_rows).collect()
        assert len(got) == 10 * len(names) == len({(r.patient_id, r.similar_id) for r in got})
        true = np.array([cosine[at[r.patient_id], at[r.similar_id]] for r in got])
        assert np.allclose([r.similarity for r in got], true, atol=1e-7)
        right = np.mean([c >= tenth[at[r.patient_id]] - 1e-7 for c, r in zip(true, got)])
        assert right == 1 if cell_rows == 2000 else right >= 0.95
        order = sorted(got, key=lambda r: (r.patient_id, r.rank))
        assert [r.rank for r in order] == list(range(1, 11)) * len(names)
        assert all(a.similarity >= b.similarity for a, b in zip(order, order[1:]) if a.patient_id == b.patient_id)


def test_vectors_without_a_direction_and_of_other_lengths(spark):
    rows = [("a", "v1", [1.0, 0.0]), ("b", "v1", [30.0, 0.0]), ("c", "v1", [0.0, 2.0]), ("d", "v1", [1.0, 0.0, 0.0]),
            ("zero", "v1", [0.0, 0.0]), ("empty", "v1", []), ("null", "v1", None), ("part", "v1", [None, 1.0]),
            ("nan", "v1", [float("nan"), 1.0]), ("inf", "v1", [float("inf"), 1.0]), (None, "v1", [1.0, 0.0])]
    got = {(r.patient_id, r.similar_id, r.similarity, r.rank) for r in similar_patients(spark.createDataFrame(rows, DDL)).collect()}
    assert got == {("a", "b", 1.0, 1), ("a", "c", 0.0, 2), ("b", "a", 1.0, 1), ("b", "c", 0.0, 2),
                   ("c", "a", 0.0, 1), ("c", "b", 0.0, 2)}
    assert similar_patients(spark.createDataFrame([], DDL)).count() == 0
