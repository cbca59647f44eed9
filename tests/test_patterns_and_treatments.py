"""Patient patterns, treatments, linkage and repeated releases against direct Python versions."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from clinlake import jobs
from clinlake.operators import events, hierarchy, linkage, patterns, treatments
from clinlake.plans import ledger
from clinlake.session import materialize, new_scratch_dir

EVENTS = "patient_id string, encounter_id string, event_id string, kind string, system string, code string, ts timestamp"
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def latest(spark, sf001):
    return jobs.latest(spark, sf001)


@pytest.fixture(scope="module")
def coded(latest):
    return materialize(events.coded_events(latest), "test-events")


def test_disease_combinations_match_counting_all_sets(coded):
    people = {}
    for r in coded.filter("kind = 'diagnosis'").collect():
        people.setdefault(r.patient_id, set()).add(r.code[:3])
    n, least = len(people), max(5, 0.02 * len(people))
    share = {c: sum(c in p for p in people.values()) / n for c in set().union(*people.values())}
    wanted = {}
    for size in (2, 3, 4):
        for combo in itertools.combinations(sorted(c for c in share if share[c] * n >= least), size):
            k = sum(p.issuperset(combo) for p in people.values())
            if k >= least:
                wanted[combo] = (k, k / n, k / n / np.prod([share[c] for c in combo]))
    got = {tuple(r.diseases): tuple(r)[1:] for r in patterns.disease_combinations(coded, 5, 0.02).collect()}
    assert {c: v for c, v in got.items() if len(c) <= 4} == {c: pytest.approx(v) for c, v in wanted.items()} and wanted


def follows(course, path):
    last = None
    for item in path:
        later = [t for t, i in course if i == item and (last is None or t > last)]
        if not later:
            return False
        last = min(later)
    return True


def test_care_pathways_match_following_each_patient(coded):
    people = {}
    for r in coded.filter("ts is not null").collect():
        people.setdefault(r.patient_id, []).append((r.ts, f"{r.kind}:{r.code[:3] if r.kind == 'diagnosis' else r.code}"))
    least = max(10, 0.02 * len(people))

    def number(path):
        return sum(follows(c, path) for c in people.values())

    items = [i for i in {i for c in people.values() for _, i in c} if number([i]) >= least]
    wanted, paths = {}, [(i,) for i in items]
    while paths:
        paths = [(*p, i) for p in paths for i in items if number([*p, i]) >= least]
        for p in paths:
            together = sum({i for _, i in c}.issuperset(p) for c in people.values())
            wanted[p] = (number(p), number(p) / len(people), number(p) / number(p[:-1]), number(p) / together)
    got = {tuple(r.pathway): tuple(r)[1:] for r in patterns.care_pathways(coded).collect()}
    assert got == {p: pytest.approx(v) for p, v in wanted.items()} and wanted


def test_episodes_and_labs_match_sorting_each_history(latest, coded):
    orders = {}
    for r in coded.filter("kind = 'medication' and ts is not null").orderBy("ts").collect():
        orders.setdefault(r.patient_id, []).append(r)
    wanted = {}
    for person, rows in orders.items():
        number, end = 0, None
        for r in rows:
            if end is None or r.ts - end > 60 * DAY:
                number += 1
                wanted[person, number] = e = dict(start=r.ts, n=0, codes=set(), pauses=0, paused=0.0)
            elif r.ts > end:
                e["pauses"], e["paused"] = e["pauses"] + 1, e["paused"] + (r.ts - end) / DAY
            end = e["end"] = r.ts + 30 * DAY
            e["n"] += 1
            e["codes"].add(r.code)
    episodes = materialize(treatments.treatment_episodes(coded), "test-episodes")
    got = {(r.patient_id, r.episode): (r.start_ts, r.end_ts, r.n_orders, r.codes, r.n_pauses, pytest.approx(r.pause_days))
           for r in episodes.collect()}
    assert {k: (e["start"], e["end"], e["n"], sorted(e["codes"]), e["pauses"], e["paused"]) for k, e in wanted.items()} == got
    assert any(e["pauses"] for e in wanted.values())

    readings = {}
    for r in treatments.lab_readings(latest).collect():
        readings.setdefault((r.patient_id, r.observation_text, r.value_unit), []).append((r.t, r.observation_id, r.value))
    labs = {}
    for (person, number), e in wanted.items():
        for (who, text, unit), rows in readings.items():
            before = [x for x in sorted(rows) if x[0] <= e["start"]]
            during = [x[2] for x in sorted(rows) if e["start"] < x[0] <= e["end"]]
            if who == person and (before or during):
                base, last = before[-1][2] if before else None, during[-1] if during else None
                labs[person, number, text, unit] = (base, len(during), min(during, default=None), max(during, default=None), last,
                                                    last - base if before and during else None)
    found = treatments.treatment_labs(episodes, treatments.lab_readings(latest)).collect()
    assert len(found) == len(labs) and {tuple(r)[:4]: tuple(r)[4:] for r in found} == labs


def test_linkage_matches_trying_all_attribute_sets(spark):
    rng = random.Random(3)
    names = ["a", "b", "c", "d"]
    rows = [(k, *[rng.choice([None, "", "-", "=", "x", "y"][:n + 3]) for n in range(4)]) for k in range(60)]
    rows += [(100, *rows[0][1:])]
    got = linkage.linkage_risk(spark.createDataFrame(rows, "id int, a string, b string, c string, d string"), names, "id").collect()
    wanted = set()
    for row in rows:
        found = []
        for size in range(1, 5):
            for combo in itertools.combinations(range(1, 5), size):
                if not any(set(f) <= set(combo) for f in found) and sum(all(r[c] == row[c] for c in combo) for r in rows) == 1:
                    found.append(combo)
        wanted |= {(row[0], tuple(names[c - 1] for c in combo), len(combo)) for combo in found}
    assert {(r.id, tuple(r.attributes), r.n_attributes) for r in got} == wanted and len(got) == len(wanted)


def test_ledger_refuses_what_the_budget_no_longer_covers(spark):
    folder = new_scratch_dir(spark, "test-ledger")
    ddl = "patient_id string, release int, epsilon double, value double"
    rows = [("p", y, 0.2, 120.0) for y in range(2001, 2008)] + [("q", 2001, 0.5, 90.0), ("q", 2003, 0.6, 90.0), ("q", 2004, 0.5, 90.0)]
    first = {(r.patient_id, r.release): r for r in ledger.release_within_budget(spark.createDataFrame(rows, ddl), folder).collect()}
    assert len(first) == len(rows)
    assert [first["p", y].status for y in range(2001, 2008)] == ["released"] * 5 + ["refused"] * 2
    assert [float(first["q", y].spent) for y in (2001, 2003, 2004)] == [0.5, 0.5, 1.0] and first["q", 2003].noisy is None
    more = spark.createDataFrame([*rows, ("q", 2005, 0.1, 90.0), ("r", 2005, 0.1, 50.0)], ddl)
    again = {(r.patient_id, r.release): r for r in ledger.release_within_budget(more, folder).collect()}
    assert {k: again[k] for k in first} == first
    assert again["q", 2005].status == "refused" and again["r", 2005].status == "released"
    assert "value" not in spark.read.parquet(folder).columns


def test_yearly_releases_stay_within_the_budget(spark, sf001):
    rows = jobs.repeated_release(spark, sf001).collect()
    assert rows and max(r.spent for r in rows) <= 1.0 and {r.status for r in rows} == {"released", "refused"}
    assert all((r.systolic_bp_dp is None) == (r.status == "refused") for r in rows)


def test_hierarchy_models_match_fitting_one_by_one(spark):
    """Each logistic model against plain gradient steps on the same group; small groups use the one above."""
    rng = np.random.default_rng(7)
    rows = []
    for k in range(400):
        age, sick = "old" if k % 2 else "young", [None, "heart", "lung"][k % 3] if k < 390 else "rare"
        x = rng.normal(size=8) * np.arange(8, 0, -1)
        label = None if k % 11 == 0 else int(x[0] * (1 if k % 2 else -1) + 4 * rng.normal() > 2)
        rows.append((str(k), "v1", [float(v) for v in x], age, sick, "m", label, None))
    df = spark.createDataFrame(rows + rows[:5], jobs.EMBEDDING_DDL)
    got = {(r.level, r.age_group, r.diagnosis_category, r.medication_class, r.model): r
           for r in hierarchy.hierarchy_classifiers(df, min_labelled=40).collect()}
    groups = {tuple(r[3:3 + n]) + (None,) * (3 - n) + (n,) for r in rows for n in range(4)}
    assert len(got) == 2 * len(groups)
    for a, s, m, level in groups:
        def inside(r, n):
            return r[3:3 + n] == (a, s, m)[:n]
        fitted = level
        while fitted and sum(inside(r, fitted) and r[6] is not None for r in rows) < 40:
            fitted -= 1
        x = np.array([r[2] for r in rows if inside(r, fitted)], np.float32).astype(float)
        w = np.linalg.eigh(np.cov(x.T))[1][:, ::-1][:, :4]
        train = [r for r in rows if inside(r, fitted) and r[6] is not None]
        z, y = np.c_[np.array([r[2] for r in train]) @ w, np.ones(len(train))], np.array([r[6] for r in train])
        beta = np.zeros(5)
        for _ in range(30):
            p = 1 / (1 + np.exp(-z @ beta))
            beta += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 1e-6 * np.eye(5), z.T @ (y - p))
        own = [r for r in rows if inside(r, level) and r[6] is not None]
        score, y = np.c_[np.array([r[2] for r in own]) @ w, np.ones(len(own))] @ beta, np.array([r[6] for r in own])
        r = got[level, a, s, m, "logistic"]
        assert (r.fitted_level, r.n_labelled, r.n_train) == (fitted, len(own), len(train))
        assert r.accuracy == pytest.approx(((score > 0) == y).mean(), abs=0.011)
        pairs = score[y == 1][:, None] - score[y == 0][None, :]
        assert r.auc == (pytest.approx((pairs > 0).mean(), abs=0.01) if pairs.size else None)
        assert got[level, a, s, m, "linear_svm"].accuracy >= max(y.mean(), 1 - y.mean()) - (0.05 if fitted == level else 1)
