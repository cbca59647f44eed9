"""Sequences, masking, swaps and clinical rules against brute-force checks."""

import datetime as dt
from collections import Counter

from clinlake.operators import rules, trajectories

EVENTS_DDL = "patient_id string, encounter_id string, event_id string, kind string, system string, code string, ts timestamp"


def _events(spark):
    rows = []
    t0 = dt.datetime(2020, 1, 1)
    for p in range(30):
        for i in range(3 + p % 9):
            enc = None if i % 4 == 3 else f"enc{p}_{i // 2}"
            rows.append((f"p{p}", enc, f"ev{p}_{i:03d}", "diagnosis" if i % 3 else "procedure",
                         "urn:sys:icd10", f"C{(p + i) % 7}", t0 + dt.timedelta(days=(i * 5 + p) % 40)))
    rows.append(("p0", None, "ev_null_ts", "diagnosis", "urn:sys:icd10", "C1", None))
    return spark.createDataFrame(rows, EVENTS_DDL)


def test_vocabulary_and_sequences(spark):
    ev = _events(spark)
    vocab = trajectories.code_vocabulary(ev)
    rows = vocab.orderBy("token_id").collect()
    assert [r.token_id for r in rows] == list(range(3, 3 + len(rows)))
    assert all((a.n, ) >= (b.n, ) for a, b in zip(rows, rows[1:]))
    seqs = {r.patient_id: r for r in trajectories.patient_sequences(ev, vocab, max_len=6).collect()}
    tok = {(r.system, r.code): r.token_id for r in rows}
    local = [r for r in ev.collect() if r.ts is not None]
    for pid, s in seqs.items():
        mine = sorted((r for r in local if r.patient_id == pid), key=lambda r: (r.ts, r.event_id))[:5]
        assert s.tokens == [1] + [tok[(r.system, r.code)] for r in mine]
        assert s.positions == list(range(len(s.tokens))) and s.n_tokens == len(s.tokens) <= 6
        keys = [r.encounter_id or f"self:{r.event_id}" for r in mine]
        order = list(dict.fromkeys(keys))
        assert s.visits == [0] + [order.index(k) + 1 for k in keys]


def test_masking_and_swaps_keep_laws(spark):
    ev = _events(spark)
    seqs = trajectories.patient_sequences(ev, trajectories.code_vocabulary(ev))
    base = {r.patient_id: r for r in seqs.collect()}
    for r in trajectories.mlm_masking(seqs, 0.3, "m").collect():
        t = base[r.patient_id].tokens
        assert r.masked_tokens[0] == 1
        for orig, m, tg in zip(t, r.masked_tokens, r.targets):
            assert (m == 2 and tg == orig) or (m == orig and tg == 0)
    for fn in (lambda s: trajectories.swap_random_codes(s, "x"), trajectories.swap_conditional_codes):
        for r in fn(seqs).collect():
            b = base[r.patient_id]
            assert Counter(r.tokens) == Counter(b.tokens) and r.visits == b.visits
            diff = [i for i, (x, y) in enumerate(zip(r.tokens, b.tokens)) if x != y]
            if r.label == 1:
                i, j = diff
                assert i >= 1 and b.visits[i] != b.visits[j] and b.tokens[i] != b.tokens[j]
            else:
                assert diff == []
    for fn in (lambda s: trajectories.swap_random_visits(s, "x"), trajectories.swap_conditional_visits):
        for r in fn(seqs).collect():
            b = base[r.patient_id]
            assert Counter(zip(r.visits, r.tokens)) == Counter(zip(b.visits, b.tokens))
            assert r.label == int(r.tokens != b.tokens)


def test_random_code_swap_is_reproducible(spark):
    ev = _events(spark)
    seqs = trajectories.patient_sequences(ev, trajectories.code_vocabulary(ev))
    a = sorted(map(tuple, trajectories.swap_random_codes(seqs, "k").collect()))
    b = sorted(map(tuple, trajectories.swap_random_codes(seqs.repartition(5), "k").collect()))
    assert a == b


def test_taxonomy_closure_survives_loops(spark):
    edges = spark.createDataFrame(
        [("a", "x", "is_a", "b", "x", None), ("b", "x", "is_a", "c", "x", None), ("c", "x", "is_a", "d", "x", None),
         ("p", "x", "is_a", "q", "x", None), ("q", "x", "is_a", "p", "x", None), ("a", "x", "is_a", "b", "x", None)],
        "src_code string, src_system string, relation string, dst_code string, dst_system string, weight double")
    got = {(r.code, r.ancestor): r.depth for r in rules.taxonomy_closure(edges).collect()}
    assert got == {("a", "b"): 1, ("b", "c"): 1, ("c", "d"): 1, ("a", "c"): 2, ("b", "d"): 2, ("a", "d"): 3,
                   ("p", "q"): 1, ("q", "p"): 1}


def test_rule_violations(spark):
    edges = spark.createDataFrame(
        [("E11.3", "icd", "is_a", "E11", "icd", None), ("E11.31", "icd", "is_a", "E11.3", "icd", None),
         ("PROC1", "sct", "requires", "E11", "icd", 2.0), ("PROC1", "sct", "requires", "E11", "icd", 3.0),
         ("D1", "rx", "interacts_with", "D2", "rx", 1.5), ("D2", "rx", "interacts_with", "D1", "rx", 2.5)],
        "src_code string, src_system string, relation string, dst_code string, dst_system string, weight double")
    t = dt.datetime(2020, 1, 1)
    ev = spark.createDataFrame([
        ("a", None, "1", "procedure", "sct", "PROC1", t), ("a", None, "2", "diagnosis", "icd", "E11.31", t + dt.timedelta(1)),
        ("b", None, "3", "diagnosis", "icd", "E11.31", t), ("b", None, "4", "procedure", "sct", "PROC1", t + dt.timedelta(1)),
        ("c", None, "5", "medication", "rx", "D2", t), ("c", None, "6", "medication", "rx", "D1", t),
        ("d", None, "7", "medication", "rx", "D1", t)], EVENTS_DDL)
    got = sorted(tuple(r) for r in rules.rule_violations(ev, edges).collect())
    assert got == [("a", "order", "PROC1", "E11", 3.0), ("c", "interaction", "D1", "D2", 2.5)]


def test_events_without_a_code_system_are_kept(spark):
    from clinlake.operators.trajectories import code_vocabulary, patient_sequences

    rows = [("only", "c", "x1", None, None, "A"), ("both", "c", "x2", None, "s", "A"), ("both", "c", "x3", None, None, "B")]
    events = spark.createDataFrame(rows, "patient_id string, kind string, event_id string, encounter_id string, system string, code string") \
        .selectExpr("*", "timestamp'2025-01-01 00:00:00' AS ts")
    found = {r.patient_id: r for r in patient_sequences(events, code_vocabulary(events)).collect()}
    assert set(found) == {"only", "both"} and len(found["both"][1]) == len(found["only"][1]) + 1
