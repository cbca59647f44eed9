"""Privacy transforms: masking, l-diversity, slicing laws and noise statistics."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinlake.operators import privacy

DDL = ("patient_id string, age_group string, gender string, systolic_bp double, "
       "primary_diagnosis_code string, medication_code string, procedure_code string")


def _records(spark, n=400, buckets=(("18-34", "male"), ("35-49", "female"), (None, "female")), codes=5):
    rows = []
    for i in range(n):
        a, g = buckets[i % len(buckets)]
        rows.append((f"p{i:05d}", a, g, None if i % 17 == 0 else 90.0 + (i * 7) % 80,
                     None if i % 23 == 0 else f"D{(i // 3) % codes}", f"M{i % 4}", None if i % 5 == 0 else f"P{i % 6}"))
    return spark.createDataFrame(rows, DDL)


def test_interval_mask(spark):
    df = spark.createDataFrame([("a", 127.0), ("b", 130.0), ("c", -3.0), ("d", None)], "patient_id string, systolic_bp double")
    got = {r.patient_id: r.systolic_masked for r in privacy.interval_mask(df).collect()}
    assert got == {"a": "120.0-130.0", "b": "130.0-140.0", "c": "-10.0-0.0", "d": None}


def test_audit_and_fallback(spark):
    recs = _records(spark)
    assert privacy.l_diversity_audit(recs, 3).count() == 0
    assert {r.bucket_id for r in privacy.bucket_fallback(recs, 3).collect()} == {"18-34_male", "35-49_female", "NULL_female"}
    thin = recs.withColumn("primary_diagnosis_code", F.when(F.col("gender") == "male", "D0").otherwise(F.col("primary_diagnosis_code")))
    failing = privacy.l_diversity_audit(thin, 3).collect()
    assert [(r.bucket_id, r.distinct_s) for r in failing] == [("18-34_male", 1)]
    assert {r.bucket_id for r in privacy.bucket_fallback(thin, 3).collect()} == {privacy.FALLBACK_BUCKET}


def _group_multisets(rows, cols):
    out = {}
    for r in rows:
        out.setdefault(r["bucket_id"], Counter())[tuple(r[c] for c in cols)] += 1
    return out


def test_slicing_keeps_each_group_per_bucket(spark):
    recs = privacy.bucket_fallback(privacy.interval_mask(_records(spark)), 3)
    released = privacy.slicing(recs, 3, seed="s1")
    assert "patient_id" not in released.columns
    inp, out = recs.collect(), released.collect()
    for group in privacy.SLICE_GROUPS:
        assert _group_multisets(inp, group) == _group_multisets(out, group)
    again = privacy.slicing(recs.repartition(7), 3, seed="s1").collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, out))
    other = privacy.slicing(recs, 3, seed="s2").collect()
    assert Counter(map(tuple, other)) != Counter(map(tuple, out))


def test_slicing_refuses_thin_bucket(spark):
    recs = privacy.interval_mask(_records(spark, codes=2)).withColumn("bucket_id", F.lit(privacy.FALLBACK_BUCKET))
    with pytest.raises(ValueError):
        privacy.slicing(recs, 3, seed="s")


def test_rank_in_bucket_matches_single_window(spark):
    from pyspark.sql.window import Window

    from clinlake.functions.hashing import keyed_bits

    df = spark.range(3000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 3).cast("string").alias("b"))
    ranked = privacy.rank_in_bucket(df, "b", keyed_bits("x", "t", F.col("k")), "k", "r")
    ref = df.withColumn("r2", F.row_number().over(Window.partitionBy("b").orderBy(keyed_bits("x", "t", F.col("k")), "k")))
    joined = ranked.join(ref, ["k", "b"])
    assert joined.filter(F.col("r") != F.col("r2")).count() == 0


def _noise(rows):
    return [r.systolic_bp_dp - r.systolic_bp for r in rows if r.systolic_bp is not None]


def test_laplace_statistics(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("patient_id"), F.lit(100.0).alias("systolic_bp"))
    e = _noise(privacy.dp_laplace(df, epsilon=0.5, sensitivity=1.0, seed="t").collect())
    b, n = 2.0, len(e)
    assert abs(sum(e) / n) <= 5 * b * math.sqrt(2 / n)
    assert abs(sum(abs(x) for x in e) / n - b) <= 5 * b / math.sqrt(n)
    with pytest.raises(ValueError):
        privacy.dp_laplace(df, epsilon=0.0)


def test_gaussian_statistics(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("patient_id"), F.lit(100.0).alias("systolic_bp"))
    e = _noise(privacy.dp_gaussian(df, epsilon=0.5, delta=1e-5, seed="t").collect())
    sigma = math.sqrt(2 * math.log(1.25 / 1e-5)) / 0.5
    n = len(e)
    mean = sum(e) / n
    sd = math.sqrt(sum((x - mean) ** 2 for x in e) / (n - 1))
    assert abs(mean) <= 5 * sigma / math.sqrt(n)
    assert abs(sd / sigma - 1) <= 5 / math.sqrt(2 * n)
    with pytest.raises(ValueError):
        privacy.dp_gaussian(df, epsilon=1.5)


def test_sensitivity_classes_and_budget(spark):
    recs = _records(spark, n=60, buckets=(("18-34", "male"),) * 9 + (("80+", "other"),))
    classes = {r.patient_id: r for r in privacy.sensitivity_classes(recs).collect()}
    assert classes["p00009"].group_size == 6 and classes["p00000"].group_size == 54
    assert classes["p00009"].sensitivity_class in ("high", "medium")
    budgeted = privacy.dp_budgeted(privacy.sensitivity_classes(recs), 1.0, seed="b").collect()
    eps = {r.sensitivity_class: r.epsilon for r in budgeted}
    assert all(eps[c] == pytest.approx(privacy.DEFAULT_WEIGHTS[c]) for c in eps)
    with pytest.raises(ValueError):
        privacy.dp_budgeted(privacy.sensitivity_classes(recs), 1.0, {"high": 0.6, "medium": 0.3, "low": 0.5})


def test_mondrian_buckets_are_k_anonymous_and_l_diverse(spark):
    recs = _records(spark, n=300).withColumn("age_years", (F.abs(F.hash("patient_id")) % 90).cast("int"))
    out = privacy.mondrian_buckets(recs, k=10, l_value=3, max_depth=8)
    joined = out.join(recs, "patient_id").filter(F.col("bucket_id") != "excluded")
    stats = joined.groupBy("bucket_id").agg(F.count("*").alias("n"), F.count_distinct("primary_diagnosis_code").alias("s")).collect()
    assert len(stats) > 1
    assert all(r.n >= 10 and r.s >= 3 for r in stats)
    assert out.count() == 300
