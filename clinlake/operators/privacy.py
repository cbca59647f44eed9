"""Privacy transforms over per-patient analysis records.

* :func:`interval_mask` replaces a number by its width-``w`` interval text.
* :func:`l_diversity_audit` lists quasi-identifier buckets with fewer than
  ``l`` distinct sensitive values; :func:`bucket_fallback` merges every record
  into one bucket when any bucket fails.
* :func:`slicing` permutes column groups against each other inside buckets
  (Li, Li, Zhang and Molloy, 2012).  Permutations come from keyed hashes, so a
  rerun with the same seed gives the same release on any partitioning.
* :func:`dp_laplace`, :func:`dp_gaussian` and :func:`dp_budgeted` add
  calibrated noise; :func:`sensitivity_classes` labels records by linkage risk.

Noise and permutations can be undone by anyone holding the seed: use a fresh
secret seed per release (the default) and keep it out of lineage and logs.
"""

from __future__ import annotations

import math
import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinlake.functions.hashing import keyed_bits, keyed_uniform
from clinlake.functions.noise import gaussian_noise, gaussian_sigma, laplace_noise
from clinlake.session import materialize

FALLBACK_BUCKET = "generic_fallback_bucket"
QUASI_IDENTIFIERS = ("age_group", "gender")
SENSITIVE = "primary_diagnosis_code"
SLICE_GROUPS = (("systolic_masked", "primary_diagnosis_code"), ("medication_code", "procedure_code"))

# Rows of one bucket are ranked inside 2**SALT_BITS hash-prefix sub-buckets,
# then offset by the sizes of the sub-buckets before them, so a bucket holding
# most of the data is still ranked by many tasks.
SALT_BITS = 8


def fresh_seed() -> str:
    """A new secret seed; never store it with the release."""
    return secrets.token_hex(16)


def interval_mask(df: DataFrame, column: str = "systolic_bp", width: float = 10.0,
                  out: str = "systolic_masked") -> DataFrame:
    """Add ``out``: ``lo-hi`` with ``lo = floor(x / width) * width``, one decimal each."""
    lo = F.floor(F.col(column) / F.lit(width)) * F.lit(float(width))
    return df.withColumn(out, F.when(F.col(column).isNotNull(),
                                     F.format_string("%.1f-%.1f", lo, lo + F.lit(float(width)))))


def bucket_key(quasi_ids: Sequence[str] = QUASI_IDENTIFIERS) -> Column:
    """Bucket id: quasi-identifier values joined by ``_``, null written as ``NULL``."""
    return F.concat_ws("_", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in quasi_ids])


def l_diversity_audit(records: DataFrame, l_value: int = 3, quasi_ids: Sequence[str] = QUASI_IDENTIFIERS,
                      sensitive: str = SENSITIVE) -> DataFrame:
    """Buckets with fewer than ``l`` distinct non-null sensitive values."""
    stats = records.groupBy(bucket_key(quasi_ids).alias("bucket_id")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.col(sensitive)).alias("distinct_s"),
    )
    return stats.filter(F.col("distinct_s") < l_value)


def bucket_fallback(records: DataFrame, l_value: int = 3, quasi_ids: Sequence[str] = QUASI_IDENTIFIERS,
                    sensitive: str = SENSITIVE) -> DataFrame:
    """``records`` with ``bucket_id``: own bucket, or the fallback for all if any bucket fails.

    The decision is a scalar subquery inside the plan, not a driver-side branch.
    """
    any_failing = l_diversity_audit(records, l_value, quasi_ids, sensitive) \
        .select((F.count(F.lit(1)) > 0).alias("f")).scalar()
    return records.withColumn("bucket_id", F.when(any_failing, F.lit(FALLBACK_BUCKET))
                              .otherwise(bucket_key(quasi_ids)))


def failing_buckets(records: DataFrame, l_value: int, sensitive: str = SENSITIVE) -> DataFrame:
    """Buckets (by existing ``bucket_id``) with fewer than ``l`` distinct sensitive values."""
    return records.groupBy("bucket_id").agg(F.count_distinct(F.col(sensitive)).alias("distinct_s")) \
        .filter(F.col("distinct_s") < l_value)


def withhold_failing(records: DataFrame, k: int = 10, l_value: int = 3, sensitive: str = SENSITIVE) -> DataFrame:
    """``records`` without buckets of fewer than ``k`` rows or ``l`` distinct non-null sensitive values."""
    sound = records.groupBy("bucket_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(F.col(sensitive)).alias("distinct_s")) \
        .filter((F.col("n") >= k) & (F.col("distinct_s") >= l_value))
    return records.join(sound.select("bucket_id"), "bucket_id", "left_semi")


def rank_in_bucket(df: DataFrame, bucket: str, order: Column, tiebreak: str, name: str) -> DataFrame:
    """Add ``name``: 1-based rank of each row inside its bucket by (order, tiebreak).

    Ranks are computed within (bucket, top bits of ``order``) and shifted by
    the row counts of lower sub-buckets, which gives the same ranks as one
    window over the bucket without sending a whole bucket to one task.
    ``order`` must be a non-negative bigint below 2**52.
    """
    salted = df.withColumn("_ord", order).withColumn("_salt", F.shiftright(F.col("_ord"), 52 - SALT_BITS))
    local = salted.withColumn("_local", F.row_number().over(
        Window.partitionBy(bucket, "_salt").orderBy("_ord", tiebreak)))
    sizes = salted.groupBy(bucket, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_offset", F.sum("_n").over(
        Window.partitionBy(bucket).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select(bucket, "_salt", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return local.join(offsets, [bucket, "_salt"]).withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")) \
        .drop("_ord", "_salt", "_local", "_offset")


def slicing(records: DataFrame, l_value: int = 3, groups: Sequence[Sequence[str]] = SLICE_GROUPS,
            seed: str | None = None, key: str = "patient_id", sensitive: str = SENSITIVE) -> DataFrame:
    """Release ``bucket_id`` and the group columns with groups permuted inside buckets.

    ``records`` must carry ``bucket_id``.  Each group after the first is matched
    to the first by an independent uniformly random permutation within the
    bucket; per bucket the row count and each group's multiset of tuples are
    unchanged.  The key column is dropped.  Raises ``ValueError`` (before
    anything is produced) when a bucket has fewer than ``l`` distinct
    sensitive values.
    """
    seed = fresh_seed() if seed is None else seed
    bad = failing_buckets(records, l_value, sensitive).limit(1).count()
    if bad:
        raise ValueError(f"refusing release: a bucket has fewer than {l_value} distinct {sensitive} values")
    columns = sorted({c for cols in groups for c in cols} - {key})
    hidden = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    records = materialize(records.select("bucket_id", hidden.alias(key), *columns), "slicing")
    out = None
    for g, cols in enumerate(groups):
        part = records.select("bucket_id", key, *cols)
        part = rank_in_bucket(part, "bucket_id", keyed_bits(seed, f"slice{g}", F.col(key)), key, "_pos")
        part = part.drop(key)
        out = part if out is None else out.join(part, ["bucket_id", "_pos"])
    return out.select("bucket_id", *[c for cols in groups for c in cols])


def _check_positive(**params: float) -> None:
    for name, value in params.items():
        if value is None or not value > 0 or math.isinf(value):
            raise ValueError(f"{name} must be a positive finite number, got {value!r}")


def dp_laplace(df: DataFrame, column: str = "systolic_bp", epsilon: float = 1.0, sensitivity: float = 1.0,
               seed: str | None = None, key: str = "patient_id", out: str | None = None) -> DataFrame:
    """Add ``<column>_dp``: value plus Laplace(0, sensitivity / epsilon) noise; null stays null."""
    _check_positive(epsilon=epsilon, sensitivity=sensitivity)
    seed = fresh_seed() if seed is None else seed
    u = keyed_uniform(seed, f"laplace:{column}", F.col(key))
    noisy = F.col(column) + laplace_noise(u, sensitivity / epsilon)
    return df.withColumn(out or f"{column}_dp", F.when(F.col(column).isNotNull(), noisy))


def dp_gaussian(df: DataFrame, column: str = "systolic_bp", epsilon: float = 0.5, delta: float = 1e-5,
                sensitivity: float = 1.0, seed: str | None = None, key: str = "patient_id",
                out: str | None = None) -> DataFrame:
    """Add ``<column>_dp`` with Gaussian noise calibrated for (epsilon, delta)."""
    if not (0 < epsilon < 1):
        raise ValueError(f"epsilon must lie in (0, 1), got {epsilon!r}")
    if not (0 < delta < 1):
        raise ValueError(f"delta must lie in (0, 1), got {delta!r}")
    _check_positive(sensitivity=sensitivity)
    seed = fresh_seed() if seed is None else seed
    sigma = gaussian_sigma(epsilon, delta, sensitivity)
    u1 = keyed_uniform(seed, f"gauss1:{column}", F.col(key))
    u2 = keyed_uniform(seed, f"gauss2:{column}", F.col(key))
    noisy = F.col(column) + gaussian_noise(u1, u2, sigma)
    return df.withColumn(out or f"{column}_dp", F.when(F.col(column).isNotNull(), noisy))


def sensitivity_classes(records: DataFrame, quasi_ids: Sequence[str] = QUASI_IDENTIFIERS,
                        column: str = "systolic_bp", high_group: int = 5, medium_group: int = 20,
                        high_z: float = 3.0, medium_z: float = 2.0) -> DataFrame:
    """Label records high, medium or low sensitivity.

    ``group_size`` counts records sharing the quasi-identifiers (nulls equal);
    ``z`` is the absolute z-score of ``column`` against the population mean and
    standard deviation.  Group sizes come from an aggregate joined back, never a
    window over a possibly huge group.
    """
    keyed = records.withColumn("_qkey", bucket_key(quasi_ids)) \
        .withColumn("_qnull", F.concat_ws("", *[F.when(F.col(c).isNull(), "1").otherwise("0") for c in quasi_ids]))
    sizes = keyed.groupBy("_qkey", "_qnull").agg(F.count(F.lit(1)).alias("group_size"))
    stats = records.agg(F.avg(column).alias("mu"), F.stddev_pop(column).alias("sigma"))
    mu = stats.select("mu").scalar()
    sigma = stats.select("sigma").scalar()
    z = F.when(F.col(column).isNotNull() & (sigma != 0), F.abs(F.col(column) - mu) / sigma)
    zc = F.coalesce(F.col("z"), F.lit(0.0))
    cls = F.when((F.col("group_size") < high_group) | (zc > high_z), "high") \
        .when((F.col("group_size") < medium_group) | (zc > medium_z), "medium").otherwise("low")
    return keyed.join(sizes, ["_qkey", "_qnull"]).withColumn("z", z.cast("double")) \
        .withColumn("sensitivity_class", cls).drop("_qkey", "_qnull")


DEFAULT_WEIGHTS = {"high": 0.2, "medium": 0.3, "low": 0.5}


def class_epsilon(epsilon_global: float, weights: Mapping[str, float]) -> Column:
    """Each record's share of the global budget, by its sensitivity class."""
    shares = F.create_map(*[x for k, w in weights.items() for x in (F.lit(k), F.lit(float(w) * epsilon_global))])
    return F.try_element_at(shares, F.col("sensitivity_class"))


def dp_budgeted(classified: DataFrame, epsilon_global: float = 1.0, weights: Mapping[str, float] | None = None,
                column: str = "systolic_bp", sensitivity: float = 1.0, seed: str | None = None,
                key: str = "patient_id") -> DataFrame:
    """Laplace noise with a per-class share of a global budget.

    Class ``c`` gets ``epsilon = weights[c] * epsilon_global``; weights must be
    positive and sum to at most 1, so the class budgets sum to at most the
    global one.  The smallest weight should go to the riskiest class, which then
    receives the most noise.
    """
    weights = dict(DEFAULT_WEIGHTS if weights is None else weights)
    _check_positive(epsilon_global=epsilon_global, sensitivity=sensitivity, **{f"weight_{k}": v for k, v in weights.items()})
    if sum(weights.values()) > 1.0 + 1e-12:
        raise ValueError(f"class weights sum to {sum(weights.values())}, above 1")
    seed = fresh_seed() if seed is None else seed
    eps = class_epsilon(epsilon_global, weights)
    u = keyed_uniform(seed, f"budgeted:{column}", F.col(key))
    noisy = F.col(column) + laplace_noise(u, F.lit(float(sensitivity)) / eps)
    return classified.withColumn("epsilon", eps.cast("double")) \
        .withColumn(f"{column}_dp", F.when(F.col(column).isNotNull() & eps.isNotNull(), noisy))


MONDRIAN_QUASI = ("age_years", "systolic_bp")
EXCLUDED_BUCKET = "excluded"


def mondrian_buckets(records: DataFrame, quasi_ids: Sequence[str] = MONDRIAN_QUASI, sensitive: str = SENSITIVE,
                     k: int = 10, l_value: int = 3, max_depth: int = 8, key: str = "patient_id") -> DataFrame:
    """Recursive median partitioning that keeps every bucket k-anonymous and l-diverse.

    Rows with a null quasi-identifier or sensitive value go to ``excluded``;
    the rest start in ``R``.  Each round, every bucket created by the previous
    round picks the quasi-identifier with the widest range relative to the
    whole population (ties to the earlier one), splits at its
    ``ceil(n/2)``-th smallest value into ``L`` (<= median) and ``R``, and keeps
    the split only when both halves have at least ``k`` rows and ``l`` distinct
    sensitive values.  Records with equal values share a bucket, so only the
    distinct combinations and their counts are split; the records themselves are
    joined with their combination's bucket once, at the end.
    """
    values = [*quasi_ids, sensitive]
    base = records.select(key, *values)
    state = materialize(base.dropna(subset=values).groupBy(*values).agg(F.count(F.lit(1)).alias("_w"))
                        .select("*", F.lit("R").alias("bucket"), F.lit(True).alias("_open")), "mondrian")
    spans = state.agg(*[(F.max(c) - F.min(c)).cast("double").alias(f"_span{i}") for i, c in enumerate(quasi_ids)]).first()
    spans = [spans[f"_span{i}"] or 0.0 for i in range(len(quasi_ids))]
    for _ in range(max_depth):
        open_rows = state.filter("_open")
        stats = open_rows.groupBy("bucket").agg(F.sum("_w").alias("_n"), *[
            (F.max(c) - F.min(c)).cast("double").alias(f"_r{i}") for i, c in enumerate(quasi_ids)])
        norm = [F.when(F.lit(spans[i]) > 0, F.col(f"_r{i}") / F.lit(spans[i])).otherwise(F.lit(0.0))
                for i in range(len(quasi_ids))]
        choice = F.lit(len(quasi_ids) - 1)
        best = norm[-1]
        for i in range(len(quasi_ids) - 2, -1, -1):
            better = norm[i] >= best
            choice = F.when(better, F.lit(i)).otherwise(choice)
            best = F.when(better, norm[i]).otherwise(best)
        stats = stats.select("bucket", "_n", choice.alias("_dim"))
        value = F.lit(None).cast("double")
        for i, c in enumerate(quasi_ids):
            value = F.when(F.col("_dim") == i, F.col(c).cast("double")).otherwise(value)
        rows = open_rows.join(stats, "bucket").withColumn("_v", value)
        counts = rows.groupBy("bucket", "_n", "_v").agg(F.sum("_w").alias("_c"))
        cum = counts.withColumn("_cum", F.sum("_c").over(
            Window.partitionBy("bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)))
        medians = cum.filter(F.col("_cum") >= F.ceil(F.col("_n") / 2)).groupBy("bucket").agg(F.min("_v").alias("_m"))
        sided = rows.join(medians, "bucket").withColumn("_side", F.when(F.col("_v") <= F.col("_m"), "L").otherwise("R"))
        halves = sided.groupBy("bucket", "_side").agg(F.sum("_w").alias("_hn"),
                                                       F.count_distinct(sensitive).alias("_hs"))
        ok = halves.groupBy("bucket").agg(
            (F.count(F.lit(1)) == 2) & F.min(F.col("_hn") >= k) & F.min(F.col("_hs") >= l_value)).toDF("bucket", "_split")
        reopened = sided.join(ok, "bucket").select(
            *values, "_w", F.when(F.col("_split"), F.concat("bucket", "_side")).otherwise(F.col("bucket")).alias("bucket"),
            F.col("_split").alias("_open"))
        state = materialize(state.filter(~F.col("_open")).unionByName(reopened), "mondrian")
        if state.filter("_open").isEmpty():
            break
    # A record that lacks a value matches no combination.
    out = base.join(state.select(*values, "bucket"), values, "left") \
        .select(key, F.coalesce("bucket", F.lit(EXCLUDED_BUCKET)).alias("bucket_id"))
    return out.select(key, "bucket_id", F.when(F.col("bucket_id") == EXCLUDED_BUCKET, -1)
                      .otherwise(F.length("bucket_id") - 1).cast("int").alias("depth"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect); ``records`` is the analysis-records relation.
INTERVAL_MASK_SELECT = """
SELECT patient_id, systolic_bp,
       CASE WHEN systolic_bp IS NOT NULL THEN printf('%.1f-%.1f', floor(systolic_bp / 10) * 10.0, floor(systolic_bp / 10) * 10.0 + 10.0) END AS systolic_masked
FROM records"""

BUCKET_KEY_SQL = "coalesce(age_group, 'NULL') || '_' || coalesce(gender, 'NULL')"

L_DIVERSITY_AUDIT_SELECT = f"""
SELECT {BUCKET_KEY_SQL} AS bucket_id, count(*) AS n_rows, count(DISTINCT primary_diagnosis_code) AS distinct_s
FROM records GROUP BY 1 HAVING count(DISTINCT primary_diagnosis_code) < 3"""

BUCKET_FALLBACK_SELECT = f"""
SELECT patient_id, CASE WHEN EXISTS ({L_DIVERSITY_AUDIT_SELECT}) THEN '{FALLBACK_BUCKET}' ELSE {BUCKET_KEY_SQL} END AS bucket_id
FROM records"""

SENSITIVITY_CLASSES_SELECT = """
SELECT patient_id, group_size, z,
       CASE WHEN group_size < 5 OR coalesce(z, 0) > 3 THEN 'high'
            WHEN group_size < 20 OR coalesce(z, 0) > 2 THEN 'medium' ELSE 'low' END AS sensitivity_class
FROM (
  SELECT patient_id,
         count(*) OVER (PARTITION BY age_group, gender) AS group_size,
         CASE WHEN systolic_bp IS NOT NULL AND (SELECT stddev_pop(systolic_bp) FROM records) <> 0
              THEN abs(systolic_bp - (SELECT avg(systolic_bp) FROM records)) / (SELECT stddev_pop(systolic_bp) FROM records)
         END AS z
  FROM records
)"""


def mondrian_sql(k: int = 10, l_value: int = 3, max_depth: int = 8) -> str:
    """Reference SQL (DuckDB) body for :func:`mondrian_buckets` over ``records_aged``.

    ``records_aged`` has ``patient_id, age_years, systolic_bp,
    primary_diagnosis_code``.  The fixed number of rounds is unrolled into one
    block of CTEs per level.
    """
    blocks = [f"""
incl AS (SELECT patient_id, CAST(age_years AS DOUBLE) AS a, systolic_bp AS s, primary_diagnosis_code AS c FROM records_aged
         WHERE age_years IS NOT NULL AND systolic_bp IS NOT NULL AND primary_diagnosis_code IS NOT NULL),
spans AS (SELECT max(a) - min(a) AS sa, max(s) - min(s) AS ss FROM incl),
lvl0 AS (SELECT patient_id, a, s, c, 'R' AS bucket, true AS open FROM incl)"""]
    for i in range(max_depth):
        blocks.append(f"""
st{i} AS (SELECT bucket, count(*) AS n, max(a) - min(a) AS ra, max(s) - min(s) AS rs FROM lvl{i} WHERE open GROUP BY bucket),
ch{i} AS (SELECT bucket, n, CASE WHEN (CASE WHEN sa > 0 THEN ra / sa ELSE 0 END) >= (CASE WHEN ss > 0 THEN rs / ss ELSE 0 END)
                               THEN 1 ELSE 2 END AS dim FROM st{i}, spans),
va{i} AS (SELECT r.patient_id, r.a, r.s, r.c, r.bucket, ch.n, CASE ch.dim WHEN 1 THEN r.a ELSE r.s END AS v
          FROM lvl{i} r JOIN ch{i} ch USING (bucket) WHERE r.open),
me{i} AS (SELECT bucket, min(v) AS m FROM (
            SELECT bucket, v, n, sum(cnt) OVER (PARTITION BY bucket ORDER BY v) AS cum
            FROM (SELECT bucket, v, n, count(*) AS cnt FROM va{i} GROUP BY ALL)) WHERE cum >= ceil(n / 2.0) GROUP BY bucket),
sd{i} AS (SELECT x.*, CASE WHEN x.v <= me.m THEN 'L' ELSE 'R' END AS side FROM va{i} x JOIN me{i} me USING (bucket)),
ok{i} AS (SELECT bucket, count(*) = 2 AND min(hn) >= {k} AND min(hs) >= {l_value} AS split
          FROM (SELECT bucket, side, count(*) AS hn, count(DISTINCT c) AS hs FROM sd{i} GROUP BY ALL) GROUP BY bucket),
lvl{i + 1} AS (SELECT patient_id, a, s, c, bucket, false AS open FROM lvl{i} WHERE NOT open
           UNION ALL
           SELECT patient_id, a, s, c, CASE WHEN ok.split THEN bucket || side ELSE bucket END, ok.split
           FROM sd{i} JOIN ok{i} ok USING (bucket))""")
    final = f"""
SELECT patient_id, bucket AS bucket_id, CAST(length(bucket) - 1 AS INTEGER) AS depth FROM lvl{max_depth}
UNION ALL
SELECT patient_id, '{EXCLUDED_BUCKET}', -1 FROM records_aged
WHERE age_years IS NULL OR systolic_bp IS NULL OR primary_diagnosis_code IS NULL"""
    return ",".join(blocks) + final
