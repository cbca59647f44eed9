"""What changes the hazard of an event: proportional-hazards regression over all patients.

Each step of the fit is one aggregation.  Patients are summed up by the day on which they leave the
study, and those few rows are accumulated from the last day back, which gives the sums over everyone
still at risk.  Only gradient and curvature, some numbers each, reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinlake.session import materialize

DAY = 86_400_000_000  # microseconds
RISK_FACTORS = ("age", "male", "diseases", "drugs")


def progression_factors(times: DataFrame, events: DataFrame, patients: DataFrame, own_disease: str = "E11") -> DataFrame:
    """Per patient: ``day`` of event or censoring, whether there was an ``event``, and the risk factors at the start.

    ``times`` has patient_id, start, late and last.  Age counts in decades; diseases and drugs are
    those recorded before the start.  Patients of unknown age or gender are left out.
    """
    code = F.when(F.col("kind") == "diagnosis", F.substring("code", 1, 3)).otherwise(F.col("code"))
    history = events.filter("kind in ('diagnosis', 'medication') and ts is not null").select("patient_id", "kind", "ts", code.alias("item")) \
        .filter((F.col("kind") == "medication") | (F.col("item") != own_disease)) \
        .groupBy("patient_id", "kind", "item").agg(F.min("ts").alias("ts")).filter("item is not null")
    before = history.join(times.select("patient_id", "start"), "patient_id").filter("ts < start").groupBy("patient_id").agg(
        F.count_if(F.col("kind") == "diagnosis").alias("diseases"), F.count_if(F.col("kind") == "medication").alias("drugs"))
    known = patients.filter("birth_date is not null and gender in ('male', 'female')").select("patient_id", "birth_date", "gender")
    stayed = F.unix_micros(F.coalesce("late", "last")) - F.unix_micros("start")
    return times.join(known, "patient_id").join(before, "patient_id", "left").select(
        F.floor(stayed / F.lit(DAY)).alias("day"), F.col("late").isNotNull().cast("int").alias("event"),
        (F.date_diff(F.to_date("start"), "birth_date") / 3652.5).alias("age"), (F.col("gender") == "male").cast("double").alias("male"),
        *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("diseases", "drugs")])


def _likelihood(rows: DataFrame, x: Sequence[Column], weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood, its gradient, and the observed information, ties by Breslow's method."""
    k = len(x)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    score = sum((c * float(w) for c, w in zip(x, weights)), F.lit(0.0))
    risk, event = F.exp(score), F.col("event")
    sums = {"s": risk} | {f"s{i}": risk * c for i, c in enumerate(x)} | {f"s{i}_{j}": risk * x[i] * x[j] for i, j in pairs}
    days = rows.groupBy("day").agg(F.sum("event").alias("n"), F.sum(event * score).alias("own"),
                                   *[F.sum(event * c).alias(f"own{i}") for i, c in enumerate(x)],
                                   *[F.sum(v).alias(name) for name, v in sums.items()])
    at_risk = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumns({name: F.sum(name).over(at_risk) for name in sums}).filter("n > 0")
    n, mean = F.col("n"), [F.col(f"s{i}") / F.col("s") for i in range(k)]
    found = np.array(days.agg(
        F.sum(F.col("own") - n * F.log("s")), *[F.sum(F.col(f"own{i}") - n * mean[i]) for i in range(k)],
        *[F.sum(n * (F.col(f"s{i}_{j}") / F.col("s") - mean[i] * mean[j])) for i, j in pairs]).first(), dtype=float)
    information = np.zeros((k, k))
    for (i, j), v in zip(pairs, found[1 + k:]):
        information[i, j] = information[j, i] = v
    return found[0], found[1:1 + k], information


def proportional_hazards(rows: DataFrame, factors: Sequence[str] = RISK_FACTORS, passes: int = 30) -> DataFrame:
    """One row per factor: coefficient, std_error, hazard_ratio, n_patients and n_events.

    ``rows`` has ``day``, ``event`` (1 or 0) and the factors, none of them null.  The estimates are null
    where the likelihood has no single highest point: without events, with a factor that is constant or
    follows from the others, or with one that tells all events apart.
    """
    spark, k = rows.sparkSession, len(factors)
    rows = materialize(rows.select("day", "event", *factors), "hazard-rows")
    found = rows.agg(F.count("*"), F.coalesce(F.sum("event"), F.lit(0)), *[F.avg(f) for f in factors], *[F.stddev_pop(f) for f in factors]).first()
    n_patients, n_events, spread = found[0], found[1], np.array(found[2 + k:], dtype=float)
    estimates = [(None, None, None)] * k
    if n_events and (spread > 0).all():
        x = [(F.col(f) - float(m)) / float(s) for f, m, s in zip(factors, found[2:2 + k], spread)]
        best, step, highest, information = np.zeros(k), np.zeros(k), -np.inf, np.zeros((k, k))
        converged = False
        for _ in range(passes):
            value, slope, bend = _likelihood(rows, x, best + step)
            if value >= highest - 1e-9 * abs(highest):
                best, highest, information = best + step, value, bend
                if not np.isfinite(bend).all() or np.linalg.eigvalsh(bend)[0] <= 1e-9 * n_events:
                    break
                step = np.linalg.solve(bend, slope)
            else:
                step = step / 2
            converged = bool(np.abs(step).max() < 1e-8)
            if converged:
                break
        if converged:
            errors = np.sqrt(np.diag(np.linalg.inv(information))) / spread
            estimates = [(float(b), float(e), float(np.exp(b))) for b, e in zip(best / spread, errors)]
    return spark.createDataFrame([(f, *e, n_patients, n_events) for f, e in zip(factors, estimates)],
                                 "covariate string, coefficient double, std_error double, hazard_ratio double, n_patients long, n_events long")
