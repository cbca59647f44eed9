"""Multi-resolution reduction and classification of patient embeddings.

* :func:`group_pca` projects embeddings onto the top principal components of
  the whole population and of each age group.  Covariances come from Gram
  sums that every partition computes for its own rows (NumPy inside the
  task), so no group is ever gathered in one place; only the small per-group
  sums are combined, and each group's 32 x 32 eigenproblem is solved once.
* :func:`group_classifiers` fits MLlib logistic regression and a linear SVM
  per group, falling back to the population model for small or one-class
  groups.
* :func:`resolution_routing` sends each patient to the coarsest resolution
  whose accuracy meets a target.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# The pandas functions below run in Python workers; pickling this module by
# value lets executors run them without clinlake being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALL = "all"
GRAM_SCHEMA = "grp string, n bigint, s array<double>, g array<double>"
BASIS_SCHEMA = "grp string, n bigint, w array<double>"


def pca_input(embeddings: DataFrame, model_version: str = "v1") -> DataFrame:
    """Distinct rows of one model version, one row per patient and group."""
    rows = embeddings.filter(F.col("model_version") == model_version).distinct()
    groups = F.array(F.lit(ALL), F.when(F.col("age_group").isNotNull(), F.concat(F.lit("age="), F.col("age_group"))))
    return rows.select("patient_id", F.explode(groups).alias("grp"),
                       F.col("embedding").cast("array<double>").alias("x"), "label_readmit_30d") \
        .filter(F.col("grp").isNotNull())


def _partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    acc: dict[str, list] = {}
    for pdf in batches:
        for grp, part in pdf.groupby("grp"):
            x = np.vstack(part["x"].to_numpy())
            n, s, g = acc.get(grp, (0, 0.0, 0.0))
            acc[grp] = (n + len(x), s + x.sum(axis=0), g + x.T @ x)
    if acc:
        yield pd.DataFrame({
            "grp": list(acc),
            "n": [v[0] for v in acc.values()],
            "s": [np.asarray(v[1], dtype=float).ravel().tolist() for v in acc.values()],
            "g": [np.asarray(v[2], dtype=float).ravel().tolist() for v in acc.values()],
        })


def _bases(k: int):
    def solve(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Top ``k`` components of each group from its count, sums and sums of products."""
        for pdf in groups:
            bases = []
            for n, sums in zip(pdf["n"], pdf["sums"]):
                if n < 2:
                    bases.append(None)
                    continue
                d = int((np.sqrt(1 + 4 * len(sums)) - 1) / 2)
                mu, g = sums[:d] / n, np.reshape(sums[d:], (d, d))
                cov = (g - n * np.outer(mu, mu)) / (n - 1)
                vals, vecs = np.linalg.eigh((cov + cov.T) / 2)
                top = vecs[:, np.argsort(vals)[::-1][:k]]
                largest = top[np.argmax(np.abs(top), axis=0), np.arange(top.shape[1])]
                # Stored column by column: component j is w[j*d:(j+1)*d].
                bases.append((top * np.where(largest < 0, -1.0, 1.0)).T.ravel().tolist())
            yield pd.DataFrame({"grp": pdf["grp"], "n": pdf["n"], "w": bases})
    return solve


def pca_bases(rows: DataFrame, k: int = 4, min_rows: int = 33) -> DataFrame:
    """Per group: row count and the basis used (the population basis when n < min_rows).

    The sums of tasks are added up by group and position, so none of it grows with their number.
    """
    partial = rows.select("grp", "x").mapInPandas(_partial_gram, GRAM_SCHEMA)
    counts = partial.groupBy("grp").agg(F.sum("n").alias("n"))
    sums = partial.select("grp", F.posexplode(F.concat("s", "g")).alias("at", "v")).groupBy("grp", "at").agg(F.sum("v").alias("v")) \
        .groupBy("grp").agg(F.array_sort(F.collect_list(F.struct("at", "v"))).alias("sums"))
    bases = counts.join(sums, "grp").select("grp", "n", F.col("sums.v").alias("sums")).mapInPandas(_bases(k), BASIS_SCHEMA)
    overall = bases.filter(F.col("grp") == ALL).select(F.col("w").alias("w_all"))
    return bases.join(overall, how="left").select(
        "grp", "n", F.when(F.col("n") >= min_rows, F.col("w")).otherwise(F.col("w_all")).alias("w"))


def project(rows: DataFrame, bases: DataFrame, k: int = 4, dim_col: str = "x") -> DataFrame:
    """``pcs = x . W`` per row, without centring, as a JVM-side array expression."""
    joined = rows.join(bases.select("grp", "w"), "grp")
    d = F.size(dim_col)
    pcs = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda j: F.aggregate(
        F.zip_with(F.col(dim_col), F.slice("w", j * d + 1, d), lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v))
    return joined.withColumn("pcs", pcs)


def group_pca(embeddings: DataFrame, k: int = 4, min_rows: int = 33) -> DataFrame:
    rows = pca_input(embeddings)
    return project(rows, pca_bases(rows, k, min_rows), k).select("patient_id", "grp", "pcs", "label_readmit_30d")


MODELS = ("logistic", "linear_svm")


def _estimator(kind: str):
    if kind == "logistic":
        return LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)
    if kind == "linear_svm":
        return LinearSVC(featuresCol="features", labelCol="label", maxIter=50)
    raise ValueError(f"unknown model {kind!r}")


def training_frame(pcs: DataFrame) -> DataFrame:
    return pcs.filter(F.col("label_readmit_30d").isNotNull()).select(
        "patient_id", "grp", array_to_vector("pcs").alias("features"),
        F.col("label_readmit_30d").cast("double").alias("label"))


def fit_group_models(pcs: DataFrame, min_rows: int = 50) -> tuple[dict, list[tuple]]:
    """Fitted models per (grp, kind) and the metric rows.

    The group list is bounded by the number of resolutions (one per age
    group plus the population); each fit is a distributed MLlib job.
    """
    data = training_frame(pcs).cache()
    stats = {r["grp"]: (r["n"], r["classes"]) for r in data.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("classes")).collect()}
    groups = sorted(stats, key=lambda g: (g != ALL, g))
    models: dict[tuple[str, str], tuple[object, str, int]] = {}
    metrics = []
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    for kind in MODELS:
        for grp in groups:
            n, classes = stats[grp]
            own = n >= min_rows and classes >= 2
            if grp == ALL or own:
                model = _estimator(kind).fit(data.filter(F.col("grp") == grp))
                models[(grp, kind)] = (model, grp, n)
            else:
                models[(grp, kind)] = models[(ALL, kind)]
            model, fitted_on, n_train = models[(grp, kind)]
            scored = model.transform(data.filter(F.col("grp") == grp))
            acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
            auc = evaluator.evaluate(scored) if classes >= 2 else None
            metrics.append((grp, kind, fitted_on, int(n_train), float(acc), auc))
    data.unpersist()
    return models, metrics


METRICS_DDL = "grp string, model string, fitted_on string, n_train bigint, accuracy double, auc double"


def group_classifiers(pcs: DataFrame, min_rows: int = 50) -> DataFrame:
    _, metrics = fit_group_models(pcs, min_rows)
    return pcs.sparkSession.createDataFrame(metrics, METRICS_DDL)


def resolution_routing(pcs: DataFrame, metrics: DataFrame, target: float = 0.7, model: str = "logistic") -> DataFrame:
    """Coarsest level ('all', then the patient's age group) meeting ``target``, else the most accurate."""
    acc = metrics.filter(F.col("model") == model).select("grp", "accuracy")
    own = pcs.filter(F.col("grp") != ALL).select("patient_id", F.col("grp").alias("own"))
    people = pcs.select("patient_id").distinct().join(own, "patient_id", "left")
    routed = people.join(acc.filter(F.col("grp") == ALL).select(F.col("accuracy").alias("acc_all")), how="left") \
        .join(acc.select(F.col("grp").alias("own"), F.col("accuracy").alias("acc_own")), "own", "left")
    all_ok = F.col("acc_all") >= target
    own_ok = F.col("own").isNotNull() & (F.col("acc_own") >= target)
    own_better = F.col("own").isNotNull() & (F.coalesce(F.col("acc_own"), F.lit(-1.0)) > F.coalesce(F.col("acc_all"), F.lit(-1.0)))
    choose_own = ~all_ok & (own_ok | own_better)
    return routed.select(
        "patient_id",
        F.when(choose_own, F.col("own")).otherwise(F.lit(ALL)).alias("grp"),
        F.when(choose_own, F.col("acc_own")).otherwise(F.col("acc_all")).alias("accuracy"),
    )


def multi_resolution_classify(pcs: DataFrame, target: float = 0.7, model: str = "logistic",
                              min_rows: int = 50) -> DataFrame:
    """Predict readmission for every patient with the model of its routed resolution."""
    models, metrics = fit_group_models(pcs, min_rows)
    spark = pcs.sparkSession
    metric_df = spark.createDataFrame(metrics, METRICS_DDL)
    routes = resolution_routing(pcs, metric_df, target, model)
    features = pcs.select("patient_id", "grp", array_to_vector("pcs").alias("features"))
    parts = []
    for (grp, kind), (fitted, fitted_on, _) in models.items():
        if kind != model:
            continue
        scored = fitted.transform(features.filter(F.col("grp") == grp))
        parts.append(scored.select("patient_id", "grp", F.lit(fitted_on).alias("fitted_on"),
                                   F.col("prediction").cast("int").alias("prediction")))
    predictions = parts[0]
    for p in parts[1:]:
        predictions = predictions.unionByName(p)
    return routes.join(predictions, ["patient_id", "grp"]).select(
        "patient_id", "grp", "fitted_on", "accuracy", "prediction")
