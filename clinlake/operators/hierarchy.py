"""Local classifiers at every level of a hierarchy of patient groups, fitted all together.

Each group has its own principal components and its own logistic and linear-SVM model.  All
models take one Newton step per pass over the data: tasks add up loss, gradient and curvature of
their own rows for each group and model, and Spark adds up the tasks.  So the number of passes
doesn't depend on the number of groups, and no group is gathered in one place.  Only the models
themselves, five numbers each, pass through the driver.

A group with too few labelled rows, or a single class, takes components and model from the group
one level up that contains it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinlake.operators.analytics import ROLLUP_DIMS
from clinlake.operators.models import MODELS, pca_bases, project
from clinlake.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # so that executors need no clinlake

_RIDGE = 1e-6  # keeps models of perfectly separable groups finite
_SCORE_BINS = 1000


def _group_at(level: Column) -> list[Column]:
    """The dimensions of a patient's group at ``level``: null beyond it."""
    return [F.when(level > k, F.col(d)).alias(d) for k, d in enumerate(ROLLUP_DIMS)]


def _same_group(a: str, b: str) -> Column:
    same = F.col(f"{a}.level") == F.col(f"{b}.level")
    for d in ROLLUP_DIMS:
        same &= F.col(f"{a}.{d}").eqNullSafe(F.col(f"{b}.{d}"))
    return same


def fitted_groups(rows: DataFrame, min_labelled: int = 50) -> DataFrame:
    """All groups of levels 0 to 3, and the number ``fit`` of the group each takes its model from."""
    level = F.explode(F.sequence(F.lit(0), F.lit(len(ROLLUP_DIMS)))).alias("level")
    label = F.col("label")
    counts = (rows.select("*", level).select("level", *_group_at(F.col("level")), "label").groupBy("level", *ROLLUP_DIMS)
              .agg(F.count("label").alias("n_labelled"), F.count_if(label == 1).alias("ones"), F.count_if(label == 0).alias("zeros")))
    own = (F.col("level") == 0) | ((F.col("n_labelled") >= min_labelled) & (F.col("ones") > 0) & (F.col("zeros") > 0))
    groups = counts.withColumn("own", own)
    fitted = F.when(F.col("own"), F.col("level")).otherwise(F.lit(0))
    for k in range(1, len(ROLLUP_DIMS)):  # windows over the small table of groups
        above = F.max((F.col("level") == k) & F.col("own")).over(Window.partitionBy(*ROLLUP_DIMS[:k]))
        fitted = F.greatest(fitted, F.when((F.col("level") > k) & above, k).otherwise(0))
    groups = materialize(groups.withColumn("fitted_level", fitted.cast("int")), "groups")
    number = F.row_number().over(Window.orderBy("level", *ROLLUP_DIMS)).cast("int")
    sources = groups.filter("own").select("level", *ROLLUP_DIMS, number.alias("fit"), F.col("n_labelled").alias("n_train"))
    wanted = groups.withColumns({"of": F.col("level"), "level": F.col("fitted_level")} | {
        f"_{d}": F.col(d) for d in ROLLUP_DIMS} | {
        d: F.when(F.col("fitted_level") > k, F.col(d)) for k, d in enumerate(ROLLUP_DIMS)})
    return wanted.alias("g").join(sources.alias("s"), _same_group("g", "s")).select(
        F.col("g.of").alias("level"), *[F.col(f"g._{d}").alias(d) for d in ROLLUP_DIMS],
        "g.fitted_level", "g.n_labelled", "s.n_train", "s.fit")


def _newton_sums(batches: Iterator[pd.DataFrame], weights: np.ndarray) -> Iterator[pd.DataFrame]:
    """Per group and model: loss, gradient and curvature of these rows at the current weights."""
    size = weights.shape[2]
    upper = np.triu_indices(size)
    total: dict[int, np.ndarray] = {}
    for rows in batches:
        fits, fit = np.unique(rows["fit"].to_numpy(), return_inverse=True)
        x = np.column_stack([np.vstack(rows["pcs"].to_numpy()), np.ones(len(rows))])
        y = rows["label"].to_numpy(float)
        products = x[:, upper[0]] * x[:, upper[1]]
        for model in range(len(MODELS)):
            score = (x * weights[fits[fit], model]).sum(1)
            if model == 0:  # logistic loss
                p = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
                loss, slope, bend = np.logaddexp(0, np.where(y > 0, -score, score)), p - y, p * (1 - p)
            else:  # squared hinge loss
                sign = 2 * y - 1
                short = np.maximum(0, 1 - sign * score)
                loss, slope, bend = short ** 2, -2 * sign * short, 2.0 * (short > 0)
            parts = np.column_stack([np.ones(len(rows)), loss, x * slope[:, None], products * bend[:, None]])
            for k, f in enumerate(fits.tolist()):
                total[f * len(MODELS) + model] = total.get(f * len(MODELS) + model, 0) + parts[fit == k].sum(0)
    if total:
        yield pd.DataFrame({"model": list(total), "sums": [v.tolist() for v in total.values()]})


def fit_all(features: DataFrame, n_fits: int, passes: int = 25, size: int = 4) -> np.ndarray:
    """Weights (fit, model, component and intercept) of all groups' models; rows of ``fit`` 0 stay unused.

    A step that raised a model's loss is halved, so each model keeps the best weights it has had.
    """
    size += 1
    upper = np.triu_indices(size)
    shape = (n_fits + 1, len(MODELS), size)
    weights, best, step = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    lowest = np.full(shape[:2], np.inf)
    n = 1 + 1 + size + len(upper[0])
    for _ in range(passes):
        partial = features.select("fit", "pcs", "label").mapInPandas(
            lambda batches, w=weights: _newton_sums(batches, w), "model int, sums array<double>")
        found = partial.groupBy("model").agg(*[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(n)]).toPandas().to_numpy(float)
        if not len(found):
            break
        fit, model = np.divmod(found[:, 0].astype(int), len(MODELS))
        count, loss, slope = found[:, 1], found[:, 2] / found[:, 1], found[:, 3:3 + size] / found[:, 1:2]
        bend = np.zeros((len(found), size, size))
        bend[:, upper[0], upper[1]] = bend[:, upper[1], upper[0]] = found[:, 3 + size:] / count[:, None]
        now = weights[fit, model]
        loss, slope = loss + _RIDGE / 2 * (now ** 2).sum(1), slope + _RIDGE * now
        better = loss <= lowest[fit, model]
        newton = np.linalg.solve(bend + _RIDGE * np.eye(size), slope[:, :, None])[:, :, 0]
        best[fit[better], model[better]], lowest[fit[better], model[better]] = now[better], loss[better]
        step[fit, model] = np.where(better[:, None], -newton, step[fit, model] / 2)
        weights = best + step
        if (np.abs(step[fit, model]) <= 1e-6 * (1 + np.abs(best[fit, model]))).all():
            break
    return best


def _quality(scored: DataFrame) -> DataFrame:
    """Accuracy and area under the ROC curve per group and model.

    The area is the share of pairs of a positive and a negative row that are in order, ties counting
    half.  Pairs in different bins of the score are counted by bin, so only a bin is ever ranked.
    """
    keys = ("group", "model")
    scores = scored.withColumn("bin", F.floor((F.atan("score") / F.pi() + 0.5) * _SCORE_BINS)) \
        .groupBy(*keys, "bin", "score").agg(F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros"))
    inside = Window.partitionBy(*keys, "bin").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("zeros").over(inside), F.lit(0)) + F.col("zeros") / 2
    right = F.count_if((F.col("score") > 0).cast("int") == F.col("label"))
    bins = scores.withColumn("in_order", F.col("ones") * below).groupBy(*keys, "bin").agg(
        F.sum("in_order").alias("in_order"), F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    lower = F.coalesce(F.sum("zeros").over(Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    areas = bins.withColumn("in_order", F.col("in_order") + F.col("ones") * lower).groupBy(*keys).agg(
        F.try_divide(F.sum("in_order"), F.sum("ones") * F.sum("zeros")).alias("auc"))
    return scored.groupBy(*keys).agg((right / F.count("*")).alias("accuracy")).join(areas, list(keys))


def hierarchy_classifiers(embeddings: DataFrame, k: int = 4, min_labelled: int = 50, model_version: str = "v1") -> DataFrame:
    """One row per group of every level and model: where it was fitted and how well it predicts readmission."""
    spark = embeddings.sparkSession
    rows = embeddings.filter(F.col("model_version") == model_version).distinct().select(
        *ROLLUP_DIMS, F.col("embedding").cast("array<double>").alias("x"), F.col("label_readmit_30d").alias("label"))
    rows = materialize(rows, "vectors")
    groups = materialize(fitted_groups(rows, min_labelled), "fitted-groups")
    own = groups.filter("level = fitted_level").select("level", *ROLLUP_DIMS, "fit")

    level = F.explode(F.sequence(F.lit(0), F.lit(len(ROLLUP_DIMS)))).alias("level")
    keyed = rows.select("*", level).select("x", "label", F.struct(*ROLLUP_DIMS).alias("whole"), "level", *_group_at(F.col("level")))
    members = keyed.alias("m").join(own.alias("o"), _same_group("m", "o")).select(
        "m.x", "m.label", "m.whole", "m.level", "o.fit", F.col("o.fit").cast("string").alias("grp"))
    bases = pca_bases(members, k, min_rows=2)
    features = materialize(project(members.filter("label is not null"), bases, k).select("fit", "level", "whole", "pcs", "label"), "features")
    n_fits = own.count()
    weights = fit_all(features, n_fits, size=k)
    models = spark.createDataFrame([(f, name, weights[f, m].tolist()) for f in range(1, n_fits + 1) for m, name in enumerate(MODELS)],
                                   "fit int, model string, w array<double>")

    # A row counts for its group at the fitted level, and for those below that took the model.
    number = F.xxhash64("level", *[F.coalesce(F.concat(F.lit("="), F.col(d)), F.lit("-")) for d in ROLLUP_DIMS])
    taken = groups.select(number.alias("group"), F.col("fit").alias("taken"))
    lower = features.select("fit", "pcs", "label", "whole.*", F.explode(F.sequence("level", F.lit(len(ROLLUP_DIMS)))).alias("level"))
    placed = lower.select("fit", "pcs", "label", "level", *_group_at(F.col("level"))).withColumn("group", number)
    placed = placed.join(taken, (placed["group"] == taken["group"]) & (placed["fit"] == taken["taken"])).select(
        placed["group"], "fit", "pcs", "label")
    score = F.aggregate(F.zip_with("pcs", F.slice("w", 1, k), lambda a, b: a * b), F.element_at("w", -1), lambda a, b: a + b)
    scored = placed.join(models, "fit").select("group", "model", score.alias("score"), "label")
    names = spark.createDataFrame([(m,) for m in MODELS], "model string")
    return (groups.withColumn("group", number).crossJoin(F.broadcast(names))  # two models
            .join(_quality(scored), ["group", "model"], "left")
            .select(F.col("level").cast("int").alias("level"), *ROLLUP_DIMS, "model", "fitted_level", "n_labelled", "n_train", "accuracy", "auc"))
