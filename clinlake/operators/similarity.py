"""Find each patient's most similar patients by the angle between their embeddings.

Vectors are sorted into cells, each around one of some stored vectors picked by hash.  A patient is
compared with the vectors of the cells closest to them, in blocks of bounded size.  Equal vectors are
compared once.  Similarities are exact, but someone in a cell further away may be missed; up to
``PROBES * cell_rows`` patients nobody is.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinlake.session import materialize

# Lets executors run the pandas functions below without clinlake being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_ROWS = 2000
MAX_CELLS = 4096  # bounds the vectors that are sent to every task
PROBES = 16  # more than the patients asked for: each cell holds at least the vector it lies around
BLOCK = 4096


def unit_vectors(embeddings: DataFrame, model_version: str = "v1") -> DataFrame:
    """One row per patient with a vector of length 1; vectors without a direction are left out."""
    people = embeddings.filter((F.col("model_version") == model_version) & F.col("patient_id").isNotNull()) \
        .groupBy("patient_id").agg(F.max("embedding").alias("v")).withColumn("v", F.col("v").cast("array<double>"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    # A null or NaN component makes the length null or NaN, an infinite one infinite.
    sound = people.withColumn("length", length).filter("length > 0 and length < double('infinity')")
    return sound.select("patient_id", F.transform("v", lambda x: F.round(x / F.col("length"), 9)).alias("v"))


def _place(parts: Iterator[pd.DataFrame], centres: dict[int, np.ndarray]) -> Iterator[pd.DataFrame]:
    """Each vector's closest cells, its own first.  A cell is named by vector length and number."""
    for part in parts:
        cells = pd.Series([[f"{len(v)}:0"] for v in part["v"]], index=part.index, dtype=object)
        for size, rows in part.groupby(part["v"].map(len)).groups.items():
            if size in centres:
                near = np.argsort(-np.stack(part.loc[rows, "v"]) @ centres[size].T, axis=1, kind="stable")[:, :PROBES]
                cells.loc[rows] = pd.Series([[f"{size}:{c}" for c in row] for row in near], index=rows)
        yield part.assign(cells=cells)


def _closest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` vectors of ``rows`` most similar to each query, other than itself."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"id": [], "near": [], "similarity": []})
    ids, near, stored = queries["id"].to_numpy(), rows["near"].to_numpy(), np.stack(rows["stored"])
    found = []
    for at in range(0, len(queries), 512):
        some = ids[at:at + 512]
        similar = np.stack(queries["v"].iloc[at:at + 512]) @ stored.T
        similar[some[:, None] == near] = -np.inf
        best = np.argpartition(-similar, min(k, len(near)) - 1, axis=1)[:, :k]
        found.append(pd.DataFrame({"id": np.repeat(some, best.shape[1]), "near": near[best].ravel(),
                                   "similarity": np.take_along_axis(similar, best, 1).ravel()}))
    found = pd.concat(found)
    return found[np.isfinite(found["similarity"])]


def similar_patients(embeddings: DataFrame, k: int = 10, model_version: str = "v1", cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` patients most similar to each patient, or all others if there are fewer.

    Only vectors with as many components are compared.  ``k`` must be less than ``PROBES``.
    """
    if not 0 < k < PROBES:
        raise ValueError(f"k must lie between 1 and {PROBES - 1}")
    people = materialize(unit_vectors(embeddings, model_version), "unit-vectors")
    # Of patients with one vector, k + 1 are enough to name k others to anyone.
    first = people.withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("patient_id"))).filter(F.col("n") <= k + 1)
    vectors = materialize(first.groupBy("v").agg(F.array_sort(F.collect_list("patient_id")).alias("patients"))
                          .withColumn("id", F.monotonically_increasing_id()), "vectors")
    cells = min(MAX_CELLS, vectors.count() // cell_rows)
    picked = [np.array(r["v"]) for r in vectors.select("v").orderBy(F.xxhash64("v"), "v").limit(cells).collect()] if cells > PROBES else []
    centres = {size: np.stack([v for v in picked if len(v) == size]) for size in {len(v) for v in picked}}
    placed = materialize(vectors.select("id", "v", (F.size("patients") <= k).alias("asks")).mapInPandas(
        lambda parts: _place(parts, centres), "id long, v array<double>, asks boolean, cells array<string>"), "placed-vectors")

    # Large cells are cut on both sides, so that no task compares more than about BLOCK with BLOCK vectors.
    rows = placed.select(F.col("id").alias("near"), F.col("v").alias("stored"), F.col("cells")[0].alias("cell"))
    queries = placed.filter("asks").select("id", "v", F.explode("cells").alias("cell"))
    sizes = rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("row_blocks")).join(
        queries.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks")), "cell")
    sizes = F.broadcast(materialize(sizes, "cell-sizes"))  # a row per cell

    def blocks(side: DataFrame, own: str, other: str) -> DataFrame:
        name = side.columns[0]
        return side.join(sizes, "cell").select(*side.columns, F.pmod(F.xxhash64(name), F.col(f"{own}_blocks")).cast("int").alias(own),
                                               F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other))

    keys = ("cell", "row", "query")
    found = blocks(queries, "query", "row").groupBy(*keys).cogroup(blocks(rows, "row", "query").groupBy(*keys)) \
        .applyInPandas(lambda q, r: _closest(q, r, k), "id long, near long, similarity double")
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), "near")
    found = found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k)
    others = found.join(vectors.select(F.col("id").alias("near"), "patients"), "near").groupBy("id").agg(
        F.flatten(F.collect_list(F.transform("patients", lambda p: F.struct((-F.col("similarity")).alias("order"), p.alias("similar_id"))))).alias("others"))
    same = F.transform("patients", lambda p: F.struct(F.lit(-1.0).alias("order"), p.alias("similar_id")))
    none = F.array().cast("array<struct<order: double, similar_id: string>>")
    known = vectors.join(others, "id", "left").select("v", F.array_sort(F.concat(same, F.coalesce("others", none))).alias("known"))
    ranked = people.join(known, "v").select("patient_id", F.posexplode(F.slice(
        F.filter("known", lambda x: x["similar_id"] != F.col("patient_id")), 1, k)).alias("place", "x"))
    return ranked.select("patient_id", "x.similar_id", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), -F.col("x.order"))).alias("similarity"),
                         (F.col("place") + 1).cast("int").alias("rank"))
