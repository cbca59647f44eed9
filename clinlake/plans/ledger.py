"""Repeated releases of a value under one privacy budget per patient.

Noise hides a value once.  Over many releases it averages out, and the losses add up.  A ledger
therefore keeps what each release has cost each patient, and a value is refused once the sum would
exceed the patient's budget.  The ledger also keeps the noisy values, so that asking again for a
release that was made returns the same ones at no cost.  True values and the seed of the noise are
never stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.hashing import keyed_uniform
from clinlake.functions.noise import laplace_noise
from clinlake.operators.privacy import fresh_seed
from clinlake.sources.storage import path_exists

EPSILON = "decimal(20, 12)"  # budgets are added exactly
LEDGER_DDL = f"patient_id string, release int, epsilon {EPSILON}, status string, spent {EPSILON}, noisy double"


def release_within_budget(requests: DataFrame, ledger_dir: str, epsilon_global: float = 1.0, sensitivity: float = 1.0,
                          seed: str | None = None) -> DataFrame:
    """Release (patient_id, release, epsilon, value) rows as far as each patient's budget allows.

    A patient's new releases are decided in their order.  Returns the ledger's rows of all requests:
    ``status`` is released or refused, ``spent`` what the patient's releases had cost by then, and
    ``noisy`` the value with Laplace noise of scale sensitivity / epsilon, null where refused.
    Requests need a positive epsilon, a value, and one row per patient and release.
    """
    spark, seed = requests.sparkSession, fresh_seed() if seed is None else seed
    wanted = requests.select("patient_id", F.col("release").cast("int").alias("release"), F.col("epsilon").cast(EPSILON).alias("epsilon"), "value")
    ledger = spark.read.schema(LEDGER_DDL).parquet(ledger_dir) if path_exists(spark, ledger_dir) else spark.createDataFrame([], LEDGER_DDL)
    new = wanted.join(ledger.select("patient_id", "release"), ["patient_id", "release"], "left_anti")
    before = ledger.filter("status = 'released'").groupBy("patient_id").agg(F.sum("epsilon").cast(EPSILON).alias("before"))
    limit, nothing = F.lit(epsilon_global).cast(EPSILON), F.lit(0).cast(EPSILON)

    def spend(so_far, request):
        after = so_far["spent"] + request["epsilon"]
        spent = F.when(after <= limit, after).otherwise(so_far["spent"]).cast(EPSILON)
        return F.struct(spent.alias("spent"), F.concat(so_far["steps"], F.array(spent)).alias("steps"))

    # One entry per release of a patient, so these arrays stay short.
    asked = new.groupBy("patient_id").agg(F.array_sort(F.collect_list(F.struct("release", "epsilon", "value"))).alias("asked"))
    start = F.coalesce("before", nothing)
    steps = F.aggregate("asked", F.struct(start.alias("spent"), F.array(start).alias("steps")), spend)["steps"]
    decided = asked.join(before, "patient_id", "left").withColumn("steps", steps).select(
        "patient_id", "steps", F.posexplode("asked").alias("at", "r"))
    spent, released = F.col("steps")[F.col("at") + 1], F.col("steps")[F.col("at") + 1] > F.col("steps")[F.col("at")]
    noise = laplace_noise(keyed_uniform(seed, "ledger", F.col("patient_id"), F.col("r.release")),
                          F.lit(float(sensitivity)) / F.col("r.epsilon").cast("double"))
    decided.select("patient_id", "r.release", "r.epsilon", F.when(released, "released").otherwise("refused").alias("status"),
                   spent.alias("spent"), F.when(released, F.col("r.value") + noise).alias("noisy")) \
        .write.mode("append").parquet(ledger_dir)
    return spark.read.schema(LEDGER_DDL).parquet(ledger_dir).join(wanted.select("patient_id", "release"), ["patient_id", "release"], "left_semi")
