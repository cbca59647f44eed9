"""Which attributes single a record out, so that someone who knows them could recognise the patient.

Attribute sets are tried by size.  A record takes part only in sets that contain none of the sets
found for it before, so every set found is a smallest one.  Records that were left out of a set can't
hide another: whoever shares the larger set's values also shares those of the smaller one, which
nobody else has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.session import materialize

ATTRIBUTES = ("age_group", "gender", "address_city", "marital_status", "systolic_masked",
              "primary_diagnosis_code", "medication_code", "procedure_code")


def _hashes(attributes: Sequence[str], salt: int) -> Column:
    """A hash per attribute value; null is a value of its own."""
    return F.array(*[F.xxhash64(F.lit(salt), F.lit(k), F.coalesce(F.concat(F.lit("="), F.col(a).cast("string")), F.lit("-")))
                     for k, a in enumerate(attributes)])


def _combined(hashes: str) -> Column:
    """One hash for the values of the attributes in ``mask``."""
    chosen = F.transform(hashes, lambda h, k: F.when(F.call_function("shiftright", F.col("mask"), k).bitwiseAND(1) == 1, h).otherwise(F.lit(0)))
    return F.aggregate(chosen, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def linkage_risk(records: DataFrame, attributes: Sequence[str] = ATTRIBUTES, key: str = "patient_id") -> DataFrame:
    """Rows (key, attributes, n_attributes): every smallest attribute set that only this record has.

    ``key`` must be unique and not null.  Values are compared by 128 bits of hash.
    """
    state = records.select(F.col(key).alias("id"), _hashes(attributes, 1).alias("a"), _hashes(attributes, 2).alias("b"),
                           F.array().cast("array<int>").alias("found"))
    for size in range(1, len(attributes) + 1):
        state = materialize(state, "linkage")
        masks = F.array(*[F.lit(m) for m in range(1 << len(attributes)) if m.bit_count() == size])
        untested = F.filter(masks, lambda m: ~F.exists("found", lambda s: s.bitwiseAND(m) == s))
        tried = state.select("id", "a", "b", F.explode(untested).alias("mask"))
        alone = tried.groupBy("mask", _combined("a").alias("x"), _combined("b").alias("y")) \
            .agg(F.count("*").alias("n"), F.min("id").alias("id")).filter("n = 1")
        more = alone.groupBy("id").agg(F.collect_list("mask").alias("more"))
        state = state.join(more, "id", "left").select(
            "id", "a", "b", F.concat("found", F.coalesce("more", F.array().cast("array<int>"))).alias("found"))
    names = F.array_compact(F.array(*[F.when(F.col("mask").bitwiseAND(1 << k) != 0, F.lit(a)) for k, a in enumerate(attributes)]))
    return state.select(F.col("id").alias(key), F.explode("found").alias("mask")).select(
        key, names.alias("attributes"), F.size(names).alias("n_attributes"))
