"""Cohort selection over visible warehouse rows.

The flagship question: which patients have diabetic retinopathy, and in which
encounter.  Matching is a case-sensitive substring test that stays in the
Parquet scan's filter; the cohort is a plain inner equi-join on
``patient_id`` that Spark's planner (with AQE) turns into a broadcast or a
shuffle join by measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETINOPATHY_TERM = "diabetic retinopathy"

# Diagnosis text -> image-generation prompt, matched exactly (case and spaces).
RETINOPATHY_PROMPTS = {
    "Background diabetic retinopathy":
        "Retinal photograph, mild NPDR, few microaneurysms, hard exudates",
    "Moderate non-proliferative diabetic retinopathy":
        "OCT B-scan, moderate NPDR, intraretinal fluid, cotton wool spots",
    "Severe non-proliferative diabetic retinopathy":
        "Retinal photograph, severe NPDR, venous beading, IRMA",
    "Proliferative diabetic retinopathy with new vessels":
        "CFP, proliferative DR, neovascularization of the disc",
}
DEFAULT_PROMPT = "Retinal fundus photograph"


def condition_search(conditions: DataFrame, term: str = RETINOPATHY_TERM) -> DataFrame:
    """Conditions whose text contains ``term`` (case-sensitive); null text never matches."""
    return conditions.filter(F.col("condition_text").contains(term))


def condition_cohort(conditions: DataFrame, patients: DataFrame, term: str = RETINOPATHY_TERM) -> DataFrame:
    """Matching conditions joined to their patients; not deduplicated.

    A patient stored k times multiplies each of their conditions k times, and
    conditions without a visible patient drop out, as an inner join does.
    """
    matched = condition_search(conditions, term).select("patient_id", "encounter_id", "condition_text")
    people = patients.select("patient_id").filter(F.col("patient_id").isNotNull())
    return matched.join(people, "patient_id", "inner").select("patient_id", "encounter_id", "condition_text")


def prompt_for(text_col) -> "F.Column":
    """Prompt for a diagnosis text, by exact lookup in a literal map, with a default."""
    lookup = F.create_map(*[F.lit(x) for kv in RETINOPATHY_PROMPTS.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, text_col), F.lit(DEFAULT_PROMPT))


def prompt_mapping(cohort: DataFrame) -> DataFrame:
    """Each cohort row with the image-generation prompt for its diagnosis text."""
    return cohort.select("patient_id", "encounter_id", "condition_text",
                         prompt_for(F.col("condition_text")).alias("prompt"))


def image_manifest(latest: DataFrame, generated_at=None, term: str = RETINOPATHY_TERM) -> DataFrame:
    """One image-metadata record per retinopathy diagnosis whose patient has a Patient resource.

    ``latest`` is the latest-copy resource frame of
    :func:`clinlake.operators.events.latest_resources`.  The image id is a
    UUID-shaped digest of the condition id, so reruns give the same ids and
    paths; ``generated_at`` is the run time.
    """
    from clinlake.functions.parsing import first_of, ref_id

    r = F.col("r")
    conditions = latest.filter((F.col("resource_type") == "Condition") & r["code"]["text"].contains(term)).select(
        F.col("resource_id").alias("condition_id"),
        ref_id(r["subject"]["reference"]).alias("patient_id"),
        ref_id(r["encounter"]["reference"]).alias("encounter_id"),
        first_of(r["code"]["coding"])["code"].alias("diagnosis_code"),
        r["code"]["text"].alias("condition_text"),
    ).filter(F.col("condition_id").isNotNull())
    people = latest.filter(F.col("resource_type") == "Patient").select(F.col("resource_id").alias("patient_id"))
    matched = conditions.join(people, "patient_id", "left_semi")
    digest = F.md5(F.concat(F.lit("image:"), F.col("condition_id")))
    image_id = F.concat_ws("-", *[F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    when = F.current_timestamp() if generated_at is None else F.lit(generated_at).cast("timestamp")
    return matched.withColumn("image_id", image_id).select(
        "image_id", "patient_id", "encounter_id", "diagnosis_code", "condition_text",
        F.when(prompt_for(F.col("condition_text")).startswith("OCT"), "OCT").otherwise("CFP").alias("modality"),
        F.concat(F.lit("images/"), F.col("patient_id"), F.lit("/"), F.col("image_id"), F.lit(".png")).alias("image_path"),
        when.alias("generated_at"),
    )


def dataset_split(manifest: DataFrame, seed: str, weights: tuple[float, float, float] = (0.8, 0.1, 0.1)) -> DataFrame:
    """Train, validation or test per patient, from a keyed hash of seed and patient id only."""
    from clinlake.functions.hashing import keyed_uniform

    if abs(sum(weights) - 1.0) > 1e-9 or min(weights) < 0:
        raise ValueError("split weights must be non-negative and sum to 1")
    u = keyed_uniform(seed, "split", F.col("patient_id"))
    split = F.when(u < weights[0], "train").when(u < weights[0] + weights[1], "validation").otherwise("test")
    return manifest.select("patient_id").distinct().select("patient_id", split.alias("split"))


def condition_search_sql(current_conditions_sql: str, term: str = RETINOPATHY_TERM) -> str:
    """Reference SQL (DuckDB) for :func:`condition_search` over visible conditions."""
    return f"SELECT * FROM ({current_conditions_sql}) c WHERE strpos(c.condition_text, '{term}') > 0"


def condition_cohort_sql(current_conditions_sql: str, current_patients_sql: str, term: str = RETINOPATHY_TERM) -> str:
    """Reference SQL (DuckDB) for :func:`condition_cohort`."""
    return (f"SELECT c.patient_id, c.encounter_id, c.condition_text "
            f"FROM ({condition_search_sql(current_conditions_sql, term)}) c "
            f"JOIN ({current_patients_sql}) p ON p.patient_id = c.patient_id")


def prompt_mapping_sql(cohort_sql: str) -> str:
    """Reference SQL (DuckDB) for :func:`prompt_mapping` over a cohort statement."""
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in RETINOPATHY_PROMPTS.items())
    return (f"SELECT patient_id, encounter_id, condition_text, "
            f"CASE condition_text {cases} ELSE '{DEFAULT_PROMPT}' END AS prompt FROM ({cohort_sql})")


def dataset_split_select(seed: str, weights=(0.8, 0.1, 0.1), term: str = RETINOPATHY_TERM) -> str:
    """Reference SQL (DuckDB) over ``latest``: manifest patients and their keyed split."""
    from clinlake.functions.hashing import keyed_uniform_sql
    from clinlake.operators.flatten import sql_ref

    u = keyed_uniform_sql(seed, "split", "patient_id")
    return f"""
SELECT patient_id, CASE WHEN {u} < {weights[0]} THEN 'train' WHEN {u} < {weights[0] + weights[1]} THEN 'validation'
                        ELSE 'test' END AS split
FROM (SELECT DISTINCT {sql_ref('$.subject.reference')} AS patient_id FROM latest
      WHERE resource_type = 'Condition' AND resource_id IS NOT NULL
        AND strpos(json_extract_string(res, '$.code.text'), '{term}') > 0)
WHERE patient_id IN (SELECT resource_id FROM latest WHERE resource_type = 'Patient')"""
