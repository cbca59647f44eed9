"""Job-level laws on the stored sf0.01 tables, where no reference SQL states the result."""

import glob
import hashlib
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clinlake import jobs
from clinlake.operators import models, privacy
from clinlake.plans import release
from clinlake.session import new_scratch_dir


def test_lineage_round_trip(spark, sf001):
    root = new_scratch_dir(spark, "test-release").removeprefix("file:")
    data = f"{root}/data"
    release.write_release(jobs.slicing(spark, sf001, seed="t"), data, n_files=3)
    rows = release.lineage_record(spark, data, release.slicing_params(3, 10.0, privacy.SLICE_GROUPS), f"{root}/lineage").collect()
    files = sorted(glob.glob(f"{data}/*.parquet"))
    assert sorted(r.file_name for r in rows) == [os.path.basename(f) for f in files]
    for r in rows:
        blob = open(f"{data}/{r.file_name}", "rb").read()
        assert r.sha256 == hashlib.sha256(blob).hexdigest() and r.n_bytes == len(blob)
    table = pq.read_table(data).to_pylist()
    cols = ["bucket_id", "systolic_masked", "primary_diagnosis_code", "medication_code", "procedure_code"]
    digests = sorted(hashlib.sha256("\t".join("" if t[c] is None else str(t[c]) for c in cols).encode()).hexdigest() for t in table)
    expected = hashlib.sha256("\n".join(digests).encode()).hexdigest()
    assert {r.row_digest for r in rows} == {expected}
    assert {r.n_rows for r in rows} == {len(table)}
    assert rows[0].params == {"l": "3", "interval_width": "10",
                              "groups": "systolic_masked,primary_diagnosis_code|medication_code,procedure_code"}
    assert all("t" not in v for v in rows[0].params.values() if v == "t")


def test_dataset_split_shares_and_stability(spark, sf01):
    a = {r.patient_id: r.split for r in jobs.dataset_split(spark, sf01, seed="s").collect()}
    b = {r.patient_id: r.split for r in jobs.dataset_split(spark, sf01, seed="s").collect()}
    assert a == b
    n = len(a)
    for name, target in (("train", 0.8), ("validation", 0.1), ("test", 0.1)):
        share = sum(1 for v in a.values() if v == name) / n
        assert abs(share - target) <= 3 / math.sqrt(n) + 0.01


def test_image_manifest_shape(spark, sf001):
    rows = jobs.image_manifest(spark, sf001).collect()
    assert rows
    assert len({r.image_id for r in rows}) == len(rows)
    for r in rows:
        assert "diabetic retinopathy" in r.condition_text
        assert r.image_path == f"images/{r.patient_id}/{r.image_id}.png"
        assert r.modality == ("OCT" if r.condition_text == "Moderate non-proliferative diabetic retinopathy" else "CFP")


def test_partitioned_write_prunes_months(spark, sf001):
    back = jobs.partitioned_write(spark, sf001)
    stored = spark.read.parquet(f"{sf001}/encounters.parquet")
    assert back.count() == stored.count()
    month = back.filter(F.col("start_month").isNotNull()).select("start_month").first()[0]
    one = back.filter(F.col("start_month") == month)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and month in plan
    assert one.count() == stored.filter(F.date_format("period_start", "yyyy-MM") == month).count()


def test_partition_embeddings_round_trip(spark, sf001):
    back = jobs.partition_embeddings(spark, sf001)
    stored = spark.read.parquet(f"{sf001}/patient_embeddings.parquet")
    assert back.columns == stored.columns
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
    group = stored.select("age_group").where("age_group IS NOT NULL").first()[0]
    assert back.filter(F.col("age_group") == group).count() == stored.filter(F.col("age_group") == group).count()


def test_rollback_equals_read_as_of(spark, sf001):
    wh = jobs.warehouse(spark, sf001)
    target = wh.snapshot_of_append("observations", "2025-06-30")
    row = wh.rollback("observations", target)
    assert row["parent_id"] == target and row["operation"] == "rollback"
    assert wh.current_snapshot_id("observations") == row["snapshot_id"]
    now, then = wh.current_rows("observations"), wh.read_as_of("observations", target)
    assert now.exceptAll(then).count() == 0 and then.exceptAll(now).count() == 0


def test_catalog_and_recovery_agree(spark, sf001):
    cat = jobs.table_catalog(spark, sf001).collect()
    stored = spark.read.parquet(f"{sf001}/patients.parquet")
    pat = [(r.column_name, r.data_type) for r in cat if r.table_name == "patients"]
    assert pat == [(f.name, f.dataType.simpleString()) for f in stored.schema.fields]
    counts = {r.table_name: r.row_count for r in jobs.table_counts(spark, sf001).collect()}
    recovered = {r.table_name: r.row_count for r in jobs.recover_tables(spark, sf001).collect()}
    assert recovered == counts


def test_masked_share(spark, sf001):
    rows = jobs.mlm_masking(spark, sf001, seed="m").collect()
    total = sum(len(r.masked_tokens) - 1 for r in rows)
    masked = sum(1 for r in rows for t in r.masked_tokens[1:] if t == 2)
    assert abs(masked / total - 0.15) <= 5 * math.sqrt(0.1275 / total)


def test_classifier_laws_and_routing(spark, sf001):
    pcs = models.group_pca(jobs.embeddings(spark, sf001))
    metrics = models.group_classifiers(pcs).collect()
    labelled = pcs.filter(F.col("label_readmit_30d").isNotNull())
    # The law is checked for models fitted on their own group; a small group
    # scored with the population model can fall below its own majority share.
    for m in (m for m in metrics if m.fitted_on == m.grp):
        grp = labelled.filter(F.col("grp") == m.grp)
        n = grp.count()
        majority = max(grp.filter(F.col("label_readmit_30d") == 1).count(), grp.filter(F.col("label_readmit_30d") == 0).count()) / n
        assert m.accuracy >= majority - 0.02, m
    acc = {m.grp: m.accuracy for m in metrics if m.model == "logistic"}
    for r in models.resolution_routing(pcs, spark.createDataFrame(metrics), 0.7).collect():
        if acc["all"] >= 0.7:
            assert r.grp == "all"
        else:
            assert r.accuracy == max(acc["all"], acc.get(r.grp, -1.0)) or r.accuracy >= 0.7


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def test_cross_zone_query_joins_the_zones(spark, sf001):
    out = jobs.cross_zone_query(spark, sf001)
    rows = out.collect()
    assert "embedding_dim" in out.columns and all(r.embedding_dim == 32 for r in rows)
    visible = {r.patient_id for r in jobs.current_rows(spark, sf001, "patients").collect()}
    assert rows and all(r.patient_id in visible for r in rows)
    assert len({r.patient_id for r in rows}) == len(rows)


def test_catalog_jobs_leave_existing_tables_alone(spark, sf0001, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS embeddings")
    spark.range(3).write.mode("overwrite").option("path", str(tmp_path / "own")).saveAsTable("embeddings.patient_embeddings")
    jobs.table_catalog(spark, sf0001).collect()
    jobs.cross_zone_query(spark, sf0001).collect()
    assert spark.table("embeddings.patient_embeddings").count() == 3
