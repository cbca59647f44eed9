"""End-to-end plans: protected release, pretraining penalties, multi-resolution predictions."""

import os



from clinlake import jobs
from clinlake.operators import models
from clinlake.plans import pretraining, release
from clinlake.session import new_scratch_dir
from test_privacy import _records


def test_privacy_release_writes_data_and_lineage(spark):
    root = new_scratch_dir(spark, "test-privacy-release")
    lineage = release.privacy_release(_records(spark), f"{root}/data", f"{root}/lineage", n_files=2).collect()
    assert len(lineage) == 2 and {r.n_rows for r in lineage} == {400}
    params = lineage[0].params
    assert params["l"] == "3" and params["epsilon_global"] == "1.0" and "seed" not in " ".join(params)
    released = spark.read.parquet(f"{root}/data")
    assert released.columns == ["bucket_id", "systolic_masked", "primary_diagnosis_code", "medication_code", "procedure_code"]
    assert "patient_id" not in released.columns


def test_order_penalty_follows_token_order(spark):
    edges = spark.createDataFrame(
        [("E11.3", "icd", "is_a", "E11", "icd", None), ("PROC", "sct", "requires", "E11", "icd", 2.5)],
        "src_code string, src_system string, relation string, dst_code string, dst_system string, weight double")
    vocab = spark.createDataFrame([("sct", "PROC", 3, 1), ("icd", "E11.3", 4, 1), ("icd", "Z00", 5, 1)],
                                  "system string, code string, token_id int, n bigint")
    from clinlake.operators import rules

    closure = rules.taxonomy_closure(edges)
    examples = spark.createDataFrame(
        [("a", "x", [1, 3, 4]), ("b", "x", [1, 4, 3]), ("c", "x", [1, 3, 5]), ("d", "x", [1, 5, 4, 3])],
        "patient_id string, kind string, tokens array<int>")
    got = {r.patient_id: r.rule_penalty for r in pretraining.order_penalty(examples, vocab, edges, closure).collect()}
    assert got == {"a": 2.5}


def test_multi_resolution_predicts_every_patient(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    pcs = models.group_pca(jobs.embeddings(spark, sf))
    out = models.multi_resolution_classify(pcs).collect()
    patients = {r.patient_id for r in pcs.select("patient_id").distinct().collect()}
    assert {r.patient_id for r in out} == patients and len(out) == len(patients)
    assert all(r.prediction in (0, 1) for r in out)

