"""Ready-to-run jobs over the document tables of a data folder.

Every job takes ``(spark, data_dir)``, reads whole tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import (centroids, decontamination, exact_dedup, jaccard_join, line_dedup, lm_scoring, packing, periodic_runs,
                          quality_classifier, sharding, token_counts, warc_archives)
from clinlake.session import materialize

EXACT_COPIES_SQL = """
WITH d AS (SELECT doc_id, sha256(coalesce(text, '')) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM d WINDOW same AS (PARTITION BY text_sha256)
"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share at least 85% of their four-word shingles, directly or over others."""
    return jaccard_join.similar_groups(_table(spark, data_dir, "documents"), words=4, percent=85)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one that stays of all documents with the same text."""
    digests = _table(spark, data_dir, "documents").select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    marked = exact_dedup.mark_copies(materialize(digests, "digests"), "text_sha256", "doc_id")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of near equal bytes that hold similar documents."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    rows = materialize(_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")), "sizes")
    axes = sharding.metadata_dimensions(F.col("source"), F.col("lang"), F.col("size"))
    dealt = sharding.shard_by_metadata(rows, axes, F.col("size"), F.col("doc_id"), 40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"))


def boilerplate_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that five or more sources share; short ones only where they sit in a template."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return line_dedup.remove_boilerplate(docs).drop("source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, how similar and where."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training sequence of all documents, with a checksum of its token ids."""
    sequences = packing.pack(_table(spark, data_dir, "documents"))
    return sequences.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                            "sequence_id", F.lit(0).cast("long").alias("offset"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to a language model of six sevenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return lm_scoring.score_documents(_table(spark, data_dir, "documents"), held_out)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be clean, and whether it passes."""
    docs = _table(spark, data_dir, "documents")
    return quality_classifier.score(docs, quality_classifier.fit(docs, _table(spark, data_dir, "labels")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages as WARC packages and list the records that are read back.

    Digests and sizes of responses are taken from the payloads themselves.
    """
    records, stored = warc_archives.round_trip(spark, _table(spark, data_dir, "pages")), F.col("payload").isNotNull()
    return records.select(
        "page_id", F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")


def document_tokens(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """How many tokens each document has, whether they exceed ``limit``, and how many characters don't."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), limit)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "n_fitting")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's cluster of 16, started from vectors picked by a hash of their ids."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    clusters = centroids.cluster(_table(spark, data_dir, "embeddings"), order)
    return clusters.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                           F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Runs of repeated words per document: how many, the longest one, and digests of all and of the text without them."""
    found = periodic_runs.find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("place"), (-r["period"]).alias("step"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.place")).alias("start"), "longest.length",
        (-F.col("longest.step")).alias("period"), F.expr("1000 * longest.length div -longest.step").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
