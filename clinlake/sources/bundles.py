"""Landed FHIR bundles: reading, unnesting and readability.

A landed batch is a set of JSON documents, one bundle per file, each holding an
``entry`` array of resources.  Bundles are never schema-inferred: the bundle
envelope is parsed with a declared schema whose ``resource`` field is a plain
string, which keeps every resource's raw JSON.  Each resource type is parsed
again later with its own schema, after filtering by type, so a field that has
different shapes in different types (``name`` is an array on Patient and a
string on Organization) never clashes.

The landing zone has the shape ``file_path, landing_date, arrived_at,
content``; :func:`read_landing_table` reads it from a table and
:func:`read_landing_files` from a folder of ``.json`` files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.parsing import load_key_of_source

LANDING_COLUMNS = ("file_path", "landing_date", "arrived_at", "content")
LANDING_SCHEMA = "file_path string, landing_date date, arrived_at timestamp, content string"

# Bundle envelope.  `_corrupt` receives the text of documents the JSON reader
# could not map onto the envelope (truncated files, arrays, bare scalars).
# The document is wrapped in an array, so that text after it is an error too.
ENVELOPE_SCHEMA = "documents array<struct<entry: array<struct<resource: string>>>>, seal long, _corrupt string"
ENVELOPE_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
RESOURCE_HEAD_SCHEMA = "resourceType string, id string"

RESOURCE_COLUMNS = ("file_path", "entry_index", "resource_type", "resource_id", "resource_json")


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing-zone table stored as Parquet, with the declared columns."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def read_landing_files(spark: SparkSession, folder: str, recursive: bool = True, pattern: str = "*.json") -> DataFrame:
    """Read every bundle file whose name fits ``pattern`` under ``folder`` as one document per row.

    ``landing_date`` comes from the file's ``YYYY-MM-DD`` path segment and
    ``arrived_at`` from the file's modification time.  Each file is one task
    input; parallelism comes from the file count.
    """
    reader = spark.read.format("text").option("wholetext", "true").option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(folder)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        load_key_of_source(F.col("_metadata.file_path")).cast("date").alias("landing_date"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("content"),
    )


def _seal(content: Column) -> Column:
    """A number to follow the text in its wrapper: it goes unread if the text closes the wrapper itself."""
    return F.xxhash64(content)


def _envelope(content: Column) -> Column:
    wrapped = F.concat(F.lit('{"documents":['), content, F.lit('],"seal":'), _seal(content).cast("string"), F.lit("}"))
    return F.from_json(wrapped, ENVELOPE_SCHEMA, ENVELOPE_OPTIONS)


def _is_json_object(content: Column) -> Column:
    """True when the text is one valid JSON object (slow path, variant parse)."""
    alone = F.try_parse_json(F.concat(F.lit("["), content, F.lit(","), _seal(content).cast("string"), F.lit("]")))
    return F.try_variant_get(alone, "$[1]", "long").eqNullSafe(_seal(content)) & content.rlike(r"^\s*\{")


def with_envelope(bundles: DataFrame) -> DataFrame:
    """Add ``readable`` and ``entries`` (array of raw resource JSON) columns.

    The fast path maps the document onto the declared envelope.  Only documents
    the envelope parser rejects take the variant parser, which separates valid
    objects with an odd ``entry`` (readable, maybe no resources) from invalid
    text (unreadable).
    """
    env = _envelope(F.col("content"))
    parsed = bundles.withColumn("_env", env)
    document = F.get(F.col("_env.documents"), 0)
    corrupt = (F.col("_env._corrupt").isNotNull() | F.col("content").isNull() | document.isNull()
               | ~F.col("_env.seal").eqNullSafe(_seal(F.col("content")))
               | (F.size(F.col("_env.documents")) != 1))
    readable = F.when(~corrupt, F.lit(True)).otherwise(
        F.coalesce(_is_json_object(F.col("content")), F.lit(False)))
    slow_entries = F.transform(
        F.try_variant_get(F.try_parse_json(F.col("content")), "$.entry", "array<variant>"),
        lambda e: F.to_json(F.try_variant_get(e, "$.resource", "variant")),
    )
    entries = F.when(~corrupt, F.transform(document["entry"], lambda e: e["resource"])) \
        .when(readable, slow_entries)
    return parsed.withColumn("readable", readable).withColumn("entries", entries).drop("_env")


def bundle_resources(bundles: DataFrame) -> DataFrame:
    """One row per entry of every readable bundle: file, position, type, id, raw JSON.

    Re-uploaded copies give their own rows; nothing is deduplicated.  Extra
    columns of ``bundles`` named in ``keep`` are not carried; use
    :func:`bundle_resources_with` for that.
    """
    return bundle_resources_with(bundles, ())


def bundle_resources_with(bundles: DataFrame, keep: tuple[str, ...] | list[str]) -> DataFrame:
    """:func:`bundle_resources`, also carrying the named landing columns."""
    env = with_envelope(bundles.select("file_path", "content", *keep))
    exploded = env.select("file_path", *keep, F.posexplode("entries").alias("entry_index", "resource_json"))
    head = F.from_json(F.col("resource_json"), RESOURCE_HEAD_SCHEMA)
    return exploded.select(
        "file_path",
        F.col("entry_index").cast("int").alias("entry_index"),
        head["resourceType"].alias("resource_type"),
        head["id"].alias("resource_id"),
        "resource_json",
        *keep,
    )


def unreadable_bundles(bundles: DataFrame) -> DataFrame:
    """Landed files whose content is not one valid JSON object, as stored."""
    env = with_envelope(bundles)
    return env.filter(~F.col("readable")).select("file_path", "landing_date", "arrived_at")


def bundle_inventory(bundles: DataFrame) -> DataFrame:
    """Per landed file: path, landing date, readability and entry count."""
    env = with_envelope(bundles)
    return env.select(
        "file_path", "landing_date", "readable",
        F.when(F.col("readable"), F.coalesce(F.size("entries"), F.lit(0))).otherwise(F.lit(0))
        .cast("int").alias("n_resources"),
    )
