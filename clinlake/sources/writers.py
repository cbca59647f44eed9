"""Partitioned Parquet writers and schema-evolving reads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "errorifexists") -> None:
    """Write ``df`` partitioned by ``partition_cols``.

    Rows of one partition are brought together, and adaptive execution splits
    large partitions, so files get an even size whatever the share of a value.
    Folder names cannot tell empty text from null, so empty text is written as ``~`` and
    text that starts with ``~`` gets one more; :func:`read_partitioned` undoes this.
    """
    texts = {c: F.when((F.col(c) == "") | F.col(c).startswith("~"), F.concat(F.lit("~"), c)).otherwise(F.col(c))
             for c in partition_cols if df.schema[c].dataType == StringType()}
    df = df.withColumns(texts)
    df.hint("rebalance", *partition_cols).write.mode(mode).partitionBy(*partition_cols).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: str, partition_cols: Sequence[str]) -> DataFrame:
    """Read what :func:`write_partitioned` wrote under text columns; filters on them still prune folders."""
    stored = spark.read.schema(schema).parquet(path)
    texts = {c: F.when(F.col(c).startswith("~"), F.substring(c, 2, 1 << 30)).otherwise(F.col(c)) for c in partition_cols}
    return stored.withColumns(texts)


def month_of(column: str) -> F.Column:
    """``yyyy-MM`` of a timestamp column, in UTC."""
    return F.date_format(F.col(column), "yyyy-MM")


def write_by_month(df: DataFrame, path: str, time_column: str, out: str = "start_month") -> None:
    """Write ``df`` partitioned by the month of ``time_column`` (null times in a null partition)."""
    write_partitioned(df.withColumn(out, month_of(time_column)), path, [out])


def read_evolved(spark: SparkSession, paths: Sequence[str], schema: StructType,
                 renames: Mapping[str, str] | None = None) -> DataFrame:
    """Read Parquet loads written under different schemas as one table with ``schema``.

    Files are read with schema merging; ``renames`` maps an old column name to
    its current name, and the current column takes the old one's value where
    it is missing.  Columns a load lacks are null; the result has exactly the
    declared columns, order and types.
    """
    renames = dict(renames or {})
    merged = spark.read.option("mergeSchema", "true").parquet(*paths)
    present = set(merged.columns)
    cols = []
    for field in schema.fields:
        sources = [field.name] + [old for old, new in renames.items() if new == field.name]
        found = [F.col(s) for s in sources if s in present]
        value = F.coalesce(*found) if len(found) > 1 else (found[0] if found else F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    return merged.select(*cols)


# Reference SQL (DuckDB) for the month-partitioned encounters read back.
ENCOUNTERS_BY_MONTH_SQL = "SELECT *, strftime(period_start, '%Y-%m') AS start_month FROM encounters"

# Reference SQL (DuckDB) for the group-partitioned embeddings read back.
EMBEDDINGS_BY_GROUP_SQL = "SELECT * FROM patient_embeddings"
