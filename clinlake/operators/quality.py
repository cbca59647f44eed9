"""Data-quality expectations evaluated as Spark aggregates.

Every check of a table's suite becomes one ``count_if`` inside a single
aggregation, so a suite costs one scan of the table whatever its length, and
only one small row per table reaches the result.  There is no tolerance: one
offending row fails a check.  ``in_set`` and ``length`` ignore nulls;
``not_null`` counts them (an empty string is not null).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.spec import BY_NAME, Check

RESULT_COLUMNS = ("table_name", "check", "column_name", "unexpected_count", "success")


def unexpected(check: Check) -> Column:
    """True for rows that violate ``check`` (null for ignored rows)."""
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "in_set":
        return c.isNotNull() & ~c.isin(list(check.values))
    if check.kind == "length":
        lo = check.min_length if check.min_length is not None else 0
        hi = check.max_length if check.max_length is not None else (1 << 31) - 1
        return c.isNotNull() & ~F.char_length(c).between(lo, hi)
    raise ValueError(f"unknown check kind {check.kind!r}")


def counted(check: Check) -> Column:
    """Rows a check looks at: all rows for not_null, non-null values otherwise."""
    return F.lit(True) if check.kind == "not_null" else F.col(check.column).isNotNull()


def _single(df: DataFrame, table_name: str, check: Check) -> DataFrame:
    return df.agg(
        F.count_if(counted(check)).alias("element_count"),
        F.count_if(unexpected(check)).alias("unexpected_count"),
    ).select(
        F.lit(table_name).alias("table_name"), F.lit(check.column).alias("column_name"),
        "element_count", "unexpected_count", (F.col("unexpected_count") == 0).alias("success"),
    )


def expect_not_null(df: DataFrame, table_name: str, column: str) -> DataFrame:
    return _single(df, table_name, Check("not_null", column))


def expect_in_set(df: DataFrame, table_name: str, column: str, values: Iterable[str]) -> DataFrame:
    return _single(df, table_name, Check("in_set", column, values=tuple(values)))


def expect_length(df: DataFrame, table_name: str, column: str, min_length: int, max_length: int) -> DataFrame:
    return _single(df, table_name, Check("length", column, min_length=min_length, max_length=max_length))


def suite_of(table_name: str) -> tuple[Check, ...]:
    """The suite of a warehouse table; unknown tables have an empty suite."""
    spec = BY_NAME.get(table_name)
    return spec.suite if spec else ()


def suite_aggregates(checks: Iterable[Check]) -> list[Column]:
    """One ``count_if`` per check, named ``_c<i>``, plus the row count ``_rows``."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(unexpected(chk)).alias(f"_c{i}") for i, chk in enumerate(checks)]
    return aggs


def suite_rows(metrics: DataFrame, table_name: str, checks: tuple[Check, ...]) -> DataFrame:
    """Unpivot a one-row metrics frame from :func:`suite_aggregates` into per-check rows."""
    if not checks:
        return metrics.sparkSession.createDataFrame(
            [], "table_name string, check string, column_name string, unexpected_count bigint, success boolean")
    entries = F.array(*[
        F.struct(F.lit(chk.kind).alias("check"), F.lit(chk.column).alias("column_name"),
                 F.col(f"_c{i}").cast("bigint").alias("unexpected_count"))
        for i, chk in enumerate(checks)
    ])
    return metrics.select(F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "check", "column_name", "unexpected_count",
        (F.col("unexpected_count") == 0).alias("success"),
    )


def validate_table(df: DataFrame, table_name: str) -> DataFrame:
    """One result row per check of ``table_name``'s suite, over all rows of ``df``."""
    checks = suite_of(table_name)
    return suite_rows(df.agg(*suite_aggregates(checks)), table_name, checks)


def validate_suite(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run each table's suite; one row per (table, check)."""
    parts = [validate_table(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, checks evaluated, passed, failed, percent passed and status.

    Every table is validated, even after one fails; the caller decides the
    exit status from the ``status`` column.
    """
    parts = []
    for name, df in tables.items():
        checks = suite_of(name)
        metrics = df.agg(*suite_aggregates(checks))
        failed = sum((F.when(F.col(f"_c{i}") > 0, 1).otherwise(0) for i in range(len(checks))), F.lit(0))
        n = len(checks)
        parts.append(metrics.select(
            F.lit(name).alias("table_name"),
            F.col("_rows").cast("bigint").alias("row_count"),
            F.lit(n).cast("int").alias("checks_evaluated"),
            (F.lit(n) - failed).cast("int").alias("checks_passed"),
            failed.cast("int").alias("checks_failed"),
            (F.lit(100.0) * (F.lit(n) - failed) / F.lit(max(n, 1))).cast("double").alias("success_percent"),
            F.when(failed == 0, "PASSED").otherwise("FAILED").alias("status"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


UNIQUE_IDS = {"patients": "patient_id", "encounters": "encounter_id", "conditions": "condition_id",
              "observations": "observation_id", "procedures": "procedure_id"}
REFERENCES = (("encounters", "patient_id", "patients"), ("conditions", "patient_id", "patients"),
              ("observations", "patient_id", "patients"), ("procedures", "patient_id", "patients"),
              ("conditions", "encounter_id", "encounters"), ("observations", "encounter_id", "encounters"))


def warehouse_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check: ids that occur more than once, references whose row is missing.

    Nulls are ignored.  Rows are counted per value first, so a value that most rows share
    costs no more than any other in the join with the referenced ids.
    """
    def counted(table: str, column: str) -> DataFrame:
        return tables[table].filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))

    def result(values: DataFrame, table: str, check: str, column: str) -> DataFrame:
        rows = F.coalesce(F.sum(F.when(F.col("bad"), F.col("n"))), F.lit(0))
        return values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("element_count"), rows.alias("unexpected_count"),
                          F.count_if("bad").alias("unexpected_values")).select(
            F.lit(table).alias("table_name"), F.lit(check).alias("check"), F.lit(column).alias("column_name"),
            "element_count", "unexpected_count", "unexpected_values", (F.col("unexpected_count") == 0).alias("success"))

    parts = [result(counted(t, c).withColumn("bad", F.col("n") > 1), t, "unique", c) for t, c in UNIQUE_IDS.items()]
    for table, column, target in REFERENCES:
        known = counted(target, UNIQUE_IDS[target]).select("value", F.lit(True).alias("known"))
        values = counted(table, column).join(known, "value", "left").withColumn("bad", F.col("known").isNull())
        parts.append(result(values, table, "reference", column))
    return reduce(DataFrame.unionByName, parts)


def warehouse_integrity_sql(current_rows_sql) -> str:
    """Reference SQL (DuckDB) for :func:`warehouse_integrity` over visible rows."""
    def one(table: str, check: str, column: str, bad: str) -> str:
        return (f"SELECT '{table}' AS table_name, '{check}' AS \"check\", '{column}' AS column_name, count(*) AS element_count, "
                f"count(*) FILTER (WHERE {bad}) AS unexpected_count, count(DISTINCT {column}) FILTER (WHERE {bad}) AS unexpected_values, "
                f"count(*) FILTER (WHERE {bad}) = 0 AS success FROM v_{table} WHERE {column} IS NOT NULL")

    views = ", ".join(f"v_{t} AS ({current_rows_sql(t)})" for t in UNIQUE_IDS)
    parts = [one(t, "unique", c, f"{c} IN (SELECT {c} FROM v_{t} GROUP BY {c} HAVING count(*) > 1)") for t, c in UNIQUE_IDS.items()]
    parts += [one(t, "reference", c, f"{c} NOT IN (SELECT {c} FROM v_{to} WHERE {c} IS NOT NULL)") for t, c, to in REFERENCES]
    return f"WITH {views} " + " UNION ALL ".join(parts)


def violation_sql(check: Check) -> str:
    """Reference SQL (DuckDB) predicate for rows that violate ``check``."""
    c = check.column
    if check.kind == "not_null":
        return f"{c} IS NULL"
    if check.kind == "in_set":
        values = ", ".join(f"'{v}'" for v in check.values)
        return f"{c} IS NOT NULL AND {c} NOT IN ({values})"
    return f"{c} IS NOT NULL AND length({c}) NOT BETWEEN {check.min_length} AND {check.max_length}"


def expectation_sql(table: str, check: Check) -> str:
    """Reference SQL (DuckDB) for one expectation over all stored rows of ``table``."""
    c = check.column
    counted = "count(*)" if check.kind == "not_null" else f"count({c})"
    bad = f"count(*) FILTER (WHERE {violation_sql(check)})"
    return (f"SELECT '{table}' AS table_name, '{c}' AS column_name, {counted} AS element_count, "
            f"{bad} AS unexpected_count, {bad} = 0 AS success FROM {table}")


def validate_suite_sql() -> str:
    """Reference SQL (DuckDB) for :func:`validate_suite` over all stored rows."""
    parts = []
    for spec in BY_NAME.values():
        for chk in spec.suite:
            one = expectation_sql(spec.name, chk)
            parts.append(f"SELECT table_name, '{chk.kind}' AS \"check\", column_name, unexpected_count, success FROM ({one})")
    return " UNION ALL ".join(parts)


def failed_checks_sql(checks) -> str:
    """Reference SQL (DuckDB) expression: number of failed checks over the current group."""
    return " + ".join(f"CASE WHEN count(*) FILTER (WHERE {violation_sql(chk)}) > 0 THEN 1 ELSE 0 END" for chk in checks)


def validation_report_sql(current_rows_sql) -> str:
    """Reference SQL (DuckDB) for :func:`validation_report` over visible rows.

    ``current_rows_sql(table)`` gives the SQL of a table's visible rows.
    """
    parts = []
    for spec in BY_NAME.values():
        fails = failed_checks_sql(spec.suite)
        n = len(spec.suite)
        parts.append(
            f"SELECT '{spec.name}' AS table_name, count(*) AS row_count, {n} AS checks_evaluated, "
            f"{n} - ({fails}) AS checks_passed, ({fails}) AS checks_failed, "
            f"100.0 * ({n} - ({fails})) / {n} AS success_percent, "
            f"CASE WHEN ({fails}) = 0 THEN 'PASSED' ELSE 'FAILED' END AS status FROM ({current_rows_sql(spec.name)}) t")
    return " UNION ALL ".join(parts)
