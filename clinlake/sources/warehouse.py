"""The warehouse: five Parquet tables plus a load log with snapshots.

Data files are only ever added.  A table's visible rows are decided by its load
log (``table_snapshots``): each log row is a snapshot whose *state* is a set of
loads.  An ``append`` adds its load to the parent's state, a ``delete`` removes
every load of its landing date, a ``rollback`` equals its parent's state, and no
parent means the empty state.  A table's current snapshot is its log row with
the latest ``committed_at`` (ties to the larger ``snapshot_id``), so a rollback
is itself the newest snapshot.

A load is identified by a *load key*.  Rows stored by earlier loads carry their
landing date in ``file_source`` (``.../YYYY-MM-DD/...``) and use that date as
their key; rows appended through this class are written under
``<root>/<table>/load_id=<key>/`` with a key unique to the attempt, so files of
a failed or interrupted attempt can never become visible.  The log row is the
commit: data is written first, and published only by adding the log row.

Rows are removed without touching files: the loads that hold some of them are
copied without those rows, and the log row that removes them also says which
copy replaces which load.  An ``overwrite`` does so for any rows, and may bring a
load of new ones at the same time.  Older snapshots still show the loads as they were.

One writer at a time is assumed, as for the daily load it serves.
"""

from __future__ import annotations

import sys

import datetime as dt
import json
import random
import uuid
from collections.abc import Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.parsing import load_key_of_source
from clinlake.sources.storage import path_exists
from clinlake.spec import LOG_COLUMNS, LOG_DDL, LOG_TABLE, table_spec

# The pandas functions below run in Python workers; pickling this module by
# value lets executors run them without clinlake being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOG_WITH_KEY_DDL = LOG_DDL + ", load_key string, replaces map<string, string>"
VISIBLE_SCHEMA = "table_name string, snapshot_id bigint, load_key string, load_date string"


def _resolve_states(log: pd.DataFrame) -> pd.DataFrame:
    """Visible load keys of the target snapshots of one table's log, with the loads' dates.

    Runs per table inside one task; the input is that table's load log (one
    row per commit), never table data.
    """
    # Ids arrive as text: 63-bit ids do not survive pandas' float64 for nullable ints.
    rows = {r.snapshot_id: r for r in log.itertuples(index=False)}
    out = []
    for target in log.loc[log["is_target"], "snapshot_id"].unique():
        chain, seen, node = [], set(), target
        while node in rows and node not in seen:
            chain.append(rows[node])
            seen.add(node)
            parent = rows[node].parent_id
            node = parent if isinstance(parent, str) else None
        state: dict[str, str | None] = {}
        for r in reversed(chain):
            if r.operation in ("append", "overwrite") and isinstance(r.load_key, str):
                state[r.load_key] = r.load_date
            elif r.operation == "delete" and isinstance(r.load_date, str):
                state = {k: d for k, d in state.items() if d != r.load_date}
            if isinstance(r.replaces, str):
                copies = json.loads(r.replaces)
                state = {copies.get(k, k): d for k, d in state.items()}
        table = chain[0].table_name if chain else None
        out += [(table, int(target), k, d) for k, d in state.items()]
    return pd.DataFrame(out, columns=["table_name", "snapshot_id", "load_key", "load_date"])


class Warehouse:
    """Warehouse tables under ``root``, optionally layered over earlier ``base`` tables.

    ``base`` is a read-only folder holding ``<table>.parquet`` for the five
    tables and ``table_snapshots.parquet``; ``root`` receives everything this
    object writes.  Reads see both.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None
        self._visible: DataFrame | None = None

    # ------------------------------------------------------------------ paths
    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    @property
    def log_dir(self) -> str:
        return f"{self.root}/{LOG_TABLE}"

    def _base_path(self, name: str) -> str | None:
        if not self.base:
            return None
        path = f"{self.base}/{name}.parquet"
        return path if path_exists(self.spark, path) else None

    # ------------------------------------------------------------------ reads
    def stored(self, table: str) -> DataFrame:
        """Every stored row of ``table`` (visible or not) plus its ``load_key``."""
        spec = table_spec(table)
        cols = [F.col(c).cast(t).alias(c) for c, t in spec.columns]
        parts = []
        base = self._base_path(table)
        if base:
            df = self.spark.read.parquet(base).select(*cols)
            parts.append(df.withColumn("load_key", load_key_of_source("file_source")))
        own = self.table_dir(table)
        if path_exists(self.spark, own):
            df = self.spark.read.schema(spec.ddl + ", load_id string").parquet(own)
            parts.append(df.select(*cols, F.col("load_id").alias("load_key")))
        if not parts:
            return self.spark.createDataFrame([], spec.ddl + ", load_key string")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def log(self) -> DataFrame:
        """All load-log rows, with the load key each append or delete refers to."""
        parts = []
        base = self._base_path(LOG_TABLE)
        if base:
            df = self.spark.read.parquet(base).select(
                *[F.col(c).cast(t).alias(c) for c, t in LOG_COLUMNS])
            parts.append(df.withColumn(
                "load_key", F.when(F.col("operation") == "append",
                                   F.date_format("landing_date", "yyyy-MM-dd")))
                         .withColumn("replaces", F.lit(None).cast("map<string, string>")))
        if path_exists(self.spark, self.log_dir):
            parts.append(self.spark.read.schema(LOG_WITH_KEY_DDL).parquet(self.log_dir))
        if not parts:
            return self.spark.createDataFrame([], LOG_WITH_KEY_DDL)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def current_snapshots(self) -> DataFrame:
        """``table_name, snapshot_id`` of each table's current snapshot."""
        return self.log().groupBy("table_name").agg(
            F.max_by("snapshot_id", F.struct("committed_at", "snapshot_id")).alias("snapshot_id"))

    def visible_loads(self, targets: DataFrame) -> DataFrame:
        """Visible load keys of each target ``(table_name, snapshot_id)``.

        The log is grouped by table and each table's parent chains are walked
        in one task; the log holds one row per commit, so its size is bounded
        by the number of loads, not by the data.
        """
        flagged = self.log().join(
            targets.select("table_name", "snapshot_id", F.lit(True).alias("is_target")),
            ["table_name", "snapshot_id"], "left",
        ).select(
            "table_name", F.col("snapshot_id").cast("string").alias("snapshot_id"),
            F.col("parent_id").cast("string").alias("parent_id"), "operation",
            F.date_format("landing_date", "yyyy-MM-dd").alias("load_date"), "load_key",
            F.to_json("replaces").alias("replaces"),
            F.coalesce("is_target", F.lit(False)).alias("is_target"),
        )
        return flagged.groupBy("table_name").applyInPandas(_resolve_states, VISIBLE_SCHEMA)

    def _rows_in(self, table: str, visible: DataFrame) -> DataFrame:
        keys = visible.filter(F.col("table_name") == table).select("load_key").distinct()
        spec = table_spec(table)
        return self.stored(table).join(keys, "load_key", "left_semi").select(*spec.column_names)

    def current_rows(self, table: str, visible: DataFrame | None = None) -> DataFrame:
        """Rows of ``table`` visible in its current snapshot, every stored copy kept.

        ``visible`` may carry precomputed :meth:`current_visible` loads when
        several tables are read together.
        """
        table_spec(table)
        if visible is None:
            current = self.current_snapshots().filter(F.col("table_name") == table)
            visible = self.visible_loads(current)
        return self._rows_in(table, visible)

    def current_visible(self) -> DataFrame:
        """Visible loads of every table's current snapshot.

        Written out once and reused until the next commit, since readers of
        several tables consult it once per table.
        """
        if self._visible is None:
            from clinlake.session import materialize

            self._visible = materialize(self.visible_loads(self.current_snapshots()), "visible-loads")
        return self._visible

    def read_as_of(self, table: str, snapshot_id: int) -> DataFrame:
        """Rows of ``table`` visible in snapshot ``snapshot_id`` of its log."""
        self._require_snapshot(table, snapshot_id)
        target = self.spark.createDataFrame([(table, int(snapshot_id))], "table_name string, snapshot_id bigint")
        return self._rows_in(table, self.visible_loads(target))

    def latest_snapshot(self) -> DataFrame:
        return self.current_snapshots()

    def snapshot_history(self) -> DataFrame:
        """Each log row with its newest-first position and its table's snapshot count."""
        from pyspark.sql.window import Window

        newest_first = Window.partitionBy("table_name").orderBy(F.desc("committed_at"), F.desc("snapshot_id"))
        whole = Window.partitionBy("table_name")
        return self.log().select(
            *[c for c, _ in LOG_COLUMNS],
            F.row_number().over(newest_first).cast("int").alias("position"),
            F.count(F.lit(1)).over(whole).alias("n_snapshots"),
        )

    def snapshot_of_append(self, table: str, landing_date: str) -> int:
        """Id of the latest-committed append of ``landing_date`` to ``table``."""
        row = (self.log().filter((F.col("table_name") == table) & (F.col("operation") == "append")
                                 & (F.col("landing_date") == F.lit(landing_date).cast("date")))
               .agg(F.max_by("snapshot_id", F.struct("committed_at", "snapshot_id")).alias("s"))
               .first())
        if row is None or row["s"] is None:
            raise ValueError(f"no append of {landing_date} in the log of {table}")
        return int(row["s"])

    def _require_snapshot(self, table: str, snapshot_id: int) -> None:
        n = self.log().filter((F.col("table_name") == table) & (F.col("snapshot_id") == int(snapshot_id))).count()
        if n == 0:
            raise ValueError(f"snapshot {snapshot_id} is not in the log of {table}")

    # ----------------------------------------------------------------- writes
    def init_storage(self) -> "Warehouse":
        """Create the five table folders and the load log under ``root`` if missing.

        Each becomes an empty Parquet folder (tables partitioned by
        ``load_id``); the warehouse always reads them with their declared
        schemas, so every read works before the first load.  Existing
        folders are left untouched.
        """
        from clinlake.spec import TABLES

        for spec in TABLES:
            path = self.table_dir(spec.name)
            if not path_exists(self.spark, path):
                self.spark.createDataFrame([], spec.ddl + ", load_id string").write \
                    .partitionBy("load_id").parquet(path)
        if not path_exists(self.spark, self.log_dir):
            self.spark.createDataFrame([], LOG_WITH_KEY_DDL).write.parquet(self.log_dir)
        return self

    def schema_version(self, table: str) -> str:
        """The stored columns of ``table`` in order, as ``name type, name type``."""
        base = self._base_path(table)
        return ", ".join(f"{c} {t}" for c, t in self.spark.read.parquet(base).dtypes) if base else table_spec(table).ddl

    def _next_commits(self, n: int) -> tuple[list[int], dt.datetime]:
        """Fresh snapshot ids and a commit time later than every log row."""
        stats = self.log().agg(F.max("committed_at").alias("t")).first()
        now = dt.datetime.now(dt.timezone.utc)
        last = stats["t"]
        if last is not None:
            now = max(now, last.astimezone(dt.timezone.utc) + dt.timedelta(milliseconds=1))
        while True:
            ids = [random.SystemRandom().getrandbits(62) + 1 for _ in range(n)]
            taken = self.log().filter(F.col("snapshot_id").isin(ids)).limit(1).count()
            if not taken and len(set(ids)) == n:
                return ids, now

    def _commit(self, table: str, parent: int | None, operation: str, landing_date: dt.date | None,
                load_key: str | None, replaces: dict[str, str] | None = None) -> dict:
        return self._commit_all(table, parent, operation, [(landing_date, load_key)], replaces)[0]

    def _commit_all(self, table: str, parent: int | None, operation: str,
                    loads: list[tuple[dt.date | None, str | None]], replaces: dict[str, str] | None = None) -> list[dict]:
        """One log row per load, each the parent of the next, written together."""
        ids, when = self._next_commits(len(loads))
        rows = []
        for i, (landing_date, load_key) in enumerate(loads):
            rows.append(dict(snapshot_id=ids[i], table_name=table, parent_id=parent,
                             committed_at=when + dt.timedelta(milliseconds=i), operation=operation,
                             landing_date=landing_date, load_key=load_key, replaces=replaces))
            parent = ids[i]
        (self.spark.createDataFrame([tuple(r.values()) for r in rows], LOG_WITH_KEY_DDL)
         .coalesce(1).write.mode("append").parquet(self.log_dir))
        self._visible = None
        return rows

    def current_snapshot_id(self, table: str) -> int | None:
        row = self.current_snapshots().filter(F.col("table_name") == table).first()
        return int(row["snapshot_id"]) if row else None

    def write_load(self, table: str, batch: DataFrame, landing_date: str | None) -> str:
        """Write ``batch`` as an unpublished load and return its key.

        The files are invisible until :meth:`publish_load` adds the log row.
        """
        spec = table_spec(table)
        key = f"{landing_date or 'batch'}~{uuid.uuid4().hex}"
        out = batch.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns]).withColumn("load_id", F.lit(key))
        out.write.mode("append").partitionBy("load_id").parquet(self.table_dir(table))
        return key

    def publish_load(self, table: str, load_key: str, landing_date: str | None) -> dict:
        """Make a written load visible by appending its log row."""
        d = dt.date.fromisoformat(landing_date) if landing_date else None
        return self._commit(table, self.current_snapshot_id(table), "append", d, load_key)

    def publish_loads(self, table: str, loads: dict[str, str]) -> None:
        """Make written loads visible, given as landing date and load key, in the order of their dates."""
        self._commit_all(table, self.current_snapshot_id(table), "append",
                         [(dt.date.fromisoformat(day), loads[day]) for day in sorted(loads)])

    def append(self, table: str, batch: DataFrame, landing_date: str | None) -> dict | None:
        """Append ``batch`` as a new published load; an empty batch writes nothing."""
        key = self.write_load(table, batch, landing_date)
        written = f"{self.table_dir(table)}/load_id={key}"
        if not path_exists(self.spark, written) or self.spark.read.parquet(written).limit(1).count() == 0:
            return None
        return self.publish_load(table, key, landing_date)

    def rollback(self, table: str, snapshot_id: int) -> dict:
        """Make snapshot ``snapshot_id`` current again; no data file is touched."""
        self._require_snapshot(table, snapshot_id)
        return self._commit(table, int(snapshot_id), "rollback", None, None)

    def delete_date(self, table: str, landing_date: str) -> dict:
        """Hide every row whose source path contains ``landing_date``; older snapshots still show it.

        Loads of that date go as a whole.  Any other visible load with such rows, for example one
        that took files of several dates, is replaced by a copy without them.
        """
        date = F.lit(landing_date)
        visible = self.current_visible().filter(F.col("table_name") == table).select("load_key", "load_date")
        others = visible.filter(~F.col("load_date").eqNullSafe(date)).select("load_key")
        rows = self.stored(table).join(others, "load_key", "left_semi")
        doomed = F.coalesce(F.col("file_source").contains(landing_date), F.lit(False))
        mixed = [r["load_key"] for r in rows.filter(doomed).select("load_key").distinct().collect()]  # a key per load
        copies = self._copy_loads(table, rows.filter(F.col("load_key").isin(mixed) & ~doomed), mixed)
        return self._commit(table, self.current_snapshot_id(table), "delete", dt.date.fromisoformat(landing_date), None, copies)

    def _copy_loads(self, table: str, kept: DataFrame, loads: list[str]) -> dict[str, str] | None:
        """Write ``kept``, the rows that stay of ``loads``, and say which copy is to replace which load."""
        if not loads:
            return None
        attempt = uuid.uuid4().hex
        kept.select(*table_spec(table).column_names, F.concat("load_key", F.lit(f"~{attempt}")).alias("load_id")) \
            .hint("rebalance", "load_id").write.mode("append").partitionBy("load_id").parquet(self.table_dir(table))
        return {key: f"{key}~{attempt}" for key in loads}

    def visible_rows(self, table: str) -> DataFrame:
        """:meth:`current_rows` with the ``load_key`` of each row."""
        loads = self.current_visible().filter(F.col("table_name") == table).select("load_key").distinct()
        return self.stored(table).join(loads, "load_key", "left_semi")

    def overwrite(self, table: str, kept: DataFrame, loads: list[str], added: DataFrame | None = None) -> dict:
        """Show ``kept`` instead of all rows of ``loads``, and the rows ``added``, from one new snapshot on.

        ``kept`` has the rows of :meth:`visible_rows` that stay, and only of ``loads``.
        """
        key = None if added is None else self.write_load(table, added, None)
        return self._commit(table, self.current_snapshot_id(table), "overwrite", None, key, self._copy_loads(table, kept, loads))

    def without_loaded_files(self, table: str, batch: DataFrame, dates: Iterable[str]) -> DataFrame | None:
        """``batch`` less the rows of files that ``table`` already shows, or None when it shows none of theirs.

        ``dates`` are the landing dates of the batch.  Files may have come with a load of one of
        these dates or with one that took whatever had arrived; only such loads are searched.
        """
        loads = self.current_visible().filter((F.col("table_name") == table) & (
            F.col("load_date").isNull() | F.col("load_date").isin(list(dates)))).select("load_key")
        if loads.isEmpty():
            return None
        files = self.stored(table).join(loads, "load_key", "left_semi").select("file_source").distinct()
        return batch.join(files, "file_source", "left_anti").select(*batch.columns)


def snapshot_row_frame(spark: SparkSession, row: dict) -> DataFrame:
    """A one-row log frame for a commit made by :class:`Warehouse`."""
    return spark.createDataFrame([tuple(row[c] for c, _ in LOG_COLUMNS)], LOG_DDL)


__all__ = ["Warehouse", "snapshot_row_frame"]


# Reference SQL (DuckDB dialect) for the visible rows of one table: walk the
# current snapshot's parent chain and keep each load date whose nearest
# append/delete along the chain is an append.  ``{table}`` is the table name.
CURRENT_ROWS_SQL = r"""
WITH RECURSIVE log AS (
  SELECT * FROM table_snapshots WHERE table_name = '{table}'
), cur AS (
  SELECT snapshot_id FROM log ORDER BY committed_at DESC, snapshot_id DESC LIMIT 1
), chain(snapshot_id, parent_id, operation, landing_date, dist) AS (
  SELECT l.snapshot_id, l.parent_id, l.operation, l.landing_date, 0
  FROM log l JOIN cur USING (snapshot_id)
  UNION ALL
  SELECT l.snapshot_id, l.parent_id, l.operation, l.landing_date, c.dist + 1
  FROM chain c JOIN log l ON l.snapshot_id = c.parent_id
), last_op AS (
  SELECT landing_date, arg_min(operation, dist) AS op
  FROM chain WHERE operation IN ('append', 'delete') GROUP BY landing_date
), visible AS (
  SELECT strftime(landing_date, '%Y-%m-%d') AS d FROM last_op WHERE op = 'append'
)
SELECT t.* FROM {table} t
WHERE regexp_extract(t.file_source, '(?:^|/)(\d{{4}}-\d{{2}}-\d{{2}})(?:/|$)', 1) IN (SELECT d FROM visible)
"""

# Reference SQL for each table's current snapshot.
LATEST_SNAPSHOT_SQL = """
SELECT table_name, arg_max(snapshot_id, (committed_at, snapshot_id)) AS snapshot_id
FROM table_snapshots GROUP BY table_name
"""

# Reference SQL for the newest-first snapshot history.
SNAPSHOT_HISTORY_SQL = """
SELECT snapshot_id, table_name, parent_id, committed_at, operation, landing_date,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) AS INTEGER) AS position,
       count(*) OVER (PARTITION BY table_name) AS n_snapshots
FROM table_snapshots
"""


def current_rows_sql(table: str) -> str:
    return CURRENT_ROWS_SQL.format(table=table)


def rows_as_of_append_sql(table: str, landing_date: str) -> str:
    """Reference SQL for the rows visible at ``table``'s latest append of ``landing_date``."""
    target = (f"SELECT snapshot_id FROM log WHERE operation = 'append' AND landing_date = DATE '{landing_date}' "
              "ORDER BY committed_at DESC, snapshot_id DESC LIMIT 1")
    return current_rows_sql(table).replace(
        "SELECT snapshot_id FROM log ORDER BY committed_at DESC, snapshot_id DESC LIMIT 1", target)


def rows_after_delete_sql(table: str, landing_date: str) -> str:
    """Reference SQL for the visible rows once loads from files of ``landing_date`` are removed."""
    return (f"SELECT * FROM ({current_rows_sql(table)}) "
            f"WHERE NOT coalesce(strpos(file_source, '{landing_date}') > 0, false)")
