"""Versioned Parquet tables with a load audit log.

Plain Parquet has no transaction log, so a table here is a list of folders
("segments") under one root folder:

* a full rewrite (replace, or a merge that changes rows) writes a new version
  folder ``<root>/<table>/v<N>-<id>`` and only then makes it current, so a failed
  write leaves readers on the previous version, and earlier versions stay
  readable as snapshots;
* an append, and each micro-batch of a streaming load, writes a new segment
  folder; a segment belongs to the table once its audit row exists;
* a rewrite of some partitions writes a folder that holds those partitions anew;
  readers leave them out of all earlier folders;
* a small merge writes only the rows it touched, beside their keys; readers leave
  rows with these keys out of all earlier folders, until the table is next rewritten;
* every write appends one row to the audit log ``<root>/_audit_log``
  (seq, table_name, operation, rows_written, path, written_at), which is also
  where the current segments of each table are read from, so a restarted job
  finds the tables as they were.

It assumes a single writer per table; concurrent writers need a real table
format.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import delete_folder, path_exists, subfolders

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

_ARROW = {T.IntegerType(): pa.int32(), T.LongType(): pa.int64(), T.StringType(): pa.string(), T.TimestampType(): pa.timestamp("us", "UTC")}
AUDIT_ARROW = pa.schema([(f.name, _ARROW[f.dataType]) for f in AUDIT_SCHEMA])

# Segment kinds recorded in the audit log.
VERSION = "version"  # a full copy of the table; starts a new list of segments
SEGMENT = "segment"  # an extra folder that belongs to the table from now on
PARTITIONS = "partitions"  # a folder whose partitions take the place of the same ones in earlier folders
CHANGES = "changes"  # a folder of merged rows, and of the keys whose rows in earlier folders they replace
RETIRED = "retired"  # a folder that no longer belongs to the table, as others hold all its partitions
DROPPED = "dropped"  # the table has no contents until it is created anew
EXPIRED = "expired"  # only the latest versions (as many as rows_written says) can still be read

ROWS, KEYS = "rows", "keys"  # the two parts of a CHANGES folder

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows whose partition column is NULL

_made: set[str] = set()  # folders that this process wrote, the only ones that are ever deleted


class Lakehouse:
    """Tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[dict] = []
        if path_exists(spark, self.audit_path):
            self._log = [r.asDict() for r in spark.read.parquet(self.audit_path).orderBy("seq").collect()]

    # ------------------------------------------------------------ paths

    @property
    def audit_path(self) -> str:
        return f"{self.root}/_audit_log"

    def _next_version(self, table: str) -> int:
        return sum(1 for r in self._log if r["table_name"] == table and r["kind"] == VERSION) + 1

    def version_path(self, table: str, version: int) -> str:
        """A new folder for a version; the suffix keeps a retry clear of a failed attempt's leftovers."""
        return f"{self.root}/{table}/v{version:04d}-{uuid.uuid4().hex[:8]}"

    def segment_path(self, table: str, name: str) -> str:
        return f"{self.root}/{table}/{name}"

    # ------------------------------------------------------------ state

    def versions(self, table: str) -> list[str]:
        """Folders of the table's full versions, oldest first."""
        return [r["path"] for r in self._log if r["table_name"] == table and r["kind"] == VERSION]

    def segments(self, table: str, log: list[dict] | None = None) -> list[str]:
        """Folders that make up the table's contents (as of the given log prefix)."""
        found: list[str] = []
        for r in self._log if log is None else log:
            if r["table_name"] != table:
                continue
            if r["kind"] == VERSION:
                found = [r["path"]]
            elif r["kind"] == DROPPED:
                found = []
            elif r["kind"] == RETIRED:
                found.remove(r["path"])
            elif r["kind"] in (SEGMENT, PARTITIONS, CHANGES) and r["path"] not in found:
                found.append(r["path"])
        return found

    def tables(self) -> list[str]:
        """Names of all tables that have contents."""
        return [t for t in sorted({r["table_name"] for r in self._log}) if self.exists(t)]

    def exists(self, table: str) -> bool:
        return bool(self.segments(table))

    def read(self, table: str) -> DataFrame:
        """The table's current contents."""
        parts = self.segments(table)
        if not parts:
            raise KeyError(f"table {table!r} has not been written under {self.root}")
        return self._union(parts)

    def read_appended(self, table: str, after: int) -> DataFrame | None:
        """What was written to the table after the audit row of that number; None if nothing was."""
        parts = [r["path"] for r in self._log if r["seq"] > after and r["path"] in self.segments(table)]
        return self._union(parts) if parts else None

    def last_write(self, table: str, operation: str) -> int:
        """Number of the table's latest audit row of this operation, 0 without one."""
        return max((r["seq"] for r in self._log if (r["table_name"], r["operation"]) == (table, operation)), default=0)

    def _replaced(self, parts: list[str]) -> list[str | None]:
        """Per folder, a condition that leaves out the partitions that later folders hold anew."""
        partial = {r["path"] for r in self._log if r["kind"] == PARTITIONS}
        conditions, gone = [], {}
        for path in reversed(parts):
            tests = [f"coalesce(cast(`{column}` as string), '{NO_VALUE}') not in ({', '.join(map(repr, sorted(values)))})" for column, values in gone.items()]
            conditions.append(" and ".join(tests) or None)
            if path in partial:
                for column, value in (name.split("=", 1) for name in subfolders(self.spark, path) if "=" in name):
                    gone.setdefault(column, set()).add(unquote(value))
        return conditions[::-1]

    def _merged(self) -> set[str]:
        """Folders that hold merged rows beside their keys."""
        return {r["path"] for r in self._log if r["kind"] == CHANGES}

    def _union(self, parts: list[str]) -> DataFrame:
        """The rows of all folders but replaced partitions and rows."""
        merged, out = self._merged(), None
        folders = [f"{path}/{ROWS}" if path in merged else path for path in parts]
        schema = self.spark.read.parquet(folders[0]).schema
        for path, folder, condition in zip(parts, folders, self._replaced(parts), strict=True):
            # Later folders may be empty stream sinks: read them with the table's schema.
            rows = self.spark.read.schema(schema).parquet(folder).select(*schema.names)
            rows = rows if condition is None else rows.where(condition)
            if out is not None and path in merged:
                keys = self.spark.read.parquet(f"{path}/{KEYS}")
                out = out.join(keys, keys.columns, "left_anti").select(*schema.names)
            out = rows if out is None else out.union(rows)
        return out

    def publish_views(self, database: str) -> list[str]:
        """Expose every table as a persistent view ``<database>.<table>`` for SQL users.

        Each segment folder is registered as a catalog table with the table's
        schema (an empty stream sink then reads as no rows), and the view is the
        UNION ALL of those without replaced rows, so SQL sees exactly what :meth:`read` returns.
        Re-publishing after later writes points the views at the new segments.
        """
        published, merged = [], self._merged()
        tables = sorted({r["table_name"] for r in self._log})
        for table in tables:
            parts = self.segments(table)
            if not parts:
                continue
            schema = self.spark.read.parquet(parts[0]).schema
            columns = ", ".join(f"`{c}`" for c in schema.names)
            query = ""
            for i, (path, condition) in enumerate(zip(parts, self._replaced(parts), strict=True)):
                segment = f"{database}.`_{table}_segment_{i}`"
                if path in merged:
                    keys = f"{database}.`_{table}_keys_{i}`"
                    names = self._register(keys, f"{path}/{KEYS}").names
                    same = " AND ".join(f"k.`{name}` = t.`{name}`" for name in names)
                    query = f"SELECT {columns} FROM ({query}) t WHERE NOT EXISTS (SELECT 1 FROM {keys} k WHERE {same})"
                self._register(segment, f"{path}/{ROWS}" if path in merged else path, schema)
                query += (" UNION ALL " if query else "") + f"SELECT {columns} FROM {segment}" + (f" WHERE {condition}" if condition else "")
            self.spark.sql(f"CREATE OR REPLACE VIEW {database}.`{table}` AS {query}")
            published.append(f"{database}.{table}")
        return published

    def _register(self, name: str, path: str, schema: T.StructType | None = None) -> T.StructType:
        """Make the catalog's table ``name`` read ``path``; returns its schema, by default that of the files."""
        schema = schema or self.spark.read.parquet(path).schema
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.catalog.createTable(name.replace("`", ""), path=path, source="parquet", schema=schema)
        return schema

    def snapshot(self, table: str, versions_back: int = 1) -> DataFrame:
        """The table as it was before its latest rewrites (1 = just before the current version)."""
        marks = [i for i, r in enumerate(self._log) if r["table_name"] == table and r["kind"] == VERSION]
        if len(marks) <= versions_back:
            raise KeyError(f"table {table!r} keeps no version {versions_back} back")
        parts = self.segments(table, self._log[: marks[-versions_back]])
        if not [v for v in self.history(table) if v["seq"] <= self._log[marks[-versions_back] - 1]["seq"]][-1]["readable"]:
            raise KeyError(f"table {table!r}: the version {versions_back} back has expired")
        if not all(path_exists(self.spark, p) for p in parts):
            raise KeyError(f"table {table!r}: the version {versions_back} back was deleted")
        return self._union(parts)

    def history(self, table: str) -> list[dict]:
        """Every write to ``table``, each of which made a version of it (from 1), and whether that is still readable."""
        found: list[dict] = []
        for r in self._log:
            if r["table_name"] == table and r["kind"] == EXPIRED:
                for version in found[: -r["rows_written"]]:
                    version["readable"] = False
            elif r["table_name"] == table and r["kind"] != RETIRED:
                found.append({"version": len(found) + 1, "seq": r["seq"], "operation": r["operation"], "readable": r["kind"] != DROPPED})
        return found

    def read_version(self, table: str, version: int) -> DataFrame:
        """The table as the write of that number (see :meth:`history`) left it."""
        wanted = self.history(table)[version - 1]
        if not wanted["readable"]:
            raise KeyError(f"table {table!r}: version {version} has expired")
        return self._union(self.segments(table, self._log[: wanted["seq"]]))

    def writes(self) -> int:
        """Number of writes recorded in the audit log."""
        return len(self._log)

    def audit_log(self) -> DataFrame:
        return self.spark.read.parquet(self.audit_path)

    # ------------------------------------------------------------ writes

    def _record(self, table: str, operation: str, rows: int, path: str, kind: str) -> None:
        self._record_all(table, operation, [(rows, path, kind)])

    def _record_all(self, table: str, operation: str, entries: list[tuple[int, str, str]]) -> None:
        """Add audit rows (rows written, path, kind) that take effect together."""
        common = {"table_name": table, "operation": operation, "written_at": datetime.now(timezone.utc)}
        rows = [
            {"seq": seq, "rows_written": int(rows), "path": path, "kind": kind, **common}
            for seq, (rows, path, kind) in enumerate(entries, len(self._log) + 1)
        ]
        table = pa.Table.from_pylist(rows, schema=AUDIT_ARROW)  # needs no Python workers
        self.spark.createDataFrame(table, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.audit_path)
        self._log += rows

    def _write(self, df: DataFrame, path: str, mode: str, partition_by, measures=(), drop=(), arranged=False) -> tuple[int, dict]:
        """Write ``df`` and return (rows written, observed measures) without a second pass over it.

        Rows for partitions are dealt to tasks here, unless ``df`` has them ``arranged`` already.
        """
        obs = Observation()
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *measures)
        if drop:
            observed = observed.drop(*drop)
        if partition_by and not arranged:
            # Let adaptive execution split hot partition values and merge small ones before writing.
            observed = observed.hint("rebalance", *partition_by)
        _made.add(path)
        writer = observed.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        try:
            got = dict(obs.get)
        except Exception:
            # An input that turns out empty is planned away together with its
            # observation; count what was written instead (Parquet footers).
            written = self.spark.read.schema(observed.schema).parquet(path).count()
            if written:
                raise
            got = {"rows": 0}
        return int(got.get("rows") or 0), got

    def replace(self, table: str, df: DataFrame, operation: str = "replace", partition_by=None) -> int:
        """Write ``df`` as a new version of ``table`` and make it current. Returns rows written."""
        path = self.version_path(table, self._next_version(table))
        rows, _ = self._write(df, path, "errorifexists", partition_by)
        self._record(table, operation, rows, path, VERSION)
        return rows

    def create(self, table: str, schema: T.StructType) -> None:
        """Make ``table`` an empty table with these columns, whatever it held before."""
        self.replace(table, self.spark.createDataFrame([], schema), operation="create")

    def drop(self, table: str, if_exists: bool = False) -> list[str]:
        """Take ``table`` out of use and delete its data; see :meth:`delete_unused` for what stays."""
        if self.exists(table):
            self._record(table, "drop", 0, self.segment_path(table, ""), DROPPED)
            return self.delete_unused(table)
        if not if_exists:
            raise KeyError(f"table {table!r} has not been written under {self.root}")
        return []

    def delete_unused(self, table: str) -> list[str]:
        """Delete all data of ``table`` but its current contents. Earlier versions cannot be read any more.

        Only folders that this process wrote are deleted. Returns those of earlier runs that still
        exist, for whoever looks after the storage to remove.
        """
        current = self.segments(table)
        recorded = {r["path"] for r in self._log if r["table_name"] == table and r["kind"] != DROPPED}
        unused = [p for p in sorted(recorded) if p not in current and path_exists(self.spark, p)]
        for path in _made.intersection(unused):
            delete_folder(self.spark, path)
        return [p for p in unused if p not in _made]

    def expire_versions(self, table: str, keep: int = 1) -> list[str]:
        """Make all but the latest ``keep`` versions of ``table`` unreadable, and delete what only they need.

        Versions expire whoever wrote them. Of the folders, only those that this process wrote are
        deleted; the others are returned, for whoever looks after the storage to remove.
        """
        if keep < 1:
            raise ValueError("the current version cannot expire")
        if any(v["readable"] for v in self.history(table)[:-keep]):
            self._record(table, "expire", keep, self.segment_path(table, ""), EXPIRED)
        needed = {p for v in self.history(table) if v["readable"] for p in self.segments(table, self._log[: v["seq"]])}
        stored = {self.segment_path(table, name) for name in self._stored(table)}
        unused = sorted(stored - needed)
        for path in _made.intersection(unused):
            delete_folder(self.spark, path)
        return [p for p in unused if p not in _made]

    def _stored(self, table: str) -> list[str]:
        """Names of all data folders of ``table``, also those that stopped writes left behind."""
        return [name for name in subfolders(self.spark, self.segment_path(table, "")) if re.match(r"(v|a|p|c)\d+-", name)]

    def append_batch(self, table: str, df: DataFrame, stream: str, batch: int, operation: str = "append") -> int:
        """Append a stream's micro-batch exactly once. Returns rows added.

        The batch becomes part of the table with its audit row. A batch that is run again
        after its row was recorded adds nothing; one that stopped before that is written anew,
        and what the first attempt left behind never belongs to the table.
        """
        folder = self.segment_path(table, f"stream-{stream}/batch-{batch:08d}-")
        if any(r["path"].startswith(folder) for r in self._log):
            return 0
        path = folder + uuid.uuid4().hex[:8]
        rows, _ = self._write(df, path, "errorifexists", None)
        if rows:
            self._record(table, operation, rows, path, SEGMENT if self.exists(table) else VERSION)
        return rows

    def append(self, table: str, df: DataFrame, operation: str = "append", partition_by=None, skip_empty: bool = False, arranged: bool = False) -> int:
        """Append ``df`` to ``table`` (creating the table if absent). Returns rows written.

        With ``skip_empty``, appending no rows to an existing table leaves no trace. Each task
        writes its rows as they are, without a shuffle, if ``df`` is ``arranged`` by partition.

        The rows go to a new segment folder that becomes part of the table only
        when its audit row is recorded, so an append that fails at any point,
        and is run again, never leaves its rows in the table twice.
        """
        if not self.exists(table):
            path = self.version_path(table, self._next_version(table))
            rows, _ = self._write(df, path, "errorifexists", partition_by, arranged=arranged)
            self._record(table, operation, rows, path, VERSION)
            return rows
        path = self.segment_path(table, f"a{len(self._log) + 1:05d}-{uuid.uuid4().hex[:8]}")
        rows, _ = self._write(df, path, "errorifexists", partition_by, arranged=arranged)
        if rows or not skip_empty:
            self._record(table, operation, rows, path, SEGMENT)
        return rows

    def replace_partitions(self, table: str, df: DataFrame, partition_by: list[str], operation: str = "merge", changed: int | None = None) -> int:
        """Put the partitions that ``df`` holds in the place of those in ``table``; all others keep their files.

        ``df`` must hold all rows of its partitions. Returns rows written; the audit row says ``changed`` instead if given.
        """
        path = self.segment_path(table, f"p{len(self._log) + 1:05d}-{uuid.uuid4().hex[:8]}")
        rows, _ = self._write(df, path, "errorifexists", partition_by)
        if rows:
            self._record(table, operation, rows if changed is None else changed, path, PARTITIONS)
        return rows

    def rewrite_merged(self, table: str, merged: DataFrame, action_column: str, counts, skip_unchanged: bool = False) -> int:
        """Write a merge result as a new version; the audit row counts inserted plus updated rows.

        With ``skip_unchanged``, a merge that inserts and updates nothing leaves the table as it is.
        """
        path = self.version_path(table, self._next_version(table))
        _, got = self._write(merged, path, "errorifexists", None, counts, [action_column])
        changed = int(got.get("inserted") or 0) + int(got.get("updated") or 0)
        if changed or not skip_unchanged:
            self._record(table, "merge", changed, path, VERSION)
        return changed

    def pending_merges(self, table: str) -> int:
        """Number of merges that readers of ``table`` still apply."""
        return len(self._merged().intersection(self.segments(table)))

    def merge_touched(self, table: str, touched: DataFrame, keys: DataFrame, action_column: str, counts, skip_unchanged: bool = False) -> int:
        """Put ``touched`` in the place of all rows that have one of ``keys``; no file of the table is rewritten.

        The audit row counts inserted plus updated rows, as for :meth:`rewrite_merged`.
        """
        path = self.segment_path(table, f"c{len(self._log) + 1:05d}-{uuid.uuid4().hex[:8]}")
        _made.add(path)
        _, got = self._write(touched, f"{path}/{ROWS}", "errorifexists", None, counts, [action_column])
        changed = int(got.get("inserted") or 0) + int(got.get("updated") or 0)
        if changed or not skip_unchanged:
            keys.write.parquet(f"{path}/{KEYS}")
            self._record(table, "merge", changed, path, CHANGES)
        return changed

    def compact_partitions(self, table: str, df: DataFrame, column: str, retired: list[str]) -> int:
        """Put ``df``, arranged into few files, in the place of its partitions; ``retired`` folders hold no others. Returns rows written."""
        path = self.segment_path(table, f"p{len(self._log) + 1:05d}-{uuid.uuid4().hex[:8]}")
        rows, _ = self._write(df, path, "errorifexists", [column], arranged=True)
        self._record_all(table, "compact", [*((0, folder, RETIRED) for folder in retired), (rows, path, PARTITIONS)])
        return rows

    def compacted(self, table: str) -> list[str]:
        """Folders of the table that compactions wrote."""
        current = self.segments(table)
        return [r["path"] for r in self._log if r["operation"] == "compact" and r["kind"] == PARTITIONS and r["path"] in current]

    def delete_partitions(self, folder: str, names: list[str]) -> list[str]:
        """Delete partitions (``column=value``) of ``folder`` that later folders replaced; returns those of earlier runs, which stay."""
        paths = [f"{folder}/{name}" for name in names]
        if folder not in _made:
            return paths
        for path in paths:
            delete_folder(self.spark, path)
        return []
