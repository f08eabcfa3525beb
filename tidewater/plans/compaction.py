"""Merge the many small files that frequent appends leave in a partitioned table."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.lakehouse import NO_VALUE, Lakehouse

FILE_BYTES = 128 * 1024 * 1024


def _value(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(NO_VALUE))


def partition_files(lh: Lakehouse, table: str) -> DataFrame:
    """(folder, partition, files, bytes) for each write and partition of the table, replaced ones included."""
    files = lh.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(lh.segments(table)).select("path", "length")
    place = [F.regexp_extract("path", r"/([^/]+)/([^/]+=[^/]*)/[^/]+$", i) for i in (1, 2)]
    return files.groupBy(place[0].alias("folder"), place[1].alias("partition")).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def compact(lh: Lakehouse, table: str, column: str, file_bytes: int = FILE_BYTES, stored: DataFrame | None = None) -> list[str]:
    """Rewrite the partitions of ``table`` by ``column`` that have more files than their size needs; rows stay as they are.

    The new files take the place of the old ones all at once, when everything is written, so a stopped run
    leaves the table as it was. Replaced files are deleted and earlier versions expire. Only files that
    this process wrote can be deleted: folders with others are returned. A partition that was compacted
    is left alone until something is appended to it. A caller that has the :func:`partition_files` of the
    table already passes them as ``stored``.
    """
    folders = {path.rsplit("/", 1)[1]: path for path in lh.segments(table)}
    done = {path.rsplit("/", 1)[1] for path in lh.compacted(table)}
    held: dict[str, list] = {}  # one entry for each partition of each write, as the audit log has
    for row in (partition_files(lh, table) if stored is None else stored).collect():
        held.setdefault(row.partition, []).append(row)
    crowded = {}
    for name, parts in held.items():
        needed = -(-sum(p.bytes for p in parts) // file_bytes)
        if sum(p.files for p in parts) > needed and not (len(parts) == 1 and parts[0].folder in done):
            crowded[name] = needed
    if not crowded:
        return []
    slots, first = [], 0
    for name, needed in crowded.items():
        slots.append((unquote(name.split("=", 1)[1]), first, needed))
        first += needed
    rows = lh.read(table)
    files = F.broadcast(lh.spark.createDataFrame(slots, "_value string, _first int, _files int"))
    number = (F.col("_first") + F.pmod(F.xxhash64(*rows.columns), "_files")).cast("int")
    arranged = rows.join(files, _value(column) == F.col("_value")).repartitionById(first, number).select(*rows.columns)

    left = {folder: [name for name, parts in held.items() if name not in crowded and any(p.folder == folder for p in parts)] for folder in folders}
    lh.compact_partitions(table, arranged, column, [folders[f] for f, names in left.items() if not names])
    remaining = lh.expire_versions(table)
    for folder in (f for f, names in left.items() if names):
        remaining += lh.delete_partitions(folders[folder], [name for name in crowded if any(p.folder == folder for p in held[name])])
    return remaining


def compact_and_report(lh: Lakehouse, table: str, column: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Compact ``table``; returns the writes before, and the rows and files after, of each value of its partition column."""
    name = F.replace(F.substring_index("partition", "=", -1), F.lit("+"), F.lit("%2B"))  # url_decode takes a plus for a space
    value = F.url_decode(name).alias("_value")
    stored = partition_files(lh, table).checkpoint()
    writes = stored.groupBy(value).agg(F.count("*").alias("appends")).checkpoint()
    compact(lh, table, column, file_bytes, stored)
    files = partition_files(lh, table).groupBy(value).agg(F.sum("files").alias("num_files"))
    rows = lh.read(table).groupBy(column).agg(F.count("*").alias("num_rows")).withColumn("_value", _value(column))
    return rows.join(writes, "_value").join(files, "_value").select(column, "appends", "num_rows", "num_files")
