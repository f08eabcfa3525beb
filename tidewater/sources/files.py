"""File readers and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files in a folder, types inferred (columns come out in name order)."""
    return spark.read.json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files under ``path``, in column ``value``."""
    return spark.read.text(path)


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """CSV with no options: comma-separated, no header, every column a string (_c0, _c1, ...).

    The line with the most commas sets the number of columns. Spark itself would take it from the
    first line and leave out what longer lines hold beyond it.
    """
    commas = F.length("value") - F.length(F.replace("value", F.lit(",")))
    most = spark.read.text(path).agg(F.max(commas)).first()[0] or 0
    return spark.read.schema(", ".join(f"_c{i} string" for i in range(most + 1))).csv(path)


def file_listing(spark: SparkSession, path: str) -> DataFrame:
    """Every data file under ``path`` with its folder, size and modification time, plus folder counts.

    The listing is a ``binaryFile`` scan that never reads file contents (the
    column is pruned), run by the executors, so a landing folder with millions
    of files is listed in parallel. Hidden files (``_*``, ``.*``) are skipped,
    as every Spark reader skips them.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    root = path.rstrip("/")
    relative = F.regexp_replace(F.col("path"), r"^(file:)?/*", "/")
    base = F.regexp_replace(F.lit(root), r"^(file:)?/*", "/")
    rel = F.substring(relative, F.length(base) + 2, 1 << 30)
    folder = F.regexp_extract(rel, r"^(.*)/[^/]*$", 1)
    listed = files.select(
        "path",
        folder.alias("folder"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    per_folder = listed.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files_in_folder"), F.sum("size_bytes").alias("folder_bytes")
    )
    return listed.join(per_folder, "folder", "inner").select(
        "path", "folder", "size_bytes", "modified_at", "files_in_folder", "folder_bytes",
        (F.col("folder").contains("=")).alias("is_partition_folder"),
    )


def read_json_declared(spark: SparkSession, path: str, schema) -> DataFrame:
    """JSON-lines files read with declared types; a BINARY field decodes its base64 text to bytes."""
    return spark.read.schema(schema).json(path)


def file_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Every data file under ``path`` with its size and the SHA-256 of its bytes.

    Reads the files' contents on the executors (``binaryFile``), one row per
    file, so each file's bytes are held by one task at a time.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", F.col("length").alias("size_bytes"), F.sha2("content", 256).alias("sha256"))
    )
