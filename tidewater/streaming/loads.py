"""Streaming versions of the loads, exactly once across restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.lakehouse import Lakehouse
from tidewater.plans.loads import EVENTS_CLEAN, EVENTS_RAW, EVENTS_SET_ASIDE, ORDERS, event_payloads, keyed, new_events, raw_events, unkeyed
from tidewater.operators.dedupe import greatest_record_per_key
from tidewater.schemas import EVENT_KEY, ORDER, RAW_RECORD


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """New files in ``folder`` as a stream, or in the files and folders there whose names match ``pattern``.

    Files load whatever their age: copies often keep the times of their originals, and Spark
    would skip those a week older than the newest file.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{folder}/{pattern}" if pattern else folder)


def run_batches(stream: DataFrame, checkpoint: str, load: Callable[[DataFrame, int], int]) -> int:
    """Hand the available input to ``load`` in micro-batches; returns the sum of what it returns."""
    loaded = []
    query = (
        stream.writeStream.foreachBatch(lambda batch, number: loaded.append(load(batch, number)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sum(loaded)


def ingest_new_files(lh: Lakehouse, table: str, stream: DataFrame, name: str = "incoming") -> int:
    """Load files of ``stream`` not loaded before into ``table``; a rerun adds nothing. Returns rows added.

    Files are tracked by the stream's checkpoint, not rows, so repeated rows in
    new files are kept. Each micro-batch is a segment of its own, recorded once.
    """
    rows = run_batches(
        stream, lh.segment_path(table, f"_checkpoint-{name}"), lambda batch, number: lh.append_batch(table, batch, name, number)
    )
    if not lh.exists(table):
        lh.create(table, stream.schema)
    return rows


def ingest_new_orders(lh: Lakehouse, folder: str, pattern: str | None = None) -> int:
    """Incrementally load order files from a landing folder into the orders table."""
    return ingest_new_files(lh, ORDERS, file_stream(lh.spark, folder, ORDER, pattern), "orders")


def stream_raw_events(lh: Lakehouse, records: DataFrame) -> int:
    """Land a stream of message records in the raw events table with their arrival date."""
    return ingest_new_files(lh, EVENTS_RAW, raw_events(records), "raw")


def stream_promote_events(lh: Lakehouse, records: DataFrame, name: str = "promote") -> int:
    """Promote a stream of raw records into the clean events table, exactly once. Returns rows inserted.

    Each micro-batch is parsed, payloads without a key go to a set-aside table,
    and the rest is deduplicated and matched against the clean events table.
    That holds recorded batches only, so a batch that is run again after a stop is
    never matched against its own first attempt.
    """

    def promote_batch(batch: DataFrame, number: int) -> int:
        payloads = event_payloads(batch)
        lh.append_batch(EVENTS_SET_ASIDE, unkeyed(payloads), name, number)
        fresh = new_events(lh.read(EVENTS_CLEAN), greatest_record_per_key(keyed(payloads), EVENT_KEY))
        return lh.append_batch(EVENTS_CLEAN, fresh, name, number, "merge")

    return run_batches(records, lh.segment_path(EVENTS_CLEAN, f"_checkpoint-{name}"), promote_batch)


def raw_record_stream(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """Message records arriving as Parquet files, read with the declared envelope schema."""
    return file_stream(spark, folder, RAW_RECORD, pattern)


def kafka_envelope(records: DataFrame) -> DataFrame:
    """Kafka source records in the envelope the loads expect.

    Spark's Kafka source gives ``partition`` as INT and ``timestamp`` as a
    TIMESTAMP; the raw events table keeps BIGINT partition and epoch
    milliseconds, as the file dumps do.
    """
    return records.select(
        F.col("key").cast("binary"),
        F.col("offset").cast("bigint"),
        F.col("partition").cast("bigint"),
        F.unix_millis(F.col("timestamp")).alias("timestamp"),
        F.col("topic").cast("string"),
        F.col("value").cast("binary"),
    )


def kafka_record_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Message records read from a Kafka topic (needs the Kafka connector on the cluster)."""
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return kafka_envelope(records)
