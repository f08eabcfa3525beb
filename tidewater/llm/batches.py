"""Run a function over Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Rows of a batch at most. Spark's own limit is for rows of a few numbers; texts of that many rows would
#: fill an executor's memory outside the heap several times over.
BATCH_ROWS = 1_000

_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """`rows.mapInArrow(function, schema)`, with the session's batches limited to BATCH_ROWS rows."""
    settings = rows.sparkSession.conf
    if not 0 < int(settings.get(_SETTING)) <= BATCH_ROWS:
        settings.set(_SETTING, BATCH_ROWS)
    return rows.mapInArrow(function, schema)
