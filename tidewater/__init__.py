"""tidewater: ELT and clickstream analytics for an online shop, as Spark jobs.

Modules
-------
schemas     table schemas and the fixed value lists that reports pivot on
session     shared workspace folders and input-table access
lakehouse   versioned Parquet tables with a load audit log
functions/  column expressions (time, arrays, text, JSON, masking)
sources/    readers and writers for files, exports and JDBC databases
operators/  dedupe, merge, data-quality checks, reshaping
plans/      the reports and load jobs, each a function of (spark, source_dir)
streaming/  Structured Streaming versions of the raw-event loads
"""

__version__ = "0.1.0"
