"""Reports and load jobs.

Each module holds DataFrame builders (``DataFrame -> DataFrame``) and, for each
report, a job function ``run_<report>(spark, source_dir, ...)`` that reads the
shop's tables from ``source_dir`` and returns the report as a lazy DataFrame.
"""
