"""Named jobs over the workload's tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result.  Where the result
can be stated in SQL, a DuckDB query over the same tables (registered as
views under their table names) sits beside the job as a module constant
ending in ``_SQL``; the test suite compares the two.
"""
