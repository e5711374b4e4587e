"""Named queries: functions that take ``(spark, data_dir)`` and run a job or report on a directory of tables.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data read back from
it. Each ``*_sql`` module reimplements the matching module's queries in DuckDB SQL, as an independent check.
"""
