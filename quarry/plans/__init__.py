"""Jobs over named tables.

Every job is a function ``(spark, data_dir, ...) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``) and returns
its result lazily, or, for jobs that write tables, the written result read
back.  Where plain SQL can state a job's result, the module keeps that SQL
beside the job as a constant named ``<JOB>_SQL`` (DuckDB dialect, over views
named like the tables); the tests compare the two.
"""
