"""Jobs over a folder of Parquet tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and composes operators into one lazy plan.
Jobs with side outputs write them under the session's shared folder first.
Where a job's result can be stated in SQL, its module carries that SQL as a
constant (DuckDB dialect, tables as views of the same names); the test suite
checks the job against it.
"""
