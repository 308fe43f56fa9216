"""Entry points: each job takes ``(spark, data_dir)``, reads the tables under ``data_dir`` and runs.

Jobs that write publish their tables in a fresh store under the session's shared folder
(``spark.checkpoint.dir``) and return the published result. Where a job's result can be stated in
SQL, the module holds that SQL as a constant beside the job; the tests run it on DuckDB over the
same tables and compare.
"""
