"""Batch jobs: each reads the named tables under a base folder and returns its result.

Every job is ``job(spark, base_dir, **params) -> DataFrame``. Where the result
can be stated in plain SQL, the statement sits beside the job as a constant
ending in ``_SQL``; it runs on DuckDB over the same tables (registered as views
under their names) and is the independent check of the Spark plan.
"""
