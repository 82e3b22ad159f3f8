"""End-to-end jobs over the workload tables, one module per domain.

Every job is a function ``(spark, base) -> DataFrame`` that reads the tables
stored under ``base``. Where SQL can state a job's result, the reference SQL
(DuckDB dialect) is a constant next to the job.
"""
