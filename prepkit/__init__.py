"""prepkit: data preparation and statistics as composable Spark DataFrame jobs.

Subpackages:

- ``sources``   reading tables and CSV exports, loading named tables, views.
- ``functions`` column expressions and distribution tail probabilities.
- ``operators`` DataFrame-to-DataFrame building blocks: cleaning, smoothing,
  scaling, statistics, sampling, discretisation, wavelets and models.
- ``plans``     end-to-end jobs over the workload tables, one module per domain.
- ``streaming`` Structured Streaming jobs with restartable, exactly-once sinks.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
