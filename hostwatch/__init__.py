"""hostwatch: host-telemetry analytics on Apache Spark.

Ingest CPU, memory, disk and network readings, derive reset-safe counter deltas, clean the series,
score it with an Isolation Forest fitted on Spark, explain every score, and report health, coverage
and diagnostics for one host or a fleet. Runnable jobs live in :mod:`hostwatch.plans.jobs`.
"""

__version__ = "0.1.0"
