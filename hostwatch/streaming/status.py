"""Streaming host status: each host's latest reading and health, kept current from raw readings.

The per-host state is Spark's own streaming aggregation: ``max_by`` over (timestamp, id), held in
the state store and checkpointed. Each micro-batch appends the hosts whose latest reading changed,
tagged with the batch id, to a Parquet table; the current status is the newest entry per host. A
late reading only changes a host if it is newer, and repeated deliveries change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.operators.series import health_status
from hostwatch.sources.tables import nan_to_null
from hostwatch.streaming.ingest import read_parquet_stream

STATUS_COLUMNS = ["host", "id", "timestamp", "status", "cpu_percent", "memory_percent", "disk_percent"]


def latest_per_host(raw_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: each host's reading with the largest (timestamp, id)."""
    d = nan_to_null(raw_stream, ["cpu_percent", "memory_percent", "disk_percent"])
    latest = d.groupBy("host").agg(F.max_by(
        F.struct("id", "timestamp", "cpu_percent", "memory_percent", "disk_percent"),
        F.struct("timestamp", "id")).alias("r"))
    return latest.select(
        "host", "r.id", "r.timestamp",
        health_status(F.col("r.cpu_percent"), F.col("r.memory_percent"), F.col("r.disk_percent")).alias("status"),
        "r.cpu_percent", "r.memory_percent", "r.disk_percent")


def start_status(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                 pattern: str | None = None, files_per_trigger: int | None = None,
                 available_now: bool = True):
    """Keep the status table at ``table_path`` current from raw-reading files in ``folder``."""
    updates = latest_per_host(read_parquet_stream(spark, S.RAW_READINGS, folder, pattern, files_per_trigger))

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table_path)

    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(append_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_status(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per host: its newest status entry."""
    t = spark.read.parquet(table_path)
    newest = t.groupBy("host").agg(F.max_by(F.struct(*STATUS_COLUMNS[1:]), F.col("batch_id")).alias("r"))
    return newest.select("host", *[F.col(f"r.{c}").alias(c) for c in STATUS_COLUMNS[1:]])
