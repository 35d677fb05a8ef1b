"""Streaming scoring: each arriving reading scored with the stored scaler and forest.

Scoring is stateless and row-local, so a micro-batch is a map over Arrow batches and the results
append to a Parquet sink whose checkpoint makes restarts exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostwatch import schema as S
from hostwatch.plans.training import score_with_model
from hostwatch.sources.tables import typed_metrics
from hostwatch.streaming.ingest import read_parquet_stream


def score_stream(metrics_stream: DataFrame, scaler: DataFrame, nodes: DataFrame, params: DataFrame) -> DataFrame:
    """(id, anomaly_score, is_anomaly) for each streamed reading with all six features present."""
    typed = typed_metrics(metrics_stream)
    return score_with_model(typed, scaler, nodes, params).select("id", "anomaly_score", "is_anomaly")


def start_scoring(spark: SparkSession, folder: str, scaler: DataFrame, nodes: DataFrame, params: DataFrame,
                  sink: str, checkpoint: str, pattern: str | None = None, files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Score stored-reading files arriving in ``folder`` and append (id, score, flag) to ``sink``."""
    stream = read_parquet_stream(spark, S.METRICS_STORED, folder, pattern, files_per_trigger)
    scores = score_stream(stream, scaler, nodes, params)
    writer = scores.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)
