"""Streaming alerts: every high-risk anomaly among raw readings, explained, as they arrive.

Each micro-batch runs the batch ingest, so a host's counters go on from the stored rows and a busy host is
spread over tasks. The batch's readings are then taken from the metrics table, scored with the stored model and
appended to the alerts. If a batch is repeated, after a failure or because its readings were
delivered again, its rows are in the table already and so are its alerts; only what is missing is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.operators.explain import add_interpretation
from hostwatch.plans.ingest import ingest_raw_readings
from hostwatch.plans.training import StoredModel
from hostwatch.sources import store
from hostwatch.streaming.ingest import read_parquet_stream

ALERTS = "id bigint, host string, timestamp timestamp_ntz, anomaly_score double, top_driver string, explanation string"


def high_risk(rows: DataFrame, model: StoredModel, cut: float = S.STRONG_CUT) -> DataFrame:
    """Rows whose score by the stored model is at least ``cut``, with the features that drove it."""
    scored = model.score(rows).where(F.col("anomaly_score") >= cut)
    return add_interpretation(scored).select("id", "host", "timestamp", "anomaly_score", "top_driver", "explanation")


def raise_alerts(readings: DataFrame, metrics_path: str, alerts_path: str, model: StoredModel, cut: float = S.STRONG_CUT) -> None:
    """Ingest raw readings and append the alerts that they call for and that aren't there yet."""
    spark = readings.sparkSession
    ids = readings.select("id").distinct()
    span = ids.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    if span["lo"] is None:
        return
    ingest_raw_readings(spark, readings, metrics_path)
    here = F.col("id").between(span["lo"], span["hi"])
    rows = store.read_metrics_table(spark, metrics_path).where(here).join(ids, "id", "left_semi")
    raised = spark.read.schema(ALERTS).parquet(alerts_path).where(here).select("id")
    high_risk(rows, model, cut).join(raised, "id", "left_anti").write.mode("append").parquet(alerts_path)


def start_alerts(spark: SparkSession, folder: str, metrics_path: str, alerts_path: str, checkpoint: str,
                 scaler: DataFrame, nodes: DataFrame, params: DataFrame, cut: float = S.STRONG_CUT, pattern: str | None = None,
                 files_per_trigger: int | None = None, available_now: bool = True):
    """Watch the raw-reading files arriving in ``folder`` and append alerts to ``alerts_path``."""
    model = StoredModel(scaler, nodes, params)
    spark.createDataFrame([], ALERTS).write.mode("ignore").parquet(alerts_path)
    stream = read_parquet_stream(spark, S.RAW_READINGS, folder, pattern, files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _: raise_alerts(batch, metrics_path, alerts_path, model, cut))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
