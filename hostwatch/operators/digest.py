"""One line per host and day with trouble, instead of one alert after another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.operators.ordered import DEFAULT_ROWS_PER_BUCKET, range_bucket, with_previous
from hostwatch.operators.series import collection_gaps
from hostwatch.operators.shifts import level_shifts


def reboots(metrics: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """(host, timestamp) of the readings whose uptime is below that of the host's previous reading in arrival order."""
    rows = metrics.select("id", "host", "timestamp", "uptime_seconds")
    rows = with_previous(rows, ("host",), [F.col("id")], range_bucket(rows, F.col("id"), rows_per_bucket), ["uptime_seconds"], prefix="_prev_")
    return rows.where(F.col("uptime_seconds") < F.col("_prev_uptime_seconds")).select("host", "timestamp")


def alert_digest(metrics: DataFrame, results: DataFrame, cut: float = S.STRONG_CUT, gap_minutes: float = S.GAP_LIMIT_MINUTES) -> DataFrame:
    """Per host and day with alerts: how many there were, the worst one, and what else happened to the host that day.

    Alerts are flagged readings with a score of at least ``cut`` and silences of more than ``gap_minutes``, which count on the day on
    which they ended. ``peak_id`` and ``top_driver`` belong to the flagged reading with the highest score, the smallest id first.
    ``reboots`` counts falls of the uptime, and ``level_shifts`` lists the shifts of CPU, memory and disk use that were detected that
    day, such as "cpu_percent up"; days with nothing but these are left out, as are events without a valid time.
    """
    score = F.col("anomaly_score")
    anomalies = results.where((F.col("is_anomaly") == 1) & (score >= cut)).select(
        "host", "timestamp", F.struct(score.alias("score"), (-F.col("id")).alias("order"), "top_driver").alias("anomaly"))
    silences = collection_gaps(metrics, gap_minutes, keys=("host",)).select("host", "timestamp", "gap_minutes")
    shifts = level_shifts(metrics).select("host", F.col("detected_at").alias("timestamp"), F.concat_ws(" ", "metric", "direction").alias("shift"))
    events = anomalies
    for more in (silences, reboots(metrics).withColumn("reboot", F.lit(True)), shifts):
        events = events.unionByName(more, allowMissingColumns=True)
    days = events.where("timestamp IS NOT NULL").groupBy("host", F.to_date("timestamp").alias("day")).agg(
        F.count("anomaly").alias("anomalies"), F.max("anomaly").alias("peak"), F.count("gap_minutes").alias("silences"),
        F.coalesce(F.sum("gap_minutes"), F.lit(0.0)).alias("silent_minutes"), F.count("reboot").alias("reboots"),
        F.array_join(F.array_sort(F.collect_set("shift")), ", ").alias("level_shifts"))
    return days.where("anomalies > 0 OR silences > 0").select(
        "host", "day", "anomalies", F.col("peak.score").alias("peak_score"), (-F.col("peak.order")).alias("peak_id"), "peak.top_driver",
        "silences", "silent_minutes", "reboots", "level_shifts")
