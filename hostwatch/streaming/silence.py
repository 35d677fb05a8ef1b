"""Streaming silence alerts: one alert when a host stops reporting while the rest of the fleet goes on.

The clock is the largest time that any host has reported so far, in order of arrival. A host is silent while the clock is more
than a limit ahead of the host's own newest time. All that has to be remembered is each host's newest time, a
small table that each micro-batch replaces. Within a batch, the clock and the hosts' newest times are running
maxima over ranges of arrivals, so neither a busy host nor the fleet-wide clock needs a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.functions.timestamps import as_ntz, days_before, epoch_micros
from hostwatch.operators.ordered import DEFAULT_ROWS_PER_BUCKET, range_bucket, with_running
from hostwatch.session import staged
from hostwatch.sources import versions
from hostwatch.streaming.ingest import read_parquet_stream

ALERTS = "host string, last_timestamp timestamp_ntz, alerted_at timestamp_ntz"
NEWEST = "host string, newest timestamp_ntz"


def _with_next_record(due: DataFrame, records: DataFrame, span_micros: int) -> DataFrame:
    """Add ``alerted_at`` to rows with a time ``due``: the first of the clock's ``records`` (a column ``record``) after it."""
    both = due.withColumn("at", F.col("due")).unionByName(records.withColumn("at", F.col("record")), allowMissingColumns=True)
    both = both.withColumn("span", F.floor(epoch_micros("at") / span_micros))
    # Backwards in time, the last record seen is the next one. At the same time, the due row comes first, as it asks for a later one.
    backwards = Window.partitionBy("span").orderBy(F.desc("at"), F.col("record").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    # There is a row for each span of time, few enough for one task; where a span has no later record, the next one with any has it.
    spans = both.groupBy("span").agg(F.min("record").alias("first")).withColumn(
        "later", F.last("first", ignorenulls=True).over(Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)))
    found = both.withColumn("here", F.last("record", ignorenulls=True).over(backwards)).where("record IS NULL")
    return found.join(spans.select("span", "later"), "span").withColumn("alerted_at", F.coalesce("here", "later"))


def silences(readings: DataFrame, newest: DataFrame, limit_minutes: float = S.GAP_LIMIT_MINUTES,
             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> tuple[DataFrame, DataFrame]:
    """(alerts, each host's newest time now) after ``readings`` in order of id, where ``newest`` holds each host's time before them.

    Readings need an id, a host and a time. Copies of earlier readings change nothing.
    """
    spark = readings.sparkSession
    rows = staged(readings.groupBy("id").agg(F.min(F.struct("host", "timestamp")).alias("r")).select("id", "r.*"), "readings_by_id")
    now = newest.unionByName(rows.select("host", F.col("timestamp").alias("newest"))).groupBy("host").agg(F.max("newest").alias("newest"))
    span, clock = rows.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first(), newest.agg(F.max("newest").alias("t")).first()["t"]
    if span["lo"] is None:
        return spark.createDataFrame([], ALERTS), now
    # Each host's state comes before its readings, and an end without a time after them, so that every silence begins between two rows.
    time = F.col("timestamp")
    known = newest.select("host", F.col("newest").alias("timestamp"), F.lit(span["lo"] - 1).alias("id"), F.lit("state").alias("kind"))
    ends = now.select("host", F.lit(None).cast("timestamp_ntz").alias("timestamp"), F.lit(span["hi"] + 1).alias("id"), F.lit("end").alias("kind"))
    rows = rows.withColumn("kind", F.lit("reading")).unionByName(known).unionByName(ends)
    bucket = range_bucket(rows, F.col("id"), rows_per_bucket)
    rows = with_running(rows, (), ["id", "host"], bucket, {"clock_before": ("max", time)}, own=False)
    rows = rows.withColumn("clock", F.when(F.col("kind") == "state", as_ntz(clock) if clock else None).otherwise(F.greatest("clock_before", time)))
    # The clock never goes back, so its value at the host's previous row is also the largest so far.
    rows = with_running(rows, ("host",), ["id"], bucket, {"own_newest": ("max", time), "own_clock": ("max", F.col("clock"))}, own=False)
    due = days_before(F.col("own_newest"), -limit_minutes / 1440)
    rows = staged(rows.where("kind <> 'state'").withColumn("due", due), "readings_with_clock")

    behind = F.col("own_newest").isNull() & (F.col("clock") > days_before(time, -limit_minutes / 1440))
    first = rows.where(behind).select("host", time.alias("last_timestamp"), F.col("clock").alias("alerted_at"))
    begun = rows.where("own_clock <= due AND clock_before > due").select("host", F.col("own_newest").alias("last_timestamp"), "due")
    records = rows.where((F.col("kind") == "reading") & (F.col("clock_before").isNull() | (time > F.col("clock_before")))).select(time.alias("record"))
    later = _with_next_record(begun, records, round(limit_minutes * 60_000_000))
    return first.unionByName(later.select("host", "last_timestamp", "alerted_at")), now


def watch_batch(readings: DataFrame, batch: int, alerts_path: str, state_path: str, limit_minutes: float = S.GAP_LIMIT_MINUTES) -> None:
    """Append the alerts of a batch and remember each host's newest time. A repeated batch starts from the same state and adds nothing twice."""
    spark = readings.sparkSession
    newest, _ = versions.read_version(spark, state_path, NEWEST, below=batch)
    found, now = silences(readings.where("timestamp IS NOT NULL"), spark.createDataFrame([], NEWEST) if newest is None else newest, limit_minutes)
    raised = spark.read.schema(ALERTS).parquet(alerts_path)
    found.join(raised, ["host", "last_timestamp"], "left_anti").write.mode("append").parquet(alerts_path)
    versions.write_version(now, state_path, batch)


def start_silence_alerts(spark: SparkSession, folder: str, alerts_path: str, checkpoint: str, limit_minutes: float = S.GAP_LIMIT_MINUTES,
                         pattern: str | None = None, files_per_trigger: int | None = None, available_now: bool = True):
    """Watch the raw-reading files arriving in ``folder`` and append alerts to ``alerts_path``. Each host's newest time is kept in
    the checkpoint folder."""
    spark.createDataFrame([], ALERTS).write.mode("ignore").parquet(alerts_path)
    state = f"{checkpoint.rstrip('/')}/newest_by_host"
    stream = read_parquet_stream(spark, S.RAW_READINGS, folder, pattern, files_per_trigger).select("id", "host", "timestamp")
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: watch_batch(batch, number, alerts_path, state, limit_minutes))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
