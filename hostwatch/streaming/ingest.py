"""Streaming ingest: raw readings to the day-partitioned metrics table, micro-batch by micro-batch.

Per host, the state is the last appended id and its two counter totals. Within a micro-batch a
host's rows are sorted by id; a row at or below the stored id (a repeated delivery) is skipped and
leaves the state alone. No watermark is needed: deltas follow arrival order, so a row with an old
timestamp is still appended. The Parquet file sink and the checkpoint make restarts exactly-once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hostwatch import schema as S
from hostwatch.plans.ingest import ingest_raw_readings, last_stored_totals, read_host_state
from hostwatch.sources import store

STATE_SCHEMA = T.StructType([
    T.StructField("last_id", T.LongType()),
    T.StructField("sent_total", T.DoubleType()),
    T.StructField("recv_total", T.DoubleType()),
])

# The state function emits metrics rows without ``day``, which is derived afterwards in the JVM.
_STATE_OUTPUT = T.StructType([f for f in S.METRICS_TABLE.fields if f.name != "day"])
_OUT_COLUMNS = _STATE_OUTPUT.fieldNames()


def _deltas(totals: np.ndarray, first_previous: float | None, has_previous: bool) -> np.ndarray:
    """Reset-safe deltas of one counter along sorted rows (NaN marks null)."""
    prev = np.empty_like(totals)
    prev[1:] = totals[:-1]
    prev[0] = np.nan if (not has_previous or first_previous is None) else first_previous
    delta = np.maximum(totals - prev, 0.0)
    delta = np.where(np.isnan(prev), 0.0, delta)
    return np.where(np.isnan(totals), np.nan, delta)


def _advance(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(batches), ignore_index=True)
    has_prev = state.exists
    last_id, sent_prev, recv_prev = state.get if has_prev else (None, None, None)
    if not has_prev and "seed_id" in pdf.columns:
        # No state yet: continue from the host's last row already stored, when one was attached.
        seeded = pdf.dropna(subset=["seed_id"])
        if not seeded.empty:
            first = seeded.iloc[0]
            has_prev = True
            last_id = int(first["seed_id"])
            sent_prev = None if pd.isna(first["seed_sent"]) else float(first["seed_sent"])
            recv_prev = None if pd.isna(first["seed_recv"]) else float(first["seed_recv"])
    pdf = pdf.drop_duplicates(subset=["id"]).sort_values("id", kind="stable")
    if has_prev:
        pdf = pdf[pdf["id"] > last_id]
    if pdf.empty:
        return
    sent = (pdf["bytes_sent"].astype("float64") / S.BYTES_PER_MIB).to_numpy()
    recv = (pdf["bytes_recv"].astype("float64") / S.BYTES_PER_MIB).to_numpy()
    ts = pd.to_datetime(pdf["timestamp"])
    boot = pd.to_datetime(pdf["boot_time"])
    out = pd.DataFrame({
        "id": pdf["id"].astype("int64").to_numpy(),
        "host": pdf["host"].to_numpy(),
        "timestamp": ts.to_numpy(),
        "cpu_percent": pdf["cpu_percent"].astype("float64").to_numpy(),
        "memory_percent": pdf["memory_percent"].astype("float64").to_numpy(),
        "disk_percent": pdf["disk_percent"].astype("float64").to_numpy(),
        "net_sent_total_mb": sent,
        "net_recv_total_mb": recv,
        "net_sent_delta_mb": _deltas(sent, sent_prev, has_prev),
        "net_recv_delta_mb": _deltas(recv, recv_prev, has_prev),
        "uptime_seconds": ((ts - boot) / pd.Timedelta(microseconds=1)).to_numpy(dtype="float64") / 1e6,
    })
    last_sent, last_recv = sent[-1], recv[-1]
    state.update((int(out["id"].iloc[-1]),
                  None if np.isnan(last_sent) else float(last_sent),
                  None if np.isnan(last_recv) else float(last_recv)))
    # NaN from missing counters or readings must reach Spark as null, not as NaN.
    for c in ("cpu_percent", "memory_percent", "disk_percent", "net_sent_total_mb", "net_recv_total_mb",
              "net_sent_delta_mb", "net_recv_delta_mb", "uptime_seconds"):
        out[c] = out[c].astype("Float64")
    yield out[_OUT_COLUMNS]


def ingest_stream(raw_stream: DataFrame) -> DataFrame:
    """Metrics rows derived from a stream of raw readings (append mode)."""
    rows = raw_stream.groupBy("host").applyInPandasWithState(
        _advance, _STATE_OUTPUT, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return rows.withColumn("day", F.to_date("timestamp"))


def read_parquet_stream(spark: SparkSession, schema, folder: str, pattern: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def seed_from_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Each host's last stored (id, totals) in an existing metrics table, named as seed columns."""
    state, _ = read_host_state(spark, table_path)
    if state is None:
        state = last_stored_totals(store.read_metrics_table(spark, table_path))
    return state.select("host", F.col("id").alias("seed_id"),
                        F.col("net_sent_total_mb").alias("seed_sent"),
                        F.col("net_recv_total_mb").alias("seed_recv"))


def start_ingest(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                 pattern: str | None = None, files_per_trigger: int | None = None,
                 available_now: bool = True, seed_table: str | None = None):
    """Start the ingest stream from raw-reading files in ``folder`` into the metrics table.

    ``seed_table`` names an existing metrics table (for example one filled by batch ingest) whose
    hosts' counters the stream continues: a host without stream state starts from its last row
    there. The stream writes its own table, since its file sink keeps its own commit log.
    """
    raw = read_parquet_stream(spark, S.RAW_READINGS, folder, pattern, files_per_trigger)
    if seed_table is not None:
        raw = raw.join(seed_from_table(spark, seed_table), "host", "left")
    rows = ingest_stream(raw)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("day"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)


def start_batched_ingest(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                         pattern: str | None = None, files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Ingest stream for fleets with very busy hosts: each micro-batch runs the batch ingest.

    A host's rows inside a micro-batch are spread over range buckets instead of one state-function
    call, and the per-host state (last id and totals) lives in the small state table the batch
    ingest keeps beside the metrics table. A retried micro-batch is harmless: ids already stored are
    skipped and a state version is never rewritten.
    """
    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_raw_readings(batch.sparkSession, batch, table_path)

    stream = read_parquet_stream(spark, S.RAW_READINGS, folder, pattern, files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
