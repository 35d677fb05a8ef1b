"""Batch ingest: raw collector samples to stored metrics rows.

Counters become MiB, uptime is sampling time minus boot time, and network deltas are reset-safe
differences per host in arrival (id) order. Each host's first row in a batch continues from the
host's last row already stored, so ingesting the ids in several ordered splits gives the same rows
as one run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostwatch import schema as S
from hostwatch.operators.ordered import DEFAULT_ROWS_PER_BUCKET, range_bucket
from hostwatch.operators.series import COUNTERS, with_counter_deltas
from hostwatch.session import scratch_path
from hostwatch.sources import store
from hostwatch.sources.tables import nan_to_null
from hostwatch.sources.versions import read_version, write_version


def uptime_seconds(ts: Column, boot: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", boot, ts) / F.lit(1_000_000.0)


def normalize_readings(raw: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Raw samples (one row per distinct id) as metrics rows, before deltas are derived. ``unique_ids`` says that there are no copies."""
    d = nan_to_null(raw if unique_ids else raw.dropDuplicates(["id"]), ["cpu_percent", "memory_percent", "disk_percent"])
    return d.select(
        "id", "host", "timestamp", "cpu_percent", "memory_percent", "disk_percent",
        (F.col("bytes_sent") / F.lit(S.BYTES_PER_MIB)).alias("net_sent_total_mb"),
        (F.col("bytes_recv") / F.lit(S.BYTES_PER_MIB)).alias("net_recv_total_mb"),
        uptime_seconds(F.col("timestamp"), F.col("boot_time")).alias("uptime_seconds"),
    )


def derive_metrics(raw: DataFrame, previous: DataFrame | None = None,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, unique_ids: bool = False,
                   stage_ends: bool = False) -> DataFrame:
    """Metrics rows with deltas; ``previous`` holds each host's last stored (id, totals), if any."""
    rows = normalize_readings(raw, unique_ids).withColumn("_context", F.lit(False))
    if previous is not None:
        ctx = previous.select("id", "host", *COUNTERS).withColumn("_context", F.lit(True))
        rows = rows.unionByName(ctx, allowMissingColumns=True)
    out = with_counter_deltas(rows, ("host",), rows_per_bucket=rows_per_bucket, stage_ends=stage_ends)
    out = out.where(~F.col("_context")).drop("_context").withColumn("day", F.to_date("timestamp"))
    return out.select(*S.METRICS_TABLE.fieldNames())


def last_stored_totals(stored: DataFrame) -> DataFrame:
    """Each host's last stored (id, totals)."""
    last = stored.groupBy("host").agg(F.max_by(F.struct("id", *COUNTERS), F.col("id")).alias("r"))
    return last.select("host", "r.*")


def rows_before(stored: DataFrame, state: DataFrame, new: DataFrame, rows_per_bucket: int = 10_000) -> DataFrame:
    """The stored (host, id, totals) that new rows follow: each host's last ones, and for hosts with new rows at or below that id
    also the stored rows near them.

    Only for such hosts is the table read. Their ids are cut into ranges, and apart from the last row of each range only the
    rows of ranges with late rows are fetched, so that a late row doesn't bring along all that its host has reported since.
    """
    late = new.select("host", "id").join(state.select("host", F.col("id").alias("last")), "host").where(F.col("id") <= F.col("last"))
    if late.isEmpty():
        return state
    passed = stored.select("host", "id", *COUNTERS).join(late.select("host").distinct(), "host", "left_semi")
    bucket = range_bucket(passed, F.col("id"), rows_per_bucket)
    passed = passed.withColumn("_range", bucket)
    near = passed.join(late.select("host", bucket.alias("_range")).distinct(), ["host", "_range"], "left_semi")
    lasts = passed.groupBy("host", "_range").agg(F.max("id").alias("id"), *[F.max_by(c, "id").alias(c) for c in COUNTERS])
    columns = ["host", "id", *COUNTERS]
    return state.select(*columns).join(late, "host", "left_anti").unionByName(
        near.select(*columns).unionByName(lasts.select(*columns)).dropDuplicates(["id"]))


#: Each host's highest id so far and its totals there, in versions beside the metrics table. Readers of the table skip names with an underscore.
HOST_STATE = "_host_state"
HOST_STATE_SCHEMA = T.StructType([f for f in S.METRICS_TABLE.fields if f.name in ("host", "id", *COUNTERS)])


def read_host_state(spark: SparkSession, table_path: str) -> tuple[DataFrame | None, int]:
    """The latest per-host (id, totals) kept beside the metrics table and its version, or (None, -1)."""
    return read_version(spark, f"{table_path.rstrip('/')}/{HOST_STATE}", HOST_STATE_SCHEMA)


def next_host_state(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Per host, the (id, totals) of its highest id so far. One row per host keeps the state small however long the table grows."""
    columns = HOST_STATE_SCHEMA.fieldNames()
    rows = batch.select(*columns).unionByName(previous.select(*columns))
    return rows.groupBy("host").agg(F.max("id").alias("id"), *[F.max_by(c, "id").alias(c) for c in COUNTERS]).select(*columns)


def ingest_raw_readings(spark: SparkSession, raw: DataFrame, table_path: str,
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Derive metrics rows from ``raw``, append them to the day-partitioned table at ``table_path``
    (created if absent; ids already stored are skipped) and return the appended rows.

    Each new row continues from the host's stored row before it: usually the last one, read from the small
    per-host state written by the previous ingest (or, for a table without one, from the table).

    A run that stopped anywhere can be repeated. The state is written before the rows: if these are missing, or some of them,
    then the repeated rows lie at or below the state's ids, and so their predecessors are looked up in the table itself.
    """
    store.create_metrics_table(spark, table_path)
    rng = raw.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    if rng["lo"] is None:
        return spark.createDataFrame([], S.METRICS_TABLE)
    stored = store.read_metrics_table(spark, table_path)
    known = stored.where(F.col("id").between(rng["lo"], rng["hi"])).select("id")
    path = scratch_path(spark, "new_readings")
    raw.dropDuplicates(["id"]).join(known, "id", "left_anti").select(*raw.columns).write.parquet(path)
    new = spark.read.schema(raw.schema).parquet(path)
    if new.isEmpty():
        return spark.createDataFrame([], S.METRICS_TABLE)
    state, version = read_host_state(spark, table_path)
    if state is None:
        state = last_stored_totals(stored)
    derived = derive_metrics(new, rows_before(stored, state, new), rows_per_bucket, unique_ids=True, stage_ends=True)
    write_version(next_host_state(state, normalize_readings(new, unique_ids=True)), f"{table_path.rstrip('/')}/{HOST_STATE}", version + 1)
    # Derived rows are already one per id (copies were dropped) and their id range is known.
    return store.metrics_append(spark, derived, table_path, id_range=(rng["lo"], rng["hi"]), unique_ids=True)
