"""Writable tables: the day-partitioned metrics table, scored results, the run log and the model.

Tables are Parquet datasets at paths given by the caller. Writers never delete anything: a table that is
replaced, such as the results, keeps its earlier contents until a new version is complete.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.sources import versions
from hostwatch.sources.tables import nan_to_null, typed_metrics, typed_training_runs


def _exists(spark: SparkSession, path: str, schema) -> bool:
    try:
        spark.read.schema(schema).parquet(path).schema
        return True
    except AnalysisException:
        return False


# --- metrics table -----------------------------------------------------------------------------

def create_metrics_table(spark: SparkSession, path: str) -> None:
    """Create an empty day-partitioned metrics table at ``path`` unless one exists."""
    spark.createDataFrame([], S.METRICS_TABLE).write.mode("ignore").partitionBy("day").parquet(path)


def read_metrics_table(spark: SparkSession, path: str) -> DataFrame:
    """The metrics table with its declared schema (``day`` from the partition folders)."""
    return spark.read.schema(S.METRICS_TABLE).parquet(path)


def as_metrics_rows(df: DataFrame) -> DataFrame:
    """Typed metrics rows with the ``day`` partition column (null when the time is null)."""
    d = typed_metrics(df) if "day" not in df.columns else nan_to_null(df)
    if "day" not in d.columns:
        d = d.withColumn("day", F.to_date("timestamp"))
    return d.select(*S.METRICS_TABLE.fieldNames())


def metrics_append(spark: SparkSession, rows: DataFrame, path: str,
                   id_range: tuple[int, int] | None = None, unique_ids: bool = False) -> DataFrame:
    """Append readings to the metrics table, creating it if absent; ids already stored are skipped.

    Returns the rows actually appended. Stored ids are looked up only inside the batch's id range,
    a filter Parquet statistics can answer without reading older files. Callers that already know
    the range, or that guarantee one row per id, pass ``id_range`` / ``unique_ids`` to save a pass.
    """
    create_metrics_table(spark, path)
    batch = as_metrics_rows(rows)
    if not unique_ids:
        batch = batch.dropDuplicates(["id"])
    if id_range is None:
        rng = batch.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
        id_range = (rng["lo"], rng["hi"])
    if id_range[0] is None:
        return batch
    stored = (read_metrics_table(spark, path).select("id")
              .where(F.col("id").between(id_range[0], id_range[1])))
    new = batch.join(stored, "id", "left_anti")
    new.write.mode("append").partitionBy("day").parquet(path)
    return new


# --- results table -----------------------------------------------------------------------------

def result_columns(df: DataFrame) -> list[str]:
    """The known result columns present in ``df``, in their documented order."""
    return [c for c in S.RESULT_COLUMNS if c in df.columns]


def results_overwrite(results: DataFrame, path: str) -> None:
    """Replace the results table at ``path`` with ``results`` (unknown columns dropped).

    Readers see the old rows until all new ones are written, and then only these.
    """
    versions.write_version(results.select(*result_columns(results)), path, versions.newest(results.sparkSession, path)[1] + 1)


def read_results_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a results table."""
    return spark.read.parquet(versions.newest(spark, path)[0] or path)


# --- run log -----------------------------------------------------------------------------------

def run_record(log: DataFrame, results: DataFrame, raw_rows: int, trained_at: _dt.datetime,
               model_name: str = S.MODEL_NAME, contamination: float = S.CONTAMINATION,
               notes: str = "", features: Sequence[str] = S.FEATURES) -> DataFrame:
    """One new run-log row computed from the existing log and the run's scored rows."""
    flagged = F.col("is_anomaly") == 1
    stats = results.agg(
        F.count(F.lit(1)).alias("cleaned_rows"),
        F.count_if(flagged).alias("anomalies_detected"),
        F.min("anomaly_score").alias("score_min"),
        F.max("anomaly_score").alias("score_max"),
    )
    top = (results.where(flagged & F.col("top_driver").isNotNull())
           .groupBy("top_driver").agg(F.count(F.lit(1)).alias("c"))
           .agg(F.min_by("top_driver", F.struct((-F.col("c")).alias("c"), F.col("top_driver").alias("t")))
                .alias("top_anomaly_driver")))
    next_id = log.agg((F.coalesce(F.max("run_id"), F.lit(0)) + 1).cast("long").alias("r")).select("r").scalar()
    return (stats.select("*", top.select("top_anomaly_driver").scalar().alias("top_anomaly_driver"))
            .select(
                next_id.alias("run_id"),
                F.lit(trained_at.replace(microsecond=0).isoformat(sep=" ")).cast("timestamp_ntz").alias("trained_at"),
                F.lit(model_name).alias("model_name"),
                F.lit(int(raw_rows)).cast("long").alias("raw_rows"),
                F.col("cleaned_rows").cast("long"),
                (F.lit(int(raw_rows)) - F.col("cleaned_rows")).cast("long").alias("removed_rows"),
                F.col("anomalies_detected").cast("long"),
                F.lit(float(contamination)).alias("contamination"),
                "score_min", "score_max",
                F.array(*[F.lit(f) for f in features]).cast("array<string>").alias("features_used"),
                "top_anomaly_driver",
                F.lit(notes).alias("notes"),
            ))


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """The run log at ``path``; an empty typed log if it does not exist."""
    if not _exists(spark, path, S.TRAINING_RUNS_TYPED):
        return spark.createDataFrame([], S.TRAINING_RUNS_TYPED)
    return typed_training_runs(spark.read.schema(S.TRAINING_RUNS_TYPED).parquet(path))


def run_log_append(spark: SparkSession, path: str, results: DataFrame, raw_rows: int,
                   trained_at: _dt.datetime | None = None, model_name: str = S.MODEL_NAME,
                   contamination: float = S.CONTAMINATION, notes: str = "") -> int:
    """Append one run record to the log at ``path`` and return its run id."""
    log = read_run_log(spark, path)
    record = run_record(log, results, raw_rows, trained_at or _dt.datetime.now(), model_name,
                        contamination, notes)
    row = record.first()
    spark.createDataFrame([row], S.TRAINING_RUNS_TYPED).write.mode("append").parquet(path)
    return row["run_id"]


def features_json(features: Sequence[str]) -> str:
    return json.dumps(list(features))


# --- model store -------------------------------------------------------------------------------

MODEL_PARTS = {"scaler_params": S.SCALER, "forest_nodes": S.FOREST_NODES, "model_params": S.MODEL_PARAMS}


class MissingModelPartError(FileNotFoundError):
    """Raised when a stored model lacks one of its tables."""


def save_model(scaler: DataFrame, nodes: DataFrame, params: DataFrame, location: str) -> None:
    """Write the scaler, node and parameter tables under ``location`` (refuses to overwrite)."""
    for name, df in (("scaler_params", scaler), ("forest_nodes", nodes), ("model_params", params)):
        df.select(*MODEL_PARTS[name].fieldNames()).write.mode("errorifexists").parquet(
            f"{location.rstrip('/')}/{name}")


def load_model(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Read a stored model back with declared schemas; a missing table is an error naming it."""
    out = {}
    missing = []
    for name, schema in MODEL_PARTS.items():
        path = f"{location.rstrip('/')}/{name}"
        if not _exists(spark, path, schema):
            missing.append(name)
            continue
        out[name] = spark.read.schema(schema).parquet(path)
    if missing:
        raise MissingModelPartError(f"stored model at {location} is missing: {', '.join(missing)}")
    return out


# --- profiling ---------------------------------------------------------------------------------

def table_report(tables: dict[str, DataFrame], samples: int = 5):
    """Per (table, column): position, Spark type and the table's row count; plus sample rows.

    Returns ``(profile, samples)``; the sample frame holds up to ``samples`` rows per table as JSON.
    """
    spark = next(iter(tables.values())).sparkSession
    profile_parts = []
    sample_parts = []
    for name, df in tables.items():
        cols = spark.createDataFrame(
            [(name, f.name, i, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
            "table_name string, column_name string, position int, data_type string")
        count = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("_t"), "row_count")
        profile_parts.append(cols.join(F.broadcast(count), cols.table_name == count._t).drop("_t"))
        sample_parts.append(df.limit(samples).select(F.lit(name).alias("table_name"),
                                                     F.to_json(F.struct(*df.columns)).alias("row")))
    profile = profile_parts[0]
    for p in profile_parts[1:]:
        profile = profile.unionByName(p)
    sample = sample_parts[0]
    for p in sample_parts[1:]:
        sample = sample.unionByName(p)
    return profile.orderBy("table_name", "position"), sample
