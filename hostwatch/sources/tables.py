"""Readers for the stored tables, always with a declared schema.

A *warehouse* is a folder holding one Parquet dataset per table, named ``<table>.parquet``. Tables that
came from elsewhere hold times as text. Those that the jobs here write are typed: readings by day, and the
results and the model of each training run in a folder of their own, of which readers take the newest complete one.
Readers return typed frames either way: timestamps parsed row by row, NaN turned into null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from hostwatch import schema as S
from hostwatch.functions.timestamps import parse_local_timestamp, parse_result_timestamp
from hostwatch.sources import versions


def table_path(warehouse: str, name: str) -> str:
    """Location of table ``name`` inside a warehouse folder."""
    return f"{warehouse.rstrip('/')}/{name}.parquet"


def table_files(warehouse: str, name: str) -> str:
    """A path to read table ``name`` from as a stream, be it one file or a folder of files.

    Streams take a plain path for a folder, but a pattern for whatever it fits.
    """
    return f"{table_path(warehouse, name)[:-1]}[t]"


#: Tables that a training run publishes together.
RUN_TABLES = ("anomaly_results", "scaler_params", "forest_nodes", "model_params")


def runs_root(warehouse: str) -> str:
    """Where a warehouse keeps its training runs."""
    return f"{warehouse.rstrip('/')}/runs"


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a stored table as it is on disk, with its declared schema."""
    path = table_path(warehouse, name)
    if name in RUN_TABLES and (run := versions.newest(spark, runs_root(warehouse))[0]):
        return spark.read.schema(S.RESULTS_TYPED if name == "anomaly_results" else S.STORED_SCHEMAS[name]).parquet(f"{run}/{name}")
    if name == "training_runs" and isinstance(spark.read.parquet(path).schema["features_used"].dataType, T.ArrayType):
        return spark.read.schema(S.TRAINING_RUNS_TYPED).parquet(path)
    stored = spark.read.schema(S.STORED_SCHEMAS[name]).parquet(path)
    # Spark adds the columns that folders stand for. Only the typed table has a folder for each day.
    return spark.read.schema(S.METRICS_TABLE).parquet(path) if name == "metrics" and "day" in stored.columns else stored


def nan_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Replace NaN by null in the given (default: all double) columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in columns})


def reading_time(stored: DataFrame) -> Column:
    """The time of stored readings, which may be text."""
    typed = isinstance(stored.schema["timestamp"].dataType, T.TimestampNTZType)
    return F.col("timestamp") if typed else parse_local_timestamp("timestamp")


def typed_metrics(stored: DataFrame) -> DataFrame:
    """Stored metrics rows with ``timestamp`` parsed and NaN as null, in the table's column order."""
    df = stored.withColumn("timestamp", reading_time(stored))
    doubles = [c for c in S.METRICS_TYPED.fieldNames() if c in df.columns
               and isinstance(df.schema[c].dataType, T.DoubleType)]
    return nan_to_null(df, doubles)


def typed_results(stored: DataFrame) -> DataFrame:
    """Stored result rows with ``timestamp`` parsed from its spaced text."""
    df = stored
    if "timestamp" in df.columns and not isinstance(df.schema["timestamp"].dataType, T.TimestampNTZType):
        df = df.withColumn("timestamp", parse_result_timestamp("timestamp"))
    return df


def oldest_first(df: DataFrame) -> DataFrame:
    """Order by ``timestamp`` ascending with null last, then ``id``."""
    return df.orderBy(F.col("timestamp").asc_nulls_last(), F.col("id").asc())


def newest_first(df: DataFrame) -> DataFrame:
    """Order by ``timestamp`` descending with null last, then ``id``."""
    return df.orderBy(F.col("timestamp").desc_nulls_last(), F.col("id").asc())


def load_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    """All stored readings, typed, unordered."""
    return typed_metrics(read_table(spark, warehouse, "metrics"))


def metrics_scan(spark: SparkSession, warehouse: str) -> DataFrame:
    """All stored readings with parsed timestamps, oldest first."""
    return oldest_first(load_metrics(spark, warehouse))


def model_input(metrics: DataFrame) -> DataFrame:
    """The model's input columns: id, host, timestamp and the six features (no counter totals)."""
    return metrics.select("id", "host", "timestamp", *S.FEATURES)


def model_input_scan(spark: SparkSession, warehouse: str) -> DataFrame:
    """Model input rows read from stored readings, oldest first."""
    stored = read_table(spark, warehouse, "metrics").select("id", "host", "timestamp", *S.FEATURES)
    return oldest_first(typed_metrics(stored))


def empty_results(spark: SparkSession) -> DataFrame:
    """A typed, empty results frame."""
    return spark.createDataFrame([], S.RESULTS_TYPED)


def load_results(spark: SparkSession, warehouse: str) -> DataFrame:
    """All scored rows, typed; a typed empty frame when the table does not exist."""
    try:
        stored = read_table(spark, warehouse, "anomaly_results")
        stored.schema  # resolves the path now, so a missing table is detected here
    except AnalysisException:
        return empty_results(spark)
    return typed_results(stored)


def results_scan(spark: SparkSession, warehouse: str) -> DataFrame:
    """All scored rows oldest first, or a typed empty result when the table is absent."""
    return oldest_first(load_results(spark, warehouse))


def load_raw_readings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Raw collector samples with NaN percentages as null."""
    return nan_to_null(read_table(spark, warehouse, "raw_readings"),
                       ["cpu_percent", "memory_percent", "disk_percent"])


def typed_training_runs(stored: DataFrame) -> DataFrame:
    """Run log rows with ``trained_at`` parsed and ``features_used`` as an array."""
    df = stored
    if not isinstance(df.schema["trained_at"].dataType, T.TimestampNTZType):
        df = df.withColumn(
            "trained_at",
            parse_local_timestamp("trained_at", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"))
    if not isinstance(df.schema["features_used"].dataType, T.ArrayType):
        df = df.withColumn("features_used", F.from_json("features_used", T.ArrayType(T.StringType())))
    return df.select(*S.TRAINING_RUNS_TYPED.fieldNames())


def load_training_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    return typed_training_runs(read_table(spark, warehouse, "training_runs"))


def run_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """The training-run log, newest first."""
    return load_training_runs(spark, warehouse).orderBy(
        F.col("trained_at").desc_nulls_last(), F.col("run_id").desc())
