"""Fitting, scoring and explaining: from stored readings to scored, explained rows.

``anomaly_scoring`` is the pure computation (no writes). ``training_job`` adds publishing: results and
model tables are written to a folder of the run, the run log gets a row, and only then does the run take the
place of the one before, so a reader never sees a half-written run.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.operators import cleaning, explain, forest, recent_samples, scaling
from hostwatch.session import checkpoint_root
from hostwatch.sources import store, tables, versions

Z_COLUMNS = [S.ZSCORE_COLUMNS[f] for f in S.FEATURES]


@dataclass
class FittedModel:
    scaler: DataFrame
    forest: forest.ForestModel


def _durable(df: DataFrame) -> DataFrame:
    """Cut lineage by writing to the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fit_and_score(cleaned: DataFrame, features: Sequence[str] = S.FEATURES,
                  contamination: float = S.CONTAMINATION, seed: int = S.SEED,
                  n_estimators: int = S.N_ESTIMATORS, max_samples: int = S.MAX_SAMPLE_SIZE, sample: DataFrame | None = None):
    """Fit scaler and forest on ``cleaned`` and return (scored rows with z-scores, model).

    ``sample`` may hold the rows (tree, features) that each tree is to be grown on; otherwise all rows have the same chance.

    The training rows are checkpointed once, so fitting, scoring and calibrating read them back
    instead of re-reading and re-cleaning the source table each time.
    """
    spark = cleaned.sparkSession
    cleaned = _durable(cleaned)
    sc_values, n = scaling.fit_scaler_values(cleaned, features)
    if n == 0:
        raise ValueError("nothing to fit: no rows survived cleaning")
    scaler = scaling.scaler_frame(spark, sc_values)
    z_cols = [scaling.zscore_column(f) for f in features]
    z = scaling.standardize(cleaned, sc_values)
    if sample is None:
        model = forest.fit_forest(z, z_cols, n_estimators, max_samples, seed, n_rows=n)
    else:
        members = scaling.standardize(sample, sc_values).select("tree", *z_cols)
        model = forest.grow_forest(members, z_cols, n_estimators, min(max_samples, n), seed)
    raw = _durable(forest.with_raw_score(z, model, z_cols, "_raw_score"))
    forest.calibrate(raw, model, contamination, "_raw_score")
    scored = (raw.withColumn("anomaly_score", F.col("_raw_score") - F.lit(float(model.offset)))
              .withColumn("is_anomaly", (F.col("anomaly_score") > 0).cast("int"))
              .drop("_raw_score"))
    return scored, FittedModel(scaler=scaler, forest=model)


def finish_results(scored: DataFrame, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """Add drivers, explanation and strength; select the result columns in order."""
    out = explain.add_interpretation(scored, features)
    out = out.withColumn("anomaly_strength", explain.strength_label("anomaly_score"))
    return out.select(*[c for c in S.RESULT_COLUMNS if c in out.columns])


def anomaly_scoring(cleaned: DataFrame, **kw) -> DataFrame:
    """Every cleaned row scored, flagged, labelled and explained by a freshly fitted model."""
    scored, _ = fit_and_score(cleaned, **kw)
    return finish_results(scored)


def clean_model_input(metrics: DataFrame, **kw) -> DataFrame:
    """Cleaned model-input rows (id, host, timestamp, six features)."""
    return cleaning.clean_metrics(tables.model_input(metrics), **kw)


@dataclass
class TrainingRun:
    run_id: int
    results: DataFrame
    results_path: str
    model_path: str
    log_path: str


def training_job(spark: SparkSession, metrics: DataFrame, output_root: str, *,
                 contamination: float = S.CONTAMINATION, seed: int = S.SEED,
                 n_estimators: int = S.N_ESTIMATORS, max_samples: int = S.MAX_SAMPLE_SIZE,
                 use_clipping: bool = False, remove_outliers: bool = True, notes: str = "",
                 trained_at: _dt.datetime | None = None) -> TrainingRun:
    """Clean, fit, score, explain, then publish model, one run-log row and the results table.

    ``output_root`` may be the warehouse that the readings came from. The run log is its table ``training_runs``. The
    run's results and model become its tables ``anomaly_results``, ``scaler_params``, ``forest_nodes`` and ``model_params``
    for all readers in :mod:`hostwatch.sources.tables` once everything is written. A run that failed can simply be repeated.
    """
    metrics = cleaning.require_columns(metrics, cleaning.CLEANING_REQUIRED, "training")
    raw_rows = metrics.count()
    if raw_rows == 0:
        raise ValueError("no readings to train on")
    cleaned = clean_model_input(metrics, use_clipping=use_clipping, remove_outliers=remove_outliers)
    scored, model = fit_and_score(cleaned, contamination=contamination, seed=seed,
                                  n_estimators=n_estimators, max_samples=max_samples)
    results = finish_results(scored)

    log_path = tables.table_path(output_root, "training_runs")
    folder = versions.new_folder(tables.runs_root(output_root))
    results_path = f"{folder}/anomaly_results"
    results.write.parquet(results_path)
    store.save_model(model.scaler, model.forest.nodes, model.forest.params_frame(spark), folder)
    written = spark.read.schema(results.schema).parquet(results_path)
    run_id = store.run_log_append(spark, log_path, written, raw_rows, trained_at, S.MODEL_NAME, contamination, notes)
    versions.announce(spark, folder, run_id)
    return TrainingRun(run_id=run_id, results=written, results_path=results_path, model_path=folder, log_path=log_path)


# --- scoring with a stored model ----------------------------------------------------------------

class StoredModel:
    """A stored scaler and forest, read once and then applied to any number of frames."""

    def __init__(self, scaler: DataFrame, nodes: DataFrame, params: DataFrame, features: Sequence[str] = S.FEATURES):
        self.features = features
        self.scaler = scaling.scaler_values(scaler)
        self.forest = forest.model_from_tables(nodes, params)

    def score(self, rows: DataFrame) -> DataFrame:
        """anomaly_score and is_anomaly for rows whose features are all present, with z-scores."""
        complete = rows.where(cleaning.complete_predicate(self.features))
        z = scaling.standardize(complete, self.scaler, self.features)
        return forest.with_anomaly_score(z, self.forest, [scaling.zscore_column(f) for f in self.features])


def score_with_model(rows: DataFrame, scaler: DataFrame, nodes: DataFrame, params: DataFrame,
                     features: Sequence[str] = S.FEATURES) -> DataFrame:
    """anomaly_score and is_anomaly for rows whose features are all present, with z-scores."""
    return StoredModel(scaler, nodes, params, features).score(rows)


def strangest_readings(cleaned: DataFrame, scaler: DataFrame, nodes: DataFrame, params: DataFrame,
                       n: int = 10) -> DataFrame:
    """The ``n`` highest-scoring flagged cleaned rows by the stored model, with their drivers."""
    scored = score_with_model(cleaned, scaler, nodes, params).where(F.col("is_anomaly") == 1)
    out = explain.add_interpretation(scored)
    # Sort and limit last, so the plan is a bounded top-k (TakeOrderedAndProject), not a full sort.
    return (out.select("id", "host", "timestamp", "anomaly_score", "top_driver", "explanation")
            .orderBy(F.col("anomaly_score").desc(), F.col("id").asc()).limit(n))


def recent_forest(spark: SparkSession, cleaned: DataFrame, store_path: str, half_life_days: float = 7.0,
                  n_estimators: int = S.N_ESTIMATORS, max_samples: int = S.MAX_SAMPLE_SIZE, seed: int = S.SEED) -> DataFrame:
    """Refit the forest on samples that favour recent readings, and score all ``cleaned`` ones with it.

    The samples at ``store_path`` are updated with these readings, and the model is stored there, too. Returns id, timestamp,
    times_drawn (the number of trees grown on the reading), anomaly_score and is_anomaly.
    """
    cleaned = _durable(cleaned)
    sample = recent_samples.add_readings(spark, cleaned, f"{store_path}/samples", n_estimators, max_samples, half_life_days, seed)
    scored, model = fit_and_score(cleaned, seed=seed, n_estimators=n_estimators, max_samples=max_samples, sample=sample)
    folder = versions.new_folder(f"{store_path}/models")
    store.save_model(model.scaler, model.forest.nodes, model.forest.params_frame(spark), folder)
    versions.announce(spark, folder, versions.newest(spark, f"{store_path}/models")[1] + 1)
    drawn = sample.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("times_drawn"))
    return scored.join(drawn, "id", "left").select("id", "timestamp", F.coalesce("times_drawn", F.lit(0)).alias("times_drawn"), "anomaly_score", "is_anomaly")
