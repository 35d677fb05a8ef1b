"""Runnable jobs over a warehouse folder: one function per report, cleaning step, model step, sink
and stream, each taking ``(spark, warehouse)`` and returning a DataFrame.

A warehouse holds ``metrics``, ``anomaly_results``, ``training_runs``, ``raw_readings`` and the
stored model (``scaler_params``, ``forest_nodes``, ``model_params``) as ``<table>.parquet``.
Jobs that write (exports, appends, model and results stores, streams) write under a fresh folder
inside the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.functions import formatting as FM
from hostwatch.functions.timestamps import parse_local_timestamp
from hostwatch.operators import baselines as B
from hostwatch.operators import boots as BT
from hostwatch.operators import cleaning as C
from hostwatch.operators import context as CX
from hostwatch.operators import detectors as D
from hostwatch.operators import digest as DG
from hostwatch.operators import explain as E
from hostwatch.operators import reports as R
from hostwatch.operators import scaling as SC
from hostwatch.operators import series as SR
from hostwatch.operators import shifts as SF
from hostwatch.operators.similar import similar_incidents as find_similar_incidents
from hostwatch.plans import ingest as IN
from hostwatch.plans import pages as PG
from hostwatch.plans import refresh as RF
from hostwatch.plans import training as TR
from hostwatch.plans import upkeep as UP
from hostwatch.session import scratch_path
from hostwatch.sources import exports as EX
from hostwatch.sources import store as ST
from hostwatch.sources import tables as TB
from hostwatch.streaming import alerts as SA
from hostwatch.streaming import ingest as SI
from hostwatch.streaming import scoring as SS
from hostwatch.streaming import silence as SL
from hostwatch.streaming import status as SH

# Default clock for "recent" selections over the stored span.
DEFAULT_AS_OF = "2025-09-29 00:00:00"


def _metrics(spark, wh) -> DataFrame:
    return TB.load_metrics(spark, wh)


def _model_input(spark, wh) -> DataFrame:
    return TB.model_input(_metrics(spark, wh))


def _cleaned(spark, wh) -> DataFrame:
    return C.clean_metrics(_model_input(spark, wh))


def _results(spark, wh) -> DataFrame:
    return TB.load_results(spark, wh)


def _model(spark, wh):
    return (TB.read_table(spark, wh, "scaler_params"), TB.read_table(spark, wh, "forest_nodes"),
            TB.read_table(spark, wh, "model_params"))


# --- scans -------------------------------------------------------------------------------------

def metrics_scan(spark: SparkSession, wh: str) -> DataFrame:
    """All stored readings with parsed timestamps, oldest first."""
    return TB.metrics_scan(spark, wh)


def model_input_scan(spark: SparkSession, wh: str) -> DataFrame:
    """The model's input columns of every stored reading, oldest first."""
    return TB.model_input_scan(spark, wh)


def results_scan(spark: SparkSession, wh: str) -> DataFrame:
    """All scored rows oldest first; a typed empty frame when the table is absent."""
    return TB.results_scan(spark, wh)


def run_history(spark: SparkSession, wh: str) -> DataFrame:
    """The training-run log with parsed times and feature lists, newest first."""
    return TB.run_history(spark, wh)


# A parameterised query over the stored tables, used as the default example of ad hoc SQL.
EXAMPLE_SQL = ("SELECT host, count(*) AS readings, avg(cpu_percent) AS avg_cpu "
               "FROM metrics WHERE cpu_percent >= ? GROUP BY host ORDER BY host")


def sql_query(spark: SparkSession, wh: str, query: str = EXAMPLE_SQL, args=(50.0,)) -> DataFrame:
    """Run a SELECT with positional parameters over typed views of the stored tables."""
    _metrics(spark, wh).createOrReplaceTempView("metrics")
    _results(spark, wh).createOrReplaceTempView("anomaly_results")
    TB.load_training_runs(spark, wh).createOrReplaceTempView("training_runs")
    return spark.sql(query, args=list(args))


# --- cleaning ----------------------------------------------------------------------------------

def require_columns(spark: SparkSession, wh: str) -> DataFrame:
    """The stored readings, after checking they carry every column cleaning needs."""
    return C.require_columns(TB.read_table(spark, wh, "metrics"), C.CLEANING_REQUIRED, "cleaning")


def parse_timestamps(spark: SparkSession, wh: str) -> DataFrame:
    """Each reading's timestamp text next to its parsed value."""
    m = TB.read_table(spark, wh, "metrics")
    return m.select("id", F.col("timestamp").alias("timestamp_text"), parse_local_timestamp("timestamp").alias("ts"))


def numeric_features(spark: SparkSession, wh: str) -> DataFrame:
    """id and the present features as numbers, rows with a missing feature dropped."""
    return C.numeric_features(TB.read_table(spark, wh, "metrics"))


def on_minute(spark: SparkSession, wh: str) -> DataFrame:
    """Readings on second zero of a minute."""
    return C.on_minute(_model_input(spark, wh))


def drop_missing(spark: SparkSession, wh: str) -> DataFrame:
    """Readings with all six features present."""
    return C.drop_missing(_model_input(spark, wh))


def valid_ranges(spark: SparkSession, wh: str) -> DataFrame:
    """Readings whose CPU, memory and disk lie within 0 to 100."""
    return C.valid_ranges(_model_input(spark, wh))


def nonnegative_deltas(spark: SparkSession, wh: str) -> DataFrame:
    """Readings whose network deltas are both zero or more."""
    return C.nonnegative_deltas(_model_input(spark, wh))


def clip_ranges(spark: SparkSession, wh: str) -> DataFrame:
    """Every reading with percentages clamped to 0..100 and deltas to zero or more."""
    return C.clip_ranges(_model_input(spark, wh))


def trim_outliers(spark: SparkSession, wh: str) -> DataFrame:
    """Readings left after the sent cut and then the received cut."""
    return C.trim_outliers(_model_input(spark, wh))


def clean_metrics(spark: SparkSession, wh: str) -> DataFrame:
    """Readings fit for modelling, after every cleaning stage."""
    return _cleaned(spark, wh)


def cleaning_funnel(spark: SparkSession, wh: str) -> DataFrame:
    """Rows kept and removed at each cleaning stage."""
    return C.cleaning_funnel(_model_input(spark, wh))


def approx_outlier_cuts(spark: SparkSession, wh: str) -> DataFrame:
    """The two trimming cuts within a bounded rank error, and the rows they keep."""
    return C.approx_outlier_cuts(_model_input(spark, wh))


# --- series ------------------------------------------------------------------------------------

def metrics_summary(spark: SparkSession, wh: str) -> DataFrame:
    """Row count, latest time and mean CPU, memory and disk of the stored series."""
    return SR.metrics_summary(_metrics(spark, wh))


def time_range(spark: SparkSession, wh: str) -> DataFrame:
    """First and last valid reading time."""
    return SR.time_range(_metrics(spark, wh))


def system_health(spark: SparkSession, wh: str) -> DataFrame:
    """Healthy or Warning from the latest reading ('No data' when empty)."""
    return SR.system_health(_metrics(spark, wh))


def current_reading(spark: SparkSession, wh: str) -> DataFrame:
    """CPU, memory, disk and uptime of the newest reading with a valid time."""
    return SR.current_reading(_metrics(spark, wh))


def collection_gaps(spark: SparkSession, wh: str) -> DataFrame:
    """Readings more than ten minutes after the previous valid reading."""
    return SR.collection_gaps(_metrics(spark, wh))


def host_collection_gaps(spark: SparkSession, wh: str) -> DataFrame:
    """Readings more than ten minutes after the same host's previous valid reading."""
    return SR.collection_gaps(_metrics(spark, wh), keys=("host",))


def collection_coverage(spark: SparkSession, wh: str) -> DataFrame:
    """First and last valid time and the number of collection gaps."""
    return SR.collection_coverage(_metrics(spark, wh))


def fleet_health_coverage(spark: SparkSession, wh: str) -> DataFrame:
    """Per host: readings, span, gaps and current health."""
    return SR.fleet_health_coverage(_metrics(spark, wh))


def counter_deltas(spark: SparkSession, wh: str) -> DataFrame:
    """Reset-safe network deltas recomputed per host in arrival order."""
    return SR.counter_deltas(_metrics(spark, wh))


def counter_resets(spark: SparkSession, wh: str) -> DataFrame:
    """Per host, how often each counter total falls."""
    return SR.counter_resets(_metrics(spark, wh))


def delta_audit(spark: SparkSession, wh: str) -> DataFrame:
    """Readings whose stored deltas disagree with recomputation."""
    return SR.delta_audit(_metrics(spark, wh))


def daily_host_summary(spark: SparkSession, wh: str) -> DataFrame:
    """Per host and day: readings, latest time and mean CPU, memory and disk."""
    return SR.daily_host_summary(_metrics(spark, wh))


def latest_metrics(spark: SparkSession, wh: str, n: int = 10, ascending: bool = False) -> DataFrame:
    """The newest readings (the oldest with ``ascending``)."""
    return SR.latest_rows(_metrics(spark, wh), n, ascending)


def recent_by_clock(spark: SparkSession, wh: str, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Readings from ``days`` before ``as_of`` onwards, oldest first."""
    return SR.recent_by_clock(_metrics(spark, wh), as_of, days)


def recent_window(spark: SparkSession, wh: str, days: float = 7) -> DataFrame:
    """Readings within ``days`` of the newest valid reading."""
    return SR.recent_window(_metrics(spark, wh), days).orderBy("timestamp", "id")


def metric_series(spark: SparkSession, wh: str, metric: str = "cpu_percent") -> DataFrame:
    """One metric over time without missing points."""
    return SR.metric_series(_metrics(spark, wh), metric)


def metrics_long(spark: SparkSession, wh: str) -> DataFrame:
    """The six features as long (time, label, value) rows."""
    return SR.metrics_long(_metrics(spark, wh))


def display_table(spark: SparkSession, wh: str) -> DataFrame:
    """Report columns rendered as display text."""
    m = _metrics(spark, wh)
    return m.select(
        "id",
        FM.format_timestamp("timestamp").alias("time_text"),
        FM.format_percentage("cpu_percent").alias("cpu_text"),
        FM.format_large_number("net_sent_total_mb").alias("sent_text"),
        FM.format_duration("uptime_seconds").alias("uptime_text"),
        FM.format_number("memory_percent").alias("memory_text"),
    )


# --- results reports ---------------------------------------------------------------------------

def normalize_results(spark: SparkSession, wh: str) -> DataFrame:
    """Scored rows under the report's column names and types."""
    return R.normalize_results(_results(spark, wh))


def flagged_rows(spark: SparkSession, wh: str) -> DataFrame:
    """Flagged rows, newest first."""
    return R.flagged_rows(_results(spark, wh))


def recent_flagged(spark: SparkSession, wh: str, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Flagged rows from ``days`` before ``as_of`` onwards, newest first."""
    return R.recent_flagged(_results(spark, wh), as_of, days)


def date_range(spark: SparkSession, wh: str, start=None, end=None) -> DataFrame:
    """Normalized scored rows within a date range (default: the whole span)."""
    return R.date_range(_results(spark, wh), start, end)


def explore_anomalies(spark: SparkSession, wh: str, start=None, end=None, anomalies_only: bool = True,
                      severities=None) -> DataFrame:
    """The anomaly explorer's displayed rows."""
    return R.explore_anomalies(_results(spark, wh), start, end, anomalies_only, severities)


def explorer_kpis(spark: SparkSession, wh: str, start=None, end=None, anomalies_only: bool = True,
                  severities=None) -> DataFrame:
    """The explorer's headline figures."""
    return R.explorer_kpis(_results(spark, wh), start, end, anomalies_only, severities)


def anomaly_timeline(spark: SparkSession, wh: str) -> DataFrame:
    """A metric over time with each point's flag."""
    return R.anomaly_timeline(_results(spark, wh))


def score_timeline(spark: SparkSession, wh: str) -> DataFrame:
    """Scores over time with their flags."""
    return R.score_timeline(_results(spark, wh))


def network_excerpt(spark: SparkSession, wh: str, days: float = 3) -> DataFrame:
    """Scored rows of the last three days with sent traffic, flag, strength and driver."""
    return R.network_excerpt(_results(spark, wh), days)


def latest_scored(spark: SparkSession, wh: str, n: int = 10) -> DataFrame:
    """The newest scored rows, flagged or not."""
    return R.latest_scored(_results(spark, wh), n)


def top_anomalies(spark: SparkSession, wh: str, n: int = 10) -> DataFrame:
    """The flagged rows with the highest scores."""
    return R.top_anomalies(_results(spark, wh), n)


def anomaly_rate(spark: SparkSession, wh: str) -> DataFrame:
    """Flagged count and share of all scored rows."""
    return R.anomaly_rate(_results(spark, wh))


def host_anomaly_rates(spark: SparkSession, wh: str) -> DataFrame:
    """Per host: scored rows, flagged rows, their share and the highest score."""
    return R.host_anomaly_rates(_results(spark, wh))


def driver_ranking(spark: SparkSession, wh: str) -> DataFrame:
    """Features ranked by how far flagged rows sit from the table mean."""
    return R.driver_ranking(_results(spark, wh))


def driver_frequency(spark: SparkSession, wh: str, n: int = 5) -> DataFrame:
    """The most common top-driver phrases among flagged rows."""
    return R.driver_frequency(_results(spark, wh), n)


def severity_counts(spark: SparkSession, wh: str) -> DataFrame:
    """Rows per severity label, missing severity included."""
    return R.severity_counts(_results(spark, wh))


def severity_values(spark: SparkSession, wh: str) -> DataFrame:
    """Distinct severity labels, sorted."""
    return R.severity_values(_results(spark, wh))


def feature_diagnostics(spark: SparkSession, wh: str) -> DataFrame:
    """Per feature: overall, normal and anomaly means and a pattern."""
    return R.feature_diagnostics(_results(spark, wh))


def score_histogram(spark: SparkSession, wh: str) -> DataFrame:
    """Scores in forty equal-width bins."""
    return R.score_histogram(_results(spark, wh))


def strength_bounds(spark: SparkSession, wh: str) -> DataFrame:
    """Highest score per strength label."""
    return R.strength_bounds(_results(spark, wh))


def quantile_severity(spark: SparkSession, wh: str) -> DataFrame:
    """Severe, Moderate or Mild by exact score percentiles."""
    return E.quantile_severity(_results(spark, wh)).select("id", "anomaly_score", "severity")


def approx_severity(spark: SparkSession, wh: str) -> DataFrame:
    """Severe, Moderate or Mild by approximate score percentiles, with the cuts."""
    return E.approx_severity(_results(spark, wh)).select("id", "anomaly_score", "severity", "p70", "p90")


def densest_window(spark: SparkSession, wh: str, days: int = 7) -> DataFrame:
    """All rows of the seven-day window with the most flagged rows."""
    return R.densest_window(_results(spark, wh), days)


def run_summary(spark: SparkSession, wh: str) -> DataFrame:
    """Counts, score range and strengths of the stored run."""
    m = _metrics(spark, wh)
    raw = m.agg(F.count(F.lit(1)).alias("n"))
    cleaned = C.clean_metrics(TB.model_input(m)).agg(F.count(F.lit(1)).alias("n"))
    return R.run_summary(raw, cleaned, _results(spark, wh))


def model_summary(spark: SparkSession, wh: str) -> DataFrame:
    """The stored model's parameters and the rows it scored."""
    return R.model_summary(_results(spark, wh), TB.read_table(spark, wh, "model_params"))


def dominant_driver(spark: SparkSession, wh: str) -> DataFrame:
    """Each reading's feature farthest from the table mean."""
    return E.dominant_driver(_metrics(spark, wh)).select("id", "dominant_driver")


# --- model ---------------------------------------------------------------------------------------

def feature_matrix(spark: SparkSession, wh: str) -> DataFrame:
    """Cleaned readings' features in model order."""
    return SC.feature_matrix(_cleaned(spark, wh))


def scaler_fit(spark: SparkSession, wh: str) -> DataFrame:
    """Mean and population deviation of each feature over cleaned readings."""
    return SC.scaler_fit(_cleaned(spark, wh))


def standardize(spark: SparkSession, wh: str) -> DataFrame:
    """z-scores of cleaned readings."""
    cleaned = _cleaned(spark, wh)
    z = SC.standardize(cleaned, SC.scaler_fit(cleaned))
    return z.select("id", *TR.Z_COLUMNS)


def _interpreted(spark, wh) -> DataFrame:
    cleaned = _cleaned(spark, wh)
    return E.add_interpretation(SC.standardize(cleaned, SC.scaler_fit(cleaned)))


def top_driver(spark: SparkSession, wh: str) -> DataFrame:
    """Each cleaned reading's strongest driver phrase and driver count."""
    return _interpreted(spark, wh).select("id", "top_driver", "driver_count")


def explanation(spark: SparkSession, wh: str) -> DataFrame:
    """A sentence per cleaned reading naming its drivers."""
    return _interpreted(spark, wh).select("id", "explanation")


def forest_score(spark: SparkSession, wh: str) -> DataFrame:
    """Scores and flags of complete readings by the stored model."""
    scaler, nodes, params = _model(spark, wh)
    return TR.score_with_model(_metrics(spark, wh), scaler, nodes, params).select("id", "anomaly_score", "is_anomaly")


def anomaly_strength(spark: SparkSession, wh: str) -> DataFrame:
    """Strength labels of the stored model's scores."""
    scored = forest_score(spark, wh)
    return scored.select("id", "anomaly_score", E.strength_label("anomaly_score").alias("strength"))


def strangest_readings(spark: SparkSession, wh: str, n: int = 10) -> DataFrame:
    """The strangest cleaned readings by the stored model, with their drivers."""
    scaler, nodes, params = _model(spark, wh)
    return TR.strangest_readings(_cleaned(spark, wh), scaler, nodes, params, n)


def context_features(spark: SparkSession, wh: str) -> DataFrame:
    """Each reading against its own host's last day, and network traffic per minute."""
    return CX.context_features(_metrics(spark, wh))


def detector_comparison(spark: SparkSession, wh: str) -> DataFrame:
    """Cleaned readings that the stored forest or a simpler detector flags; how often two agree is written beside them."""
    cleaned = _cleaned(spark, wh)
    z = SC.standardize(cleaned, SC.fit_scaler_values(cleaned)[0])
    largest = F.greatest(*[F.abs(c) for c in TR.Z_COLUMNS])
    # The forest standardizes with its own stored scaler, so the other detectors' values come first.
    rated = z.withColumns({"distance": D.mahalanobis_distance(z, S.FEATURES), "max_zscore": largest}).drop(*TR.Z_COLUMNS)
    folder = scratch_path(spark, "detectors")
    scored = TR.score_with_model(rated, *_model(spark, wh)).select("id", "host", "timestamp", *D.DETECTORS)
    scored.write.parquet(f"{folder}/rated")
    flagged = D.flag_highest(spark.read.schema(scored.schema).parquet(f"{folder}/rated")).where(" + ".join(D.DETECTORS.values()) + " > 0")
    flagged.write.parquet(f"{folder}/flagged")
    flagged = spark.read.schema(flagged.schema).parquet(f"{folder}/flagged")
    D.detector_agreement(flagged).write.parquet(f"{folder}/agreement")
    return flagged


def model_drift(spark: SparkSession, wh: str) -> DataFrame:
    """How far each feature has moved since the stored model was trained, and how much the model flags now."""
    cleaned, (scaler, nodes, params) = _cleaned(spark, wh), _model(spark, wh)
    return R.model_drift(cleaned, TR.score_with_model(cleaned, scaler, nodes, params), scaler, params)


def anomaly_scoring(spark: SparkSession, wh: str) -> DataFrame:
    """Every cleaned reading scored, flagged and explained by a freshly fitted model."""
    return TR.anomaly_scoring(_cleaned(spark, wh))


def forest_fit(spark: SparkSession, wh: str) -> DataFrame:
    """Fit scaler and forest on the cleaned readings, store them, and return the stored nodes."""
    cleaned = _cleaned(spark, wh)
    scored, model = TR.fit_and_score(cleaned)
    location = scratch_path(spark, "model")
    ST.save_model(model.scaler, model.forest.nodes, model.forest.params_frame(spark), location)
    return ST.load_model(spark, location)["forest_nodes"]


def training_job(spark: SparkSession, wh: str) -> DataFrame:
    """A full training run, published under a fresh folder; returns its results."""
    run = TR.training_job(spark, _metrics(spark, wh), scratch_path(spark, "training"))
    return run.results


def model_store(spark: SparkSession, wh: str) -> DataFrame:
    """The stored model saved and reloaded; returns the reloaded node table."""
    scaler, nodes, params = _model(spark, wh)
    location = scratch_path(spark, "model")
    ST.save_model(scaler, nodes, params, location)
    return ST.load_model(spark, location)["forest_nodes"]


# --- sinks ---------------------------------------------------------------------------------------

def last_day(stored_metrics: DataFrame):
    """The calendar date of the newest parsed reading."""
    return stored_metrics.agg(F.to_date(F.max(parse_local_timestamp("timestamp"))).alias("d")).first()["d"]


def daily_export(spark: SparkSession, wh: str, day=None) -> DataFrame:
    """One day of readings exported to CSV and read back (default: the last day)."""
    stored = TB.read_table(spark, wh, "metrics")
    day = day or last_day(stored)
    folder = EX.daily_export(stored, day, scratch_path(spark, "daily_exports"))
    return EX.read_export(spark, folder)


def metrics_append(spark: SparkSession, wh: str) -> DataFrame:
    """Stored readings appended to a fresh day-partitioned table, read back."""
    path = scratch_path(spark, "metrics_table")
    ST.metrics_append(spark, TB.read_table(spark, wh, "metrics"), path)
    return ST.read_metrics_table(spark, path)


def results_overwrite(spark: SparkSession, wh: str) -> DataFrame:
    """Scored rows written as a fresh results table, read back."""
    path = scratch_path(spark, "anomaly_results")
    ST.results_overwrite(_results(spark, wh), path)
    return ST.read_results_table(spark, path)


def filtered_export(spark: SparkSession, wh: str) -> DataFrame:
    """The explorer's rows exported to CSV and read back."""
    selection = R.explore_anomalies(_results(spark, wh))
    return EX.filtered_export(selection, scratch_path(spark, "explorer_export"))


def table_report(spark: SparkSession, wh: str) -> DataFrame:
    """Columns, types and row counts of every stored table; five sample rows of each are written beside it."""
    tables = {name: TB.read_table(spark, wh, name) for name in S.STORED_SCHEMAS}
    profile, samples = ST.table_report(tables)
    folder = scratch_path(spark, "table_report")
    profile.write.parquet(f"{folder}/profile")
    samples.write.parquet(f"{folder}/samples")
    return spark.read.parquet(f"{folder}/profile").orderBy("table_name", "position")


def ingest_raw_readings(spark: SparkSession, wh: str) -> DataFrame:
    """Raw samples ingested into a fresh day-partitioned metrics table, read back."""
    path = scratch_path(spark, "metrics_table")
    IN.ingest_raw_readings(spark, TB.read_table(spark, wh, "raw_readings"), path)
    return ST.read_metrics_table(spark, path)


def fleet_refresh(spark: SparkSession, wh: str) -> DataFrame:
    """Raw samples to a report on each host, through a fresh warehouse of stored readings, results, model and exports."""
    return RF.refresh_fleet(spark, TB.read_table(spark, wh, "raw_readings"), scratch_path(spark, "warehouse"))


# --- streams -------------------------------------------------------------------------------------

def stream_ingest(spark: SparkSession, wh: str) -> DataFrame:
    """Raw samples ingested as a stream into a fresh table, read back."""
    table = scratch_path(spark, "stream_metrics")
    q = SI.start_batched_ingest(spark, TB.table_files(wh, "raw_readings"), table, scratch_path(spark, "stream_ckpt"))
    q.awaitTermination()
    return ST.read_metrics_table(spark, table)


def stream_score(spark: SparkSession, wh: str) -> DataFrame:
    """Stored readings scored as a stream into a fresh sink, read back."""
    scaler, nodes, params = _model(spark, wh)
    sink = scratch_path(spark, "stream_scores")
    q = SS.start_scoring(spark, TB.table_files(wh, "metrics"), scaler, nodes, params, sink, scratch_path(spark, "stream_ckpt"))
    q.awaitTermination()
    return spark.read.schema("id bigint, anomaly_score double, is_anomaly int").parquet(sink)


def stream_host_status(spark: SparkSession, wh: str) -> DataFrame:
    """Each host's current status kept by a stream, read back."""
    table = scratch_path(spark, "host_status")
    q = SH.start_status(spark, TB.table_files(wh, "raw_readings"), table, scratch_path(spark, "stream_ckpt"))
    q.awaitTermination()
    return SH.current_status(spark, table)


def stream_anomaly_alerts(spark: SparkSession, wh: str) -> DataFrame:
    """An alert for each high-risk anomaly among the raw samples, raised by a stream and read back."""
    folder = scratch_path(spark, "alerts")
    SA.start_alerts(spark, TB.table_files(wh, "raw_readings"), f"{folder}/metrics", f"{folder}/alerts", f"{folder}/checkpoint",
                    *_model(spark, wh)).awaitTermination()
    return spark.read.schema(SA.ALERTS).parquet(f"{folder}/alerts")


def stream_silence_alerts(spark: SparkSession, wh: str, limit_minutes: float = S.GAP_LIMIT_MINUTES) -> DataFrame:
    """An alert for each time that a host stopped reporting while others went on, raised by a stream and read back."""
    folder = scratch_path(spark, "silence_alerts")
    SL.start_silence_alerts(spark, TB.table_files(wh, "raw_readings"), f"{folder}/alerts", f"{folder}/checkpoint", limit_minutes).awaitTermination()
    return spark.read.schema(SL.ALERTS).parquet(f"{folder}/alerts")


# --- pages ---------------------------------------------------------------------------------------

def overview_page(spark: SparkSession, wh: str) -> DataFrame:
    """Every section of the overview view."""
    return PG.as_sections(PG.overview_page(_metrics(spark, wh), _results(spark, wh)))


def anomalies_page(spark: SparkSession, wh: str) -> DataFrame:
    """Every section of the anomaly explorer view."""
    return PG.as_sections(PG.anomalies_page(_results(spark, wh)))


def diagnostics_page(spark: SparkSession, wh: str) -> DataFrame:
    """Every section of the model diagnostics view."""
    return PG.as_sections(PG.diagnostics_page(_results(spark, wh), TB.read_table(spark, wh, "model_params")))


def system_page(spark: SparkSession, wh: str) -> DataFrame:
    """Every section of the system view."""
    return PG.as_sections(PG.system_page(_metrics(spark, wh)))


# --- fleet follow-ups ----------------------------------------------------------------------------

def stale_hosts(spark: SparkSession, wh: str, as_of=DEFAULT_AS_OF, limit_minutes: float = 60.0) -> DataFrame:
    """Hosts silent for over an hour before ``as_of``."""
    return SR.stale_hosts(_metrics(spark, wh), as_of, limit_minutes)


def counter_reset_reboots(spark: SparkSession, wh: str) -> DataFrame:
    """Per host, counter falls with and without a reboot."""
    return SR.counter_reset_reboots(_metrics(spark, wh))


def host_baseline_drift(spark: SparkSession, wh: str) -> DataFrame:
    """Per host and week, means and their change from the previous week."""
    return SR.host_baseline_drift(_metrics(spark, wh))


def host_drift_alerts(spark: SparkSession, wh: str, limit: float = 2.0) -> DataFrame:
    """Hosts and weeks whose mean CPU, memory or disk moved by more than ``limit`` percentage points."""
    return SR.host_drift_alerts(_metrics(spark, wh), limit)


def flag_runs(spark: SparkSession, wh: str) -> DataFrame:
    """Per host, runs of consecutive flagged readings."""
    return R.flag_runs(_results(spark, wh))


def host_scores(spark: SparkSession, wh: str) -> DataFrame:
    """Per host: scored and flagged rows, share of the fleet's flags, and score quantiles."""
    return R.host_scores(_results(spark, wh))


def host_weekly_flags(spark: SparkSession, wh: str) -> DataFrame:
    """Per host and week: scored and flagged rows, and the change from the previous week."""
    return R.host_weekly_flags(_results(spark, wh))


def disk_forecast(spark: SparkSession, wh: str, level: float = S.DISK_WARNING) -> DataFrame:
    """Per host, how fast the disk is filling and how many days remain until it reaches the warning level."""
    return SR.disk_forecast(_metrics(spark, wh), level)


def shared_incidents(spark: SparkSession, wh: str) -> DataFrame:
    """Hours in which several hosts were flagged together."""
    return R.shared_incidents(_results(spark, wh))


def hour_of_week_baselines(spark: SparkSession, wh: str) -> DataFrame:
    """What is normal for each host at each hour of the week, from sketches that are stored for later readings."""
    return B.baselines(B.add_readings(spark, _metrics(spark, wh), scratch_path(spark, "baselines")))


def level_shifts(spark: SparkSession, wh: str, slack: float = 0.5, limit: float = 10.0) -> DataFrame:
    """When a host's CPU, memory or disk use moved to another level and stayed there."""
    return SF.level_shifts(_metrics(spark, wh), slack, limit)


def memory_leaks(spark: SparkSession, wh: str) -> DataFrame:
    """How fast memory use grew during each boot of a host."""
    return BT.memory_leaks(TB.load_raw_readings(spark, wh))


def recent_forest(spark: SparkSession, wh: str, half_life_days: float = 7.0) -> DataFrame:
    """The forest refitted on samples that favour recent readings: how often each reading was drawn, and its score."""
    return TR.recent_forest(spark, _cleaned(spark, wh), scratch_path(spark, "recent_forest"), half_life_days)


def metrics_repair(spark: SparkSession, wh: str) -> DataFrame:
    """The stored series without double inserts and with deltas in order of time, written as a table by day and read back."""
    folder = scratch_path(spark, "repaired")
    return UP.repair_table(spark, TB.read_table(spark, wh, "metrics"), f"{folder}/metrics", f"{folder}/quarantine").drop("day")


def series_compaction(spark: SparkSession, wh: str, keep_days: float = 7) -> DataFrame:
    """One summary per host and hour for all readings but those of the last days."""
    return UP.compact_series(spark, _metrics(spark, wh), scratch_path(spark, "series"), keep_days)


def similar_incidents(spark: SparkSession, wh: str, k: int = 5, gap_hours: float = 24.0) -> DataFrame:
    """For each flagged reading, the earlier anomalies most like it."""
    return find_similar_incidents(_results(spark, wh), k, gap_hours)


def peer_outliers(spark: SparkSession, wh: str, limit: float = 20.0) -> DataFrame:
    """Hours in which a host's CPU, memory or disk use was far from that of hosts with the same role."""
    return SR.peer_outliers(_metrics(spark, wh), limit)


def alert_digest(spark: SparkSession, wh: str) -> DataFrame:
    """Per host and day with alerts: their number, the worst one, and the reboots and level shifts of that day."""
    return DG.alert_digest(_metrics(spark, wh), _results(spark, wh))
