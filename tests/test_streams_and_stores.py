"""Streams equal their batch jobs across micro-batches and restarts; stores round-trip."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.plans import ingest as IN
from hostwatch.plans import jobs
from hostwatch.plans import training as TR
from hostwatch.sources import store as ST
from hostwatch.sources import tables as TB
from hostwatch.streaming import ingest as SI
from hostwatch.streaming import scoring as SS
from hostwatch.streaming import status as SH
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def split_by_id(df, folder, parts):
    """Write ``df`` as ``parts`` files of ascending id ranges, one folder per part (arrival order)."""
    bounds = df.approxQuantile("id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    out = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("id") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("id") <= edges[i + 1])
        path = os.path.join(folder, f"part{i}")
        df.where(cond).coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _sorted(df):
    return df.orderBy("id").toPandas()


@pytest.mark.parametrize("start", [SI.start_ingest, SI.start_batched_ingest])
def test_stream_ingest_equals_batch_after_restart(spark, sf0001, tmp_dir, start):
    raw = TB.read_table(spark, sf0001, "raw_readings")
    parts = split_by_id(raw, os.path.join(tmp_dir, "parts"), 4)
    source = os.path.join(tmp_dir, "incoming")
    os.makedirs(source)
    table, ckpt = os.path.join(tmp_dir, "metrics"), os.path.join(tmp_dir, "ckpt")
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(source, f"{i}-{name}"))
        # A new query from the same checkpoint each time: a restart between batches.
        start(spark, source, table, ckpt, files_per_trigger=1).awaitTermination()
    streamed = ST.read_metrics_table(spark, table)
    assert streamed.count() == streamed.select("id").distinct().count()
    batch = IN.derive_metrics(raw)
    assert_same_rows(_sorted(streamed), _sorted(batch), ordered=True)


def test_batch_ingest_in_splits_equals_one_run(spark, sf0001, tmp_dir):
    raw = TB.read_table(spark, sf0001, "raw_readings")
    parts = split_by_id(raw, os.path.join(tmp_dir, "parts"), 3)
    table = os.path.join(tmp_dir, "metrics")
    for part in parts:
        IN.ingest_raw_readings(spark, spark.read.schema(S.RAW_READINGS).parquet(part), table)
    IN.ingest_raw_readings(spark, spark.read.schema(S.RAW_READINGS).parquet(parts[-1]), table)
    assert_same_rows(_sorted(ST.read_metrics_table(spark, table)), _sorted(IN.derive_metrics(raw)), ordered=True)


def test_ingest_looks_for_copies_once(spark, sf0001, tmp_dir, monkeypatch):
    """Each search for copies shuffles all readings."""
    raw, searches = TB.read_table(spark, sf0001, "raw_readings"), []
    plain = type(raw).dropDuplicates
    monkeypatch.setattr(type(raw), "dropDuplicates", lambda df, subset=None: searches.append(subset) or plain(df, subset))
    IN.ingest_raw_readings(spark, raw, os.path.join(tmp_dir, "metrics"))
    assert searches == [["id"]]


@pytest.mark.parametrize("share_written", [0, 3, 1])
def test_ingest_can_be_repeated_after_a_failure(spark, sf0001, tmp_dir, monkeypatch, share_written):
    """A run that stops with none, a third or all of its rows appended is repeated, and later ids follow."""
    raw = TB.read_table(spark, sf0001, "raw_readings")
    parts = [spark.read.schema(S.RAW_READINGS).parquet(p) for p in split_by_id(raw, os.path.join(tmp_dir, "parts"), 3)]
    table = os.path.join(tmp_dir, "metrics")
    IN.ingest_raw_readings(spark, parts[0], table)

    def fail(spark, rows, path, **options):
        if share_written:
            append(spark, rows.where(F.col("id") % share_written == 0), path, **options)
        raise OSError("stopped")

    append = ST.metrics_append
    monkeypatch.setattr(ST, "metrics_append", fail)
    with pytest.raises(OSError):
        IN.ingest_raw_readings(spark, parts[1], table)
    monkeypatch.undo()
    IN.ingest_raw_readings(spark, parts[1], table)
    IN.ingest_raw_readings(spark, parts[2], table)
    assert_same_rows(_sorted(ST.read_metrics_table(spark, table)), _sorted(IN.derive_metrics(raw)), ordered=True)


def test_late_ids_follow_their_stored_neighbours(spark, sf0001, tmp_dir):
    """Ids that arrive below stored ones continue from the rows just before them, in ranges of a few rows as well."""
    raw = TB.read_table(spark, sf0001, "raw_readings")
    late = (F.col("id") % 50 == 0)
    table = os.path.join(tmp_dir, "metrics")
    IN.ingest_raw_readings(spark, raw.where(~late), table)
    stored, (state, _) = ST.read_metrics_table(spark, table), IN.read_host_state(spark, table)
    new = raw.where(late).dropDuplicates(["id"])
    want = _sorted(IN.derive_metrics(raw).where(late))
    for rows in (5, 10_000):
        assert_same_rows(_sorted(IN.derive_metrics(new, IN.rows_before(stored, state, new, rows))), want, ordered=True)


def test_stream_score_equals_batch(spark, sf0001, tmp_dir):
    metrics = TB.read_table(spark, sf0001, "metrics")
    parts = split_by_id(metrics, os.path.join(tmp_dir, "parts"), 3)
    source = os.path.join(tmp_dir, "incoming")
    os.makedirs(source)
    scaler, nodes, params = jobs._model(spark, sf0001)
    sink, ckpt = os.path.join(tmp_dir, "scores"), os.path.join(tmp_dir, "ckpt")
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(source, f"{i}-{name}"))
        SS.start_scoring(spark, source, scaler, nodes, params, sink, ckpt, files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(sink)
    want = jobs.forest_score(spark, sf0001)
    assert_same_rows(_sorted(got), _sorted(want), ordered=True)


def test_stream_status_keeps_latest(spark, sf0001, tmp_dir):
    raw = TB.read_table(spark, sf0001, "raw_readings")
    parts = split_by_id(raw, os.path.join(tmp_dir, "parts"), 3)
    source = os.path.join(tmp_dir, "incoming")
    os.makedirs(source)
    table, ckpt = os.path.join(tmp_dir, "status"), os.path.join(tmp_dir, "ckpt")
    # Deliver the last part first and again at the end: late and repeated rows change nothing.
    for i, part in enumerate([parts[2], parts[0], parts[1], parts[2]]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(source, f"{i}-{name}"))
        SH.start_status(spark, source, table, ckpt).awaitTermination()
    got = SH.current_status(spark, table).orderBy("host").toPandas()
    want = jobs.stream_host_status(spark, sf0001).orderBy("host").toPandas()
    assert_same_rows(got, want, ordered=True)


@pytest.mark.parametrize("job, table", [
    (jobs.stream_host_status, "raw_readings"), (jobs.stream_ingest, "raw_readings"), (jobs.stream_anomaly_alerts, "raw_readings"),
    (jobs.stream_silence_alerts, "raw_readings"), (jobs.stream_score, "metrics")])
def test_streams_read_tables_of_several_files(spark, sf0001, tmp_dir, job, table):
    for name in os.listdir(sf0001):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(tmp_dir, name))
    spark.read.parquet(TB.table_path(sf0001, table)).repartition(3).write.parquet(TB.table_path(tmp_dir, table))
    got, want = job(spark, tmp_dir), job(spark, sf0001)
    assert want.count() > 0
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_metrics_append_ignores_repeated_batch(spark, sf0001, tmp_dir):
    rows = TB.read_table(spark, sf0001, "metrics")
    path = os.path.join(tmp_dir, "metrics")
    ST.metrics_append(spark, rows, path)
    ST.metrics_append(spark, rows, path)
    t = ST.read_metrics_table(spark, path)
    assert t.count() == rows.count() == t.select("id").distinct().count()


def test_results_overwrite_replaces_every_day(spark, sf0001, tmp_dir):
    results = TB.load_results(spark, sf0001)
    path = os.path.join(tmp_dir, "results")
    ST.results_overwrite(results, path)
    second = results.limit(7).withColumn("extra", F.lit(1))
    ST.results_overwrite(second, path)
    back = ST.read_results_table(spark, path)
    assert back.count() == 7 and "extra" not in back.columns


def test_run_log_appends_one_row_each(spark, sf0001, tmp_dir):
    results = TB.load_results(spark, sf0001)
    log = os.path.join(tmp_dir, "log")
    assert ST.run_log_append(spark, log, results, 1000, dt.datetime(2025, 9, 1, 1, 2, 3)) == 1
    assert ST.run_log_append(spark, log, results, 1000) == 2
    rows = ST.read_run_log(spark, log).orderBy("run_id").collect()
    assert [r.run_id for r in rows] == [1, 2]
    assert rows[0].trained_at == dt.datetime(2025, 9, 1, 1, 2, 3)
    assert rows[0].removed_rows == 1000 - results.count()
    assert rows[0].features_used == list(S.FEATURES)


def test_model_store_round_trip_and_missing_part(spark, sf0001, tmp_dir):
    scaler, nodes, params = jobs._model(spark, sf0001)
    loc = os.path.join(tmp_dir, "model")
    ST.save_model(scaler, nodes, params, loc)
    back = ST.load_model(spark, loc)
    for name, df in (("scaler_params", scaler), ("forest_nodes", nodes), ("model_params", params)):
        assert sorted(back[name].collect()) == sorted(df.collect())
    metrics = TB.load_metrics(spark, sf0001)
    a = TR.score_with_model(metrics, scaler, nodes, params).select("id", "anomaly_score").orderBy("id").collect()
    b = TR.score_with_model(metrics, back["scaler_params"], back["forest_nodes"], back["model_params"]) \
        .select("id", "anomaly_score").orderBy("id").collect()
    assert a == b
    with pytest.raises(ST.MissingModelPartError, match="forest_nodes"):
        partial = os.path.join(tmp_dir, "partial")
        scaler.write.parquet(os.path.join(partial, "scaler_params"))
        params.write.parquet(os.path.join(partial, "model_params"))
        ST.load_model(spark, partial)


def test_training_job_publishes_after_writes(spark, sf0001, tmp_dir):
    metrics = TB.load_metrics(spark, sf0001)
    run1 = TR.training_job(spark, metrics, tmp_dir, n_estimators=20)
    run2 = TR.training_job(spark, metrics, tmp_dir, n_estimators=20)
    assert (run1.run_id, run2.run_id) == (1, 2)
    log = ST.read_run_log(spark, run2.log_path).collect()
    assert len(log) == 2 and {r.model_name for r in log} == {S.MODEL_NAME}
    assert TB.load_results(spark, tmp_dir).count() == run2.results.count()
    flagged = run2.results.where("is_anomaly = 1").count()
    assert flagged <= 0.02 * run2.results.count() + 1
    empty = metrics.limit(0)
    with pytest.raises(ValueError):
        TR.training_job(spark, empty, tmp_dir)


def test_results_scan_of_absent_table_is_typed_and_empty(spark, tmp_dir):
    df = TB.results_scan(spark, tmp_dir)
    assert df.count() == 0
    assert df.schema == S.RESULTS_TYPED


def test_stream_continues_counters_of_a_batch_table(spark, sf0001, tmp_dir):
    raw = TB.read_table(spark, sf0001, "raw_readings")
    parts = split_by_id(raw, os.path.join(tmp_dir, "parts"), 3)
    batch_table = os.path.join(tmp_dir, "batch_metrics")
    IN.ingest_raw_readings(spark, spark.read.schema(S.RAW_READINGS).parquet(parts[0]), batch_table)
    source = os.path.join(tmp_dir, "incoming")
    os.makedirs(source)
    for i, part in enumerate(parts[1:]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(source, f"{i}-{name}"))
    stream_table = os.path.join(tmp_dir, "stream_metrics")
    SI.start_ingest(spark, source, stream_table, os.path.join(tmp_dir, "ckpt"), files_per_trigger=1,
                    seed_table=batch_table).awaitTermination()
    both = ST.read_metrics_table(spark, batch_table).unionByName(ST.read_metrics_table(spark, stream_table))
    assert_same_rows(_sorted(both), _sorted(IN.derive_metrics(raw)), ordered=True)
