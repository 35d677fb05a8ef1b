"""Hand-derived edge cases for cleaning, scaling, explanation, reports and formatting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.functions import formatting as FM
from hostwatch.functions.timestamps import parse_local_timestamp
from hostwatch.operators import cleaning as C
from hostwatch.operators import explain as E
from hostwatch.operators import reports as R
from hostwatch.operators import scaling as SC
from hostwatch.operators import series as SR

MODEL_INPUT = "id bigint, host string, timestamp timestamp_ntz, " + ", ".join(f"{f} double" for f in S.FEATURES)


def ts(text):
    return dt.datetime.fromisoformat(text)


def model_rows(spark, rows):
    """Model-input rows from (id, time text or None, six feature values)."""
    data = [(i, "h", None if t is None else ts(t), *vals) for i, t, *vals in rows]
    return spark.createDataFrame(data, MODEL_INPUT)


def test_parse_timestamps_each_value_alone(spark):
    texts = ["2025-09-01T10:00:00", "2025-09-01 10:00:00.5", " 2025-09-01T10:00:00.123456 ",
             "2025-09-31 10:00:00", "2025-09-01 25:00:00", "N/A", "", None, "2025-09-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["ts"] for r in df.select(parse_local_timestamp("t").alias("ts")).collect()]
    assert got == [ts("2025-09-01T10:00:00"), ts("2025-09-01 10:00:00.500000"),
                   ts("2025-09-01 10:00:00.123456"), None, None, None, None, None, None]


def test_on_minute_ignores_fraction(spark):
    df = model_rows(spark, [(1, "2025-09-01 10:00:00", *[1.0] * 6), (2, "2025-09-01 10:01:00.900000", *[1.0] * 6),
                            (3, "2025-09-01 10:02:01", *[1.0] * 6), (4, None, *[1.0] * 6)])
    assert sorted(r.id for r in C.on_minute(df).collect()) == [1, 2]


def test_valid_ranges_keep_both_ends(spark):
    rows = [(i, "2025-09-01 10:00:00", cpu, 50.0, 50.0, 1.0, 1.0, 1.0)
            for i, cpu in enumerate([-0.1, 0.0, 100.0, 100.1, None])]
    assert sorted(r.cpu_percent for r in C.valid_ranges(model_rows(spark, rows)).collect()) == [0.0, 100.0]


def test_nonnegative_deltas(spark):
    rows = [(i, "2025-09-01 10:00:00", 1.0, 1.0, 1.0, s, 1.0, 1.0) for i, s in enumerate([-1.0, 0.0, None])]
    assert [r.net_sent_delta_mb for r in C.nonnegative_deltas(model_rows(spark, rows)).collect()] == [0.0]


def test_clip_ranges_keeps_null_and_is_idempotent(spark):
    rows = [(i, "2025-09-01 10:00:00", cpu, 1.0, 1.0, -3.0, 1.0, 1.0) for i, cpu in enumerate([-5.0, 50.0, 120.0, None])]
    once = C.clip_ranges(model_rows(spark, rows))
    assert [r.cpu_percent for r in once.orderBy("id").collect()] == [0.0, 50.0, 100.0, None]
    assert {r.net_sent_delta_mb for r in once.collect()} == {0.0}
    assert C.clip_ranges(once).orderBy("id").collect() == once.orderBy("id").collect()


@pytest.mark.parametrize("final_rows", [1, 50_000])
def test_trim_outliers_two_rounds(spark, final_rows):
    rows = [(i, "2025-09-01 10:00:00", 1.0, 1.0, 1.0, v, v, 1.0) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0])]
    df = model_rows(spark, rows)
    cs, cr = C.outlier_cuts(df, final_rows=final_rows)
    assert cs == pytest.approx(98.08)
    assert cr == pytest.approx(3.985)
    assert C.trim_outliers(df).count() == 3


def test_require_columns_names_every_missing(spark):
    df = spark.createDataFrame([(1, "x")], "id bigint, timestamp string")
    with pytest.raises(C.MissingColumnsError) as err:
        C.require_columns(df)
    for f in S.FEATURES:
        assert f in str(err.value)


def test_scaler_population_deviation_and_constant(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0), (4, 10.0, 5.0)], "id bigint, a double, b double")
    sc = {r.feature: r for r in SC.scaler_fit(df, ["a", "b"]).collect()}
    assert sc["a"].mean == pytest.approx(4.0) and sc["a"].scale == pytest.approx(3.535534, rel=1e-6)
    assert sc["b"].scale == 1.0
    z = SC.standardize(df, SC.scaler_fit(df, ["a", "b"])).orderBy("id").collect()
    assert z[-1]["a_zscore"] == pytest.approx(1.697056, rel=1e-6)
    assert {r["b_zscore"] for r in z} == {0.0}


def test_strength_labels(spark):
    df = spark.createDataFrame([(-0.2,), (0.049,), (0.05,), (0.09,)], "s double")
    assert [r[0] for r in df.select(E.strength_label("s")).collect()] == ["weak", "weak", "moderate", "strong"]


def z_frame(spark, zs):
    cols = ", ".join(f"{S.ZSCORE_COLUMNS[f]} double" for f in S.FEATURES)
    return spark.createDataFrame([(i, *z) for i, z in enumerate(zs)], f"id bigint, {cols}")


def test_drivers_and_explanation(spark):
    out = E.add_interpretation(z_frame(spark, [(2.0, -3.0, 0.0, 2.0, 2.0, 0.0), (0.0,) * 6])).orderBy("id").collect()
    assert out[0].top_driver == "Memory usage unusually low"
    assert out[0].driver_count == 4
    assert out[0].explanation == "Memory usage unusually low; CPU usage unusually high; Network sent unusually high"
    assert out[1].top_driver == "CPU usage slightly unusual (low)"
    assert out[1].driver_count == 1
    assert out[1].explanation == "CPU usage slightly unusual (low) compared to normal behaviour"


def test_quantile_severity_cuts(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 11)] + [(11, None)], "id bigint, anomaly_score double")
    got = {r.id: r.severity for r in E.quantile_severity(df).collect()}
    assert [got[i] for i in range(1, 12)] == ["Mild"] * 7 + ["Moderate"] * 2 + ["Severe", "Unknown"]


def test_dominant_driver_skips_constant_and_null(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0, None), (2, 2.0, 5.0, 1.0), (3, 9.0, 5.0, 2.0)],
                               "id bigint, cpu_percent double, memory_percent double, disk_percent double")
    got = {r.id: r.dominant_driver for r in E.dominant_driver(df, ["cpu_percent", "memory_percent", "disk_percent"]).collect()}
    assert got[3] == "cpu_percent" and got[1] == "cpu_percent"


def results_frame(spark, scores, flags=None):
    flags = flags or [1 if s is not None and s > 0 else 0 for s in scores]
    return spark.createDataFrame([(i, s, f) for i, (s, f) in enumerate(zip(scores, flags))],
                                 "id bigint, anomaly_score double, is_anomaly int")


def test_anomaly_rate_empty(spark):
    row = R.anomaly_rate(results_frame(spark, [])).first()
    assert row.anomaly_count == 0 and row.anomaly_rate is None


def test_histogram_edges(spark):
    got = {r.bin: r["count"] for r in R.score_histogram(results_frame(spark, [0.0, 0.5, 1.0])).collect()}
    assert len(got) == 40 and got[1] == 1 and got[21] == 1 and got[40] == 1
    one = R.score_histogram(results_frame(spark, [2.0, 2.0])).collect()
    assert one[0].lower == 1.5 and one[-1].upper == pytest.approx(2.5)


def test_feature_diagnostics_without_flags(spark):
    df = spark.createDataFrame([(1, 1.0, 0), (2, 3.0, 0)], "id bigint, cpu_percent double, is_anomaly int")
    row = R.feature_diagnostics(df, ["cpu_percent"]).first()
    assert row.anomaly_mean is None and row.pattern == "Not enough data" and row.overall_mean == 2.0


def test_rounding_by_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (0.125,)], "x double")
    assert [r[0] for r in df.select(R.round_half_even_binary(F.col("x"), 2)).collect()] == [2.67, 0.12]


def health_rows(spark, rows):
    return spark.createDataFrame(
        [(i, "h", ts("2025-09-01 10:00:00") + dt.timedelta(minutes=i), *v) for i, v in enumerate(rows)],
        "id bigint, host string, timestamp timestamp_ntz, cpu_percent double, memory_percent double, disk_percent double")


@pytest.mark.parametrize("latest,status", [((79.9, 79.9, 84.9), "Healthy"), ((80.0, 0.0, 0.0), "Warning"),
                                           ((None, None, None), "Healthy")])
def test_system_health(spark, latest, status):
    df = health_rows(spark, [(99.0, 99.0, 99.0), latest])
    assert SR.system_health(df).first().status == status


def test_system_health_no_data(spark):
    row = SR.system_health(health_rows(spark, [])).first()
    assert row.status == "No data" and row.cpu_percent is None


@pytest.mark.parametrize("rows_per_bucket", [1, 2, 1_000_000])
def test_gaps_across_buckets(spark, rows_per_bucket):
    times = ["2025-09-01 10:00:00", "2025-09-01 10:10:00", "2025-09-01 10:20:30", "2025-09-04 10:20:30"]
    df = spark.createDataFrame([(i, "h", ts(t)) for i, t in enumerate(times)], "id bigint, host string, timestamp timestamp_ntz")
    got = sorted((r.id, r.gap_minutes) for r in SR.collection_gaps(df, rows_per_bucket=rows_per_bucket).collect())
    assert got == [(2, 10.5), (3, 4320.0)]


@pytest.mark.parametrize("rows_per_bucket", [1, 3, 1_000_000])
def test_counter_deltas_reset_safe(spark, rows_per_bucket):
    # Two hosts interleaved; the second host's totals include a null.
    rows = [(1, "a", 10.0), (2, "b", 5.0), (3, "a", 15.0), (4, "a", 3.0), (5, "b", None), (6, "a", 4.0), (7, "b", 7.0)]
    df = spark.createDataFrame([(i, h, t, t) for i, h, t in rows],
                               "id bigint, host string, net_sent_total_mb double, net_recv_total_mb double")
    got = {r.id: r.net_sent_delta_mb for r in SR.counter_deltas(df, rows_per_bucket).collect()}
    assert got == {1: 0.0, 3: 5.0, 4: 0.0, 6: 1.0, 2: 0.0, 5: None, 7: 0.0}


def test_recent_window_keeps_exact_boundary(spark):
    df = spark.createDataFrame([(1, ts("2025-09-01 00:00:00")), (2, ts("2025-09-08 00:00:00")), (3, ts("2025-08-31 23:59:59")),
                                (4, None)], "id bigint, timestamp timestamp_ntz")
    assert sorted(r.id for r in SR.recent_window(df, 7).collect()) == [1, 2]


def test_date_range_includes_end_of_day(spark):
    df = spark.createDataFrame([(1, "2025-09-01 00:00:00", 1), (2, "2025-09-02 23:59:59.999999", 1),
                                (3, "2025-09-03 00:00:00", 1)], "id bigint, timestamp string, is_anomaly int")
    got = R.date_range(df, "2025-09-01", "2025-09-02")
    assert sorted(r.id for r in got.collect()) == [1, 2]


def test_densest_window_steps_from_first_reading(spark):
    t0 = ts("2025-09-01 12:00:00")
    rows = [(0, t0, 0)] + [(d, t0 + dt.timedelta(days=d), 1) for d in (8, 9)] + [(20, t0 + dt.timedelta(days=12), 0)]
    df = spark.createDataFrame(rows, "id bigint, timestamp timestamp_ntz, is_anomaly int")
    got = sorted(r.id for r in R.densest_window(df).collect())
    # Window k=3 covers [day 3, day 10): the earliest window holding both flags.
    assert got == [8, 9]


def test_formatters(spark):
    df = spark.createDataFrame([(0.0, 999.0), (3600.0, 1250.0), (90061.0, 999999.0), (-1.0, -2500000.0), (None, None)],
                               "secs double, big double")
    out = df.select(FM.format_duration("secs").alias("d"), FM.format_large_number("big").alias("b")).collect()
    assert [r.d for r in out] == ["0s", "1h", "1d 1h 1m 1s", "N/A", "N/A"]
    assert [r.b for r in out] == ["999", "1.2K", "1000.0K", "-2.5M", "N/A"]


def test_format_number_and_percentage(spark):
    df = spark.createDataFrame([(2.0000000001,), (2.5,), (12.345,)], "x double")
    out = df.select(FM.format_number("x").alias("n"), FM.format_percentage("x").alias("p")).collect()
    # Expected texts follow Python's own fixed-point formatting of the same doubles.
    assert [r.n for r in out] == ["2", f"{2.5:.2f}", f"{12.345:.2f}"]
    assert [r.p for r in out] == [f"{2.0000000001:.1f}%", "2.5%", f"{12.345:.1f}%"]


@pytest.mark.parametrize("rows_per_bucket", [1, 2, 1_000_000])
def test_flag_runs_across_buckets(spark, rows_per_bucket):
    t0 = ts("2025-09-01 00:00:00")
    flags = {"a": [1, 1, 0, 1, 1, 1, 0, 0, 1], "b": [0, 1, 1, 0]}
    rows = [(i * 10 + (0 if h == "a" else 5), h, t0 + dt.timedelta(minutes=i), float(i), f)
            for h, fs in flags.items() for i, f in enumerate(fs)]
    df = spark.createDataFrame(rows, "id bigint, host string, timestamp timestamp_ntz, anomaly_score double, is_anomaly int")
    got = [(r.host, r.run_start_id, r.readings, r.peak_score) for r in R.flag_runs(df, rows_per_bucket).collect()]
    assert got == [("a", 0, 2, 1.0), ("a", 30, 3, 5.0), ("a", 80, 1, 8.0), ("b", 15, 2, 2.0)]
