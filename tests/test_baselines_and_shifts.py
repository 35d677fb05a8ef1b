"""Hourly baselines and level shifts against plain computations."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from hostwatch.operators import baselines, shifts
from hostwatch.sources import tables as TB

METRICS = ["cpu_percent", "memory_percent", "disk_percent"]


def _metrics(spark, table):
    return TB.load_metrics(spark, os.path.join(os.environ["TEST_DATA_DIR"], table)).where("timestamp IS NOT NULL")


@pytest.mark.parametrize("parts", [1, 3])
@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_baselines(spark, tmp_dir, table, parts):
    metrics = _metrics(spark, table)
    for i in range(parts):
        sketches = baselines.add_readings(spark, metrics.where(f"id % {parts} = {i}"), tmp_dir)
    got = baselines.baselines(sketches).toPandas()
    rows = metrics.toPandas()
    rows = rows.assign(weekday=rows["timestamp"].dt.weekday + 1, hour=rows["timestamp"].dt.hour).melt(["host", "weekday", "hour"], METRICS, "metric", "value").dropna()
    groups = {k: np.sort(v.to_numpy()) for k, v in rows.groupby(baselines.GROUP)["value"]}
    assert len(got) == len(groups)
    for r in got.itertuples():
        v = groups[r.host, r.weekday, r.hour, r.metric]
        assert r.readings == len(v) and r.low <= r.median <= r.high
        for q, found in ((0.05, r.low), (0.5, r.median), (0.95, r.high)):
            assert v[max(0, math.floor((q - 0.01) * (len(v) - 1)))] <= found <= v[math.ceil((q + 0.01) * (len(v) - 1))]


def test_baselines_of_many_values(spark):
    """A group that is much larger than its sketch."""
    rows = spark.range(300_000, numPartitions=8).selectExpr("'a' AS host", "TIMESTAMP_NTZ '2025-09-01 05:00:00' AS timestamp",
                                                            "CAST(id * 7919 % 300000 AS DOUBLE) AS cpu_percent", "NULL AS memory_percent", "NULL AS disk_percent")
    r = baselines.baselines(baselines.sketch_hours(rows)).first()
    assert (r["weekday"], r["hour"], r["metric"], r["readings"]) == (1, 5, "cpu_percent", 300_000)
    assert all(abs(r[name] / 300_000 - q) < 0.01 for name, q in baselines.QUANTILES.items())


def _plain_shifts(metrics, slack, limit):
    out = {}
    for host, of_host in metrics.toPandas().sort_values(["timestamp", "id"]).groupby("host"):
        for metric in METRICS:
            rows = of_host[of_host[metric].between(0, 100)]
            x = rows[metric].to_numpy()
            if len(x) == 0 or x.min() == x.max():
                continue
            for direction, sign in (("up", 1), ("down", -1)):
                s, run = 0.0, []
                for i, z in enumerate(sign * (x - x.mean()) / x.std()):
                    s = max(0.0, s + z - slack)
                    if s > 1e-9:
                        run.append((i, s))
                    if run and (s <= 1e-9 or i == len(x) - 1):
                        peak = max(v for _, v in run)
                        if peak > limit + 1e-9:
                            end = next(j for j, v in run if v >= peak - 1e-9)
                            detected = next(j for j, v in run if v > limit + 1e-9)
                            first = run[0][0]
                            at = rows["timestamp"].to_numpy()
                            out[rows["id"].iloc[first], metric, direction] = (
                                host, at[first], at[detected], at[end], end - first + 1, pytest.approx(x[first:end + 1].mean()), pytest.approx(x.mean()))
                        run = []
    return out


@pytest.mark.parametrize(("table", "rows_per_bucket"), [("sf0.01", 4_000_000), ("sf0.01", 500), ("odd", 70)])
def test_level_shifts(spark, table, rows_per_bucket):
    metrics = _metrics(spark, table)
    got = shifts.level_shifts(metrics, limit=5.0, rows_per_bucket=rows_per_bucket).toPandas()
    want = _plain_shifts(metrics, 0.5, 5.0)
    assert len(want) > 20 and len(got) == len(want)
    assert {(r.id, r.metric, r.direction): (r.host, np.datetime64(r.started_at), np.datetime64(r.detected_at), np.datetime64(r.ended_at), r.readings, r.level, r.usual_level)
            for r in got.itertuples()} == want


def test_level_shifts_write_no_row_per_reading(spark, monkeypatch):
    """What the job writes for itself grows with hosts and shifts, not with readings."""
    metrics, written = _metrics(spark, "sf0.01"), []

    def staged(df, name):
        found = shifts_staged(df, name)
        written.append(found.count())
        return found

    shifts_staged = shifts.staged
    monkeypatch.setattr(shifts, "staged", staged)
    shifts.level_shifts(metrics)
    assert written and max(written) < metrics.count() / 10
