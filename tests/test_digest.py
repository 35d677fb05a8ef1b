"""The daily digest of alerts against a plain count of the same events."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from hostwatch import schema as S
from hostwatch.operators.digest import alert_digest
from hostwatch.plans import jobs


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_digest_counts_every_alert(spark, table):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table)
    want: dict = {}
    for r in jobs.results_scan(spark, folder).where(f"is_anomaly = 1 AND anomaly_score >= {S.STRONG_CUT} AND timestamp IS NOT NULL").collect():
        day = want.setdefault((r["host"], r["timestamp"].date()), {"scores": [], "gaps": []})
        day["scores"].append((-r["anomaly_score"], r["id"], r["top_driver"]))
    for r in jobs.host_collection_gaps(spark, folder).collect():
        want.setdefault((r["host"], r["timestamp"].date()), {"scores": [], "gaps": []})["gaps"].append(r["gap_minutes"])
    shifts: dict = {}
    for r in jobs.level_shifts(spark, folder).collect():
        shifts.setdefault((r["host"], r["detected_at"].date()), set()).add(f"{r['metric']} {r['direction']}")

    got = jobs.alert_digest(spark, folder).collect()
    assert len(got) == len(want) > 0
    for r in got:
        day = want[r["host"], r["day"]]
        assert (r["anomalies"], r["silences"], r["silent_minutes"]) == (len(day["scores"]), len(day["gaps"]), pytest.approx(sum(day["gaps"])))
        worst = min(day["scores"], default=(None, None, None), key=lambda x: x[:2])
        assert (r["peak_score"], r["peak_id"], r["top_driver"]) == (worst[0] and -worst[0], *worst[1:])
        assert r["level_shifts"] == ", ".join(sorted(shifts.get((r["host"], r["day"]), [])))


def test_reboots_and_quiet_days(spark):
    # Made-up readings: host a is silent and reboots on the first day, and only reboots on the second; host b has no alerts.
    start = datetime(2025, 9, 1, 12)
    rows = [(1, "a", start, 50), (2, "a", start + timedelta(minutes=30), 10), (3, "a", None, 5), (4, "a", start + timedelta(minutes=35), 40),
            (5, "b", start, 50), (6, "b", start + timedelta(minutes=5), 10)]
    rows += [(10 + i, "a", start + timedelta(minutes=35 + 5 * i), 100 if i < 200 else i - 200) for i in range(1, 202)]
    metrics = spark.createDataFrame([(*r, 1.0, 1.0, 1.0) for r in rows], "id long, host string, timestamp timestamp_ntz, uptime_seconds long, "
                                    "cpu_percent double, memory_percent double, disk_percent double")
    results = spark.createDataFrame([], "id long, host string, timestamp timestamp_ntz, is_anomaly int, anomaly_score double, top_driver string")
    day = start.date()
    assert [tuple(r) for r in alert_digest(metrics, results).collect()] == [("a", day, 0, None, None, None, 1, 30.0, 1, "")]
    assert alert_digest(metrics.limit(0), results).count() == 0
