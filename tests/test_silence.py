"""Silence alerts against a plain loop over the readings, for any batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from hostwatch.sources import tables as TB
from hostwatch.streaming import silence

START = dt.datetime(2025, 9, 1, 10)
ROWS = "id long, host string, timestamp timestamp_ntz"


def _plain(rows, limit=10):
    """Alerts of readings (id, host, time) in order of id."""
    clock, newest, silent, alerts = dt.datetime.min, {}, set(), set()
    for _, host, t in sorted(set(rows)):
        clock = max(clock, t)
        newest[host] = max(newest.get(host, t), t)
        for h, last in newest.items():
            if clock - last <= dt.timedelta(minutes=limit):
                silent.discard(h)
            elif h not in silent:
                silent.add(h)
                alerts.add((h, last, clock))
    return alerts


def _watch(spark, batches, folder, **options):
    spark.createDataFrame([], silence.ALERTS).write.mode("ignore").parquet(f"{folder}/alerts")
    for number, batch in enumerate(batches):
        for _ in range(1 + number % 2):  # every other batch is repeated, as after a failure
            silence.watch_batch(batch, number, f"{folder}/alerts", f"{folder}/state", **options)
    return sorted(tuple(r) for r in spark.read.schema(silence.ALERTS).parquet(f"{folder}/alerts").collect())


def test_one_silent_host(spark, tmp_dir):
    rows = [(i, host, START + dt.timedelta(minutes=m)) for i, (host, m) in enumerate([("A", 0), ("B", 5), ("B", 11), ("B", 30)])]
    assert _watch(spark, [spark.createDataFrame(rows, ROWS)], tmp_dir) == [("A", START, START + dt.timedelta(minutes=11))]


@pytest.mark.parametrize("parts", [1, 3])
def test_odd_readings_in_any_batches(spark, tmp_dir, parts):
    """Late, repeated and tied readings, hosts that appear late, silences over batch borders, and ranges of a few rows."""
    raw = TB.read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "raw_readings").select("id", "host", "timestamp")
    rows = sorted(tuple(r) for r in raw.collect())
    want = _plain(rows)
    cuts = [round(i * len(rows) / parts) for i in range(parts + 1)]
    again = rows[:50] if parts > 1 else []
    batches = [spark.createDataFrame(rows[a:b] + again * (a > 0), ROWS) for a, b in zip(cuts, cuts[1:])]
    assert len(want) > 20 and _watch(spark, batches, tmp_dir) == sorted(want)


def test_small_ranges(spark):
    rows = [(i, "ABC"[i * i % 3], START + dt.timedelta(minutes=i * i * 7 % 50 + i)) for i in range(60)]
    alerts, _ = silence.silences(spark.createDataFrame(rows, ROWS), spark.createDataFrame([], silence.NEWEST), rows_per_bucket=4)
    assert {tuple(r) for r in alerts.collect()} == _plain(rows)
