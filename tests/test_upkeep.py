"""Samples, repairs and summaries that are kept up to date as readings are added."""

from __future__ import annotations

import os

import numpy as np
import pytest

from hostwatch.operators import recent_samples
from hostwatch.operators.repair import repair_series
from hostwatch.plans import jobs, training, upkeep
from hostwatch.sources import store
from hostwatch.sources import tables as TB
from tests.compare import assert_same_rows


def _folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_samples_of_any_batches_are_the_same(spark, tmp_dir):
    cleaned = jobs._cleaned(spark, _folder("sf0.01"))
    samples = []
    for parts in (1, 4):
        for i in range(parts):
            sample = recent_samples.add_readings(spark, cleaned.where(f"id % {parts} = {i}"), f"{tmp_dir}/{parts}", trees=20, size=64)
        samples.append(sample.orderBy("tree", "id").toPandas())
    assert len(samples[0]) == 20 * 64
    assert_same_rows(samples[1], samples[0], ordered=True)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_recent_readings_are_drawn_more_often(spark, tmp_dir, table):
    """The days' shares of a sample agree with drawing one after another, and each tree has a full sample."""
    cleaned = jobs._cleaned(spark, _folder(table))
    rows = training.recent_forest(spark, cleaned, tmp_dir, n_estimators=200).toPandas()
    size = min(256, len(rows))
    assert rows["times_drawn"].sum() == 200 * size and rows["times_drawn"].max() <= 200 and len(rows) == cleaned.count()
    assert 0 < rows["is_anomaly"].sum() <= 0.02 * len(rows) + 1
    assert len(store.load_model(spark, training.versions.newest(spark, f"{tmp_dir}/models")[0])) == 3

    rng, days = np.random.default_rng(0), rows["timestamp"].dt.dayofyear.to_numpy()
    weights = 2.0 ** ((rows["timestamp"] - rows["timestamp"].max()).dt.total_seconds().to_numpy() / 86400 / 7)
    drawn = np.array([np.bincount(days[rng.choice(len(rows), size, replace=False, p=weights / weights.sum())], minlength=367) for _ in range(400)])
    got = np.bincount(days, rows["times_drawn"], minlength=367)
    assert (np.abs(got - 200 * drawn.mean(axis=0)) <= 5 * np.sqrt(200 * 1.5) * drawn.std(axis=0) + 1e-9).all()


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_repairing_twice_changes_nothing(spark, tmp_dir, table):
    stored = TB.read_table(spark, _folder(table), "metrics")
    once = upkeep.repair_table(spark, stored, f"{tmp_dir}/metrics", f"{tmp_dir}/quarantine")
    assert_same_rows(repair_series(once, rows_per_bucket=50).orderBy("id").toPandas(), once.drop("day").orderBy("id").toPandas(), ordered=True)
    aside = spark.read.parquet(f"{tmp_dir}/quarantine")
    assert aside.schema == stored.schema and aside.count() == TB.typed_metrics(stored).where("timestamp IS NULL").count() > 0


def test_compacting_again_and_again(spark, tmp_dir):
    """Readings that arrive in any order, late ones for hours already summarised included, give the summaries of all at once."""
    metrics = TB.load_metrics(spark, _folder("odd"))
    for part in ("id % 3 = 1", "id % 3 = 0", "id % 3 = 2"):
        got = upkeep.compact_series(spark, metrics.where(part), tmp_dir)
    want = jobs.series_compaction(spark, _folder("odd"))
    order = ["host", "hour_start"]
    assert want.count() > 50
    assert_same_rows(got.orderBy(*order).toPandas(), want.orderBy(*order).toPandas(), ordered=True)
    left = spark.read.parquet(f"{upkeep.versions.newest(spark, tmp_dir)[0]}/readings").count()
    assert left + want.agg({"readings": "sum"}).first()[0] == metrics.where("timestamp IS NOT NULL").count()
