"""Jobs that follow the fleet over several steps: one warehouse from raw readings to reports, alerts from a stream, detectors compared."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.operators import context, detectors
from hostwatch.plans import ingest as IN
from hostwatch.plans import jobs
from hostwatch.plans.refresh import refresh_fleet
from hostwatch.sources import tables as TB
from hostwatch.streaming import alerts as SA
from tests.compare import assert_same_rows
from tests.test_streams_and_stores import _sorted, split_by_id


def _folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_alerts_of_any_batches(spark, tmp_dir):
    """Batches of any size, restarts, late and repeated deliveries give the alerts that one batch gives."""
    folder = _folder("sf0.001")
    raw, model = TB.read_table(spark, folder, "raw_readings"), jobs._model(spark, folder)
    parts = split_by_id(raw, os.path.join(tmp_dir, "parts"), 3)
    source = os.path.join(tmp_dir, "incoming")
    os.makedirs(source)
    for i, part in enumerate([parts[0], parts[1], parts[0], parts[2]]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(source, f"{i}-{name}"))
        SA.start_alerts(spark, source, f"{tmp_dir}/metrics", f"{tmp_dir}/alerts", f"{tmp_dir}/checkpoint", *model, cut=0.05).awaitTermination()
    got = spark.read.schema(SA.ALERTS).parquet(f"{tmp_dir}/alerts")
    want = SA.high_risk(IN.derive_metrics(raw), jobs.TR.StoredModel(*model), cut=0.05)
    assert got.count() > 10
    assert_same_rows(_sorted(got), _sorted(want), ordered=True)


def test_alerts_after_a_failed_batch(spark, tmp_dir):
    """A batch that stopped between storing its readings and raising alerts raises them when it is repeated, and only once."""
    folder = _folder("sf0.001")
    raw, model = TB.read_table(spark, folder, "raw_readings"), jobs.TR.StoredModel(*jobs._model(spark, folder))
    spark.createDataFrame([], SA.ALERTS).write.parquet(f"{tmp_dir}/alerts")
    IN.ingest_raw_readings(spark, raw, f"{tmp_dir}/metrics")
    for _ in range(2):
        SA.raise_alerts(raw, f"{tmp_dir}/metrics", f"{tmp_dir}/alerts", model, cut=0.05)
    assert_same_rows(_sorted(spark.read.schema(SA.ALERTS).parquet(f"{tmp_dir}/alerts")), _sorted(SA.high_risk(IN.derive_metrics(raw), model, cut=0.05)), ordered=True)


@pytest.mark.parametrize(("ranges", "minutes"), [(1, 1440), (3, 480), (96, 15)])
def test_trailing_means_in_ranges_of_any_length(spark, ranges, minutes):
    metrics = TB.load_metrics(spark, _folder("odd")).where("timestamp IS NOT NULL").select("id", "host", "timestamp", "cpu_percent")
    got = context.with_trailing_means(metrics, ["cpu_percent"], ranges, minutes * 60_000_000).toPandas()
    rows = metrics.toPandas()
    for host, of_host in rows.groupby("host"):
        at = of_host["timestamp"].to_numpy()
        for i, t in zip(of_host["id"], at):
            mean = of_host["cpu_percent"][(at < t) & (at >= t - np.timedelta64(1, "D"))].mean()
            assert got.loc[got["id"] == i, "cpu_percent_before"].item() == pytest.approx(mean, nan_ok=True)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_detectors(spark, table):
    folder = _folder(table)
    cleaned = jobs._cleaned(spark, folder).toPandas().set_index("id")
    scores = jobs.forest_score(spark, folder).toPandas().set_index("id")["anomaly_score"]
    x = cleaned[list(S.FEATURES)].to_numpy()
    centred = x - x.mean(axis=0)
    want = {"anomaly_score": scores[cleaned.index].to_numpy(), "max_zscore": np.abs(centred / x.std(axis=0)).max(axis=1),
            "distance": np.sqrt(np.einsum("ij,jk,ik->i", centred, np.linalg.inv(np.cov(x.T, bias=True)), centred))}
    flags = {k: v > np.quantile(v, 0.98) + 1e-9 for k, v in want.items()}
    some = np.any(list(flags.values()), axis=0)
    got = jobs.detector_comparison(spark, folder).toPandas().set_index("id").loc[cleaned.index[some]]
    assert len(got) == some.sum() > 0
    for value, flag in detectors.DETECTORS.items():
        assert np.allclose(got[value], want[value][some], rtol=1e-7) and (got[flag] == flags[value][some]).all()
    agreed = {(r["first"], r["second"]): r["readings"] for r in detectors.detector_agreement(jobs.detector_comparison(spark, folder)).collect()}
    assert agreed["forest_flag", "distance_flag"] == (flags["anomaly_score"] & flags["distance"]).sum() and len(agreed) == 3


def test_distance_ignores_constant_and_repeated_features(spark):
    z = spark.range(100).select(*[F.lit(0.0).alias("c_zscore"), ((F.col("id") - 49.5) / 28.866).alias("a_zscore")], ((F.col("id") - 49.5) / 28.866).alias("b_zscore"))
    row = z.withColumn("d", detectors.mahalanobis_distance(z, ["a", "b", "c"])).agg(F.max(F.abs(F.col("d") - F.abs("a_zscore")))).first()
    assert row[0] < 1e-3
