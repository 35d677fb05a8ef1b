"""Approximate cuts must lie within the allowed rank error of the exact interpolated quantiles."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hostwatch.functions.quantiles import exact_quantiles, interpolated_quantile
from hostwatch.plans import jobs
from tests.compare import duck

E = 0.001


@pytest.mark.parametrize("warehouse", ["sf0.01", "sf0.1", "odd"])
def test_approx_outlier_cuts_within_bounds(spark, warehouse):
    wh = os.path.join(os.environ["TEST_DATA_DIR"], warehouse)
    row = jobs.approx_outlier_cuts(spark, wh).first()
    con = duck(wh)
    sent = "CASE WHEN isnan(net_sent_delta_mb) THEN NULL ELSE net_sent_delta_mb END"
    recv = "CASE WHEN isnan(net_recv_delta_mb) THEN NULL ELSE net_recv_delta_mb END"
    lo, hi = con.execute(f"SELECT quantile_cont({sent}, {0.995 - E}), quantile_cont({sent}, {0.995 + E}) FROM metrics").fetchone()
    assert lo <= row.sent_cut <= hi
    kept = f"FROM metrics WHERE {sent} <= {row.sent_cut!r}"
    assert row.kept_after_sent == con.execute(f"SELECT count(*) {kept}").fetchone()[0]
    lo, hi = con.execute(f"SELECT quantile_cont({recv}, {0.995 - E}), quantile_cont({recv}, {0.995 + E}) {kept}").fetchone()
    assert lo <= row.recv_cut <= hi
    assert row.kept_rows == con.execute(f"SELECT count(*) {kept} AND {recv} <= {row.recv_cut!r}").fetchone()[0]


@pytest.mark.parametrize("warehouse", ["sf0.01", "sf0.1"])
def test_approx_severity_within_bounds(spark, warehouse):
    wh = os.path.join(os.environ["TEST_DATA_DIR"], warehouse)
    out = jobs.approx_severity(spark, wh)
    cuts = out.select("p70", "p90").first()
    con = duck(wh)
    for q, cut in ((0.7, cuts.p70), (0.9, cuts.p90)):
        lo, hi = con.execute(f"SELECT quantile_cont(anomaly_score, {q - E}), quantile_cont(anomaly_score, {q + E}) "
                             "FROM anomaly_results").fetchone()
        assert lo <= cut <= hi
    wrong = out.where("(anomaly_score IS NULL AND severity <> 'Unknown') OR "
                      "(anomaly_score >= p90 AND severity <> 'Severe') OR "
                      "(anomaly_score < p90 AND anomaly_score >= p70 AND severity <> 'Moderate') OR "
                      "(anomaly_score < p70 AND severity <> 'Mild')").count()
    assert wrong == 0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=60),
       st.sampled_from([0.0, 0.25, 0.5, 0.9, 0.995, 1.0]))
def test_exact_quantile_matches_sorted_list(spark, values, q):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert exact_quantiles(df, "x", [q], final_rows=2) == [interpolated_quantile(sorted(values), q)]


def test_host_scores_counts_exact_and_quantiles_within_sketch_error(spark):
    wh = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = {r.host: r for r in jobs.host_scores(spark, wh).collect()}
    con = duck(wh)
    total = con.execute("SELECT count(*) FILTER (WHERE is_anomaly = 1) FROM anomaly_results").fetchone()[0]
    rows = con.execute("SELECT host, count(*), count(*) FILTER (WHERE is_anomaly = 1), "
                       "list(anomaly_score) FILTER (WHERE anomaly_score IS NOT NULL) "
                       "FROM anomaly_results GROUP BY host").fetchall()
    assert set(got) == {r[0] for r in rows}
    for host, n, flagged, scores in rows:
        g = got[host]
        assert (g.row_count, g.anomalies) == (n, flagged)
        assert g.share_of_anomalies == pytest.approx(100.0 * flagged / total)
        scores = sorted(scores)
        slack = len(scores) / 10_000 + 1
        for q, v in ((0.5, g.p50_score), (0.9, g.p90_score), (0.99, g.p99_score)):
            below = sum(s < v for s in scores)
            at_most = sum(s <= v for s in scores)
            assert below <= q * len(scores) + slack and at_most >= q * len(scores) - slack
