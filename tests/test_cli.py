"""The command line runs a report into Parquet and exports a day."""

from __future__ import annotations

import os

from hostwatch.__main__ import main


def test_report_and_export(spark, tmp_dir):
    wh = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(tmp_dir, "fleet")
    assert main(["report", "fleet_health_coverage", "--warehouse", wh, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["report", "not_a_job", "--warehouse", wh, "--out", out + "2"]) == 2
    assert main(["export", "--warehouse", wh, "--day", "2025-09-10", "--out", os.path.join(tmp_dir, "exp")]) == 0
    assert os.path.isdir(os.path.join(tmp_dir, "exp", "day=2025-09-10"))
