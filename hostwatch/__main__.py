"""Command-line entry points for scheduled and long-running jobs.

    spark-submit -m hostwatch ingest --raw /landing/raw --table /data/metrics_table
    python -m hostwatch refresh --raw /landing/raw --warehouse /data/wh
    python -m hostwatch train --warehouse /data/wh --out /data/runs
    python -m hostwatch export --warehouse /data/wh --day 2025-09-28 --out /data/exports
    python -m hostwatch stream-ingest --source /landing/raw --table /data/metrics_table --checkpoint /chk/ingest
    python -m hostwatch stream-alerts --source /landing/raw --table /data/alert_metrics --model-warehouse /data/wh --sink /data/alerts --checkpoint /chk/alerts
    python -m hostwatch report fleet_health_coverage --warehouse /data/wh --out /data/reports/fleet

The Spark session comes from the environment (``spark-submit`` settings or defaults) with the
web UI off; the recommended adaptive-execution settings are applied on top.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from hostwatch import schema as S
from hostwatch.plans import ingest, jobs, refresh, training
from hostwatch.session import apply_recommended_conf
from hostwatch.sources import exports, tables
from hostwatch.streaming import alerts, silence
from hostwatch.streaming import ingest as stream_ingest
from hostwatch.streaming import scoring as stream_scoring
from hostwatch.streaming import status as stream_status


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="hostwatch", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    a = sub.add_parser("ingest", help="append raw readings to the day-partitioned metrics table")
    a.add_argument("--raw", required=True, help="Parquet files of raw readings")
    a.add_argument("--table", required=True, help="metrics table location")

    a = sub.add_parser("refresh", help="store readings, train, publish, export and report on one warehouse")
    a.add_argument("--raw", required=True, help="Parquet files of raw readings")
    a.add_argument("--warehouse", required=True)

    a = sub.add_parser("train", help="clean, fit, score, explain and publish a run")
    a.add_argument("--warehouse", required=True)
    a.add_argument("--out", required=True, help="folder for runs and the run log")
    a.add_argument("--contamination", type=float, default=S.CONTAMINATION)
    a.add_argument("--trees", type=int, default=S.N_ESTIMATORS)
    a.add_argument("--seed", type=int, default=S.SEED)
    a.add_argument("--clip", action="store_true", help="clamp ranges instead of dropping rows")
    a.add_argument("--keep-outliers", action="store_true", help="skip outlier trimming")
    a.add_argument("--notes", default="")

    a = sub.add_parser("export", help="export one day of readings to CSV")
    a.add_argument("--warehouse", required=True)
    a.add_argument("--day", required=True, type=dt.date.fromisoformat)
    a.add_argument("--out", required=True)

    for name, what in (("stream-ingest", "ingest raw-reading files as they arrive"),
                       ("stream-status", "keep each host's health status current"),
                       ("stream-score", "score stored-reading files as they arrive"),
                       ("stream-alerts", "raise explained alerts for high-risk anomalies"),
                       ("stream-silence", "raise an alert when a host stops reporting")):
        a = sub.add_parser(name, help=what)
        a.add_argument("--source", required=True, help="folder receiving Parquet files")
        a.add_argument("--pattern", default=None, help="only files whose names match")
        a.add_argument("--checkpoint", required=True)
        a.add_argument("--files-per-trigger", type=int, default=None)
        a.add_argument("--once", action="store_true", help="process what is there, then stop")
        if name == "stream-ingest":
            a.add_argument("--table", required=True)
            a.add_argument("--batched", action="store_true",
                           help="run the batch ingest per micro-batch (spreads very busy hosts)")
            a.add_argument("--seed-table", default=None,
                           help="existing metrics table whose hosts' counters the stream continues")
        else:
            if name in ("stream-status", "stream-alerts"):
                a.add_argument("--table", required=True)
            if name in ("stream-score", "stream-alerts"):
                a.add_argument("--model-warehouse", required=True, help="warehouse holding the stored model")
            if name != "stream-status":
                a.add_argument("--sink", required=True)

    a = sub.add_parser("report", help="run any job over a warehouse and write its rows as Parquet")
    a.add_argument("name")
    a.add_argument("--warehouse", required=True)
    a.add_argument("--out", required=True)
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"hostwatch-{args.command}").config("spark.ui.enabled", "false")
    spark = apply_recommended_conf(builder.getOrCreate())
    if args.command == "ingest":
        raw = spark.read.schema(S.RAW_READINGS).parquet(args.raw)
        ingest.ingest_raw_readings(spark, raw, args.table)
    elif args.command == "refresh":
        refresh.refresh_fleet(spark, spark.read.schema(S.RAW_READINGS).parquet(args.raw), args.warehouse).orderBy("host").show(50, truncate=False)
    elif args.command == "train":
        run = training.training_job(
            spark, tables.load_metrics(spark, args.warehouse), args.out, contamination=args.contamination,
            seed=args.seed, n_estimators=args.trees, use_clipping=args.clip,
            remove_outliers=not args.keep_outliers, notes=args.notes)
        print(f"published run {run.run_id}: {run.results_path}")
    elif args.command == "export":
        folder = exports.daily_export(tables.read_table(spark, args.warehouse, "metrics"), args.day, args.out)
        print(folder)
    elif args.command.startswith("stream-"):
        once = args.once
        if args.command == "stream-ingest":
            if args.batched:
                q = stream_ingest.start_batched_ingest(spark, args.source, args.table, args.checkpoint,
                                                       args.pattern, args.files_per_trigger, available_now=once)
            else:
                q = stream_ingest.start_ingest(spark, args.source, args.table, args.checkpoint, args.pattern,
                                               args.files_per_trigger, available_now=once,
                                               seed_table=args.seed_table)
        elif args.command == "stream-status":
            q = stream_status.start_status(spark, args.source, args.table, args.checkpoint, args.pattern,
                                           args.files_per_trigger, available_now=once)
        elif args.command == "stream-silence":
            q = silence.start_silence_alerts(spark, args.source, args.sink, args.checkpoint, pattern=args.pattern,
                                             files_per_trigger=args.files_per_trigger, available_now=once)
        else:
            scaler, nodes, params = (tables.read_table(spark, args.model_warehouse, t)
                                     for t in ("scaler_params", "forest_nodes", "model_params"))
            options = {"pattern": args.pattern, "files_per_trigger": args.files_per_trigger, "available_now": once}
            if args.command == "stream-alerts":
                q = alerts.start_alerts(spark, args.source, args.table, args.sink, args.checkpoint, scaler, nodes, params, **options)
            else:
                q = stream_scoring.start_scoring(spark, args.source, scaler, nodes, params, args.sink, args.checkpoint, **options)
        q.awaitTermination()
    elif args.command == "report":
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            print(f"unknown job {args.name}", file=sys.stderr)
            return 2
        job(spark, args.warehouse).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
