"""Command line: run the load, the analysis report, the dashboard refresh or the feed intake.

Run with ``python -m salesframe`` where PySpark picks up the cluster's
spark-defaults, or pass this file to spark-submit with the package zipped in
``--py-files``:

    python -m salesframe load --csv /landing/orders --table retail.order_lines --location /shared/tables/order_lines
    python -m salesframe report --data /data/retail --out /shared/reports/2024-03-01
    python -m salesframe refresh --data /data/retail --out /shared/dashboard/2024-03-01
    python -m salesframe feed --source /landing/feed --out /shared/feed --keep-running
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="salesframe", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="CSV extract files to the order-line table")
    load.add_argument("--csv", required=True, help="extract file, folder or glob")
    load.add_argument("--table", required=True, help="catalog table, database.name")
    load.add_argument("--location", required=True, help="folder for the table's versions")
    load.add_argument("--multi-line", action="store_true", help="read line breaks inside quotes; one task per file")
    for name, text in [("report", "save the nine analyses"), ("refresh", "write every dashboard dataset")]:
        cmd = sub.add_parser(name, help=text)
        cmd.add_argument("--data", required=True, help="folder holding order_fact.parquet (and dashboard_views.parquet)")
        cmd.add_argument("--out", required=True, help="new folder for this run's results")
    feed = sub.add_parser("feed", help="stream the extract feed into intake and quarantine tables")
    feed.add_argument("--source", required=True, help="folder the feed files land in")
    feed.add_argument("--out", required=True, help="folder for intake, quarantine and the checkpoint")
    feed.add_argument("--pattern", default="*.parquet", help="feed file name pattern")
    feed.add_argument("--keep-running", action="store_true", help="run until stopped instead of once")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"salesframe-{args.command}").getOrCreate()
    if args.command == "load":
        from salesframe.plans.loads import etl_pipeline
        report = etl_pipeline(spark, args.csv, args.table, args.location, args.multi_line)
        print(f"{report.table}: {report.rows_stored} rows stored, "
              f"{report.metrics['missing_ship_mode']} without a ship mode")
    elif args.command in ("report", "refresh"):
        from salesframe.plans.refresh import refresh_dashboard, run_analysis_report
        from salesframe.sources.tables import read_table
        fact = read_table(spark, args.data, "order_fact")
        if args.command == "report":
            summary = run_analysis_report(fact, args.out)
        else:
            summary = refresh_dashboard(fact, read_table(spark, args.data, "dashboard_views"), args.out)
        for row in summary.collect():
            print(f"{row.result}: {row.rows} rows at {row.path}")
    else:
        from salesframe.streaming.intake import FeedPaths, start_feed_intake
        out = args.out.rstrip("/")
        paths = FeedPaths(f"{out}/intake", f"{out}/quarantine", f"{out}/_checkpoint")
        query = start_feed_intake(spark, args.source, paths, args.pattern,
                                  available_now=not args.keep_running, processing_time="1 minute")
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
