"""Ingest health: freshness check and run history from the micro-batch log."""

import argparse
import sys
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import health as H
from tillroll.sources.tables import read_table

HEARTBEATS_TABLE = "ingest_heartbeats"
DEFAULT_NOW = datetime(2026, 4, 5, 12, 0, 0, tzinfo=timezone.utc)


def check_ingest_freshness(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW, max_age_seconds: int = 300) -> DataFrame:
    return H.freshness(read_table(spark, folder, HEARTBEATS_TABLE), now, max_age_seconds)


def stream_run_history(spark: SparkSession, folder: str) -> DataFrame:
    return H.run_history(read_table(spark, folder, HEARTBEATS_TABLE))


def main(argv=None) -> int:
    """Scheduled check: exits 1 when any stream is stale.

    python -m tillroll.plans.health --heartbeats PATH [--now 2026-04-05T12:00:00+00:00]
    """
    parser = argparse.ArgumentParser(description="Fail when an ingest stream has not run recently.")
    parser.add_argument("--heartbeats", required=True, help="micro-batch log table")
    parser.add_argument("--now", default=None, help="ISO time to check against (default: current time)")
    parser.add_argument("--max-age-seconds", type=int, default=300)
    args = parser.parse_args(argv)
    now = datetime.fromisoformat(args.now) if args.now else datetime.now(timezone.utc)
    spark = SparkSession.builder.appName("ingest-freshness").getOrCreate()
    report = H.freshness(spark.read.parquet(args.heartbeats), now, args.max_age_seconds).collect()
    stale = [r for r in report if not r["fresh"]]
    for r in report:
        print(f"{r['stream_name']}: last={r['last_beat']} age={r['age_seconds']}s fresh={r['fresh']}")
    return 1 if stale or not report else 0


if __name__ == "__main__":
    sys.exit(main())
