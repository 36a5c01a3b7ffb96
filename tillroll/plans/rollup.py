"""The daily rollup job: recompute days from the last mark, upsert them by day key,
then advance the mark.

Storage:
- metrics table: Parquet partitioned by `doc_id`. An upsert overwrites exactly the
  partitions of the recomputed days (dynamic partition overwrite), so it never reads
  the table it writes, days without updates are untouched, and a repeated upsert of
  the same days gives the same table.
- state table: an append-only log of marks; the current mark is the newest entry.
  It is written only after the upsert succeeded, so a crash in between just repeats
  an idempotent upsert on the next run.
"""

import argparse
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.metrics import (
    daily_metrics,
    latest_date,
    lookback_cutoff,
    next_mark,
    on_or_after,
)
from tillroll.schema import MARK_KEY, METRIC_COLUMNS, METRICS_SCHEMA, STATE_SCHEMA
from tillroll.sources import fs


# ----------------------------------------------------------------- state (marks)
def read_state(spark: SparkSession, state_path: str):
    """(mark, newest updated_at) from a state table; (None, None) when it is absent."""
    if not fs.exists(spark, state_path):
        return None, None
    row = (
        spark.read.schema(STATE_SCHEMA)
        .parquet(state_path)
        .where(F.col("state_key") == MARK_KEY)
        .agg(
            F.max_by("last_date", F.struct("updated_at", "last_date")).alias("mark"),
            F.max("updated_at").alias("updated_at"),
        )
        .first()
    )
    return row["mark"], row["updated_at"]


def read_mark(spark: SparkSession, state_path: str):
    return read_state(spark, state_path)[0]


def write_mark(spark: SparkSession, state_path: str, mark: date, after=None) -> None:
    """Appends the new mark; its time is later than every earlier entry's."""
    now = datetime.now(timezone.utc)
    if after is not None:
        # Spark hands timestamps over in the process zone; astimezone() reads them so
        now = max(now, after.astimezone(timezone.utc) + timedelta(microseconds=1))
    row = [(MARK_KEY, mark, now)]
    spark.createDataFrame(row, STATE_SCHEMA).coalesce(1).write.mode("append").parquet(state_path)


def init_state(spark: SparkSession, state: DataFrame, state_path: str) -> None:
    state.select(*STATE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(state_path)


# ----------------------------------------------------------------- metrics table
def read_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    if not fs.exists(spark, metrics_path):
        return spark.createDataFrame([], METRICS_SCHEMA)
    return spark.read.schema(METRICS_SCHEMA).parquet(metrics_path).select(*METRIC_COLUMNS)


def write_metrics(updates: DataFrame, metrics_path: str, replace_all: bool = False) -> None:
    """Upserts day rows by doc_id: the partitions of the given days are replaced whole.

    With `replace_all` the table is overwritten with exactly the given rows.
    """
    mode = "static" if replace_all else "dynamic"
    (
        updates.select(*METRIC_COLUMNS)
        .repartition("doc_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy("doc_id")
        .parquet(metrics_path)
    )


def init_metrics(existing: DataFrame, metrics_path: str) -> None:
    write_metrics(existing, metrics_path, replace_all=True)


# ----------------------------------------------------------------- the job
def recompute(lake: DataFrame, mark, lookback_days: int = 0) -> DataFrame:
    """Daily metrics of the days a run recomputes: on or after mark - lookback_days."""
    return daily_metrics(on_or_after(lake, lookback_cutoff(mark, lookback_days)))


def upsert_step(spark: SparkSession, lake: DataFrame, metrics_path: str, state_path: str, lookback_days: int = 0):
    """Recomputes and upserts; returns (current mark, updated_at, newest recomputed
    date or None). Writes nothing when no day is recomputed."""
    mark, updated_at = read_state(spark, state_path)
    updates = recompute(lake, mark, lookback_days).persist()
    try:
        stats = latest_date(updates).first()
        if stats["days"] > 0:
            write_metrics(updates, metrics_path)
    finally:
        updates.unpersist()
    return mark, updated_at, stats["latest_date"]


def refresh(spark: SparkSession, lake: DataFrame, metrics_path: str, state_path: str, lookback_days: int = 0):
    """One rollup run. Returns the mark stored afterwards."""
    mark, updated_at, latest = upsert_step(spark, lake, metrics_path, state_path, lookback_days)
    new_mark = next_mark(latest, mark)
    if new_mark is not None and new_mark != mark:
        write_mark(spark, state_path, new_mark, after=updated_at)
    return new_mark


def rebuild(spark: SparkSession, lake: DataFrame, metrics_path: str, state_path: str):
    """Recomputes every day from the whole lake, overwrites the table, resets the mark."""
    _, updated_at = read_state(spark, state_path)
    metrics = daily_metrics(lake).persist()
    try:
        stats = latest_date(metrics).first()
        write_metrics(metrics, metrics_path, replace_all=True)
    finally:
        metrics.unpersist()
    if stats["latest_date"] is not None:
        write_mark(spark, state_path, stats["latest_date"], after=updated_at)
    return stats["latest_date"]


def main(argv=None) -> int:
    """Scheduled entry point: python -m tillroll.plans.rollup --lake ... --metrics ... --state ..."""
    from tillroll.sources.tables import read_lake

    parser = argparse.ArgumentParser(description="Refresh daily purchase metrics from the lake.")
    parser.add_argument("--lake", required=True, action="append", help="lake location (repeatable)")
    parser.add_argument("--metrics", required=True, help="metrics table location")
    parser.add_argument("--state", required=True, help="state table location")
    parser.add_argument("--lookback-days", type=int, default=0)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("daily-metrics-refresh").getOrCreate()
    lake = None
    for path in args.lake:
        part = read_lake(spark, path)
        lake = part if lake is None else lake.unionByName(part)
    mark = refresh(spark, lake, args.metrics, args.state, args.lookback_days)
    print(f"mark: {mark}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
