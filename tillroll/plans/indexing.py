"""The daily rollup into a search index: send recomputed days as documents, then move the mark."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.metrics import latest_date, next_mark
from tillroll.plans import rollup
from tillroll.plans.daily import DOCS_TABLE, STATE_TABLE
from tillroll.plans.purchases import landed
from tillroll.schema import METRIC_COLUMNS, METRICS_SCHEMA
from tillroll.session import new_work_dir
from tillroll.sources.index import ID, FolderIndex, SearchIndex
from tillroll.sources.tables import read_lake, read_table


def as_documents(metrics: DataFrame) -> DataFrame:
    return metrics.select(F.col("doc_id").alias(ID), *METRIC_COLUMNS)


def refresh_index(spark: SparkSession, lake: DataFrame, index: FolderIndex | SearchIndex, state_path: str, work: str,
                  lookback_days: int = 0) -> DataFrame:
    """One run. Returns the days sent, as read from `work`, where the run keeps them.

    They are computed once and written first, so a retried request sends the same values. The
    mark moves only after the index has accepted every document; a run that dies before is
    repeated by the next one, which replaces the same documents.
    """
    mark, updated_at = rollup.read_state(spark, state_path)
    rollup.recompute(lake, mark, lookback_days).write.parquet(work)
    sent = spark.read.schema(METRICS_SCHEMA).parquet(work)
    newest = latest_date(sent).first()
    if newest["days"]:
        index.upsert(as_documents(sent))
        new_mark = next_mark(newest["latest_date"], mark)
        if new_mark != mark:
            rollup.write_mark(spark, state_path, new_mark, after=updated_at)
    return sent


def index_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that a run sends, as the index holds them afterwards, and whether they are new to it."""
    work = new_work_dir(spark, "index-metrics")
    stored = read_table(spark, folder, DOCS_TABLE)
    index = FolderIndex(spark, f"{work}/index", METRICS_SCHEMA)
    index.upsert(as_documents(stored))
    rollup.init_state(spark, read_table(spark, folder, STATE_TABLE), f"{work}/state")
    sent = refresh_index(spark, landed(spark, folder), index, f"{work}/state", f"{work}/sent").select("doc_id")
    known = stored.select("doc_id", F.lit("updated").alias("known"))
    return (
        index.read().join(sent, "doc_id").join(known, "doc_id", "left")
        .select(*METRIC_COLUMNS, F.coalesce("known", F.lit("created")).alias("outcome"))
    )


def main(argv=None) -> int:
    """Scheduled entry point: python -m tillroll.plans.indexing --lake ... --state ... --index-option address=..."""
    parser = argparse.ArgumentParser(description="Refresh the daily purchase metrics in a search index.")
    parser.add_argument("--lake", required=True, help="lake location")
    parser.add_argument("--state", required=True, help="state table location")
    parser.add_argument("--format", default="search_bulk", help="search_bulk, or an installed connector's format")
    parser.add_argument("--index-option", action="append", default=[], help="address, index, user, password: key=value")
    parser.add_argument("--lookback-days", type=int, default=0)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("daily-metrics-index").getOrCreate()
    index = SearchIndex(spark, dict(o.split("=", 1) for o in args.index_option), args.format)
    sent = refresh_index(spark, read_lake(spark, args.lake), index, args.state, new_work_dir(spark, "index-metrics"), args.lookback_days)
    print(f"sent: {sent.count()} days, mark: {rollup.read_mark(spark, args.state)}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
