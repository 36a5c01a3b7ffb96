"""Daily-metrics queries: the rollup's building blocks, its job runs, and repairs.

Queries that run the job write into a fresh folder under the session's shared folder
and return what they read back afterwards.
"""

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import metrics as M
from tillroll.operators.lake import write_lake
from tillroll.plans import rollup
from tillroll.plans.purchases import enriched, lake, landed
from tillroll.plans.touched import land, refresh_touched
from tillroll.schema import ENRICHED_COLUMNS, LAKE_COLUMNS, MARK_KEY, METRIC_COLUMNS
from tillroll.session import new_work_dir
from tillroll.sources.tables import read_lake, read_table, table_path

STATE_TABLE = "rollup_state"
DOCS_TABLE = "daily_metric_docs"

def current_mark(spark: SparkSession, folder: str):
    return rollup.read_mark(spark, table_path(folder, STATE_TABLE))

def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_metrics(lake(spark, folder))

def monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.monthly_metrics(lake(spark, folder))

def metrics_since_mark(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.recompute(lake(spark, folder), current_mark(spark, folder))

def latest_metrics_date(spark: SparkSession, folder: str) -> DataFrame:
    return M.latest_date(metrics_since_mark(spark, folder))

def next_metrics_mark(spark: SparkSession, folder: str) -> DataFrame:
    mark = current_mark(spark, folder)
    latest = latest_metrics_date(spark, folder)
    return latest.select(
        F.lit(MARK_KEY).alias("state_key"),
        F.coalesce(F.col("latest_date"), F.lit(mark).cast("date")).alias("last_date"),
    )

def upsert_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh metrics from the mark on, merged into the stored table by doc_id."""
    work = new_work_dir(spark, "upsert")
    metrics_path = f"{work}/metrics"
    rollup.init_metrics(read_table(spark, folder, DOCS_TABLE), metrics_path)
    rollup.write_metrics(metrics_since_mark(spark, folder), metrics_path)
    return rollup.read_metrics(spark, metrics_path)

def prepare_rollup(spark: SparkSession, folder: str, job: str, state: DataFrame = None, docs: DataFrame = None):
    """A work folder with the stored metrics and state tables copied in."""
    work = new_work_dir(spark, job)
    metrics_path, state_path = f"{work}/metrics", f"{work}/state"
    rollup.init_metrics(docs if docs is not None else read_table(spark, folder, DOCS_TABLE), metrics_path)
    state = state if state is not None else read_table(spark, folder, STATE_TABLE)
    if state is not False:
        rollup.init_state(spark, state, state_path)
    return work, metrics_path, state_path

def run_refresh(spark: SparkSession, folder: str, lake_rows: DataFrame, job: str, lookback_days: int = 0,
                state: DataFrame = None, docs: DataFrame = None) -> DataFrame:
    _, metrics_path, state_path = prepare_rollup(spark, folder, job, state, docs)
    rollup.refresh(spark, lake_rows, metrics_path, state_path, lookback_days)
    return rollup.read_metrics(spark, metrics_path)

def refresh_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return run_refresh(spark, folder, lake(spark, folder), "refresh")

def refresh_with_lookback(spark: SparkSession, folder: str, lookback_days: int = 7) -> DataFrame:
    return run_refresh(spark, folder, lake(spark, folder), "refresh-lookback", lookback_days)

def refresh_rerun_after_crash(spark: SparkSession, folder: str) -> DataFrame:
    """The upsert runs but the mark is never stored (a crash in between); then the
    whole job runs again on the same tables."""
    _, metrics_path, state_path = prepare_rollup(spark, folder, "refresh-rerun")
    rows = lake(spark, folder)
    rollup.upsert_step(spark, rows, metrics_path, state_path)
    rollup.refresh(spark, rows, metrics_path, state_path)
    return rollup.read_metrics(spark, metrics_path)

def rebuild_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "rebuild")
    metrics_path, state_path = f"{work}/metrics", f"{work}/state"
    rollup.rebuild(spark, landed(spark, folder), metrics_path, state_path)
    return rollup.read_metrics(spark, metrics_path)

def metrics_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily metrics against a fresh recompute from the lake, per doc_id."""
    stored = read_table(spark, folder, DOCS_TABLE).select(*METRIC_COLUMNS)
    fresh = M.daily_metrics(lake(spark, folder))
    cols = ["total_revenue", "average_revenue", "total_quantity", "average_quantity", "orders_count", "distinct_users"]
    s = stored.select("doc_id", *[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_s"))
    r = fresh.select("doc_id", *[F.col(c).alias(f"r_{c}") for c in cols], F.lit(True).alias("_r"))
    both = s.join(r, "doc_id", "full_outer")

    def same(c):
        a, b = F.col(f"s_{c}"), F.col(f"r_{c}")
        if c in ("total_revenue", "average_revenue", "average_quantity"):
            a, b = F.round(a, 2), F.round(b, 2)
        return a.eqNullSafe(b)

    all_same = same(cols[0])
    for c in cols[1:]:
        all_same = all_same & same(c)
    status = (
        F.when(F.col("_s").isNull(), "missing_in_docs")
        .when(F.col("_r").isNull(), "missing_in_lake")
        .when(all_same, "match")
        .otherwise("differs")
    )
    return both.select(
        "doc_id",
        status.alias("status"),
        F.col("s_total_revenue").alias("stored_revenue"),
        F.col("r_total_revenue").alias("recomputed_revenue"),
        F.col("s_orders_count").alias("stored_orders"),
        F.col("r_orders_count").alias("recomputed_orders"),
    )

def daily_metrics_local_calendar(spark: SparkSession, folder: str) -> DataFrame:
    rows = enriched(spark, folder, date_zone="Europe/Madrid").where(F.col("event_time").isNotNull())
    return M.daily_metrics(rows)

def dedupe_purchases(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.operators.dedupe import latest_per_purchase

    cols = list(ENRICHED_COLUMNS) + ["partition", "offset"]
    return latest_per_purchase(enriched(spark, folder)).select(*cols)

def daily_metrics_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_metrics(dedupe_purchases(spark, folder))

def ingest_and_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Lands every stored message in the partitioned lake, then runs the rollup on the
    landed lake plus the new partitions."""
    work, metrics_path, state_path = prepare_rollup(spark, folder, "ingest-refresh")
    lake_path = f"{work}/lake"
    write_lake(enriched(spark, folder).select(*ENRICHED_COLUMNS), lake_path)
    rows = lake(spark, folder).unionByName(read_lake(spark, lake_path).select(*LAKE_COLUMNS))
    rollup.refresh(spark, rows, metrics_path, state_path)
    return rollup.read_metrics(spark, metrics_path)

def schedule_instants(first: date, last: date, hour: int = 12, zone: str = "Europe/Madrid"):
    """Each day's run time, local `hour` in `zone`, as UTC datetimes."""
    out, d = [], first
    while d <= last:
        local = datetime(d.year, d.month, d.day, hour, tzinfo=ZoneInfo(zone))
        out.append(local.astimezone(timezone.utc))
        d += timedelta(days=1)
    return out

def refresh_catch_up_days(spark: SparkSession, folder: str, first: date = date(2026, 3, 16),
                          last: date = date(2026, 4, 6)) -> DataFrame:
    """Replays the noon schedule: each run sees the landed lake plus the messages that
    had arrived by its run time, recomputes from the current mark and stores its mark.

    The arrived messages are landed once, partitioned by day with their arrival time,
    so each run reads only the days on or after its mark.
    """
    work, metrics_path, state_path = prepare_rollup(spark, folder, "catch-up")
    arrived_path = f"{work}/arrived"
    arrivals = enriched(spark, folder).select(*LAKE_COLUMNS, F.col("broker_time").alias("arrived_at"))
    arrivals.hint("rebalance", "year", "month", "day").write.partitionBy("year", "month", "day").parquet(arrived_path)
    from pyspark.sql import types as T

    arrived = read_lake(spark, arrived_path, extra_columns=(("arrived_at", T.TimestampType()),))
    base = lake(spark, folder)
    for run_at in schedule_instants(first, last):
        seen = arrived.where(F.col("arrived_at") < F.lit(run_at)).select(*LAKE_COLUMNS)
        rollup.refresh(spark, base.unionByName(seen), metrics_path, state_path)
    return rollup.read_metrics(spark, metrics_path)


def refresh_touched_days(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics table after all stored messages were landed and the days they touch recomputed."""
    work = new_work_dir(spark, "touched")
    lake_path, metrics_path, journal = (f"{work}/{name}" for name in ("lake", "metrics", "journal"))
    rollup.init_metrics(read_table(spark, folder, DOCS_TABLE), metrics_path)
    land(enriched(spark, folder).select(*LAKE_COLUMNS), lake_path, journal, landing=0)
    rows = lake(spark, folder).unionByName(read_lake(spark, lake_path).select(*LAKE_COLUMNS))
    refresh_touched(spark, rows, journal, metrics_path)
    return rollup.read_metrics(spark, metrics_path)
