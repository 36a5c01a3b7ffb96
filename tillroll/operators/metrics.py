"""Per-period purchase metrics and the pieces of an incremental rollup.

The six metrics are revenue (sum and mean of line totals), quantity (sum and mean)
and exact distinct orders and buyers. Grouping is by day or month; both keep
every row, duplicates included, and skip nulls in sums and means.

Plan shape: the two exact distinct counts make Catalyst expand each row once per
distinct column and aggregate twice, with partial aggregation before each shuffle,
so a hot buyer or a hot day collapses map-side and never lands whole in one task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_date, day_key, month_key
from tillroll.functions.money import mean_half_up, money, round_money
from tillroll.schema import METRIC_COLUMNS

DAY = ("year", "month", "day")


def metric_aggregates(amount: Column = None) -> list:
    """Aggregates behind the six metrics; finish them with `finish_metrics`."""
    amount = money(F.col("total_amount")) if amount is None else amount
    return [
        F.sum(amount).alias("_revenue_sum"),
        F.count(amount).alias("_revenue_n"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        F.count("quantity").alias("_quantity_n"),
        F.count_distinct("purchase_id").alias("orders_count"),
        F.count_distinct("user_id").alias("distinct_users"),
    ]


def finish_metrics(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "total_revenue": round_money(F.col("_revenue_sum")),
            "average_revenue": mean_half_up(F.col("_revenue_sum"), F.col("_revenue_n"), 2, scale=2),
            "average_quantity": mean_half_up(F.col("total_quantity"), F.col("_quantity_n"), 2, scale=0),
        }
    ).drop("_revenue_sum", "_revenue_n", "_quantity_n")


def dated(rows: DataFrame) -> DataFrame:
    """Rows whose year, month and day are all known."""
    return rows.where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())


def daily_metrics(rows: DataFrame) -> DataFrame:
    """One row per (year, month, day) with data, keyed by its YYYY-MM-DD doc_id."""
    out = finish_metrics(dated(rows).groupBy(*DAY).agg(*metric_aggregates()))
    return out.withColumn("doc_id", day_key(F.col("year"), F.col("month"), F.col("day"))).select(*METRIC_COLUMNS)


def monthly_metrics(rows: DataFrame) -> DataFrame:
    """The six metrics per calendar month, distinct counts taken over the whole month."""
    out = finish_metrics(dated(rows).groupBy("year", "month").agg(*metric_aggregates()))
    return out.withColumn("month_key", month_key(F.col("year"), F.col("month"))).select(
        "month_key", "year", "month", "total_revenue", "average_revenue", "total_quantity",
        "average_quantity", "orders_count", "distinct_users",
    )


def on_or_after(rows: DataFrame, cutoff) -> DataFrame:
    """Rows dated on or after `cutoff` (a date, or None for all dated rows).

    The cutoff is a literal, so the date test lands in the scan's partition filters
    on a partitioned lake, and the extra `year >=` test reaches Parquet row-group
    statistics on a flat one.
    """
    rows = dated(rows)
    if cutoff is None:
        return rows
    when = day_date(F.col("year"), F.col("month"), F.col("day"))
    return rows.where((F.col("year") >= F.lit(cutoff.year)) & (when >= F.lit(cutoff)))


def latest_date(metrics: DataFrame) -> DataFrame:
    """One row: the newest day among the metrics (null when none) and their number."""
    return metrics.agg(
        F.max(day_date(F.col("year"), F.col("month"), F.col("day"))).alias("latest_date"),
        F.count(F.lit(1)).alias("days"),
    )


def next_mark(latest, current):
    """The mark to store after a refresh: never null once set, never moved back."""
    if latest is None:
        return current
    if current is None:
        return latest
    return max(latest, current)


def lookback_cutoff(mark, lookback_days: int = 0):
    if mark is None:
        return None
    return mark - timedelta(days=lookback_days)

