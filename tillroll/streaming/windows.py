"""One-hour event-time windows over landed purchase rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import parse_instant, wall_date
from tillroll.functions.money import money, round_money

_HOUR = 3_600_000_000


def hourly_windows(rows: DataFrame) -> DataFrame:
    """Lines, revenue and distinct orders per UTC hour [h, h + 1) of the event instant,
    with window_date (the UTC date of h) to partition the table by."""
    instant = parse_instant(F.col("timestamp"))
    start = F.timestamp_micros(F.floor(F.unix_micros(instant) / F.lit(_HOUR)) * F.lit(_HOUR))
    timed = rows.withColumn("window_start", start).where(F.col("window_start").isNotNull())
    out = timed.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("lines"),
        round_money(F.sum(money(F.col("total_amount")))).alias("revenue"),
        F.count_distinct("purchase_id").alias("orders"),
    )
    return out.withColumn("window_date", wall_date(F.col("window_start")).cast("string"))
