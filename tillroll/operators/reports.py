"""Sales breakdowns and rankings over landed purchase rows.

Rankings aggregate first and rank the small per-key result: per-month product
rankings use a window over (month, product) totals, the global buyer ranking is a
distributed top-k (each task keeps its best k before the merge), and the top buyer
per day is a min aggregate over (null last, -revenue, user_id), which combines
map-side like any other aggregate. Approximate queries bound their memory with
sketches whose error is far inside the stated tolerance.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_date, day_key, month_key, weekday_name
from tillroll.functions.money import mean_half_up, money, ratio_half_up, round_money
from tillroll.operators.metrics import dated

def revenue():
    """Exact sum of line totals at their two-place value."""
    return F.sum(money(F.col("total_amount")))


def _doc_id():
    return day_key(F.col("year"), F.col("month"), F.col("day"))


def revenue_by_category_day(rows: DataFrame) -> DataFrame:
    out = dated(rows).withColumn("doc_id", _doc_id()).groupBy("doc_id", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        round_money(revenue()).alias("revenue"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.count_distinct("purchase_id").alias("orders"),
    )
    return out


def revenue_by_country_day(rows: DataFrame) -> DataFrame:
    return dated(rows).withColumn("doc_id", _doc_id()).groupBy("doc_id", "country").agg(
        F.count(F.lit(1)).alias("lines"),
        round_money(revenue()).alias("revenue"),
        F.count_distinct("user_id").alias("buyers"),
    )


def sales_by_device_payment(rows: DataFrame) -> DataFrame:
    amount = money(F.col("total_amount"))
    out = rows.groupBy("device_type", "payment_method").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(amount).alias("_sum"), F.count(amount).alias("_n")
    )
    return out.select(
        "device_type", "payment_method", "lines", round_money(F.col("_sum")).alias("revenue"),
        mean_half_up(F.col("_sum"), F.col("_n")).alias("average_revenue"),
    )


def hourly_sales_local(rows: DataFrame) -> DataFrame:
    kept = rows.where(F.col("hour").isNotNull() & (F.col("day_of_week") != "Unknown"))
    return kept.groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("lines"),
        round_money(revenue()).alias("revenue"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
    )


def weekday_profile(daily: DataFrame) -> DataFrame:
    """From daily metrics: days, revenue and mean daily revenue and orders per weekday."""
    day = day_date(F.col("year"), F.col("month"), F.col("day"))
    rev = money(F.col("total_revenue"))
    out = daily.withColumn("weekday", weekday_name(day)).groupBy("weekday").agg(
        F.count(F.lit(1)).alias("days"), F.sum(rev).alias("_rev"), F.sum("orders_count").alias("_orders")
    )
    return out.select(
        "weekday",
        "days",
        round_money(F.col("_rev")).alias("revenue"),
        mean_half_up(F.col("_rev"), F.col("days")).alias("mean_daily_revenue"),
        mean_half_up(F.col("_orders"), F.col("days"), scale=0).alias("mean_daily_orders"),
    )


def top_products_by_month(rows: DataFrame, k: int = 10) -> DataFrame:
    kept = rows.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    totals = kept.groupBy("year", "month", "product").agg(
        revenue().alias("_rev"), F.sum(F.col("quantity").cast("long")).alias("units"), F.count(F.lit(1)).alias("lines")
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("_rev").desc_nulls_last(), F.col("product").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "month", "rank", "product", round_money(F.col("_rev")).alias("revenue"), "units", "lines")


def top_buyers(rows: DataFrame, k: int = 20) -> DataFrame:
    """Top-k buyers by revenue with their share of all buyers' revenue.

    Ranking and total both come from the per-buyer sums, which are checkpointed so that the
    purchases are read once.
    """
    kept = rows.where(F.col("user_id") != "Unknown")
    per_buyer = kept.groupBy("user_id").agg(revenue().alias("_rev"), F.count_distinct("purchase_id").alias("orders")).checkpoint()
    total = per_buyer.agg(F.sum("_rev").alias("t"))
    top = per_buyer.orderBy(F.col("_rev").desc_nulls_last(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("_rev").desc_nulls_last(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(w).alias("rank"),
        "user_id",
        round_money(F.col("_rev")).alias("revenue"),
        "orders",
        ratio_half_up(F.col("_rev"), total.scalar(), 4, num_scale=2, den_scale=2).alias("share"),
    )


def buyer_concentration(rows: DataFrame) -> DataFrame:
    kept = dated(rows).where(F.col("user_id") != "Unknown").withColumn("doc_id", _doc_id())
    per_buyer = kept.groupBy("doc_id", "user_id").agg(revenue().alias("_rev"))
    per_day = per_buyer.groupBy("doc_id").agg(
        F.min(F.struct(F.col("_rev").isNull().alias("n"), (-F.col("_rev")).alias("neg"), F.col("user_id"))).alias("_top"),
        F.sum("_rev").alias("_day"),
        F.count(F.lit(1)).alias("buyers"),
    )
    top_rev = -F.col("_top.neg")
    return per_day.select(
        "doc_id",
        F.col("_top.user_id").alias("top_user_id"),
        round_money(top_rev).alias("top_revenue"),
        round_money(F.col("_day")).alias("day_revenue"),
        F.when(F.col("_day") != 0, ratio_half_up(top_rev, F.col("_day"), 4, num_scale=2, den_scale=2)).alias("top_share"),
        "buyers",
    )


def approx_daily_distinct(rows: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact lines, exact revenue and a HyperLogLog++ estimate of distinct
    `column` values, never above the line count."""
    out = dated(rows).withColumn("doc_id", _doc_id()).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("lines"),
        round_money(revenue()).alias("total_revenue"),
        F.approx_count_distinct(column, rsd).alias("_est"),
    )
    return out.withColumn("estimate", F.least(F.col("_est"), F.col("lines")))


def amount_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    kept = rows.where(F.col("total_amount").isNotNull())
    p = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return kept.groupBy("category").agg(F.count(F.lit(1)).alias("n"), p.alias("p")).select(
        "category", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99")
    )


def frequent_products(rows: DataFrame, threshold: float = 0.05, tracked: int = 10_000) -> DataFrame:
    """Products with about `threshold` of all lines or more, in one pass.

    A sketch follows at most `tracked` products a task, so memory is bounded whatever the
    number of products. Its counts err by far less than a tenth of the threshold, which is the
    margin taken so that no product at the threshold is missed.
    """
    least = 0.9 * threshold
    top = F.expr(f"approx_top_k(product, {int(1 / least) + 1}, {tracked})")
    found = rows.agg(top.alias("top"), F.count("*").alias("total_lines"))
    return (
        found.select(F.inline("top").alias("product", "lines_estimate"), "total_lines")
        .where(F.col("lines_estimate") >= least * F.col("total_lines"))
    )


def revenue_by_payment_month(rows: DataFrame) -> DataFrame:
    month = month_key(F.col("year"), F.col("month"))
    return dated(rows).groupBy(month.alias("month_key"), "payment_method").agg(
        round_money(revenue()).alias("revenue"), F.count_distinct("purchase_id").alias("orders")
    )


def bought_together(rows: DataFrame) -> DataFrame:
    """Pairs of products that a buyer purchased on one day, and how far that exceeds chance.

    Purchases are reduced to different (buyer, day, product) rows first. A basket's products are
    then joined with each other, so the work grows with what buyers combine and at most with the
    square of the catalogue for one buyer's day, not with repeated purchases.
    """
    basket = ["user_id", "year", "month", "day"]
    kept = dated(rows).where((F.col("user_id") != "Unknown") & (F.col("product") != "Unknown"))
    held = kept.select(*basket, "product").distinct().checkpoint()
    counts = held.groupBy("product").agg(F.count("*").alias("n"))
    total = held.agg(F.count_distinct(*basket)).scalar()
    first, second = held.withColumnRenamed("product", "product_a"), held.withColumnRenamed("product", "product_b")
    pairs = first.join(second, basket).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    both = pairs.join(counts.toDF("product_a", "baskets_a"), "product_a").join(counts.toDF("product_b", "baskets_b"), "product_b")
    lift = F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return both.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def cohort_retention(rows: DataFrame) -> DataFrame:
    """How many buyers of each first week purchased again in the weeks after it.

    A buyer's purchases shrink to the set of weeks with one, before and after the shuffle.
    """
    week = F.trunc(day_date(F.col("year"), F.col("month"), F.col("day")), "week")
    kept = rows.where(F.col("user_id") != "Unknown").withColumn("week", week).where("week is not null")
    weeks = kept.groupBy("user_id").agg(F.collect_set("week").alias("weeks"))
    visits = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    counted = visits.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("buyers"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_week"))
    return counted.withColumn("cohort_size", size).withColumn("retention", F.col("buyers") / F.col("cohort_size"))
