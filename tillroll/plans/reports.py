"""Sales dashboards over landed purchases: the landed lake plus every stored message,
enriched as the ingest stream lands it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import metrics as M
from tillroll.operators import reports as R
from tillroll.plans.purchases import landed
from tillroll.session import shared_dir


def revenue_by_category_day(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_by_category_day(landed(spark, folder))


def revenue_by_country_day(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_by_country_day(landed(spark, folder))


def sales_by_device_payment(spark: SparkSession, folder: str) -> DataFrame:
    return R.sales_by_device_payment(landed(spark, folder))


def hourly_sales_local(spark: SparkSession, folder: str) -> DataFrame:
    return R.hourly_sales_local(landed(spark, folder))


def weekday_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.weekday_profile(M.daily_metrics(landed(spark, folder)))


def top_products_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.top_products_by_month(landed(spark, folder), k)


def top_buyers(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    shared_dir(spark)  # holds the checkpoint
    return R.top_buyers(landed(spark, folder), k)


def buyer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return R.buyer_concentration(landed(spark, folder))


def approx_daily_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    out = R.approx_daily_distinct(landed(spark, folder), "user_id")
    return out.select("doc_id", "lines", F.col("estimate").alias("distinct_users_estimate"))


def approx_daily_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    out = R.approx_daily_distinct(landed(spark, folder), "purchase_id")
    return out.select("doc_id", "total_revenue", F.col("estimate").alias("orders_estimate"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.amount_quantiles(landed(spark, folder))


def approx_top_products(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    return R.frequent_products(landed(spark, folder), threshold)


def revenue_by_payment_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_by_payment_month(landed(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)  # holds the checkpoint
    return R.bought_together(landed(spark, folder))


def buyer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return R.cohort_retention(landed(spark, folder))
