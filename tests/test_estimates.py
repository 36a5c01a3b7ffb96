"""Estimating queries against exact answers computed from the same rows."""

from collections import defaultdict

from pyspark.sql import functions as F

from tillroll.operators import quality as Q
from tillroll.operators import reports as R
from tillroll.operators.enrich import parse_messages
from tillroll.plans import reports
from tillroll.plans.purchases import landed, messages


def within(estimate, exact):
    return abs(estimate - exact) <= (3 if exact < 30 else 0.1 * exact)


def test_distinct_estimates(spark, sf):
    rows = landed(spark, sf)
    exact = {
        r.doc_id: r
        for r in R.dated(rows)
        .withColumn("doc_id", F.concat_ws("-", "year", F.lpad("month", 2, "0"), F.lpad("day", 2, "0")))
        .groupBy("doc_id")
        .agg(F.count_distinct("user_id").alias("u"), F.count_distinct("purchase_id").alias("o"), F.count("*").alias("n"))
        .collect()
    }
    for r in reports.approx_daily_distinct_users(spark, sf).collect():
        assert within(r.distinct_users_estimate, exact[r.doc_id].u) and r.distinct_users_estimate <= r.lines
    for r in reports.approx_daily_distinct_orders(spark, sf).collect():
        assert within(r.orders_estimate, exact[r.doc_id].o) and r.orders_estimate <= exact[r.doc_id].n


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return v in values and below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_amount_quantiles(spark, sf):
    by_cat = defaultdict(list)
    for r in landed(spark, sf).where(F.col("total_amount").isNotNull()).select("category", "total_amount").collect():
        by_cat[r.category].append(r.total_amount)
    for r in reports.approx_amount_quantiles(spark, sf).collect():
        vals = by_cat[r.category]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)


def test_lag_percentiles(spark, sf):
    rows = Q.with_delay(parse_messages(messages(spark, sf))).select("arrival_date", "delay").collect()
    by_day = defaultdict(list)
    for r in rows:
        by_day[r.arrival_date].append(r.delay)
    for r in Q.lag_percentiles(parse_messages(messages(spark, sf))).collect():
        vals = by_day[r.arrival_date]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50_seconds), (0.95, r.p95_seconds), (0.99, r.p99_seconds)):
            assert _rank_ok(vals, v, q)


def test_frequent_products(spark, sf):
    rows = landed(spark, sf)
    n = rows.count()
    counts = {r.product: r["count"] for r in rows.groupBy("product").count().collect()}
    got = {r.product: r for r in reports.approx_top_products(spark, sf).collect()}
    for p, c in counts.items():
        if c >= 0.05 * n:
            assert p in got
        if c < 0.04 * n:
            assert p not in got
    for p, r in got.items():
        assert r.total_lines == n and abs(r.lines_estimate - counts[p]) <= 0.005 * n
