"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant runs over the shop's tables registered as views under their own names
(purchase_lake, rollup_state, daily_metric_docs, purchase_messages, offset_commits,
ingest_heartbeats). Tests compare the Spark queries with them. Means are rounded
half-up from exact integer cents, which assumes non-negative amounts.
"""


def _metrics(source: str, keys: str, key_expr: str, key_name: str) -> str:
    return f"""
WITH r AS (
  SELECT {keys}, CAST(total_amount AS DECIMAL(20,2)) AS amt, quantity, purchase_id, user_id
  FROM {source}
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
), g AS (
  SELECT {keys}, sum(amt) AS rev, count(amt) AS rev_n, sum(quantity) AS qty, count(quantity) AS qty_n,
         count(DISTINCT purchase_id) AS orders_count, count(DISTINCT user_id) AS distinct_users
  FROM r GROUP BY {keys}
)
SELECT {key_expr} AS {key_name}, {keys},
       CAST(rev AS DOUBLE) AS total_revenue,
       CASE WHEN rev_n > 0 THEN CAST((CAST(rev * 100 AS HUGEINT) * 2 + rev_n) // (2 * rev_n) AS DOUBLE) / 100 END
         AS average_revenue,
       CAST(qty AS BIGINT) AS total_quantity,
       CASE WHEN qty_n > 0 THEN CAST((CAST(qty AS HUGEINT) * 200 + qty_n) // (2 * qty_n) AS DOUBLE) / 100 END
         AS average_quantity,
       orders_count, distinct_users
FROM g
"""


# Six metrics per UTC day of the landed lake.
DAILY_METRICS_SQL = _metrics(
    "purchase_lake", "year, month, day", "strftime(make_date(year, month, day), '%Y-%m-%d')", "doc_id"
)

# The same per calendar month.
MONTHLY_METRICS_SQL = _metrics(
    "purchase_lake", "year, month", "lpad(CAST(year AS VARCHAR), 4, '0') || '-' || lpad(CAST(month AS VARCHAR), 2, '0')",
    "month_key",
)

_MARK = """(SELECT arg_max(last_date, updated_at) FROM rollup_state WHERE state_key = 'last_daily_metrics_date')"""

# Daily metrics of the days on or after the stored mark (all days when there is none).
METRICS_SINCE_MARK_SQL = f"""
SELECT * FROM ({DAILY_METRICS_SQL}) m
WHERE {_MARK} IS NULL OR make_date(year, month, day) >= {_MARK}
"""

# Newest recomputed day and the number of recomputed days.
LATEST_METRICS_DATE_SQL = f"""
SELECT max(make_date(year, month, day)) AS latest_date, count(*) AS days FROM ({METRICS_SINCE_MARK_SQL}) s
"""

# The mark stored after a refresh.
NEXT_METRICS_MARK_SQL = f"""
SELECT 'last_daily_metrics_date' AS state_key, coalesce(l.latest_date, {_MARK}) AS last_date
FROM ({LATEST_METRICS_DATE_SQL}) l
"""

# Stored daily metrics with the recomputed days replaced or added by doc_id.
UPSERT_DAILY_METRICS_SQL = f"""
WITH u AS ({METRICS_SINCE_MARK_SQL})
SELECT doc_id, year, month, day, total_revenue, average_revenue, total_quantity, average_quantity,
       orders_count, distinct_users FROM u
UNION ALL
SELECT doc_id, year, month, day, total_revenue, average_revenue, total_quantity, average_quantity,
       orders_count, distinct_users
FROM daily_metric_docs d WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.doc_id = d.doc_id)
"""

# Every (year, month, day) of the lake, null parts included, with its document key.
DAY_KEY_SQL = """
SELECT year, month, day, strftime(make_date(year, month, day), '%Y-%m-%d') AS doc_id, count(*) AS rows
FROM purchase_lake GROUP BY year, month, day
"""

# Stored metrics against a recompute from the lake.
METRICS_RECONCILIATION_SQL = f"""
WITH r AS ({DAILY_METRICS_SQL}), s AS (SELECT * FROM daily_metric_docs)
SELECT coalesce(s.doc_id, r.doc_id) AS doc_id,
       CASE WHEN s.doc_id IS NULL THEN 'missing_in_docs'
            WHEN r.doc_id IS NULL THEN 'missing_in_lake'
            WHEN round(s.total_revenue, 2) IS NOT DISTINCT FROM round(r.total_revenue, 2)
             AND round(s.average_revenue, 2) IS NOT DISTINCT FROM round(r.average_revenue, 2)
             AND s.total_quantity IS NOT DISTINCT FROM r.total_quantity
             AND round(s.average_quantity, 2) IS NOT DISTINCT FROM round(r.average_quantity, 2)
             AND s.orders_count IS NOT DISTINCT FROM r.orders_count
             AND s.distinct_users IS NOT DISTINCT FROM r.distinct_users THEN 'match'
            ELSE 'differs' END AS status,
       s.total_revenue AS stored_revenue, r.total_revenue AS recomputed_revenue,
       s.orders_count AS stored_orders, r.orders_count AS recomputed_orders
FROM s FULL OUTER JOIN r ON s.doc_id = r.doc_id
"""

_POSITIONS = """
b AS (SELECT topic, partition, min("offset") AS earliest_offset, max("offset") + 1 AS end_offset
      FROM purchase_messages GROUP BY topic, partition),
c AS (SELECT group_id, topic, partition, committed_offset AS committed, committed_at AS last_commit_at
      FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                         ORDER BY committed_at DESC, committed_offset DESC) AS rn
            FROM offset_commits) WHERE rn = 1)
"""

# Messages at or after the raw drain group's position.
UNREAD_MESSAGES_SQL = f"""
WITH {_POSITIONS},
p AS (SELECT b.topic, b.partition, greatest(coalesce(c.committed, b.earliest_offset), b.earliest_offset) AS pos
      FROM b LEFT JOIN (SELECT * FROM c WHERE group_id = 'raw-archive-drain') c USING (topic, partition))
SELECT m.partition, m."offset", m.timestamp AS broker_time
FROM purchase_messages m JOIN p USING (topic, partition) WHERE m."offset" >= p.pos
"""

# Position, lag and reset per committed group and stored partition.
CONSUMER_LAG_SQL = f"""
WITH {_POSITIONS},
g AS (SELECT DISTINCT group_id FROM offset_commits)
SELECT g.group_id, b.partition, b.earliest_offset, b.end_offset, c.committed,
       greatest(coalesce(c.committed, b.earliest_offset), b.earliest_offset) AS position,
       c.committed IS NULL OR c.committed < b.earliest_offset AS reset,
       greatest(b.end_offset - greatest(coalesce(c.committed, b.earliest_offset), b.earliest_offset), 0) AS lag,
       c.last_commit_at
FROM g CROSS JOIN b
LEFT JOIN c ON c.group_id = g.group_id AND c.topic = b.topic AND c.partition = b.partition
"""

# Silences of five minutes or more between consecutive arrival times.
INGEST_GAPS_SQL = """
WITH t AS (SELECT DISTINCT timestamp AS ts FROM purchase_messages),
o AS (SELECT lag(ts) OVER (ORDER BY ts) AS gap_start, ts AS gap_end FROM t)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM o WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) >= 300000000
"""

# Freshness of each ingest stream at 2026-04-05 12:00 UTC with a five-minute limit.
CHECK_INGEST_FRESHNESS_SQL = """
WITH l AS (SELECT stream_name,
                  max(beat_at) FILTER (WHERE beat_at <= TIMESTAMPTZ '2026-04-05 12:00:00+00') AS last_beat
           FROM ingest_heartbeats GROUP BY stream_name)
SELECT stream_name, last_beat,
       (epoch_us(TIMESTAMPTZ '2026-04-05 12:00:00+00') - epoch_us(last_beat)) // 1000000 AS age_seconds,
       coalesce(epoch_us(TIMESTAMPTZ '2026-04-05 12:00:00+00') - epoch_us(last_beat) < 300000000, false) AS fresh
FROM l
"""

# Runs and restarts of each ingest stream from its micro-batch log.
STREAM_RUN_HISTORY_SQL = """
WITH log AS (SELECT DISTINCT * FROM ingest_heartbeats),
runs AS (SELECT stream_name, run_id, min(beat_at) AS first_beat, max(beat_at) AS last_beat, count(*) AS beats,
                min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id, sum(input_rows) AS total_input_rows
         FROM log GROUP BY stream_name, run_id),
ordered AS (SELECT *, row_number() OVER (PARTITION BY stream_name ORDER BY first_beat, run_id) AS seq,
                   lag(run_id) OVER (PARTITION BY stream_name ORDER BY first_beat, run_id) AS prev_run
            FROM runs),
batches AS (SELECT DISTINCT stream_name, run_id, batch_id FROM log),
replayed AS (SELECT o.stream_name, o.run_id, count(*) AS n
             FROM ordered o JOIN batches a ON a.stream_name = o.stream_name AND a.run_id = o.run_id
             JOIN batches p ON p.stream_name = o.stream_name AND p.run_id = o.prev_run AND p.batch_id = a.batch_id
             GROUP BY o.stream_name, o.run_id)
SELECT o.stream_name, o.run_id, o.first_beat, o.last_beat, o.beats, o.first_batch_id, o.last_batch_id,
       o.first_batch_id = 0 AND o.seq > 1 AS fresh_checkpoint, coalesce(r.n, 0) AS replayed_batches,
       o.total_input_rows
FROM ordered o LEFT JOIN replayed r ON r.stream_name = o.stream_name AND r.run_id = o.run_id
"""

# Every lake row, as a rewrite of the lake must return it.
LAKE_ROWS_SQL = """
SELECT purchase_id, timestamp, user_id, product, category, price, quantity, country, payment_method,
       device_type, year, month, month_string, day, hour, day_of_week, total_amount
FROM purchase_lake
"""

# The following run over a view `landed` holding landed purchase rows (the lake's 17
# columns), as the sales reports read them.

_AMT = "CAST(total_amount AS DECIMAL(20,2))"
_DATED = "year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL"
_DOC = "strftime(make_date(year, month, day), '%Y-%m-%d')"

# Lines, revenue, units and orders per day and category.
REVENUE_BY_CATEGORY_DAY_SQL = f"""
SELECT {_DOC} AS doc_id, category, count(*) AS lines, CAST(sum({_AMT}) AS DOUBLE) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT purchase_id) AS orders
FROM landed WHERE {_DATED} GROUP BY ALL
"""

# Lines, revenue and buyers per day and country.
REVENUE_BY_COUNTRY_DAY_SQL = f"""
SELECT {_DOC} AS doc_id, country, count(*) AS lines, CAST(sum({_AMT}) AS DOUBLE) AS revenue,
       count(DISTINCT user_id) AS buyers
FROM landed WHERE {_DATED} GROUP BY ALL
"""

# Lines, revenue and mean line value per device and payment method.
SALES_BY_DEVICE_PAYMENT_SQL = f"""
SELECT device_type, payment_method, count(*) AS lines, CAST(sum({_AMT}) AS DOUBLE) AS revenue,
       CASE WHEN count({_AMT}) > 0 THEN
         CAST((CAST(sum({_AMT}) * 100 AS HUGEINT) * 2 + count({_AMT})) // (2 * count({_AMT})) AS DOUBLE) / 100
       END AS average_revenue
FROM landed GROUP BY ALL
"""

# Lines, revenue and units per Madrid weekday and hour.
HOURLY_SALES_LOCAL_SQL = f"""
SELECT day_of_week, hour, count(*) AS lines, CAST(sum({_AMT}) AS DOUBLE) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units
FROM landed WHERE hour IS NOT NULL AND day_of_week <> 'Unknown' GROUP BY ALL
"""

# The twenty buyers with the highest revenue and their share of all buyers' revenue.
TOP_BUYERS_SQL = f"""
WITH b AS (SELECT user_id, sum({_AMT}) AS rev, count(DISTINCT purchase_id) AS orders
           FROM landed WHERE user_id <> 'Unknown' GROUP BY user_id),
t AS (SELECT sum(rev) AS total FROM b),
r AS (SELECT *, row_number() OVER (ORDER BY rev DESC NULLS LAST, user_id) AS rank FROM b)
SELECT CAST(rank AS INTEGER) AS rank, user_id, CAST(rev AS DOUBLE) AS revenue, orders,
       CAST((CAST(rev * 100 AS HUGEINT) * 20000 + CAST(total * 100 AS HUGEINT))
            // (2 * CAST(total * 100 AS HUGEINT)) AS DOUBLE) / 10000 AS share
FROM r, t WHERE rank <= 20
"""

# Over the landed purchases, as a view named `landed`.
REVENUE_BY_PAYMENT_MONTH_SQL = """
SELECT printf('%04d-%02d', year, month) AS month_key, payment_method,
       CAST(sum(CAST(total_amount AS DECIMAL(28,2))) AS DOUBLE) AS revenue, count(DISTINCT purchase_id) AS orders
FROM landed WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
"""

BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT user_id, year, month, day, product FROM landed
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND user_id <> 'Unknown' AND product <> 'Unknown'
), n AS (SELECT product, count(*) AS n FROM held GROUP BY product),
total AS (SELECT count(*) AS t FROM (SELECT DISTINCT user_id, year, month, day FROM held))
SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets, any_value(na.n) AS baskets_a,
       any_value(nb.n) AS baskets_b,
       CAST(count(*) AS DOUBLE) * any_value(t) / (CAST(any_value(na.n) AS DOUBLE) * any_value(nb.n)) AS lift
FROM held a JOIN held b USING (user_id, year, month, day) JOIN n na ON na.product = a.product
JOIN n nb ON nb.product = b.product CROSS JOIN total
WHERE a.product < b.product
GROUP BY a.product, b.product
"""

COHORT_RETENTION_SQL = """
WITH weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', make_date(year, month, day)) AS DATE) AS week
  FROM landed WHERE user_id <> 'Unknown' AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
), firsts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, count(*) AS buyers,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM weeks JOIN firsts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week
"""
