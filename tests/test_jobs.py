"""Invariants of the jobs: drains neither overlap nor skip, the rollup is repeatable,
the stream lands what the batch enrichment computes, freshness has a sharp limit.

Messages, commits and heartbeats built here are made up for the test.
"""

import tempfile
from collections import Counter
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from tillroll.operators.health import freshness
from tillroll.operators.metrics import daily_metrics
from tillroll.plans import daily, rollup
from tillroll.plans.drain import drain
from tillroll.plans.purchases import enrich_purchase_batch, lake
from tillroll.sources.topic import StoredTopic
from tillroll.schema import COMMIT_SCHEMA, HEARTBEAT_SCHEMA, MARK_KEY, MESSAGE_SCHEMA, STATE_SCHEMA


def work():
    return tempfile.mkdtemp(prefix="tillroll-job-")


def rows_multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_successive_drains_neither_overlap_nor_skip(spark):
    t = datetime(2026, 3, 20, tzinfo=timezone.utc)
    msgs = [(None, b'{"purchase_id": "p%d"}' % i, "t", i % 3, 1000 + i // 3, t, 0) for i in range(450)]
    m = spark.createDataFrame(msgs, MESSAGE_SCHEMA)
    d = work()
    spark.createDataFrame([], COMMIT_SCHEMA).write.parquet(f"{d}/commits")
    seen, sizes = [], []
    for run in range(4):
        got = drain(spark, StoredTopic(m), f"{d}/commits", f"{d}/archive", max_messages=200, run=str(run)).collect()
        sizes.append(len(got))
        seen.extend((r.partition, r.offset) for r in got)
    assert sizes == [200, 200, 50, 0]
    assert len(set(seen)) == 450


def test_drain_starts_at_oldest_stored_offset_when_commit_expired(spark):
    t = datetime(2026, 3, 20, tzinfo=timezone.utc)
    m = spark.createDataFrame([(None, b"{}", "t", 0, o, t, 0) for o in range(100, 110)], MESSAGE_SCHEMA)
    d = work()
    spark.createDataFrame([("raw-archive-drain", "t", 0, 5, t, None)], COMMIT_SCHEMA).write.parquet(f"{d}/c")
    got = sorted(r.offset for r in drain(spark, StoredTopic(m), f"{d}/c", f"{d}/a", max_messages=3, run="1").collect())
    assert got == [100, 101, 102]
    assert drain(spark, StoredTopic(m), f"{d}/c", f"{d}/a", max_messages=3, run="2").agg(F.min("offset")).first()[0] == 103


def _state(spark, mark):
    return spark.createDataFrame([(MARK_KEY, mark, datetime(2026, 3, 15, 12, tzinfo=timezone.utc))], STATE_SCHEMA)


def test_first_run_without_mark_recomputes_everything(spark, sf):
    out = daily.run_refresh(spark, sf, lake(spark, sf), "t-first", state=False)
    full = daily_metrics(lake(spark, sf))
    fresh = {r.doc_id for r in full.collect()}
    got = {r.doc_id: r for r in out.collect()}
    assert fresh <= set(got)
    assert rows_multiset(out.where(F.col("doc_id").isin(*fresh))) == rows_multiset(full)


def test_empty_increment_changes_nothing(spark, sf):
    from tillroll.sources.tables import read_table

    _, metrics_path, state_path = daily.prepare_rollup(spark, sf, "t-empty", state=_state(spark, date(2026, 4, 1)))
    before = rows_multiset(read_table(spark, sf, "daily_metric_docs").select(*rollup.read_metrics(spark, metrics_path).columns))
    mark = rollup.refresh(spark, lake(spark, sf), metrics_path, state_path)
    assert mark == date(2026, 4, 1)
    assert rollup.read_mark(spark, state_path) == date(2026, 4, 1)
    assert rows_multiset(rollup.read_metrics(spark, metrics_path)) == before


def test_refresh_is_repeatable_and_lookback_zero_is_plain(spark, sf):
    once = rows_multiset(daily.refresh_daily_metrics(spark, sf))
    _, metrics_path, state_path = daily.prepare_rollup(spark, sf, "t-twice")
    rollup.refresh(spark, lake(spark, sf), metrics_path, state_path)
    rollup.refresh(spark, lake(spark, sf), metrics_path, state_path)
    assert rows_multiset(rollup.read_metrics(spark, metrics_path)) == once
    assert rows_multiset(daily.refresh_with_lookback(spark, sf, lookback_days=0)) == once
    assert rows_multiset(daily.refresh_rerun_after_crash(spark, sf)) == once


def test_lookback_recounts_days_before_the_mark(spark, sf):
    plain = {r.doc_id: r for r in daily.refresh_daily_metrics(spark, sf).collect()}
    back = {r.doc_id: r for r in daily.refresh_with_lookback(spark, sf, lookback_days=7).collect()}
    fresh = {r.doc_id: r for r in daily_metrics(lake(spark, sf)).collect()}
    for d in ("2026-03-08", "2026-03-09", "2026-03-14"):
        if d in fresh:
            assert back[d] == fresh[d]
    assert set(plain) <= set(back)


def test_freshness_limit_is_strict(spark):
    now = datetime(2026, 4, 5, 12, tzinfo=timezone.utc)
    beats = [
        ("a", "r", 1, now - timedelta(seconds=299), 1),
        ("b", "r", 1, now - timedelta(seconds=300), 1),
        ("c", "r", 1, now + timedelta(seconds=10), 1),
    ]
    got = {r.stream_name: r for r in freshness(spark.createDataFrame(beats, HEARTBEAT_SCHEMA), now).collect()}
    assert got["a"].fresh and not got["b"].fresh and not got["c"].fresh
    assert got["a"].age_seconds == 299 and got["c"].last_beat is None
