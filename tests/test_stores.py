"""Indexes, lake repairs, drains and publishing, against plain Python on the same rows.

Messages and purchases built here are made up for the test.
"""

import json
import urllib.error
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tillroll.operators.metrics import daily_metrics
from tillroll.operators.offsets import OffsetRange, plan_ranges, within
from tillroll.operators.publish import publish
from tillroll.plans import daily, drain, indexing, rollup, touched
from tillroll.plans.purchases import enrich_purchase_batch
from tillroll.plans.purchases import lake as stored_lake
from tillroll.schema import LAKE_COLUMNS, LAKE_SCHEMA, MESSAGE_SCHEMA, METRICS_SCHEMA
from tillroll.sources.snapshots import Snapshots, drop_replays, erase_buyers
from tillroll.sources.tables import read_lake, table_path
from tillroll.sources.topic import range_options


def multiset(df):
    return Counter(map(tuple, df.collect()))


def purchase(purchase_id="p", user_id="1", price=1.0, quantity=1, day=1, hour=9):
    values = dict.fromkeys(LAKE_COLUMNS, "x") | {"purchase_id": purchase_id, "user_id": user_id, "price": price}
    numbers = {"quantity": quantity, "year": 2026, "month": 3, "day": day, "hour": hour, "total_amount": 2.5}
    return tuple((values | numbers)[c] for c in LAKE_COLUMNS)


def topic(spark, counts, start=10):
    t = datetime(2026, 3, 20, tzinfo=timezone.utc)
    rows = [(None, b'{"purchase_id": "p%d-%d"}' % (p, i), "t", p, start + i, t, 0) for p, n in enumerate(counts) for i in range(n)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_reading_extra_columns_leaves_the_lake_schema_as_it_is(spark, data_dir):
    path = table_path(f"{data_dir}/sf0.001", "purchase_lake")
    assert read_lake(spark, path, (("arrived_at", TimestampType()),)).columns == [*LAKE_COLUMNS, "arrived_at"]
    assert read_lake(spark, path).columns == LAKE_SCHEMA.names == list(LAKE_COLUMNS)


def test_repairs_rewrite_only_partitions_with_replays(spark, tmp_path):
    table = Snapshots(spark, str(tmp_path))
    rows = [purchase("a", price=1.0), purchase("a", price=2.0), purchase("a", quantity=2), purchase("b", hour=10), purchase("Unknown", hour=10), purchase("Unknown", hour=10)]
    table.replace(spark.createDataFrame(rows, LAKE_SCHEMA))
    before = table.read()
    drop_replays(table)
    number, live = table.newest()
    assert number == 1 and sorted(live.values()) == [0, 1]
    assert before.count() == 6 and table.read().count() == 5
    assert drop_replays(table) == [] and table.newest()[0] == 1


def test_erased_buyers_leave_no_copy(spark, tmp_path):
    table = Snapshots(spark, str(tmp_path))
    rows = [purchase(user_id=u, hour=h) for u, h in (("7", 1), ("70", 1), (" 7", 2), ("7", 3), (None, 3), ("8", 4))]
    table.replace(spark.createDataFrame(rows, LAKE_SCHEMA))
    assert erase_buyers(table, ["7", "8"]) == []
    assert sorted(map(repr, (r.user_id for r in table.read().collect()))) == ["' 7'", "'70'", "None"]
    stored = spark.read.schema(LAKE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/data")
    assert stored.where("user_id in ('7', '8')").isEmpty()
    assert erase_buyers(table, ["7", "9"]) == [] and table.newest()[0] == 1
    # another process may still own the old files: it gets their names instead
    assert len(erase_buyers(Snapshots(spark, str(tmp_path)), ["70"])) == 1


def test_ranges_take_the_same_from_each_partition(spark):
    stands = [("t", 0, 5, 105), ("t", 1, 0, 3), ("t", 2, 7, 7), ("t", 3, 0, 50)]
    standing = spark.createDataFrame(stands, "topic string, partition int, position long, end_offset long")
    for most in (0, 1, 2, 8, 9, 100, 103, 153, 500, None):
        planned = plan_ranges(standing, most)
        sizes = {r.partition: r.end - r.start for r in planned}
        assert sum(sizes.values()) == min(153, 153 if most is None else most)
        assert all(r.start == stands[r.partition][2] and r.end <= stands[r.partition][3] for r in planned)
        open_ended = [sizes.get(p, 0) for _, p, start, end in stands if start + sizes.get(p, 0) < end]
        assert not open_ended or max(sizes.values(), default=0) - min(open_ended) <= 1


def test_ranges_reach_the_scan_and_the_broker(spark, data_dir):
    ranges = [OffsetRange("t", 0, 5, 9), OffsetRange("t", 3, 0, 2)]
    plan = spark.read.parquet(f"{data_dir}/sf0.001/purchase_messages.parquet").where(within(ranges))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset,5)" in plan and "Exchange" not in plan
    assert json.loads(range_options(ranges)["endingOffsets"]) == {"t": {"0": 9, "3": 2}}


def test_indexed_metrics_are_those_since_the_mark(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = indexing.index_daily_metrics(spark, folder)
    rows = stored_lake(spark, folder).unionByName(enrich_purchase_batch(spark, folder).select(*LAKE_COLUMNS))
    assert multiset(found.drop("outcome")) == multiset(rollup.recompute(rows, daily.current_mark(spark, folder)))
    known = {r.doc_id for r in spark.read.parquet(f"{folder}/daily_metric_docs.parquet").collect()}
    assert all(r.outcome == ("updated" if r.doc_id in known else "created") for r in found.collect())


def test_touched_days_are_refreshed_after_a_crash(spark, tmp_path):
    lake_path, journal, metrics = (f"{tmp_path}/{n}" for n in ("lake", "journal", "metrics"))
    stale = daily_metrics(spark.createDataFrame([purchase(day=d) for d in (1, 2)] * 3, LAKE_SCHEMA))
    rollup.init_metrics(stale, metrics)
    first, late = (spark.createDataFrame([purchase(p, day=d) for p, d in found], LAKE_SCHEMA) for found in ([("a", 2), ("b", 28)], [("c", 2)]))
    touched.land(first, lake_path, journal, 0)  # a crash follows: its days were never refreshed
    touched.land(late, lake_path, journal, 1)
    touched.land(late, lake_path, journal, 1)
    rows = spark.read.schema(LAKE_SCHEMA).parquet(lake_path)
    assert rows.count() == 3
    assert touched.refresh_touched(spark, rows, journal, metrics) == [20260302, 20260328]
    assert touched.refresh_touched(spark, rows, journal, metrics) == []
    expected = multiset(stale.where("day = 1")) + multiset(daily_metrics(first.union(late)))
    assert multiset(rollup.read_metrics(spark, metrics)) == expected


def test_touched_days_over_stored_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    new = enrich_purchase_batch(spark, folder).select(*LAKE_COLUMNS)
    fresh = {r.doc_id: tuple(r) for r in daily_metrics(stored_lake(spark, folder).unionByName(new)).collect()}
    expected = {r.doc_id: tuple(r[c] for c in METRICS_SCHEMA.names) for r in spark.read.parquet(f"{folder}/daily_metric_docs.parquet").collect()}
    expected |= {r.doc_id: fresh[r.doc_id] for r in daily_metrics(new).select("doc_id").collect()}
    assert {r.doc_id: tuple(r) for r in daily.refresh_touched_days(spark, folder).collect()} == expected


def test_published_messages_continue_each_partition(spark, tmp_path):
    target = f"{tmp_path}/topic"
    held = topic(spark, [3, 8, 1])
    held.write.parquet(f"{target}/batch=0")
    rows = spark.createDataFrame([purchase(f"p{i}") for i in range(50)], LAKE_SCHEMA).repartition(4)
    for _ in range(2):
        publish(rows, target, "t")
    every = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(target)
    assert every.count() == 112
    for _, _, n, low, high, different in every.groupBy("topic", "partition").agg(F.count("*"), F.min("offset"), F.max("offset"), F.count_distinct("offset")).collect():
        assert low == 10 and n == different == high - low + 1
    sizes = [r["count"] for r in every.groupBy("partition").count().collect()]
    assert max(sizes) - min(sizes) < 15
