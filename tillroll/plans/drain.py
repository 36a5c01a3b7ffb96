"""The raw drain: copy unread messages as sent, then commit the consumer group's positions.

A run plans an offset range for each topic partition and reads just these ranges. It writes
them to the archive, in a folder of its own, or to a document index, under ids that follow
from their positions. It commits only after that: a run that dies before is repeated by the
next one. It never waits for messages: with nothing unread it writes and commits nothing.
"""

import argparse
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.messages import exact_text, field, is_object, parse_purchase, raw_field
from tillroll.functions.text import decode_utf8
from tillroll.operators.lake import document_ids
from tillroll.operators.offsets import OffsetRange, plan_ranges, stands
from tillroll.schema import COMMIT_SCHEMA, MESSAGE_SCHEMA
from tillroll.sources import fs
from tillroll.sources.index import FolderIndex, SearchIndex
from tillroll.sources.tables import read_messages
from tillroll.sources.topic import KafkaTopic, StoredTopic

GROUP = "raw-archive-drain"
ARCHIVE_COLUMNS = ("partition", "offset", "broker_time", "payload", "purchase_id")
DOCUMENT_SCHEMA = T.StructType(
    [
        MESSAGE_SCHEMA["partition"],
        MESSAGE_SCHEMA["offset"],
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("purchase_id", T.StringType()),
    ]
)
ARCHIVE_SCHEMA = T.StructType([T.StructField("topic", T.StringType()), *DOCUMENT_SCHEMA])


def archive_rows(messages: DataFrame, **more: Column) -> DataFrame:
    """Messages as sent: position, broker time, payload text and the logged purchase id.

    `more` names further columns, given by expressions on the message.
    """
    text = decode_utf8(F.col("value"))
    literal = exact_text(text, parse_purchase(text)["purchase_id"], "purchase_id")
    pid = raw_field(F.when(is_object(text), field(F.try_parse_json(text), "purchase_id")), literal)
    return messages.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_time"),
        text.alias("payload"), pid.alias("purchase_id"), *(column.alias(name) for name, column in more.items()),
    )


def read_commits(spark: SparkSession, commits_path: str) -> DataFrame:
    if not fs.exists(spark, commits_path):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).parquet(commits_path)


def commit(spark: SparkSession, commits_path: str, group: str, ranges: list[OffsetRange]) -> None:
    """Appends the group's new positions, later than all its earlier ones."""
    if not ranges:
        return
    newest = read_commits(spark, commits_path).where(F.col("group_id") == group).agg(F.max("committed_at")).first()[0]
    now = datetime.now(timezone.utc)
    if newest is not None:
        # Spark hands timestamps over in the process zone; astimezone() reads them so
        now = max(now, newest.astimezone(timezone.utc) + timedelta(microseconds=1))
    rows = [(group, r.topic, r.partition, r.end, now, None) for r in ranges]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(commits_path)


def next_ranges(spark: SparkSession, topic: StoredTopic | KafkaTopic, commits_path: str, group: str, most: int | None) -> list[OffsetRange]:
    return plan_ranges(stands(topic.bounds(), read_commits(spark, commits_path), group), most)


def drain(spark: SparkSession, topic: StoredTopic | KafkaTopic, commits_path: str, archive_path: str,
          group: str = GROUP, max_messages: int | None = 200, run: str = None) -> DataFrame:
    """One run into the archive. Returns the archived rows read back from this run's folder."""
    run = run or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:6]
    ranges = next_ranges(spark, topic, commits_path, group, max_messages)
    run_path = f"{archive_path.rstrip('/')}/run={run}"
    if not ranges:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    archive_rows(topic.read(ranges)).write.mode("overwrite").parquet(run_path)
    commit(spark, commits_path, group, ranges)
    return spark.read.parquet(run_path)


def drain_to_index(spark: SparkSession, topic: StoredTopic | KafkaTopic, commits_path: str, index: FolderIndex | SearchIndex,
                   group: str = GROUP, max_messages: int | None = None) -> int:
    """One run into a document index, of the whole backlog by default. Returns the offsets covered.

    A message keeps its document id, so a repeated run leaves one document for it.
    """
    ranges = next_ranges(spark, topic, commits_path, group, max_messages)
    if ranges:
        index.upsert(document_ids(archive_rows(topic.read(ranges))).drop("topic"))
    commit(spark, commits_path, group, ranges)
    return sum(r.end - r.start for r in ranges)


def committed_positions(spark: SparkSession, messages: DataFrame, before: DataFrame, archived: DataFrame) -> DataFrame:
    """Per stored partition: messages drained by a run and the position it committed."""
    drained = archived.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("drained"), (F.max("offset") + 1).alias("_next")
    )
    return before.join(drained, ["topic", "partition"], "left").select(
        "partition",
        F.coalesce(F.col("drained"), F.lit(0)).cast("long").alias("drained"),
        F.coalesce(F.col("_next"), F.col("position")).alias("committed_offset"),
    )


def main(argv=None) -> int:
    """Scheduled entry point: python -m tillroll.plans.drain --source ... --archive ... --commits ..."""
    parser = argparse.ArgumentParser(description="Copy the next unread topic messages as sent.")
    parser.add_argument("--source", required=True, help="topic name (kafka), or stored messages with the topic's columns")
    parser.add_argument("--format", default="parquet", help="kafka, or parquet")
    parser.add_argument("--option", action="append", default=[], help="source option key=value (repeatable)")
    sink = parser.add_mutually_exclusive_group(required=True)
    sink.add_argument("--archive", help="folder to archive into")
    sink.add_argument("--index", help="search index format, such as search_bulk")
    parser.add_argument("--index-option", action="append", default=[], help="address, index, user, password: key=value")
    parser.add_argument("--commits", required=True, help="commit log table")
    parser.add_argument("--group", default=GROUP)
    parser.add_argument("--max-messages", type=int, default=200, help="0 for the whole backlog")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("raw-drain").getOrCreate()
    options = dict(o.split("=", 1) for o in args.option)
    if args.format == "kafka":
        source = KafkaTopic(spark, args.source, options)
    else:
        source = StoredTopic(read_messages(spark, args.source))
    most = args.max_messages or None
    if args.archive:
        print(f"archived: {drain(spark, source, args.commits, args.archive, args.group, most).count()}")
    else:
        index = SearchIndex(spark, dict(o.split("=", 1) for o in args.index_option), args.index)
        print(f"indexed: {drain_to_index(spark, source, args.commits, index, args.group, most)}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
