"""Encode purchase records as the JSON messages producers send, and publish them.

A target is a topic (`format="kafka"`, options passed through from the caller:
servers, topic, security) or a message folder, which the ingest stream reads with the
same columns a topic has. Sends wait for every replica (`acks=all`) and are retried up
to five times; a folder publish replaces its own output on retry, so a retried run
never leaves a message twice.
"""

import argparse
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import MESSAGE_SCHEMA, PURCHASE_FIELDS
from tillroll.session import new_work_dir
from tillroll.sources import fs
from tillroll.sources.tables import read_lake


def encode_purchases(records: DataFrame) -> DataFrame:
    """Adds json_text: an object with exactly the ten declared keys, nulls written out."""
    body = F.struct(
        *[
            (F.col(f).cast("int") if f == "quantity" else F.col(f).cast("double") if f == "price" else F.col(f).cast("string")).alias(f)
            for f in PURCHASE_FIELDS
        ]
    )
    return records.withColumn("json_text", F.to_json(body, {"ignoreNullFields": "false"}))


def as_messages(records: DataFrame, topic: str) -> DataFrame:
    """Unkeyed messages in the topic's column layout; offsets are assigned on write."""
    encoded = encode_purchases(records)
    return encoded.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("json_text"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def partition_ends(spark: SparkSession, folder: str, topic: str, fmt: str, partitions: int) -> list[tuple[int, int]]:
    """The topic's partitions with the offset that follows each one's last message.

    A topic without messages gets as many partitions as asked for.
    """
    new = [(n, 0) for n in range(partitions)]
    if not fs.list_children(spark, folder):
        return new
    held = spark.read.schema(MESSAGE_SCHEMA).format(fmt).option("recursiveFileLookup", "true").load(folder)
    ends = held.where(F.col("topic") == topic).groupBy("partition").agg(F.max("offset") + 1).collect()
    return sorted(map(tuple, ends)) or new


def number_messages(staged: DataFrame, ends: list[tuple[int, int]]) -> DataFrame:
    """Gives each staged message a partition and offset that continue `ends` without gaps.

    Messages carry the `task` that staged them and their `number` within it, from 0. Each task
    deals its messages out to the partitions in turn, so its count alone tells how many each
    one gets and where the next task continues. Nothing is sorted.
    """
    width, nexts, starts = len(ends), [end for _, end in ends], []
    for task, n in sorted(map(tuple, staged.groupBy("task").agg(F.max("number") + 1).collect())):
        starts.append((task, list(nexts)))
        for place in range(width):
            nexts[place] += (n - 1 - (place - task) % width) // width + 1
    places = staged.sparkSession.createDataFrame(starts, "task int, starts array<long>")
    at = F.pmod(F.col("task") + F.col("number"), F.lit(width)).cast("int")
    return (
        staged.join(F.broadcast(places), "task")
        .withColumn("at", at)
        .withColumn("partition", F.get(F.array(*(F.lit(p) for p, _ in ends)), F.col("at")))
        .withColumn("offset", F.get("starts", F.col("at")) + F.floor(F.col("number") / width))
    )


def publish(records: DataFrame, target: str, topic: str = "purchases", fmt: str = "parquet", options: dict = None,
            retries: int = 5, backoff_seconds: float = 1.0, partitions: int = 6) -> str:
    """Publishes every record as one message. Returns where the messages went.

    A message folder gets them as one more batch, with the topic's columns; its partitions
    continue where they ended. Only one job may publish to a folder at a time. The encoded
    messages are staged first, so that a retry sends the same ones under the same offsets.
    """
    msgs = as_messages(records, topic)
    if fmt == "kafka":
        # Kafka's producer retries each message itself; sending the table anew would repeat messages
        opts = {"kafka.acks": "all", "kafka.retries": str(retries), "topic": topic}
        opts.update(options or {})
        msgs.select("key", "value").write.format("kafka").options(**opts).save()
        return opts.get("kafka.bootstrap.servers", "kafka")
    spark = records.sparkSession
    staging = new_work_dir(spark, "publish-staging")
    within_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    msgs.withColumns({"task": F.spark_partition_id(), "number": within_task}).write.parquet(staging)
    numbered = number_messages(spark.read.parquet(staging), partition_ends(spark, target, topic, fmt, partitions))
    sent_at = {"timestamp": F.current_timestamp(), "timestampType": F.lit(0)}
    writer = numbered.withColumns(sent_at).select(*MESSAGE_SCHEMA.names).write.mode("overwrite").options(**(options or {})).format(fmt)
    batch = f"{target.rstrip('/')}/batch={uuid.uuid4().hex[:12]}"
    for attempt in range(retries + 1):
        try:
            writer.save(batch)
            return batch
        except Exception:  # a failed send is retried before the job fails
            if attempt == retries:
                raise
            time.sleep(backoff_seconds * (attempt + 1))


def main(argv=None) -> int:
    """Standalone job: python -m tillroll.operators.publish --records ... --target ..."""
    parser = argparse.ArgumentParser(description="Publish stored purchase rows as JSON messages.")
    parser.add_argument("--records", required=True, help="purchase rows (Parquet lake)")
    parser.add_argument("--target", default="", help="message folder; not needed for kafka")
    parser.add_argument("--topic", default="purchases")
    parser.add_argument("--format", default="parquet", help="kafka, or the message folder's file format")
    parser.add_argument("--option", action="append", default=[], help="target option key=value (repeatable)")
    args = parser.parse_args(argv)
    if args.format != "kafka" and not args.target:
        parser.error("--target is required for a message folder")
    spark = SparkSession.builder.appName("purchase-publish").getOrCreate()
    options = dict(o.split("=", 1) for o in args.option)
    print(f"published to: {publish(read_lake(spark, args.records), args.target, args.topic, args.format, options)}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
