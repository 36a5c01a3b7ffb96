"""The purchase topic for batch reads of planned offset ranges."""

import json

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.offsets import OffsetRange, partition_bounds, within


class StoredTopic:
    """Messages in a table with the topic's columns."""

    def __init__(self, messages: DataFrame):
        self.messages = messages

    def bounds(self) -> DataFrame:
        return partition_bounds(self.messages)

    def read(self, ranges: list[OffsetRange]) -> DataFrame:
        return self.messages.where(within(ranges))


def range_options(ranges: list[OffsetRange]) -> dict[str, str]:
    """Offset ranges as options of a batch read from Kafka."""
    starts: dict[str, dict[str, int]] = {}
    ends: dict[str, dict[str, int]] = {}
    for r in ranges:
        starts.setdefault(r.topic, {})[str(r.partition)] = r.start
        ends.setdefault(r.topic, {})[str(r.partition)] = r.end
    assigned = {topic: sorted(map(int, partitions)) for topic, partitions in starts.items()}
    return {"assign": json.dumps(assigned), "startingOffsets": json.dumps(starts), "endingOffsets": json.dumps(ends)}


class KafkaTopic:
    """A topic on a Kafka broker; needs Spark's Kafka package. The options name servers and security."""

    def __init__(self, spark: SparkSession, name: str, options: dict[str, str]):
        self.spark, self.name, self.options = spark, name, options

    def bounds(self) -> DataFrame:
        """Asks the broker for the partitions' oldest and next offsets; reads no message."""
        jvm = self.spark.sparkContext._jvm
        settings = jvm.java.util.Properties()
        for key in ("key.deserializer", "value.deserializer"):
            settings.setProperty(key, "org.apache.kafka.common.serialization.ByteArrayDeserializer")
        for key, value in self.options.items():
            if key.startswith("kafka."):
                settings.setProperty(key.removeprefix("kafka."), value)
        consumer = jvm.org.apache.kafka.clients.consumer.KafkaConsumer(settings)
        try:
            numbers = [p.partition() for p in consumer.partitionsFor(self.name)]
            places = {n: jvm.org.apache.kafka.common.TopicPartition(self.name, n) for n in numbers}
            first, last = (offsets(list(places.values())) for offsets in (consumer.beginningOffsets, consumer.endOffsets))
            rows = [(self.name, n, first[place], last[place]) for n, place in places.items()]
        finally:
            consumer.close()
        return self.spark.createDataFrame(rows, "topic string, partition int, earliest_offset long, end_offset long")

    def read(self, ranges: list[OffsetRange]) -> DataFrame:
        return self.spark.read.format("kafka").options(**self.options, **range_options(ranges)).load()
