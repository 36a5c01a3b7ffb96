"""Schemas and column lists shared by every job."""

from pyspark.sql import types as T

# Layout of a stored topic message, as a Kafka source or a message folder returns it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The ten declared purchase fields, in wire order.
PURCHASE_FIELDS = (
    "purchase_id",
    "timestamp",
    "user_id",
    "product",
    "category",
    "price",
    "quantity",
    "country",
    "payment_method",
    "device_type",
)
TEXT_FIELDS = tuple(f for f in PURCHASE_FIELDS if f != "quantity")

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField(f, T.IntegerType() if f == "quantity" else T.StringType())
        for f in PURCHASE_FIELDS
    ]
)

# Columns of a landed lake row, in lake order.
LAKE_COLUMNS = (
    "purchase_id",
    "timestamp",
    "user_id",
    "product",
    "category",
    "price",
    "quantity",
    "country",
    "payment_method",
    "device_type",
    "year",
    "month",
    "month_string",
    "day",
    "hour",
    "day_of_week",
    "total_amount",
)
ENRICHED_COLUMNS = LAKE_COLUMNS + ("list_price",)
PARTITION_COLUMNS = ("year", "month", "day", "hour")

LAKE_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.IntegerType()
            if c in ("quantity", "year", "month", "day", "hour")
            else T.DoubleType()
            if c in ("price", "total_amount")
            else T.StringType(),
        )
        for c in LAKE_COLUMNS
    ]
)

METRIC_COLUMNS = (
    "doc_id",
    "year",
    "month",
    "day",
    "total_revenue",
    "average_revenue",
    "total_quantity",
    "average_quantity",
    "orders_count",
    "distinct_users",
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("average_revenue", T.DoubleType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("average_quantity", T.DoubleType()),
        T.StructField("orders_count", T.LongType()),
        T.StructField("distinct_users", T.LongType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("state_key", T.StringType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
MARK_KEY = "last_daily_metrics_date"

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

HEARTBEAT_SCHEMA = T.StructType(
    [
        T.StructField("stream_name", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("beat_at", T.TimestampType()),
        T.StructField("input_rows", T.LongType()),
    ]
)
