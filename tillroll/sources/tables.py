"""Batch readers for the shop's tables.

Each table lives at `<folder>/<name>.parquet`. Readers pass explicit schemas where
the layout is ours, so partition columns recovered from paths keep their types and
nothing is inferred from file footers at scale.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillroll.schema import LAKE_SCHEMA, MESSAGE_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Stored topic messages: key, value, topic, partition, offset, timestamp, timestampType."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_lake(spark: SparkSession, path: str, extra_columns: tuple = ()) -> DataFrame:
    """A landed lake, flat or partitioned by year/month/day/hour.

    Partition values come back from the folder names with their declared types; the
    default partition folder reads back as null.
    """
    extra = [StructField(name, dtype) for name, dtype in extra_columns]
    return spark.read.schema(StructType([*LAKE_SCHEMA.fields, *extra])).parquet(path)
