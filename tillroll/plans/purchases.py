"""Queries that turn stored purchase messages into clean purchase rows, step by step.

Each function takes a Spark session and the folder holding the shop's tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import parse_instant
from tillroll.functions.messages import exact_text, field, is_object, parse_purchase, raw_field
from tillroll.functions.money import jitter_price, line_total
from tillroll.functions.text import decode_utf8, parse_price
from tillroll.operators import enrich as E
from tillroll.schema import ENRICHED_COLUMNS, LAKE_COLUMNS, PURCHASE_FIELDS
from tillroll.sources.tables import read_lake, read_messages, table_path

CALENDAR_OUT = ("partition", "offset", "timestamp", "year", "month", "day", "hour", "month_string", "day_of_week")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_messages(spark, table_path(folder, "purchase_messages"))


def lake(spark: SparkSession, folder: str) -> DataFrame:
    return read_lake(spark, table_path(folder, "purchase_lake")).select(*LAKE_COLUMNS)


def enriched(spark: SparkSession, folder: str, date_zone: str = "UTC") -> DataFrame:
    """Enriched rows of every stored message, with position and event time."""
    return E.enrich_messages(messages(spark, folder), date_zone=date_zone)


def landed(spark: SparkSession, folder: str) -> DataFrame:
    """The landed lake plus every stored message enriched: the 17 lake columns."""
    return lake(spark, folder).unionByName(enriched(spark, folder).select(*LAKE_COLUMNS))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return E.decode_messages(messages(spark, folder)).select("partition", "offset", "json_text")


def parse_purchase_json(spark: SparkSession, folder: str) -> DataFrame:
    return E.parse_messages(messages(spark, folder)).select("partition", "offset", *PURCHASE_FIELDS)


def fill_unknown_strings(spark: SparkSession, folder: str) -> DataFrame:
    return E.fill_unknown(parse_purchase_json(spark, folder))


def normalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    return enriched(spark, folder).select("partition", "offset", "product_raw", "product", "category_raw", "category")


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings behind each normalised product and category label.

    Spellings are first counted per (field, label, raw) with map-side combining, so the
    list gathered per label holds distinct spellings only, never message rows.
    """
    rows = normalize_labels(spark, folder)
    pairs = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("product").alias("field"), F.col("product").alias("label"), F.col("product_raw").alias("raw")),
                F.struct(F.lit("category").alias("field"), F.col("category").alias("label"), F.col("category_raw").alias("raw")),
            )
        ).alias("p")
    ).select("p.*")
    spellings = pairs.groupBy("field", "label", "raw").agg(F.count(F.lit(1)).alias("n"))
    return spellings.groupBy("field", "label").agg(
        F.array_sort(F.collect_list("raw")).alias("raw_spellings"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("messages"),
    )


def calendar_fields(spark: SparkSession, folder: str) -> DataFrame:
    return _calendar_direct(spark, folder, "UTC")


def calendar_fields_local(spark: SparkSession, folder: str) -> DataFrame:
    return _calendar_direct(spark, folder, "Europe/Madrid")


def _calendar_direct(spark: SparkSession, folder: str, date_zone: str) -> DataFrame:
    from tillroll.functions.calendar import calendar_columns

    parsed = E.parse_messages(messages(spark, folder))
    with_time = parsed.withColumn("_instant", parse_instant(F.col("timestamp")))
    return with_time.withColumns(calendar_columns(F.col("_instant"), date_zone=date_zone)).select(*CALENDAR_OUT)


def parse_price_query(spark: SparkSession, folder: str) -> DataFrame:
    rows = fill_unknown_strings(spark, folder)
    return rows.select("partition", "offset", F.col("price").alias("price_text"), parse_price(F.col("price")).alias("list_price"))


def jitter_price_query(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    rows = fill_unknown_strings(spark, folder)
    lp = parse_price(F.col("price"))
    return rows.select(
        "partition", "offset", "purchase_id", lp.alias("list_price"),
        jitter_price(lp, F.col("purchase_id"), seed).alias("price"),
    )


def line_total_query(spark: SparkSession, folder: str) -> DataFrame:
    rows = parse_purchase_json(spark, folder)
    return rows.select(
        "partition", "offset", parse_price(F.col("price")).alias("list_price"), "quantity",
        line_total(F.col("price"), F.col("quantity")).alias("total_amount"),
    )


def enrich_purchase_batch(spark: SparkSession, folder: str) -> DataFrame:
    return enriched(spark, folder).select(*ENRICHED_COLUMNS)


def raw_field_lookup(spark: SparkSession, folder: str, name: str = "purchase_id", default: str = "no_id") -> DataFrame:
    """A key read from each raw message without a schema, as the raw drain logs it."""
    m = messages(spark, folder)
    text = decode_utf8(F.col("value"))
    known = name in PURCHASE_FIELDS
    literal = exact_text(text, parse_purchase(text)[name].cast("string"), name) if known else F.get_json_object(text, f"$.{name}")
    v = F.when(is_object(text), field(F.try_parse_json(text), name))
    return m.select("partition", "offset", raw_field(v, literal, default).alias(name))


def day_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every (year, month, day) present in the lake, null parts included, with its key."""
    from tillroll.functions.calendar import day_key as key

    rows = lake(spark, folder).groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))
    return rows.select("year", "month", "day", key(F.col("year"), F.col("month"), F.col("day")).alias("doc_id"), "rows")


def encode_purchase_json(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.operators.publish import encode_purchases

    return encode_purchases(lake(spark, folder)).select("purchase_id", "json_text")
