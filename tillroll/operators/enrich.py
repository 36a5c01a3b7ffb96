"""Parse and enrich purchase messages; the same plan serves batch and streaming.

    messages -> decode -> typed parse -> calendar -> fill Unknown -> labels, price,
    jitter, line total

Every step is a built-in column expression, so the whole chain is one projection
inside whole-stage codegen: no shuffle, no Python, and the JSON and timestamp texts
are each parsed once per message.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import LOCAL_ZONE, calendar_columns, parse_instant
from tillroll.functions.messages import exact_text, parse_purchase
from tillroll.functions.money import jitter_price, line_total
from tillroll.functions.text import decode_utf8, normalize_label, parse_price
from tillroll.schema import ENRICHED_COLUMNS, TEXT_FIELDS

UNKNOWN = "Unknown"
POSITION_COLUMNS = ("topic", "partition", "offset", "broker_time")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Message position and its value as text."""
    return messages.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        decode_utf8(F.col("value")).alias("json_text"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Position columns plus the ten declared fields, parsed permissively."""
    decoded = decode_messages(messages)
    # filters on the fields stop at the generator; below it, each would parse the text again
    fields = decoded.select(*POSITION_COLUMNS, "json_text", F.inline(F.array(parse_purchase(F.col("json_text")))))
    numeric = {f: exact_text(F.col("json_text"), F.col(f), f) for f in ("price", "user_id", "purchase_id")}
    return fields.withColumns(numeric).drop("json_text")


def fill_unknown(df: DataFrame, columns=TEXT_FIELDS, value: str = UNKNOWN) -> DataFrame:
    """Null text becomes `value`; numbers and empty text are left alone."""
    return df.na.fill(value, subset=list(columns))


def enrich_parsed(
    parsed: DataFrame,
    jitter_seed: int = 0,
    date_zone: str = "UTC",
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Enriched purchase rows from parsed ones.

    year/month/day are the date in `date_zone` (UTC by default, the daily-metrics
    calendar); hour, month_string and day_of_week are on the `zone` wall clock.
    `total_amount` is the list price times quantity; the stored `price` carries the
    per-purchase factor, derived from the purchase id so a replay gets the same value.
    Position columns and the parsed `event_time` are kept for downstream jobs.
    """
    instant = parse_instant(F.col("timestamp"))
    with_time = parsed.withColumn("event_time", instant)
    cal = calendar_columns(F.col("event_time"), date_zone=date_zone, zone=zone)
    filled = fill_unknown(with_time.withColumns(cal))
    filled = filled.na.fill(UNKNOWN, subset=["month_string", "day_of_week"])
    list_price = parse_price(F.col("price"))
    enriched = filled.withColumns(
        {
            "product_raw": F.col("product"),
            "category_raw": F.col("category"),
            "product": normalize_label(F.col("product")),
            "category": normalize_label(F.col("category")),
            "list_price": list_price,
            "price": jitter_price(list_price, F.col("purchase_id"), jitter_seed),
            "total_amount": line_total(F.col("price"), F.col("quantity")),
        }
    )
    extra = [c for c in POSITION_COLUMNS if c in parsed.columns]
    return enriched.select(*ENRICHED_COLUMNS, *extra, "event_time", "product_raw", "category_raw")


def enrich_messages(messages: DataFrame, jitter_seed: int = 0, date_zone: str = "UTC") -> DataFrame:
    """Enriched purchase rows, one per message row, malformed and repeated ones included."""
    return enrich_parsed(parse_messages(messages), jitter_seed=jitter_seed, date_zone=date_zone)
