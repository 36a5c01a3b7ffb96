"""Data-quality and ingest-lag reports over stored topic messages.

All of them are aggregations with map-side combining; none gathers message rows of a
key into one task. Reports that pivot over the ten declared fields aggregate first
(one row per day) and unpivot the small result afterwards.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import parse_instant, wall_date
from tillroll.functions.messages import (
    field,
    is_number_type,
    number_text_is_integer,
    exact_text,
    parse_purchase,
    variant_type,
    with_message_json,
)
from tillroll.functions.text import PLAIN_DECIMAL
from tillroll.schema import PURCHASE_FIELDS

_MICROS = 1_000_000


def classified(messages: DataFrame) -> DataFrame:
    """Messages with json_text, Variant `json` and malformed `reason` (null for objects)."""
    return with_message_json(messages).withColumn("broker_time", F.col("timestamp"))


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot yield a purchase record, with the first reason that applies."""
    return classified(messages).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "broker_time", "reason", "json_text"
    )


def objects(messages: DataFrame) -> DataFrame:
    return classified(messages).where(F.col("reason").isNull())


def unexpected_keys(messages: DataFrame, spark) -> DataFrame:
    """Top-level keys beyond the declared fields, with counts, time span and the
    longest value written as compact JSON."""
    obj = objects(messages).select("broker_time", "json")
    keys = obj.lateralJoin(spark.tvf.variant_explode(F.col("json").outer()))
    extra = keys.where(~F.col("key").isin(*PURCHASE_FIELDS))
    return extra.groupBy(F.col("key").alias("json_key")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
        F.max(F.length(F.to_json(F.col("value")))).cast("long").alias("max_value_chars"),
    )


def null_profile(messages: DataFrame) -> DataFrame:
    """Per UTC arrival day and declared field: missing, JSON null, blank text, non-text."""
    obj = objects(messages).withColumn("arrival_date", wall_date(F.col("broker_time")))
    aggs = [F.count(F.lit(1)).alias("messages")]
    for f in PURCHASE_FIELDS:
        v = field(F.col("json"), f)
        t = variant_type(v)
        flags = {
            "missing": v.isNull(),
            "json_null": F.coalesce(F.is_variant_null(v), F.lit(False)),
            "empty": (t == "STRING") & F.try_variant_get(v, "$", "string").rlike(r"^\s*$"),
            "not_text_typed": v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(False)) & (t != "STRING"),
        }
        for name, cond in flags.items():
            aggs.append(F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias(f"{f}__{name}"))
    per_day = obj.groupBy("arrival_date").agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    *[F.col(f"{f}__{n}").alias(n) for n in ("missing", "json_null", "empty", "not_text_typed")],
                )
                for f in PURCHASE_FIELDS
            ]
        )
    )
    return per_day.select("arrival_date", "messages", rows.alias("r")).select(
        "arrival_date", "r.field", "messages", "r.missing", "r.json_null", "r.empty", "r.not_text_typed"
    )


def price_encodings(messages: DataFrame) -> DataFrame:
    """How prices are encoded on the wire, per category label as sent."""
    obj = objects(messages)
    cat = field(F.col("json"), "category")
    price = field(F.col("json"), "price")
    ptype = variant_type(price)
    literal = exact_text(F.col("json_text"), parse_purchase(F.col("json_text"))["price"], "price")
    text = F.try_variant_get(price, "$", "string")
    numeric_text = (ptype == "STRING") & F.trim(text).rlike(PLAIN_DECIMAL)
    encoding = (
        F.when(price.isNull() | F.coalesce(F.is_variant_null(price), F.lit(False)), "null")
        .when(is_number_type(ptype) & number_text_is_integer(literal), "integer")
        .when(is_number_type(ptype), "float")
        .when(numeric_text, "numeric_text")
        .when(ptype == "STRING", "other_text")
        .otherwise("other")
    )
    padded = numeric_text & (F.trim(text) != text)
    rows = obj.select(
        F.when(variant_type(cat) == "STRING", F.try_variant_get(cat, "$", "string")).alias("category_raw"),
        encoding.alias("encoding"),
        F.when(padded, 1).otherwise(0).alias("_padded"),
    )
    return rows.groupBy("category_raw", "encoding").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_padded").cast("long").alias("padded")
    )


def redeliveries(parsed: DataFrame) -> DataFrame:
    """Purchase ids found in two or more messages; `parsed` carries value and positions."""
    rows = parsed.where(F.col("purchase_id").isNotNull())
    out = rows.groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
        (F.min("value") == F.max("value")).alias("identical"),
        F.count_distinct("partition").alias("partitions"),
    )
    return out.where(F.col("deliveries") >= 2)


def conflicts(parsed: DataFrame) -> DataFrame:
    """Purchase ids with two or more distinct records (ten fields, nulls equal).

    Records are first grouped whole, so each id then has one row per version; a
    field differs when its versions disagree (min != max, or some null and some not).
    """
    rows = parsed.where(F.col("purchase_id").isNotNull())
    others = [f for f in PURCHASE_FIELDS if f != "purchase_id"]
    versions = rows.groupBy(*PURCHASE_FIELDS).agg(
        F.count(F.lit(1)).alias("_deliveries"), F.max("broker_time").alias("_last")
    )
    aggs = [
        F.count(F.lit(1)).alias("versions"),
        F.sum("_deliveries").alias("deliveries"),
        F.max("_last").alias("last_seen"),
    ]
    for f in others:
        aggs.append(
            (
                (F.min(f) != F.max(f))
                | ((F.count(f) > 0) & (F.count(f) < F.count(F.lit(1))))
            ).alias(f"_d_{f}")
        )
    per_id = versions.groupBy("purchase_id").agg(*aggs).where(F.col("versions") >= 2)
    names = F.array(*[F.when(F.col(f"_d_{f}"), F.lit(f)) for f in sorted(others)])
    return per_id.select(
        "purchase_id", "versions", "deliveries",
        F.array_sort(F.filter(names, lambda x: x.isNotNull())).alias("fields_differing"),
        "last_seen",
    )


def with_delay(parsed: DataFrame) -> DataFrame:
    """Rows whose timestamp names an instant, with the arrival delay in seconds."""
    rows = parsed.withColumn("event_time", parse_instant(F.col("timestamp"))).where(F.col("event_time").isNotNull())
    delay = (F.unix_micros("broker_time") - F.unix_micros("event_time")).cast("double") / F.lit(float(_MICROS))
    return rows.withColumn("delay", delay).withColumn("arrival_date", wall_date(F.col("broker_time")))


def count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def lag_profile(parsed: DataFrame) -> DataFrame:
    rows = with_delay(parsed)
    return rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        count_if(F.col("delay") > 3600).alias("late_1h"),
        count_if(F.col("delay") > 86400).alias("late_1d"),
        count_if(F.col("delay") < -60).alias("ahead"),
        F.floor(F.max("delay")).cast("long").alias("max_delay_seconds"),
    )


def lag_percentiles(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate delay percentiles per arrival day; each is one of the day's delays,
    within 1/accuracy of its rank."""
    rows = with_delay(parsed)
    p = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("n"), p.alias("p")).select(
        "arrival_date", "n", F.col("p")[0].alias("p50_seconds"), F.col("p")[1].alias("p95_seconds"),
        F.col("p")[2].alias("p99_seconds"),
    )


def future_dated(parsed: DataFrame) -> DataFrame:
    rows = parsed.withColumn("event_time", parse_instant(F.col("timestamp")))
    ahead = F.unix_micros("event_time") > F.unix_micros("broker_time") + F.lit(86_400 * _MICROS)
    return rows.where(ahead).select(
        "partition", "offset", "broker_time", "event_time",
        wall_date(F.col("event_time")).alias("event_date"),
        F.coalesce(F.col("purchase_id"), F.lit("Unknown")).alias("purchase_id"),
    )


def gaps(arrivals: DataFrame, min_gap_seconds: int = 300, time_col: str = "timestamp") -> DataFrame:
    """Silences of at least `min_gap_seconds` between consecutive arrival times.

    Arrivals are first reduced to (first, last) per bucket of `min_gap_seconds`: no gap
    that long fits inside one bucket, so only the step from one non-empty bucket to
    the next can be one. The ordered pass then runs over one row per non-empty bucket,
    which grows with the time span, not with the data.
    """
    micros = F.unix_micros(F.col(time_col))
    bucket = F.floor(micros / F.lit(min_gap_seconds * _MICROS))
    per_bucket = arrivals.groupBy(bucket.alias("bucket")).agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    w = Window.orderBy("bucket")
    steps = per_bucket.select(F.lag("last").over(w).alias("gap_start"), F.col("first").alias("gap_end"))
    length = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return steps.where(F.col("gap_start").isNotNull() & (length >= F.lit(min_gap_seconds * _MICROS))).select(
        "gap_start", "gap_end", F.floor(length / F.lit(_MICROS)).cast("long").alias("gap_seconds")
    )


def hourly_volume(messages: DataFrame) -> DataFrame:
    """Messages and malformed ones per UTC hour of arrival."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("broker_time") / 3_600_000_000) * 3_600_000_000)
    return classified(messages).groupBy(hour.alias("hour_start")).agg(
        F.count("*").alias("messages"), F.count("reason").alias("malformed")
    )
