"""Ingest stream health from its micro-batch log (stream_name, run_id, batch_id,
beat_at, input_rows): freshness against a given time, and run history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def freshness(beats: DataFrame, now, max_age_seconds: int = 300) -> DataFrame:
    """Per stream: the latest beat at or before `now`, its age, and whether it is
    younger than `max_age_seconds` (a stream with no such beat is not fresh)."""
    now_lit = F.lit(now).cast("timestamp")
    per_stream = beats.groupBy("stream_name").agg(
        F.max(F.when(F.col("beat_at") <= now_lit, F.col("beat_at"))).alias("last_beat")
    )
    age_micros = F.unix_micros(now_lit) - F.unix_micros(F.col("last_beat"))
    return per_stream.select(
        "stream_name",
        "last_beat",
        F.floor(age_micros / F.lit(_MICROS)).cast("long").alias("age_seconds"),
        F.coalesce(age_micros < F.lit(max_age_seconds * _MICROS), F.lit(False)).alias("fresh"),
    )


def run_history(beats: DataFrame) -> DataFrame:
    """One row per (stream, run): span, batches, restarts from a lost checkpoint, and
    batches the run re-executed from the run before it."""
    log = beats.dropDuplicates()
    runs = log.groupBy("stream_name", "run_id").agg(
        F.min("beat_at").alias("first_beat"),
        F.max("beat_at").alias("last_beat"),
        F.count(F.lit(1)).alias("beats"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.sum("input_rows").alias("total_input_rows"),
    )
    order = Window.partitionBy("stream_name").orderBy("first_beat", "run_id")
    runs = runs.withColumn("_seq", F.row_number().over(order)).withColumn("_prev", F.lag("run_id").over(order))
    batches = log.select("stream_name", "run_id", "batch_id").distinct()
    prev = batches.select("stream_name", F.col("run_id").alias("_prev"), "batch_id")
    mine = batches.join(runs.select("stream_name", "run_id", "_prev"), ["stream_name", "run_id"])
    replayed = mine.join(prev, ["stream_name", "_prev", "batch_id"]).groupBy("stream_name", "run_id").agg(
        F.count(F.lit(1)).alias("replayed_batches")
    )
    out = runs.join(replayed, ["stream_name", "run_id"], "left")
    return out.select(
        "stream_name", "run_id", "first_beat", "last_beat", "beats", "first_batch_id", "last_batch_id",
        ((F.col("first_batch_id") == 0) & (F.col("_seq") > 1)).alias("fresh_checkpoint"),
        F.coalesce(F.col("replayed_batches"), F.lit(0)).cast("long").alias("replayed_batches"),
        "total_input_rows",
    )
