"""Refreshing exactly the days that newly landed purchases touch.

A journal names a landing's days before its rows are written, and closes the landing after
their metrics were stored. A crash at any point leaves the landing open, so that the next
refresh recomputes its days. Late purchases thus count on their own day however old it is,
and an event dated far ahead changes no day but the one it names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.lake import write_lake
from tillroll.operators.metrics import daily_metrics
from tillroll.plans.rollup import write_metrics
from tillroll.schema import LAKE_COLUMNS
from tillroll.sources import fs
from tillroll.streaming.ingest import day_number, touched_days

JOURNAL_SCHEMA = "landing long, day int, closed boolean"


def note(spark: SparkSession, journal: str, entries: list[tuple]) -> None:
    spark.createDataFrame(entries, JOURNAL_SCHEMA).coalesce(1).write.mode("append").parquet(journal)


def land(rows: DataFrame, lake_path: str, journal: str, landing: int) -> None:
    """Lands rows under a landing number; landing the same number again replaces its rows.

    A repeat has to bring the same rows, as it leaves hours alone that it doesn't touch.
    """
    rows = rows.persist()
    try:
        days = touched_days(rows)
        if days:
            note(rows.sparkSession, journal, [(landing, day, False) for day in days])
        write_lake(rows.select(*LAKE_COLUMNS), lake_path, batch_id=landing)
    finally:
        rows.unpersist()


def refresh_touched(spark: SparkSession, lake: DataFrame, journal: str, metrics_path: str) -> list[int]:
    """Recomputes the days of all open landings over the whole lake; returns these days."""
    if not fs.exists(spark, journal):
        return []
    noted = spark.read.schema(JOURNAL_SCHEMA).parquet(journal).groupBy("landing")
    opened = noted.agg(F.collect_set("day").alias("days"), F.bool_or("closed").alias("closed")).where("not closed").collect()
    days = sorted({day for r in opened for day in r.days})
    if days:
        write_metrics(daily_metrics(lake.where(day_number().isin(days))), metrics_path)
        note(spark, journal, [(r.landing, None, True) for r in opened])
    return days
