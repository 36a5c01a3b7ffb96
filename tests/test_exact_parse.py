"""Numbers, invalid JSON and times that a careless parse gets wrong."""

import os
import time
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tillroll.functions.calendar import parse_instant
from tillroll.functions.money import line_total
from tillroll.functions.text import parse_price
from tillroll.operators.enrich import enrich_messages, parse_messages
from tillroll.operators.metrics import daily_metrics
from tillroll.plans.rollup import read_state, write_mark


def messages(spark, texts):
    # purchases made up for this test
    rows = [(t.encode(), "t", 0, i, datetime(2026, 4, 1), 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")


def test_float_prices_keep_their_value(spark):
    prices = {"12345678.5": 24691357.0, "0.0005": 0.0, "99999999.99": 199999999.98, "2.5": 5.0}
    rows = messages(spark, [f'{{"purchase_id":"a","price":{p},"quantity":2}}' for p in prices])
    assert [r.price for r in parse_messages(rows).orderBy("offset").collect()] == list(prices)
    assert [r.total_amount for r in enrich_messages(rows).orderBy("offset").collect()] == list(prices.values())


@pytest.mark.parametrize("text", ["{'purchase_id':'x'}", '{"purchase_id":"x","price":NaN}', "[1]", "plain", '{"purchase_id":"x"} behind', '{"purchase_id":"x"}}'])
def test_invalid_json_gives_no_fields(spark, text):
    row = parse_messages(messages(spark, [text])).first()
    assert row.purchase_id is None and row.price is None


def test_numbers_keep_the_digits_they_were_sent_with(spark):
    sent = ["150.10", "1E5", "-0.50", "7", "1e-7", "12345678901234567890.120"]
    texts = [f'{{"note":"\\"price\\": 1.0","old":{{"price":3.0}},"price" : {p},"user_id":{p}}}' for p in sent]
    found = parse_messages(messages(spark, texts)).orderBy("offset").collect()
    assert [r.user_id for r in found] == [r.price for r in found] == sent


def test_large_amounts_count(spark):
    rows = spark.createDataFrame([(2026, 3, 1, 2e18, 1), (2026, 3, 1, 5.0, 1), (2026, 3, 1, None, 1)], "year int, month int, day int, total_amount double, quantity int")
    day = daily_metrics(rows.withColumns({"purchase_id": F.lit("a"), "user_id": F.lit("b")})).first()
    assert (day.total_revenue, day.average_revenue) == (2e18 + 5, 1e18 + 2.5)
    total = spark.range(1).select(line_total(F.lit("1" * 30), F.lit(2))).first()[0]
    assert abs(total / (2 * int("1" * 30)) - 1) < 1e-15


def test_a_trailing_newline_is_no_number_and_no_time(spark):
    row = spark.range(1).select(
        parse_price(F.lit("7\n")).alias("price"), parse_instant(F.lit("2026-04-01T10:00:00Z\n")).alias("at")
    ).first()
    assert row.price is None and row.at is None


@pytest.mark.parametrize("zone", ["Europe/Madrid", "America/New_York"])
def test_marks_carry_the_true_time_in_any_zone(spark, tmp_path, zone):
    before = os.environ["TZ"]
    os.environ["TZ"] = zone
    time.tzset()
    try:
        path = str(tmp_path / "state")
        write_mark(spark, path, date(2026, 4, 1))
        for day in (2, 3):
            write_mark(spark, path, date(2026, 4, day), after=read_state(spark, path)[1])
        mark, at = read_state(spark, path)
        assert mark == date(2026, 4, 3)
        assert abs((at.astimezone(timezone.utc) - datetime.now(timezone.utc)).total_seconds()) < 120
    finally:
        os.environ["TZ"] = before
        time.tzset()
