"""Edge cases of parsing and enrichment on small messages built in the test.

All purchase messages here are made up for the test.
"""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tillroll.operators.enrich import enrich_messages, parse_messages
from tillroll.operators.quality import quarantine
from tillroll.schema import MESSAGE_SCHEMA


def messages(spark, values):
    t = datetime(2026, 3, 20, 12, 0, tzinfo=timezone.utc)
    rows = [(None, v, "t", 0, i, t, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def msg(**fields):
    return json.dumps(fields).encode()


CALENDAR = [
    ("2024-01-15T10:00:00+00:00", 2024, 1, 15, 11, "January", "Monday"),
    ("2024-01-31T23:30:00+00:00", 2024, 1, 31, 0, "February", "Thursday"),
    ("2023-12-31T23:00:00.000001+00:00", 2023, 12, 31, 0, "January", "Monday"),
    ("2024-03-31T00:59:59+00:00", 2024, 3, 31, 1, "March", "Sunday"),
    ("2024-03-31T01:00:00+00:00", 2024, 3, 31, 3, "March", "Sunday"),
    ("2024-07-01T22:15:00+00:00", 2024, 7, 1, 0, "July", "Tuesday"),
    ("2024-10-27T00:30:00+00:00", 2024, 10, 27, 2, "October", "Sunday"),
    ("2024-10-27T01:30:00+00:00", 2024, 10, 27, 2, "October", "Sunday"),
    ("2024-01-31T23:30:00Z", 2024, 1, 31, 0, "February", "Thursday"),
    ("2024-01-31T23:30:00", 2024, 1, 31, 0, "February", "Thursday"),
    ("2024-02-01T00:30:00+01:00", 2024, 1, 31, 0, "February", "Thursday"),
]


@pytest.mark.parametrize("tz", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_calendar_fields_do_not_depend_on_session_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = enrich_messages(messages(spark, [msg(timestamp=c[0]) for c in CALENDAR]))
        got = {r["offset"]: r for r in df.collect()}
        for i, (ts, y, m, d, h, mon, dow) in enumerate(CALENDAR):
            r = got[i]
            assert (r.year, r.month, r.day, r.hour, r.month_string, r.day_of_week) == (y, m, d, h, mon, dow), ts
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_unparseable_timestamps_give_null_parts_and_unknown_names(spark):
    values = [msg(timestamp=t) for t in ["24/03/2026 14:33:04", "Unknown", "2026-02-30T10:00:00Z"]]
    values += [msg(timestamp=None), msg(timestamp=1773600208131)]
    for r in enrich_messages(messages(spark, values)).collect():
        assert r.year is None and r.hour is None
        assert r.month_string == "Unknown" and r.day_of_week == "Unknown"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_prices_and_line_totals(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        prices = [7, 7.0, "7", " 7.0 ", None, "n/a", "1,299.00", "", "19.994"]
        values = [msg(purchase_id=f"p{i}", price=p, quantity=2) for i, p in enumerate(prices)]
        rows = sorted(enrich_messages(messages(spark, values)).collect(), key=lambda r: r.offset)
        assert [r.total_amount for r in rows[:4]] == [14.0] * 4
        assert [r.list_price for r in rows[4:8]] == [None] * 4
        assert [r.total_amount for r in rows[4:8]] == [None] * 4
        assert rows[8].list_price == 19.994 and rows[8].total_amount == 39.99
        for r in rows:
            if r.list_price is not None:
                assert 0.2 * r.list_price - 0.01 <= r.price <= 2.0 * r.list_price + 0.01
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_quantity_must_be_a_json_integer(spark):
    values = [msg(purchase_id="a", quantity="1", price=5), msg(purchase_id="b", quantity=1.5, price=5),
              msg(purchase_id="c", quantity=25, price=5), msg(purchase_id="d", quantity=0, price=5)]
    rows = sorted(enrich_messages(messages(spark, values)).collect(), key=lambda r: r.offset)
    assert [r.quantity for r in rows] == [None, None, 25, 0]
    assert [r.total_amount for r in rows] == [None, None, 125.0, 0.0]
    assert [r.purchase_id for r in rows] == ["a", "b", "c", "d"]


def test_labels(spark):
    names = ["x-Ray tube", "USB hub", "SmartTV", None, "", " Desk lamp\t", "istanbul \u0130znik tile", "a  b "]
    rows = sorted(enrich_messages(messages(spark, [msg(product=n) for n in names])).collect(), key=lambda r: r.offset)
    assert [r.product for r in rows] == [
        "X-ray Tube", "Usb Hub", "Smarttv", "Unknown", "", "Desk Lamp\t", "Istanbul \u0130znik Tile", "A  B",
    ]


def test_numbers_in_text_fields_keep_their_literal_text(spark):
    values = [msg(user_id=7, price=150.0, timestamp=1773600208131)]
    r = parse_messages(messages(spark, values)).first()
    assert (r.user_id, r.price, r.timestamp) == ("7", "150.0", "1773600208131")


MALFORMED = [
    (None, "null_value"),
    (b"", "empty"),
    (b'\xff\xfe{"purchase_id": 1}', "invalid_utf8"),
    (b"{bad", "not_json"),
    (b'{"purchase_id": "x", "timestamp": "2026-03-19', "not_json"),
    (b"[{\"a\":1}]", "not_object"),
    (b"null", "not_object"),
    (b"42", "not_object"),
    (b'"{}"', "not_object"),
    (b'{"purchase_id": "x"} behind', "not_json"),
    (b'{"purchase_id": "x"}}', "not_json"),
]


def test_malformed_messages_give_unknown_rows_and_are_quarantined(spark):
    values = [v for v, _ in MALFORMED] + [b"{}", b'  {"purchase_id": "ok"}  ']
    m = messages(spark, values)
    rows = sorted(enrich_messages(m).collect(), key=lambda r: r.offset)
    for r in rows[: len(MALFORMED) + 1]:
        assert r.purchase_id == "Unknown" and r.product == "Unknown" and r.price is None and r.quantity is None
    assert rows[-1].purchase_id == "ok"
    q = {r.offset: r.reason for r in quarantine(m).collect()}
    assert q == {i: reason for i, (_, reason) in enumerate(MALFORMED)}


def test_enrichment_plan_is_one_projection_without_python(spark, sf):
    from tillroll.sources.tables import read_messages

    df = enrich_messages(read_messages(spark, f"{sf}/purchase_messages.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
