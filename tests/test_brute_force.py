"""Message-level queries against plain-Python versions of their definitions, on the
sf0.01 and odd tables (read with pyarrow, computed row by row)."""

import json
import re
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from tillroll.plans import purchases

FIELDS = ["purchase_id", "timestamp", "user_id", "product", "category", "price", "quantity", "country",
          "payment_method", "device_type"]
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
PLAIN = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(folder):
    return pq.read_table(f"{folder}/purchase_messages.parquet").to_pylist()


def as_object(value):
    if value is None or len(value) == 0:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def reason(value):
    if value is None:
        return "null_value"
    if len(value) == 0:
        return "empty"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json"
    return None if isinstance(obj, dict) else "not_object"


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return None


def test_parse_purchase_json(spark, folder):
    got = {(r.partition, r.offset): r for r in purchases.parse_purchase_json(spark, folder).collect()}
    for m in rows(folder):
        obj = as_object(m["value"]) or {}
        r = got[(m["partition"], m["offset"])]
        for f in FIELDS:
            v = obj.get(f)
            if f == "quantity":
                want = v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None
            else:
                want = text_of(v) if not isinstance(v, (dict, list)) else getattr(r, f)
            assert getattr(r, f) == want, (m, f)


def test_raw_field_lookup(spark, folder):
    got = {(r.partition, r.offset): r.purchase_id for r in purchases.raw_field_lookup(spark, folder).collect()}
    for m in rows(folder):
        obj = as_object(m["value"])
        v = None if obj is None else obj.get("purchase_id")
        want = v if isinstance(v, str) else json.dumps(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else "no_id"
        assert got[(m["partition"], m["offset"])] == want


def instant(text):
    m = ISO.match(text) if isinstance(text, str) else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac, z = m.groups()
    try:
        local = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or ".0")[1:].ljust(6, "0")))
    except ValueError:
        return None
    if z in (None, "Z"):
        return local.replace(tzinfo=timezone.utc)
    sign = 1 if z[0] == "+" else -1
    off = timedelta(hours=int(z[1:3]), minutes=int(z[4:6])) * sign
    return (local - off).replace(tzinfo=timezone.utc)


def test_calendar_fields(spark, folder):
    got = {(r.partition, r.offset): r for r in purchases.calendar_fields(spark, folder).collect()}
    for m in rows(folder):
        obj = as_object(m["value"]) or {}
        ts = obj.get("timestamp")
        t = instant(text_of(ts) if not isinstance(ts, (dict, list)) else None)
        r = got[(m["partition"], m["offset"])]
        if t is None:
            assert (r.year, r.month, r.day, r.hour, r.month_string, r.day_of_week) == (None,) * 6
            continue
        local = t.astimezone(ZoneInfo("Europe/Madrid"))
        assert (r.year, r.month, r.day) == (t.year, t.month, t.day)
        assert (r.hour, r.month_string, r.day_of_week) == (local.hour, local.strftime("%B"), local.strftime("%A"))
