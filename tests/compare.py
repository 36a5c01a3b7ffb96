"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import duckdb

TABLES = ("purchase_lake", "rollup_state", "daily_metric_docs", "purchase_messages", "offset_commits", "ingest_heartbeats")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if hasattr(v, "as_integer_ratio"):
        return ("num", round(float(v), 6))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("v", v)


def rows_of(spark_df):
    cols = spark_df.columns
    out = []
    for r in spark_df.collect():
        out.append(dict(zip(cols, r)))
    return cols, out


def assert_same(spark_df, folder: str, sql: str):
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = duck(folder, sql)
    assert list(s_cols) == list(d_cols), (s_cols, d_cols)

    def key(r):
        return tuple(repr(_norm(r[c])) for c in s_cols)

    s_sorted = sorted(s_rows, key=key)
    d_sorted = sorted(d_rows, key=key)
    assert len(s_sorted) == len(d_sorted), (len(s_sorted), len(d_sorted))
    for a, b in zip(s_sorted, d_sorted):
        assert [_norm(a[c]) for c in s_cols] == [_norm(b[c]) for c in s_cols], (a, b)
