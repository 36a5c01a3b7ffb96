"""Sales reports against reference SQL run over the same landed rows."""

import tempfile

import duckdb
import pytest

from compare import _norm
from tillroll.operators import reports as R
from tillroll.plans import sql as S
from tillroll.plans.purchases import landed

CASES = [
    ("revenue_by_category_day", R.revenue_by_category_day, S.REVENUE_BY_CATEGORY_DAY_SQL),
    ("revenue_by_country_day", R.revenue_by_country_day, S.REVENUE_BY_COUNTRY_DAY_SQL),
    ("sales_by_device_payment", R.sales_by_device_payment, S.SALES_BY_DEVICE_PAYMENT_SQL),
    ("hourly_sales_local", R.hourly_sales_local, S.HOURLY_SALES_LOCAL_SQL),
    ("top_buyers", R.top_buyers, S.TOP_BUYERS_SQL),
    ("revenue_by_payment_month", R.revenue_by_payment_month, S.REVENUE_BY_PAYMENT_MONTH_SQL),
    ("products_bought_together", R.bought_together, S.BOUGHT_TOGETHER_SQL),
    ("buyer_cohort_retention", R.cohort_retention, S.COHORT_RETENTION_SQL),
]


@pytest.fixture(scope="module")
def landed_rows(spark, sf):
    path = tempfile.mkdtemp(prefix="tillroll-landed-") + "/landed"
    landed(spark, sf).write.parquet(path)
    return spark.read.parquet(path), path


@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(landed_rows, name, report, sql):
    df, path = landed_rows
    con = duckdb.connect()
    con.execute(f"CREATE VIEW landed AS SELECT * FROM read_parquet('{path}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = sorted(tuple(_norm(v) for v in r) for r in cur.fetchall())
    out = report(df)
    assert out.columns == cols
    got = sorted(tuple(_norm(v) for v in r) for r in out.collect())
    assert got == want
