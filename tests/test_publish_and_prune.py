"""Publishing as a job, exact line totals, and day pruning of the landed lake."""

from pyspark.sql import functions as F

from tillroll.functions.messages import parse_purchase
from tillroll.functions.money import line_total
from tillroll.operators import publish
from tillroll.schema import MESSAGE_SCHEMA, PURCHASE_FIELDS
from tillroll.sources.tables import read_lake, table_path


def test_two_publishes_never_share_a_position(spark, data_dir, tmp_path):
    source = table_path(f"{data_dir}/sf0.001", "purchase_lake")
    for _ in range(2):
        assert publish.main(["--records", source, "--target", f"{tmp_path}/topic"]) == 0
    rows = read_lake(spark, source)
    sent = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{tmp_path}/topic")
    assert sent.count() == 2 * rows.count() == sent.select("partition", "offset").distinct().count()
    ids = sent.select(parse_purchase(F.col("value").cast("string")).alias("p")).select("p.*")
    assert ids.columns == list(PURCHASE_FIELDS)
    texts = ["purchase_id", "user_id", "product", "timestamp"]
    twice = rows.union(rows).select(*(F.col(c).cast("string") for c in texts))
    assert ids.select(*texts).exceptAll(twice).isEmpty()


def test_line_totals_are_exact(spark):
    cases = [
        ("0.01499999999996", 1, 0.01), ("0.015", 1, 0.02), ("-0.015", 1, -0.02), ("-2.5", 3, -7.5), ("+1.005", 1, 1.01),
        ("12345678901234567890.25", 2, 24691357802469135780.5), (" 7 ", 2, 14.0), ("7.", 2, None), (None, 2, None), ("7", None, None),
    ]
    rows = spark.createDataFrame(cases, "price string, quantity int, expected double")
    assert [r.total for r in rows.select(line_total(F.col("price"), F.col("quantity")).alias("total")).collect()] == [c[2] for c in cases]
