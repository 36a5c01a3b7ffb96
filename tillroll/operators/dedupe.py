"""One row per purchase, keeping the last delivered version.

The newest delivery is picked with a max aggregate over (broker time, partition,
offset, row) rather than a window: partial aggregation keeps one candidate per
purchase id per task before the shuffle, so a purchase id resent very many times
never gathers its deliveries in one task. Rows without a purchase id ('Unknown')
are all kept and bypass the aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def latest_per_purchase(rows: DataFrame, key: str = "purchase_id") -> DataFrame:
    """rows must carry broker_time, partition and offset next to the purchase columns."""
    cols = rows.columns
    order = ["broker_time", "partition", "offset"]
    known = rows.where(F.col(key) != UNKNOWN)
    best = known.groupBy(key).agg(
        F.max(F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in cols]).alias("row"))).alias("_best")
    )
    kept = best.select("_best.row.*")
    return kept.unionByName(rows.where(F.col(key) == UNKNOWN))
