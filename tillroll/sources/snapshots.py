"""Partitioned tables, such as the purchase lake, whose partitions are replaced by copy on write.

Every change writes the partitions it touches under a new version folder and then adds one
manifest, a short text file that lists the version each partition is read from. Adding the
manifest is a single rename, so readers see the table before or after a change, never a mix,
and a change that broke off leaves no trace in what they read.

    <root>/data/version=3/year=2026/month=3/day=1/hour=9/part-*.parquet
    <root>/manifests/00000003
"""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import LAKE_COLUMNS, LAKE_SCHEMA, PARTITION_COLUMNS
from tillroll.sources import fs

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_name(by: Iterable[str]) -> Column:
    """A row's partition folder, such as year=2026/month=3/day=1/hour=9."""
    return F.concat_ws("/", *(F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(NO_VALUE))) for c in by))


class Snapshots:
    """A table in `root`, partitioned by the columns `by`; the purchase lake's layout by default."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = LAKE_SCHEMA, by: tuple[str, ...] = PARTITION_COLUMNS):
        self.spark, self.root, self.schema, self.by = spark, root.rstrip("/"), schema, by
        self.made: set[str] = set()  # partition folders that this object wrote

    def manifest(self, number: int) -> dict[str, int]:
        """The version that each partition is read from."""
        text = fs.read_text(self.spark, f"{self.root}/manifests/{number:08d}")
        return {name: int(v) for v, name in (line.split(" ", 1) for line in text.splitlines())}

    def newest(self) -> tuple[int, dict[str, int]]:
        """The newest manifest's number and content."""
        numbers = [int(n) for n in fs.list_children(self.spark, f"{self.root}/manifests") if n.isdigit()]
        return (max(numbers), self.manifest(max(numbers))) if numbers else (-1, {})

    def partitions(self, rows: DataFrame) -> list[str]:
        """The partitions that rows fall in: no more than the table has folders."""
        return [r.name for r in rows.select(partition_name(self.by).alias("name")).distinct().collect()]

    def folder(self, version: int, name: str) -> str:
        return f"{self.root}/data/version={version}/{name}"

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """The lake's rows as of now, all of them or those of some partitions."""
        live = self.newest()[1]
        paths = []
        for version, n in Counter(live.values()).items() if partitions is None else ():
            if n == sum(v == version for v in self.manifest(version).values()):
                paths.append(f"{self.root}/data/version={version}")  # all that it wrote is still live
                live = {name: v for name, v in live.items() if v != version}
        paths += [self.folder(live[name], name) for name in (live if partitions is None else partitions) if name in live]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data")
        return reader.parquet(*paths).select(*self.schema.names)

    def replace(self, rows: DataFrame, partitions: Iterable[str] | None = None) -> list[str]:
        """Puts `rows` in place of the given partitions, or of the whole lake.

        Returns the replaced folders, which no new reader opens any more. Buyers get a Parquet
        Bloom filter, so that a search for a few of them skips files without any.
        """
        number, live = self.newest()
        version = number + 1
        path = f"{self.root}/data/version={version}"
        writer = rows.select(*self.schema.names).hint("rebalance", *self.by).write.mode("overwrite")
        writer = writer.option("parquet.bloom.filter.enabled#user_id", "true").option("parquet.bloom.filter.expected.ndv#user_id", "20000")
        writer.partitionBy(*self.by).parquet(path)
        written = [name for name in fs.list_below(self.spark, path, len(self.by)) if "=" in name]
        self.made |= {self.folder(version, name) for name in written}
        gone = set(live) if partitions is None else set(partitions) & set(live)
        kept = {name: v for name, v in live.items() if name not in gone}
        if clash := kept.keys() & set(written):
            raise ValueError(f"rows fall outside the replaced partitions, such as {min(clash)}")
        lines = sorted(f"{v} {name}" for name, v in (kept | dict.fromkeys(written, version)).items())
        fs.add_text(self.spark, f"{self.root}/manifests/{version:08d}", "\n".join(lines))
        return [self.folder(live[name], name) for name in sorted(gone)]

    def purge(self, folders: Iterable[str]) -> list[str]:
        """Deletes replaced folders that this object wrote itself; returns those left to the lake's owner."""
        left = []
        for folder in folders:
            if folder in self.made:
                fs.delete(self.spark, folder)
            else:
                left.append(folder)
        return left


ALIKE_COLUMNS = [c for c in LAKE_COLUMNS if c != "price"]


def drop_replays(lake: Snapshots) -> list[str]:
    """Keeps one row of each purchase that was landed again with another price factor.

    Such rows agree in everything but `price`, hence also in their partition. Rows without a
    known purchase id can't be told apart and all stay. Only partitions that hold replays are
    rewritten; to find them, a hash of each row is shuffled, not the row. Returns the replaced folders.
    """
    known = F.coalesce(F.col("purchase_id") != "Unknown", F.lit(False))
    hashed = lake.read().where(known).select(*PARTITION_COLUMNS, F.xxhash64(*ALIKE_COLUMNS).alias("row"))
    repeated = lake.partitions(hashed.groupBy(*PARTITION_COLUMNS, "row").count().where("count > 1"))
    if not repeated:
        return []
    rows = lake.read(repeated)
    return lake.replace(rows.where(known).dropDuplicates(ALIKE_COLUMNS).unionByName(rows.where(~known)), repeated)


def erase_buyers(table: Snapshots, user_ids: list[str]) -> list[str]:
    """Removes the buyers' rows and returns what `purge` couldn't delete.

    Only partitions that hold one of them are rewritten; no superseded copy stays behind unless
    an earlier process wrote it.
    """
    theirs = F.coalesce(F.col("user_id").isin(user_ids), F.lit(False))
    touched = table.partitions(table.read().where(theirs))
    return table.purge(table.replace(table.read(touched).where(~theirs), touched)) if touched else []
