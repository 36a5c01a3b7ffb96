"""Benchmark decontamination with spaced seeds.

Fixed masks slide over the words of benchmark items and documents and hash only the words
they select, so a hit survives substituted words at the positions they ignore. Hits are
then verified word by word along their alignment. Everything is built-in expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import documents, let, small_side, words
from tillroll.sources.tables import read_table

#: Each selects seven of ten words; what one ignores, the other selects.
MASKS = ("1101100111", "1110011011")
#: Benchmark seeds, and alignments to verify, up to this many rows are broadcast.
BROADCAST_ROWS = 500_000


def _seeds(codes: Column, masks: tuple[str, ...]) -> Column:
    """Hashes of the selected words for each start and mask, the masks of a start side by side."""

    def selected(i: Column) -> Column:
        return F.array(
            *(
                F.xxhash64(F.lit(m), *(F.get(codes, i + offset) for offset, bit in enumerate(mask) if bit == "1"))
                for m, mask in enumerate(masks)
            )
        )

    starts = F.size(codes) - len(masks[0])
    return F.when(starts >= 0, F.flatten(F.transform(F.sequence(F.lit(0), starts), selected)))


def _seeded(texts: DataFrame, key: str, masks: tuple[str, ...]) -> DataFrame:
    """`key`, `seed` and `start` (in words) of every seed."""
    codes = F.transform(words(F.lower("text")), lambda w: F.xxhash64(w))
    hashed = texts.select(key, let(codes, lambda c: _seeds(c, masks)).alias("seeds"))
    # the outer form keeps Spark from computing all seeds once more, just to drop texts without any
    return hashed.select(key, F.posexplode_outer("seeds").alias("at", "seed")).select(
        key, "seed", F.floor(F.col("at") / len(masks)).cast("int").alias("start")
    )


def leaks(docs: DataFrame, benchmark: DataFrame, overlap: float = 0.7, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """Documents that hold a benchmark item, one row for each such pair.

    `overlap` is the least share of an item's words that must stand in the document in the
    item's order, letter case aside. `n_matched` counts them over all alignments that a seed
    hit; `n_item_words` is the item's length. Null and empty texts, and items or texts shorter
    than a mask, match nothing. Rows that repeat a document or an item id count as one text's
    alternatives and give one row.
    """
    docs = docs.select("doc_id", "text")  # other columns may have any name
    items = benchmark.where(F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    seeds = _seeded(items, "item_id", masks).withColumnRenamed("start", "item_start").checkpoint()
    hits = (
        _seeded(docs.where(F.col("doc_id").isNotNull()), "doc_id", masks)
        .join(small_side(seeds, BROADCAST_ROWS), "seed")
        .select("doc_id", "item_id", (F.col("start") - F.col("item_start")).alias("shift"))
        .distinct()
        .checkpoint()
    )
    wanted = items.select("item_id", words(F.lower("text")).alias("item_words"))
    places = hits.join(wanted.select("item_id", F.size("item_words").alias("n")), "item_id")
    stretch = F.slice("words", F.greatest("shift", F.lit(0)) + 1, F.col("n") + F.least("shift", F.lit(0)))
    aligned = (
        docs.join(small_side(places, BROADCAST_ROWS), "doc_id")
        .select("doc_id", "item_id", "shift", "n", words(F.lower("text")).alias("words"))
        .select("doc_id", "item_id", "shift", stretch.alias("stretch"))
        .join(wanted, "item_id")
    )
    skipped = F.greatest(-F.col("shift"), F.lit(0))  # item words that would stand before the text
    same = F.filter(
        F.transform("item_words", lambda w, i: F.when(F.get("stretch", i - skipped) == w, i)), lambda i: i.isNotNull()
    )
    matched = aligned.select("doc_id", "item_id", F.size("item_words").alias("n_item_words"), F.explode_outer(same).alias("at"))
    return (
        matched.groupBy("doc_id", "item_id", "n_item_words")
        .agg(F.count_distinct("at").alias("n_matched"))
        .where(F.col("n_matched") >= overlap * F.col("n_item_words"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_matched").alias("n_matched"), F.max("n_item_words").alias("n_item_words"))
    )


def clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; null ids stay."""
    return docs.join(leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    return leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))
