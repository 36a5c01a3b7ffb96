"""Near-duplicate documents by a chosen-path Jaccard join.

Texts are sets of word n-grams. Each repetition splits the sets on sampled n-grams: a set
follows every n-gram whose random number lies below a bound set so that two similar sets
share about one of them, and splits again inside each bucket so reached. Sets that meet at
the end of a path are compared exactly. More repetitions raise the recall. Links join sets to
classes, and within each class all links are then counted block by block.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.texts import documents, map_batches, small_side

N_GRAM = 5
SIMILARITY = 0.8
DEPTH = 2
RECALL = 0.998
#: Buckets of up to this many sets are compared all with all.
SMALL_BUCKET = 16
#: Up to this many ids of sets to fetch are broadcast.
BROADCAST_ROWS = 500_000
#: Sets in a block when the links of a large class are counted.
BLOCK = 1024
#: Bits of each set's bitmap when all sets of a large bucket are compared.
BUCKET_BITS = 4096
#: Cells of the matrix that counts shared n-grams; it bounds a task's memory.
MATRIX_CELLS = 1 << 22


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit integers evenly; equal inputs stay equal."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def n_grams(text: bytes | None, n: int = N_GRAM) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams; a shorter text is one n-gram, an empty one none."""
    words = (text or b"").split()
    codes = mixed(np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1))
    if not len(codes):
        return codes
    n = min(n, len(codes))
    total = np.zeros(len(codes) - n + 1, np.uint64)
    for i in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(total)]
    return np.unique(mixed(total))


def repetitions(similarity: float, depth: int, recall: float) -> int:
    """Repetitions after which a pair at the least similarity has met with probability `recall`.

    Such a pair shares one chosen n-gram a step on average, so a step succeeds as a branching
    process does: with 1 - exp(-p), where p is the chance of the steps below it.
    """
    p = 1.0
    for _ in range(depth):
        p = 1 - math.exp(-p)
    return math.ceil(math.log(1 - recall) / math.log(1 - p))


def paths(grams: np.ndarray, similarity: float, depth: int, runs: int) -> np.ndarray:
    """Hashes of all paths that the set follows to their end."""
    if not len(grams):
        return grams
    bound = np.uint64(min(1.0, 1 / (similarity * len(grams))) * (2**64 - 2**12))
    buckets = mixed(np.arange(1, runs + 1, dtype=np.uint64))
    for _ in range(depth):
        drawn = mixed(buckets[:, None] ^ grams[None, :])
        bucket, gram = np.nonzero(drawn <= bound)
        buckets = mixed(buckets[bucket] + np.uint64(3) * drawn[bucket, gram])
    return np.unique(buckets)


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs `a` < `b` of sets that met.

    In small buckets all sets are paired, in larger ones every set with the first and the last.
    So the number of pairs stays in proportion to the sets, however many near copies meet.
    `_joining` compares what these pairs leave apart.
    """
    met = sets.select("id", F.explode("paths").alias("path"))
    buckets = met.groupBy("path").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
    shared = met.join(buckets.where("first < last"), "path")
    anchored = shared.select("id", F.explode(F.array("first", "last")).alias("other"))
    small = shared.where(F.col("n").between(4, SMALL_BUCKET)).groupBy("path").agg(F.collect_list("id").alias("ids"))
    paired = small.select(F.explode("ids").alias("id"), "ids").select("id", F.explode("ids").alias("other"))
    pairs = anchored.union(paired.where("id < other")).where("id <> other")
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def bitmap(grams: np.ndarray) -> np.ndarray:
    """One bit for each n-gram or two, set if an odd number of n-grams falls on it."""
    bits = max(64, 1 << (len(grams) - 1).bit_length())
    counts = np.bincount(grams & np.uint32(bits - 1), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little")


def may_be_similar(x: np.ndarray, nx: int, y: np.ndarray, ny: int, similarity: float) -> bool:
    """Whether the bitmaps of two sets allow the similarity; a no is certain.

    Every bit that differs stands for an n-gram that only one set has. Folding a bitmap in
    half gives the one that a smaller set would have.
    """
    while len(x) > len(y):
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum()) * (1 + similarity) <= (nx + ny) * (1 - similarity) * (1 + 1e-9)


def _alike(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose bitmaps allow the similarity."""

    def sift(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x, y = ([np.frombuffer(b, np.uint8) for b in pdf[c]] for c in ("x", "y"))
            yield pdf.loc[[may_be_similar(*pair, similarity) for pair in zip(x, pdf["nx"], y, pdf["ny"])], ["a", "b"]]

    sketches = sets.select("id", "n", "bits")
    sized = pairs.join(sketches.toDF("a", "nx", "x"), "a").join(sketches.toDF("b", "ny", "y"), "b")
    return sized.where(F.least("nx", "ny") >= similarity * F.greatest("nx", "ny")).mapInPandas(sift, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sets (`id`, `grams`) have the similarity, by exact comparison."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keep = []
            for x, y in zip(pdf["x"], pdf["y"]):
                x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(shared >= similarity * (len(x) + len(y) - shared))
            yield pdf.loc[keep, ["a", "b"]]

    return pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").mapInPandas(compare, "a long, b long")


def joining_links(ids: list[int], components: list[int], grams: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links between sets of different components, as few as it takes to join all that are similar."""
    sizes = np.array([len(g) for g in grams])
    odd = [np.bincount(g & np.uint32(BUCKET_BITS - 1), minlength=BUCKET_BITS) & 1 for g in grams]
    bits = np.packbits(np.array(odd, np.uint8), axis=1).view(np.uint64)
    label, found = np.unique(components, return_inverse=True)[1], []
    for i in range(1, len(ids)):
        differ = np.bitwise_count(bits[:i] ^ bits[i]).sum(axis=1)
        maybe = differ * (1 + similarity) <= (sizes[:i] + sizes[i]) * (1 - similarity) * (1 + 1e-9)
        for j in np.flatnonzero(maybe & (label[:i] != label[i])):
            if label[j] != label[i]:
                shared = len(np.intersect1d(grams[i], grams[j], assume_unique=True))
                if shared >= similarity * (sizes[i] + sizes[j] - shared):
                    found.append((ids[j], ids[i]))
                    label[label == label[j]] = label[i]
    return found


def _joining(sets: DataFrame, scanned: DataFrame, linked: DataFrame, similarity: float) -> DataFrame:
    """Links `a` and `b` that join components (`id`, `component`) whose sets met in large buckets.

    All sets of such a bucket are compared, in pairs of blocks, unless they are in one component already.
    """
    met = sets.select("id", F.explode("paths").alias("path")).join(linked, "id", "left")
    met = met.withColumn("component", F.coalesce("component", "id"))
    buckets = (
        met.groupBy("path")
        .agg(
            F.count("*").alias("n"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.bit_xor("id").alias("members"),
            F.bit_xor(F.xxhash64("id")).alias("again"),
        )
        .where((F.col("n") > SMALL_BUCKET) & (F.col("low") < F.col("high")))
        .groupBy("n", "members", "again")  # where the same sets meet in several buckets, one is enough
        .agg(F.min("path").alias("path"))
        .select("path", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    crowded = met.join(buckets, "path").checkpoint()
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    dealt = (
        crowded.join(_grams(sets, scanned, crowded.select("id").distinct()), "id")
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("path", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "component", "grams")
    )
    task = ["path", "low", "high"]

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for pdf in batches for row in pdf.itertuples(index=False))
        for _, group in groupby(rows, lambda r: (r.path, r.low, r.high)):
            held = list(group)
            grams = [np.frombuffer(r.grams, np.uint32) for r in held]
            yield pd.DataFrame(joining_links([r.id for r in held], [r.component for r in held], grams, similarity), columns=["a", "b"])

    return dealt.repartition(*task).sortWithinPartitions(*task).mapInPandas(join, "a long, b long")


def _grams(sets: DataFrame, scanned: DataFrame, ids: DataFrame) -> DataFrame:
    """`id` and `grams` of the sets with these ids."""
    wanted = sets.select("id", "content").join(ids, "id", "left_semi").withColumnRenamed("id", "doc_id").checkpoint()
    whole = scanned.join(small_side(wanted, BROADCAST_ROWS), ["doc_id", "content"], "left_semi")
    return whole.select(F.col("doc_id").alias("id"), "grams")


def link_counts(grams: list[np.ndarray], blocks: np.ndarray, similarity: float) -> np.ndarray:
    """How many of the other sets each set is similar to.

    If the sets come from two blocks, only pairs across them count.
    """
    sizes = np.array([len(g) for g in grams])
    owner = np.repeat(np.arange(len(grams)), sizes)
    codes = np.concatenate(grams)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    new = np.append(True, codes[1:] != codes[:-1])
    several = ~(new & np.append(new[1:], True))  # an n-gram of one set only adds to no overlap
    column, owner = np.cumsum(new[several]) - 1, owner[several]
    shared = np.zeros((len(grams), len(grams)))
    width = max(1, MATRIX_CELLS // len(grams))
    for start in range(0, column[-1] + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(grams), column[b - 1] - start + 1), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        shared += held @ held.T
    linked = shared >= similarity * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(linked, False)
    if blocks.min() < blocks.max():
        linked &= blocks[:, None] != blocks
    return linked.sum(axis=1)


def _degrees(members: DataFrame, similarity: float) -> DataFrame:
    """`id` and `n_links` of sets (`id`, `component`, `grams`); similar sets share a component.

    Large components are cut into blocks, and each pair of blocks is compared by itself, so no
    task holds more than two blocks and no pair leaves its task.
    """
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    own = F.pmod(F.xxhash64("id"), "n").cast("int")
    dealt = (
        members.join(blocks, "component")
        .select("id", "component", "grams", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
        .select("id", "grams", "own", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    task = ["component", "low", "high"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for pdf in batches for row in pdf.itertuples(index=False))
        for _, group in groupby(rows, lambda r: (r.component, r.low, r.high)):
            held = list(group)
            grams = [np.frombuffer(r.grams, np.uint32) for r in held]
            found = link_counts(grams, np.array([r.own for r in held]), similarity)
            yield pd.DataFrame({"id": [r.id for r in held], "n_links": found})

    counted = dealt.repartition(*task).sortWithinPartitions(*task).mapInPandas(count, "id long, n_links long")
    return counted.groupBy("id").agg(F.sum("n_links").alias("n_links"))


def _classes(docs: DataFrame, similarity: float, depth: int, recall: float) -> tuple[DataFrame, DataFrame]:
    """`doc_id`, `class_id` and `id` (the first document with equal n-grams), and the linked sets."""
    runs = repetitions(similarity, depth, recall)

    def rows(batch: Iterable) -> Iterator[tuple]:
        for doc_id, text in batch:
            grams = n_grams(text)
            short = np.unique((grams >> np.uint64(32)).astype(np.uint32))
            followed = paths(grams, similarity, depth, runs).view(np.int64).tolist()
            yield doc_id, len(short), short.tobytes(), bitmap(short).tobytes(), followed

    schema = "doc_id long, n long, grams binary, bits binary, paths array<long>"
    found = map_batches(docs.where("doc_id is not null"), rows, schema, as_bytes=True)
    scanned = found.withColumn("content", F.xxhash64("grams", F.lit(1))).checkpoint()
    ids = scanned.groupBy("doc_id").agg(F.max(F.struct("n", "content")).getField("content").alias("content"))
    firsts = ids.groupBy("content").agg(F.min("doc_id").alias("id"))
    # whole sets stay where they were scanned until their bitmaps have found them a partner
    own = firsts.withColumnRenamed("id", "doc_id")
    sets = scanned.drop("grams").where("n > 0").join(own, ["doc_id", "content"], "left_semi").withColumnRenamed("doc_id", "id").checkpoint()
    pairs = _alike(_candidates(sets), sets, similarity).checkpoint()
    paired = pairs.select("a").union(pairs.select("b")).distinct().toDF("id")
    links = _verified(pairs, _grams(sets, scanned, paired), similarity).checkpoint()
    linked = components(links).withColumnRenamed("node", "id")
    joining = _joining(sets, scanned, linked, similarity).checkpoint()
    if not joining.isEmpty():
        linked = components(links.union(joining)).withColumnRenamed("node", "id")
    wordless = F.xxhash64(F.lit(b""), F.lit(1))
    classes = ids.join(firsts.join(linked, "id", "left"), "content").select(
        "doc_id",
        F.when(F.col("content") == wordless, F.col("doc_id")).otherwise(F.coalesce("component", "id")).alias("class_id"),
        "id",
    )
    return classes, linked.join(_grams(sets, scanned, linked), "id").dropDuplicates(["id"])


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, depth: int = DEPTH, recall: float = RECALL
) -> DataFrame:
    """`doc_id`, `class_id` and `n_links`, one row for each different id.

    Documents belong to one class if links of at least the given similarity connect them;
    `class_id` is the smallest id among them. `n_links` counts the different texts of the class
    that have the similarity with the document's own. Texts with equal n-grams count as one.
    Texts without words, null ones included, are alone in their class. If an id has several
    texts, its largest set of n-grams counts. Null ids are left out.
    """
    classes, members = _classes(docs, similarity, depth, recall)
    return classes.join(_degrees(members, similarity), "id", "left").select(
        "doc_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that nearly repeat one with a smaller id; null ids stay."""
    classes, _ = _classes(docs, SIMILARITY, DEPTH, RECALL)
    return docs.join(classes.where("class_id < doc_id").select("doc_id"), "doc_id", "left_anti")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(documents(spark, folder))
