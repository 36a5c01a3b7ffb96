"""Exact ranked search: the best documents for each item of a query set, by shared terms.

Every task keeps its documents' term weights in ball trees. A node's centroid and radius
bound the score of every document below it, so an item visits nodes best first and stops
when no bound reaches the documents it has. Bounds are rounded up; scores at the leaves are
exact integers. Tasks pass on only their best documents for each item.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import documents
from tillroll.sources.tables import read_table

#: Bytes of item texts searched for in one pass over the documents, which bounds what is broadcast.
ITEM_BYTES = 1 << 16
#: Documents in a tree and, on average, in a leaf.
TREE, LEAF = 8192, 48
#: ASCII letters in lower case, digits and all other bytes above 127 form terms.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(data: bytes | None) -> list[bytes]:
    return (data or b"").translate(FOLDED).split()


class Tree:
    """Documents as sparse vectors over the items' terms, in nested balls.

    Axes are scaled by the root of a term's weight on both sides of the product; this keeps
    frequent terms, which hardly score, from widening the balls.
    """

    def __init__(self, starts: np.ndarray, axes: np.ndarray, values: np.ndarray, weights: np.ndarray, items: np.ndarray):
        n, width = len(starts), len(weights)
        self.depth = max(0, math.ceil(math.log2(n / LEAF)))
        scale = np.sqrt(weights)
        lengths, scaled = values * scale[axes], items * scale[:, None]
        row = np.repeat(np.arange(n), np.diff([*starts, len(axes)]))
        norms = np.bincount(row, lengths**2, n)
        node, self.bounds = np.zeros(n, np.int64), []
        for level in range(self.depth + 1):
            count = 1 << level
            sizes = np.bincount(node, minlength=count)
            place = node[row] * width + axes
            centres = np.bincount(place, lengths, count * width).reshape(count, width) / sizes[:, None]
            middles = (centres**2).sum(axis=1)
            apart = norms - 2 * np.bincount(row, lengths * centres.ravel()[place], n) + middles[node]
            widest = np.zeros(count)
            np.maximum.at(widest, node, apart + 1e-9 * (norms + middles[node]))
            within = np.sqrt((centres > 0) @ scaled**2)  # an item's length on the axes that the node has
            self.bounds.append((centres @ scaled + np.sqrt(widest)[:, None] * within) * (1 + 1e-9) + 1)
            if level < self.depth:
                # documents like the one furthest out go one way, the others the other way
                last = np.cumsum(sizes) - 1
                furthest = np.lexsort((apart, node))[last]
                group = np.full(n, -1)
                group[furthest] = np.arange(count)
                chosen = group[row] >= 0
                pivots = np.zeros(count * width)
                pivots[group[row[chosen]] * width + axes[chosen]] = lengths[chosen]
                order = np.lexsort((np.bincount(row, lengths * pivots[place], n), node))
                rank = np.arange(n) - (last - sizes + 1)[node[order]]
                node[order] = 2 * node[order] + (2 * rank >= sizes[node[order]])
        self.docs = np.argsort(node, kind="stable")
        self.first = np.searchsorted(node[self.docs], np.arange((1 << self.depth) + 1)).tolist()
        by_leaf = np.argsort(node[row], kind="stable")  # a leaf's documents lie side by side
        self.axes, self.values = axes[by_leaf], values[by_leaf]
        self.ends = np.cumsum(np.bincount(row, minlength=n)[self.docs])

    def leaf(self, number: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf's documents and their exact scores for an item's integer weights."""
        a, b = self.first[number], self.first[number + 1]
        start, end = self.ends[a - 1] if a else 0, self.ends[b - 1]
        products = self.values[start:end] * wanted[self.axes[start:end]]
        return self.docs[a:b], np.add.reduceat(products, np.concatenate([[0], self.ends[a : b - 1] - start]))


class Search:
    """The best documents so far for each item, over any number of trees."""

    def __init__(self, vocabulary: dict[bytes, int], weights: np.ndarray, repeats: np.ndarray, top: int):
        self.vocabulary, self.weights, self.repeats, self.top = vocabulary, weights, repeats, top
        self.wanted = np.ascontiguousarray((repeats * weights[:, None]).T)
        self.best: list[list[tuple[int, int]]] = [[] for _ in self.wanted]
        self.visited = self.leaves = 0

    def add(self, ids: list[int], rows: list[dict[int, int]]) -> None:
        """Searches a tree of documents, given as the value of each of their terms."""
        sizes = np.array([len(r) for r in rows])
        axes, values = (np.fromiter((x for r in rows for x in part(r)), np.int64) for part in (dict.keys, dict.values))
        tree = Tree(np.cumsum(sizes) - sizes, axes, values, self.weights, self.repeats)
        self.leaves += len(self.best) << tree.depth
        for item, (best, wanted) in enumerate(zip(self.best, self.wanted)):
            bounds = [level[:, item].tolist() for level in tree.bounds]
            nodes = [(-bounds[0][0], 0, 0)]
            while nodes and (len(best) < self.top or -nodes[0][0] >= best[0][0]):
                _, level, node = heapq.heappop(nodes)
                if level < tree.depth:
                    for child in (2 * node, 2 * node + 1):
                        heapq.heappush(nodes, (-bounds[level + 1][child], level + 1, child))
                    continue
                self.visited += 1
                docs, scores = tree.leaf(node, wanted)
                least = best[0][0] if len(best) == self.top else 1
                for i in np.flatnonzero(scores >= least).tolist():
                    # smaller ids win among equal scores
                    (heapq.heappush if len(best) < self.top else heapq.heappushpop)(best, (int(scores[i]), -ids[docs[i]]))


def count_terms(docs: DataFrame, wanted: frozenset[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """How many documents have terms, how many terms they have, and the documents with each wanted term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs, n_terms, held = 0, 0, Counter()
        for batch in batches:
            for data in batch.column(0):
                found = terms(data.as_py())
                n_docs, n_terms = n_docs + bool(found), n_terms + len(found)
                held.update(wanted.intersection(found))
        columns = [[None, *held], [n_docs, *held.values()], [n_terms, *[0] * len(held)]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], ["term", "docs", "terms"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(run, "term binary, docs long, terms long")
    rows = counted.groupBy("term").agg(F.sum("docs"), F.sum("terms")).collect()
    held = {None if term is None else bytes(term): (n, total) for term, n, total in rows}
    n_docs, n_terms = held.pop(None, (0, 0))
    return n_docs, n_terms, {term: n for term, (n, _) in held.items()}


def search_block(docs: DataFrame, items: list[tuple[int, Counter]], top: int) -> DataFrame:
    """Each task's best documents for a few items: `item_id`, `doc_id` and `score`."""
    n_docs, n_terms, held = count_terms(docs, frozenset(t for _, counts in items for t in counts))
    vocabulary = {term: i for i, term in enumerate(sorted(held))}
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in vocabulary], np.int64)
    repeats = np.zeros((len(vocabulary), len(items)), np.int64)
    for i, (_, counts) in enumerate(items):
        for term in counts.keys() & vocabulary.keys():
            repeats[vocabulary[term], i] = counts[term]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, ids, rows = Search(vocabulary, weights, repeats, top), [], []
        for batch in batches:
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = terms(data.as_py())
                slowed = 8 * (25 + 75 * len(found) * n_docs // max(1, n_terms))
                row = {vocabulary[t]: 10**9 * n // (1000 * n + slowed) for t, n in Counter(found).items() if t in vocabulary}
                if row:
                    ids.append(doc_id)
                    rows.append(row)
                if len(rows) == TREE:
                    search.add(ids, rows)
                    ids, rows = [], []
        if rows:
            search.add(ids, rows)
        best = [(item_id, -doc_id, score) for (item_id, _), found in zip(items, search.best) for score, doc_id in found]
        columns = list(zip(*best)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(run, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """`item_id`, `rank`, `doc_id` and `score` of each item's `top` documents that score above 0.

    Rare terms weigh more, further repeats of a term in a document less and less, and long
    documents need more of them. Equal scores rank by ascending `doc_id`. Null texts have no
    terms. Documents without an id count in the statistics but aren't ranked; items without an
    id are left out. Different texts of one item id count as one item, equal ones once; rows that
    repeat a document are ranked each.
    """
    texts = items.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    found = []
    for number in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        found.append(search_block(docs, [(r.item_id, Counter(terms(r.text.encode()))) for r in rows], top))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    return best_documents(documents(spark, folder), read_table(spark, folder, "benchmark"))
