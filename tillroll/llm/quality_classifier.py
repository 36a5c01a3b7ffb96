"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of its texts, with a covariance
shrunk towards its own diagonal. A document's score is the probability of label 1 that
follows from the difference of the two Mahalanobis log densities.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import documents, map_batches
from tillroll.sources.tables import read_table

STATISTICS = (
    "words",
    "word_bytes",
    "symbols_per_word",
    "exclamations_per_word",
    "upper_case_ratio",
    "different_words",
    "adjacent_repeats",
    "repeated_lines",
    "digits_per_word",
)
SYMBOLS = list(b"#*$%&|<>")


def statistics(data: bytes | None) -> list[float]:
    """Transformed statistics of a text; null counts as empty.

    Logarithms tame lengths, square roots spread the small ratios. The first two are
    relative to typical prose, so that empty and very short texts stay near its centre.
    """
    data = data or b""
    split = data.split()
    n = max(1, len(split))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower = int(counts[65:91].sum()), int(counts[97:123].sum())
    lines = [x for x in data.split(b"\n") if x.strip()]
    return [
        math.log(n + 20),
        math.log((sum(map(len, split)) + 100) / (n + 20)),
        math.sqrt(int(counts[SYMBOLS].sum()) / n),
        math.sqrt(int(counts[33]) / n),
        math.sqrt(upper / max(20, upper + lower)),
        math.log((len(set(split)) + 20) / (n + 20)),
        math.sqrt(sum(map(bytes.__eq__, split, split[1:])) / n),
        math.sqrt((len(lines) - len(set(lines))) / max(3, len(lines))),
        math.sqrt(int(counts[48:58].sum()) / (n + 20)),
    ]


class Gaussian(NamedTuple):
    mean: np.ndarray
    factor: np.ndarray  # inverse of the covariance's Cholesky factor
    constant: float  # log prior less half the log determinant


class Model(NamedTuple):
    bad: Gaussian
    good: Gaussian

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        bad, good = (g.constant - 0.5 * (((x - g.mean) @ g.factor.T) ** 2).sum(axis=1) for g in self)
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def gaussian(n: float, total: np.ndarray, squares: np.ndarray, prior: float, shrinkage: float, floor: float) -> Gaussian:
    """Density of one class from its row count, sums and sums of products."""
    mean = total / n
    spread = squares / n - np.outer(mean, mean)
    spread = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread)) + floor * np.eye(len(mean))
    lower = np.linalg.cholesky(spread)
    return Gaussian(mean, np.linalg.inv(lower), math.log(prior) - float(np.log(np.diag(lower)).sum()))


def fit(labelled: DataFrame, shrinkage: float = 0.2, floor: float = 0.01) -> Model:
    """Fits both classes from rows of `label` (0 or 1) and `stats`.

    Spark adds up counts, sums and products; only those two rows reach the driver. A class
    without rows gets the density of a single row at the other's mean, so that the other
    class decides; with no rows at all every score is one half.
    """
    k = len(STATISTICS)
    products = [F.sum(F.col("stats")[i] * F.col("stats")[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    sums = [F.sum(F.col("stats")[i]).alias(f"s{i}") for i in range(k)]
    found = {r["label"]: r for r in labelled.groupBy("label").agg(F.count("*").alias("n"), *sums, *products).collect()}
    moments = {}
    for label, r in found.items():
        squares = np.array([[r[f"p{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)])
        moments[label] = (r["n"], np.array([r[f"s{i}"] for i in range(k)]), squares)
    for label in (0, 1):
        if label not in moments:
            n, total, _ = moments.get(1 - label, (1, np.zeros(k), None))
            moments[label] = (1, total / n, np.outer(total / n, total / n))
    rows = sum(m[0] for m in moments.values())
    return Model(*(gaussian(*moments[c], moments[c][0] / rows, shrinkage, floor) for c in (0, 1)))


def with_statistics(docs: DataFrame) -> DataFrame:
    return map_batches(
        docs, lambda rows: ((d, statistics(t)) for d, t in rows), "doc_id long, stats array<double>", as_bytes=True
    )


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never learnt from. Null ids belong to it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(True))


def classify(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """`doc_id`, `held_out`, `score` and `predicted` for every row of `docs`.

    All labelled documents outside the held-out quarter are learnt from. Labels other than 0
    and 1, null ones and those of unknown documents are ignored; if a document has both
    labels, or the same one twice, each row counts.
    """
    stats = with_statistics(docs).checkpoint()
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    model = fit(stats.where(~held_out(F.col("doc_id"))).join(known, "doc_id"))

    def score(batches):
        for pdf in batches:
            x = np.array(pdf["stats"].tolist(), float).reshape(-1, len(STATISTICS))
            yield pdf[["doc_id"]].assign(score=model.score(x))

    return stats.mapInPandas(score, "doc_id long, score double").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    return classify(documents(spark, folder), read_table(spark, folder, "labels"))
