"""Connected components of a graph held in a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, its component's smallest node, from pairs `a` and `b` of node ids.

    Each turn takes the smallest label among a node's neighbours, then that label's own label,
    so chains shorten by more than half. Labels are checkpointed after every turn; the graph
    never leaves the executors.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("component")
    ).checkpoint()
    while True:
        heard = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("heard"))
            .join(labels, F.col("a") == F.col("node"))
            .select("node", F.col("component").alias("old"), F.least("heard", "component").alias("via"))
        )
        onward = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        turned = heard.join(onward, "via", "left").select(
            "node", F.least("via", "next").alias("component"), (F.least("via", "next") != F.col("old")).alias("changed")
        ).checkpoint()
        labels = turned.select("node", "component")
        if turned.where("changed").isEmpty():
            return labels
