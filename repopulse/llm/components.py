"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, for all nodes of ``edges``.

    ``edges`` has the columns ``a`` and ``b``.  Each round takes the smallest label
    among a node's neighbours and then the label of that label, so long chains
    shorten by half.  Rounds are checkpointed, so a lost executor repeats one.
    All joins merge sorted rows: broadcast tables of every round would pile up in the
    driver's memory.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("nearest"))
    labels = labels.select("node", F.least("node", "nearest").alias("label")).checkpoint()
    while True:
        nearest = (
            both.join(labels.hint("merge"), both["b"] == labels["node"])
            .groupBy("a").agg(F.min("label").alias("nearest"))
        )
        closer = labels.join(nearest.hint("merge"), labels["node"] == nearest["a"]).select(
            "node", F.col("label").alias("before"), F.least("label", "nearest").alias("via")
        )
        jump = labels.select(F.col("node").alias("via"), "label")
        moved = closer.join(jump.hint("merge"), "via").select("node", "before", F.least("via", "label").alias("label"))
        moved = moved.checkpoint()
        labels = moved.select("node", "label")
        if moved.where("label < before").isEmpty():
            return labels
