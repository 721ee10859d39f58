"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftpanel.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, label) for the ends of ``links`` (a, b): the smallest node that links reach.

    Every round takes the smallest label among a node's neighbours, then that label's own
    label, so a chain of n links takes about log(n) rounds; each round is stored.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(near, labels.node == near.a).select("node", F.least("label", "near").alias("new"), "label")
        ahead = labels.select(F.col("node").alias("new"), F.col("label").alias("ahead"))
        moved = stored(step.join(ahead, "new", "left").select("node", F.least("new", F.coalesce("ahead", "new")).alias("label"), F.col("label").alias("old")), "labels")
        labels = moved.select("node", "label")
        if moved.where("label < old").isEmpty():
            return labels
