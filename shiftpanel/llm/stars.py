"""Connected components by alternating large-star and small-star steps.

Both steps hang a node's neighbours onto the smallest node near it: the large star those
above the node, the small star those below it. The links end as stars around the smallest
node of each component. No step gathers a node's neighbours, so a node with very many
links is only a skewed join key, which the planner splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftpanel.llm.storage import stored


def _least(links: DataFrame) -> DataFrame:
    """Every link (u, v) with the smallest node ``m`` among u and its neighbours."""
    return links.join(links.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    return _least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    below = _least(links)
    hung = below.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return hung.where("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b): the smallest node that links reach.

    Links of a node with itself or with null are left out; repeated links count once.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    stars, before = stored(ordered.distinct(), "links"), None
    while (state := stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()) != before:
        before = state
        stars = stored(_small_star(_large_star(stars)), "links")
    tips = stars.select(F.col("u").alias("node"), F.col("v").alias("label"))
    return stored(tips.union(tips.select("label", "label").distinct()), "labels")
