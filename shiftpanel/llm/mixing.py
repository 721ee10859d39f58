"""Mixing sources to target weights by systematic sampling.

Each document's expected copies are its source's target over its size. Running sums of
these, from one random offset for each source, give a copy for every whole number they
cross, so a source's total stays within a few documents of its target. Documents go in
order of size class, so that long and short ones are drawn evenly. A source of any size is
summed in many parts at once: parts know what comes before them from a table of counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents in a part, about.
PART_ROWS = 100_000


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """The target of every source in ``sizes`` (source, source_size).

    Sources by code point, null last, take the weights in turn and divide ``share`` of all
    sizes; no target exceeds ``most`` times its source, and what is above goes to the others.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    weighted = sizes.withColumn("weight", weight).withColumn("bound", most * F.col("source_size"))
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").isNull(), "source")
    total = share * F.sum("source_size").over(everything)
    before = F.coalesce(F.sum("bound").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    full = weighted.withColumn("total", total).withColumn("full", F.col("bound") * after <= (total - before) * F.col("weight"))
    taken = F.sum(F.when(F.col("full"), F.col("bound")).otherwise(0.0)).over(everything)
    rest = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(everything)
    target = F.when(F.col("full"), F.col("bound")).otherwise((F.col("total") - taken) * F.col("weight") / rest)
    return full.select("source", "source_size", target.alias("target"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` with size (words), source_size, target and copies: how often the mix takes the document.

    Null and empty texts have size 0; a null source is a source of its own. Rows that repeat
    are taken one by one. The same rows give the same copies. Columns of those names are
    replaced; an empty table stays empty.
    """
    made = ["size", "source_size", "target", "copies", "mix_part", "mix_class", "mix_key"]
    docs = docs.drop(*made)
    parts = docs.count() // PART_ROWS + 1
    text = F.col("text").cast("string")
    sized = (
        docs.withColumn("size", F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"))
        .withColumn("mix_key", F.xxhash64("doc_id", text, F.lit(seed)))
        .withColumn("mix_class", F.floor(8 * F.log2(F.col("size") + F.lit(1.0))))
        .withColumn("mix_part", F.pmod("mix_key", F.lit(parts)))
        .withColumn("mix_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    )
    keys = ["mix_source", "mix_class", "mix_part"]
    counts = sized.groupBy("source", *keys).agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words"))
    ahead = Window.partitionBy("mix_source").orderBy("mix_class", "mix_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("source").agg(F.sum("words").alias("source_size"))
    goals = targets(sizes, weights, share, most).withColumn("mix_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    starts = counts.select(*keys, F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("ahead")).join(goals, "mix_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("mix_source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    place = F.col("ahead") + F.row_number().over(Window.partitionBy(*keys).orderBy("mix_key", "size"))
    crossed = F.floor(offset + rate * F.col("place")) - F.floor(offset + rate * (F.col("place") - 1))
    return sized.join(starts, keys).withColumn("place", place).withColumn("copies", crossed).select(*docs.columns, "size", "source_size", "target", "copies")
