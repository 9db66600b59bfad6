"""Connected components of a link table, by alternating star contractions.

Each pass replaces links by links to smaller neighbours until every node hangs
on the smallest node of its component (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). A pass only takes minima per node and joins them
back, so a node with very many links is pre-aggregated and never gathered in
one place. The driver sees two numbers per pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.llm.batches import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node that it can reach.

    ``links`` has two columns of node ids, in any direction and with repeats.
    Links with a null end and links of a node to itself say nothing and are
    ignored. Returns ``node`` and ``component``, one row per linked node.
    """
    a, b = links.columns
    ends = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    stars = checkpointed(ends.where((F.col("node") > F.col("low"))).distinct())
    seen = None
    while (now := _summary(stars)) != seen:
        seen = now
        stars = checkpointed(_small_star(_large_star(stars)))
    return stars.select("node", F.col("low").alias("component")).union(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _summary(stars: DataFrame) -> tuple:
    checksum = F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
    return tuple(stars.agg(F.count(F.lit(1)), checksum).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    both = stars.union(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
    pairs = stars.select(F.col("low").alias("node"), F.col("node").alias("larger"))
    return pairs.join(least, "node").select(F.col("larger").alias("node"), F.col("least").alias("low")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("low").alias("least"))
    moved = stars.join(least, "node").where(F.col("low") > F.col("least"))
    return (moved.select(F.col("low").alias("node"), F.col("least").alias("low"))
            .union(least.select("node", F.col("least").alias("low"))).distinct())
