"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.sources.locations import checkpoint_root


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node that it is linked to by any way, for each node of ``links``.

    ``links`` has two columns of nodes, in any direction; links with a null end are
    ignored. Every pass hands each node the smallest group of its neighbours and
    then that group's own group, so long chains shrink fast. Passes are
    checkpointed, and the driver only sees how many nodes changed.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    ends = links.na.drop().select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = ends.union(ends.select("other", "node")).distinct().checkpoint()
    groups = both.groupBy("node").agg(F.least("node", F.min("other")).alias("group")).checkpoint()
    while True:
        near = groups.select(F.col("node").alias("other"), "group")
        least = both.join(near, "other").groupBy("node").agg(F.min("group").alias("near"))
        onward = groups.select(F.col("node").alias("group"), F.col("group").alias("onward"))
        moved = groups.join(least, "node").join(onward, "group").select(
            "node", F.least("near", "onward").alias("group"), (F.least("near", "onward") < F.col("group")).alias("changed")).checkpoint()
        groups = moved.select("node", "group")
        if moved.where("changed").isEmpty():
            return groups
