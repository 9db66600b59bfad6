"""Mixing sources to target weights.

Sources share a word budget by weight, each up to a limit of repeats. Within a
source the budget is met as a subset-sum: documents are counted by exact size,
whole passes and a proportional part of every size class are taken first, and
the rest of the budget is filled exactly by a bounded knapsack over the sizes
that are left. The number of documents to take per size then picks documents in
a seeded order.

Only counts per size pass through one task per source, and one row per source
through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeroom.llm.batches import checkpointed, map_batches, utf8_values

# Sources in code point order take these weights in turn.
WEIGHTS = (3, 1, 2)
# The mix holds this share of all words, and no document more often than MOST_REPEATS.
BUDGET_SHARE = 1.5
MOST_REPEATS = 2
SEED = 11
# Words of a source's budget that the exact knapsack settles.
KNAPSACK_WORDS = 1 << 16
# Documents of one source and size are ranked in this many parts, so that a very common size is spread out.
RANK_PARTS = 64


def shared_targets(sizes: list[int], weights: list[float], total: float, most: float = MOST_REPEATS) -> list[float]:
    """Share ``total`` by weight, none above ``most`` times its size; what is cut off is shared again."""
    targets = [0.0] * len(sizes)
    rest, open_ = total, list(range(len(sizes)))
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        rest = max(0.0, rest - sum(targets[i] for i in full))
        open_ = [i for i in open_ if i not in full]
    return targets


def closest_subset(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many of each size to take so that their sum comes closest to ``budget`` from below.

    Sizes are positive. A bit set holds the sums reached so far; counts are
    split into powers of two, and each part records the sums that it was first
    to reach.
    """
    parts = []
    for index, (size, count) in enumerate(zip(sizes, counts, strict=True)):
        copies = 1
        while count and size * min(copies, count) <= budget:
            copies = min(copies, count)
            parts.append((index, copies, size * copies))
            count -= copies
            copies *= 2
        if count and copies > 1 and size <= budget:
            # Smaller parts cover what is left up to the budget.
            spare = min(count, budget // size)
            while spare and copies > 1:
                copies //= 2
                if copies <= spare:
                    parts.append((index, copies, size * copies))
                    spare -= copies
    reached, limit = 1, (1 << (budget + 1)) - 1
    first = np.full(budget + 1, -1, dtype=np.int64)
    for number, (_, _, weight) in enumerate(parts):
        new = (reached << weight) & limit & ~reached
        if new:
            bits = np.frombuffer(new.to_bytes(budget // 8 + 1, "little"), dtype=np.uint8)
            first[np.flatnonzero(np.unpackbits(bits, bitorder="little"))] = number
            reached |= new
            if reached >> budget & 1:
                break
    taken = [0] * len(sizes)
    left = reached.bit_length() - 1
    while left:
        index, copies, weight = parts[first[left]]
        taken[index] += copies
        left -= weight
    return taken


def fit_source(sizes: np.ndarray, counts: np.ndarray, target: float) -> tuple[int, np.ndarray]:
    """Whole passes over a source, and how many documents of each size to take once more."""
    total = int((sizes * counts).sum())
    budget = round(target)
    if not total or budget <= 0:
        return 0, np.zeros_like(counts)
    passes, rest = divmod(budget, total)
    extra = np.floor(counts * (max(0, rest - KNAPSACK_WORDS) / total)).astype(np.int64)
    rest -= int((extra * sizes).sum())
    # Rounding down left up to one document per size; more of them go until the knapsack can take over.
    order = np.argsort(-sizes, kind="stable")
    for i in order:
        if rest <= KNAPSACK_WORDS:
            break
        if sizes[i] and extra[i] < counts[i] and sizes[i] <= rest:
            more = min(int(counts[i] - extra[i]), max(1, (rest - KNAPSACK_WORDS) // int(sizes[i])))
            extra[i] += more
            rest -= more * int(sizes[i])
    usable = np.flatnonzero((sizes > 0) & (sizes <= rest) & (extra < counts))
    if len(usable):
        extra[usable] += closest_subset(sizes[usable].tolist(), (counts - extra)[usable].tolist(), int(rest))
    return passes, extra


def _sized(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = pa.array([len(text.split()) for text in utf8_values(batch.column(2))], pa.int64())
    return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), words], ["doc_id", "source", "size"])


def mix_sources(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """How often the mix takes every document.

    Returns ``doc_id``, ``source``, ``size`` (words of the whole text, runs
    without ASCII white space; null: 0), ``source_size`` (words of the source),
    ``target`` (words that the mix wants of the source) and ``times`` (0 up to
    ``MOST_REPEATS``). Null is a source of its own and comes last. Texts without
    words are taken as often as whole passes say. Documents of equal size are
    picked by a hash of id and seed, so reruns agree; rows with equal ids may
    stand for each other.
    """
    spark = docs.sparkSession
    draw = F.xxhash64("doc_id", F.lit(seed))
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    sized = checkpointed(map_batches(slim, _sized, "doc_id long, source string, size long").withColumns({"draw": draw, "part": F.pmod(draw, F.lit(RANK_PARTS))}))
    classes = checkpointed(sized.groupBy("source", "size", "part").count())

    sources = classes.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size")).collect()
    sources.sort(key=lambda row: (row.source is None, (row.source or "").encode()))
    sizes = [row.source_size for row in sources]
    targets = shared_targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))], BUDGET_SHARE * sum(sizes))
    wanted = spark.createDataFrame(
        [(row.source, row.source_size, target) for row, target in zip(sources, targets, strict=True)],
        "source string, source_size long, target double")

    def fit(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("size")
        passes, extra = fit_source(counts["size"].to_numpy(), counts["count"].to_numpy(), float(counts["target"].iloc[0]))
        return counts.assign(passes=passes, extra=extra)[["source", "size", "source_size", "target", "passes", "extra"]]

    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    per_size = classes.groupBy("source", "size").agg(F.sum("count").alias("count"))
    plan = (per_size.join(wanted, same_source(per_size, wanted)).drop(wanted["source"]).groupBy("source")
            .applyInPandas(fit, "source string, size long, source_size long, target double, passes long, extra long"))
    # Documents of the parts before this one come first in the seeded order.
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = classes.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    quota = checkpointed(placed.join(plan, same_source(placed, plan) & (placed["size"] == plan["size"])).select(
        placed["source"], placed["size"], "part", "source_size", "target", "passes", (F.col("extra") - F.col("before")).alias("quota")))
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("draw", "doc_id"))
    ranked = sized.withColumn("rank", rank)
    return ranked.join(quota, same_source(ranked, quota) & (ranked["size"] == quota["size"]) & (ranked["part"] == quota["part"])).select(
        "doc_id", ranked["source"], ranked["size"], "source_size", "target",
        (F.col("passes") + (F.col("rank") <= F.col("quota")).cast("long")).alias("times"))


def mixed_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` as the mix takes them: rows that it takes twice are repeated, others may be left out.

    All columns are kept. Rows with equal ids are taken by their smallest count,
    and rows with a null id once.
    """
    times = mix_sources(docs, seed).where("doc_id is not null").groupBy("doc_id").agg(F.min("times").alias("__times"))
    return (docs.join(times, "doc_id", "left").select(*docs.columns, F.coalesce("__times", F.lit(1)).alias("__times"))
            .where("__times > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), "__times"))).select(docs.columns))
