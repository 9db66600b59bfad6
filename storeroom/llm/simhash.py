"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 bits; each bit is the majority of that bit over the hashes
of all word shingles. Documents whose fingerprints differ in few bits are near
duplicates.

The search embeds each fingerprint as the bit counts of its 32 two-bit
segments. Changing one bit changes one count by one, so the Manhattan distance
of two count vectors never exceeds the number of differing bits. The counts are
dealt to ``max_bits + SPARE_GROUPS`` groups: if at most ``max_bits`` bits
differ, at least ``SPARE_GROUPS`` groups agree in all their counts. Each choice
of that many groups is a grid, and two fingerprints are compared where they
share a cell of one. Every pair within reach meets; each meeting is verified on
the full 64 bits.

Equal fingerprints are merged before the search. Those that lie close together
in one cell are chained first, and the join then only returns pairs of
different chains, so a large group of copies yields links in proportion to its
size and not all its pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeroom.llm.batches import ASCII_LOWER, checkpointed, map_batches, utf8_values
from storeroom.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SEGMENT_BITS = 2
# Groups of counts that must agree; more make smaller cells and more keys per fingerprint.
SPARE_GROUPS = 3

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_SLOTS = np.arange(8, dtype=np.int64) * 256


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of UTF-8 ``text``; 0 if it has no words.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    shorter than a shingle counts as one shingle.
    """
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - width] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1:].tolist(), strict=True)],
                      dtype="<u8")
    slots = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_SLOTS
    counts = np.bincount(slots.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    majority = (2 * counts.ravel() > len(hashes)).astype(np.uint8)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits in a long) of every row; a null text counts as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        marks = np.array([simhash(t, shingle_words) for t in utf8_values(batch.column(1))], dtype=np.uint64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(slim, run, "doc_id long, fingerprint long")


def _all_grids(groups: int) -> list[tuple[int, ...]]:
    """Every choice of ``SPARE_GROUPS`` of the groups."""
    return list(combinations(range(groups), SPARE_GROUPS))


def _spread_grids(groups: int) -> list[tuple[int, ...]]:
    """A few of these choices, no two of which share more than one group."""
    chosen = []
    for grid in _all_grids(groups):
        if all(len({*grid} & {*other}) <= 1 for other in chosen):
            chosen.append(grid)
    return chosen


def _cells(mark: Column, groups: int, grids: list[tuple[int, ...]]) -> Column:
    """One number per grid: a hash of its own number and the bit counts of the chosen groups.

    Shuffles carry these numbers instead of the counts. Two cells that get the same
    number cost some comparisons in vain and join nothing that is not within reach.
    """
    # Adds neighbouring bits, so that each two-bit segment holds its own bit count.
    odd = F.lit(0x5555555555555555)
    low, high = mark.bitwiseAND(odd), F.shiftrightunsigned(mark, 1).bitwiseAND(odd)
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    segments = 64 // SEGMENT_BITS
    masks = [sum(3 << (SEGMENT_BITS * s) for s in range(g * segments // groups, (g + 1) * segments // groups))
             for g in range(groups)]
    keys = []
    for number, chosen in enumerate(grids):
        mask = sum(masks[g] for g in chosen)
        keys.append(F.hash(F.lit(number), counts.bitwiseAND(F.lit(mask - (mask >> 63 << 64)))))
    return F.array(*keys)


def _differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def fingerprint_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that join all of ``node, fingerprint`` within ``max_bits`` bits of each other.

    ``marks`` has one row per distinct fingerprint. Every pair within reach is
    linked directly or through other such pairs.
    """
    groups = max_bits + SPARE_GROUPS
    # A few grids chain nearly all of a large group of copies; the join below meets every pair that they miss.
    celled = marks.select("node", "fingerprint", F.explode(_cells(F.col("fingerprint"), groups, _spread_grids(groups))).alias("cell"))
    before = Window.partitionBy("cell").orderBy("fingerprint")
    chained = (celled.select("node", "fingerprint", F.lag("node").over(before).alias("other"), F.lag("fingerprint").over(before).alias("last"))
               .where(_differing_bits(F.col("fingerprint"), F.col("last")) <= max_bits)
               .select(F.col("node").alias("a"), F.col("other").alias("b")).distinct())
    chains = checkpointed(connected_components(chained))
    placed = checkpointed(marks.join(chains, "node", "left")
                          .select("node", "fingerprint", F.coalesce("component", "node").alias("chain")))
    keyed = placed.select("chain", "fingerprint", F.explode(_cells(F.col("fingerprint"), groups, _all_grids(groups))).alias("cell"))
    # Spark takes the exploded rows for as few as the fingerprints, and would send all of them through the driver.
    left, right = keyed.alias("l"), keyed.alias("r").hint("merge")
    met = left.join(right, (F.col("l.cell") == F.col("r.cell")) & (F.col("l.chain") < F.col("r.chain"))
                    & (_differing_bits(F.col("l.fingerprint"), F.col("r.fingerprint")) <= max_bits))
    across = met.select(F.col("l.chain").alias("a"), F.col("r.chain").alias("b")).distinct()
    return across.union(chains.where("node <> component").select("node", "component"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with its fingerprint and its group.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest document id that can be reached over links of at most ``max_bits``
    differing bits. Texts without words have fingerprint 0 and are linked like
    any other. Rows with a null id keep their fingerprint and join the group
    that it belongs to; a group of such rows alone has a null id.
    """
    marks = checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = checkpointed(marks.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    # Fingerprints are their own node ids, so repeated document ids cannot join different texts.
    nodes = distinct.select(F.col("fingerprint").alias("node"), "fingerprint")
    groups = connected_components(fingerprint_links(nodes, max_bits))
    named = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    least = named.groupBy("group").agg(F.min("first").alias("component_id"))
    lookup = named.join(least, "group").select("fingerprint", "component_id")
    return marks.join(lookup, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Documents without their near duplicates: the smallest ``doc_id`` of each group stays.

    All columns are kept. Of rows that repeat the same id and text one stays;
    rows with a null id cannot be named and all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words=shingle_words, max_bits=max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    known = docs.where("doc_id is not null")
    return known.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).union(
        docs.where("doc_id is null"))
