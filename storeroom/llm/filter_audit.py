"""How document filters act together, and what each one adds.

Five filters judge whole texts. Which documents one removes depends on the
filters that ran before it, so every order of the five is reported, with each
filter's average effect over all orders (its Shapley value).

A document's failures are bits of one number. Only the counts of each
combination of bits matter for the report, so the orders are worked out on a
few dozen rows per part, however many documents there are.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeroom.llm.batches import checkpointed, map_batches, utf8_values

# What fails a document: few words, repeated words, capitals, symbols, being a copy.
FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY = (1 << place for place in range(len(FILTERS)))
ALL_FAILURES = (1 << len(FILTERS)) - 1
# Further bits of the same number, for what the labels say.
GOOD, TOXIC = ALL_FAILURES + 1, 2 * (ALL_FAILURES + 1)

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*|"
_CONTINUED = bytes(range(0x80, 0xC0))


def text_failures(text: bytes) -> int:
    """The filters, but for copies, that UTF-8 ``text`` fails, as bits.

    Words are runs without ASCII white space and differ by case. An empty text
    is short and fails nothing else.
    """
    words = text.split()
    characters = len(text.translate(None, _CONTINUED))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        SHORT * (len(words) < LEAST_WORDS)
        + REPETITIVE * (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words))
        + CAPITALS * (100 * capitals > MOST_CAPITALS_PERCENT * characters)
        + SYMBOLS * (len(text.translate(None, _SYMBOLS)) < len(text))
    )


def later_copies(docs: DataFrame) -> DataFrame:
    """Ids of documents whose text a document with a smaller id holds too, each once.

    A null text counts as empty. Rows with a null id are no one's copy.
    """
    hashed = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hashed = hashed.withColumn("hash", F.xxhash64("text"))
    # As a table, the hashes that repeat have a known size: few of them are broadcast, and no other text moves.
    repeated = checkpointed(hashed.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                            .where("low < high").select("hash"))
    held_twice = hashed.join(repeated, "hash", "left_semi")
    # A table again, so that Spark can split a text that very many documents share.
    first = checkpointed(held_twice.groupBy("hash", "text").agg(F.min("doc_id").alias("first")))
    copy, original = held_twice.alias("copy"), first.alias("original")
    same = (F.col("copy.hash") == F.col("original.hash")) & (F.col("copy.text") == F.col("original.text"))
    return copy.join(original, same & (F.col("original.first") < F.col("copy.doc_id")), "left_semi").select("doc_id").distinct()


def failure_counts(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """Documents per ``part`` and combination of failures and labels (``bits``), as ``documents``.

    Null parts count as the empty string. Rows with equal ids are one document
    that fails what any of them fails; each row without an id is its own.
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; documents without labels, or
    with null ones, are neither good nor toxic.
    """

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = pa.array([text_failures(text) for text in utf8_values(batch.column(2))], pa.int64())
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), bits], ["doc_id", "part", "bits"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), "text")
    judged = checkpointed(map_batches(rows, judge, "doc_id long, part string, bits long"))

    def facts(ids: DataFrame, bits: Column) -> DataFrame:
        return ids.select(F.col("doc_id").cast("long"), F.lit(None).cast("string").alias("part"), bits.cast("long").alias("bits"))

    known = facts(labels.where("doc_id is not null"),
                  F.when(F.col("quality") == 1, GOOD).otherwise(0) + F.when(F.col("toxic") == 1, TOXIC).otherwise(0))
    copies = facts(later_copies(rows), F.lit(COPY))
    documents = (judged.where("doc_id is not null").union(copies).union(known).groupBy("doc_id")
                 .agg(F.max("part").alias("part"), F.bit_or("bits").alias("bits")).where("part is not null"))
    return (documents.select("part", "bits").union(judged.where("doc_id is null").select("part", "bits"))
            .groupBy("part", "bits").agg(F.count(F.lit(1)).alias("documents")))


def filter_interactions(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """What each filter removes in every order of the five, per part of the corpus.

    One row per ``part``, ``filter_order`` and ``step``, also where nothing is
    removed: documents ``kept`` after the step and ``removed`` by it, failing ones that
    were already gone (``redundant``), those that fail no other filter
    (``unique_fails``), removed good and toxic ones, and ``shapley``, the filter's
    removals summed over all orders. An empty table has no parts and gives no rows.
    """
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, start=1):
            own = 1 << FILTERS.index(name)
            steps.append(("".join(order), step, own, before))
            before += own
    names, numbers, owns, befores = (F.lit([s[place] for s in steps]) for place in range(4))
    combined = failure_counts(docs, labels, part_col).select(
        "part", "bits", "documents", F.inline(F.arrays_zip(names.alias("filter_order"), numbers.alias("step"), owns.alias("own"), befores.alias("before"))))

    bits, own = F.col("bits"), F.col("own")
    fails, gone = bits.bitwiseAND(own) != 0, bits.bitwiseAND(F.col("before")) != 0
    failures = bits.bitwiseAND(F.lit(ALL_FAILURES))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("documents")).otherwise(0))

    # Of all orders, each of a document's failing filters comes first in an equal share, and so removes it there.
    share = F.when(fails, F.col("documents") * F.lit(factorial(len(FILTERS))) / F.bit_count(failures)).otherwise(0).cast("long")
    return combined.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(failures == own).alias("unique_fails"),
        total(fails & ~gone & (bits.bitwiseAND(F.lit(GOOD)) != 0)).alias("good_lost"),
        total(fails & ~gone & (bits.bitwiseAND(F.lit(TOXIC)) != 0)).alias("toxic_lost"),
        F.sum(share).alias("shapley"),
    )
