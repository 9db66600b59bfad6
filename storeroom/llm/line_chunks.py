"""Removing blocks of lines that repeat across the corpus.

A block of several lines is a row of pairs of neighbouring lines. So every pair
that occurs more than once is compared byte by byte, and the lines of all but
the first occurrence go. That finds each repeated block whole, wherever it
begins and whatever stands around it.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.llm.batches import checkpointed, map_batches, utf8_values


def line_pairs(text: bytes) -> list[tuple[int, int, int, bytes]]:
    """First line, last line, key and bytes of each two neighbouring lines, with the blank lines between them."""
    lines = text.split(b"\n")
    filled = [place for place, line in enumerate(lines) if line.strip()]
    chunks = [(a, b, b"\n".join(lines[a: b + 1])) for a, b in zip(filled, filled[1:], strict=False)]
    return [(a, b, xxhash.xxh3_64_intdigest(chunk) - (1 << 63), chunk) for a, b, chunk in chunks]


def without_lines(text: bytes, gone: list[dict]) -> tuple[bytes, int]:
    """``text`` without the lines of the pairs ``gone``, and how many lines went."""
    wanted = {(g["place"], g["key"]): g["own_first"] for g in gone}
    lines, removed, before = text.split(b"\n"), set(), None
    for first, last, key, _ in line_pairs(text):
        if (first, key) in wanted:
            # A pair that overlaps its own first occurrence leaves the shared line there.
            overlaps = before is not None and wanted[first, key] == before
            removed.update(range(first + overlaps, last + 1))
        before = first
    return b"\n".join(line for place, line in enumerate(lines) if place not in removed), len(removed)


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without repeated blocks of lines, and ``removed_lines``; one row per document row.

    The first occurrence by ``doc_id`` and place stays. Single lines are never
    removed, and blank lines do not make a block of a single line. A null text stays null and a text may become empty. Rows with a
    null id take no part and keep their text; rows with equal ids and texts
    count as one document.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = slim.where("doc_id is not null and text is not null")

    def list_chunks(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(row, place, key) for row, text in enumerate(utf8_values(batch.column(1))) for place, _, key, _ in line_pairs(text)]
        row, place, key = (pa.array([r[i] for r in rows], pa.int64()) for i in range(3))
        return pa.RecordBatch.from_arrays([batch.column(0).take(row), place, key], ["doc_id", "place", "key"])

    chunks = checkpointed(map_batches(known, list_chunks, "doc_id long, place long, key long"))
    at = F.struct("doc_id", "place")
    repeated = chunks.groupBy("key").agg(F.min(at).alias("first"), F.max(at).alias("final")).where("first <> final").select("key", "first")
    places = checkpointed(chunks.join(repeated, "key").groupBy("doc_id").agg(F.collect_set(F.struct("place", "key")).alias("chunks")))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for row, (text, wanted) in enumerate(zip(utf8_values(batch.column(1)), batch.column(2).to_pylist(), strict=True)):
            chosen = {(w["place"], w["key"]) for w in wanted}
            rows += [(row, place, key, chunk) for place, _, key, chunk in line_pairs(text) if (place, key) in chosen]
        row, place, key = (pa.array([r[i] for r in rows], pa.int64()) for i in range(3))
        return pa.RecordBatch.from_arrays([batch.column(0).take(row), place, key, pa.array([r[3] for r in rows], pa.binary())],
                                          ["doc_id", "place", "key", "chunk"])

    # Both joins below deal out the same texts by id, so Spark shuffles them once.
    texts = map_batches(known.join(places, "doc_id"), cut, "doc_id long, place long, key long, chunk binary")
    firsts = texts.groupBy("key", "chunk").agg(F.min(at).alias("first"))
    gone = (texts.join(firsts, ["key", "chunk"]).where(at != F.col("first"))
            .withColumn("own_first", F.when(F.col("doc_id") == F.col("first.doc_id"), F.col("first.place")))
            .groupBy("doc_id").agg(F.collect_set(F.struct("place", "key", "own_first")).alias("gone")))

    def rebuild(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, removed = [], []
        for text, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            lines = 0
            if gone:
                kept, lines = without_lines(text.encode(), gone)
                text = kept.decode()
            texts.append(text)
            removed.append(lines)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                                          ["doc_id", "text", "removed_lines"])

    schema = "doc_id long, text string, removed_lines long"
    others = slim.where("doc_id is null or text is null").withColumn("removed_lines", F.lit(0).cast("long"))
    return map_batches(known.join(gone, "doc_id", "left").select("doc_id", "text", "gone"), rebuild, schema).union(others)
