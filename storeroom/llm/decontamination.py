"""Finding benchmark passages in documents, small changes included.

Benchmark items are cut into overlapping fragments. A fragment that occurs in a
text with at most ``k`` edits shares ``length - q + 1 - k * q`` of its q-grams
with it (the q-gram lemma), and all of them lie on diagonals close to each
other. So shared q-grams are counted per fragment in overlapping bands of
diagonals, and only bands that reach that number are aligned, within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.llm.batches import ASCII_LOWER, utf8_values

Q = 8
FRAGMENT_BYTES = 80
# Edits allowed per hundred bytes of a fragment.
EDIT_PERCENT = 7
# Shorter items say too little to call a match a leak.
LEAST_BYTES = 40
# Benchmark text that goes to all tasks at once; more is searched in several passes.
BLOCK_BYTES = 4_000_000
_CHUNK_BYTES = 1 << 20
_TABLE_BITS = 22


def plain_text(text: bytes) -> bytes:
    """Words in lower case with single spaces, the form in which texts are compared."""
    return b" ".join(text.translate(ASCII_LOWER).split())


def _grams(data: bytes) -> np.ndarray:
    """All overlapping ``Q``-byte windows as integers, without copying."""
    return np.ndarray((max(0, len(data) - Q + 1),), dtype="<u8", buffer=data.ljust(Q, b"\0"), strides=(1,))


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


def banded_distance(pattern: bytes, text: bytes, width: int) -> int:
    """Fewest edits that turn ``pattern`` into a part of ``text`` within ``width`` diagonals from its start."""
    above = [0] * width
    for row, byte in enumerate(pattern):
        now, left = [], len(pattern)
        for band in range(width):
            place = row + band
            cost = above[band] + (place >= len(text) or text[place] != byte)
            if band + 1 < width and above[band + 1] + 1 < cost:
                cost = above[band + 1] + 1
            left = min(cost, left + 1)
            now.append(left)
        above = now
    return min(above)


@dataclass(frozen=True)
class Leak:
    """Item ``item`` in text number ``text``, from byte ``start`` to ``stop`` of its plain form."""

    text: int
    item: int
    start: int
    stop: int
    edits: int


class BenchmarkIndex:
    """Q-grams of benchmark fragments, searched in many texts at once."""

    def __init__(self, items: list[tuple[int, bytes]]) -> None:
        self.fragments: list[tuple[int, bytes]] = []
        for item_id, text in items:
            plain = plain_text(text)
            if len(plain) >= LEAST_BYTES:
                last = max(0, len(plain) - FRAGMENT_BYTES)
                starts = [*range(0, last, FRAGMENT_BYTES // 2), last]
                self.fragments += [(item_id, plain[s: s + FRAGMENT_BYTES]) for s in starts]
        lengths = np.array([len(text) for _, text in self.fragments], dtype=np.int64)
        self._budget = lengths * EDIT_PERCENT // 100
        self._needed = lengths - Q + 1 - self._budget * Q
        grams = [_grams(text) for _, text in self.fragments]
        joined = np.concatenate(grams) if grams else np.empty(0, dtype="<u8")
        order = np.argsort(joined, kind="stable")
        self._grams = joined[order]
        self._owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self._offset = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else order
        self._seen = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self._seen[_slots(joined)] = True

    def leaks(self, texts: list[bytes]) -> Iterator[Leak]:
        """All items found in ``texts``, each once per text with its best fragment's edits."""
        start, size, part = 0, 0, []
        for number, text in enumerate(texts):
            part.append(plain_text(text))
            size += len(part[-1])
            if size >= _CHUNK_BYTES or number + 1 == len(texts):
                yield from self._search(start, part)
                start, size, part = number + 1, 0, []

    def _search(self, first: int, texts: list[bytes]) -> Iterator[Leak]:
        # A zero byte and more than a fragment of room keep neighbouring texts apart.
        gap = b"\0" * (2 * FRAGMENT_BYTES)
        data = gap + gap.join(texts) + gap
        begins = np.cumsum([len(gap), *(len(t) + len(gap) for t in texts)])[:-1]
        grams = _grams(data)
        hits = np.concatenate([np.flatnonzero(self._seen[_slots(grams[a: a + _CHUNK_BYTES])]) + a
                               for a in range(0, len(grams), _CHUNK_BYTES)])
        low, high = (np.searchsorted(self._grams, grams[hits], side=side) for side in ("left", "right"))
        many = high - low
        rows = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        owner = self._owner[rows]
        diagonal = np.repeat(hits, many) - self._offset[rows]
        # Bands are twice as wide as the edit budget and begin at each half, so one holds every match.
        half = self._budget[owner] + 1
        band = diagonal // half
        keys = np.concatenate([owner * (len(data) + 2) + band + 1, owner * (len(data) + 2) + band])
        keys, counts = np.unique(keys, return_counts=True)
        owners = keys // (len(data) + 2)
        full = counts >= self._needed[owners]
        best: dict[tuple[int, int], Leak] = {}
        for fragment, number in zip(owners[full].tolist(), (keys[full] % (len(data) + 2)).tolist(), strict=True):
            item_id, pattern = self.fragments[fragment]
            budget = int(self._budget[fragment])
            begin = max(0, (number - 1) * (budget + 1) - budget)
            width = 2 * (budget + 1) + 2 * budget
            region = data[begin: begin + len(pattern) + width]
            edits = 0 if pattern in region else banded_distance(pattern, region, width)
            if edits <= budget:
                text = int(np.searchsorted(begins, begin + width, side="right")) - 1
                start = max(0, (number - 1) * (budget + 1) + budget - int(begins[text]))
                old = best.get((text, item_id), Leak(first + text, item_id, start, start, edits))
                best[text, item_id] = Leak(first + text, item_id, min(old.start, start), max(old.stop, start + len(pattern)),
                                           min(old.edits, edits))
        yield from best.values()


def _blocks(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes over all benchmark items, each of bounded size."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text")).where("item_id is not null and text is not null").toLocalIterator():
        block.append((row.item_id, row.text.encode()))
        size += len(block[-1][1])
        if size >= BLOCK_BYTES:
            yield BenchmarkIndex(block)
            block, size = [], 0
    if block:
        yield BenchmarkIndex(block)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents hold, whole or in large part.

    Returns ``doc_id``, ``item_id``, ``start`` and ``stop`` (bytes of the plain
    text, to within the edit budget) and ``edits``; one row per document row and
    item. Null and empty texts hold nothing, and benchmark items that are null
    or shorter than ``LEAST_BYTES`` are not looked for.
    """
    schema = "doc_id long, item_id long, start long, stop long, edits long"
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def search(index: BenchmarkIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(index.leaks(utf8_values(batch.column(1))))
                ids = batch.column(0).take(pa.array([leak.text for leak in found], pa.int64()))
                columns = [pa.array([getattr(leak, name) for leak in found], pa.int64()) for name in ("item", "start", "stop", "edits")]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "item_id", "start", "stop", "edits"])

        return slim.mapInArrow(run, schema)

    result = docs.sparkSession.createDataFrame([], schema)
    for index in _blocks(benchmark):
        result = result.union(search(index))
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; all columns are kept."""
    place = docs.columns.index("text")
    for index in _blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[leak.text for leak in index.leaks(utf8_values(batch.column(place)))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
