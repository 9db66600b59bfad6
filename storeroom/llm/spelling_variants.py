"""Words that are one letter apart, and the spelling that each of them stands for.

Two words differ by one inserted, deleted or replaced letter exactly if their
lengths differ by at most one and their common prefix and common suffix together
reach the longer length less one. So the words agree in all but one quarter of the
longer one, in the letters before it and after it, and it is enough to compare
words that share such a frame.

Words that share a frame make a block: a padded matrix of letters, in which each
word is compared with each other, one column of letters at a time. Blocks of
about equal size are stacked and compared together. A frame that very many words
share makes several blocks, and each two of them are a tile of their own. The
links of a tile leave it as one row per word, not one per pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.llm.batches import ASCII_LOWER, checkpointed, utf8_values

LEAST_LETTERS = 7
LEAST_COUNT = 2
# A variant's form is at least this many times as frequent.
FORM_RATIO = 10
QUARTERS = 4
# Words of one frame that are compared at once; less where they are long, to keep a block within so many bytes.
BLOCK_WORDS = 1024
BLOCK_BYTES = 1 << 22
# Letters that a tile of many small blocks has, about.
TILE_LETTERS = 400_000
# Distinct words that a task counts before it passes them on.
WORDS_HELD = 200_000


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words long and frequent enough.

    A word is a whole run of Latin letters (``A-Z``, ``a-z`` and U+00C0 to U+00FF), with
    only A-Z in lower case. Null texts hold none.
    """
    runs = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in utf8_values(batch.column(0)):
                seen.update(runs.findall(text.translate(ASCII_LOWER).decode()))
                if len(seen) >= WORDS_HELD:
                    yield counted()
                    seen.clear()
        yield counted()

    counts = docs.select("text").mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letters_shared(letters: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each two words of each block.

    ``letters`` has a matrix per column of letters, with a row per block and a place per
    word; shorter words and empty places are padded with zeros. Only the values
    for two different words mean anything.
    """
    equal = np.ones((*letters.shape[1:], letters.shape[2]), dtype=bool)
    shared = np.zeros(equal.shape, dtype=np.uint8 if len(letters) < 256 else np.int32)
    for column in letters:
        equal &= column[:, :, None] == column[:, None, :]
        if not equal.any():
            break
        shared += equal
    return shared


def near_pairs(words: list[bytes], width: np.ndarray, quarter: np.ndarray) -> np.ndarray:
    """Which words of each block are one edit apart; ``width`` and ``quarter`` have a row per block.

    ``words`` has one byte a letter and lists the blocks' words in turn, empty where
    a block has fewer. A pair counts only where both words were dealt for the length of
    the longer one, and by the first quarter outside which they agree. So a pair is
    found once, however many blocks it meets in.
    """
    longest = max(map(len, words))

    def shared(texts: list[bytes]) -> np.ndarray:
        padded = np.array(texts, dtype=f"S{longest}").view(np.uint8).reshape(*width.shape, longest)
        return letters_shared(np.ascontiguousarray(padded.transpose(2, 0, 1)))

    prefix, suffix = shared(words), shared([w[::-1] for w in words])
    length = np.array([len(w) for w in words]).reshape(width.shape)
    dealt = QUARTERS * width + quarter
    near = (prefix.astype(np.int32) + suffix >= width[:, :, None] - 1) & (dealt[:, :, None] == dealt[:, None, :])
    near &= (length == width)[:, :, None] | (length == width)[:, None, :]
    start, end = quarter * width // QUARTERS, (quarter + 1) * width // QUARTERS
    near &= (prefix >= start[:, :, None]) & (suffix >= (width - end)[:, :, None])
    near &= (quarter == 0)[:, :, None] | (suffix < (width - start)[:, :, None])
    near &= (length > 0)[:, :, None] & (length > 0)[:, None, :] & ~np.eye(width.shape[1], dtype=bool)
    return near


def _compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
    """The near words of each word of a tile: how many, and the most frequent one."""
    across = key[1].as_py() != key[2].as_py()
    # A word alone in its frame has nothing to be compared with.
    frame = tile.column("frame").to_numpy()
    _, member, together = np.unique(frame, return_inverse=True, return_counts=True)
    tile = tile.filter(pa.array(together[member] > 1))
    # In each frame the most frequent word comes first, ties in code-point order, so the first hit is the one to name.
    tile = tile.sort_by([("frame", "ascending"), ("n", "descending"), ("word", "ascending")])
    _, starts, sizes = np.unique(tile.column("frame").to_numpy(), return_index=True, return_counts=True)
    words = tile.column("word").to_numpy()
    letters = [word.encode("latin-1") for word in words] + [b""]
    # The last place stands for no word.
    counts, widths, quarters, blocks = (np.append(tile.column(name).to_numpy(), 0) for name in ("n", "width", "quarter", "block"))
    found = []
    for places in 1 << np.arange(1, int(sizes.max(initial=1) - 1).bit_length() + 1):
        chosen = np.flatnonzero((sizes <= places) & (sizes > places // 2))
        chosen = chosen[np.argsort(widths[starts[chosen]], kind="stable")]
        while len(chosen):
            # As many blocks at once as keep both the letters and the pairs within bounds.
            room = np.maximum(widths[starts[chosen]], places) * places * np.arange(1, len(chosen) + 1)
            now, chosen = np.split(chosen, [max(1, int(np.searchsorted(room, BLOCK_BYTES)))])
            member = starts[now][:, None] + np.arange(places)
            member = np.where(np.arange(places) < sizes[now][:, None], member, len(words))
            near = near_pairs([letters[i] for i in member.ravel()], widths[member], quarters[member])
            if across:
                near &= blocks[member][:, :, None] != blocks[member][:, None, :]
            block, own = np.nonzero(near.any(axis=2))
            best = member[block, near[block, own].argmax(axis=1)]
            found.append((member[block, own], near[block, own].sum(axis=1), best))
    own, n_near, best = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.array([], int),) * 3
    return pa.table({"word": pa.array(words[own], pa.string()), "n_near": pa.array(n_near, pa.int64()),
                     "form": pa.array(words[best], pa.string()), "form_n": pa.array(counts[best], pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``word, n`` with near words: how many (``n_near``), and the most frequent (``form``, ``form_n``).

    Ties go to the smallest word in code-point order. Words must be distinct and of
    letters up to U+00FF; those without near words are left out.
    """
    ways = F.array(*[F.struct((F.char_length("word") + more).alias("width"), F.lit(quarter).alias("quarter"))
                     for more in (0, 1) for quarter in range(QUARTERS)])
    start, end = (F.floor((F.col("quarter") + after) * F.col("width") / QUARTERS).cast("int") for after in (0, 1))
    frame = F.xxhash64("width", "quarter", F.left("word", start), F.right("word", F.col("width") - end))
    dealt = words.select("word", "n", F.inline(ways)).withColumn("frame", frame)
    room = F.greatest(F.lit(2), F.least(F.lit(BLOCK_WORDS), F.floor(F.lit(BLOCK_BYTES) / F.max("width"))))
    # As a table, so that Spark can split a frame that very many words share.
    crowded = checkpointed(dealt.groupBy("frame").agg(F.ceil(F.count(F.lit(1)) / room).cast("int").alias("blocks")).where("blocks > 1"))
    placed = dealt.join(crowded, "frame", "left")
    letters = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    tile = F.pmod("frame", F.lit(2 * QUARTERS * letters // TILE_LETTERS + 1))
    alone = placed.where("blocks is null").select("*", tile.alias("tile"), *[F.lit(0).alias(c) for c in ("low", "high", "block")])
    block = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    split = placed.where("blocks is not null").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    split = split.withColumn("tile", F.col("frame")).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    columns = ["tile", "low", "high", "frame", "n", "word", "width", "quarter", "block"]
    # The blocks of a crowded frame count from one, apart from the tiles of all others.
    split = split.withColumn("low", F.col("low") + 1).withColumn("high", F.col("high") + 1)
    tiles = alone.select(columns).union(split.select(columns))
    found = tiles.groupBy("tile", "low", "high").applyInArrow(_compare_tile, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Every word of the corpus that is long and frequent enough, with the spelling it stands for.

    ``form`` is the word's most frequent near word (``form_n``: its occurrences), if that is
    ``FORM_RATIO`` times as frequent as the word (``n``), else null; ``n_near`` counts all near words.
    ``root`` is where the forms lead in the end: the word itself if it has none.
    """
    words = checkpointed(count_words(docs, least_letters, least_count))
    stands = F.col("form_n") >= FORM_RATIO * F.col("n")
    named = checkpointed(words.join(near_words(words), "word", "left").select(
        "word", F.when(stands, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(stands, F.col("form_n")).alias("form_n")))
    # Each pass doubles the way followed, and counts grow tenfold with each form, so few passes are needed.
    roots = named.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = checkpointed(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        roots = moved.select("word", "root")
        if moved.where("further is not null").isEmpty():
            break
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
