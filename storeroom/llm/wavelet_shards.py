"""Token ids in compressed, searchable shards.

A shard is one row of a Parquet table and holds the token ids of consecutive
documents as a wavelet matrix: one bit plane per bit of an id, from the highest
down. Behind each plane the ids are parted by that bit, zeros first, both sides
in their order. With a count of ones every ``BLOCK_BITS`` bits, a single token,
the number of times an id occurs before a position and the place of its n-th
occurrence are each found from one probe per plane, without unpacking the ids.

Columns of a shard: ``first_doc`` and ``part`` (its place in the order),
``doc_ids``, ``lengths`` (tokens per document, end id included), ``n_tokens``,
``planes`` (packed bits), ``zeros`` (zero bits per plane) and ``ranks`` (ones
before each block, little-endian unsigned 32-bit).
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from storeroom.llm.batches import kept_in_worker, map_batches

END_ID = 2
ID_BITS = 16
BLOCK_BITS = 512
# A shard is closed once it holds this many tokens; a longer document has one of its own.
SHARD_TOKENS = 1 << 21
# Encoded pieces of text kept per Python worker; the memory is emptied when it is full.
REMEMBERED_WORDS = 1_000_000
# Texts encoded in one go.
ENCODED_TOGETHER = 4096

SHARD_SCHEMA = ("first_doc long, part int, doc_ids array<long>, lengths array<long>, n_tokens long, "
                "planes array<binary>, zeros array<long>, ranks array<binary>")
_ARROW_SCHEMA = pa.schema([
    ("first_doc", pa.int64()), ("part", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("n_tokens", pa.int64()), ("planes", pa.list_(pa.binary())), ("zeros", pa.list_(pa.int64())), ("ranks", pa.list_(pa.binary()))])

# White space by Unicode's White_Space property, as the vocabulary's word splitting has it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
# Latin letters and digits end a token where one of these marks follows. Apostrophes are not among them: they begin contractions.
_MARKS = r"!-&(-/:-@\[-`{-~"
_WORDS = re.compile(rf"\n(?![{_SPACE}])|[{_SPACE}]*(?:[0-9{_LETTERS}]++(?=[{_MARKS}])|[^{_SPACE}]+)|[{_SPACE}]+")
_ONE_WORD = re.compile(f" ?[{_LETTERS}]+")
# The last byte but one of every white space character beyond ASCII.
_WIDE_SPACE = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xC2))


def pieces_of(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the pieces of UTF-8 ``data`` begin that are encoded apart, and the end of the last.

    A piece begins with each text, of which ``ends`` holds the places, and at each space that follows another character.
    """
    begins = np.zeros(len(data) + 1, dtype=bool)
    before = data[:-1]
    np.logical_and(data[1:] == 0x20, before > 0x20, out=begins[1:-1])
    wide = np.flatnonzero(begins[2:-1] & (before[1:] >= 0x80)) + 2
    begins[wide[_WIDE_SPACE[data[wide - 2]]]] = False
    begins[ends] = True
    return np.flatnonzero(begins)


def _names_of_bytes() -> dict[int, str]:
    """How a byte-level vocabulary writes the space and each Latin letter."""
    naming = ByteLevel(add_prefix_space=False, use_regex=False)
    return {ord(c): naming.pre_tokenize_str(c)[0][0] for c in map(chr, range(0x20, 0x250)) if c == " " or _ONE_WORD.fullmatch(c)}


class WordEncoder:
    """Encodes texts piece by piece, and each distinct piece once.

    Byte-level BPE never merges across the start of white space that follows
    other characters, nor from letters to punctuation, so the ids of a text are
    those of its pieces in a row, and those of a piece are those of its words.
    """

    def __init__(self, vocabulary: str) -> None:
        """``vocabulary`` is the content of a tokenizer's JSON file."""
        self._tokenizer = Tokenizer.from_str(vocabulary)
        if self._tokenizer.get_vocab_size() > 1 << ID_BITS:
            raise ValueError(f"token ids must fit {ID_BITS} bits")
        self._names = _names_of_bytes()
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, with the end id; null counts as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[ends[0]: ends[-1]]
        starts = pieces_of(data, ends - ends[0]) + ends[0]
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), texts.buffers()[2])
        distinct = pieces.dictionary_encode()
        packed = self._ids_of(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        # Copy the ids of each piece to its place in the row of all pieces.
        sizes = np.array([len(p) // 2 for p in packed], dtype=np.int64)
        chosen = distinct.indices.to_numpy()
        lengths = sizes[chosen]
        stops = np.concatenate(([0], np.cumsum(lengths)))
        places = np.repeat((np.cumsum(sizes) - sizes)[chosen] - stops[:-1], lengths)
        places += np.arange(len(places))
        ids = np.frombuffer(b"".join(packed), dtype="<u2").take(places)
        cuts = stops[np.searchsorted(starts, ends)]
        return [np.append(ids[a:b], np.uint16(END_ID)) for a, b in pairwise(cuts.tolist())]

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        """The packed ids of each piece."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        known = self._known
        packed = list(map(known.get, pieces))
        new = [piece for piece, ids in zip(pieces, packed, strict=True) if ids is None]
        letters = set(filter(_ONE_WORD.fullmatch, new))
        split = [(piece, _WORDS.findall(piece)) for piece in new if piece not in letters]
        words = {word for _, words in split for word in words} - known.keys() - letters
        part = set(filter(_ONE_WORD.fullmatch, words))
        self._learn([*letters, *part], words - part)
        known.update([(piece, b"".join([known[word] for word in words])) for piece, words in split])
        return [known[piece] if ids is None else ids for piece, ids in zip(pieces, packed, strict=True)]

    def _learn(self, letters: list[str], others: set[str]) -> None:
        """Encode new words; those of letters alone are not split further, so they go straight to the merges."""
        merge = self._tokenizer.model.tokenize
        for word, named in zip(letters, "\n".join(letters).translate(self._names).split("\n"), strict=False):
            self._known[word] = array("H", [token.id for token in merge(named)]).tobytes()
        for word in others:
            self._known[word] = array("H", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()


class WaveletMatrix:
    """Token access, counting and occurrence lookup over packed bit planes."""

    def __init__(self, n: int, planes: list[bytes], zeros: list[int], ranks: list[bytes]) -> None:
        self.n, self.planes, self.zeros, self.ranks = n, planes, zeros, ranks

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, zeros, ranks = [], [], []
        for level in range(ID_BITS - 1, -1, -1):
            bits = ids & np.uint16(1 << level) != 0
            packed = np.packbits(bits, bitorder="little")
            blocks = np.zeros((-(-len(ids) // BLOCK_BITS), BLOCK_BITS // 8), dtype=np.uint8)
            blocks.reshape(-1)[: len(packed)] = np.bitwise_count(packed)
            counts = np.concatenate(([0], np.cumsum(blocks.sum(axis=1, dtype=np.int64))))
            planes.append(packed.tobytes())
            ranks.append(counts.astype("<u4").tobytes())
            zeros.append(len(ids) - int(counts[-1]))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(len(ids), planes, zeros, ranks)

    @cached_property
    def _counts(self) -> list[np.ndarray]:
        return [np.frombuffer(r, dtype="<u4") for r in self.ranks]

    def _ones(self, plane: int, position: int) -> int:
        """Ones before ``position``."""
        block = position // BLOCK_BITS
        start = block * BLOCK_BITS
        bits = int.from_bytes(self.planes[plane][start // 8: (position + 7) // 8], "little")
        return int(self._counts[plane][block]) + (bits & ((1 << (position - start)) - 1)).bit_count()

    def token(self, position: int) -> int:
        """The id at ``position``."""
        value = 0
        for plane in range(ID_BITS):
            bit = self.planes[plane][position // 8] >> position % 8 & 1
            ones = self._ones(plane, position)
            position = self.zeros[plane] + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``stop`` lie behind the last plane."""
        low = 0
        for plane in range(ID_BITS):
            a, b = self._ones(plane, low), self._ones(plane, stop)
            one = token >> (ID_BITS - 1 - plane) & 1
            low, stop = (self.zeros[plane] + a, self.zeros[plane] + b) if one else (low - a, stop - b)
        return low, stop

    def count(self, token: int, stop: int | None = None) -> int:
        """How often ``token`` occurs before ``stop``, or at all."""
        low, high = self._range(token, self.n if stop is None else stop)
        return high - low

    def occurrence(self, token: int, number: int) -> int:
        """The position of occurrence ``number`` (from 0) of ``token``."""
        low, high = self._range(token, self.n)
        if not 0 <= number < high - low:
            raise IndexError(f"token {token} has {high - low} occurrences")
        position = low + number
        for plane in range(ID_BITS - 1, -1, -1):
            one = position >= self.zeros[plane]
            position = self._select(plane, position - self.zeros[plane] if one else position, one)
        return position

    def _select(self, plane: int, number: int, one: bool) -> int:
        """The position of bit ``number`` (from 0) of the given kind."""
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(plane, middle + 1)
            if (ones if one else middle + 1 - ones) > number:
                high = middle
            else:
                low = middle + 1
        return low

    def tokens(self) -> np.ndarray:
        """All ids, in order."""
        ids = np.zeros(self.n, dtype=np.uint16)
        for plane in range(ID_BITS - 1, -1, -1):
            bits = np.unpackbits(np.frombuffer(self.planes[plane], dtype=np.uint8), count=self.n, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~bits)] = ids[: self.zeros[plane]]
            above[np.flatnonzero(bits)] = ids[self.zeros[plane]:] | np.uint16(1 << (ID_BITS - 1 - plane))
            ids = above
        return ids


def _shard(part: int, doc_ids: list, encoded: list[np.ndarray]) -> dict:
    matrix = WaveletMatrix.of(np.concatenate(encoded))
    return {"first_doc": doc_ids[0], "part": part, "doc_ids": doc_ids, "lengths": [len(e) for e in encoded],
            "n_tokens": matrix.n, "planes": matrix.planes, "zeros": matrix.zeros, "ranks": matrix.ranks}


def write_shards(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode all ``docs`` and write their shards to the new folder ``path``.

    Documents lie in ascending order of ``doc_id``, a null id first; rows with
    the same id are ordered by text. A null text counts as empty and holds the
    end id alone. No documents give an empty table.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(("tokens", vocabulary), lambda: WordEncoder(vocabulary))
        doc_ids, encoded, size, part = [], [], 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, ENCODED_TOGETHER):
                some = batch.slice(start, ENCODED_TOGETHER)
                for doc_id, tokens in zip(some.column(0).to_pylist(), encoder.encode(some.column(1)), strict=True):
                    doc_ids.append(doc_id)
                    encoded.append(tokens)
                    size += len(tokens)
                    if size >= SHARD_TOKENS:
                        yield pa.RecordBatch.from_pylist([_shard(part, doc_ids, encoded)], _ARROW_SCHEMA)
                        doc_ids, encoded, size, part = [], [], 0, part + 1
        if doc_ids:
            yield pa.RecordBatch.from_pylist([_shard(part, doc_ids, encoded)], _ARROW_SCHEMA)

    # Executors get the vocabulary itself, since they may not see the file.
    vocabulary = Path(tokenizer_file).read_text(encoding="utf-8")
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(run, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Unpack the shards of ``path``: one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32`` of its ids as little-endian unsigned
    32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One small row per shard; the running total needs them in one order.
    offsets = shards.select("first_doc", "part", (F.coalesce(F.sum("n_tokens").over(
        Window.orderBy(F.col("first_doc").asc_nulls_first(), "part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).alias("offset"))
    keyed = lambda df: df.withColumn("shard", F.struct(F.coalesce("first_doc", F.lit(0)), F.col("first_doc").isNull(), "part"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for row in batch.to_pylist():
            ids = WaveletMatrix(row["n_tokens"], row["planes"], row["zeros"], row["ranks"]).tokens().astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
            out.append(pa.RecordBatch.from_arrays(
                [pa.array([row["first_doc"]] * len(sums), pa.int64()), pa.array([row["part"]] * len(sums), pa.int32()),
                 pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                 pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                ["first_doc", "part", "doc_id", "place", "n_tokens", "ids_crc32"]))
        return pa.Table.from_batches(out).combine_chunks().to_batches()[0]

    found = map_batches(shards, run, "first_doc long, part int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return keyed(found).join(keyed(offsets).select("shard", "offset"), "shard").select(
        "doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
