import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from storeroom.llm import wavelet_shards
from storeroom.llm.batches import new_folder
from storeroom.llm.wavelet_shards import SHARD_SCHEMA, WaveletMatrix, WordEncoder, read_documents, write_shards


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_wavelet_matrix_answers_like_the_plain_ids():
    draw = np.random.default_rng(2)
    for size in (1, 511, 512, 513, 3000):
        ids = draw.choice([0, 2, 7, 198, 50256, 65535], size=size).astype(np.uint16)
        matrix = WaveletMatrix.of(ids)
        assert (matrix.tokens() == ids).all()
        for place in draw.integers(size, size=20).tolist():
            token = int(ids[place])
            before = int((ids[:place] == token).sum())
            assert matrix.token(place) == token
            assert matrix.count(token, place) == before
            assert matrix.occurrence(token, before) == place
        assert matrix.count(3) == 0
        with pytest.raises(IndexError):
            matrix.occurrence(3, 0)


def test_round_trip_of_odd_texts(spark, documents, vocabulary, prose, monkeypatch):
    monkeypatch.setattr(wavelet_shards, "SHARD_TOKENS", 500)
    texts = [None, "", " ", "\n\n a  b   c\n d\te", "it's  he'll <|endoftext|> !\x1c !!", "é\u0085ü\u2003 x\u3000y", "9 9a\n", "a \n\n  b",
             "same", "same", prose(3, 4000), "x" * 50_000]
    rows = [(i * 7 - 20, text, "s") for i, text in enumerate(texts)] + [(None, "no id", "s"), (1, "one id", "s"), (1, "one id", "s")]
    folder = new_folder(spark)
    write_shards(documents(rows).repartition(3), folder, vocabulary)
    found = read_documents(spark, folder).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    start = 0
    for row, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(folder).collect()
    assert len(shards) > 1 and sum(s.n_tokens for s in shards) == start


def test_random_texts_have_the_ids_of_the_tokenizer(vocabulary):
    draw = random.Random(5)
    parts = ["a", "B", "\u00e9", "\u00e0", "9", ".", "'", "'s", "'ll", " ", "  ", " ", " the", " and", "\n", "\r\n", "\t", "\u00a0", "\u3000", "\u2003",
             "\u0085", "\x1c", "\x00", "\u6f22", "\u00df", "<|endoftext|>", "<", "-", "\U0001f600", "\u0301", "\u01c6", "\u00aa", "\u0663", "\u200b"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(14))) for _ in range(20_000)]
    tokenizer = Tokenizer.from_file(vocabulary)
    found = WordEncoder(Path(vocabulary).read_text(encoding="utf-8")).encode(pa.array([None, *texts]).slice(1))
    for text, ids in zip(texts, found, strict=True):
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2], repr(text)


def test_no_documents(spark, documents, vocabulary):
    folder = new_folder(spark)
    write_shards(documents([]), folder, vocabulary)
    assert read_documents(spark, folder).count() == 0
