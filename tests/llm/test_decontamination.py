import random

from storeroom.llm import decontamination
from storeroom.llm.decontamination import banded_distance, find_leaks, without_leaks


def edited(text, edits, seed):
    draw, letters = random.Random(seed), list(text)
    for _ in range(edits):
        place = draw.randrange(len(letters))
        letters[place: place + draw.randrange(2)] = draw.choice(["", "x", "yz"])
    return "".join(letters)


def test_finds_changed_passages_and_nothing_else(documents, spark, prose, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 900)
    items = [(i, prose(100 + i, 12 + 3 * i)) for i in range(12)]
    benchmark = spark.createDataFrame([*items, (50, None), (51, ""), (52, "too short"), (None, prose(1, 50))], "item_id long, text string")
    rows = [(i, prose(i, 200), "s") for i in range(30)]
    leaky = [(100 + i, f"{prose(i, 90)}\n{edited(text.upper() if i % 2 else text, i % 4, i)}  {prose(i + 50, 40 * i)}", "s") for i, text in items]
    rows += [*leaky, leaky[0], (200, None, "s"), (201, "", "s"), (202, items[11][1], None), (203, "long " * 100_000 + items[5][1], "s")]
    found = find_leaks(documents(rows), benchmark)
    expected = {(100 + i, i) for i, _ in items} | {(202, 11), (203, 5)}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert found.where("doc_id = 100").count() == 2
    clean = without_leaks(documents(rows), benchmark)
    assert clean.columns == documents(rows).columns
    assert sorted(r.doc_id for r in clean.collect()) == [*range(30), 200, 201]
    assert find_leaks(documents([]), benchmark).count() == find_leaks(documents(rows), benchmark.limit(0)).count() == 0


def test_banded_distance():
    assert banded_distance(b"kitten", b"..sitting.", 6) == 2
    assert banded_distance(b"abc", b"xxabcxx", 5) == 0
    assert banded_distance(b"abc", b"", 3) == 3
