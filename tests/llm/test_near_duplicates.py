import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from storeroom.llm import simhash as simhash_search
from storeroom.llm.components import connected_components
from storeroom.llm.simhash import fingerprint_links, first_of_each_group, near_duplicate_groups, simhash


def by_hand(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = "".join(" " if c in " \t\n\v\f\r" else c for c in lower).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(marks, max_bits):
    root = {i: i for i, _ in marks}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in marks:
        for j, b in marks:
            if i < j and (a ^ b).bit_count() <= max_bits:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i, _ in marks}


def test_fingerprint_follows_its_definition(prose):
    for text in ("", " \n", "One", "a b c", "É A  b\u00a0c\td e", prose(1, 4), prose(2, 300), "same " * 50):
        assert simhash(text.encode()) == by_hand(text)


def test_groups_equal_brute_force(documents, prose):
    rows = []
    for i in range(40):
        text = prose(i % 14, 900)
        words = text.split()
        for _ in range(i // 14):
            words[random.Random(i).randrange(len(words))] = f"edit{i}"
        rows.append((i * 3, " ".join(words), "s"))
    rows += [(500, None, "s"), (501, "", None), (502, "\n", "s"), (503, "word", "s"), (504, "WORD", "s"), (505, "long " * 30_000, "s")]
    found = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in near_duplicate_groups(documents(rows)).collect()}
    marks = [(i, by_hand(t or "")) for i, t, _ in rows]
    expected = components(marks, 4)
    assert found == {i: (mark, expected[i]) for i, mark in marks}
    assert len(set(expected.values())) < len(rows) - 10
    kept = first_of_each_group(documents(rows + rows[:2] + [(None, "x", "s")]))
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == sorted({*expected.values(), -1})
    assert kept.columns == documents(rows).columns


def test_cells_are_not_broadcast(spark):
    # A table of 20,000 fingerprints is small; its 35 cells per fingerprint are not.
    marks = spark.range(20_000).selectExpr("id as node", "xxhash64(id) as fingerprint")
    plan = fingerprint_links(marks)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def linked_groups(spark, marks):
    """The groups that the links make of these fingerprints, each named by its smallest one."""
    table = spark.createDataFrame([(m, m) for m in marks], "node long, fingerprint long")
    found = {r.node: r.component for r in connected_components(fingerprint_links(table)).collect()}
    return {m: found.get(m, m) for m in marks}


def near_marks():
    """Fingerprints in groups of up to 40, each up to four bits from another one of its group."""
    draw = random.Random(8)
    marks = {0, -1}
    for size in [2] * 40 + [5] * 10 + [40]:
        group = [draw.getrandbits(64) - 2 ** 63]
        while len(group) < size:
            changed = sum(1 << bit for bit in draw.sample(range(64), draw.choice((1, 4, 4, 5))))
            group.append(draw.choice(group) ^ (changed - (changed >> 63 << 64)))
        marks.update(group)
    return sorted(marks)


def test_links_join_all_fingerprints_within_reach(spark, monkeypatch):
    marks = near_marks()
    expected = components([(m, m % 2 ** 64) for m in marks], 4)
    assert 50 < len(set(expected.values())) < len(marks) - 50
    assert linked_groups(spark, marks) == expected
    # Cells that share one number are only compared in vain.
    monkeypatch.setattr(simhash_search, "_cells", lambda *_: F.array(F.lit(1)))
    assert linked_groups(spark, marks) == expected


def test_cells_are_shuffled_as_small_numbers(spark):
    cells = spark.range(1).select(F.explode(simhash_search._cells(F.col("id"), 7, simhash_search._all_grids(7))).alias("cell"))
    assert cells.schema["cell"].dataType.simpleString() == "int" and cells.count() == 35


def test_chains_come_from_few_grids():
    for groups in range(3, 10):
        grids = simhash_search._spread_grids(groups)
        pairs = [pair for grid in grids for pair in combinations(grid, 2)]
        assert grids and len(pairs) == len(set(pairs))
    # Each two of the seven groups of the default lie together in one grid.
    assert len(simhash_search._spread_grids(7)) == 7


def test_no_documents(documents):
    assert near_duplicate_groups(documents([])).count() == 0


def test_components_of_random_links(spark):
    draw = random.Random(5)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(400 + i, 401 + i) for i in range(50)]
    links += [(None, 3), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    reach = {n: n for link in real for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in real:
            low = min(reach[a], reach[b])
            changed |= reach[a] != low or reach[b] != low
            reach[a] = reach[b] = low
    assert found == reach
