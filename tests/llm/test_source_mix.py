import itertools
import random

import pytest

from storeroom.llm.source_mix import closest_subset, mix_sources, mixed_documents, shared_targets


def test_knapsack_equals_brute_force():
    draw = random.Random(4)
    for _ in range(300):
        sizes = draw.sample(range(1, 30), draw.randint(1, 4))
        counts = [draw.randint(1, 6) for _ in sizes]
        budget = draw.randint(1, 150)
        taken = closest_subset(sizes, counts, budget)
        sums = (sum(s * n for s, n in zip(sizes, choice)) for choice in itertools.product(*(range(c + 1) for c in counts)))
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        assert sum(s * t for s, t in zip(sizes, taken)) == max(s for s in sums if s <= budget)


def test_excess_is_shared_again():
    assert shared_targets([100, 1000, 1000], [3, 1, 2], 3150) == pytest.approx([200, 2950 / 3, 5900 / 3])
    assert shared_targets([], [], 0) == []
    assert shared_targets([0, 10], [3, 1], 15) == pytest.approx([0, 15])


def test_mix_meets_targets(documents, prose):
    rows = [(i, prose(i, 5 + i % 40), ["b", "a", "é", None, "Z"][i % 5 if i % 3 else 0]) for i in range(400)]
    rows += [(1000 + i, "same size here", "b") for i in range(300)] + [(2000, None, "a"), (2001, "", "a"), (2002, " ", "empty")]
    found = {r.doc_id: r for r in mix_sources(documents(rows)).collect()}
    assert len(found) == len(rows)
    names = ["Z", "a", "b", "empty", "é", None]
    sizes = [sum(len((t or "").split()) for _, t, s in rows if s == name) for name in names]
    targets = shared_targets(sizes, [3, 1, 2, 3, 1, 2], 1.5 * sum(sizes))
    for name, size, target in zip(names, sizes, targets):
        own = [found[i] for i, _, s in rows if s == name]
        assert {(r.source_size, r.target) for r in own} == {(size, target)}
        assert all(0 <= r.times <= 2 for r in own)
        assert abs(sum(r.size * r.times for r in own) - target) <= 1
    again = {r.doc_id: r for r in mix_sources(documents(rows[::-1]).repartition(5)).collect()}
    assert again == found


def test_mixed_documents_repeat_rows(documents, prose):
    docs = documents([(i, prose(i, 20), "ab"[i % 2]) for i in range(30)] + [(None, "x", "a")])
    times = {r.doc_id: r.times for r in mix_sources(docs).where("doc_id is not null").collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = [r.doc_id for r in mixed.collect()]
    assert {i: found.count(i) for i in times} == times and found.count(None) == 1


def test_no_documents(documents):
    assert mix_sources(documents([])).count() == 0
