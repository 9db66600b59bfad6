import random
import re
from collections import Counter

from storeroom.llm import spelling_variants as variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(texts):
    lower = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        rows[word] = (n, len(near))
    result = {}
    for word, (n, n_near) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        result[word] = (forms[word], root, n, n_near, counts.get(forms[word]))
    return result


def corpus():
    draw = random.Random(5)
    words = ["".join(draw.choice("aaabb" + "é" * (i % 3 == 0)) for _ in range(draw.randint(6, 9))) for i in range(160)] + ["Letters", "lettErs", "letterx", "ÀÉÎÕÜß÷×"]
    texts = []
    for word in words:
        texts += [f"{word}, {word}"] * draw.choice((1, 1, 1, 12, 150))
    chain = ["planets"] * 2 + ["planetsa"] * 20 + ["planetsab"] * 200 + ["planetsabc"] * 2000
    long = "q" * 30_000
    return [*texts, " ".join(chain), f"{long} {long} {long}w {long}w", None, "", "1 2 3", "short words only"]


def compare(spark, texts):
    table = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    rows = variants.spelling_variants(table).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == by_hand(texts)
    assert len({r.word for r in rows}) == len(rows)
    return rows


def test_variants_equal_comparing_all_words(spark):
    rows = {r.word: r for r in compare(spark, corpus())}
    assert rows["planets"].root == "planetsabc" and rows["planets"].form == "planetsa"
    assert len(rows) > 100 and max(r.n_near for r in rows.values()) > 3


def test_crowded_halves_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(variants, "BLOCK_WORDS", 4)
    monkeypatch.setattr(variants, "TILE_LETTERS", 500)
    monkeypatch.setattr(variants, "WORDS_HELD", 50)
    compare(spark, corpus())


def test_without_words(spark):
    assert compare(spark, [None, "", "tiny", "longword once"]) == []
    assert variants.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_most_frequent_near_word_is_named_and_ties_go_by_code_point(spark):
    words = [("letterz", 5), ("letteré", 5), ("lettera", 4), ("letter", 5), ("planets", 9)]
    found = variants.near_words(spark.createDataFrame(words, "word string, n long"))
    assert {r.word: (r.n_near, r.form, r.form_n) for r in found.collect()} == {
        "letterz": (3, "letter", 5), "letteré": (3, "letter", 5), "lettera": (3, "letter", 5), "letter": (3, "letterz", 5)}
