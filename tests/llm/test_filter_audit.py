from itertools import permutations

from storeroom.llm.filter_audit import filter_interactions, later_copies


def by_hand(docs, labels):
    """The report worked out by applying the filters one after the other, in every order."""
    def fails(name, doc_id, text):
        words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
        if name == "A":
            return len(words) < 200
        if name == "B":
            return 100 * len(set(words)) < 50 * len(words)
        if name == "C":
            return 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text)
        if name == "D":
            return any(c in "#$%&*|" for c in text)
        return any(text == (other or "") and i < doc_id for i, other, _ in docs)

    parts = {}
    for doc_id, text, lang in docs:
        failed = {name for name in "ABCDE" if fails(name, doc_id, text or "")}
        parts.setdefault(lang or "", []).append((doc_id, failed))
    rows = {}
    for part, members in parts.items():
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, start=1):
                removed = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                removed_by[name] += len(removed)
                rows[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in f for _, f in members) - len(removed),
                    sum(f == {name} for _, f in members),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in removed), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in removed)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def test_every_order_equals_filtering_step_by_step(spark, prose):
    long, short = prose(1, 260), prose(2, 20)
    texts = [long, long, long + " #", short, short, None, "", "", "SHOUT " * 300, "same word " * 150, prose(3, 400), prose(4, 200),
             "É" * 50_000, "x y | z", long.upper(), prose(5, 199), long]
    docs = [(7 * i % 101, text, ("en", "fr", None, "")[i % 4]) for i, text in enumerate(texts)]
    labels = {doc_id: (i % 2, int(i % 3 == 0)) for i, (doc_id, _, _) in enumerate(docs) if i % 5}
    table = spark.createDataFrame([(i, t, lang, 1, "x") for i, t, lang in docs], "doc_id long, text string, lang string, bits int, part string")
    known = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1), (5000, 1, 1)], "doc_id long, quality int, toxic int")
    result = filter_interactions(table, known)
    rows = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in result.collect()}
    assert rows == by_hand(docs, labels)
    assert len(rows) == 3 * 120 * 5 == result.count()


def test_copies_are_later_documents_with_equal_text(spark):
    rows = [(5, "a"), (3, "a"), (9, "a"), (4, "A"), (6, None), (7, ""), (8, "b"), (8, "b"), (None, "a"), (10, "a ")]
    assert sorted(r.doc_id for r in later_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == [5, 7, 9]


def test_missing_ids_and_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_interactions(empty, labels).count() == 0
    unnamed = spark.createDataFrame([(None, "a", "en"), (None, "a", "en")], "doc_id long, text string, lang string")
    first = filter_interactions(unnamed, labels).where("filter_order = 'ABCDE'").orderBy("step").collect()
    assert [(r.kept, r.removed) for r in first] == [(0, 2), (0, 0), (0, 0), (0, 0), (0, 0)]
