"""Matching by typing errors equals comparing all pairs, on invented names and addresses."""

import random

from storeroom.operators.groups import linked_groups
from storeroom.operators.near_texts import near_text_links, near_texts
from storeroom.plans.identities import link_customer_accounts, match_survey_emails


def one_error(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_texts_equal_all_pairs(spark):
    draw = random.Random(2)
    texts = sorted({"".join(draw.choice("abé@😀") for _ in range(draw.randint(0, 5))) for _ in range(250)})
    rows = [(t, i % 3 if i % 10 else None) for i, t in enumerate(texts)] + [(None, 1)]
    table = spark.createDataFrame(rows, "text string, kind int")
    pairs = {(a, b) for a in texts for b in texts if one_error(a, b)}
    assert {(r.text, r.near_text) for r in near_texts(table, table, "text").collect()} == pairs
    kinds = dict(rows)
    found = [(r.text, r.near_text) for r in near_texts(table, table, "text", ["kind"]).collect()]
    assert sorted(found) == sorted(p for p in pairs if kinds[p[0]] is not None and kinds[p[0]] == kinds[p[1]])


def test_near_text_links_join_what_all_pairs_join(spark):
    draw = random.Random(6)
    texts = sorted({"".join(draw.choice("abcdé@😀") for _ in range(draw.randint(0, 6))) for _ in range(300)} | {"swap", "sawp", "xxyyzz", "xyxyzz"})
    rows = [(i, t, i % 3 if i % 10 else None) for i, t in enumerate(texts)] + [(900 + i, f"user{chr(0x4e00 + i)}@x.example", 1) for i in range(60)]
    links = {(r.one, r.other) for r in near_text_links(spark.createDataFrame(rows, "id long, text string, kind int"), "text", ["kind"], "id").collect()}
    near = [(a, b) for a, s, k in rows for b, t, other in rows if a < b and k is not None and k == other and one_error(s, t)]

    def groups(pairs):
        least = {i: i for i, _, _ in rows}
        for _ in rows:
            for a, b in pairs:
                least[a] = least[b] = min(least[a], least[b])
        return least

    assert groups(links) == groups(near) and len(set(groups(near).values())) > 20
    # The 60 made-up addresses are 1,770 pairs, but need few links.
    assert sum(one >= 900 for one, _ in links) == 59


def test_groups_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(7, 300), (300, 5), (None, 5), (9, 9)]
    groups = {r.node: r.group for r in linked_groups(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert groups == dict.fromkeys(range(100, 161), 100) | {5: 5, 7: 5, 300: 5, 9: 9}


def test_ambiguous_addresses_belong_to_nobody(spark):
    customers = spark.createDataFrame([(1, " Ann@x.example "), (2, "ann@x.example"), (3, "bob@x.example"), (4, "rob@x.example"), (5, " "), (6, None)], "id long, email string")
    answers = spark.createDataFrame([("ANN@x.example",), ("naan@x.example",), ("anm@x.example",), ("anm@x.example",), ("cob@x.example",), ("bob@x.example",), (" ",), (None,)],
                                    "customer_email string")
    assert sorted(map(tuple, match_survey_emails(customers, answers).collect())) == [
        ("ANN@x.example", 1, 0), ("ANN@x.example", 2, 0), ("anm@x.example", 1, 1), ("anm@x.example", 2, 1), ("bob@x.example", 3, 0)]


def test_accounts_link_through_others(spark):
    rows = [(10, "Ann", "Lee", "ann@x.example"), (11, "ann ", "LEE", "anm@x.example"), (12, "Ann", "Lee", "amm@x.example"), (9, "Bo", None, "AMM@x.example"),
            (13, "Cy", "Lee", "anq@x.example"), (14, "Ann", "Lee", None), (15, None, None, " "), (8, "Ann", "Lee", "zed@x.example")]
    result = link_customer_accounts(spark.createDataFrame(rows, "id long, first_name string, last_name string, email string"))
    assert {r.customer_id: (r.person_id, r.count_accounts) for r in result.collect()} == {
        9: (9, 4), 10: (9, 4), 11: (9, 4), 12: (9, 4), 13: (13, 1), 14: (14, 1), 15: (15, 1), 8: (8, 1)}
