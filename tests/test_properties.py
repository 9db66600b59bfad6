"""Column functions against plain-Python statements of the same rules, on random input."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storeroom.functions import minutes_between, normalized_order_status, parse_mixed_date

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def expected_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    for shape, order in (
        (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", "mdy2"),
        (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "mdy4"),
        (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", "ymd"),
    ):
        m = re.fullmatch(shape, t)
        if not m:
            continue
        a, b, c = (int(g) for g in m.groups())
        if order == "mdy2":
            month, day, year = a, b, (1900 + c if c >= 70 else 2000 + c)
        elif order == "mdy4":
            month, day, year = a, b, c
        else:
            year, month, day = a, b, c
        try:
            return dt.date(year, month, day)
        except ValueError:
            return None
    return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=5)
pad = st.sampled_from(["", " ", "  ", "\t"])
sep = st.sampled_from(["/", "-", ".", " "])
date_text = st.one_of(
    st.builds(lambda p, a, s1, b, s2, c, q: f"{p}{a}{s1}{b}{s2}{c}{q}", pad, digits, sep, digits, sep, digits, pad),
    st.text(max_size=12),
    st.none(),
)


@SETTINGS
@given(st.lists(date_text, min_size=1, max_size=60))
def test_dates_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_mixed_date("t")).collect()]
    assert got == [expected_date(t) for t in texts]


def floor_minute(value):
    return value.replace(second=0, microsecond=0)


moments = st.one_of(
    st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)),
    st.none(),
)


@SETTINGS
@given(st.lists(st.tuples(moments, moments), min_size=1, max_size=60))
def test_minutes_are_minute_boundaries_crossed(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(minutes_between("a", "b")).collect()]
    expected = [
        None if a is None or b is None else int((floor_minute(b) - floor_minute(a)).total_seconds() // 60)
        for a, b in pairs
    ]
    assert got == expected


def expected_label(status):
    if status is None:
        return "Unknown"
    low = status.lower()
    if any(re.fullmatch(p, low, flags=re.DOTALL) for p in ("ordered", "order.created")):
        return "Ordered"
    if low in ("shipped", "sent"):
        return "Shipped"
    if low in ("pending", "waiting", "processing", "payment_pending"):
        return "Pending"
    if status in ("canceled", "cancelled"):
        return "Canceled"
    if status == "delivered":
        return "Delivered"
    return "Unknown"


words = ["ordered", "order_created", "order created", "ordercreated", "shipped", "sent", "pending", "waiting",
         "processing", "payment_pending", "payment-pending", "canceled", "cancelled", "delivered", "returned"]


@st.composite
def statuses(draw):
    word = draw(st.sampled_from(words))
    flips = draw(st.lists(st.booleans(), min_size=len(word), max_size=len(word)))
    cased = "".join(ch.upper() if flip else ch for ch, flip in zip(word, flips))
    return draw(st.sampled_from(["", " "])) + cased + draw(st.sampled_from(["", " "]))


@SETTINGS
@given(st.lists(st.one_of(statuses(), st.none(), st.text(max_size=8)), min_size=1, max_size=60))
def test_status_labels_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(normalized_order_status("s")).collect()]
    assert got == [expected_label(v) for v in values]


keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))


@SETTINGS
@given(
    st.lists(st.tuples(keys, st.integers(0, 3)), max_size=40),
    st.lists(st.tuples(keys, st.integers(0, 3)), max_size=40),
)
def test_keep_all_left_join_is_a_left_join(spark, left_rows, right_rows):
    from collections import Counter

    from storeroom.operators.joins import keep_all_left_join, rows_without_match

    left = spark.createDataFrame(left_rows, "k bigint, lv int")
    right = spark.createDataFrame(right_rows, "rk bigint, rv int")
    ours = Counter(tuple(r) for r in keep_all_left_join(left, right, "k", "rk").collect())
    plain = Counter(tuple(r) for r in left.join(right, left["k"] == right["rk"], "left").collect())
    assert ours == plain

    right_keys = {k for k, _ in right_rows if k is not None}
    expected = Counter(row for row in left_rows if row[0] is None or row[0] not in right_keys)
    assert Counter(tuple(r) for r in rows_without_match(left, right, "k", "rk").collect()) == expected


small_times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2024, 12, 1), max_value=dt.datetime(2025, 2, 1)),
)
order_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 8)), st.one_of(st.none(), st.integers(1, 3)), small_times,
              st.sampled_from(["sent", "delivered", None])),
    max_size=25,
)
delivery_rows = st.lists(
    st.tuples(st.integers(1, 99), st.one_of(st.none(), st.integers(1, 9)),
              st.sampled_from(["delivered", "delivered", "DELIVERED", "failed", None]), small_times, small_times),
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(order_rows, delivery_rows)
def test_fan_out_free_results_equal_results_over_mart_rows(spark, orders, deliveries):
    from support import rows_of

    from storeroom.plans import marts, staging

    raw_orders = spark.createDataFrame(
        [(i, c, t, s, None) for i, c, t, s in orders],
        "id bigint, customer_id bigint, created_at timestamp_ntz, status string, total_amount decimal(12,2)",
    )
    raw_deliveries = spark.createDataFrame(
        deliveries, "id bigint, order_id bigint, status string, picked_up_at timestamp_ntz, delivered_at timestamp_ntz"
    )
    staged_orders, staged_deliveries = staging.stage_orders(raw_orders), staging.stage_deliveries(raw_deliveries)
    by_rows = marts.customer_metrics(marts.orders_mart(staged_orders, staged_deliveries), as_of="2025-01-15")
    by_sums = marts.customer_metrics_from_orders(staged_orders, staged_deliveries, as_of="2025-01-15")
    assert rows_of(by_sums) == rows_of(by_rows)

    from storeroom.operators.checks import check_unique, rule_failures
    from storeroom.plans import quality

    mart = marts.orders_mart(staged_orders, staged_deliveries)
    assert rows_of(quality.orders_mart_checks_from_staged(staged_orders, staged_deliveries)) == rows_of(
        rule_failures(mart, quality.ORDERS_MART_RULES)
    )
    assert rows_of(quality.orders_mart_repeated_ids(staged_orders, staged_deliveries)) == rows_of(
        check_unique(mart, "order_id")
    )
