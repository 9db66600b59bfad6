import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from storeroom.plans.assignments import assign_payments, free_payments, unpaid_orders

START = dt.datetime(2024, 1, 1)


def one_after_the_other(payments, orders):
    """Assign the closest pair, then the closest of what is left, and so on."""
    pairs = sorted((paid - placed, o, p) for p, a, paid in payments for o, total, placed in orders
                   if total == a and a > 0 and placed and placed <= paid <= placed + dt.timedelta(days=30))
    taken, result = set(), {}
    for _, order, payment in pairs:
        if ("o", order) not in taken and ("p", payment) not in taken:
            taken |= {("o", order), ("p", payment)}
            result[payment] = order
    return result


@pytest.mark.parametrize("seed", range(3))
def test_brackets_equal_assigning_one_after_the_other(spark, seed):
    draw = random.Random(seed)

    def moment():
        return START + dt.timedelta(days=draw.randint(0, 90), hours=draw.choice((0, 0, 5, 12)))

    amounts = [Decimal("10.00"), Decimal("10.00"), Decimal("12.50"), Decimal("-3.00"), None]
    orders = [(i, draw.choice(amounts), moment() if i % 20 else None) for i in range(1, 150)]
    payments = [(f"pmt_{i}", draw.choice(amounts[:3]), moment()) for i in range(120)]
    result = assign_payments(
        spark.createDataFrame(payments, "payment_id string, amount decimal(12,2), paid_at timestamp_ntz"),
        spark.createDataFrame(orders, "order_id long, amount decimal(12,2), ordered_at timestamp_ntz")).collect()
    expected = one_after_the_other([p for p in payments], [o for o in orders if o[1] is not None])
    assert {r.payment_id: r.order_id for r in result} == expected and len(result) == len(expected) > 50


def test_over_raw_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw_orders, raw_payments = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("orders_us", "payments"))
    payments, orders = free_payments(raw_payments), unpaid_orders(raw_orders, raw_payments)
    result = assign_payments(payments, orders)
    assert dict(result.dtypes)["amount"] == "decimal(12,2)"
    expected = one_after_the_other(list(map(tuple, payments.collect())), [tuple(o) for o in orders.collect() if o.amount is not None])
    assert {r.payment_id: r.order_id for r in result.collect()} == expected
    repeated = assign_payments(free_payments(raw_payments.union(raw_payments)), unpaid_orders(raw_orders.union(raw_orders), raw_payments))
    assert repeated.count() == len(expected)
