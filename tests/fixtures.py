"""A small hand-written shop, with the expected marts worked out by hand.

The reporting date is 2024-03-31, so the 30/90/360-day cutoffs are midnight
on 2024-03-01, 2024-01-01 and 2023-04-06. Names and addresses are invented.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from support import ts

AS_OF = dt.date(2024, 3, 31)

CUSTOMERS_SCHEMA = "id bigint, first_name string, last_name string, email string"
CUSTOMERS = [
    (1, "Ada", "Ames", "a@example.com"),   # two surveys
    (2, "Bo", "Birch", "b@example.com"),   # an order delivered twice
    (3, "Cy", "Cole", "c@example.com"),    # no orders
    (4, "Di", "Dunn", None),               # one old order
]

ORDERS_SCHEMA = "id bigint, customer_id bigint, created_at timestamp_ntz, status string, total_amount decimal(12,2)"
ORDERS = [
    (10, 1, ts("2024-03-01 00:00:00"), "ORDER-CREATED", Decimal("10.00")),  # on the 30-day cutoff: out
    (11, 1, ts("2024-03-01 00:00:59"), "Sent", Decimal("20.00")),           # just past the cutoff: in
    (12, 2, ts("2023-12-31 12:00:00"), "delivered", Decimal("30.00")),      # fans out
    (13, 2, ts("2024-04-02 09:00:00"), "Delivered", Decimal("40.00")),      # after as_of: still counted
    (14, 4, ts("2022-01-01 08:00:00"), "cancelled", Decimal("50.00")),      # no delivery
    (15, 99, ts("2024-03-15 10:00:00"), None, Decimal("60.00")),            # unknown customer
]

DELIVERIES_SCHEMA = "id bigint, order_id bigint, status string, picked_up_at timestamp_ntz, delivered_at timestamp_ntz"
DELIVERIES = [
    (100, 10, "delivered", ts("2024-03-01 00:30:00"), ts("2024-03-01 00:30:59")),
    (101, 11, "delivered", None, ts("2024-03-01 00:01:00")),
    (102, 12, "delivered", ts("2023-12-31 12:10:00"), ts("2023-12-31 12:40:00")),
    (103, 12, "delivered", ts("2023-12-31 13:00:00"), ts("2023-12-31 13:15:00")),
    (104, 13, "DELIVERED", ts("2024-04-02 09:10:00"), ts("2024-04-02 09:30:00")),  # wrong case
    (105, 15, "delivered", ts("2024-03-15 09:00:00"), ts("2024-03-15 09:55:00")),  # before the order
    (106, 10, "failed", ts("2024-03-01 00:05:00"), None),
]

SURVEYS_SCHEMA = "customer_email string, satisfaction_score int, survey_date string"
SURVEYS = [
    ("a@example.com", 5, "03/15/24"),
    ("a@example.com", 3, "2024-03-20"),
    ("b@example.com", 4, "n/a"),
    ("C@EXAMPLE.COM", 2, "03/15/2024"),   # wrong case: no match
    (None, 1, "03/15/2024"),              # does not match customer 4
]

ORDERS_MART = [
    (10, 1, ts("2024-03-01 00:00:00"), "ORDER-CREATED", Decimal("10.00"), 30, 0),
    (11, 1, ts("2024-03-01 00:00:59"), "Sent", Decimal("20.00"), 1, None),
    (12, 2, ts("2023-12-31 12:00:00"), "delivered", Decimal("30.00"), 40, 30),
    (12, 2, ts("2023-12-31 12:00:00"), "delivered", Decimal("30.00"), 75, 15),
    (13, 2, ts("2024-04-02 09:00:00"), "Delivered", Decimal("40.00"), None, None),
    (14, 4, ts("2022-01-01 08:00:00"), "cancelled", Decimal("50.00"), None, None),
    (15, 99, ts("2024-03-15 10:00:00"), None, Decimal("60.00"), -5, 55),
]

# customer_id, satisfaction_score, survey_date, count_orders, first_order_at,
# most_recent_order_at, average_delivery_time_from_collection,
# average_delivery_time_from_order, trailing 30/90/360-day counts
CUSTOMERS_MART = [
    (1, 5, dt.date(2024, 3, 15), 2, ts("2024-03-01 00:00:00"), ts("2024-03-01 00:00:59"), 0.0, 15.5, 1, 2, 2),
    (1, 3, dt.date(2024, 3, 20), 2, ts("2024-03-01 00:00:00"), ts("2024-03-01 00:00:59"), 0.0, 15.5, 1, 2, 2),
    (2, 4, None, 3, ts("2023-12-31 12:00:00"), ts("2024-04-02 09:00:00"), 22.5, 57.5, 1, 1, 3),
    (3, None, None, 0, None, None, None, None, None, None, None),
    (4, None, None, 1, ts("2022-01-01 08:00:00"), ts("2022-01-01 08:00:00"), None, None, 0, 0, 0),
]

# Failures per declared rule, in declaration order.
RULE_FAILURES = {
    ("ecomm.orders", "id", "unique"): 0,
    ("ecomm.orders", "id", "not_null"): 0,
    ("customers", "customer_id", "unique"): 1,
    ("customers", "customer_id", "not_null"): 0,
    ("customers", "average_delivery_time_from_collection", "greater_than_zero"): 2,
    ("customers", "average_delivery_time_from_order", "greater_than_zero"): 0,
    ("orders", "order_id", "unique"): 1,
    ("orders", "order_id", "not_null"): 0,
    ("orders", "delivery_time_from_collection", "greater_than_zero"): 1,
    ("orders", "delivery_time_from_order", "greater_than_zero"): 1,
}


def frames(spark):
    return {
        "customers": spark.createDataFrame(CUSTOMERS, CUSTOMERS_SCHEMA),
        "orders": spark.createDataFrame(ORDERS, ORDERS_SCHEMA),
        "deliveries": spark.createDataFrame(DELIVERIES, DELIVERIES_SCHEMA),
        "surveys": spark.createDataFrame(SURVEYS, SURVEYS_SCHEMA),
    }
