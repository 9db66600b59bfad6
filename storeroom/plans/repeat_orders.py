"""How likely each customer is to order again, learned from how it went one period earlier.

A logistic regression relates what was known of customers one period before the
moment of the estimate to whether they ordered within that period. Applied to what
is known at the moment itself, it gives each customer's chance for the next period.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeroom.functions.cutoffs import AsOf, as_of_date

DAYS_AHEAD = 90
FEATURES = ("orders", "recent_orders", "days_since", "days_known")


def _known_at(orders: DataFrame, moment: Column, days: int) -> DataFrame:
    """Per customer with an order before midnight of ``moment``: ``FEATURES``, and whether they ordered in the ``days`` after."""
    at, start, end = F.col("created_at"), moment.cast("timestamp_ntz"), F.date_add(moment, days).cast("timestamp_ntz")
    before, recent = at < start, at >= F.date_sub(moment, days).cast("timestamp_ntz")
    seen = orders.groupBy("customer_id").agg(
        F.log1p(F.count_if(before)).alias("orders"),
        F.log1p(F.count_if(before & recent)).alias("recent_orders"),
        F.log1p(F.datediff(moment, F.max(F.when(before, at)))).alias("days_since"),
        F.log1p(F.datediff(moment, F.min(F.when(before, at)))).alias("days_known"),
        F.coalesce(F.bool_or((at >= start) & (at < end)), F.lit(False)).alias("ordered_again"),
    )
    return seen.where("orders > 0")


def predict_repeat_orders(raw_customers: DataFrame, raw_orders: DataFrame, as_of: AsOf = None, days: int = DAYS_AHEAD) -> DataFrame:
    """Each customer's ``probability`` to order within ``days``, estimated ``days`` before ``as_of``, and whether they did.

    Customers without an order before the estimate are left out. Where no earlier
    period can be learned from, every probability is 0.5.
    """
    orders = raw_orders.where("created_at is not null").select("customer_id", "created_at").join(
        raw_customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    moment = F.date_sub(as_of_date(as_of), days)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    past = assembler.transform(_known_at(orders, F.date_sub(moment, days), days).withColumn("label", F.col("ordered_again").cast("double")))
    now = _known_at(orders, moment, days)
    if past.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("probability"), "ordered_again")
    model = LogisticRegression(regParam=1e-4, maxIter=50, probabilityCol="chances").fit(past)
    return model.transform(assembler.transform(now)).select(
        "customer_id", vector_to_array("chances")[1].alias("probability"), "ordered_again")
