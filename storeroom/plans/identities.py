"""Who is who: survey addresses matched to customers, and accounts of one person.

Text is compared in lower case without outer spaces; null and empty text matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeroom.operators.groups import linked_groups
from storeroom.operators.near_texts import near_text_links, near_texts


def comparable(text: str) -> Column:
    """``text`` in lower case without outer spaces; null if nothing is left."""
    return F.nullif(F.lower(F.trim(F.col(text))), F.lit(""))


def match_survey_emails(raw_customers: DataFrame, raw_surveys: DataFrame) -> DataFrame:
    """Each distinct survey address as stored, with every customer that it belongs to.

    An address belongs to the customers who have it (``typing_errors`` 0) or, if none
    has, to those of the only address that is one typing error away (1).
    """
    customers = raw_customers.select(F.col("id").alias("customer_id"), comparable("email").alias("email")).where("email is not null")
    typed = raw_surveys.select("customer_email", comparable("customer_email").alias("typed")).where("typed is not null").distinct()
    known, asked = customers.select("email").distinct(), typed.select(F.col("typed").alias("email")).distinct()
    near = near_texts(asked.join(known, "email", "left_anti"), known, "email").groupBy("email").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("near_text").alias("meant")).where("candidates = 1")
    meant = asked.join(known, "email", "left_semi").select("email", F.col("email").alias("meant"), F.lit(0).alias("typing_errors")).union(
        near.select("email", "meant", F.lit(1)))
    matched = typed.join(meant.withColumnRenamed("email", "typed"), "typed")
    return matched.join(customers, matched["meant"] == customers["email"]).select("customer_email", "customer_id", "typing_errors")


def link_customer_accounts(raw_customers: DataFrame) -> DataFrame:
    """Each account with the smallest account id of its person and their number of accounts.

    Accounts are linked by equal emails, or by equal first and last names with emails
    one typing error apart; links reach on over several accounts.
    """
    accounts = raw_customers.select(
        F.col("id").alias("customer_id"), *[comparable(c).alias(c) for c in ("email", "first_name", "last_name")])
    # Accounts with one email are one person already, so the least of them stands for all.
    holders = accounts.where("email is not null").groupBy("email").agg(F.min("customer_id").alias("holder"))
    named = accounts.select("email", "first_name", "last_name").distinct()
    links = near_text_links(named.join(holders, "email"), "email", ["first_name", "last_name"], "holder")
    groups = linked_groups(links)
    people = holders.join(groups, holders["holder"] == groups["node"], "left").select("email", F.coalesce("group", "holder").alias("person"))
    held = accounts.where("email is not null").join(people, "email").select("customer_id", F.col("person").alias("person_id"))
    sizes = held.groupBy("person_id").agg(F.count(F.lit(1)).alias("count_accounts"))
    alone = accounts.where("email is null").select("customer_id", F.col("customer_id").alias("person_id"), F.lit(1).cast("long").alias("count_accounts"))
    return held.join(sizes, "person_id").select("customer_id", "person_id", "count_accounts").union(alone)
