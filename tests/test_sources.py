"""Reading sources by logical name."""

import os

import pytest

from storeroom.plans import jobs, staging
from storeroom.sources import MissingColumnsError, SourceCatalog


def test_logical_orders_name_reads_stored_table(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    catalog = SourceCatalog(spark, data_dir)
    assert catalog.path("ecomm", "orders").endswith("/orders_us.parquet")
    stored = spark.read.parquet(os.path.join(data_dir, "orders_us.parquet"))
    read = catalog.read("ecomm", "orders")
    assert read.schema == stored.schema
    assert read.count() == stored.count()
    assert dict(read.dtypes)["created_at"] == "timestamp_ntz"


def test_unknown_source_is_rejected(spark, data_root):
    with pytest.raises(KeyError):
        SourceCatalog(spark, os.path.join(data_root, "sf0.001")).read("ecomm", "refunds")


def test_missing_required_column_fails_before_output(spark, scratch_dir):
    path = os.path.join(scratch_dir, "no_status")
    os.makedirs(path, exist_ok=True)
    spark.createDataFrame([(1, 2)], "id bigint, customer_id bigint").write.mode("overwrite").parquet(
        os.path.join(path, "orders_us.parquet")
    )
    with pytest.raises(MissingColumnsError, match="status"):
        jobs.read_orders_source(spark, path)


def test_catalog_tables(spark, scratch_dir):
    spark.createDataFrame([(1, "a@example.com")], "id bigint, email string").createOrReplaceTempView("customers")
    df = SourceCatalog(spark).read("ecomm", "customers")
    assert df.columns == ["id", "email"]
    spark.catalog.dropTempView("customers")


def test_staging_keeps_extra_columns_and_rows(spark):
    raw = spark.createDataFrame(
        [(1, 7, None, "x", 1.5, "promo"), (1, 7, None, "x", 1.5, "promo")],
        "id bigint, customer_id bigint, created_at timestamp_ntz, status string, total_amount double, channel string",
    )
    out = staging.stage_orders(raw)
    assert out.columns == ["id", "customer_id", "created_at", "status", "total_amount", "channel",
                           "order_id", "ordered_at", "order_status", "order_status_normalized"]
    assert out.count() == 2


def test_rename_requires_column(spark):
    with pytest.raises(MissingColumnsError):
        staging.stage_customers(spark.createDataFrame([(1,)], "customer_key bigint"))


def test_stage_surveys_moves_date_last(spark):
    raw = spark.createDataFrame([("a@example.com", 5, "3/5/23", "fine")],
                                "customer_email string, satisfaction_score int, survey_date string, comment string")
    out = staging.stage_surveys(raw)
    assert out.columns == ["customer_email", "satisfaction_score", "comment", "survey_date"]
    assert dict(out.dtypes)["survey_date"] == "date"


def test_published_view_is_addressable_by_name(spark):
    from storeroom.sources import publish_view

    df = spark.createDataFrame([(1, "x")], "id bigint, status string")
    view = publish_view(df.where("id = 1"), "published_probe")
    assert spark.sql("SELECT count(*) FROM published_probe").first()[0] == 1
    assert view.columns == ["id", "status"]
    spark.catalog.dropTempView("published_probe")
