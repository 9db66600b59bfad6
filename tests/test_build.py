"""Building every model as written tables, and building with checks."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from support import RAW_TABLES, REPORT_DATE, rows_of

from storeroom.plans import build, jobs
from storeroom.sources import SourceCatalog
from storeroom.sources.tables import publish_table


@pytest.fixture
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _context(spark, data_dir, database=None):
    root = tempfile.mkdtemp(prefix="models-")
    return build.BuildContext(sources=SourceCatalog(spark, data_dir), target_root=root,
                              as_of=REPORT_DATE, database=database)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_build_writes_every_model_and_returns_customers(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    spark.sql("DROP DATABASE IF EXISTS build_one CASCADE")
    spark.sql("CREATE DATABASE build_one")
    ctx = _context(spark, data_dir, database="build_one")
    built = build.build_all_models(ctx)
    assert list(built) == list(build.MODEL_TABLES)
    tables = {t.name for t in spark.catalog.listTables("build_one")}
    assert tables == set(build.MODEL_TABLES)
    assert built[build.CUSTOMERS].dtypes == jobs.customers_mart(spark, data_dir).dtypes
    assert rows_of(built[build.CUSTOMERS]) == rows_of(jobs.customers_mart(spark, data_dir, REPORT_DATE))
    assert rows_of(spark.table("build_one.orders")) == rows_of(jobs.orders_mart(spark, data_dir))
    assert rows_of(spark.table("build_one.stg_stripe__payments")) == rows_of(jobs.stage_payments(spark, data_dir))


def test_rebuild_replaces_tables_whole(spark, data_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS build_two")
    ctx = _context(spark, data_dir, database="build_two")
    first = build.build_all_models(ctx)
    counts = {name: df.count() for name, df in first.items()}
    again = build.BuildContext(sources=ctx.sources, target_root=ctx.target_root, as_of=ctx.as_of, database="build_two")
    build.build_all_models(again)
    for name in build.MODEL_TABLES:
        assert spark.table(f"build_two.{name}").count() == counts[name]
    assert rows_of(spark.table("build_two.customers")) == rows_of(first[build.CUSTOMERS])
    run_folders = os.listdir(os.path.join(ctx.target_root, "customers"))
    assert len(run_folders) == 2


def test_failed_run_leaves_previous_tables(spark, data_dir, monkeypatch):
    spark.sql("CREATE DATABASE IF NOT EXISTS build_three")
    ctx = _context(spark, data_dir, database="build_three")
    build.build_all_models(ctx)
    before = rows_of(spark.table("build_three.customers"))

    def broken(*args, **kwargs):
        raise RuntimeError("stopped while building the customers mart")

    monkeypatch.setattr(build, "customers_mart", broken)
    retry = build.BuildContext(sources=ctx.sources, target_root=ctx.target_root, as_of=ctx.as_of, database="build_three")
    with pytest.raises(RuntimeError):
        build.build_all_models(retry)
    assert rows_of(spark.table("build_three.customers")) == before


def test_build_and_test_runs_checks_after_each_model(spark, data_dir):
    report = build.build_and_test(_context(spark, data_dir))
    rows = sorted(report.collect(), key=lambda r: r.step)
    kinds = [(r.kind, r.name) for r in rows]
    assert kinds[:2] == [("check", "ecomm.orders"), ("check", "ecomm.orders")]
    model_order = [name for kind, name in kinds if kind == "model"]
    assert model_order == list(build.MODEL_TABLES)
    orders_at = kinds.index(("model", "orders"))
    assert [k for k, _ in kinds[orders_at + 1: orders_at + 5]] == ["check"] * 4
    checks = Counter(
        (r.name, r.column_name, r.check_name, r.failures) for r in rows if r.kind == "check"
    )
    expected = Counter(
        (r.table_name, r.column_name, r.check_name, r.failures) for r in jobs.data_checks(spark, data_dir, REPORT_DATE).collect()
    )
    assert checks == expected


def test_build_and_test_fail_fast_skips_downstream(spark, data_dir):
    report = build.build_and_test(_context(spark, data_dir), fail_fast=True)
    kinds = [r.kind for r in sorted(report.collect(), key=lambda r: r.step)]
    assert kinds[:2] == ["check", "check"]
    assert kinds[2:] == ["skipped"] * len(build.MODEL_TABLES)


def test_build_job_is_not_confused_by_views_named_like_models(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "customers.parquet"))
    raw.createOrReplaceTempView("customers")
    raw.createOrReplaceTempView("orders")
    try:
        built = jobs.build_all_models(spark, data_dir, REPORT_DATE)
        assert built.columns[0] == "customer_id"
        assert rows_of(built) == rows_of(jobs.customers_mart(spark, data_dir, REPORT_DATE))
        assert spark.table(f"{jobs.MODELS_DATABASE}.orders").columns[0] == "order_id"
    finally:
        spark.catalog.dropTempView("customers")
        spark.catalog.dropTempView("orders")


def test_rebuild_follows_changed_sources(spark, data_dir, tmp_path):
    raw = {name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in RAW_TABLES}

    def build_from(folder, tables):
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        context = build.BuildContext(sources=SourceCatalog(spark, str(folder)), target_root=str(tmp_path / "models"),
                                     as_of=REPORT_DATE, database="build_changed")
        return build.build_all_models(context)

    build_from(tmp_path / "before", raw)
    changed = raw | {
        "customers": raw["customers"].withColumn("tier", F.lit("gold")),
        "orders_us": raw["orders_us"].withColumn("total_amount", F.col("total_amount").cast("decimal(14,4)")),
    }
    built = build_from(tmp_path / "after", changed)
    assert "tier" in spark.table("build_changed.customers").columns
    assert dict(spark.table("build_changed.orders").dtypes)["total_amount"] == "decimal(14,4)"
    for name, df in built.items():
        assert rows_of(spark.table(f"build_changed.{name}")) == rows_of(df)


def test_old_external_table_gives_up_its_name(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "old"))
    spark.sql(f"CREATE TABLE moved_name USING parquet LOCATION '{tmp_path}/old'")
    published = publish_table(spark.range(5).withColumn("more", F.lit(1)), "moved_name", str(tmp_path / "new"), "one")
    assert published.columns == ["id", "more"] and published.count() == 5
    assert spark.read.parquet(str(tmp_path / "old")).count() == 3
