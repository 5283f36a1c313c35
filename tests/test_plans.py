"""Physical plans: JVM-only core, no join in the fact, pruned scans."""

import os

import pytest

from order_frames import docs_frame, products_frame, users_frame
from golden import SAMPLE_ORDERS, SAMPLE_PRODUCTS, SAMPLE_USERS
from ordertide import jobs
from ordertide.plans import batch as B
from ordertide.plans.warehouse import Warehouse
from ordertide.sources.curated import scan_fact_day

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_fact_plan_is_jvm_only_without_joins(spark, sf):
    p = plan(jobs.build_fact_order(spark, sf))
    assert not any(n in p for n in PYTHON_NODES)
    assert "Join" not in p
    assert p.count("WindowGroupLimit") == 2
    assert "Generate inline" in p


def test_reports_plans_are_jvm_only(spark, sf):
    for name in ("daily_sales", "country_sales", "product_sales_by_category", "constraint_audit",
                 "reject_rate_alert", "field_quality_profile", "unknown_lookup_keys"):
        p = plan(getattr(jobs, name)(spark, sf))
        assert not any(n in p for n in PYTHON_NODES), name


def test_lookup_scans_read_only_needed_columns(spark, sf):
    df = jobs.duplicate_lookup_keys(spark, sf)
    assert "ReadSchema: struct<user_id:string,email:string,created_at:string,country:string>" in plan(df)
    p = plan(jobs.unknown_lookup_keys(spark, sf))
    assert "ReadSchema: struct<user_id:string>" in p
    assert "ReadSchema: struct<sku:string>" in p


def test_day_scan_prunes_partitions(spark, target):
    docs = docs_frame(spark, SAMPLE_ORDERS)
    B.full_load(spark, docs, users_frame(spark, SAMPLE_USERS), products_frame(spark, SAMPLE_PRODUCTS), target)
    df = scan_fact_day(spark, Warehouse(target).fact_order, "2025-03-05")
    p = plan(df)
    assert "PartitionFilters: [isnotnull(order_date" in p and "2025-03-05" in p
    assert df.count() == 3
