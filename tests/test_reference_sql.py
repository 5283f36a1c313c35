"""Spark results against the reference SQL, run with DuckDB on the same tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from ordertide import jobs
from ordertide.sql import reference_queries

QUERIES = reference_queries()
JOBS = {name: getattr(jobs, name) for name in QUERIES if hasattr(jobs, name)}
# Ordered reports are compared as ordered lists; the rest as multisets.
ORDERED = {"daily_sales", "daily_sales_trend", "product_sales_by_category", "top_products", "top_skus_by_units",
           "orders_by_month", "fact_preview", "country_sales"}


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows(values, ordered):
    out = [tuple(norm(v) for v in r) for r in values]
    return out if ordered else sorted(out, key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ("order_docs", "user_lookup", "product_lookup", "user_deliveries"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    expected_rel = con.sql(QUERIES[name])
    expected = rows(expected_rel.fetchall(), name in ORDERED)
    got_df = JOBS[name](spark, folder)
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in expected_rel.columns]
    got = rows(got_df.collect(), name in ORDERED)
    assert len(got) == len(expected)
    assert got == expected
