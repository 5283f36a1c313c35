"""Properties: input order and partitioning change nothing, and a base load
plus an increment equals a full load when no order changes day (made-up
records)."""

import datetime as dt
import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from order_frames import docs_frame, products_frame, users_frame
from golden import SAMPLE_ORDERS, SAMPLE_PRODUCTS, SAMPLE_USERS, order
from ordertide.operators import star as S
from ordertide.operators.orders import latest_orders, normalize_orders, parse_order_docs, rejected_orders
from ordertide.plans import batch as B
from ordertide.plans.warehouse import Warehouse
from ordertide.schemas import DIM_PRODUCT, DIM_USER, ORDER_DOCS
from ordertide.sources.curated import read_fact

# Made-up odd records next to the sample: a restatement at the same second,
# bad bodies and an empty-items restatement that must not hide its order.
EXTRA = [
    order(502, 32, "2025-03-03T19:30:00Z", 13.0, ("p_12", 1, 13.0)),
    order(503, 33, "2025-03-09T00:00:00Z", None),
    "[1, 2]",
    '{"order_id": "o_9",',
]


def fact_and_rejects(spark, bodies, parts, seed):
    docs = docs_frame(spark, bodies)
    rows = docs.collect()
    random.Random(seed).shuffle(rows)
    shuffled = spark.createDataFrame(rows, docs.schema).repartition(parts)
    parsed = parse_order_docs(shuffled)
    fact = S.fact_order(latest_orders(normalize_orders(parsed)))
    return sorted(map(repr, fact.collect())), sorted(map(repr, rejected_orders(parsed).collect()))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=9), seed=st.integers(min_value=0, max_value=10_000))
def test_partitioning_and_order_change_nothing(spark, parts, seed):
    bodies = SAMPLE_ORDERS + EXTRA
    assert fact_and_rejects(spark, bodies, parts, seed) == fact_and_rejects(spark, bodies, 1, 0)


def test_base_load_plus_increment_equals_full_load(spark, tmp_path):
    def landed_at(body):
        created = body.get("created_at") or "2025-03-05T23:00:00Z"
        return dt.datetime.fromisoformat(created.replace("Z", "+00:00")) + dt.timedelta(minutes=5)

    rows = [(i, "f", i, landed_at(b), json.dumps(b)) for i, b in enumerate(SAMPLE_ORDERS)]
    docs = spark.createDataFrame(rows, ORDER_DOCS)
    users, products = users_frame(spark, SAMPLE_USERS), products_frame(spark, SAMPLE_PRODUCTS)
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    B.full_load(spark, docs, users, products, one)
    cut = dt.datetime(2025, 3, 4, tzinfo=dt.timezone.utc)
    B.full_load(spark, docs.where(docs.received_at < cut), users, products, two)
    B.incremental_load(spark, docs, users, products, two, since="2025-03-04")

    def bag(df):
        return sorted(map(repr, df.collect()))

    a, b = Warehouse(one), Warehouse(two)
    assert bag(read_fact(spark, a.fact_order)) == bag(read_fact(spark, b.fact_order))
    assert bag(spark.read.schema(DIM_USER).parquet(a.dim_user)) == bag(spark.read.schema(DIM_USER).parquet(b.dim_user))
    assert bag(spark.read.schema(DIM_PRODUCT).parquet(a.dim_product)) == bag(
        spark.read.schema(DIM_PRODUCT).parquet(b.dim_product))
