"""Star schema and reports on the made-up tea shop sample."""

import datetime as dt
from decimal import Decimal

import pytest

from order_frames import docs_frame, products_frame, users_frame
from golden import SAMPLE_ORDERS, SAMPLE_PRODUCTS, SAMPLE_USERS
from ordertide.operators import star as S
from ordertide.operators.orders import latest_orders, normalize_orders, parse_order_docs


@pytest.fixture(scope="module")
def sample(spark):
    latest = latest_orders(normalize_orders(parse_order_docs(docs_frame(spark, SAMPLE_ORDERS)))).cache()
    fact = S.fact_order(latest).cache()
    dim_user = S.dim_user(latest, users_frame(spark, SAMPLE_USERS)).cache()
    dim_product = S.dim_product(fact, products_frame(spark, SAMPLE_PRODUCTS)).cache()
    return latest, fact, dim_user, dim_product


def test_star_schema_counts(sample):
    latest, fact, dim_user, dim_product = sample
    assert latest.count() == 5
    assert fact.count() == 7
    assert sum(r["line_total"] for r in fact.collect()) == Decimal("93.50")
    o6 = fact.where("order_id = 'o_505'").first()
    assert (o6["price"], o6["line_total"], o6["amount"]) == (Decimal("0.00"), Decimal("0.00"), None)
    firsts = {r["user_id"]: r["first_order_date"] for r in dim_user.collect()}
    assert firsts == {
        "u_31": dt.datetime(2025, 3, 3, 8),
        "u_32": dt.datetime(2025, 3, 3, 19, 30),
        "u_33": dt.datetime(2025, 3, 4, 6, 10),
        "u_34": dt.datetime(2025, 3, 5, 21, 45),
    }
    prices = {r["sku"]: r["price"] for r in dim_product.collect()}
    assert len(prices) == 4 and prices["p_13"] == Decimal("3.20")


def test_dim_user_defaults_and_repeats(spark):
    # Made-up lookup rows: a repeated user, a country NA and missing values.
    bodies = [{"order_id": f"o_{i}", "user_id": u, "amount": 1, "created_at": "2025-01-01T00:00:00Z",
               "items": [{"sku": "p_1", "qty": 1, "price": 1}]} for i, u in enumerate(["u_1", "u_2", "u_3", "u_9"])]
    users = users_frame(spark, [
        ("u_1", "A@EXAMPLE.COM ", "2024-01-02 10:11:12", "NA"),
        ("u_2", None, "02/01/2024", "null"),
        ("u_3", "", "not available", " us"),
        ("u_3", "", "not available", " us"),
    ])
    latest = latest_orders(normalize_orders(parse_order_docs(docs_frame(spark, bodies))))
    rows = sorted(tuple(r) for r in S.dim_user(latest, users).collect())
    assert [r[0] for r in rows] == ["u_1", "u_2", "u_3", "u_3", "u_9"]
    assert rows[0][1:4] == ("A@EXAMPLE.COM ", dt.datetime(2024, 1, 2, 10, 11, 12), "UNKNOWN")
    assert rows[1][1:4] == ("unknown@example.com", None, "UNKNOWN")
    assert rows[2][1:4] == ("unknown@example.com", None, " us")
    assert rows[4][1:4] == ("unknown@example.com", None, "UNKNOWN")
