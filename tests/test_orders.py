"""Validation, quarantine and deduplication of landed order records.

All order bodies here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from order_frames import docs_frame
from ordertide.operators.orders import (
    latest_orders,
    normalize_orders,
    parse_order_docs,
    rejected_orders,
)
from ordertide.operators.quality import conform_report
from ordertide.operators.star import fact_order, fact_order_uncast
from ordertide.schemas import FACT_ORDER


DEFAULT_ITEMS = object()


def order(oid="o_1", uid="u_1", created="2025-08-20T10:00:00Z", items=DEFAULT_ITEMS, **extra):
    body = {"order_id": oid, "user_id": uid, "amount": 10.0, "currency": "USD", "created_at": created,
            "items": [{"sku": "p_1", "qty": 1, "price": 10.0}] if items is DEFAULT_ITEMS else items}
    body.update(extra)
    return body


def reasons(spark, bodies):
    parsed = parse_order_docs(docs_frame(spark, bodies))
    return [r["reject_reason"] for r in parsed.orderBy("doc_id").collect()]


def test_reject_reasons_in_check_order(spark):
    no_id = order(oid=None)
    del no_id["order_id"]
    bodies = [
        order(),
        "17",
        '"order received"',
        "null",
        "[{\"order_id\": \"o_9\"}]",
        '{"order_id": "o_2", "user_id": "u_1", "created_at": "2025-08-20',
        no_id,
        order(oid=""),
        order(uid=None),
        order(oid=None, created=None),
        order(created=None),
        order(created=""),
        order(created="NaT"),
        order(created="04/11/2025 07:16"),
        order(created="2025-13-45T25:61:00Z"),
        order(items=[]),
        order(items=None),
        order(items=["p_1"]),
        order(items=[{"sku": "p_1", "qty": 2.5, "price": 1.0}]),
        order(items=[{"sku": "p_1", "qty": 1, "price": "N/A"}]),
        order(amount=None, items=[{"sku": "p_1", "qty": None, "price": 1.0}]),
        order(items=[{"sku": "p_1", "qty": None, "price": 1.0}]),
        order(created=None, items=[]),
    ]
    assert reasons(spark, bodies) == [
        None,
        "malformed", "malformed", "malformed", "malformed", "malformed",
        "missing_id", "missing_id", "missing_id", "missing_id",
        "missing_created_at", "missing_created_at",
        "invalid_created_at", "invalid_created_at", "invalid_created_at",
        "no_items", "no_items",
        "malformed", "malformed", "malformed", "malformed",
        None,
        "missing_created_at",
    ]


def test_quarantine_keeps_body_and_id(spark):
    rej = rejected_orders(parse_order_docs(docs_frame(spark, [order(created="NaT"), order()])))
    rows = rej.collect()
    assert len(rows) == 1
    assert rows[0]["order_id"] == "o_1" and rows[0]["reject_reason"] == "invalid_created_at"
    assert '"NaT"' in rows[0]["body"]


def test_currency_absent_defaults_but_null_stays(spark):
    absent = order(oid="o_a")
    del absent["currency"]
    explicit_null = order(oid="o_b", currency=None)
    lower = order(oid="o_c", currency="usd")
    got = {r["order_id"]: r["currency"] for r in
           normalize_orders(parse_order_docs(docs_frame(spark, [absent, explicit_null, lower]))).collect()}
    assert got == {"o_a": "USD", "o_b": None, "o_c": "usd"}


def test_amount_trusted_or_backfilled(spark):
    bodies = [
        order(oid="o_zero", amount=0, items=[{"sku": "p_1", "qty": 2, "price": 5.0}]),
        order(oid="o_neg", amount=-4.5),
        order(oid="o_text", amount="30.75"),
        order(oid="o_na", amount="n/a", items=[{"sku": "p_1", "qty": 2, "price": 5.0}]),
        # Backfill sums every item, including one without a sku.
        order(oid="o_fill", amount=None, items=[{"sku": None, "qty": 2, "price": 5.0},
                                                {"sku": "p_2", "qty": 1, "price": 3.0}]),
        order(oid="o_zero_total", amount=None, items=[{"sku": "p_1", "qty": 1, "price": None}]),
        order(oid="o_absent_qty", amount=None, items=[{"sku": "p_1", "price": 4.0},
                                                      {"sku": "p_2", "qty": 2, "price": 4.0}]),
    ]
    bodies[5]["amount"] = None
    del bodies[6]["amount"]
    got = {r["order_id"]: r["amount"] for r in
           normalize_orders(parse_order_docs(docs_frame(spark, bodies))).collect()}
    assert got["o_zero"] == 0
    assert got["o_neg"] == Decimal("-4.5")
    assert got["o_text"] == Decimal("30.75")
    assert got["o_na"] == 10
    assert got["o_fill"] == 13
    assert got["o_zero_total"] is None
    assert got["o_absent_qty"] == 8


def test_fact_lines_rules(spark):
    bodies = [
        order(oid="o_1", items=[{"sku": None, "qty": 2, "price": 5.0}, {"sku": "p_2", "qty": 1, "price": 3.0},
                                {"sku": "", "qty": 1, "price": 1.0}, {"qty": 1, "price": 1.0}]),
        order(oid="o_2", items=[{"sku": "p_1", "qty": 1, "price": None}, {"sku": "p_1", "qty": 2}]),
        order(oid="o_3", items=[{"sku": "p_1", "qty": None, "price": 2.0}]),
        order(oid="o_4", items=[{"sku": "p_1", "price": 2.0}]),
        order(oid="o_5", items=[{"sku": None, "qty": 1, "price": 2.0}]),
        order(oid="o_6", items=[{"sku": "p_1", "qty": 3, "price": "1.15"}], metadata={"promo": "ÑANDÚ"}),
        order(oid="o_7", metadata="legacy-import"),
        order(oid="o_8", metadata=["api"]),
        order(oid="o_9", metadata={"promo": None}),
    ]
    fact = fact_order(latest_orders(normalize_orders(parse_order_docs(docs_frame(spark, bodies)))))
    rows = fact.orderBy("order_id", "sku", "qty").collect()
    by_order = {}
    for r in rows:
        by_order.setdefault(r["order_id"], []).append(r)
    assert [(r["sku"], r["qty"], r["price"]) for r in by_order["o_1"]] == [("p_2", 1, Decimal("3.00"))]
    assert [(r["qty"], r["price"], r["line_total"]) for r in by_order["o_2"]] == [
        (1, Decimal("0.00"), Decimal("0.00")), (2, Decimal("0.00"), Decimal("0.00"))]
    assert [(r["qty"], r["line_total"]) for r in by_order["o_3"]] == [(None, None)]
    assert [(r["qty"], r["line_total"]) for r in by_order["o_4"]] == [(0, Decimal("0.00"))]
    assert "o_5" not in by_order
    assert by_order["o_6"][0]["line_total"] == Decimal("3.45")
    assert by_order["o_6"][0]["promo_code"] == "ÑANDÚ"
    assert by_order["o_7"][0]["promo_code"] is None
    assert by_order["o_8"][0]["promo_code"] is None
    assert by_order["o_9"][0]["promo_code"] is None


def test_calendar_columns_are_utc(spark):
    fact = fact_order(latest_orders(normalize_orders(parse_order_docs(
        docs_frame(spark, [order(created="2024-03-05T23:30:00-05:00")])))))
    r = fact.first()
    assert r["order_date"] == dt.date(2024, 3, 6)
    assert (r["order_year"], r["order_month"], r["order_day"]) == (2024, 3, 6)
    assert r["created_at"] == dt.datetime(2024, 3, 6, 4, 30)


def test_latest_version_wins_and_invalid_newer_does_not_hide_older(spark):
    bodies = [
        order(oid="o_1", created="2025-08-20T10:00:00Z", amount=10.0),
        order(oid="o_1", created="2025-08-21T10:00:00Z", amount=11.0),
        order(oid="o_2", created="2025-08-20T10:00:00Z", amount=5.0),
        order(oid="o_2", created="2025-08-22T10:00:00Z", items=[]),
        # Same order and second twice: the later landing wins.
        order(oid="o_3", created="2025-08-20T10:00:00Z", amount=7.0),
        order(oid="o_3", created="2025-08-20T10:00:00Z", amount=8.0),
    ]
    latest = latest_orders(normalize_orders(parse_order_docs(docs_frame(spark, bodies))))
    got = {r["order_id"]: r["amount"] for r in latest.collect()}
    assert got == {"o_1": 11, "o_2": 5, "o_3": 8}


def test_cutoff_keeps_orders_at_the_cutoff(spark):
    bodies = [order(oid="o_1", created="2025-08-21T00:00:00Z"), order(oid="o_2", created="2025-08-20T23:59:59Z")]
    since = F.lit(dt.datetime(2025, 8, 21, tzinfo=dt.timezone.utc))
    got = [r["order_id"] for r in normalize_orders(parse_order_docs(docs_frame(spark, bodies)), since).collect()]
    assert got == ["o_1"]


def test_a_stated_amount_is_never_rebuilt_however_large(spark):
    # Made-up amounts at and beyond the warehouse's range.
    bodies = [{"order_id": f"o_{k}", "user_id": "u_1", "amount": a, "created_at": "2025-01-01T00:00:00Z",
               "items": [{"sku": "p_1", "qty": 1, "price": 5}]} for k, a in enumerate([1e19, 1e40, "n/a"])]
    found = [r["amount"] for r in parse_order_docs(docs_frame(spark, bodies)).orderBy("doc_id").collect()]
    assert found == [10**19, None, 5]


def test_values_too_large_for_the_warehouse_are_counted(spark):
    # Made-up orders: a quantity above the int range, and amounts above the stored type.
    bodies = [
        order(oid="o_1", items=[{"sku": "p_1", "qty": 3_000_000_000, "price": 1.0}]),
        order(oid="o_2", amount=1e19),
        order(oid="o_3", amount=None, items=[{"sku": "p_1", "qty": 10**17, "price": 10**17}]),
    ]
    latest = latest_orders(normalize_orders(parse_order_docs(docs_frame(spark, bodies))))
    lost = {r.column_name: r.nulls_from_cast
            for r in conform_report("fact_order", fact_order_uncast(latest), FACT_ORDER).collect()}
    assert lost["qty"] == 2 and lost["amount"] == 1
    assert {r.order_id: r.qty for r in fact_order(latest).collect()} == {"o_1": None, "o_2": 1, "o_3": None}


def test_accepted_forms(spark):
    """Times without seconds, repeated keys (the last counts) and very large prices are valid."""
    repeated = '{"order_id": "o_9", "order_id": "o_5", "user_id": "u_1", "created_at": "2025-03-03", "items": [{"sku": "p_1", "qty": 1, "price": 2}]}'
    bodies = [
        order("o_1", created="2025-03-03T08:00"), order("o_2", created="2025-03-03 08:00+02:00"),
        order("o_3", created="2025-03-03T08:00Z"), order("o_4", items=[{"sku": "p_1", "qty": 1, "price": 10**19}]), repeated,
    ]
    parsed = parse_order_docs(docs_frame(spark, bodies))
    assert rejected_orders(parsed).count() == 0
    found = {r["order_id"]: r for r in normalize_orders(parsed).collect()}
    hours = [found[k]["created_at"].astimezone(dt.timezone.utc).hour for k in ("o_1", "o_2", "o_3")]
    assert hours == [8, 6, 8]
    assert found["o_4"]["items"][0]["price"] == 10**19 and "o_5" in found
    assert rejected_orders(parse_order_docs(docs_frame(spark, [order(created="2025-03-03T8:00"), order(created="2025-03-03T08")]))).count() == 2


def test_unusual_items_keep_the_values_of_the_wide_type(spark):
    bodies = [order(items=[{"sku": "p_1", "qty": q, "price": p}]) for q, p in
              [(2, 1.5), (123456789012, 1), (2, 123456789012.25), (2, "7.5"), (2.5, 1), (2, None)]]
    rows = parse_order_docs(docs_frame(spark, bodies)).orderBy("doc_id").collect()
    assert [r["reject_reason"] for r in rows] == [None] * 4 + ["malformed", None]
    found = [(i["qty"], i["price"], i["price_defaulted"]) for r in rows if r["reject_reason"] is None for i in r["items"]]
    assert found == [(2, Decimal("1.5"), False), (123456789012, 1, False), (2, Decimal("123456789012.25"), False),
                     (2, Decimal("7.5"), False), (2, 0, True)]


def test_chosen_columns_are_parsed_without_the_others(spark):
    docs = docs_frame(spark, [order(), order(created="NaT"), order(items=[])])
    chosen = ("doc_id", "reject_reason")
    some = parse_order_docs(docs, columns=chosen)
    assert sorted(some.collect()) == sorted(parse_order_docs(docs).select(*chosen).collect())
    assert "price_defaulted" not in some._jdf.queryExecution().optimizedPlan().toString()
