"""Constraint audit, schema conformance and the approximate aggregates,
checked against brute-force computations on the sf0.01 tables and on
made-up rows."""

import os
from collections import Counter
from decimal import Decimal

import pytest

from ordertide import jobs
from ordertide.operators import quality as Q
from ordertide.operators import sketches as K
from ordertide.schemas import DIM_PRODUCT


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_heavy_hitters_meet_their_bounds(spark, sf):
    fact = jobs.build_fact_order(spark, sf)
    exact = Counter()
    for r in fact.select("sku", "qty").collect():
        exact[r["sku"]] += r["qty"] or 0
    total = sum(exact.values())
    got = {r["sku"]: (r["approx_units"], r["share"]) for r in K.approx_top_skus(fact).collect()}
    must = {s for s, u in exact.items() if u >= 0.01 * total}
    assert must <= set(got)
    for sku, (approx, share) in got.items():
        assert exact[sku] >= 0.009 * total
        assert abs(approx - exact[sku]) <= 0.001 * total
        assert share == pytest.approx(approx / total)


def test_heavy_hitters_with_tiny_summaries(spark):
    # Made-up skewed lines, many tasks, small summaries: bounds still hold.
    rows = [("hot", 5)] * 400 + [(f"s{i % 300}", 1 + i % 3) for i in range(3000)]
    fact = spark.createDataFrame(rows, "sku string, qty int").repartition(16)
    exact = Counter()
    for s, q in rows:
        exact[s] += q
    total = sum(exact.values())
    got = {r["sku"]: r["approx_units"] for r in K.approx_top_skus(fact, support=0.05, error=0.02).collect()}
    assert {s for s, u in exact.items() if u >= 0.05 * total} <= set(got)
    assert all(exact[s] >= 0.03 * total and abs(a - exact[s]) <= 0.02 * total for s, a in got.items())


def test_quantiles_follow_the_rank_rule(spark, sf):
    latest = jobs.latest_orders(spark, sf)
    got = K.approx_order_value_quantiles(latest).collect()
    amounts = {}
    for r in jobs.latest_order_records(spark, sf).where("amount IS NOT NULL").collect():
        amounts.setdefault(r["created_at"].strftime("%Y-%m"), []).append(float(r["amount"]))
    assert {r["month"] for r in got} == set(amounts)
    for r in got:
        vals = amounts[r["month"]]
        assert r["n"] == len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(x < v for x in vals) / len(vals)
            at_or_below = sum(x <= v for x in vals) / len(vals)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_constraint_audit_brute_force(spark, sf):
    latest = jobs.latest_orders(spark, sf)
    from ordertide.operators import star as S

    fact = S.fact_order(latest)
    du = S.dim_user(latest, jobs.user_lookup_raw(spark, sf))
    dp = S.dim_product(fact, jobs.product_lookup_raw(spark, sf))
    got = {(r["table_name"], r["check_name"]): r["violations"] for r in Q.constraint_audit(du, dp, fact).collect()}
    f, u, p = fact.collect(), du.collect(), dp.collect()

    def pk(rows, key):
        c = Counter(tuple(r[k] for k in key) for r in rows)
        return sum(n for n in c.values() if n > 1)

    assert got[("fact_order", "pk")] == pk(f, ("order_id", "sku"))
    assert got[("dim_user", "pk")] == pk(u, ("user_id",))
    assert got[("dim_product", "pk")] == pk(p, ("sku",))
    users = {r["user_id"] for r in u}
    skus = {r["sku"] for r in p}
    assert got[("fact_order", "fk_user_id")] == sum(r["user_id"] not in users for r in f)
    assert got[("fact_order", "fk_sku")] == sum(r["sku"] not in skus for r in f)
    assert got[("dim_product", "length_name")] == sum(len(r["name"]) > 255 for r in p)
    assert got[("dim_user", "length_country")] == sum(len(r["country"]) > 8 for r in u)
    assert got[("fact_order", "length_currency")] == sum(r["currency"] is not None and len(r["currency"]) > 8 for r in f)
    expected_checks = {
        "dim_user": {"pk", "not_null_user_id", "length_user_id", "length_email", "length_country"},
        "dim_product": {"pk", "not_null_sku", "length_sku", "length_name", "length_category"},
        "fact_order": {"pk", "fk_user_id", "fk_sku", "not_null_order_id", "not_null_user_id", "not_null_sku",
                       "length_user_id", "length_sku", "length_order_id", "length_currency", "length_promo_code"},
    }
    assert {t: {c for (tt, c) in got if tt == t} for t in expected_checks} == expected_checks


def test_conform_counts_values_lost_by_the_cast(spark):
    # Made-up uncast rows: one price too large for decimal(12,2).
    rows = [("p_1", "A", "Home", Decimal("12.50")), ("p_2", None, "Toys", Decimal("12345678901.00")),
            ("p_3", "C", "Toys", None)]
    df = spark.createDataFrame(rows, "sku string, name string, category string, price decimal(38,2)")
    got = {r["column_name"]: (r["declared_type"], r["nulls_from_cast"])
           for r in Q.conform_schema({"dim_product": (df, DIM_PRODUCT)}).collect()}
    assert got == {"sku": ("string", 0), "name": ("string", 0), "category": ("string", 0),
                   "price": ("decimal(12,2)", 1)}


def test_conform_schema_job_lists_every_declared_column(spark, sf):
    rows = jobs.conform_schema(spark, sf).collect()
    assert len(rows) == 5 + 4 + 14
    assert all(r["nulls_from_cast"] >= 0 for r in rows)
    assert [r["column_name"] for r in rows if r["table_name"] == "fact_order"][:3] == ["order_id", "user_id", "sku"]
