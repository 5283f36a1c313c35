"""Baskets and cohorts on made-up orders."""

import datetime as dt
import random
from collections import Counter
from itertools import permutations

from ordertide.operators import behaviour


def test_large_orders_count_like_small_ones(spark, monkeypatch):
    monkeypatch.setattr(behaviour, "LARGE_BASKET", 4)
    draw = random.Random(5)
    baskets = {f"o_{i}": draw.choices([f"p_{k}" for k in range(12)], k=draw.choice([1, 2, 3, 20])) for i in range(80)}
    baskets["o_alone"] = ["p_alone", "p_alone"]
    fact = spark.createDataFrame([(o, s) for o, skus in baskets.items() for s in skus], "order_id string, sku string")
    orders = Counter(s for skus in baskets.values() for s in set(skus))
    pairs = Counter(p for skus in baskets.values() for p in permutations(set(skus), 2))
    expected = []
    for sku in orders:
        best = sorted((-n, b) for (a, b), n in pairs.items() if a == sku)[:5]
        expected += [(sku, k + 1, b, -n, orders[sku], -n / orders[sku]) for k, (n, b) in enumerate(best)]
    assert sorted(map(tuple, behaviour.bought_together(fact).collect())) == sorted(expected)


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(behaviour, "PAIRS_PER_TASK", 50, raising=False)
    lines = [(f"o_{i}", f"p_{k}") for i in range(10) for k in range(20)]
    found = behaviour.bought_together(spark.createDataFrame(lines, "order_id string, sku string"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan and ", 80" in plan  # 10 orders of 400 pairs
    assert found.count() == 20 * 5


def test_cohorts_have_a_row_for_every_month(spark):
    orders = [("a", 1), ("a", 1), ("a", 4), ("b", 1), ("c", 3)]
    rows = [(u, dt.datetime(2025, m, 28, tzinfo=dt.timezone.utc)) for u, m in orders]
    found = behaviour.cohort_retention(spark.createDataFrame(rows, "user_id string, created_at timestamp")).collect()
    assert sorted(map(tuple, found)) == [
        ("2025-01", 0, 2, 2, 1.0), ("2025-01", 1, 2, 0, 0.0), ("2025-01", 2, 2, 0, 0.0), ("2025-01", 3, 2, 1, 0.5),
        ("2025-03", 0, 1, 1, 1.0), ("2025-03", 1, 1, 0, 0.0),
    ]
