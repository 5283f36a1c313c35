"""HTTP source with an injected transport, and the type 2 user history.

Endpoints, responses and lookup rows are made up for the tests; no network
is used.
"""

import datetime as dt
import json
import sys

import pytest
from pyspark.sql import functions as F
from pyspark import cloudpickle

from golden import SAMPLE_ORDERS
from ordertide.operators.history import apply_delivery, empty_history, fact_with_country, history_from_deliveries
from ordertide.schemas import USER_DELIVERIES
from ordertide.sources.http import fetch_with_retries, join_url, read_orders_http

# Test transports are shipped to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyTransport:
    """Fails the first ``failures`` calls, then serves ``body``."""

    def __init__(self, failures, body="[]"):
        self.failures, self.body, self.calls = failures, body, 0

    def __call__(self, url, timeout):
        self.calls += 1
        if self.calls <= self.failures:
            raise ConnectionError(f"refused: {url}")
        return self.body


def test_join_url():
    assert join_url("http://api.example.com/", "/orders") == "http://api.example.com/orders"
    assert join_url("http://api.example.com", "orders") == "http://api.example.com/orders"
    assert join_url(None, "file.json") == "file.json"


def test_retry_success_after_one_failure_with_linear_backoff():
    waits = []
    t = FlakyTransport(1, "[1]")
    assert fetch_with_retries("u", t, sleep=waits.append) == ("[1]", 2)
    assert t.calls == 2 and waits == [1.0]


def test_retry_gives_up_after_three_calls():
    waits = []
    t = FlakyTransport(10)
    with pytest.raises(ConnectionError):
        fetch_with_retries("u", t, sleep=waits.append)
    assert t.calls == 3 and waits == [1.0, 2.0]


def serve_samples(url, timeout):
    day = url.rsplit("/", 1)[-1]
    return json.dumps([o for o in SAMPLE_ORDERS if (o.get("created_at") or "").startswith(day)])


def test_http_source_splits_arrays_into_records(spark):
    endpoints = spark.createDataFrame([("2025-03-03",), ("2025-03-04",), ("2025-03-05",)], "endpoint string")
    docs = read_orders_http(endpoints, base_url="http://api.example.com/orders", transport=serve_samples,
                            parallelism=3)
    rows = docs.collect()
    assert len(rows) == 6
    assert {r["source_file"] for r in rows} == {f"http://api.example.com/orders/2025-03-0{i}" for i in (3, 4, 5)}
    assert all(json.loads(r["body"])["order_id"].startswith("o_") for r in rows)


def deliveries(spark):
    """Made-up deliveries: changes, changes taken back, repeated and missing users."""
    rows = [
        (1, 1, "u_1", "a@example.com", "2024-01-01", "US"), (2, 1, "u_2", None, "not available", "NA"),
        (3, 1, "u_3", "c@example.com", "2024-01-03", "MX"), (4, 1, "u_3", "c@example.com", "2024-01-03", "CA"),
        (5, 2, "u_1", "a@example.com", "2024-01-01", "CA"), (6, 2, "u_2", "", "yesterday", "null"),
        (7, 3, "u_1", "a@example.com", "2024-01-01T00:00", "US"), (8, 3, "u_4", "D@example.com", None, "BR"),
        (9, 4, "u_1", "a@example.com", "2024-01-01 00:00", "US"),
    ]
    rows = [(i, dt.datetime(2025, month, 1, tzinfo=dt.timezone.utc), *rest) for i, month, *rest in rows]
    return spark.createDataFrame(rows, USER_DELIVERIES)


def test_history_one_by_one_at_once_and_twice_is_the_same(spark):
    all_ = deliveries(spark)
    at_once = sorted(map(repr, history_from_deliveries(all_).collect()))
    stored = empty_history(spark)
    for month in (1, 2, 3, 4, 4):
        stored = apply_delivery(stored, all_.where(F.month("delivered_at") == month))
    assert sorted(map(repr, stored.collect())) == at_once
    versions = {(r.user_id, r.country, r.valid_from.month, r.valid_to and r.valid_to.month, r.is_current) for r in stored.collect()}
    assert versions == {
        ("u_1", "US", 1, 2, False), ("u_1", "CA", 2, 3, False), ("u_1", "US", 3, None, True),
        ("u_2", "UNKNOWN", 1, None, True), ("u_3", "CA", 1, None, True), ("u_4", "BR", 3, None, True),
    }


def test_order_lines_keep_the_country_of_their_time(spark):
    orders = [("o_1", "u_1", 1, 15), ("o_1", "u_1", 1, 15), ("o_2", "u_1", 2, 1), ("o_3", "u_4", 2, 9), ("o_4", "u_9", 2, 9)]
    rows = [(o, u, "p", None, dt.datetime(2025, m, d, tzinfo=dt.timezone.utc)) for o, u, m, d in orders]
    fact = spark.createDataFrame(rows, "order_id string, user_id string, sku string, line_total decimal(12,2), created_at timestamp")
    found = fact_with_country(fact, history_from_deliveries(deliveries(spark))).collect()
    assert sorted((r.order_id, str(r.country_at_order), str(r.country_now)) for r in found) == [
        ("o_1", "US", "US"), ("o_1", "US", "US"), ("o_2", "CA", "US"), ("o_3", "None", "BR"), ("o_4", "None", "None"),
    ]
