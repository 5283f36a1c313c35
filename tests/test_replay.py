"""The one-job daily replay against the daily incremental runs themselves.

Orders are made up: on-time orders, a late landing, a restatement the next
day, and a restatement landing the same day.
"""

import datetime as dt
import json

from order_frames import products_frame, users_frame
from golden import SAMPLE_PRODUCTS, SAMPLE_USERS
from ordertide.plans.replay import replay_daily_incremental, run_daily_incremental
from ordertide.plans.warehouse import Warehouse
from ordertide.schemas import ORDER_DOCS
from ordertide.sources.curated import read_fact

UTC = dt.timezone.utc


def order(oid, created, amount, sku="p_1", qty=1):
    return json.dumps({"order_id": oid, "user_id": "u_1", "amount": amount, "created_at": created,
                       "items": [{"sku": sku, "qty": qty, "price": amount}]})


def test_replay_equals_sequential_daily_runs(spark, tmp_path):
    rows = [
        (1, "f1", 0, dt.datetime(2025, 8, 20, 10, 5, tzinfo=UTC), order("o_1", "2025-08-20T10:00:00Z", 5.0)),
        (2, "f1", 1, dt.datetime(2025, 8, 20, 11, 5, tzinfo=UTC), order("o_2", "2025-08-20T11:00:00Z", 6.0)),
        # Lands two days late: never loaded by the daily schedule.
        (3, "f2", 0, dt.datetime(2025, 8, 22, 9, 0, tzinfo=UTC), order("o_3", "2025-08-20T12:00:00Z", 7.0)),
        # o_1 restated the next day: both versions stay, on their own dates.
        (4, "f2", 1, dt.datetime(2025, 8, 21, 9, 5, tzinfo=UTC), order("o_1", "2025-08-21T09:00:00Z", 8.0, "p_2")),
        # o_2 restated later the same day: the newer version replaces it.
        (5, "f2", 2, dt.datetime(2025, 8, 20, 18, 5, tzinfo=UTC), order("o_2", "2025-08-20T18:00:00Z", 9.0)),
        (6, "f3", 0, dt.datetime(2025, 8, 22, 8, 0, tzinfo=UTC), order("o_4", "2025-08-22T07:00:00Z", 3.0, "p_3")),
    ]
    docs = spark.createDataFrame(rows, ORDER_DOCS)
    users, products = users_frame(spark, SAMPLE_USERS), products_frame(spark, SAMPLE_PRODUCTS)
    seq, one = str(tmp_path / "sequential"), str(tmp_path / "replay")
    run_daily_incremental(spark, docs, users, products, seq, "2025-08-20", "2025-08-22")
    replay_daily_incremental(spark, docs, one)
    got = sorted(map(repr, read_fact(spark, Warehouse(one).fact_order).collect()))
    expected = sorted(map(repr, read_fact(spark, Warehouse(seq).fact_order).collect()))
    assert got == expected
    keys = {(r["order_id"], str(r["order_date"]), str(r["amount"])) for r in
            read_fact(spark, Warehouse(one).fact_order).collect()}
    assert keys == {("o_1", "2025-08-20", "5.00"), ("o_1", "2025-08-21", "8.00"),
                    ("o_2", "2025-08-20", "9.00"), ("o_4", "2025-08-22", "3.00")}
