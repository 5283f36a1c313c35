"""File-by-file ingestion: versions across batches, late rows, restarts.

Orders are the made-up tea shop sample plus made-up restatements.
"""

import datetime as dt
import json

import pytest

from order_frames import T0, products_frame, users_frame
from golden import SAMPLE_ORDERS, SAMPLE_PRODUCTS, SAMPLE_USERS, order
from ordertide.operators import star as S
from ordertide.operators.orders import latest_orders, normalize_orders, parse_order_docs
from ordertide.plans import upsert as U
from ordertide.plans.batch import full_load
from ordertide.plans.warehouse import Warehouse
from ordertide.schemas import DIM_PRODUCT, DIM_USER, ORDER_DOCS, REJECTED_ORDERS
from ordertide.sources.curated import read_fact

RESTATED = [
    # o_501 restated three days later with one line, then o_502 restated at
    # the same second with a new amount (the later landing wins).
    order(501, 31, "2025-03-06T08:00:00Z", 8.0, ("p_10", 1, 8.0)),
    order(502, 32, "2025-03-03T19:30:00Z", 11.0, ("p_12", 1, 11.0)),
    order(509, 32, "yesterday", None),
]


def landed(spark):
    """Two hourly files: the sample, then the restatements a day later."""
    first = [(i + 1, "landing/f1.json", i, T0 + dt.timedelta(minutes=i), b) for i, b in enumerate(SAMPLE_ORDERS)]
    second = [(100 + i, "landing/f2.json", i, T0 + dt.timedelta(days=1, minutes=i), b)
              for i, b in enumerate(RESTATED)]
    rows = [(a, b, c, d, json.dumps(e)) for a, b, c, d, e in first + second]
    return spark.createDataFrame(rows, ORDER_DOCS)


def bag(df):
    return sorted(map(repr, df.collect()))


def test_ingestion_with_a_restart_equals_one_batch_build(spark, target):
    docs = landed(spark)
    users, products = users_frame(spark, SAMPLE_USERS), products_frame(spark, SAMPLE_PRODUCTS)
    U.ingest_new_files(spark, docs, users, products, target, until=T0 + dt.timedelta(hours=1))
    # A run that applied the second file but stopped before recording it.
    U.upsert_batch(spark, docs.where("source_file = 'landing/f2.json'"), users, products, target)
    U.ingest_new_files(spark, docs, users, products, target, until=T0 + dt.timedelta(days=2))
    assert U.ingest_new_files(spark, docs, users, products, target, until=T0 + dt.timedelta(days=3)) is None
    wh = Warehouse(target)
    expected = S.fact_order(latest_orders(normalize_orders(parse_order_docs(docs))))
    assert bag(read_fact(spark, wh.fact_order)) == bag(expected)
    fact = {(r["order_id"], r["order_date"]) for r in read_fact(spark, wh.fact_order).collect()}
    assert ("o_501", dt.date(2025, 3, 3)) not in fact and ("o_501", dt.date(2025, 3, 6)) in fact
    quarantine = spark.read.schema(REJECTED_ORDERS).parquet(wh.quarantine).collect()
    assert sorted(r["order_id"] for r in quarantine) == ["o_504", "o_509"]
    assert U.processed_files(spark, target).count() == 2


@pytest.mark.parametrize("rejects", [True, False])
def test_ingestion_continues_a_full_load(spark, target, rejects):
    """Later files replace the lines that the full load stored."""
    docs = landed(spark) if rejects else landed(spark).where("body not like '%o_504%' and body not like '%o_509%'")
    users, products = users_frame(spark, SAMPLE_USERS), products_frame(spark, SAMPLE_PRODUCTS)
    full_load(spark, docs.where("source_file = 'landing/f1.json'"), users, products, target)
    U.ingest_new_files(spark, docs, users, products, target, until=T0 + dt.timedelta(days=2))
    latest = latest_orders(normalize_orders(parse_order_docs(docs)))
    assert bag(read_fact(spark, Warehouse(target).fact_order)) == bag(S.fact_order(latest))
    assert U.read_order_versions(spark, target).count() == latest.count()
    assert spark.read.schema(REJECTED_ORDERS).parquet(Warehouse(target).quarantine).count() == 2 * rejects


@pytest.mark.parametrize("stop_at", ["dim_user", "dim_product", "write_fact_partitions", "order_versions"])
def test_a_batch_stopped_at_any_write_is_repaired_by_a_retry(spark, target, monkeypatch, stop_at):
    docs = landed(spark)
    users, products = users_frame(spark, SAMPLE_USERS), products_frame(spark, SAMPLE_PRODUCTS)
    first, second = docs.where("source_file = 'landing/f1.json'"), docs.where("source_file = 'landing/f2.json'")
    U.upsert_batch(spark, first, users, products, target, exact_dimensions=True)

    with monkeypatch.context() as patch:
        if stop_at == "order_versions":  # after the fact, before the versions
            patch.setattr(U, "clear_fact_dates", stopped)
        elif stop_at == "write_fact_partitions":
            patch.setattr(U, stop_at, stopped)
        else:
            replace = U.replace_dimension
            patch.setattr(
                U, "replace_dimension",
                lambda rows, path, schema: stopped() if path.endswith(stop_at) else replace(rows, path, schema),
            )
        with pytest.raises(InterruptedError):
            U.upsert_batch(spark, second, users, products, target, exact_dimensions=True)
    U.upsert_batch(spark, second, users, products, target, exact_dimensions=True)

    wh = Warehouse(target)
    latest = latest_orders(normalize_orders(parse_order_docs(docs)))
    fact = S.fact_order(latest)
    assert bag(read_fact(spark, wh.fact_order)) == bag(fact)
    assert bag(U.read_dimension(spark, wh.dim_user, DIM_USER)) == bag(S.dim_user(latest, users))
    assert bag(U.read_dimension(spark, wh.dim_product, DIM_PRODUCT)) == bag(S.dim_product(fact, products))


def stopped(*args, **kwargs):
    raise InterruptedError


def test_bodies_are_not_moved_to_find_the_latest_versions(spark, target):
    users, products = users_frame(spark, SAMPLE_USERS), products_frame(spark, SAMPLE_PRODUCTS)
    result = U.upsert_batch(spark, landed(spark), users, products, target, drop_staging=False)
    assert "body" not in spark.read.parquet(Warehouse(target).staging(result.run_id, "winners")).columns


def test_a_run_scans_only_the_time_in_which_its_files_landed(spark, target, tmp_path, monkeypatch):
    path, batches, apply = str(tmp_path / "docs"), [], U.upsert_batch

    def watched(session, docs, *args, **kwargs):
        batches.append((docs.count(), docs._jdf.queryExecution().executedPlan().toString()))
        return apply(session, docs, *args, **kwargs)

    landed(spark).write.parquet(path)
    monkeypatch.setattr(U, "upsert_batch", watched)
    users, products = users_frame(spark, SAMPLE_USERS), products_frame(spark, SAMPLE_PRODUCTS)
    for days in (1, 2):
        until = T0 + dt.timedelta(days=days)
        U.ingest_new_files(spark, spark.read.parquet(path), users, products, target, until)
    assert [n for n, _ in batches] == [len(SAMPLE_ORDERS), len(RESTATED)]
    assert all("GreaterThanOrEqual(received_at" in plan for _, plan in batches)
