"""Replaying the quarantine, rebuilding from the archive and erasing users.

The orders are the made-up tea shop sample plus made-up records with day-first
dates, restatements by another user and damaged text.
"""

import datetime as dt
import json
from pathlib import Path

import pytest

from golden import SAMPLE_ORDERS, SAMPLE_PRODUCTS, SAMPLE_USERS, order
from order_frames import T0, products_frame, users_frame
from ordertide.plans import upkeep as K
from ordertide.plans.batch import export_fact_snapshot, full_load, incremental_load, read_dimension
from ordertide.plans.upsert import read_order_versions, read_quarantine, upsert_batch
from ordertide.plans.warehouse import Warehouse
from ordertide.schemas import DIM_PRODUCT, DIM_USER, ORDER_DOCS
from ordertide.sources.curated import read_fact

DAY_FIRST = "dd/MM/yyyy HH:mm"
MORE = [
    order(501, 31, "07/03/2025 08:00", 8.0, ("p_10", 1, 8.0)),  # a later version of a stored order
    order(520, 77, "09/03/2025 10:30", 5.0, ("p_99", 1, 5.0)),  # a new order, user and product
    order(521, 77, "31/02/2025 10:30", 5.0, ("p_99", 1, 5.0)),  # no real date
    order(522, 77, "09/03/2025 10:30", 5.0),  # fails a later check once its date is read
    order(502, 77, "2025-03-09T19:30:00Z", 11.0, ("p_98", 1, 11.0)),  # another user's order, restated
    '{"order_id": "o_530", "user_id": "u_77", "cut off',
]


def landed(spark, bodies):
    rows = [
        (i + 1, f"landing/f{i % 3}.json", i, T0 + dt.timedelta(days=9 * i), b if isinstance(b, str) else json.dumps(b))
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, ORDER_DOCS)


@pytest.fixture()
def lookups(spark):
    return users_frame(spark, SAMPLE_USERS), products_frame(spark, SAMPLE_PRODUCTS)


def tables(spark, target):
    """Everything that readers of a warehouse see, in any order of rows."""
    wh = Warehouse(target)
    found = {
        "fact": read_fact(spark, wh.fact_order),
        "users": read_dimension(spark, wh.dim_user, DIM_USER),
        "products": read_dimension(spark, wh.dim_product, DIM_PRODUCT),
        "quarantine": read_quarantine(spark, wh),
        "versions": read_order_versions(spark, target),
    }
    return {name: sorted(map(repr, table.collect())) for name, table in found.items()}


def loaded(spark, docs, lookups, target):
    full_load(spark, docs, *lookups, target)
    return tables(spark, target)


def test_replayed_records_end_where_a_load_with_the_format_puts_them(spark, target, lookups):
    docs = landed(spark, [*SAMPLE_ORDERS, *MORE])
    full_load(spark, docs, *lookups, target)
    K.replay_quarantine(spark, *lookups, target, [DAY_FIRST])
    replayed = tables(spark, target)
    reasons = {r["doc_id"]: r["reject_reason"] for r in read_quarantine(spark, Warehouse(target)).collect()}
    n = len(SAMPLE_ORDERS)
    assert n + 1 not in reasons and n + 2 not in reasons
    assert (reasons[n + 3], reasons[n + 4]) == ("invalid_created_at", "no_items")
    K.replay_quarantine(spark, *lookups, target, [DAY_FIRST])
    assert tables(spark, target) == replayed
    K.rebuild_from_archive(spark, *lookups, target, [DAY_FIRST])
    assert tables(spark, target) == replayed


def test_a_rebuild_from_several_runs_equals_one_full_load(spark, target, lookups, tmp_path):
    docs = landed(spark, [*SAMPLE_ORDERS, *MORE])
    full_load(spark, docs.where("doc_id <= 4"), *lookups, target)
    incremental_load(spark, docs, *lookups, target, since="2025-03-04")
    upsert_batch(spark, docs.where("doc_id > 6"), *lookups, target)
    archived = K.read_archive(spark, Warehouse(target)).count()
    K.rebuild_from_archive(spark, *lookups, target)
    assert tables(spark, target) == loaded(spark, docs, lookups, str(tmp_path / "once"))
    assert K.read_archive(spark, Warehouse(target)).count() == archived


def test_a_rebuild_finds_latest_versions_without_moving_bodies(spark, target, lookups, monkeypatch):
    full_load(spark, landed(spark, SAMPLE_ORDERS), *lookups, target)
    monkeypatch.setattr(K, "drop_run_staging", lambda *_: None)
    K.rebuild_from_archive(spark, *lookups, target)
    staged = spark.read.parquet(f"{Warehouse(target).staging_root}/*/latest")
    assert staged.count() > 0 and "body" not in staged.columns


def test_without_an_archive_nothing_is_rebuilt(spark, target, lookups, tmp_path):
    with pytest.raises(ValueError, match="no archived records"):
        K.rebuild_from_archive(spark, *lookups, str(tmp_path / "new"))
    assert not (tmp_path / "new").exists()


def test_erased_users_leave_no_trace(spark, target, lookups, tmp_path):
    docs = landed(spark, [*SAMPLE_ORDERS, *MORE])
    before = loaded(spark, docs, lookups, target)
    export_fact_snapshot(spark, target)
    assert K.erase_users(spark, ["u_unknown", "u_7"], *lookups, target) == []
    assert tables(spark, target) == before
    assert K.erase_users(spark, ["u_77"], *lookups, target) == []
    others = docs.where("body NOT LIKE '%\"u_77\"%'")
    assert 0 < others.count() < docs.count()
    assert tables(spark, target) == loaded(spark, others, lookups, str(tmp_path / "others"))
    stored = [p for p in (spark.read.parquet(str(f)) for f in parquet_folders(target)) if not p.isEmpty()]
    assert stored and not any("u_77" in repr(row) for table in stored for row in table.collect())


def parquet_folders(target):
    return {file.parent for file in Path(target).rglob("*.parquet")}


@pytest.mark.parametrize("stop_at", range(1, 4))
def test_a_stopped_erasure_is_completed_by_the_next(spark, target, lookups, tmp_path, monkeypatch, stop_at):
    """Stopped at each write of the archive, once with the archived run gone and only its copy left."""
    docs = landed(spark, [*SAMPLE_ORDERS, *MORE])
    full_load(spark, docs, *lookups, target)
    write, calls = K.write_table, []

    def stopping(rows, path):
        calls.append(path)
        if len(calls) == stop_at:
            if stop_at == 2:  # the old rows are deleted, and the new ones not yet there
                unfinished = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
                rows.limit(0).write.mode("overwrite").option(unfinished, "false").parquet(path)
            raise InterruptedError
        write(rows, path)

    with monkeypatch.context() as patch:
        patch.setattr(K, "write_table", stopping)
        with pytest.raises(InterruptedError):
            K.erase_users(spark, ["u_77"], *lookups, target)
    assert len(K.erase_users(spark, ["u_77"], *lookups, target)) == 1  # what the stopped run left
    others = docs.where("body NOT LIKE '%\"u_77\"%'")
    assert tables(spark, target) == loaded(spark, others, lookups, str(tmp_path / "others"))
    assert K.read_archive(spark, Warehouse(target)).count() == others.count()
