"""Batch loads into a warehouse folder: round trips, reruns and increments.

All orders are the made-up tea shop sample or small made-up variants.
"""

import datetime as dt
import os

import pytest

from order_frames import docs_frame, products_frame, users_frame
from golden import SAMPLE_ORDERS, SAMPLE_PRODUCTS, SAMPLE_USERS
from ordertide.operators import star as S
from ordertide.operators.orders import latest_orders, normalize_orders, parse_order_docs
from ordertide.plans import batch as B
from ordertide.plans.profile import rows_per_partition, table_summary
from ordertide.plans.warehouse import Warehouse
from ordertide.schemas import DIM_PRODUCT, DIM_USER, REJECTED_ORDERS, RUN_STATE
from ordertide.sources.curated import read_fact, scan_fact_day


def inputs(spark, bodies=SAMPLE_ORDERS):
    return docs_frame(spark, bodies), users_frame(spark, SAMPLE_USERS), products_frame(spark, SAMPLE_PRODUCTS)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_full_load_round_trip(spark, target):
    docs, users, products = inputs(spark)
    result = B.full_load(spark, docs, users, products, target)
    wh = Warehouse(target)
    expected = S.fact_order(latest_orders(normalize_orders(parse_order_docs(docs))))
    assert rows(read_fact(spark, wh.fact_order)) == rows(expected)
    assert read_fact(spark, wh.fact_order).columns == expected.columns
    assert spark.read.schema(DIM_USER).parquet(wh.dim_user).count() == 4
    assert spark.read.schema(DIM_PRODUCT).parquet(wh.dim_product).count() == 4
    quarantine = spark.read.schema(REJECTED_ORDERS).parquet(wh.quarantine).collect()
    assert [(r["order_id"], r["reject_reason"]) for r in quarantine] == [("o_504", "missing_created_at")]
    assert result.high_water == dt.date(2025, 3, 5)
    m = result.metrics
    assert m["records_read"] == 7 and m["records_valid"] == 6 and m["rejected_missing_created_at"] == 1
    assert m["duplicates_removed"] == 1 and m["orders_kept"] == 5
    assert m["rows_fact_order"] == 7 and m["prices_defaulted"] == 1
    assert m["records_read"] == m["records_valid"] + sum(v for k, v in m.items() if k.startswith("rejected_"))
    stored = {r["metric"]: r["value"] for r in B.read_run_metrics(spark, target, result.run_id).collect()}
    assert stored == m
    state = spark.read.schema(RUN_STATE).parquet(wh.run_state).collect()
    assert [r["last_processed_date"] for r in state] == [dt.date(2025, 3, 5)]
    day = scan_fact_day(spark, wh.fact_order, "2025-03-05")
    assert day.count() == 3 and day.columns == expected.columns
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "order_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_rerun_and_restart_change_nothing(spark, target):
    docs, users, products = inputs(spark)
    with pytest.raises(B.StopRun):
        B.full_load(spark, docs, users, products, target, stop_after="dimensions")
    B.full_load(spark, docs, users, products, target)
    first = rows(read_fact(spark, Warehouse(target).fact_order))
    B.full_load(spark, docs, users, products, target)
    wh = Warehouse(target)
    assert rows(read_fact(spark, wh.fact_order)) == first
    assert spark.read.schema(DIM_USER).parquet(wh.dim_user).count() == 4
    assert spark.read.schema(REJECTED_ORDERS).parquet(wh.quarantine).count() == 1
    runs = spark.read.parquet(wh.raw).select("run_id").distinct().count()
    assert runs == 3


def test_incremental_keeps_history_and_merges_dimensions(spark, target):
    docs, users, products = inputs(spark)
    B.full_load(spark, docs, users, products, target)
    B.incremental_load(spark, docs, users, products, target, since="2025-03-05")
    wh = Warehouse(target)
    assert read_fact(spark, wh.fact_order).count() == 7
    dims = {r["user_id"]: r["first_order_date"] for r in spark.read.schema(DIM_USER).parquet(wh.dim_user).collect()}
    assert len(dims) == 4 and dims["u_31"] == dt.datetime(2025, 3, 3, 8)
    assert spark.read.schema(DIM_PRODUCT).parquet(wh.dim_product).count() == 4


def test_incremental_into_empty_target(spark, target):
    docs, users, products = inputs(spark)
    result = B.incremental_load(spark, docs, users, products, target, since="2025-03-04")
    wh = Warehouse(target)
    assert result.metrics["orders_kept"] == 3
    assert read_fact(spark, wh.fact_order).count() == 4
    dims = {r["user_id"]: r["first_order_date"] for r in spark.read.schema(DIM_USER).parquet(wh.dim_user).collect()}
    assert dims["u_31"] == dt.datetime(2025, 3, 5, 12)


def test_empty_batch_writes_nothing_and_keeps_the_mark(spark, target):
    docs, users, products = inputs(spark)
    B.full_load(spark, docs, users, products, target)
    result = B.incremental_load(spark, docs, users, products, target, since="2030-01-01")
    assert result.high_water is None
    assert B.read_high_water(spark, target) == dt.date(2025, 3, 5)
    assert read_fact(spark, Warehouse(target).fact_order).count() == 7


@pytest.mark.parametrize("bad", ["2025-08-21T10:00:00", "2025-02-30", "yesterday", dt.datetime(2025, 1, 1)])
def test_cutoff_is_validated_before_any_write(spark, target, bad):
    docs, users, products = inputs(spark)
    with pytest.raises(ValueError):
        B.incremental_load(spark, docs, users, products, target, since=bad)
    with pytest.raises(Exception):
        spark.read.parquet(Warehouse(target).raw).count()


def test_resume_from_state(spark, target):
    docs, users, products = inputs(spark)
    first = B.resume_from_state(spark, docs, users, products, target)
    assert first.metrics["orders_kept"] == 5
    second = B.resume_from_state(spark, docs, users, products, target)
    assert second.metrics["orders_kept"] == 2
    assert read_fact(spark, Warehouse(target).fact_order).count() == 7
    with pytest.raises(ValueError):
        B.resume_from_state(spark, docs, users, products, target, since="2025-08-01")


def test_reprocess_days_replaces_only_the_range(spark, target):
    docs, users, products = inputs(spark)
    B.full_load(spark, docs, users, products, target)
    changed = [dict(o) for o in SAMPLE_ORDERS[:4]]
    emptied = B.reprocess_days(spark, docs_frame(spark, changed), target, "2025-03-04", "2025-03-05")
    assert emptied == [dt.date(2025, 3, 5)]
    fact = read_fact(spark, Warehouse(target).fact_order)
    per_day = {r["order_date"]: r["count"] for r in fact.groupBy("order_date").count().collect()}
    assert per_day == {dt.date(2025, 3, 3): 3, dt.date(2025, 3, 4): 1}


def test_export_and_profiles(spark, target):
    docs, users, products = inputs(spark)
    B.full_load(spark, docs, users, products, target)
    snap = B.export_fact_snapshot(spark, target)
    assert snap.count() == 7
    per_day = rows(rows_per_partition(spark, target))
    assert all(r[1] == r[2] for r in per_day) and len(per_day) == 3
    summary = {r["table_name"]: r for r in table_summary(spark, target).collect()}
    assert summary["fact_order"]["rows"] == 7 and summary["fact_order"]["partitions"] == 3
    assert summary["rejected_orders"]["rows"] == 1
    assert all(summary[t]["files"] >= 1 and summary[t]["bytes"] >= 1 for t in summary)


def test_json_array_and_lines_sources(spark, tmp_path):
    import json

    from ordertide.sources.files import read_orders_json_array, read_orders_json_lines

    array_file = tmp_path / "arr" / "orders.json"
    array_file.parent.mkdir()
    array_file.write_text(json.dumps(SAMPLE_ORDERS[:3] + [17]))
    arr = read_orders_json_array(spark, str(array_file.parent))
    assert arr.count() == 4
    assert [r["line_no"] for r in arr.orderBy("line_no").collect()] == [0, 1, 2, 3]
    lines_file = tmp_path / "lines" / "orders.jsonl"
    lines_file.parent.mkdir()
    lines_file.write_text("\n".join(json.dumps(o) for o in SAMPLE_ORDERS))
    lines = read_orders_json_lines(spark, str(lines_file.parent))
    assert lines.count() == 7
    bad = tmp_path / "bad" / "orders.json"
    bad.parent.mkdir()
    bad.write_text(json.dumps(SAMPLE_ORDERS)[:-40])
    with pytest.raises(Exception):
        read_orders_json_array(spark, str(bad.parent)).count()


def test_metric_names(spark, target):
    docs, users, products = inputs(spark)
    full = B.full_load(spark, docs, users, products, target)
    assert set(full.metrics) == {
        "records_read", "records_valid", "rejected_malformed", "rejected_missing_id",
        "rejected_missing_created_at", "rejected_invalid_created_at", "rejected_no_items",
        "duplicates_removed", "orders_kept", "prices_defaulted", "rows_dim_user", "rows_dim_product",
        "rows_fact_order",
    }
    incr = B.incremental_load(spark, docs, users, products, target, since="2025-03-04")
    m = incr.metrics
    assert m["records_cut"] == 3
    assert m["records_read"] == m["records_valid"] + m["records_cut"] + sum(
        v for k, v in m.items() if k.startswith("rejected_"))


def test_empty_input_keeps_schemas_and_overwrites_nothing(spark, target):
    docs, users, products = inputs(spark, bodies=[])
    result = B.full_load(spark, docs, users, products, target)
    wh = Warehouse(target)
    assert result.high_water is None and result.metrics["records_read"] == 0
    assert read_fact(spark, wh.fact_order).count() == 0
    assert spark.read.schema(DIM_USER).parquet(wh.dim_user).columns == [f.name for f in DIM_USER.fields]
    assert B.read_high_water(spark, target) is None
    full, _, _ = inputs(spark)
    B.full_load(spark, full, users, products, target)
    B.full_load(spark, docs, users, products, target)
    assert read_fact(spark, wh.fact_order).count() == 7
    assert spark.read.schema(DIM_USER).parquet(wh.dim_user).count() == 4
    assert B.read_high_water(spark, target) == dt.date(2025, 3, 5)


def test_dimension_survives_failed_writes(spark, target, monkeypatch):
    """However often writes fail part-way, every stored row is still there."""
    path, write = Warehouse(target).dim_product, B.write_table
    stored = [(f"p_{i}", "n", "c", None) for i in range(3)]
    B.replace_dimension(spark.createDataFrame(stored, DIM_PRODUCT), path, DIM_PRODUCT)
    more = spark.createDataFrame([*stored, ("p_9", "n", "c", None)], DIM_PRODUCT)

    for allowed in (1, 1, 0, 2, 1, 0):
        left = [allowed]

        def failing(rows, where):
            if not left[0]:  # as a stopped job leaves it: some files, no marker
                rows.limit(1).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(where)
                raise RuntimeError("stopped")
            left[0] -= 1
            write(rows, where)

        monkeypatch.setattr(B, "write_table", failing)
        with pytest.raises(RuntimeError):
            B.replace_dimension(more, path, DIM_PRODUCT)
            B.replace_dimension(more, path, DIM_PRODUCT)
        assert {r.sku for r in B.read_dimension(spark, path, DIM_PRODUCT).collect()} >= {"p_0", "p_1", "p_2"}
    monkeypatch.setattr(B, "write_table", write)
    B.replace_dimension(more, path, DIM_PRODUCT)
    assert B.read_dimension(spark, path, DIM_PRODUCT).count() == 4


def test_an_unreadable_mark_means_a_full_load(spark, target):
    docs, users, products = inputs(spark)
    B.full_load(spark, docs, users, products, target)
    for name in os.listdir(Warehouse(target).run_state):
        if name.endswith(".parquet"):
            with open(f"{Warehouse(target).run_state}/{name}", "wb") as file:
                file.write(b"damaged")
        elif name.endswith(".crc"):
            os.remove(f"{Warehouse(target).run_state}/{name}")
    before = rows(read_fact(spark, Warehouse(target).fact_order))
    result = B.resume_from_state(spark, docs, users, products, target)
    assert result.metrics["orders_kept"] == 5
    assert rows(read_fact(spark, Warehouse(target).fact_order)) == before
