"""Loads from files that hold one JSON array each.  All orders are made up."""

import json

import pytest
from pyspark.errors import PySparkException

from golden import SAMPLE_ORDERS, SAMPLE_PRODUCTS, SAMPLE_USERS, order
from order_frames import docs_frame, products_frame, users_frame
from ordertide.operators import star as S
from ordertide.operators.orders import latest_orders, normalize_orders, parse_order_docs
from ordertide.plans.batch import full_load_arrays
from ordertide.plans.upsert import read_quarantine
from ordertide.plans.warehouse import Warehouse
from ordertide.sources.curated import read_fact


@pytest.fixture()
def lookups(spark):
    return users_frame(spark, SAMPLE_USERS), products_frame(spark, SAMPLE_PRODUCTS)


def test_array_files_load_like_their_elements(spark, target, lookups, tmp_path):
    restated = order(503, 33, "2025-03-04T06:10:00Z", 7.0, ("p_11", 1, 7.0))  # as late as the first: the later file wins
    files = {"a.json": SAMPLE_ORDERS, "b.json": [restated, 5, None, "text", [1]], "c.json": []}
    for name, orders in files.items():
        (tmp_path / name).write_text(json.dumps(orders, indent=2))
    full_load_arrays(spark, str(tmp_path), *lookups, target)
    docs = docs_frame(spark, [*SAMPLE_ORDERS, restated])
    expected = S.fact_order(latest_orders(normalize_orders(parse_order_docs(docs))))
    got = read_fact(spark, Warehouse(target).fact_order)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
    rejects = {(r["source_file"][-6:], r["line_no"]) for r in read_quarantine(spark, Warehouse(target)).collect()}
    assert rejects == {("a.json", 3), *(("b.json", i) for i in range(1, 5))}


@pytest.mark.parametrize("text", ['[{"a": 1}, {"b"', '[{"a": 1}', '[{"a": 1},', '[1] [2]', '[1], [2]', '{"a": 1}', "", '"[1]"'])
def test_an_incomplete_file_fails_before_any_write(spark, lookups, tmp_path, text):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.json").write_text(json.dumps(SAMPLE_ORDERS))
    (tmp_path / "in" / "bad.json").write_text(text)
    with pytest.raises((PySparkException, ValueError), match="not a JSON array"):
        full_load_arrays(spark, str(tmp_path / "in"), *lookups, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_a_missing_file_fails_before_any_write(spark, lookups, tmp_path):
    (tmp_path / "a.json").write_text("[]")
    with pytest.raises(PySparkException):
        full_load_arrays(spark, [str(tmp_path / "a.json"), str(tmp_path / "b.json")], *lookups, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
