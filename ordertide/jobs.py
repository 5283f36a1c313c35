"""Ready-made jobs over an input folder.

Each job takes a session and a folder holding the landed-record table
``order_docs`` and the lookup tables ``user_lookup`` and ``product_lookup``
(Parquet), and returns a DataFrame.  Jobs that write (loads, exports,
profiles of written tables) build their warehouse in a fresh folder below
the session's ``spark.checkpoint.dir``, which must name a shared file system
on a cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import behaviour as V
from ordertide.operators import history as H
from ordertide.operators import orders as O
from ordertide.operators import quality as Q
from ordertide.operators import reports as R
from ordertide.operators import sketches as K
from ordertide.operators import star as S
from ordertide.plans import batch as B
from ordertide.plans.profile import rows_per_partition as _rows_per_partition
from ordertide.plans.profile import table_summary as _table_summary
from ordertide.plans.sinks import stage, write_quarantine
from ordertide.plans.warehouse import Warehouse, new_run_id
from ordertide.schemas import (
    DIM_PRODUCT,
    DIM_USER,
    FACT_ORDER,
    ORDER_DOCS,
    PRODUCT_LOOKUP,
    REJECTED_ORDERS,
    RUN_STATE,
    USER_DELIVERIES,
    USER_LOOKUP,
    column_names,
)
from ordertide.session import checkpoint_root, ensure_utc
from ordertide.sources.curated import read_fact, scan_fact_day as _scan_fact_day
from ordertide.sources.files import read_order_docs, read_table


# ---------------------------------------------------------------- inputs


def order_docs(spark: SparkSession, input_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_order_docs(spark, f"{input_dir.rstrip('/')}/order_docs.parquet")


def user_lookup_raw(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, f"{input_dir.rstrip('/')}/user_lookup.parquet", USER_LOOKUP)


def product_lookup_raw(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, f"{input_dir.rstrip('/')}/product_lookup.parquet", PRODUCT_LOOKUP)


def parsed_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return O.parse_order_docs(order_docs(spark, input_dir))


def fresh_target(spark: SparkSession, name: str) -> str:
    """A new warehouse folder below the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/ordertide-warehouse/{name}-{new_run_id()}"


# ---------------------------------------------------------------- extract


def extract_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """The user lookup as text, missing-value tokens as NULL."""
    return S.lookup_users(user_lookup_raw(spark, input_dir))


def extract_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """The product catalogue as text, missing-value tokens as NULL."""
    return S.lookup_products(product_lookup_raw(spark, input_dir))


# ---------------------------------------------------------------- orders


def normalize_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Valid order records, typed."""
    return O.normalize_orders(parsed_orders(spark, input_dir))


def rejected_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rejected records with their reason (the quarantine)."""
    return O.rejected_orders(parsed_orders(spark, input_dir)).select(
        "doc_id", "order_id", "reject_reason", "body"
    )


def latest_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """The latest valid version of each order."""
    return O.latest_orders(normalize_orders(spark, input_dir))


def shared_latest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Latest versions computed once for jobs that read them in several branches.

    The parse and the deduplication shuffle run once; the result is written
    as a Parquet table in the shared ``spark.checkpoint.dir`` and read back,
    which cuts the lineage (a lost executor re-reads the table instead of
    parsing again) and lets each branch read only the columns it needs.
    """
    path = f"{checkpoint_root(spark)}/ordertide-stage/{new_run_id()}/latest_orders"
    return stage(latest_orders(spark, input_dir), path)


def normalize_order_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Valid order records, typed and with defaults, without where they landed."""
    return normalize_orders(spark, input_dir).select(
        "doc_id", "order_id", "user_id", "amount", "currency", "created_at", "items", "promo_code"
    )


def rejected_order_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """The quarantine as stored: every rejected record with the first check that it failed."""
    quarantine = Warehouse(fresh_target(spark, "rejected_order_records")).quarantine
    write_quarantine(O.rejected_orders(parsed_orders(spark, input_dir)), quarantine)
    return B.read_or_empty(spark, quarantine, REJECTED_ORDERS).select("doc_id", "order_id", "reject_reason", "body")


def latest_order_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Latest versions without their items: one row per order."""
    return latest_orders(spark, input_dir).select(
        "doc_id", "order_id", "user_id", "amount", "currency", "created_at", "promo_code"
    )


# ---------------------------------------------------------------- star schema


def build_fact_order(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.fact_order(latest_orders(spark, input_dir))


def build_dim_user(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.dim_user(latest_orders(spark, input_dir), user_lookup_raw(spark, input_dir))


def build_dim_product(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.dim_product(build_fact_order(spark, input_dir), product_lookup_raw(spark, input_dir))


def conform_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    latest = shared_latest(spark, input_dir)
    fact_u = S.fact_order_uncast(latest)
    return Q.conform_schema(
        {
            "dim_user": (S.dim_user_uncast(latest, user_lookup_raw(spark, input_dir)), DIM_USER),
            "dim_product": (
                S.dim_product_uncast(S.conform(fact_u, FACT_ORDER), product_lookup_raw(spark, input_dir)),
                DIM_PRODUCT,
            ),
            "fact_order": (fact_u, FACT_ORDER),
        }
    )


def constraint_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    latest = shared_latest(spark, input_dir)
    fact = S.fact_order(latest)
    return Q.constraint_audit(
        S.dim_user(latest, user_lookup_raw(spark, input_dir)),
        S.dim_product(fact, product_lookup_raw(spark, input_dir)),
        fact,
    )


# ---------------------------------------------------------------- reports


def order_last_updated(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.order_last_updated(build_fact_order(spark, input_dir))


def daily_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.daily_sales(build_fact_order(spark, input_dir))


def daily_sales_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.daily_sales_trend(build_fact_order(spark, input_dir))


def product_sales_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    fact = S.fact_order(shared_latest(spark, input_dir))
    return R.product_sales_by_category(fact, S.dim_product(fact, product_lookup_raw(spark, input_dir)))


def top_products(spark: SparkSession, input_dir: str, n: int = 10) -> DataFrame:
    fact = S.fact_order(shared_latest(spark, input_dir))
    return R.top_products(fact, S.dim_product(fact, product_lookup_raw(spark, input_dir)), n)


def country_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    latest = shared_latest(spark, input_dir)
    return R.country_sales(S.dim_user(latest, user_lookup_raw(spark, input_dir)), S.fact_order(latest))


def country_user_share(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.country_user_share(country_sales(spark, input_dir))


def units_per_order_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.units_per_order_histogram(build_fact_order(spark, input_dir))


def order_value_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.order_value_histogram(build_fact_order(spark, input_dir))


def orders_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.orders_by_month(build_fact_order(spark, input_dir))


def top_skus_by_units(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.top_skus_by_units(build_fact_order(spark, input_dir))


def fact_preview(spark: SparkSession, input_dir: str, n: int = 10) -> DataFrame:
    return R.fact_preview(build_fact_order(spark, input_dir), n)


# ---------------------------------------------------------------- quality


def unknown_lookup_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    latest = shared_latest(spark, input_dir)
    return Q.unknown_lookup_keys(
        latest, S.fact_order(latest), user_lookup_raw(spark, input_dir), product_lookup_raw(spark, input_dir)
    )


def duplicate_lookup_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.duplicate_lookup_keys(user_lookup_raw(spark, input_dir), product_lookup_raw(spark, input_dir))


def price_vs_catalogue(spark: SparkSession, input_dir: str) -> DataFrame:
    fact = S.fact_order(shared_latest(spark, input_dir))
    return Q.price_vs_catalogue(fact, S.dim_product(fact, product_lookup_raw(spark, input_dir)))


def amount_line_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.amount_line_gap(build_fact_order(spark, input_dir))


def reject_rate_alert(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.reject_rate_alert(parsed_orders(spark, input_dir))


def field_quality_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.field_quality_profile(order_docs(spark, input_dir))


def schema_drift_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.schema_drift_keys(order_docs(spark, input_dir))


def late_arrivals(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.late_arrivals(normalize_orders(spark, input_dir))


def approx_order_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.approx_order_value_quantiles(latest_orders(spark, input_dir))


def approx_top_skus(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.approx_top_skus(build_fact_order(spark, input_dir))


# ---------------------------------------------------------------- loads


def _full_load_into(spark: SparkSession, input_dir: str, name: str) -> tuple[str, B.RunResult]:
    target = fresh_target(spark, name)
    result = B.full_load(
        spark,
        order_docs(spark, input_dir),
        user_lookup_raw(spark, input_dir),
        product_lookup_raw(spark, input_dir),
        target,
    )
    return target, result


def full_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the whole batch job into a fresh warehouse; return the written fact."""
    target, _ = _full_load_into(spark, input_dir, "full_load")
    return read_fact(spark, Warehouse(target).fact_order)


def scan_fact_day(spark: SparkSession, input_dir: str, day: str = "2025-11-28") -> DataFrame:
    """One stored day of the fact written by a full load."""
    target, _ = _full_load_into(spark, input_dir, "scan_fact_day")
    return _scan_fact_day(spark, Warehouse(target).fact_order, dt.date.fromisoformat(day))


def update_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """The state row appended by a full load."""
    target, result = _full_load_into(spark, input_dir, "update_state")
    return (
        B.read_or_empty(spark, Warehouse(target).run_state, RUN_STATE)
        .where(F.col("run_id") == result.run_id)
        .select("last_processed_date", "last_run")
    )


def run_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """The metrics of a full load, as stored."""
    target, result = _full_load_into(spark, input_dir, "run_metrics")
    return B.read_run_metrics(spark, target, result.run_id)


def rows_per_partition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact rows per day in the unpartitioned export and in each partition."""
    target, _ = _full_load_into(spark, input_dir, "rows_per_partition")
    B.export_fact_snapshot(spark, target)
    return _rows_per_partition(spark, target)


def table_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows, files, partitions and bytes of each written table."""
    target, _ = _full_load_into(spark, input_dir, "table_summary")
    return _table_summary(spark, target)


def daily_incremental_replay(spark: SparkSession, input_dir: str) -> DataFrame:
    """The fact left by replaying one daily incremental run per landing day."""
    from ordertide.plans.replay import replay_daily_incremental

    target = fresh_target(spark, "daily_incremental_replay")
    replay_daily_incremental(spark, order_docs(spark, input_dir), target)
    return read_fact(spark, Warehouse(target).fact_order)


def user_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, f"{input_dir.rstrip('/')}/user_deliveries.parquet", USER_DELIVERIES)


def dim_user_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every version of every user: the latest delivery applied to the history before it."""
    deliveries = user_deliveries(spark, input_dir)
    latest = F.lit(deliveries.agg(F.max("delivered_at")).first()[0]).cast("timestamp")
    stored = H.history_from_deliveries(deliveries.where(F.col("delivered_at") < latest))
    return H.apply_delivery(stored, deliveries.where(F.col("delivered_at") == latest))


def fact_country_at_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every order line with its user's country at the time of the order, and now."""
    history = H.history_from_deliveries(user_deliveries(spark, input_dir))
    return H.fact_with_country(build_fact_order(spark, input_dir), history)


def bought_together(spark: SparkSession, input_dir: str, k: int = 5) -> DataFrame:
    """For each product the ``k`` others most often ordered with it."""
    path = f"{checkpoint_root(spark)}/ordertide-stage/{new_run_id()}/order_skus"
    return V.bought_together(stage(build_fact_order(spark, input_dir).select("order_id", "sku"), path), k)


def cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many users of each first-order month came back in each later month."""
    return V.cohort_retention(latest_orders(spark, input_dir))


def archive_raw_order_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """The raw archive of a full load: every landed record, before any filter, with the id of its run."""
    target, result = _full_load_into(spark, input_dir, "archive_raw_order_records")
    archived = spark.read.schema(ORDER_DOCS).parquet(f"{Warehouse(target).raw}/run_id={result.run_id}")
    return archived.select(F.lit(result.run_id).alias("run_id"), *column_names(ORDER_DOCS))
