"""Upsert of order batches into the curated tables.

Used by file-by-file ingestion (:func:`ingest_new_files`) and by the
streaming job.  Each batch of landed records is validated, and every order
in it is compared with its stored current version.  When the batch holds a
newer version (greater ``created_at``, then later landing), that version's
lines replace the order's stored lines, wherever they were stored, including
another date.  The result after any sequence of batches equals a single
batch build over all their records, whatever the batch boundaries.

State kept next to the curated tables:

* ``order_versions``: the current version key of each order, partitioned by
  that version's ``order_date``;
* ``processed_files``: the landing files already applied, so a rerun skips
  them and a restart resumes where the last completed run stopped.

Only the fact dates that gain or lose lines are rewritten (staged first,
then a dynamic partition overwrite; dates left without lines are cleared).
Every write of a batch is idempotent, and ``processed_files`` is appended
last, so a batch interrupted at any point is simply applied again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ordertide.functions.timeparse import parse_instant
from ordertide.operators.orders import LANDING_ORDER, latest_orders, normalize_orders, parse_order_docs
from ordertide.operators.star import (
    UNKNOWN_COUNTRY,
    UNKNOWN_EMAIL,
    conform,
    dim_product as build_dim_product,
    dim_user as build_dim_user,
    fact_order_uncast,
    first_orders,
    lookup_users,
)
from ordertide.plans.batch import (
    is_missing,
    merge_dim_product,
    merge_dim_user,
    read_dimension,
    read_or_empty,
    replace_dimension,
)
from ordertide.plans.sinks import (
    append_rows,
    drop_run_staging,
    clear_fact_dates,
    clear_partitions,
    stage,
    write_fact_partitions,
    write_order_versions,
    write_quarantine,
    write_raw_archive,
)
from ordertide.plans.warehouse import Warehouse, new_run_id
from ordertide.schemas import (
    DIM_PRODUCT,
    DIM_USER,
    FACT_ORDER,
    ORDER_DOCS,
    ORDER_VERSIONS,
    QUARANTINE,
    column_names,
)
from ordertide.session import ensure_utc
from ordertide.sources.curated import read_fact

PROCESSED_FILES = StructType(
    [
        StructField("source_file", StringType()),
        StructField("run_id", StringType()),
        StructField("processed_at", TimestampType()),
    ]
)

_VERSION_KEY = ["created_at", *LANDING_ORDER]


def _key() -> Column:
    """A record's version key; structs compare field by field."""
    return F.struct(*[F.col(c).alias(c) for c in _VERSION_KEY])


@dataclass
class UpsertResult:
    run_id: str
    records: int = 0
    rejected: int = 0
    winners: int = 0
    dates_rewritten: list[dt.date] = field(default_factory=list)
    dates_cleared: list[dt.date] = field(default_factory=list)


def read_order_versions(spark: SparkSession, target: str) -> DataFrame:
    wh = Warehouse(target)
    try:
        return (
            spark.read.schema(ORDER_VERSIONS)
            .option("basePath", wh.order_versions)
            .parquet(wh.order_versions)
            .select(*column_names(ORDER_VERSIONS))
        )
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], ORDER_VERSIONS)


def read_quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The stored quarantine, or no rows if there is none."""
    try:
        return (
            spark.read.schema(QUARANTINE).option("basePath", wh.quarantine).parquet(wh.quarantine)
            .select(*column_names(QUARANTINE))
        )
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], QUARANTINE)


def _replace_quarantine(spark: SparkSession, parsed: DataFrame, wh: Warehouse, run_id: str) -> int:
    """Replace the batch's records in the quarantine months they land in.

    Stored rejects of those months that are not records of this batch are
    kept, so applying a batch twice leaves one copy.
    """
    month = F.date_format("received_at", "yyyy-MM")
    rejects = parsed.where(F.col("reject_reason").isNotNull()).withColumn("received_month", month)
    months = [r[0] for r in parsed.select(month).distinct().collect()]
    stored = read_quarantine(spark, wh).where(F.col("received_month").isin(months)).alias("s")
    batch = parsed.select("doc_id", "source_file").alias("b")
    same = F.expr("s.doc_id <=> b.doc_id AND s.source_file <=> b.source_file")
    merged = stored.join(batch, same, "left_anti").unionByName(rejects.select(*column_names(QUARANTINE)))
    rewrite_quarantine(spark, merged, months, wh, run_id)
    return rejects.count()


def rewrite_quarantine(
    spark: SparkSession, rows: DataFrame, months: list[str], wh: Warehouse, run_id: str
) -> None:
    """Make ``rows`` all that the quarantine holds of these landing months."""
    staged = stage(rows, wh.staging(run_id, "quarantine"), QUARANTINE)
    left = {r[0] for r in staged.select("received_month").distinct().collect()}
    if left:
        write_quarantine(staged, wh.quarantine)
    stored = read_quarantine(spark, wh).where(F.col("received_month").isin(months))
    emptied = {r[0] for r in stored.select("received_month").distinct().collect()} - left
    clear_partitions(spark, wh.quarantine, QUARANTINE, "received_month", [f"'{m}'" for m in sorted(emptied)])


def upsert_batch(
    spark: SparkSession,
    docs: DataFrame,
    user_lookup: DataFrame,
    product_lookup: DataFrame,
    target: str,
    *,
    exact_dimensions: bool = False,
    run_id: str | None = None,
    drop_staging: bool = True,
    archive: bool = True,
    formats: Sequence[str] = (),
) -> UpsertResult:
    """Apply one batch of landed records to the warehouse at ``target``.

    The records are archived first, unless they come from the warehouse itself
    (``archive=False``).  The quarantine is replaced last: a record that has
    been rejected before leaves it only once its lines are stored.

    With ``exact_dimensions`` the dimensions are kept equal to a full build
    over all records applied so far (first order times recomputed from the
    current versions, skus kept while they have lines); otherwise each
    batch's dimensions are merged by key into the stored ones.  ``formats`` are
    further accepted patterns of ``created_at``.
    """
    ensure_utc(spark)
    wh = Warehouse(target)
    result = UpsertResult(run_id=run_id or new_run_id())
    parsed = parse_order_docs(docs.select(*column_names(ORDER_DOCS)), formats)
    if archive:
        write_raw_archive(parsed, wh.raw, result.run_id)
        parsed = spark.read.schema(parsed.schema).parquet(f"{wh.raw}/run_id={result.run_id}")
    else:
        parsed = stage(parsed, wh.staging(result.run_id, "parsed"))
    result.records = parsed.count()
    if result.records:
        _apply_orders(spark, parsed, user_lookup, product_lookup, wh, exact_dimensions, result)
        result.rejected = _replace_quarantine(spark, parsed, wh, result.run_id)
    if drop_staging:
        drop_run_staging(spark, wh.run_staging(result.run_id))
    return result


def _apply_orders(
    spark: SparkSession,
    parsed: DataFrame,
    user_lookup: DataFrame,
    product_lookup: DataFrame,
    wh: Warehouse,
    exact_dimensions: bool,
    result: UpsertResult,
) -> None:
    """Store the batch's orders that are newer than their stored versions."""
    rid = result.run_id
    batch_latest = latest_orders(normalize_orders(parsed))
    # Only the stored versions of this batch's orders matter.  A semi join
    # with the batch's keys lets adaptive execution broadcast them when the
    # batch is small (its size is checked at run time), so the stored table
    # is filtered where it is scanned instead of being shuffled whole.
    # A batch with a cutoff may have left an order's older lines on other dates.
    relevant = read_order_versions(spark, wh.root).join(batch_latest.select("order_id"), "order_id", "left_semi")
    stored = relevant.groupBy("order_id").agg(
        F.max(_key()).alias("_stored_key"), F.collect_set("order_date").alias("_old_dates"),
        F.max_by("user_id", _key()).alias("_old_user"),
    )
    candidates = batch_latest.join(stored, "order_id", "left")
    winners = stage(
        candidates.where(F.col("_stored_key").isNull() | (_key() > F.col("_stored_key"))),
        wh.staging(rid, "winners"),
    )
    if not exact_dimensions:
        _merge_dimensions(spark, wh, rid, batch_latest, user_lookup, product_lookup)
    result.winners = winners.count()
    if result.winners == 0:
        return
    lookups = (user_lookup, product_lookup) if exact_dimensions else None
    old_dates = {r[0] for r in winners.select(F.explode("_old_dates")).distinct().collect()}
    users = winners.select(F.explode(F.array("user_id", "_old_user")).alias("user_id"))
    result.dates_rewritten, result.dates_cleared = replace_orders(
        spark, wh, rid, winners.select("order_id"), winners, old_dates, users, lookups
    )


def replace_orders(
    spark: SparkSession,
    wh: Warehouse,
    rid: str,
    orders: DataFrame,
    versions: DataFrame,
    old_dates: set[dt.date],
    users: DataFrame,
    lookups: tuple[DataFrame, DataFrame] | None,
) -> tuple[list[dt.date], list[dt.date]]:
    """Replace all that is stored of ``orders`` (``order_id``) by these ``versions`` of them.

    An order without a version loses its lines.  ``old_dates`` are the dates
    with stored lines of these orders, and ``users`` all users who have or had
    one of them.  With the user and product ``lookups`` both dimensions follow
    exactly.  Returns the dates rewritten, and those of them left without lines.
    """
    new_lines = conform(fact_order_uncast(versions), FACT_ORDER)
    new_versions = versions.withColumn("order_date", F.to_date("created_at")).select(*column_names(ORDER_VERSIONS))
    affected = sorted(old_dates | {r[0] for r in new_versions.select("order_date").distinct().collect()})

    # Fact: rewrite the affected dates from their stored rows without these
    # orders, plus the new versions' lines.
    stored_fact = read_fact_or_empty(spark, wh.fact_order).where(F.col("order_date").isin(affected))
    kept = stored_fact.join(orders, "order_id", "left_anti")
    rewritten = stage(kept.unionByName(new_lines), wh.staging(rid, "fact"), FACT_ORDER)
    present = {r[0] for r in rewritten.select("order_date").distinct().collect()}
    stored_versions = read_order_versions(spark, wh.root)
    current = stored_versions.join(orders, "order_id", "left_anti").unionByName(new_versions)
    in_dates = stage(
        current.where(F.col("order_date").isin(affected)), wh.staging(rid, "order_versions"), ORDER_VERSIONS
    )
    # A batch counts as applied once its versions are stored, so they come last:
    # a run that stops before finds the same orders again and repeats the rest.
    if lookups is not None:
        _exact_dimensions(spark, wh, rid, orders, users, new_lines, current, *lookups)
    write_fact_partitions(rewritten, wh.fact_order)
    cleared = [d for d in affected if d not in present]
    clear_fact_dates(spark, wh.fact_order, cleared)
    with_versions = {r[0] for r in in_dates.select("order_date").distinct().collect()}
    stored_dates = {r[0] for r in stored_versions.where(F.col("order_date").isin(affected)).select("order_date").distinct().collect()}
    write_order_versions(in_dates, wh.order_versions)
    clear_partitions(
        spark, wh.order_versions, ORDER_VERSIONS, "order_date",
        [f"DATE'{d.isoformat()}'" for d in sorted(stored_dates - with_versions)],
    )
    return affected, cleared


def _merge_dimensions(
    spark: SparkSession,
    wh: Warehouse,
    rid: str,
    batch_latest: DataFrame,
    user_lookup: DataFrame,
    product_lookup: DataFrame,
) -> None:
    """Merge the dimensions of a batch's latest orders by key into the stored ones."""
    latest = stage(batch_latest, wh.staging(rid, "latest"))
    fact = conform(fact_order_uncast(latest), FACT_ORDER)
    merged_u = merge_dim_user(
        read_dimension(spark, wh.dim_user, DIM_USER), build_dim_user(latest, user_lookup)
    )
    merged_p = merge_dim_product(
        read_dimension(spark, wh.dim_product, DIM_PRODUCT), build_dim_product(fact, product_lookup)
    )
    merged_u = stage(merged_u, wh.staging(rid, "dim_user"), DIM_USER)
    merged_p = stage(merged_p, wh.staging(rid, "dim_product"), DIM_PRODUCT)
    replace_dimension(merged_u, wh.dim_user, DIM_USER)
    replace_dimension(merged_p, wh.dim_product, DIM_PRODUCT)


def read_fact_or_empty(spark: SparkSession, path: str) -> DataFrame:
    try:
        return read_fact(spark, path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], FACT_ORDER)


def _exact_dimensions(
    spark: SparkSession,
    wh: Warehouse,
    rid: str,
    orders: DataFrame,
    users: DataFrame,
    new_lines: DataFrame,
    current: DataFrame,
    user_lookup: DataFrame,
    product_lookup: DataFrame,
) -> None:
    """Keep the dimensions equal to a full build over the ``current`` versions.

    Runs before the fact is written, so that the skus of replaced lines are
    still known.
    """
    # Users whose set of current orders changed: recompute their first order.
    users = users.where(F.col("user_id").isNotNull()).distinct()
    firsts = first_orders(current.join(users, "user_id", "left_semi"))
    looked = firsts.join(lookup_users(user_lookup), "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("email"), F.lit(UNKNOWN_EMAIL)).alias("email"),
        parse_instant(F.col("created_at")).alias("created_at"),
        F.coalesce(F.col("country"), F.lit(UNKNOWN_COUNTRY)).alias("country"),
        "first_order_date",
    )
    stored_u = read_dimension(spark, wh.dim_user, DIM_USER)
    new_u = stage(
        stored_u.join(users, "user_id", "left_anti").unionByName(conform(looked, DIM_USER)),
        wh.staging(rid, "dim_user"), DIM_USER,
    )
    replace_dimension(new_u, wh.dim_user, DIM_USER)

    # Skus of old and new lines of these orders: they stay while any line has them.
    fact = read_fact_or_empty(spark, wh.fact_order).select("order_id", "sku")
    replaced = fact.join(orders, "order_id", "left_semi")
    changed = stage(
        replaced.select("sku").unionByName(new_lines.select("sku")).distinct(), wh.staging(rid, "skus")
    )
    others = fact.join(orders, "order_id", "left_anti")
    live = (
        others.select("sku").unionByName(new_lines.select("sku")).join(changed, "sku", "left_semi").distinct()
    )
    stored_p = read_dimension(spark, wh.dim_product, DIM_PRODUCT)
    new_p = stage(
        stored_p.join(changed, "sku", "left_anti").unionByName(build_dim_product(live, product_lookup)),
        wh.staging(rid, "dim_product"), DIM_PRODUCT,
    )
    replace_dimension(new_p, wh.dim_product, DIM_PRODUCT)


def processed_files(spark: SparkSession, target: str) -> DataFrame:
    return read_or_empty(spark, Warehouse(target).processed_files, PROCESSED_FILES)


def ingest_new_files(
    spark: SparkSession,
    docs: DataFrame,
    user_lookup: DataFrame,
    product_lookup: DataFrame,
    target: str,
    until: dt.datetime,
) -> UpsertResult | None:
    """Apply every landing file received before ``until`` that is not yet processed.

    A file is taken whole: its records must all have landed before
    ``until``.  The files are recorded as processed only after every write
    of the run succeeded, so a file is applied once even across restarts.
    """
    landed = docs.select(*column_names(ORDER_DOCS))
    per_file = landed.groupBy("source_file").agg(
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last")
    )
    ready = per_file.where(F.col("_last") < F.lit(until)).join(
        processed_files(spark, target).select("source_file"), "source_file", "left_anti"
    )
    run_id = new_run_id()
    files = stage(ready, Warehouse(target).staging(run_id, "files"))
    first, last = files.agg(F.unix_micros(F.min("_first")), F.unix_micros(F.max("_last"))).first()
    if last is None:
        drop_run_staging(spark, Warehouse(target).run_staging(run_id))
        return None
    # The scan itself can leave out what landed at other times.
    landed_at = F.col("received_at")
    recent = landed.where(
        landed_at.isNull() | landed_at.between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
    )
    batch = recent.join(files.select("source_file"), "source_file", "left_semi")
    result = upsert_batch(
        spark, batch, user_lookup, product_lookup, target, run_id=run_id, drop_staging=False
    )
    append_rows(
        files.select(
            "source_file",
            F.lit(run_id).alias("run_id"),
            F.lit(dt.datetime.now(dt.timezone.utc)).alias("processed_at"),
        ),
        Warehouse(target).processed_files,
    )
    drop_run_staging(spark, Warehouse(target).run_staging(run_id))
    return result
