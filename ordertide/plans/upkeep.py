"""Upkeep of a loaded warehouse.

* :func:`replay_quarantine` gives rejected records a second chance once more
  forms of dates are accepted.
* :func:`rebuild_from_archive` makes all curated tables anew from the raw
  archive, after they were lost or the rules changed.
* :func:`erase_users` removes everything that is stored about given users.

Each job can be stopped at any point and run again: what it works from is the
last thing that it changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordertide.operators.orders import latest_orders, normalize_orders, parse_order_docs, rejected_orders
from ordertide.operators.star import conform, dim_product, dim_user, fact_order_uncast
from ordertide.plans.batch import (
    export_fact_snapshot,
    is_complete,
    is_missing,
    record_high_water,
    replace_dimension,
    table_exists,
)
from ordertide.plans.sinks import (
    drop_run_staging,
    stage,
    subfolders,
    write_fact_partitions,
    write_order_versions,
    write_quarantine,
    write_table,
)
from ordertide.plans.upsert import (
    UpsertResult,
    read_fact_or_empty,
    read_order_versions,
    read_quarantine,
    replace_orders,
    rewrite_quarantine,
    upsert_batch,
)
from ordertide.plans.warehouse import Warehouse, new_run_id
from ordertide.schemas import DIM_PRODUCT, DIM_USER, FACT_ORDER, ORDER_DOCS, column_names
from ordertide.session import ensure_utc

ARCHIVE = StructType([*ORDER_DOCS.fields, StructField("order_id", StringType()), StructField("run_id", StringType())])


def read_archive(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Every landed record of every archived run, with its order and run; no rows without an archive."""
    try:
        return spark.read.schema(ARCHIVE).option("basePath", wh.raw).parquet(wh.raw)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], ARCHIVE)


def replay_quarantine(
    spark: SparkSession,
    user_lookup: DataFrame,
    product_lookup: DataFrame,
    target: str,
    formats: Sequence[str],
) -> UpsertResult:
    """Check all quarantined records again, accepting ``created_at`` in these ``formats`` too.

    Records that now pass are merged into the fact and both dimensions like a
    late batch: they replace an order's stored lines if they are its latest
    version.  The others stay in the quarantine with the reason that now comes
    first.  The tables end as if the formats had been accepted all along.
    """
    records = read_quarantine(spark, Warehouse(target)).select(*column_names(ORDER_DOCS))
    return upsert_batch(
        spark, records, user_lookup, product_lookup, target, exact_dimensions=True, archive=False, formats=formats
    )


def archived_once(archive: DataFrame) -> DataFrame:
    """The landed records of an archive, each from the last run that archived it.

    A record is known by its ``doc_id``, or by all that landed if it has none.
    """
    content = F.when(F.col("doc_id").isNull(), F.xxhash64("source_file", "line_no", "received_at", "body"))
    last = Window.partitionBy("doc_id", content).orderBy(F.col("run_id").desc())
    return archive.withColumn("_run", F.rank().over(last)).where("_run = 1").select(*column_names(ORDER_DOCS))


def rebuild_from_archive(
    spark: SparkSession,
    user_lookup: DataFrame,
    product_lookup: DataFrame,
    target: str,
    formats: Sequence[str] = (),
) -> None:
    """Make the quarantine, both dimensions and the fact anew from the archive alone.

    The result is that of one full load over all archived records, under
    today's rules; nothing else that those tables held is left.  The archive
    stays as it is.  Without an archived record the job fails before it writes.
    """
    ensure_utc(spark)
    wh, run_id = Warehouse(target), new_run_id()
    archive = read_archive(spark, wh)
    if archive.isEmpty():
        raise ValueError(f"no archived records in {wh.raw}")
    parsed = stage(parse_order_docs(archived_once(archive), formats), wh.staging(run_id, "parsed"))
    latest = stage(latest_orders(normalize_orders(parsed)), wh.staging(run_id, "latest"))
    fact = conform(fact_order_uncast(latest), FACT_ORDER)
    write_quarantine(rejected_orders(parsed), wh.quarantine, whole=True)
    replace_dimension(dim_user(latest, user_lookup), wh.dim_user, DIM_USER)
    replace_dimension(dim_product(fact, product_lookup), wh.dim_product, DIM_PRODUCT)
    write_fact_partitions(fact, wh.fact_order, whole=True)
    latest = latest.withColumn("order_date", F.to_date("created_at"))
    write_order_versions(latest, wh.order_versions, whole=True)
    record_high_water(spark, wh, latest.agg(F.max("order_date")).first()[0], run_id)
    drop_run_staging(spark, wh.run_staging(run_id))


def names_any(user_ids: Sequence[str]) -> Column:
    """Whether a record's body holds one of the ids between double quotes, also where it is damaged."""
    found = (F.col("body").contains(f'"{user}"') for user in user_ids)
    return F.coalesce(reduce(or_, found, F.lit(False)), F.lit(False))


def erase_users(
    spark: SparkSession,
    user_ids: Sequence[str],
    user_lookup: DataFrame,
    product_lookup: DataFrame,
    target: str,
    formats: Sequence[str] = (),
) -> list[str]:
    """Erase every record that names one of these users, and all that was made of it.

    Where another user's earlier version of an order is left in the archive, it
    becomes the order's current one, so the tables end as if the erased records
    had never landed.  ``formats`` are those accepted for ``created_at`` besides
    the usual forms.  The archive is changed last: while it still names a
    user, a later run finds everything that is left to do.

    Runs that were stopped may have left copies of records in their staging
    folders.  Those folders are returned for the operator to delete.
    """
    ensure_utc(spark)
    wh, run_id = Warehouse(target), new_run_id()
    finish_archive_writes(spark, wh)
    archive, named = read_archive(spark, wh), names_any(user_ids)
    fact, versions = read_fact_or_empty(spark, wh.fact_order), read_order_versions(spark, target)

    theirs = F.col("user_id").isin(list(user_ids))
    orders = stage(
        archive.where(named).select("order_id")
        .unionByName(fact.where(theirs).select("order_id"))
        .unionByName(versions.where(theirs).select("order_id"))
        .where("order_id IS NOT NULL").distinct(),
        wh.staging(run_id, "orders"),
    )
    if not orders.isEmpty():
        others = archive.where(~named).join(orders, "order_id", "left_semi").select(*column_names(ORDER_DOCS))
        left = stage(
            latest_orders(parse_order_docs(others, formats).where("reject_reason IS NULL")),
            wh.staging(run_id, "left"),
        )
        stored = stage(
            fact.select("order_id", "user_id", "order_date")
            .unionByName(versions.select("order_id", "user_id", "order_date"))
            .join(orders, "order_id", "left_semi").select("user_id", "order_date").distinct(),
            wh.staging(run_id, "stored"),
        )
        dates = {r[0] for r in stored.select("order_date").distinct().collect()}
        users = stored.select("user_id").unionByName(left.select("user_id"))
        replace_orders(spark, wh, run_id, orders, left, dates, users, (user_lookup, product_lookup))
        if table_exists(spark, wh.fact_snapshot):
            export_fact_snapshot(spark, target)

    quarantine = read_quarantine(spark, wh)
    months = [r[0] for r in quarantine.where(named).select("received_month").distinct().collect()]
    if months:
        kept = quarantine.where(F.col("received_month").isin(months) & ~named)
        rewrite_quarantine(spark, kept, months, wh, run_id)

    for run in [r[0] for r in archive.where(named).select("run_id").distinct().collect()]:
        folder, copy = f"{wh.raw}/run_id={run}", wh.archive_copy(run)
        kept = spark.read.parquet(folder).where(~named)
        write_table(kept, copy)
        write_table(spark.read.schema(kept.schema).parquet(copy), folder)
        write_table(spark.createDataFrame([], kept.schema), copy)
    drop_run_staging(spark, wh.run_staging(run_id))
    return subfolders(spark, wh.staging_root)


def finish_archive_writes(spark: SparkSession, wh: Warehouse) -> None:
    """Complete archived runs whose rewriting was cut short, from their complete copies."""
    for copy in subfolders(spark, wh.archive_copies):
        folder = f"{wh.raw}/run_id={copy.rpartition('/')[2]}"
        if is_complete(spark, copy) and not is_complete(spark, folder):
            rows = spark.read.parquet(copy)
            if not rows.isEmpty():
                write_table(rows, folder)
