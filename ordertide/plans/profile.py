"""Profiles of a written warehouse: stored rows, files, partitions and bytes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.plans.batch import read_or_empty
from ordertide.plans.warehouse import Warehouse
from ordertide.schemas import DIM_PRODUCT, DIM_USER, FACT_ORDER, REJECTED_ORDERS
from ordertide.sources.curated import read_fact


def rows_per_partition(spark: SparkSession, target: str) -> DataFrame:
    """Fact rows per day in the unpartitioned export and in each date partition.

    A date missing from one copy counts 0 there; after a full load and an
    export the two agree on every date.
    """
    wh = Warehouse(target)
    snapshot = (
        read_or_empty(spark, wh.fact_snapshot, FACT_ORDER)
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("snapshot_rows"))
    )
    stored = read_fact(spark, wh.fact_order).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("partition_rows")
    )
    return snapshot.join(stored, "order_date", "full_outer").select(
        "order_date",
        F.coalesce("snapshot_rows", F.lit(0)).cast("bigint").alias("snapshot_rows"),
        F.coalesce("partition_rows", F.lit(0)).cast("bigint").alias("partition_rows"),
    )


def _profile(name: str, df: DataFrame, partition_column: str | None) -> DataFrame:
    """Rows, files and bytes of a table in one scan, from each row's file metadata."""
    per_file = df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        (F.col(partition_column) if partition_column else F.lit(None)).alias("part"),
    ).groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"), F.max("part").alias("part")
    )
    return per_file.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.countDistinct("part").cast("bigint").alias("partitions"),
        F.count("file").cast("bigint").alias("files"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
    ).select(F.lit(name).alias("table_name"), "rows", "partitions", "files", "bytes")


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_or_empty(spark, path, schema)


def table_summary(spark: SparkSession, target: str) -> DataFrame:
    """One row per written table: dim_user, dim_product, fact_order and
    rejected_orders.  Files with no rows (written for empty results) are not
    counted."""
    wh = Warehouse(target)
    parts = [
        _profile("dim_user", _read(spark, wh.dim_user, DIM_USER), None),
        _profile("dim_product", _read(spark, wh.dim_product, DIM_PRODUCT), None),
        _profile("fact_order", read_fact(spark, wh.fact_order), "order_date"),
        _profile("rejected_orders", _read(spark, wh.quarantine, REJECTED_ORDERS), None),
    ]
    return reduce(DataFrame.unionByName, parts)
