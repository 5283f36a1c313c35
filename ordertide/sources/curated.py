"""Reads of the curated zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.schemas import FACT_ORDER, column_names


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The date-partitioned fact, in declared column order.

    The partition column comes back last from a partitioned read, so the
    columns are reselected.
    """
    return (
        spark.read.schema(FACT_ORDER).option("basePath", fact_path).parquet(fact_path)
        .select(*column_names(FACT_ORDER))
    )


def scan_fact_day(spark: SparkSession, fact_path: str, day: str | dt.date) -> DataFrame:
    """One day of the fact; only that day's partition is listed and read.

    The equality filter on the partition column is pruned at planning time,
    so no other partition's files are opened.
    """
    d = dt.date.fromisoformat(str(day))
    return read_fact(spark, fact_path).where(F.col("order_date") == F.lit(d))
