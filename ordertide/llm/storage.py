"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ordertide.session import checkpoint_root


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the session's checkpoint folder and read back.

    This cuts the lineage: a lost executor costs a reread of files, never a
    repeat of the work behind them.  The cluster owns the folder's retention.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
