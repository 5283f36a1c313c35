"""Running totals inside groups that may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 50_000


def running_totals(df: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the total of ``value`` up to and with each row of its group.

    The order inside a group is a fixed shuffle of ``order``, whose columns
    should identify a row.  Groups are cut into chunks of about
    ``ROWS_PER_CHUNK`` rows by a hash of those columns; each chunk is summed in
    a window of its own and starts from the total of the chunks before it, so
    no task holds a whole group.  Pass a stored table: it is read twice.
    """
    chunks = max(1, -(-df.count() // ROWS_PER_CHUNK))
    cut = df.withColumn("_hash", F.xxhash64(*order)).withColumn(
        "_chunk", F.pmod("_hash", F.lit(chunks))
    )
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(group, "_chunk")
        .agg(F.sum(value).alias("_sum"))
        .select(
            F.col(group).alias("_group"),
            F.col("_chunk").alias("_of"),
            F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"),
        )
    )
    inside = (
        Window.partitionBy(group, "_chunk")
        .orderBy("_hash", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        cut.withColumn(name, F.sum(value).over(inside))
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_chunk") == F.col("_of")))
        .withColumn(name, F.col(name) + F.col("_start"))
        .drop("_hash", "_chunk", "_group", "_of", "_start")
    )
