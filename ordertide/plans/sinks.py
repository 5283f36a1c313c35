"""Writers of the warehouse tables.

* The raw archive and the run tables are append-only, one folder per run.
* Dimensions are replaced whole (SCD type 1); a merged dimension is first
  staged, because Spark cannot read and overwrite one path at once.
* The fact is partitioned by ``order_date`` and written with dynamic
  partition overwrite, so only the dates present in a batch are replaced and
  a rerun is idempotent.  Rows are range-partitioned on
  ``(order_date, order_id, sku)`` first: a busy day (or even one huge order)
  is split across several tasks, and each task writes few files.
* The quarantine is partitioned by landing month and overwritten the same way.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.schemas import FACT_ORDER, ORDER_VERSIONS, QUARANTINE, column_names


def write_raw_archive(docs: DataFrame, raw_path: str, run_id: str) -> None:
    """Archive every landed record of a run, before any filter, under its run id.

    The landed columns are kept as they came (the body verbatim); the batch
    job adds each record's parsed fields next to them.
    """
    docs.write.mode("overwrite").parquet(f"{raw_path.rstrip('/')}/run_id={run_id}")


def overwrite_mode(whole: bool) -> str:
    """How a partitioned write replaces: the whole table, or the partitions it has rows for."""
    return "static" if whole else "dynamic"


def write_quarantine(rejects: DataFrame, path: str, whole: bool = False) -> None:
    """Replace the quarantine of the landing months present in ``rejects``.

    Rejects are stored by landing month (``received_month=yyyy-MM``).  They
    are rebalanced by month: adaptive execution splits a month by its size, so
    a feed that suddenly sends mostly bad records does not land in one task,
    and a small month is one file.  ``whole`` also drops all other months.
    """
    (
        rejects.withColumn("received_month", F.date_format("received_at", "yyyy-MM"))
        .select(*column_names(QUARANTINE))
        .hint("rebalance", "received_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode(whole))
        .partitionBy("received_month")
        .parquet(path)
    )


def write_order_versions(versions: DataFrame, path: str, whole: bool = False) -> None:
    """Replace the versions of all order dates in ``versions``; a busy date is split over tasks."""
    (
        versions.select(*column_names(ORDER_VERSIONS))
        .repartitionByRange("order_date", "order_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode(whole))
        .partitionBy("order_date")
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def stage(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and read it back.

    Used to cut lineage before a path that ``df`` reads is overwritten, and to
    reuse one expensive intermediate in several writes.  The staged copy lives
    in a shared folder, so it survives the loss of executors.
    """
    df.write.mode("overwrite").parquet(path)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_fact_partitions(
    fact: DataFrame,
    path: str,
    observation: tuple[Observation, list[Column]] | None = None,
    whole: bool = False,
) -> None:
    """Replace the fact's dates present in ``fact``; other dates are untouched, or dropped with ``whole``.

    ``observation`` collects metrics while writing; it is attached above the
    range exchange, so the partitioner's sampling pass does not count rows.
    """
    ranged = fact.repartitionByRange("order_date", "order_id", "sku")
    if observation is not None:
        ranged = ranged.observe(observation[0], *observation[1])
    (
        ranged.select(*column_names(FACT_ORDER))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode(whole))
        .partitionBy("order_date")
        .parquet(path)
    )


def clear_fact_dates(spark: SparkSession, path: str, dates: Iterable[dt.date]) -> None:
    """Empty the given date partitions of the fact stored at ``path``."""
    clear_partitions(spark, path, FACT_ORDER, "order_date", [f"DATE'{d.isoformat()}'" for d in sorted(set(dates))])


def clear_partitions(
    spark: SparkSession, path: str, schema: StructType, column: str, values: Iterable[str]
) -> None:
    """Empty the partitions of a stored table whose ``column`` has these values (SQL literals).

    A dynamic overwrite cannot empty a partition (it only replaces those it
    writes), so each one is overwritten statically with no rows through a
    temporary external table over the same folder.  Dropping that table
    keeps the data.
    """
    values = list(values)
    if not values:
        return
    name = f"ordertide_{column}_{uuid.uuid4().hex[:12]}"
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    own = types.pop(column)
    spark.sql(
        f"CREATE TABLE {name} ({', '.join(f'`{c}` {t}' for c, t in types.items())}, {column} {own}) "
        f"USING parquet PARTITIONED BY ({column}) LOCATION '{path}'"
    )
    try:
        empty = ", ".join(f"CAST(NULL AS {t}) AS `{c}`" for c, t in types.items())
        for value in values:
            spark.sql(f"INSERT OVERWRITE {name} PARTITION ({column} = {value}) SELECT {empty} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a run table."""
    df.coalesce(1).write.mode("append").parquet(path)


def drop_run_staging(spark: SparkSession, staging_root: str) -> None:
    """Remove the staging folder a run created, once the run has succeeded.

    Only ``staging/<run_id>`` of the finishing run is removed, through the
    Hadoop file system of the path, so it works on any shared storage.
    Sessions without a JVM gateway leave it in place.
    """
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return
    path = jvm.org.apache.hadoop.fs.Path(staging_root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path):
        fs.delete(path, True)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders in a folder, by name; none if it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    return sorted(f"{path}/{s.getPath().getName()}" for s in fs.listStatus(folder) if s.isDirectory())
