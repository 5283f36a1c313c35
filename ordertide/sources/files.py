"""File sources: landed order records and lookup tables.

Landed records always come out with the landing columns
``doc_id, source_file, line_no, received_at, body`` so that every downstream
operator sees one shape, whatever the feed format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.schemas import ORDER_DOCS, column_names


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table, selecting the declared columns by name."""
    df = spark.read.parquet(path)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A small table, or a Parquet file written as one row group, scans as a
    single task, and every per-record step after it (JSON parsing above all)
    would then use one core.  Large inputs already scan as many splits and
    are left alone, so this never adds a shuffle at scale.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    try:
        scanned = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access plan their own scans
        return df
    if scanned < wanted:
        return df.repartition(wanted)
    return df


def read_order_docs(spark: SparkSession, path: str) -> DataFrame:
    """Landed order records stored as a Parquet table, spread over the cores."""
    return spread(read_table(spark, path, ORDER_DOCS))


def read_lookup_csv(
    spark: SparkSession, path: str, schema: StructType, *, multi_line: bool = True
) -> DataFrame:
    """Read a lookup CSV with a header, every column as text, by column name.

    Spark would apply a given schema by position, so the file is read as text
    with its own header and the declared columns are then selected by name.
    Doubled quotes inside quoted fields are unescaped.  Quoted fields may hold
    line ends; where none does, ``multi_line=False`` lets several tasks share
    a large file.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    missing = [c for c in column_names(schema) if c not in df.columns]
    if missing:
        raise ValueError(f"lookup {path} lacks columns {missing}")
    return df.select(*[F.col(c).cast("string") for c in column_names(schema)])


def read_orders_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed records from JSON Lines files: one order document per line.

    ``source_file`` is the file, ``line_no`` the 0-based line, ``received_at``
    the file's modification time, and ``doc_id`` a stable hash of file and
    line.  Files are split across tasks like any text input: lines are
    numbered within their block of the file, and only the blocks' line counts
    are added up per file.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        # Rises by one from line to line of a block, which one task reads.
        F.monotonically_increasing_id().alias("_at"),
    )
    blocks = lines.groupBy("source_file", "_block").agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "source_file", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    numbered = lines.join(starts, ["source_file", "_block"]).withColumn(
        "line_no", (F.col("_at") + F.col("_shift")).cast("int")
    )
    return numbered.select(
        F.xxhash64("source_file", "line_no").alias("doc_id"),
        "source_file",
        "line_no",
        "received_at",
        "body",
    )


def read_orders_json_array(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Landed records from files that each hold one JSON array of orders.

    Each file is read whole and split into one record per array element
    without parsing the elements, so one bad element never hides the rest.
    A file that is not a JSON array (for example, cut off mid-way) fails the
    read.  An array file cannot be split, so it must fit in one task; prefer
    JSON Lines for large feeds.
    """
    files = spark.read.text(path if isinstance(path, str) else list(path), wholetext=True).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )
    return explode_json_arrays(files)


def explode_json_arrays(texts: DataFrame) -> DataFrame:
    """Split texts that each hold one JSON array of orders into landed records.

    ``texts`` has ``source_file``, ``received_at`` and ``value``.  Elements
    are kept as JSON text, unparsed, so one bad element never hides the rest;
    a text that is not exactly one complete JSON array fails the job.
    """
    # Inside an outer array, a text that is cut off or goes on behind its end is
    # no longer valid, or is more than one element.
    elements = F.json_array_length(F.concat(F.lit("["), "value", F.lit("]")))
    whole = F.col("value").rlike(r"^\s*\[") & (elements == 1)
    split = texts.select(
        "source_file",
        "received_at",
        F.when(whole, F.from_json("value", "array<string>")).alias("_records"),
    ).select(
        "source_file",
        "received_at",
        F.when(
            F.col("_records").isNull(),
            F.raise_error(F.concat(F.lit("not a JSON array of orders: "), F.col("source_file"))),
        )
        .otherwise(F.col("_records"))
        .alias("_records"),
    )
    exploded = split.select(
        "source_file",
        "received_at",
        F.posexplode("_records").alias("line_no", "body"),
    )
    return exploded.select(
        F.xxhash64("source_file", "line_no").alias("doc_id"),
        "source_file",
        F.col("line_no").cast("int"),
        "received_at",
        "body",
    )
