"""Continuous ingestion of landed order records.

The landed records arrive as a stream with the landing columns
(``doc_id, source_file, line_no, received_at, body``), for example new
Parquet or JSON files in a landing folder.

* :func:`start_reject_stream` appends each micro-batch's rejected records to
  the quarantine through Spark's file sink, whose commit log makes every
  record appear exactly once across restarts.
* :func:`start_fact_stream` applies each micro-batch to the curated tables
  with :func:`ordertide.plans.upsert.upsert_batch`.  A micro-batch that is
  re-run after a restart is applied again with the same result, and the
  checkpoint records which micro-batches completed, so nothing is lost or
  applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordertide.operators.orders import REJECT_COLUMNS, parse_order_docs, rejected_orders
from ordertide.plans.upsert import upsert_batch
from ordertide.schemas import ORDER_DOCS, column_names
from ordertide.session import ensure_utc


def start_reject_stream(
    landed: DataFrame,
    quarantine_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Quarantine rejected records as they land (append-only, exactly once)."""
    ensure_utc(landed.sparkSession)
    parsed = parse_order_docs(landed.select(*column_names(ORDER_DOCS)), columns=REJECT_COLUMNS)
    rejects = rejected_orders(parsed).select(
        "doc_id", "order_id", "reject_reason", "body", "received_at"
    )
    writer = (
        rejects.writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()


def start_fact_stream(
    landed: DataFrame,
    user_lookup: DataFrame,
    product_lookup: DataFrame,
    target: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain the star schema from a stream of landed records.

    Each order's stored lines are always those of its latest valid version
    seen so far; the dimensions equal a full build over the applied records.
    """
    spark = landed.sparkSession
    ensure_utc(spark)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        upsert_batch(
            spark,
            batch,
            user_lookup,
            product_lookup,
            target,
            exact_dimensions=True,
            run_id=f"epoch-{epoch_id:010d}",
        )

    writer = landed.select(*column_names(ORDER_DOCS)).writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()
