"""Replay of a scheduled daily incremental load, to measure what the cutoff
rule loses to late records.

The scheduled job runs once per day ``d``, in date order, as an incremental
load with cutoff ``d`` over the records received before ``d + 1 day``; each
run replaces the fact dates present in its batch and appends a high-water
row.  Instead of launching one job per day, the whole sequence is evaluated
in one Spark job that yields exactly the state the ordered runs leave:

* a valid record belongs to the batch of run ``d`` when ``created_at >= d``
  and ``received_at < d + 1``, that is for every ``d`` from its landing date
  to its creation date (usually exactly one day, or none when it landed
  after the day it was created);
* each run keeps the latest version of each order among its own batch;
* a date partition ends holding the rows of the last run whose batch had
  rows on that date;
* each run with fact rows appends the date of its newest row, stamped with
  the end of its day.

Records landing after the day of their creation are never loaded, which is
what the replay measures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.functions.scalars import with_one_row
from ordertide.plans.batch import parse_cutoff, run_batch
from ordertide.operators.orders import LANDING_ORDER, normalize_orders, parse_order_docs
from ordertide.operators.star import conform, fact_order_uncast
from ordertide.plans.sinks import append_rows, write_fact_partitions
from ordertide.plans.warehouse import Warehouse
from ordertide.schemas import FACT_ORDER, RUN_STATE, column_names
from ordertide.session import ensure_utc


def daily_run_batches(docs: DataFrame) -> DataFrame:
    """Valid records tagged with each daily run (``run_day``) whose batch holds them."""
    valid = normalize_orders(parse_order_docs(docs))
    # The schedule ends on the last landing day.
    last_day = docs.agg(F.max(F.to_date("received_at")).alias("_last_day"))
    days = F.sequence(F.to_date("received_at"), F.least(F.to_date("created_at"), F.col("_last_day")))
    return (
        with_one_row(valid, last_day)
        .where(F.to_date("created_at") >= F.to_date("received_at"))
        .where(F.to_date("received_at") <= F.col("_last_day"))
        .withColumn("run_day", F.explode(days))
        .drop("_last_day")
    )


def replay_fact(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fact the daily runs leave behind, and the high-water row of each run.

    The per-run deduplication shuffles on ``(run_day, order_id)``.  The
    winning run of each date comes from a one-row-per-date aggregate (its
    size is bounded by the number of calendar days), broadcast back.
    """
    batches = daily_run_batches(docs)
    w = Window.partitionBy("run_day", "order_id").orderBy(
        *[F.col(c).desc() for c in ("created_at", *LANDING_ORDER)]
    )
    latest = batches.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    lines = fact_order_uncast(latest, carry=("run_day",))
    last_run = lines.groupBy("order_date").agg(F.max("run_day").alias("_last_run"))
    fact = lines.join(F.broadcast(last_run), "order_date").where(F.col("run_day") == F.col("_last_run"))
    marks = lines.groupBy("run_day").agg(F.to_date(F.max("created_at")).alias("last_processed_date"))
    return conform(fact, FACT_ORDER), marks


def replay_daily_incremental(spark: SparkSession, docs: DataFrame, target: str) -> DataFrame:
    """Write the replayed fact and the runs' high-water rows into ``target``."""
    ensure_utc(spark)
    wh = Warehouse(target)
    fact, marks = replay_fact(docs)
    write_fact_partitions(fact, wh.fact_order)
    append_rows(
        marks.select(
            "last_processed_date",
            F.to_timestamp(F.date_add("run_day", 1)).alias("last_run"),
            F.concat(F.lit("daily-"), F.col("run_day").cast("string")).alias("run_id"),
        ).select(*column_names(RUN_STATE)),
        wh.run_state,
    )
    return fact


def run_daily_incremental(
    spark: SparkSession,
    docs: DataFrame,
    user_lookup: DataFrame,
    product_lookup: DataFrame,
    target: str,
    first_day: str | dt.date,
    last_day: str | dt.date,
) -> list:
    """Run the scheduled daily job itself: one incremental load per day.

    Day ``d`` loads the records received before ``d + 1 day`` with cutoff
    ``d``.  This is what a scheduler runs day by day; :func:`replay_fact`
    computes the state it leaves in one job.
    """
    d, end = parse_cutoff(first_day), parse_cutoff(last_day)
    results = []
    while d <= end:
        until = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        batch = docs.where(F.col("received_at") < F.lit(until))
        results.append(run_batch(spark, batch, user_lookup, product_lookup, target, since=d))
        d += dt.timedelta(days=1)
    return results
