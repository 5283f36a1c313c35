"""Type 2 history of user attributes, and what held at a point in time.

The user dimension keeps only current attributes.  This history keeps every
version of a user's email, signup time and country with the time from which it
was valid.  It is built from dated deliveries of new and changed users; a user
missing from a delivery is unchanged.

There are two ways to build it, with equal results:
:func:`history_from_deliveries` takes any number of deliveries at once, and
:func:`apply_delivery` applies the next one to a stored history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from ordertide.functions.missing import null_if_missing
from ordertide.functions.timeparse import parse_instant
from ordertide.operators.star import UNKNOWN_COUNTRY, UNKNOWN_EMAIL
from ordertide.schemas import column_names

DIM_USER_HISTORY = StructType(
    [
        StructField("user_id", StringType()),
        StructField("email", StringType()),
        StructField("created_at", TimestampType()),
        StructField("country", StringType()),
        StructField("valid_from", TimestampType()),
        StructField("valid_to", TimestampType()),
        StructField("is_current", BooleanType()),
    ]
)


def user_states(deliveries: DataFrame) -> DataFrame:
    """``(user_id, delivered_at, state)``: each user once per delivery.

    ``state`` holds the attributes as the user dimension shows them.  Of several
    rows of a user in one delivery, the one with the greatest ``row_id`` counts.
    """
    state = F.struct(
        F.coalesce(null_if_missing(F.col("email")), F.lit(UNKNOWN_EMAIL)).alias("email"),
        parse_instant(null_if_missing(F.col("created_at"))).alias("created_at"),
        F.coalesce(null_if_missing(F.col("country")), F.lit(UNKNOWN_COUNTRY)).alias("country"),
    )
    return deliveries.groupBy("user_id", "delivered_at").agg(F.max_by(state, "row_id").alias("state"))


def _versions(rows: DataFrame, valid_to: Column) -> DataFrame:
    rows = rows.select("user_id", "state.*", "valid_from", valid_to.alias("valid_to"))
    return rows.withColumn("is_current", F.col("valid_to").isNull()).select(*column_names(DIM_USER_HISTORY))


def history_from_deliveries(deliveries: DataFrame) -> DataFrame:
    """All versions in ``deliveries`` (lookup columns, ``row_id`` and ``delivered_at``).

    A version starts with a user's first delivery and with each one that
    differs from the delivery before, also if it brings old values back.
    """
    in_time = Window.partitionBy("user_id").orderBy("delivered_at")
    before = F.lag("state").over(in_time)
    starts = (
        user_states(deliveries)
        .withColumn("changed", before.isNull() | ~before.eqNullSafe(F.col("state")))
        .where("changed")
        .withColumnRenamed("delivered_at", "valid_from")
    )
    return _versions(starts, F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from")))


def apply_delivery(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """``history`` after one more delivery, which is later than all before it.

    The current version of a user whose values changed is closed, and a new one
    starts.  Applying the same delivery again changes nothing.
    """
    new = user_states(delivery).select("user_id", F.col("delivered_at").alias("at"), F.col("state").alias("new"))
    state = F.struct("email", "created_at", "country")
    known = history.join(new, "user_id", "left")
    replaced = F.col("is_current") & F.col("at").isNotNull() & ~state.eqNullSafe(F.col("new"))
    kept = known.select("user_id", state.alias("state"), "valid_from", F.when(replaced, F.col("at")).otherwise(F.col("valid_to")).alias("to"))
    current = history.where("is_current").select("user_id", state.alias("state"))
    started = (
        new.join(current, "user_id", "left")
        .where(F.col("state").isNull() | ~F.col("state").eqNullSafe(F.col("new")))
        .select("user_id", F.col("new").alias("state"), F.col("at").alias("valid_from"), F.lit(None).cast("timestamp").alias("to"))
    )
    return _versions(kept.unionByName(started), F.col("to"))


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DIM_USER_HISTORY)


def fact_with_country(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Every fact row once, with its user's country at the order and now.

    A user's versions meet the fact as one sorted array, so the join matches at
    most one row and compares no time ranges; there are never more versions
    than deliveries.  Both countries are null for a user without versions, and
    the one at the order also for orders before the first version.
    """
    versions = history.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "country"))).alias("versions")
    )
    until_order = F.filter("versions", lambda v: v["valid_from"] <= F.col("created_at"))
    last = F.lit(-1)
    return fact.join(versions, "user_id", "left").select(
        "order_id", "user_id", "sku", "line_total", "created_at",
        F.try_element_at(until_order, last)["country"].alias("country_at_order"),
        F.try_element_at("versions", last)["country"].alias("country_now"),
    )
