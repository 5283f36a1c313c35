"""What customers buy together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LARGE_BASKET = 100
"""Orders with more skus are dealt out in slices of this many."""
PAIRS_PER_TASK = 2_000_000
"""Pairs that a task counts on average."""


def bought_together(fact: DataFrame, k: int = 5) -> DataFrame:
    """For each sku the ``k`` others that share most orders with it.

    Every order counts, whatever its size.  The number of tasks follows the number
    of pairs, so that none counts more of them when there are more orders.  The
    skus of a large order are cut into slices that are paired with the whole order
    in different tasks.  Ties go to the smaller sku.
    """
    baskets = fact.groupBy("order_id").agg(F.collect_set("sku").alias("skus"))
    n = F.size("skus").cast("long")
    all_pairs = baskets.agg(F.sum(n * n)).first()[0] or 0
    tasks = max(fact.sparkSession.sparkContext.defaultParallelism, -(-all_pairs // PAIRS_PER_TASK))
    starts = F.sequence(F.lit(0), F.greatest(F.size("skus") - 1, F.lit(0)), F.lit(LARGE_BASKET))
    dealt = baskets.select("order_id", "skus", F.explode(starts).alias("start")).repartition(tasks, "order_id", "start")
    own = F.slice("skus", F.col("start") + 1, LARGE_BASKET)
    pairs = dealt.select("skus", F.explode(own).alias("sku")).select("sku", F.explode("skus").alias("other_sku"))
    pairs = pairs.repartition(tasks, "sku", "other_sku")
    # A sku paired with itself counts its orders.
    counts = pairs.groupBy("sku", "other_sku").agg(F.count("*").alias("shared_order_count"))
    orders = counts.where("sku = other_sku").select("sku", F.col("shared_order_count").alias("sku_order_count"))
    best = Window.partitionBy("sku").orderBy(F.desc("shared_order_count"), "other_sku")
    return (
        counts.where("sku != other_sku")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .join(orders, "sku")
        .select(
            "sku", "rank", "other_sku", "shared_order_count", "sku_order_count",
            (F.col("shared_order_count") / F.col("sku_order_count")).alias("share"),
        )
    )


def cohort_retention(latest: DataFrame) -> DataFrame:
    """How many users of each first-order month ordered in each later month.

    Months are UTC months.  Every cohort has a row for each month up to the last
    one with an order, also where nobody came back.
    """
    months = latest.select("user_id", F.trunc("created_at", "month").alias("month"))
    users = months.groupBy("user_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    active = users.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("active_users"))
    sizes = active.where("cohort = month").select("cohort", F.col("active_users").alias("cohort_users"))
    last = active.agg(F.max("month").alias("last"))  # one row
    grid = sizes.join(F.broadcast(last)).select(
        "cohort", "cohort_users", F.explode(F.expr("sequence(cohort, last, interval 1 month)")).alias("month")
    )
    users_then = F.coalesce("active_users", F.lit(0)).cast("long")
    return grid.join(active, ["cohort", "month"], "left").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_users",
        users_then.alias("active_users"),
        (users_then / F.col("cohort_users")).alias("retention"),
    )
