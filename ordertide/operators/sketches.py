"""Approximate monitoring aggregates with bounded error.

* :func:`approx_order_value_quantiles` uses Spark's mergeable quantile
  summary (``percentile_approx``), whose rank error is 1 / accuracy.
* :func:`approx_top_skus` finds heavy hitters by units with weighted
  Misra-Gries summaries: each task reduces its rows to at most ``k`` counters
  and the summaries are merged, so no exact per-sku aggregate over the whole
  fact is ever built and the data shipped is at most ``k`` rows per task.
  Every estimate ``e`` of a true count ``c`` satisfies ``c - U/(k+1) <= e <=
  c`` where ``U`` is the total weight (Agarwal et al., "Mergeable
  Summaries", PODS 2012).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.money import to_cents
from ordertide.functions.scalars import with_one_row

# Ship this module's task functions by value, so Python workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_order_value_quantiles(
    latest: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per ``yyyy-MM`` month of creation: exact order count and approximate
    quantiles of the order amount (rank error at most 1 / ``accuracy``)."""
    rows = latest.where(F.col("amount").isNotNull()).select(
        F.date_format(F.to_date("created_at"), "yyyy-MM").alias("month"),
        to_cents(F.col("amount")).cast("double").alias("amount"),
    )
    q = F.percentile_approx("amount", list(quantiles), accuracy)
    agg = rows.groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in quantiles]
    return agg.select("month", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _misra_gries(k: int):
    """Per-partition weighted Misra-Gries summary with ``k`` counters."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, float] = {}
        # Reduce incrementally so memory stays bounded by the counters plus
        # one Arrow batch.
        for batch in batches:
            grouped = batch.groupby("sku", sort=False)["w"].sum()
            for sku, w in grouped.items():
                totals[sku] = totals.get(sku, 0.0) + float(w)
            if len(totals) > 4 * k:
                totals = _shrink(totals, k)
        totals = _shrink(totals, k)
        yield pd.DataFrame({"sku": list(totals.keys()), "count": list(totals.values())})

    return summarize


def _shrink(counters: dict[str, float], k: int) -> dict[str, float]:
    """Misra-Gries reduction to at most ``k`` counters: subtract the
    (k+1)-th largest count from all and drop the non-positive ones."""
    if len(counters) <= k:
        return counters
    cut = sorted(counters.values(), reverse=True)[k]
    return {s: c - cut for s, c in counters.items() if c - cut > 0}


def approx_top_skus(
    fact: DataFrame, support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Skus whose units reach ``support`` of all units, with bounded-error counts.

    ``k = ceil(1/error)`` counters bound the under-count by ``error x U``.  A
    sku is reported when its estimate reaches ``(support - error) x U``, so
    every sku at ``support`` or above is reported and none below
    ``support - error``.  ``share`` divides the estimate by the exact ``U``.
    """
    k = int(math.ceil(1.0 / error))
    weights = fact.select(
        "sku", F.coalesce(F.col("qty"), F.lit(0)).cast("double").alias("w")
    ).where(F.col("w") > 0)
    partial = weights.mapInPandas(_misra_gries(k), "sku string, count double")
    # Adding the per-task counters keeps the bound: the under-count is at most
    # the sum of U_task / (k+1) over tasks, that is U / (k+1).
    merged = partial.groupBy("sku").agg(F.sum("count").alias("approx_units"))
    total = fact.agg(F.sum(F.coalesce(F.col("qty"), F.lit(0))).cast("double").alias("U"))
    out = with_one_row(merged, total).where(
        F.col("approx_units") >= F.lit(support - error) * F.col("U")
    )
    return out.select(
        "sku",
        F.col("approx_units").cast("double"),
        (F.col("approx_units") / F.col("U")).cast("double").alias("share"),
    )
