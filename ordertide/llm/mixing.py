"""Mixing sources to target weights, by capped water-filling.

The mix holds a share of all words.  Every source gets words in proportion to
its weight, but at most ``max_epochs`` times what it has; what a capped source
leaves goes to the others by weight, until none is above its cap.  The level
at which this settles has a closed form over the sources sorted by the weight
at which they reach their cap, so no loop is needed.

A source's target is then taken as whole repetitions of all its documents and
one more of some, chosen by a seeded shuffle until the target is reached.
Everything is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.running import running_totals
from ordertide.llm.storage import stage

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sources: DataFrame, weights: Sequence[float], share: float, max_epochs: float
) -> DataFrame:
    """``sources(source, source_size)`` with each source's ``target`` words.

    Sources take the weights in the order of their names (by code point, null
    last), repeating them.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*map(F.lit, map(float, weights))),
        ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"),
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # With the sources before this one capped, the others rise to this level;
    # the true level is the highest of these.
    level = (
        F.col("total") * share - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    ) / F.sum("weight").over(onwards)
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    keep: Sequence[str] = (),
) -> DataFrame:
    """``(id, size, source_size, target, taken, copies)``, one row per document.

    ``size`` counts a text's words (none if it is missing), ``copies`` says how
    often the mix holds the document, and ``taken`` is their product.  A
    source's taken words differ from its target by at most half a document.
    A null source is a source of its own; one without words has target 0.
    The same input and seed give the same mix.  Columns named in ``keep`` are
    carried along, such as a row number when ids don't tell all rows apart.
    """
    sized = stage(
        documents.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.lit(seed).alias("seed"),
            *keep,
        ),
        "sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, max_epochs).withColumnRenamed("source", "of")
    shuffled = running_totals(sized, "source", ["id", "seed", "size"], "size", "until")
    whole = F.floor(F.col("target") / F.col("source_size"))
    middle = F.col("until") - F.col("size") / 2
    more = middle < F.col("target") - F.col("source_size") * whole
    return (
        shuffled.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", F.coalesce(whole + more.cast("long"), F.lit(0)))
        .select(
            "id", "size", "source_size", "target",
            (F.col("copies") * F.col("size")).alias("taken"), "copies", *keep,
        )
    )
