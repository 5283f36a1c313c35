"""Connected components of a link table, by alternating star contraction.

Every pass rewires links towards smaller ids until each component is a star
around its smallest id.  A pass costs a few shuffles of the link table; the
number of passes grows with the logarithm of a component's length, so a chain
of thousands of links takes no more than a handful.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.storage import stage


def _large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return (
        both.where("b > a").join(least, "a").select(F.col("root").alias("a"), "b")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; links have a < b."""
    least = links.groupBy("b").agg(F.min("a").alias("root"))
    moved = (
        links.join(least, "b").where("a != root").select(F.col("root").alias("x"), F.col("a").alias("y"))
    )
    kept = least.select(F.col("root").alias("x"), F.col("b").alias("y"))
    return moved.unionByName(kept).select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()


def _state(links: DataFrame):
    return links.agg(
        F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    ).first()


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links(a, b)``.

    ``component_id`` is the smallest id that can be reached.  Links may repeat,
    point either way or to themselves; rows with a null end are ignored.  Ids
    without a link to another id are not returned.
    """
    links = (
        links.where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    links = stage(links, "links")
    before = _state(links)
    while before[0]:
        links = stage(_small_star(_large_star(links)), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("id"), F.col("a").alias("component_id"))
    return roots.unionByName(
        links.select(F.col("a").alias("id"), F.col("a").alias("component_id")).distinct()
    )
