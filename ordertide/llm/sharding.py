"""Shards of nearly equal bytes that keep equal texts together.

Groups of equal texts lie in the order of their text hash, and every shard is
a range of hashes.  The ranges are the minimax partition: the smallest shard
capacity for which filling shard after shard still fits, found by binary
search.  The hash range is known to the driver only as a bounded number of
cells with their bytes.  Cells that hold several groups and may contain a cut
are measured again in finer cells until every possible cut is between two
groups, so the result is exact for any number of documents.

A group above a fair share can't be balanced by any cut; it gets a shard of
its own first, and the rest is partitioned over the other shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.running import running_totals
from ordertide.llm.storage import stage

OVERHEAD = 16
CELL_BITS = 16


@dataclass
class Cells:
    """Neighbouring hash ranges: first and last hash that occur, and bytes."""

    first: np.ndarray
    last: np.ndarray
    size: np.ndarray

    @classmethod
    def measure(cls, groups: DataFrame, bits: int) -> Cells:
        found = (
            groups.groupBy(F.shiftright("hash", 64 - bits).alias("cell"))
            .agg(F.min("hash").alias("first"), F.max("hash").alias("last"), F.sum("size").alias("size"))
            .toArrow()
            .sort_by("first")
        )
        return cls(*(found[c].to_numpy().astype(np.int64) for c in ("first", "last", "size")))


def fill(sizes: np.ndarray, capacity: int, shards: int) -> np.ndarray | None:
    """Starts of the shards when each takes all that fits; None if too few shards."""
    ends, starts, at = np.cumsum(sizes), [], 0
    while at < len(sizes):
        if len(starts) == shards:
            return None
        starts.append(at)
        done = ends[at - 1] if at else 0
        at = int(np.searchsorted(ends, done + capacity, side="right"))
    return np.array(starts, dtype=np.int64)


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest capacity with which contiguous sizes fit into the shards."""
    low, high = int(max(sizes.max(), -(-int(sizes.sum()) // shards))), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if fill(sizes, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low


def even_cuts(sizes: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Where shards after the first start, so that none exceeds a feasible capacity.

    Filling every shard to the brim would leave the last one short, so each cut
    is the one closest to an even split of what is left, among those from which
    the rest still fits.
    """
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    total, earliest = int(bounds[-1]), [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(bounds, bounds[earliest[-1]] - capacity)))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        even = bounds[at] + (total - bounds[at]) / left
        cut = int(np.searchsorted(bounds, even))
        cut -= cut > 0 and even - bounds[cut - 1] < bounds[min(cut, len(sizes))] - even
        full = int(np.searchsorted(bounds, bounds[at] + capacity, side="right")) - 1
        at = max(at, min(full, max(cut, earliest[left - 1 - 1])))
        cuts.append(at)
    return cuts


def _unsettled(cells: Cells, shards: int) -> np.ndarray:
    """Cells that a cut may fall into, while any of them holds several groups.

    Whole cells give a capacity that suffices.  No capacity below the fair
    share can, nor one below it less what a cell holds; a cut therefore lies
    between where shards of these two capacities end.
    """
    high = smallest_capacity(cells.size, shards)
    low = -(-int(cells.size.sum()) // shards)
    several = cells.first != cells.last
    ends = np.cumsum(cells.size)
    begins = ends - cells.size
    open_ = np.zeros(len(ends), dtype=bool)
    reach_low = reach_high = 0
    for _ in range(shards - 1):
        # A shard may stop short by the group that no longer fits.
        k = min(int(np.searchsorted(ends, reach_low + low, side="right")), len(ends) - 1)
        reach_low = int(begins[k])
        reach_high = min(reach_high + high, int(ends[-1]))
        open_ |= (ends > reach_low) & (begins < reach_high)
    return open_ & (open_ & several).any()


def cut_points(groups: DataFrame, shards: int) -> list[int]:
    """The first hash of every shard after the first, for ``groups(hash, size)``."""
    bits = CELL_BITS
    cells = Cells.measure(groups, bits)
    if not len(cells.size):
        return []
    while (open_ := _unsettled(cells, shards)).any() and bits < 64:
        bits = min(64, bits + 6)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], open_.view(np.int8), [0]))))
        inside = F.lit(False)
        for a, b in edges.reshape(-1, 2):
            inside |= F.col("hash").between(int(cells.first[a]), int(cells.last[b - 1]))
        finer = Cells.measure(groups.where(inside), bits)
        merged = [
            np.concatenate((getattr(cells, c)[~open_], getattr(finer, c))) for c in ("first", "last", "size")
        ]
        order = np.argsort(merged[0])
        cells = Cells(*(m[order] for m in merged))
    capacity = smallest_capacity(cells.size, shards)
    return [int(cells.first[i]) for i in even_cuts(cells.size, capacity, shards) if i < len(cells.first)]


def shard_documents(
    documents: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, size, text_crc32, shard, slot)``, one row per document.

    ``size`` is the text's UTF-8 bytes plus 16; a missing text counts as an
    empty one.  Equal texts share a shard.  ``slot`` numbers a shard's
    documents from 0 without gaps, in an order shuffled by id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stage(
        documents.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text).alias("hash"),
            (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ),
        "documents",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    heavy = [
        r.hash
        for r in rows.groupBy("hash").agg(F.sum("size").alias("size"))
        .where(F.col("size") > total / shards)
        .orderBy(F.desc("size"), "hash")
        .collect()  # fewer than the shards
    ]
    cuts = cut_points(rows.where(~F.col("hash").isin(heavy)), shards - len(heavy))
    shard = F.lit(len(heavy))
    for cut in cuts:
        shard = shard + (F.col("hash") >= cut).cast("int")
    for k, hash_ in reversed(list(enumerate(heavy))):
        shard = F.when(F.col("hash") == hash_, k).otherwise(shard)
    placed = rows.withColumn("shard", shard.cast("int")).withColumn("one", F.lit(1).cast("long"))
    return running_totals(placed, "shard", ["id", "text_crc32"], "one", "slot").select(
        "id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot")
    )
