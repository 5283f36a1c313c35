"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A learned rotation of the principal components gives balanced binary codes in
which similar vectors differ in few bits.  Codes are cut into substrings, and
each substring is one table: vectors that agree in one share a bucket.  The
substring length follows the number of vectors, so that chance buckets stay
small, and enough rotations are learned for a pair at the threshold to meet in
some table with the wanted probability.  Members of a bucket are compared by
their original vectors.

Large buckets are cut into blocks, and each pair of blocks is a unit of work of
its own.  Only link counts and a spanning set of links leave a bucket, never
its pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.components import connected_components
from ordertide.llm.storage import stage
from ordertide.llm.text import U, mix

SAMPLE_VECTORS = 20_000
"""Vectors that the rotations are learned from."""
RECALL = 0.97
"""Share of pairs exactly at the threshold that should meet in a table."""
BLOCK = 1000
GROUP_ROWS = 20_000


@dataclass
class Codes:
    """Learned projections, and the number of bits of each table's substring."""

    mean: np.ndarray
    projections: list[np.ndarray]
    bits: int
    tables: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One bucket per table for each unit vector."""
        found = []
        weights = U(1) << np.arange(self.bits, dtype=U)
        for projection in self.projections:
            code = (vectors - self.mean) @ projection > 0
            for at in range(0, code.shape[1] - self.bits + 1, self.bits):
                value = (code[:, at : at + self.bits] * weights).sum(axis=1, dtype=U)
                found.append(mix(value + U((len(found) + 1) << 48)).view(np.int64))
        return np.column_stack(found[: self.tables])


def learn_codes(sample: np.ndarray, count: int, cosine: float, seed: int = 0) -> Codes:
    """Balanced codes for ``count`` vectors, from a sample of unit vectors."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    values, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, np.argsort(-values)][:, :64]
    width = axes.shape[1]
    bits = min(width, 48, max(4, math.ceil(math.log2(max(2, count))) - 1))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    tables = max(1, math.ceil(math.log(1 - RECALL) / math.log(1 - agree)))
    random, projections = np.random.default_rng(seed), []
    for _ in range(-(-tables // (width // bits))):
        rotation = np.linalg.qr(random.normal(size=(width, width)))[0]
        data = centred @ axes
        for _ in range(30):  # alternate between the nearest codes and the best rotation to them
            codes = np.where(data @ rotation > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(data.T @ codes)
            rotation = left @ right
        order = random.permutation(width)
        projections.append(axes @ rotation[:, order])
    return Codes(mean, projections, bits, tables)


def _unit(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare(cosine: float):
    """Links inside the buckets of one group of rows."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("key", "ascending"), ("pair", "ascending"), ("id", "ascending")])
        key, pair, ids, block, table = (
            rows[c].to_numpy() for c in ("key", "pair", "id", "block", "table")
        )
        vectors = _unit(rows["v"])
        keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        edge = np.flatnonzero((key[1:] != key[:-1]) | (pair[1:] != pair[:-1])) + 1
        out = []
        for a, b in zip([0, *edge], [*edge, len(ids)], strict=True):
            if b - a < 2:
                continue
            linked = vectors[a:b] @ vectors[a:b].T >= cosine
            np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            root = ids[a:b]
            while True:
                least = np.minimum(root, np.where(linked, root, root.max()).min(axis=1))
                if (least == root).all():
                    break
                root = least
            if block[a:b].min() != block[a:b].max():  # pairs inside a block are counted elsewhere
                linked &= block[a:b, None] != block[None, a:b]
            for k in range(int(table[a])):  # and so are pairs that an earlier table has
                linked &= keys[a:b, k, None] != keys[None, a:b, k]
            out.append((ids[a:b], linked.sum(axis=1), root))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.empty(0, np.int64)] * 3
        some = (columns[1] > 0) | (columns[0] != columns[2])
        return pa.table({n: c[some].astype(np.int64) for n, c in zip(("id", "links", "root"), columns, strict=True)})

    return run


def similar_vectors(
    vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(id, n_links, component_id)``, one row per vector.

    Vectors link when their cosine, in double precision, reaches the threshold.
    A vector that is null, zero, not of the table's most common length, or that
    holds a null or a value that is not finite links with nothing.  Repeated
    rows of one id are one vector, the same as any.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    nan = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where("id is not null and size(v) > 0").where(~nan & F.exists("v", lambda x: x != 0))
    length = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    everything = rows.select("id")
    if length is None:
        return everything.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    usable = usable.where(F.size("v") == length.n).dropDuplicates(["id"])
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("v").toArrow()
    codes = spark.sparkContext.broadcast(learn_codes(_unit(sample["v"]), length["count"], cosine))

    def encode(batches):
        for batch in batches:
            if batch.num_rows:
                keys = codes.value.keys(_unit(batch.column("v")))
                yield batch.append_column("keys", pa.array(list(keys), pa.list_(pa.int64())))

    coded = stage(usable.mapInArrow(encode, "id long, v array<double>, keys array<long>"), "coded")
    placed = coded.select("*", F.posexplode("keys").alias("table", "key"))
    large = (
        coded.select(F.explode("keys").alias("key")).groupBy("key").count()
        .where(F.col("count") > BLOCK)
        .select("key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    )
    placed = (
        placed.join(large, "key", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("pair", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
    )
    groups = max(1, length["count"] * codes.value.tables // GROUP_ROWS)
    found = stage(
        placed.withColumn("part", F.pmod(F.xxhash64("key", "pair"), F.lit(groups)))
        .select("part", "key", "pair", "block", "table", "id", "v", "keys")
        .groupBy("part")
        .applyInArrow(_compare(cosine), "id long, links long, root long"),
        "found",
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return (
        everything.join(counts, "id", "left")
        .join(components, "id", "left")
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    )
