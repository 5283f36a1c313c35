"""Exact set similarity join of documents on word windows.

Two documents link when the Jaccard similarity of their sets of word windows
reaches a threshold.  Candidates come from a partition of the universe: every
window hash falls into one of m segments, with m set by the size band of the
set.  Sets of a linked pair differ in at most H windows, so at most H of the m
segments differ, and any H + 1 segments that one side picks hold an equal one.
Each document spends its H + 1 picks on its cheapest segments, by how often a
segment's content occurs in the corpus; both sides use the same order, so they
share a pick.

Groups of copies never turn into all their pairs:

* documents with equal sets are one node;
* in each bucket of equal segments, members are first checked against one hub,
  which joins nearly all true groups in linear work;
* a second hub, another one in each bucket, joins most of what is left;
* only members of a bucket that are still in different components are paired,
  and only if parity sketches allow the link.  A window that only one
  side has flips one bit, so the differing bits never exceed the differing
  windows and the sketch loses nothing.

A longer sketch of the same kind sorts out most other candidates, which are
long texts that the small one can't tell apart.  Every candidate that is left is
verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.components import connected_components
from ordertide.llm.storage import stage
from ordertide.llm.text import U, mix, shingle_set

BAND = 1.5
"""Ratio of the largest to the smallest set size in a band."""
SLACK = 1.5
"""Segments per pick; more of them leave more choice but hold less each."""
COUNTER_BITS = 18
"""Frequencies of segment contents are kept in 2**COUNTER_BITS counters (1 MB)."""
SKETCH_WORDS = 4
FINE_WORDS = 32
"""Words of the longer sketch, which tells sets of up to about 4,600 windows apart."""
BROADCAST_ROWS = 1_000_000
"""Ids of documents to verify are broadcast up to this number, and joined beyond it."""


def most_differing(n, other, percent: int):
    """Windows in which linked sets of these sizes can differ at most."""
    return (n + other) * (100 - percent) // (100 + percent)


def _bands(n: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """The bands in which a set of ``n`` windows meets partners: (band, segments, picks)."""
    own = band = int(np.log(n) / np.log(BAND) + 1e-9)
    largest = n * 100 // percent
    while band == own or largest >= int(np.ceil(BAND**band - 1e-9)):
        last = int(np.ceil(BAND ** (band + 1) - 1e-9)) - 1
        last = max(last, n) if band == own else last
        segments = int(np.ceil(SLACK * (most_differing(last, last, percent) + 1)))
        yield band, segments, most_differing(n, min(largest, last), percent) + 1
        band += 1


def segment_keys(windows: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """Per band, a hash of each segment's content and the number of picks needed."""
    for band, m, picks in _bands(len(windows), percent):
        segment = (windows % U(m)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        segment = segment[order]
        first = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        content = np.zeros(m, U)
        content[segment[first]] = np.add.reduceat(mix(windows[order]), first)
        yield mix(content + mix(np.arange(m, dtype=U) + U(band * 1_000_003))), picks


def _counter(keys: np.ndarray) -> np.ndarray:
    return (keys >> U(64 - COUNTER_BITS)).astype(np.int64)


def _describe(size: int, percent: int):
    """Per document: set size, set fingerprint, parity sketches; and segment counts."""
    fields = [("id", pa.int64()), ("n", pa.int64()), ("node", pa.int64())]
    fields += [(f"s{i}", pa.int64()) for i in range(SKETCH_WORDS)]
    fields += [("fine", pa.list_(pa.int64())), ("counters", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            rows = np.zeros((batch.num_rows, 2 + SKETCH_WORDS), np.int64)
            seen, fine = [], [None] * batch.num_rows
            for i, text in enumerate(batch.column("text")):
                windows = shingle_set(text.as_py(), size)
                rows[i, 0] = len(windows)
                if len(windows):
                    rows[i, 1] = fingerprint(windows)
                    rows[i, 2:] = sketch(windows, SKETCH_WORDS).view(np.int64)
                    fine[i] = sketch(windows, FINE_WORDS).view(np.int64)
                    seen += [_counter(keys) for keys, _ in segment_keys(windows, percent)]
            if seen:
                counts += np.bincount(np.concatenate(seen), minlength=len(counts))
            columns = [batch.column("id"), *(pa.array(c) for c in rows.T), pa.array(fine, schema.field("fine").type)]
            none = pa.nulls(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*columns, none.cast(schema.field("counters").type), none.cast(schema.field("counts").type)],
                schema=schema,
            )
        used = np.flatnonzero(counts)
        last = [[None]] * (4 + SKETCH_WORDS) + [[used], [counts[used]]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(v, f.type) for v, f in zip(last, schema, strict=True)], schema=schema
        )

    ddl = "id long, n long, node long, "
    ddl += "".join(f"s{i} long, " for i in range(SKETCH_WORDS))
    return run, ddl + "fine array<long>, counters array<int>, counts array<int>"


def fingerprint(windows: np.ndarray) -> np.int64:
    """64 bits that name a set; equal sets have equal ones."""
    return mix(mix(windows).sum(keepdims=True)).view(np.int64)[0]


def sketch(windows: np.ndarray, words: int) -> np.ndarray:
    """One parity bit per residue class of the set's window hashes, in ``words`` integers."""
    bits = np.bincount((mix(windows) % U(64 * words)).astype(np.int64), minlength=64 * words)
    return np.packbits((bits & 1).astype(np.uint8)).view(U)


def _pick(size: int, percent: int, counts):
    """The cheapest segments of each different set that a task meets, as (key, node)."""
    schema = pa.schema([("key", pa.int64()), ("node", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, met = counts.value, set()
        for batch in batches:
            picked, owners = [], []
            for text in batch.column("text"):
                windows = shingle_set(text.as_py(), size)
                if not len(windows):
                    continue
                node = fingerprint(windows)
                if node in met:
                    continue
                met.add(node)
                for keys, picks in segment_keys(windows, percent):
                    order = np.lexsort((keys, frequency[_counter(keys)]))[:picks]
                    picked.append(keys[order].view(np.int64))
                    owners.append(np.full(len(order), node))
            if picked:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(picked)), pa.array(np.concatenate(owners))], schema=schema
                )

    return run, "key long, node long"


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the threshold."""
    pairs = (
        pairs.distinct()
        .join(nodes.select("id", "n", "fine").alias("x"), F.expr("a = x.id"))
        .join(nodes.select("id", "n", "fine").alias("y"), F.expr("b = y.id"))
        .where(_leaves_room(_fine_bits("x", "y"), "x", "y", percent))
    )
    pairs = stage(pairs.select("a", "b"), "pairs")
    wanted = stage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "wanted")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    @F.pandas_udf("array<long>")
    def windows_of(text):
        return text.map(lambda t: shingle_set(t, size).view(np.int64))

    sets = stage(
        texts.join(wanted, "id", "left_semi").select("id", windows_of("text").alias("w")), "sets"
    )
    both = pairs.join(
        sets.select(F.col("id").alias("a"), F.col("w").alias("wa")), "a"
    ).join(sets.select(F.col("id").alias("b"), F.col("w").alias("wb")), "b")
    shared = F.size(F.array_intersect("wa", "wb"))
    return both.where(
        100 * shared >= percent * (F.size("wa") + F.size("wb") - shared)
    ).select("a", "b")


def _apart(buckets: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The members of buckets that hold several components besides the hub, with their sketches.

    All members have been compared with the hub, so it is left out, and with it
    every bucket of two.  ``main`` is the hub's component.
    """
    grouped = nodes.select("node", "id").join(connected_components(links), "id", "left")
    grouped = grouped.select("node", F.coalesce("component_id", "id").alias("component_id"))
    bucket = Window.partitionBy("key")
    hub = F.col("node") == F.col("hub")
    placed = buckets.join(grouped, "node").withColumns(
        {
            "main": F.max(F.when(hub, F.col("component_id"))).over(bucket),
            "least": F.min(F.when(~hub, F.col("component_id"))).over(bucket),
            "greatest": F.max(F.when(~hub, F.col("component_id"))).over(bucket),
        }
    )
    placed = placed.where("node != hub and least < greatest").select("key", "node", "component_id", "main")
    return stage(placed.join(nodes, "node"), "placed")


def _across(members: DataFrame, others: DataFrame, percent: int, also=True) -> DataFrame:
    """Pairs of the same bucket from different components that both sketches allow to link."""
    apart = F.expr("x.key = y.key and x.component_id != y.component_id") & also
    room = _may_link("x", "y", percent) & _leaves_room(_fine_bits("x", "y"), "x", "y", percent)
    pairs = members.alias("x").join(others.alias("y"), apart & room)
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))


def similar_documents(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 5,
    percent: int = 80,
) -> DataFrame:
    """``(id, n_shingles, component_id)``, one row per document.

    Documents link when their sets of distinct ``size``-word windows have a
    Jaccard similarity of at least ``percent`` / 100.  A text with fewer words
    is one window; a missing text or one without words has an empty set and
    links with nothing.  ``component_id`` is the smallest id reachable by
    links.  Ids are integers and identify a document; rows with a null id are
    never chosen as a component's name.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
    )

    run, schema = _describe(size, percent)
    described = stage(texts.mapInArrow(run, schema), "described")
    docs = described.where("counters is null").select("id", "n", "node")
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    per_counter = (
        described.where("counters is not null")
        .select(F.inline(F.arrays_zip("counters", "counts")))
        .groupBy("counters")
        .agg(F.sum("counts").alias("n"))
    )
    found = per_counter.toArrow()  # at most 2**COUNTER_BITS rows
    counts[found["counters"].to_numpy()] = found["n"].to_numpy()

    # Equal sets are one node, verified on the document with the smallest id.
    nodes = stage(
        described.where("n > 0 and id is not null").groupBy("node").agg(
            F.min("id").alias("id"),
            *(F.first(c).alias(c) for c in ("n", *(f"s{i}" for i in range(SKETCH_WORDS)), "fine")),
        ),
        "nodes",
    )
    run, schema = _pick(size, percent, spark.sparkContext.broadcast(counts))
    # Nearly all segments belong to one node only.  A single shuffle finds the others
    # and their hubs; a node is in a bucket once, so no bucket outgrows the nodes.
    bucket = Window.partitionBy("key")
    picks = texts.mapInArrow(run, schema).withColumns(
        {"hub": F.min("node").over(bucket), "last": F.max("node").over(bucket)}
    )
    buckets = stage(picks.where("hub < last").select("key", "node", "hub").distinct(), "buckets")

    near_hub = (
        buckets.where("node != hub").select("node", "hub").distinct().alias("p")
        .join(nodes.alias("x"), F.expr("p.node = x.node"))
        .join(nodes.alias("y"), F.expr("p.hub = y.node"))
        .where(_may_link("x", "y", percent))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    )
    links = stage(_verified(near_hub, nodes, texts, size, percent), "links")

    # What is left: members of a bucket that are in different components.  Near copies share
    # many buckets, and a second hub, drawn by each bucket for itself, joins what their one
    # common hub left apart.  Only then are members paired, so few pairs are true links.
    placed = _apart(buckets, nodes, links)
    drawn = F.min_by("node", F.xxhash64("key", "node")).over(bucket)
    second = placed.withColumn("second", drawn).where("node = second")
    links = stage(links.unionByName(_verified(_across(placed, second, percent), nodes, texts, size, percent)), "links")
    placed = _apart(buckets, nodes, links)
    rest = _across(placed.where("component_id != main"), placed, percent, F.expr("y.component_id = y.main or x.id < y.id"))
    links = links.unionByName(_verified(rest, nodes, texts, size, percent))

    placed = nodes.select("node", "id").join(connected_components(links), "id", "left")
    placed = placed.select("node", F.coalesce("component_id", "id").alias("component_id"))
    return docs.join(placed, "node", "left").select(
        "id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def _may_link(x: str, y: str, percent: int):
    """Whether the sizes and small sketches of two sets leave room for a link."""
    n, o = F.col(f"{x}.n"), F.col(f"{y}.n")
    bits = sum(
        F.bit_count(F.col(f"{x}.s{i}").bitwiseXOR(F.col(f"{y}.s{i}"))) for i in range(SKETCH_WORDS)
    )
    return (100 * F.least(n, o) >= percent * F.greatest(n, o)) & _leaves_room(bits, x, y, percent)


def _fine_bits(x: str, y: str):
    """In how many bits the longer sketches of two sets differ."""
    differing = F.zip_with(f"{x}.fine", f"{y}.fine", lambda v, w: F.bit_count(v.bitwiseXOR(w)))
    return F.aggregate(differing, F.lit(0), lambda total, n: total + n)


def _leaves_room(bits, x: str, y: str, percent: int):
    """Whether two sets whose sketches differ in so many bits can link."""
    return bits * (100 + percent) <= (F.col(f"{x}.n") + F.col(f"{y}.n")) * (100 - percent)
