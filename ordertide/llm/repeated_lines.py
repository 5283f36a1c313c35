"""Dropping lines that many documents share, such as notices and menus.

Lines travel as 128-bit hashes, never as text.  They are range-partitioned by
hash and document and sorted inside each partition, so one pass over a
partition meets the documents of a line one after the other, the one that keeps
it first.  A line found in very many documents spans several partitions; each
of them reports how many documents it saw, and those few reports settle what
was left open.  The result per document is a compressed bitmap of the lines it
keeps, which the documents then apply to their own text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from ordertide.llm.storage import stage

SPACE = " \t\n\v\f\r"
NO_ID = -(1 << 63)
"""Stands for a missing document id, and sorts after all others."""

LINES = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("doc", pa.int64()), ("copy", pa.int64()),
                   ("line", pa.int32()), ("n_lines", pa.int32())])


def line_key(line: str) -> bytes:
    """What two lines must share to be the same: all but case (A-Z) and outer white space."""
    return line.strip(SPACE).encode("utf-8", "surrogatepass").lower()


def _hashed_lines(min_chars: int):
    """One row for every line of ``min_chars`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, owner, places, totals = [], [], [], []
            for i, text in enumerate(batch.column("text")):
                lines = (text.as_py() or "").split("\n")
                for k, line in enumerate(lines):
                    if len(line) >= min_chars and len(line.strip(SPACE)) >= min_chars:
                        digests.append(xxhash.xxh3_128_digest(line_key(line)))
                        owner.append(i)
                        places.append(k)
                        totals.append(len(lines))
            hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            taken = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), batch.column("doc").take(taken),
                 batch.column("copy").take(taken), pa.array(places, pa.int32()), pa.array(totals, pa.int32())],
                schema=LINES,
            )

    return run


OCCURRENCES = LINES.append(pa.field("open", pa.bool_())).append(pa.field("documents", pa.int64()))
"""Lines to drop, and reports: rows with ``documents``, how many of them hold the line."""


def _decide(lines: pa.Table, min_documents: int, first_open: bool, last_open: bool) -> pa.Table:
    """The lines that their documents lose, out of whole groups of equal lines.

    Groups come sorted, each with the document that keeps the line first.  An
    open group may go on in another partition: its lines all pass as open, with
    a report on how many documents hold it here and which is the first.
    """
    high, low, doc = (lines[c].to_numpy() for c in ("high", "low", "doc"))
    new = np.ones(len(doc), bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    starts, group = np.flatnonzero(new), np.cumsum(new) - 1
    new[1:] |= doc[1:] != doc[:-1]
    documents = np.add.reduceat(new.astype(np.int64), starts)
    edge = np.zeros(len(starts), bool)
    edge[0] |= first_open
    edge[-1] |= last_open
    drops = (documents >= min_documents)[group] & (doc != doc[starts][group])
    passed = np.flatnonzero(edge[group] | drops)
    found = lines.take(passed).append_column("open", pa.array(edge[group][passed]))
    found = found.append_column("documents", pa.nulls(len(found), pa.int64()))
    reports = lines.take(starts[edge]).append_column("open", pa.array(np.zeros(edge.sum(), bool)))
    reports = reports.append_column("documents", pa.array(documents[edge]))
    return pa.concat_tables([found, reports]).cast(OCCURRENCES)


def _later_occurrences(min_documents: int):
    """Stream sorted lines, a few groups of equal ones at a time."""

    def ends(table: pa.Table | pa.RecordBatch, row: int):
        return table["high"][row], table["low"][row]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = [], True
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(pa.Table.from_batches([batch]))
            if ends(held[0], 0) == ends(batch, batch.num_rows - 1):
                continue  # one line fills all batches held
            lines = pa.concat_tables(held)
            same = (lines["high"].to_numpy() == batch["high"][-1].as_py()) & (lines["low"].to_numpy() == batch["low"][-1].as_py())
            last = int(np.argmax(same))
            yield from _decide(lines.slice(0, last), min_documents, first, False).to_batches()
            held, first = [lines.slice(last)], False
        if held:
            yield from _decide(pa.concat_tables(held), min_documents, True, True).to_batches()

    return run, "high long, low long, doc long, copy long, line int, n_lines int, open boolean, documents long"


@F.pandas_udf(BinaryType())
def _keep_bitmap(dropped, n_lines):
    """A compressed bitmap with one bit per line, set where the line stays."""

    def pack(lines, n):
        keep = np.ones(n, np.uint8)
        keep[lines] = 0
        return zlib.compress(np.packbits(keep).tobytes(), 1)

    return dropped.combine(n_lines, pack)


@F.pandas_udf(StringType())
def _kept_text(text, keep):
    def cut(whole, bitmap):
        if bitmap is None:
            return None
        lines = whole.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(lines))
        return "\n".join([line for line, stays in zip(lines, bits.tolist(), strict=True) if stays])

    return text.combine(keep, cut)


def _keyed(documents: DataFrame, id_col: str, text_col: str, *kept: str) -> DataFrame:
    """Documents by id and text, as ids can be missing or shared."""
    text = F.col(text_col).cast("string")
    return documents.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
        F.xxhash64(text).alias("copy"), text.alias("text"), *kept,
    )


def keep_bitmaps(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 40,
    min_documents: int = 5,
) -> DataFrame:
    """``(doc, copy, n_lines, n_dropped, keep)`` for each document that loses lines.

    Lines are equal if they differ only in the case of A-Z and in white space at
    their ends.  A line of ``min_chars`` characters or more that at least
    ``min_documents`` documents hold stays only in the one with the largest id,
    there as often as it occurs.  ``keep`` is a zlib-compressed bitmap of the
    lines that stay; ``doc`` and ``copy`` are the id and a hash of the text.

    Rows that share an id count as one document.  So do rows without an id,
    which come after all others.  Missing and empty texts lose nothing.
    """
    texts = _keyed(documents, id_col, text_col)
    lines = stage(
        texts.mapInArrow(_hashed_lines(min_chars), "high long, low long, doc long, copy long, line int, n_lines int"),
        "lines",
    )
    run, schema = _later_occurrences(min_documents)
    by = ["high", "low", F.desc("doc")]
    found = stage(lines.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(run, schema), "occurrences")
    # At most two reports a partition.
    total = (
        found.where("documents is not null").groupBy("high", "low")
        .agg(F.sum("documents").alias("total"), F.max("doc").alias("keeper"))
        .where(F.col("total") >= min_documents)
    )
    settled = found.where("open").join(F.broadcast(total), ["high", "low"]).where("doc != keeper")
    dropped = found.where("not open and documents is null").unionByName(settled.select(*found.columns))
    return (
        dropped.groupBy("doc", "copy")
        .agg(F.collect_set("line").alias("lines"), F.first("n_lines").alias("n_lines"))
        .select("doc", "copy", "n_lines", F.size("lines").alias("n_dropped"), _keep_bitmap("lines", "n_lines").alias("keep"))
    )


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules: int) -> DataFrame:
    """``(id, text, n_lines, n_dropped)`` for every document, its text without repeated lines.

    ``n_lines`` counts the lines before any was dropped; a missing text is one
    empty line and stays missing.  See ``keep_bitmaps`` for the rules.
    """
    bitmaps = keep_bitmaps(documents, id_col, text_col, **rules).drop("n_lines")
    lines = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    cut = _kept_text(F.when(F.col("keep").isNotNull(), F.col("text")), "keep")
    return (
        _keyed(documents, id_col, text_col, F.col(id_col).alias("id"))
        .join(bitmaps, ["doc", "copy"], "left")
        .select(
            "id",
            F.coalesce(cut, "text").alias("text"),
            F.coalesce(lines, F.lit(1)).cast("long").alias("n_lines"),
            F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        )
    )
