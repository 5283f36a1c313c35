"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts of up to three bytes.  The chance of
the next byte is taken in the longest context that knows it; each shorter
context is reached by an escape, whose chance grows with the number of
different bytes seen there (method C), down to equal chances for all bytes.
The statistics are frozen after training.  A text goes to the language that
codes it in the fewest bits.

Every language keeps only the contexts that it has, as sorted keys with their
code lengths, so its statistics don't depend on how many other languages there
are.  Texts are scored together: each different run of four bytes is looked up
once per language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = 3
UNKNOWN = "und"
SAMPLE_DOCUMENTS = 500
"""Documents per language that the statistics are learned from."""
USUAL = 0.95
"""Share of labelled texts whose code length per byte counts as usual."""
FARTHEST = 2.0
"""How many times the usual code length a text of a known language may need."""
EVIDENCE = 200.0
"""Bits beyond that before a text is rejected, so that short texts aren't judged by a single number or name."""
BLOCK = 1 << 16
TOGETHER = 1 << 21
"""Bytes of text that are looked up at once."""


def _written(text: str | None) -> bool:
    """Whether a text has a letter; numbers such as ½ or Ⅷ are none."""
    return bool(text) and any(map(str.isalpha, text))


def _grams(data: bytes) -> np.ndarray:
    """Each byte from the fourth on with the three before it, as one integer."""
    data = np.frombuffer(data, np.uint8).astype(np.uint32)
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]


def _blocks(text: str):
    """The grams of a text, block by block; zeros stand before the text."""
    raw = b"\0" * ORDER + text.encode("utf-8", "surrogatepass")
    for at in range(0, len(raw) - ORDER, BLOCK):
        yield _grams(raw[at : at + BLOCK + ORDER])


def _gathered(texts: Iterable[str]) -> Iterator[np.ndarray]:
    """The grams of many texts, about TOGETHER of them at a time."""
    blocks, size = [], 0
    for text in texts:
        for block in _blocks(text):
            blocks.append(block)
            size += len(block)
            if size >= TOGETHER:
                yield np.concatenate(blocks)
                blocks, size = [], 0
    if blocks:
        yield np.concatenate(blocks)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are in the sorted ``keys``, and the places of those."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[at] == wanted
    return known, at[known]


class Tree:
    """Code lengths of one language.

    Per order there are the sorted contexts with the bits of their escapes, and
    the sorted contexts with a byte that follows them and its bits.
    """

    def __init__(self, grams: np.ndarray, n: np.ndarray):
        self.orders = []
        for order in range(ORDER + 1):
            keys, where = np.unique(grams & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            seen = np.bincount(where, n)
            contexts, where, different = np.unique(keys >> 8, return_inverse=True, return_counts=True)
            total = np.bincount(where, seen) + different
            self.orders.append((
                keys.astype(np.uint32), -np.log2(seen / total[where]).astype(np.float32),
                contexts.astype(np.uint32), -np.log2(different / total).astype(np.float32),
            ))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """The code length of the last byte of each gram."""
        found, left = np.zeros(len(grams), np.float32), np.arange(len(grams))
        for order in range(ORDER, -1, -1):
            keys, bits, contexts, escapes = self.orders[order]
            wanted = grams[left] & np.uint32((1 << 8 * (order + 1)) - 1)
            known, at = _find(keys, wanted)
            found[left[known]] += bits[at]
            left, wanted = left[~known], wanted[~known] >> np.uint32(8)
            known, at = _find(contexts, wanted)
            found[left[known]] += escapes[at]
        found[left] += 8
        return found


@dataclass
class Model:
    """The languages and their trees; both are empty if there was nothing to learn from."""

    languages: list[str]
    trees: list[Tree]

    def code_lengths(self, texts: Sequence[str]) -> np.ndarray:
        """Bits that each language (column) needs for each text (row)."""
        total = np.zeros((len(texts), len(self.languages)))
        owners, blocks, size = [], [], 0

        def add():
            grams, where = np.unique(np.concatenate(blocks), return_inverse=True)
            bits, at = np.column_stack([tree.bits(grams) for tree in self.trees]), 0
            for owner, block in zip(owners, blocks, strict=True):
                total[owner] += bits[where[at : at + len(block)]].sum(axis=0, dtype=np.float64)
                at += len(block)

        for owner, text in enumerate(texts if self.languages else ()):
            for block in _blocks(text):
                owners.append(owner)
                blocks.append(block)
                size += len(block)
                if size >= TOGETHER:
                    add()
                    owners, blocks, size = [], [], 0
        if blocks:
            add()
        return total

    def predict(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """For each text the likeliest language and its share of the likelihood."""
        found: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(texts)
        if not self.languages:
            return found
        written = [k for k, text in enumerate(texts) if _written(text)]
        for k, lengths in zip(written, self.code_lengths([texts[k] for k in written]), strict=True):
            best = int(lengths.argmin())
            share = 1 / np.exp2(np.maximum(lengths[best] - lengths, -1000)).sum()
            found[k] = self.languages[best], float(share)
        return found


def build_model(counts: pd.DataFrame) -> Model:
    """The model of ``counts(lang, gram, n)``, with grams as of :func:`_grams`."""
    own = {name: rows for name, rows in counts.groupby("lang")}
    return Model(
        list(own), [Tree(r["gram"].to_numpy(np.int64), r["n"].to_numpy(np.float64)) for r in own.values()]
    )


def _count_grams(rows: DataFrame) -> pd.DataFrame:
    """How often each gram occurs in the whole texts of ``rows(part, lang, text)``.

    Only different grams travel; their number hardly grows with the texts.
    """

    def count(frames):
        for frame in frames:
            for (part, name), texts in frame.groupby(["part", "lang"])["text"]:
                for grams in _gathered(texts):
                    grams, n = np.unique(grams, return_counts=True)
                    yield pd.DataFrame({"part": part, "lang": name, "gram": grams.astype(np.int64), "n": n})

    counts = (
        rows.select("part", "lang", "text")
        .mapInPandas(count, "part int, lang string, gram long, n long")
        .groupBy("part", "lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()  # as columns; single rows would take several times the memory
    )
    return counts.sort_by([("lang", "ascending"), ("gram", "ascending")]).to_pandas()


def train(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> Model:
    """Learn every language of ``documents`` from up to SAMPLE_DOCUMENTS whole texts each.

    The sample is the same whenever the ids are.  Rows without a text or
    language are not used.
    """
    rows = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    sample = (
        rows.select("id", "lang")
        .withColumn("k", F.row_number().over(order))
        .where(F.col("k") <= SAMPLE_DOCUMENTS)
        .select("id", "lang")
    )

    # The sample holds a bounded number of ids per language.
    sampled = rows.join(F.broadcast(sample), ["id", "lang"], "left_semi")
    return build_model(_count_grams(sampled.withColumn("part", F.lit(0))))


def language_of(documents: DataFrame, model: Model, text_col: str = "text") -> Column:
    """A column ``struct<lang, score>`` with the language of each whole text.

    A text that is missing or has no letter gets ``und`` and score 0, and so does
    every text if the model has no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(list(texts)), columns=["lang", "score"])

    return predict(F.col(text_col))


def in_known_language(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Column:
    """A column that says whether each whole text is written in one of the documents' languages.

    Encoded data, random letters and languages that no row is labelled with
    need many more bits a byte than other texts do.  Each half of the texts is
    coded with what was learned from the other half, as a text that was
    learned from always codes well.  All labelled texts are learned from, and all
    of them settle how many bits are usual.  Texts without a letter are in no language;
    without anything to learn from, all others are taken to be in one.
    """
    half = F.pmod(F.xxhash64(text_col), F.lit(2)).cast("int")
    labelled = documents.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = _count_grams(
        labelled.select((1 - half).alias("part"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    )
    models = [build_model(counts[counts["part"] == k]) for k in (0, 1)]
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def lengths(texts: pd.Series, halves: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """The fewest bits for each text, and its bytes; no bytes without a letter."""
        written = np.array([_written(t) for t in texts], bool)
        bits, size = np.zeros(len(texts)), np.zeros(len(texts))
        for k, model in enumerate(shared.value):
            own = np.flatnonzero(written & (halves.to_numpy() == k))
            found = [texts.iloc[i] for i in own]
            size[own] = [len(t.encode("utf-8", "surrogatepass")) for t in found]
            if model.languages and found:
                bits[own] = model.code_lengths(found).min(axis=1)
        return bits, size

    @F.pandas_udf("double")
    def per_byte(texts: pd.Series, halves: pd.Series) -> pd.Series:
        bits, size = lengths(texts, halves)
        return pd.Series(np.where(bits > 0, np.round(bits / np.maximum(size, 1), 2), np.nan))

    # Texts that weren't coded are null here: a filter on the result would code every text twice.
    coded = labelled.select(per_byte(text_col, half).alias("b"))
    usual = coded.agg(F.percentile("b", F.lit(USUAL))).first()[0]
    most = float("inf") if usual is None else FARTHEST * usual

    @F.pandas_udf("boolean")
    def known(texts: pd.Series, halves: pd.Series) -> pd.Series:
        bits, size = lengths(texts, halves)
        return pd.Series((size > 0) & (bits <= np.maximum(size, 1) * most + EVIDENCE))

    return known(F.col(text_col), half)
