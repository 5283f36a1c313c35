"""Quality rules by divergence from how each language is normally written.

Every language has two reference histograms over all documents: classes of
characters, and its most common words.  A text is compared with the references
of the language it fits best, by Jensen-Shannon distance.  Texts made of
symbols, tables, shouting or lists of rare words lie far from all of them.
Short texts can't fill a histogram and are not judged by it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.text import U, windows, word_hashes

COMMON_WORDS = 100
LEAST_WORDS = 50
"""Words from which the character classes count."""
LEAST_WORDS_FOR_WORDS = 150
"""Words from which the common words count."""
MOST_CLASS_DISTANCE = 0.27
MOST_WORD_DISTANCE = 0.44

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
_GROUPS = (SPACE, b".,", b"!?", b"'\"-:;()", SYMBOLS, b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(128, 256)))
CLASSES = len(_GROUPS) + 1
_CLASS = np.zeros(256, np.int64)
for _k, _group in enumerate(_GROUPS, 1):
    _CLASS[list(_group)] = _k


def _bytes(text: str | None) -> np.ndarray:
    """How often each byte value occurs in the text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return np.bincount(np.frombuffer(raw, np.uint8), minlength=256)


def _classes(counts: np.ndarray) -> np.ndarray:
    return np.bincount(_CLASS, counts, minlength=CLASSES)


def distance(found: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, from 0 to 1, of a histogram to each reference."""
    p = found / max(found.sum(), 1)
    middle = (p + references) / 2

    def divergence(x):
        return np.where(x > 0, x * np.log2(np.maximum(x, 1e-300) / np.maximum(middle, 1e-300)), 0).sum(-1)

    return np.sqrt(np.maximum(0, (divergence(p) + divergence(references)) / 2))


@dataclass
class References:
    """Per language (row), shares of character classes and of ``words`` (the rest last)."""

    classes: np.ndarray
    words: np.ndarray
    shares: np.ndarray

    def distances(self, counts: np.ndarray, words: np.ndarray) -> tuple[float, float]:
        """Distances in character classes and in common words to the best fitting language."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        at = np.bincount(np.where(self.words[at] == words, at, len(self.words)), minlength=len(self.words) + 1)
        return (
            float(distance(_classes(counts), self.classes).min()),
            float(distance(at, self.shares).min()),
        )


def learn_references(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> References:
    """References from all documents that have a text and a language."""
    texts = documents.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()

    def count(frames):
        for frame in frames:
            for lang, own in frame.groupby("lang")["text"]:
                classes = _classes(sum(map(_bytes, own)))
                words, n = np.unique(np.concatenate([word_hashes(t, lower=False) for t in own]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "kind": 0, "key": range(CLASSES), "n": classes.astype(int)})
                yield pd.DataFrame({"lang": lang, "kind": 1, "key": words.view(np.int64), "n": n})

    counts = (
        texts.mapInPandas(count, "lang string, kind int, key long, n long")
        .groupBy("lang", "kind", "key")
        .agg(F.sum("n").alias("n"))
    )
    each = Window.partitionBy("lang", "kind")
    top = (
        counts.withColumn("k", F.row_number().over(each.orderBy(F.desc("n"), "key")))
        .where(F.col("k") <= COMMON_WORDS)
        .drop("k")
    )
    total = counts.where("kind = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    # A bounded number of rows per language.
    found = top.join(total, "lang").toPandas()
    chars, common = found[found.kind == 0], found[found.kind == 1]
    classes = chars.pivot_table(index="lang", columns="key", values="n", aggfunc="sum", fill_value=0)
    classes = classes.reindex(columns=range(CLASSES), fill_value=0).to_numpy(float)
    common = common.assign(key=common["key"].to_numpy(np.int64).view(U), n=common["n"] / common["total"])
    shares = common.pivot_table(index="lang", columns="key", values="n", aggfunc="sum", fill_value=0)
    words = shares.columns.to_numpy(U)
    rest = np.maximum(0, 1 - shares.sum(axis=1).to_numpy())
    return References(
        classes / np.maximum(1, classes.sum(axis=1, keepdims=True)), words, np.column_stack((shares, rest))
    )


def repeated_words(words: np.ndarray) -> int:
    """Words inside three-word windows that occur more than once."""
    if len(words) < 4:
        return 0
    runs = windows(words, 3)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    again = np.zeros(len(runs), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[k : k + len(runs)] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier one."""
    space = SPACE.decode()
    lines = [line for line in text.split("\n") if line.strip(space)]
    return len(lines) - len(set(lines))


FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def assess(
    documents: DataFrame, references: References, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Counts, distances and verdict for every whole text; a missing one counts as empty.

    ``base_failed`` marks texts with fewer than 50 words or with more than half
    of their words in repeated windows.  ``kept`` is false for those and for
    texts too far from every language.  Without references nothing is judged
    by distance.
    """
    shared = documents.sparkSession.sparkContext.broadcast(references)
    space, symbols = list(SPACE), list(SYMBOLS)

    def judge(text: str | None) -> tuple:
        known, counts = shared.value, _bytes(text)
        words = word_hashes(text, lower=False)
        chars = int(counts.sum() - counts[128:192].sum() - counts[space].sum())
        repeats = repeated_words(words)
        failed = len(words) < 50 or 100 * repeats > 50 * len(words)
        by_class = by_word = 0.0
        if len(known.words) and len(words) >= LEAST_WORDS:
            by_class, by_word = known.distances(counts, words)
        far = by_class > MOST_CLASS_DISTANCE or (
            len(words) >= LEAST_WORDS_FOR_WORDS and by_word > MOST_WORD_DISTANCE
        )
        base = (len(words), chars, int(counts[symbols].sum()), repeated_lines(text or ""), repeats)
        return *base, failed, not (failed or far), by_class, by_word

    names = [*FIELDS, "base_failed", "kept", "class_distance", "word_distance"]
    kinds = ["long"] * len(FIELDS) + ["boolean"] * 2 + ["double"] * 2

    @F.pandas_udf(", ".join(map(" ".join, zip(names, kinds, strict=True))))
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(judge, texts), columns=names)

    return documents.select(F.col(id_col).alias("id"), judged(text_col).alias("q")).select("id", "q.*")
