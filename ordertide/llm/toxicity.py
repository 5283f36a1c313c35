"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
A text is compressed in windows with either; toxic passages come out shorter
with the toxic dictionary, and the gain over the ordinary one is turned into a
probability that is calibrated on labelled texts.

Compressing letters directly would drown the few words that matter in chance
matches between syllables.  So words go in as codes of 16 bytes: a word that a
dictionary knows shrinks to a few bytes, and any other word doesn't shrink.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.storage import stage
from ordertide.llm.text import U, mix, word_hashes

SAMPLE_DOCUMENTS = 4000
"""Labelled documents per class that the model is fitted on."""
WINDOW_WORDS = 32
COMMON_WORDS = 1000
"""Words of ordinary text that both dictionaries hold."""
TOXIC_WORDS = 2000
"""Words of toxic text that its dictionary holds at most."""
EVIDENCE = 20.0
"""Log-likelihood ratio from which a word counts as typical of toxic text."""
OVER = 2.0
"""How many times likelier such a word must be in toxic than in ordinary text."""
LEVEL = 6


def _codes(words: np.ndarray) -> bytes:
    return np.column_stack((words, mix(words ^ U(0x2545F4914F6CDD1D)))).tobytes()


@dataclass
class Model:
    """Contents of both dictionaries and the calibration of the gain."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray
    _compress: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_compress": []}

    def gains(self, text: str | None) -> np.ndarray:
        """Per window of the whole text, the bytes that the toxic dictionary saves."""
        if not self._compress:
            for content in (self.ordinary, self.toxic):
                known = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
                self._compress.append(zstd.ZstdCompressor(level=LEVEL, dict_data=known).compress)
        ordinary, toxic = self._compress
        codes, step = _codes(word_hashes(text)), 16 * WINDOW_WORDS
        parts = [codes[at : at + step] for at in range(0, len(codes), step)]
        return np.array([len(ordinary(p)) - len(toxic(p)) for p in parts] or [0])

    def features(self, text: str | None) -> tuple[float, float, float]:
        """A constant, the highest gain of a window, and the gain of all windows."""
        gains = self.gains(text)
        return 1.0, np.log1p(max(0, gains.max())), np.log1p(np.maximum(0, gains - 2).sum())

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic."""
        return float(1 / (1 + np.exp(-np.dot(self.features(text), self.weights))))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w = w - np.linalg.solve(curve, slope)
    return w


def _words_in_context(frames):
    """The different pairs of a word and the one before it, by class."""
    for frame in frames:
        for toxic, texts in frame.groupby("toxic")["text"]:
            pairs = []
            for text in texts:
                words = word_hashes(text)
                pairs.append(np.column_stack((words, np.concatenate((words[:1], words[:-1])))))
            pairs = np.unique(np.concatenate(pairs), axis=0).view(np.int64)
            yield pd.DataFrame({"word": pairs[:, 0], "before": pairs[:, 1], "toxic": toxic})


def train(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> Model:
    """Fit on up to SAMPLE_DOCUMENTS whole texts of each class of ``labels`` (0 or 1).

    Rows without a text or label are not used.  Without toxic examples every
    text scores the same low value.
    """
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("id"), "id")
    marked = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
        .where("toxic in (0, 1)")
        .distinct()
        .withColumn("k", F.row_number().over(order))
        .where(F.col("k") <= SAMPLE_DOCUMENTS)
        .drop("k")
    )
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample holds a bounded number of ids.
    sample = stage(texts.where("text is not null").join(F.broadcast(marked), "id"), "labelled")

    # Words count by the different words before them: a passage that was copied
    # into many texts is no more evidence than the passage itself.
    words = stage(
        sample.mapInPandas(_words_in_context, "word long, before long, toxic int")
        .distinct()
        .groupBy("word")
        .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o")),
        "words",
    )
    n, m = words.agg(F.sum("t"), F.sum("o")).first()
    t, o, share = F.col("t"), F.col("o"), (n or 0) / max(1, (n or 0) + (m or 0))
    common = words.orderBy(F.desc("o"), "word").limit(COMMON_WORDS).toPandas()
    typical = pd.DataFrame({"word": []})
    if 0 < share < 1:
        both = t + o
        ratio = 2 * (
            t * F.log(t / (both * share))
            + F.when(o > 0, o * F.log(o / (both * (1 - share)))).otherwise(0.0)
        )
        typical = (
            words.where((t > 0) & (t * (1 - share) > OVER * o * share))
            .withColumn("ratio", ratio)
            .where(F.col("ratio") >= EVIDENCE)
            .orderBy(F.desc("ratio"), "word")
            .limit(TOXIC_WORDS)
            .toPandas()
        )
    shared = np.setdiff1d(common["word"], typical["word"]).astype(np.int64).view(U)
    ordinary = _codes(shared) or b"\0" * 16
    toxic = _codes(typical["word"].to_numpy(np.int64).view(U)) + ordinary
    model = Model(toxic, ordinary, np.zeros(3))

    def features(frames):
        for frame in frames:
            found = pd.DataFrame([model.features(t) for t in frame["text"]], columns=["a", "b", "c"])
            yield found.assign(toxic=frame["toxic"].to_numpy())

    seen = sample.mapInPandas(features, "a double, b double, c double, toxic int").toPandas()
    seen = seen.sort_values(["toxic", "b", "c"])
    if len(seen):
        model.weights = _logistic(seen[["a", "b", "c"]].to_numpy(), seen["toxic"].to_numpy(float))
    return model


def toxicity_of(documents: DataFrame, model: Model, text_col: str = "text") -> Column:
    """A column with the probability, from 0 to 1, that each whole text is toxic.

    A missing or empty text scores as one without any toxic passage.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score, na_action=None).astype("float64")

    return score(F.col(text_col))
