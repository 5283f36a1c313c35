"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Such an error lies in one half of a word, so the other half stands
unchanged in both.  FM-indexes over the vocabulary find the near words: a search
matches one half exactly and then goes on across the other, allowing one error
on the way.  One index is read from the first letters on and one from the last,
so that a search can start with either half.

The vocabulary is cut into shards in dictionary order, once forwards and once by
reversed words, and each shard has an index of its own.  The words that begin
with a given half stand together, mostly in one shard, and only that is searched.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.storage import stage

SHARD_WORDS = 20_000
SAMPLED_WORDS = 32
"""Words drawn per shard to place the cuts between shards; they only balance the load."""
SHARD_SEARCHES = 100_000
"""A shard that more words ask is indexed several times, each time for some of them."""
COUNTED_WORDS = 200_000
"""Distinct words that a task counts before it passes the counts on."""
BLOCK_SEARCHES = 4096


def _word_counts(min_letters: int):
    pattern = re.compile("[A-Za-zÀ-ÿ]{%d,}" % min_letters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"]
            )
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:  # bytes.lower changes A-Z alone
                    counts.update(pattern.findall(text.as_buffer().to_pybytes().lower().decode("utf-8", "replace")))
                if len(counts) >= COUNTED_WORDS:
                    yield flush()
        yield flush()

    return run


def count_words(documents: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)``: the words of all texts and how often they occur.

    A word is a maximal run of the letters A-Z, a-z and U+00C0 to U+00FF, with
    A-Z in lower case.  Words with fewer than ``min_letters`` letters or
    ``min_count`` occurrences are left out.  Missing texts have none.
    """
    texts = documents.select(F.col(text_col).cast("string").alias("text"))
    counts = texts.mapInArrow(_word_counts(min_letters), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class PrefixIndex:
    """An FM-index over distinct words, matched from their first letter on.

    Every prefix of every word has a row.  Rows are sorted by the prefix read
    backwards, so all rows whose prefixes end alike stand together, and an
    interval of rows is all that a search has to remember.  Each row holds the
    letter that follows its prefix (0 at the end of a word).  How often a letter
    occurs above a row says where the interval of the prefix longer by that
    letter begins.

    ``flat`` has the letters of all words as small numbers, each word followed by
    a 0, and ``starts`` where each word begins.
    """

    def __init__(self, flat: np.ndarray, starts: np.ndarray, letters: int):
        n = len(flat)
        self.words = len(starts)
        length = np.diff(np.append(starts, n))
        owner = np.repeat(np.arange(len(starts)), length)
        depth = np.arange(n) - starts[owner]
        rank = np.where(depth > 0, flat[np.arange(n) - 1], 0).astype(np.int64)
        step = 1
        while step < length.max():  # sort by the last 2, 4, 8 ... letters
            before = np.where(depth >= step, rank[np.arange(n) - step], 0)
            rank = np.unique(rank * (n + letters) + before, return_inverse=True)[1]
            step *= 2
        rows = np.argsort(rank, kind="stable")
        follows = flat[rows].astype(np.int64)
        self.complete = owner[rows[follows == 0]]

        blocks = n // 64 + 1
        cell = (np.arange(n) >> 6) * letters + follows
        bits = np.zeros(blocks * letters, np.uint64)
        np.add.at(bits, cell, np.uint64(1) << (np.arange(n) & 63).astype(np.uint64))
        counts = np.bincount(cell, minlength=blocks * letters).reshape(blocks, letters)
        above = np.cumsum(counts, axis=0) - counts
        total = counts.sum(axis=0)
        self._first = (above + np.cumsum(total) - total).astype(np.int32)
        self._bits = bits.reshape(blocks, letters)

    def longer_by(self, rows: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Where an interval bound moves when each row's prefix grows by its ``letter``."""
        block = rows >> 6
        mask = (np.uint64(1) << (rows & 63).astype(np.uint64)) - np.uint64(1)
        return self._first[block, letter] + np.bitwise_count(self._bits[block, letter] & mask)

    def longer_by_any(self, rows: np.ndarray) -> np.ndarray:
        """The same for all letters at once, one column each."""
        block = rows >> 6
        mask = (np.uint64(1) << (rows & 63).astype(np.uint64)) - np.uint64(1)
        return self._first[block] + np.bitwise_count(self._bits[block] & mask[:, None])


def search_one_error(
    index: PrefixIndex, flat: np.ndarray, starts: np.ndarray, exact: np.ndarray, backwards: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a searched word and an indexed one that is near to it.

    The first ``exact`` letters of a searched word are matched as they are, the
    error comes after them.  Inserting or deleting a letter next to an equal one
    gives the same word at several places; only the last place counts, in
    reading order.  Words that are passed ``backwards`` count the first one
    instead, so that searches from both ends never find the same pair.
    """
    found, letters = [], np.arange(index._bits.shape[1])
    word = np.arange(len(starts))  # searches without an error so far
    low, high = np.zeros(len(word), np.int64), np.full(len(word), index.words)
    none = np.zeros(0, np.int64)
    late = (none, none, none, none)  # after their error: word, place in it, interval
    depth = 0
    while len(word) or len(late[0]):
        owner, at, lows, highs = late
        letter = flat[at]
        lows, highs = index.longer_by(lows, letter), index.longer_by(highs, letter)
        done = (lows < highs) & (letter == 0)
        found.append((owner[done], index.complete[lows[done]]))
        on = (lows < highs) & (letter > 0)
        states = [(owner[on], at[on] + 1, lows[on], highs[on])]

        at = starts[word] + depth
        letter = flat[at]
        free = np.flatnonzero(depth >= exact[word])
        if len(free):
            owner, place, own = word[free], at[free], letter[free]
            lows, highs = index.longer_by_any(low[free]), index.longer_by_any(high[free])
            grows = (lows < highs) & (letters > 0)
            other = grows & (letters != own[:, None])
            i, c = np.nonzero(other & (own > 0)[:, None])  # replaced
            states.append((owner[i], place[i] + 1, lows[i, c], highs[i, c]))
            if backwards:
                before = flat[place - 1]
                other = grows & (letters != before[:, None]) & (depth > exact[owner])[:, None]
                single = (own > 0) & (own != before)
            else:
                single = (own > 0) & (own != flat[np.minimum(place + 1, len(flat) - 1)])
            i, c = np.nonzero(other)  # inserted
            states.append((owner[i], place[i], lows[i, c], highs[i, c]))
            states.append((owner[single], place[single] + 1, low[free][single], high[free][single]))  # deleted
        late = tuple(np.concatenate(part) for part in zip(*states, strict=True))

        low, high = index.longer_by(low, letter), index.longer_by(high, letter)
        on = (low < high) & (letter > 0)
        word, low, high = word[on], low[on], high[on]
        depth += 1
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _exact_letters(length, backwards: bool):
    """Letters of the half that a search matches first."""
    return length - length // 2 if backwards else length // 2


def _route(cuts: dict[bool, list[str]]):
    """Send each word to the shard that indexes it and to those that it searches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, word in enumerate(batch.column("word").to_pylist()):
                for backwards, bounds in cuts.items():
                    text = word[::-1] if backwards else word
                    half = text[: _exact_letters(len(text), backwards)]
                    rows.append((i, backwards, bisect_right(bounds, text), True))
                    last = bisect_right(bounds, half + "\U0010ffff")
                    rows += [(i, backwards, k, False) for k in range(bisect_right(bounds, half), last + 1)]
            owner, *columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            taken = pa.array(owner, pa.int64())
            kinds = (pa.bool_(), pa.int32(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("word").take(taken), batch.column("n").take(taken), *map(pa.array, columns, kinds)],
                names=["word", "n", "backwards", "shard", "indexed"],
            )

    return run


def _flat(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, each followed by a 0, and where words begin."""
    codes = np.frombuffer("".join(w + "\0" for w in words).encode("utf-32-le"), np.uint32)
    return codes, np.concatenate(([0], np.flatnonzero(codes == 0)[:-1] + 1)).astype(np.int64)


def _search_shard(rows: pa.Table) -> pa.Table:
    """How many near words each searching word has in this shard, and the most frequent of them."""
    backwards = rows["backwards"][0].as_py()
    indexed, asking = rows.filter(rows["indexed"]), rows.filter(pc.invert(rows["indexed"]))
    counts, nears, forms = [], [], []
    if len(indexed) and len(asking):
        turn = slice(None, None, -1 if backwards else 1)
        codes, starts = _flat([w[turn] for w in [*indexed["word"].to_pylist(), *asking["word"].to_pylist()]])
        letters, flat = np.unique(codes, return_inverse=True)
        border = starts[len(indexed)]
        index = PrefixIndex(flat[:border], starts[: len(indexed)], len(letters))
        starts, flat = starts[len(indexed) :] - border, flat[border:]
        exact = _exact_letters(np.diff(np.append(starts, len(flat))) - 1, backwards)
        n, place = indexed["n"].to_numpy(), pc.rank(indexed["word"]).to_numpy()
        for k in range(0, len(starts), BLOCK_SEARCHES):
            word, near = search_one_error(index, flat, starts[k : k + BLOCK_SEARCHES], exact[k : k + BLOCK_SEARCHES], backwards)
            order = np.lexsort((place[near], -n[near], word))
            word, first, count = np.unique(word[order], return_index=True, return_counts=True)
            nears.append(word + k)
            forms.append(near[order][first])
            counts.append(count)
    near, form = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (nears, forms))
    return pa.table({
        "word": asking["word"].take(near), "n_near": pa.array(np.concatenate([np.zeros(0, np.int64), *counts])),
        "form": indexed["word"].take(form), "form_n": indexed["n"].take(form),
    })


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, form, form_n)`` for every word of ``words(word, n)`` with a near one.

    ``form`` is the near word with the largest ``n``; among equals, the first in
    code-point order.  Words are distinct and have at least two letters.
    """
    shards = max(1, -(-words.count() // SHARD_WORDS))
    sample = [r[0] for r in words.orderBy(F.xxhash64("word"), "word").limit(shards * SAMPLED_WORDS).select("word").collect()]
    cuts = {}
    for backwards in (False, True):
        drawn = sorted(w[::-1] if backwards else w for w in sample)
        cuts[backwards] = [drawn[k * len(drawn) // shards] for k in range(1, shards)]
    routed = stage(words.mapInArrow(_route(cuts), "word string, n long, backwards boolean, shard int, indexed boolean"), "routed")

    parts = F.ceil(F.count("*") / SHARD_SEARCHES).cast("int").alias("parts")
    parts = routed.where("not indexed").groupBy("backwards", "shard").agg(parts)  # one row a shard
    own = F.array(F.pmod(F.xxhash64("word"), "parts").cast("int"))
    part = F.explode(F.when(F.col("indexed"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(own))
    found = (
        routed.join(F.broadcast(parts), ["backwards", "shard"])
        .select(*routed.columns, part.alias("part"))
        .groupBy("backwards", "shard", "part")
        .applyInArrow(lambda rows: _search_shard(rows), "word string, n_near long, form string, form_n long")
    )
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where ``forms(word, form)`` lead in the end.

    Every pass doubles the steps taken, and each step at least doubles the
    frequency, so a handful of passes is enough.
    """
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stage(roots.join(on, "root", "left"), "roots")
        if moved.where("further is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``words(word, n)``.

    A word's ``form`` is its most frequent near word, if that occurs at least
    ``ratio`` times as often (2 or more), else null.  ``root`` is the last word
    reached by going from form to form: the spelling that a group of variants
    shares.  An empty table gives an empty result.
    """
    words = stage(words.select("word", "n"), "words")
    usual = F.col("form_n") >= ratio * F.col("n")
    joined = words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n"),
    )
    joined = stage(joined, "forms")
    roots = _roots(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(documents: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """The words of all texts, grouped: see ``count_words`` and ``group_variants``."""
    return group_variants(count_words(documents, text_col, min_letters, min_count))
