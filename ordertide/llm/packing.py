"""Packing tokenised documents into training sequences of fixed length.

Documents are cut into full sequences and a remainder.  The pieces are dealt
into random groups of a few thousand documents, and each group is packed by
first-fit decreasing: longest piece first, each into the first sequence with
room for it.  A tournament tree over the room left in the sequences finds that
one in logarithmic time.  Groups are independent, so packing spreads over the
cluster, and each leaves at most a few sequences part-filled.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXT_END = "<|endoftext|>"
END_ID = 0
GROUP_DOCUMENTS = 4096


class SpansWords(Exception):
    """White space that the tokenizer may join across single spaces."""


class Tokenizer(dict):
    """Token ids of whole texts, as unsigned 32-bit integers.

    Words after a single space are tokenised on their own, so the ids of each
    distinct one are remembered.  Texts with longer runs of white space are
    encoded whole.
    """

    REMEMBERED = 150_000
    LONGEST = 64

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self._encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={TEXT_END: len(ranks)}
        )
        self._marks = {mark: self._encode(mark) for mark in ",."}

    def _encode(self, text: str) -> bytes:
        if TEXT_END in text:
            ids = self._encoding.encode(text, allowed_special="all")
        else:
            ids = self._encoding.encode_ordinary(text)
        return array("I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise SpansWords
        if word[-1] in ",." and word[:-1].isalpha():  # letters and marks never merge
            ids = self[word[:-1]] + self._marks[word[-1]]
        else:
            ids = self._encode(" " + word)
        if len(word) <= self.LONGEST:
            if len(self) >= self.REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if not first or first[-1].isspace():
            return self._encode(text)
        try:
            return self._encode(first) + b"".join(map(self.__getitem__, words))
        except SpansWords:
            return self._encode(text)


def _pieces(path: str, length: int):
    """Tokenise every document and cut it into pieces of at most ``length`` ids."""
    names = ("start", "length", "ids_crc32", "doc_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(path)  # the task's own: workers outlive it, and so would its words
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows, owner = [], []
            for i, text in enumerate(batch.column("text")):
                ids = tokenizer.ids(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((start, len(piece) // 4, zlib.crc32(piece), total))
                    owner.append(i)
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            taken = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(taken), batch.column("bin").take(taken), *map(pa.array, columns)],
                names=["id", "bin", *names],
            )

    return run


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place in it of each size; ``sizes`` fall from first to last.

    ``room`` is a tournament tree: leaves hold the room left in each bin, and
    every inner node the larger of its two children.
    """
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def _pack_group(length: int):
    def run(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by(
            [("length", "descending"), ("id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")]
        )
        bins, offsets = first_fit_decreasing(pieces["length"].to_numpy(), length)
        sequence = (pieces["bin"].to_numpy() << 32) + bins
        return (
            pieces.drop_columns("bin")
            .append_column("sequence_id", pa.array(sequence))
            .append_column("offset", pa.array(offsets))
        )

    return run


def pack_documents(
    documents: DataFrame,
    vocabulary: str | None = None,
    length: int = 1024,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of all documents with their place in sequences of ``length`` ids.

    A document is its text's token ids and a closing 0; a missing text counts
    as an empty one.  Each piece has its document's ``id``, ``start`` (ids
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset``.  ``vocabulary``
    is a file of byte-level BPE ranks, by default ``byte_bpe_50k.tiktoken`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    groups = max(1, -(-documents.count() // GROUP_DOCUMENTS))
    texts = documents.select(
        F.col(id_col).cast("long").alias("id"),
        F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(groups)).alias("bin"),
        F.col(text_col).cast("string").alias("text"),
    )
    piece = "start long, length long, ids_crc32 long, doc_tokens long"
    return (
        texts.mapInArrow(_pieces(path, length), f"id long, bin long, {piece}")
        .groupBy("bin")
        .applyInArrow(_pack_group(length), f"id long, {piece}, sequence_id long, offset long")
    )
