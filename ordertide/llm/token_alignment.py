"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers run over each whole text.  The bytes at which their tokens end are
merged: between two such places lies one token of each side, and where both end,
so does a group.

Tokens are linked when their bytes overlap.  How often two ids are linked in the
whole corpus is counted from the links of each document, which are kept beside
it, so no text is tokenised twice.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.packing import SPLIT
from ordertide.llm.storage import stage

PAIRS_AT_ONCE = 4_000_000
"""Counts of linked ids that tasks hold at a time (64 MB); more are looked up in turns."""


class ByteTokenizer:
    """Byte-level BPE; the text is encoded behind a space."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(" " + text)

    def decode(self, ids: list[int]) -> bytes:
        return self._encoding.decode_bytes(ids)


class PieceTokenizer:
    """BPE over pieces with byte fallback; the model puts the space before the text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._model.id_to_piece, range(self._model.get_piece_size())))
        ]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens of a text, and which of them end a group.

    Tokens are given by the bytes at which they end.  Between two such places lies
    one token of each side, so every place stands for one pair: its two positions.
    """
    in_a, in_b = (np.zeros(ends_a[-1] + 1, bool) for _ in range(2))
    in_a[ends_a] = in_b[ends_b] = True
    ends = np.flatnonzero(in_a | in_b)
    in_a, in_b = in_a[ends], in_b[ends]
    return np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b, in_a & in_b


def written(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, words: np.ndarray) -> bytes:
    """The groups as ``a1,a2|b1;a3|b2``, from ids and the positions of each group's last tokens.

    ``words`` holds the ids of both sides with the signs that can follow them.
    """
    order = np.empty(len(a) + len(b), np.int64)
    ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    ends_a[last_a] = ends_b[last_b] = 1
    before_a = np.concatenate(([0], last_b + 1))[np.cumsum(ends_a) - ends_a]  # tokens of b in earlier groups
    before_b = (last_a + 1)[np.cumsum(ends_b) - ends_b]  # tokens of a up to the same group
    order[np.arange(len(a)) + before_a] = 3 * a + ends_a
    order[np.arange(len(b)) + before_b] = 3 * b + 2 * ends_b
    return words[order].tobytes().translate(None, b"\0")[:-1]


def id_words(count: int) -> np.ndarray:
    """Each id below ``count`` followed by a comma, a bar and a semicolon."""
    return np.array([f"{i}{sign}".encode() for i in range(count) for sign in ",|;"])


def align(a: list[int], b: list[int], length_a, length_b) -> tuple[list[tuple[int, int]], list[str]]:
    """The overlapping tokens of a text and its groups, written as ``a1,a2|b1``.

    Both id sequences cover the same bytes.  A group ends where tokens of both end.
    """
    ends_a, ends_b = (np.cumsum([length[x] for x in ids]) for ids, length in ((a, length_a), (b, length_b)))
    a, b = np.array(a), np.array(b)
    i, j, last = overlaps(ends_a, ends_b)
    groups = written(a, b, i[last], j[last], id_words(max(a.max(), b.max()) + 1))
    return list(zip(a[i].tolist(), b[j].tolist(), strict=True)), groups.decode().split(";")


class Aligner:
    """Aligns texts as they are encoded by two tokenizers."""

    def __init__(self, a, b):
        self.a, self.b = a, b
        self._length_a, self._length_b = (np.array([len(t) for t in x.tokens]) for x in (a, b))
        self._words = id_words(max(len(a.tokens), len(b.tokens)))

    def document(self, text: str | None) -> tuple[int, int, int, bytes, str]:
        """Tokens of either side, groups, links as id pairs, and a digest of the groups."""
        nothing = (0, 0, 0, b"", "")
        if not text:
            return nothing
        a, b, whole = self.a.encode(text), self.b.encode(text), b" " + text.encode()
        if self.a.decode(a) != whole or self.b.decode(b) != whole:
            return nothing
        a, b = np.array(a), np.array(b)
        i, j, last = overlaps(np.cumsum(self._length_a[a]), np.cumsum(self._length_b[b]))
        links = (a[i] * len(self.b.tokens) + b[j]).astype("<u4")
        last_a, last_b = i[last], j[last]
        groups = written(a, b, last_a, last_b, self._words)
        return len(a), len(b), len(last_a), links.tobytes(), hashlib.sha256(groups).hexdigest()


def _aligned(path_a: str, path_b: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteTokenizer(path_a), PieceTokenizer(path_b))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                columns = zip(*(aligner.document(text.as_py()) for text in part.column("text")), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *map(pa.array, columns, kinds)],
                    names=["id", "n_a", "n_b", "n_groups", "links", "groups_sha256"],
                )

    return run


def _codes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4")


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, n = np.unique(_codes(batch.column("links")), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], names=["pair", "n"])


def _looked_up(table):
    """Add what ``table`` knows about each document's links to its two figures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = table.value
        for batch in batches:
            codes = _codes(batch.column("links"))
            at = np.minimum(np.searchsorted(pairs, codes), len(pairs) - 1)
            known = pairs[at] == codes
            ends = np.cumsum([0, *(len(x.as_py()) // 4 for x in batch.column("links"))])
            for name, values in (("n_best", best), ("count_sum", n)):
                total = np.concatenate(([0], np.cumsum(np.where(known, values[at], 0))))
                sums = batch.column(name).to_numpy() + total[ends[1:]] - total[ends[:-1]]
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(sums))
            yield batch

    return run


def align_tokens(
    documents: DataFrame,
    byte_vocabulary: str | None = None,
    piece_model: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` per document.

    ``n_a`` and ``n_b`` count the tokens of the byte-level vocabulary and of the
    piece model, ``n_groups`` the shortest runs of tokens that cover the same
    bytes in both, ``n_links`` the pairs of tokens whose bytes overlap.  The
    count of a pair of ids is the number of its links in all documents:
    ``count_sum`` adds it up over the document's links, and ``n_best`` counts
    those whose pair is the commonest, or among the commonest, of its second id.
    ``groups_sha256`` is the digest of all groups as ``a1,a2|b1;a3|b2,b3``.

    Missing and empty texts, and those that a tokenizer can't give back byte for
    byte, have no tokens: zeros and an empty digest.  Special tokens written in
    a text are plain text.  Repeated rows each count.  The vocabularies are by
    default ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    path_a = byte_vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    path_b = piece_model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    figures = f"id {kind}, n_a long, n_b long, n_groups long, links binary, groups_sha256 string"
    found = stage(texts.mapInArrow(_aligned(path_a, path_b), figures), "aligned")
    found = found.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})

    counts = found.select("links").mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pieces = len(PieceTokenizer(path_b).tokens)
    of_piece = Window.partitionBy(F.col("pair") % pieces)  # no more pairs than the other vocabulary has ids
    counts = stage(counts.withColumn("best", F.col("n") == F.max("n").over(of_piece)), "pairs")
    turns = -(-counts.count() // PAIRS_AT_ONCE)
    for turn in range(turns):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(turns)) == turn).toArrow().sort_by("pair")
        table = spark.sparkContext.broadcast(tuple(part[c].to_numpy() for c in ("pair", "n", "best")))
        found = found.mapInArrow(_looked_up(table), found.schema)
        if turn + 1 < turns:
            found = stage(found, "aligned")
    links = F.floor(F.octet_length("links") / 4)
    return found.select("id", "n_a", "n_b", "n_groups", links.alias("n_links"), "n_best", "count_sum", "groups_sha256")
