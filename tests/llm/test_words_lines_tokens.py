"""Repeated lines, spelling variants and token alignment against brute force.

All texts and spelling errors are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ordertide.llm import repeated_lines, spelling, token_alignment

random.seed(11)
LINES = [" ".join(random.choices("sun moon ÉTÉ star rain wind".split(), k=k)) for k in range(4, 24)]


@pytest.fixture(scope="module")
def texts():
    made = ["\n".join(random.choices(LINES, k=random.randint(1, 12))) for _ in range(60)]
    notice = "This notice stands in nearly all of these documents"
    made = [f"{notice.upper() if i % 3 else notice + '  '}\n{t}\n{notice}" if i % 7 else t for i, t in enumerate(made)]
    odd = [None, "", "\n\n", " \t ", made[0], made[0], "a" * 30_000, " ".join(LINES * 300), "x\r\n" + notice]
    return [*made, *odd]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With repeated rows, missing ids, and columns named like the operators' own."""
    rows = [(i, t, 0, "doc", "line") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[1], 0, "doc", ""), (None, texts[2], 0, "", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, doc string, keep string").repartition(3)


def plain(line):
    return line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})


@pytest.mark.parametrize("partitions", [1, 8, 97])
def test_repeated_lines_stay_in_one_document(spark, documents, partitions):
    rows = [(-1 if r.doc_id is None else r.doc_id, r.text) for r in documents.collect()]
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[plain(line)].add(i)
    expected = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(plain(x)) < 40 or len(holders[plain(x)]) < 5 or max(holders[plain(x)]) == i]
        expected.append((i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert sum(row[3] for row in expected) > 100

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = repeated_lines.drop_repeated_lines(documents).fillna(-1, "id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


@pytest.fixture(scope="module")
def vocabulary():
    """Words of few letters, so that runs of equal letters and shared halves abound."""
    words = {"".join(random.choices("abéÉ", k=random.randint(2, 8))) for _ in range(700)}
    words |= {"a" * k for k in range(2, 12)} | {"ab" * 300, "ab" * 300 + "a", "ab" * 150 + "ba" * 150}
    return {w: random.choice([3, 3, 5, 8, 20, 50, 400]) for w in words}


@pytest.mark.parametrize("shard, searches", [(20_000, 100_000), (40, 30)])
def test_variants_equal_brute_force(spark, vocabulary, monkeypatch, shard, searches):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard)
    monkeypatch.setattr(spelling, "SHARD_SEARCHES", searches)
    expected = {}
    for word, n in vocabulary.items():
        around = [w for w in vocabulary if near(word, w)]
        form = min(around, key=lambda w: (-vocabulary[w], w), default=None)
        form = form if form and vocabulary[form] >= 2 * n else None
        expected[word] = (form, n, len(around), vocabulary.get(form))

    def root(word):
        return root(expected[word][0]) if expected[word][0] else word

    found = spelling.group_variants(spark.createDataFrame(list(vocabulary.items()), "word string, n long")).collect()
    assert len(found) == len(vocabulary)
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in found} == expected
    assert {r.word: r.root for r in found} == {word: root(word) for word in vocabulary}


def test_words_are_whole_runs_of_letters(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 2)
    rows = [("Hello,hello HELLO1 hell", 1), ("Élan élans ÉLANS-élans élans", 2), (None, 3), ("", 4), ("łhelloł", 5)]
    found = spelling.count_words(spark.createDataFrame(rows, "text string, word int")).collect()
    assert {r.word: r.n for r in found} == {"hello": 4, "élans": 3}


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert spelling.spelling_variants(none).count() == 0
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    assert token_alignment.align_tokens(none).count() == 0


@pytest.mark.parametrize("at_once", [4_000_000, 40])
def test_aligned_tokens_equal_brute_force(spark, documents, monkeypatch, at_once):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", at_once)
    more = [(900, "naïve café — 10 % <s> <|endoftext|>\t\tx  y"), (901, "a▁b"), (902, "日本語の文 ☃ \x07"), (903, " lead")]
    documents = documents.select("doc_id", "text", F.lit(1).alias("links")).union(
        spark.createDataFrame(more, "doc_id long, text string").withColumn("links", F.lit(2))
    )
    folder = os.environ["TOKENIZER_DIR"]
    a = token_alignment.ByteTokenizer(f"{folder}/byte_bpe_50k.tiktoken")
    b = token_alignment.PieceTokenizer(f"{folder}/piece_bpe_32k.model")

    def spans(tokenizer, text):
        at, out = 0, []
        for i in tokenizer.encode(text):
            out.append((at, at := at + len(tokenizer.tokens[i]), i))
        return out if b"".join(tokenizer.tokens[i] for *_, i in out) == f" {text}".encode() else []

    linked, sizes = [], []
    for row in documents.collect():
        left, right = (spans(x, row.text) if row.text else [] for x in (a, b))
        if not left or not right:
            left = right = []
        start, links = 0, []
        for x, y, i in left:
            while start < len(right) and right[start][1] <= x:
                start += 1
            links += [(i, k) for p, q, k in right[start : start + 99] if p < y and q > x]
        linked.append(links)
        sizes.append((row.doc_id, len(left), len(right), len({y for _, y, _ in left} & {y for _, y, _ in right}), len(links)))
    counts = Counter(pair for links in linked for pair in links)
    best = {}
    for (_, k), n in counts.items():
        best[k] = max(best.get(k, 0), n)
    expected = [
        (*size, sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        for size, links in zip(sizes, linked)
    ]
    found = token_alignment.align_tokens(documents).drop("groups_sha256").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert dict((i, n) for i, n, *_ in sizes)[901] == 0


def test_groups_are_the_shortest_shared_runs():
    links, groups = token_alignment.align([1, 2, 3], [7, 8, 9], {1: 2, 2: 3, 3: 1}, {7: 2, 8: 1, 9: 3})
    assert links == [(1, 7), (2, 8), (2, 9), (3, 9)]
    assert groups == ["1|7", "2,3|8,9"]


def test_digests_are_of_all_groups():
    class Letters:
        """Cuts a text behind the space into pieces of one size."""

        tokens = [bytes([i]) * 2 for i in range(128)] + [bytes([i]) for i in range(128)]

        def __init__(self, size):
            self.size = size

        def encode(self, text):
            text = f" {text}".encode()
            return [text[0] + 128, *text[1::2]] if self.size == 2 else [x + 128 for x in text]

        def decode(self, ids):
            return b"".join(self.tokens[i] for i in ids)

    found = token_alignment.Aligner(Letters(2), Letters(1)).document("aabb")
    groups = b"160|160;97|225,225;98|226,226"
    links = [(160, 160), (97, 225), (97, 225), (98, 226), (98, 226)]
    links = b"".join((256 * i + k).to_bytes(4, "little") for i, k in links)
    assert found == (3, 5, 3, links, hashlib.sha256(groups).hexdigest())
