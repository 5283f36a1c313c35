"""Training-data operators against brute force and round trips on small tables.

All texts, pages and vectors are made up for the tests.
"""

import html
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from ordertide.llm import (
    components, language, licenses, main_text, mixing, packing, quality, set_join, sharding, toxicity, vectors,
)

random.seed(3)
WORDS = [a + b for a in "ba ke lo mi nu ra si te".split() for b in "n r s t lo ma".split()]
LONG = " ".join(random.choices(WORDS, k=60_000))


def prose(n, words=WORDS):
    return " ".join(random.choices(words, k=n))


@pytest.fixture(scope="module")
def texts():
    base = prose(300)
    near = [" ".join("odd" if k == i * 7 else w for k, w in enumerate(base.split())) for i in range(1, 12)]
    odd = [None, "", " \t\n ", "one", "one", "One two", "É é　x", "a" * 5000, LONG, LONG + " end", "12 !? 7"]
    return [base, base.upper(), *near, *odd, *(prose(random.randint(1, 200)) for _ in range(60))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With columns whose names clash with the operators' own, and null sources."""
    rows = [(i, t, [None, "a", "b"][i % 3], "xx", -1, "key") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size long, key string")


def windows(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def components_of(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_copies_equal_brute_force(documents, texts, size, percent):
    sets = [windows(t, size) for t in texts]
    linked = [
        (a, b) for a, b in itertools.combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    root = components_of(range(len(sets)), linked)
    found = set_join.similar_documents(documents, size=size, percent=percent).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), root[i]) for i, s in enumerate(sets)]


def test_members_of_a_bucket_that_cannot_link_are_not_paired(spark, monkeypatch):
    base, rows = [f"shared{k}" for k in range(400)], []
    for i in range(40):
        changed = random.Random(i).sample(range(0, 400, 6), 7)
        rows.append((i, " ".join(f"own{i}x{k}" if k in changed else w for k, w in enumerate(base))))
    counts, verified = [], set_join._verified

    def watched(pairs, *others):
        counts.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(set_join, "_verified", watched)
    found = set_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.component_id for r in found) == list(range(40))
    assert max(counts[1:]) == 0  # all but the comparisons with one hub


def test_windows_are_only_gathered_for_likely_links(spark, monkeypatch):
    passage = [f"shared{k}" for k in range(1260)]
    rows = [(i, " ".join(passage + [f"own{i}x{k}" for k in range(340)])) for i in range(6)]
    rows.append((6, rows[0][1] + " end"))
    gathered, stage = [], set_join.stage

    def watched(frame, name):
        found = stage(frame, name)
        gathered.extend(r.id for r in (found.collect() if name == "sets" else ()))
        return found

    monkeypatch.setattr(set_join, "stage", watched)
    found = set_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.component_id for r in found} == {**{i: i for i in range(6)}, 6: 0}
    assert set(gathered) == {0, 6}


def test_components_of_a_long_chain(spark):
    chain = list(range(200))
    random.shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (500, 500), (501, 502)], "a long, b long")
    found = {r.id: r.component_id for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in chain} | {501: 501, 502: 501}


def test_smallest_capacity_equals_brute_force():
    draw = np.random.default_rng(1)
    for _ in range(500):
        sizes, shards = draw.integers(1, 20, draw.integers(1, 9)), int(draw.integers(1, 6))
        n = len(sizes)

        def largest(cuts):
            return max(sizes[a:b].sum() for a, b in zip((0, *cuts), (*cuts, n)))

        best = min(map(largest, itertools.combinations_with_replacement(range(n + 1), shards - 1)))
        capacity = sharding.smallest_capacity(sizes, shards)
        assert capacity == best == largest(sharding.even_cuts(sizes, capacity, shards))


def test_shards_keep_equal_texts_together_without_gaps(documents, texts):
    rows = sharding.shard_documents(documents, shards=7).collect()
    assert len(rows) == len(texts) and all(0 <= r.shard < 7 for r in rows)
    for r in rows:
        raw = (texts[r.id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
    assert len({(texts[r.id] or "", r.shard) for r in rows}) == len({t or "" for t in texts})
    slots = Counter(r.shard for r in rows)
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in sorted(slots) for k in range(slots[s])]


def test_packed_pieces_hold_every_token_once(documents, texts):
    from tokenizers import Tokenizer

    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(documents, length=64).collect()
    for i, text in enumerate([*texts]):
        ids = np.array([*tokens.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted((r for r in rows if r.id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64


@pytest.mark.parametrize("text", ["a  b", "a \n b", " a", "a ", "x\n\ny", "a<|endoftext|> b", "don't, 7.5%", "  a", "é. ñ,"])
def test_remembered_words_have_the_tokenizers_ids(text):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    expected = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    ours = packing.Tokenizer(f"{folder}/byte_bpe_50k.tiktoken")
    for _ in range(2):
        assert np.frombuffer(ours.ids(text), "<u4").tolist() == expected


def test_water_filling_equals_the_loop(spark):
    sizes, weights = {"a": 100, "b": 10, "c": 400, None: 5, "d": 0}, (5.0, 2.0, 1.0)
    names = sorted((s for s in sizes if s), key=str.encode) + [None]
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] >= 2 * sizes[s]}
        if not over:
            target |= {s: level * weight[s] for s in open_}
            break
        target |= {s: 2.0 * sizes[s] for s in over}
        left, open_ = left - sum(2 * sizes[s] for s in over), open_ - over
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(frame, weights, 1.5, 2).collect()}
    assert found == pytest.approx(target)


def test_mix_comes_near_its_targets_and_repeats(documents):
    rows = mixing.mix_sources(documents).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(documents.repartition(5)).collect())
    assert all(r.taken == r.size * r.copies and 0 <= r.copies <= 2 for r in rows)
    for _, own in itertools.groupby(sorted(rows, key=lambda r: r.source_size), key=lambda r: r.source_size):
        own = list(own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1


def test_language_of_held_out_texts(spark):
    kinds = {"x": "mano pera lucio tavo".split(), "y": "ksch ungt heit zwerg".split(), "z": "ほん やま かわ".split()}
    rows = [(k, prose(30, kinds[n]), n) for k, n in enumerate(random.choices("xyz", k=120))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 2 = 0"))
    odd = spark.createDataFrame([(i, t) for i, t in enumerate([None, "", "12 %", "mano " * 50_000])], "doc_id long, text string")
    assert docs.select((language.language_of(docs, model)["lang"] == docs.lang).alias("ok")).where("not ok").count() == 0
    assert [r[0] for r in odd.select(language.language_of(odd, model)["lang"]).collect()] == ["und", "und", "und", "x"]


def test_a_language_keeps_its_contexts_among_many(spark):
    names = [f"l{k:02}" for k in range(60)]
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 3000)]
    words = {n: ["".join(random.choices(letters, k=2)) for _ in range(150)] for n in names}
    rows = [(k, prose(150, words[n]), n) for k, n in enumerate(names * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    alone, among = (language.train(docs.where(c)) for c in ("lang = 'l07'", "true"))
    text = [prose(50, words["l07"])]
    assert among.code_lengths(text)[0, 7] == pytest.approx(alone.code_lengths(text)[0, 0])
    assert among.predict(text)[0][0] == "l07"


def test_toxic_words_are_learned(spark):
    bad = ["vile", "rotten", "filth"]  # made-up insults
    rows = [(k, prose(80) + (" " + random.choice(bad) + " " + prose(40)) * (k % 4 == 0), int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.where("doc_id < 300"), docs.select("doc_id", "toxic"))
    seen = docs.where("doc_id >= 300").select("toxic", toxicity.toxicity_of(docs, model).alias("s")).collect()
    assert min(r.s for r in seen if r.toxic) > 0.5 > max(r.s for r in seen if not r.toxic)
    assert all(0 <= model.score(t) < 0.5 for t in (None, "", " "))


def test_vectors_link_as_in_brute_force(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(400, 24))
    x[200:] = x[draw.integers(0, 20, 200)] + 0.03 * draw.normal(size=(200, 24))
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    rows = [*map(list, x.tolist()), *odd]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    found = {r.id: r for r in vectors.similar_vectors(frame).collect()}
    counts = np.array([found[i].n_links for i in range(400)])
    assert (counts <= linked.sum(1) - 1).all() and counts.sum() >= 0.95 * (linked.sum() - 400)
    root = components_of(range(400), np.argwhere(linked))
    assert np.mean([found[i].component_id == root[i] for i in range(400)]) > 0.98
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(400, 406))


def test_quality_counts_and_verdict(spark):
    good = [prose(200) for _ in range(50)]
    texts = [*good, None, "", "a b\na b\n\n \nc #|", "same words here " * 60, " ".join(w + "%%%" for w in prose(200).split())]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = {r.id: r for r in quality.assess(docs, quality.learn_references(docs.where("doc_id < 50"))).collect()}
    assert all(rows[i].kept for i in range(50)) and not any(rows[i].kept for i in range(50, 55))
    assert tuple(rows[52])[1:6] == (6, 7, 2, 1, 0)
    assert rows[53].base_failed and rows[53].n_repeat_words == 180 and not rows[54].base_failed


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>One\n <b>two</b>"
        "<p>three&nbsp;four<br>five<div class='comments'><p>First!</p></div></article>"
        "<aside>Side</aside><form>Name<input></form><script>var a='<p>';</script><footer>&copy;</footer>"
    )
    plain = ["<body><div>Same on every page</div><div><p>" + html.escape(f"{prose(9)} {k} <") + "</p></div>" for k in range(12)]
    rows = [(0, "http://a.example/1", page), (1, None, None), (2, "", ""), (3, "x", "<p>open <i>text")]
    rows += [(10 + k, f"https://b.example/{k}", p) for k, p in enumerate(plain)]
    found = {r.id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "A & B\nOne two\nthree four five"
    assert (found[1], found[2], found[3]) == ("", "", "open text")
    assert all(found[10 + k].endswith(f"{k} <") and "Same" not in found[10 + k] for k in range(12))


def test_names_that_only_mention_a_sidebar_or_comments_keep_the_article():
    """The pages are made up for the test."""
    kept = [
        '<div class="site has-sidebar"><article>{}</article></div>',
        '<article class="post comments-open tag-cookies">{}</article>',
        '<div id="layout-no-sidebar"><main>{}</main></div>',
    ]
    for page in kept:
        assert [b[1] for b in main_text.page_blocks(page.format("<p>Tea is ready.</p>"))] == ["Tea is ready."]
    for name in ("sidebar", "post-comments", "userComments", "has-image sidebar", "cookie-notice"):
        assert not main_text.page_blocks(f'<div class="{name}"><p>Tea is ready.</p></div>')


def test_notices_inside_articles_are_cut_but_copied_articles_stay(spark):
    def page(text, beside=""):
        return f"<body><div>{beside}</div><article><h1><a href=x>{text[:9]}</a></h1><p>{text}</p><p>Read our other offers</p></article>"

    own, copied = [prose(20) for _ in range(30)], prose(20)
    pages = [*map(page, own), *[page(copied)] * 60]
    rows = [(k, f"https://a.example/{k}", p) for k, p in enumerate(pages)]
    rows += [(100 + k, f"https://b.example/{k}", page(t, f"Lead {t}")) for k, t in enumerate(own)]
    found = {r.id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k, text in enumerate([*own, *[copied] * 60]):
        assert found[k] == f"{text[:9].strip()}\n{text}"
    assert all(found[100 + k] == f"Lead {t}\n{t[:9].strip()}\n{t}" for k, t in enumerate(own))


def test_licences_are_inherited_from_the_nearest_folder(spark):
    mit, apache = licenses.TEMPLATES["MIT"], licenses.TEMPLATES["Apache-2.0"]
    files = [("LICENSE", mit), ("a/x.py", "print()"), ("a/b/LICENSE.txt", f"Text\n{apache}."), ("a/b/c/y.py", None),
             ("a/b/z.py", f"# {mit}\ncode"), ("q.py", "a license of nobody")]
    found = {r.path: (r.license, r.found_in) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["a/x.py"] == ("MIT", "LICENSE") and found["a/b/c/y.py"] == ("Apache-2.0", "a/b/LICENSE.txt")
    assert found["a/b/z.py"] == ("MIT", "a/b/z.py") and found["q.py"] == ("MIT", "LICENSE")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for found in (
        set_join.similar_documents(docs), sharding.shard_documents(docs), packing.pack_documents(docs),
        mixing.mix_sources(docs), quality.assess(docs, quality.learn_references(docs)), main_text.extract_main_text(pages),
        docs.select(language.language_of(docs, language.train(docs))), docs.select(toxicity.toxicity_of(docs, toxicity.train(docs, docs))),
        vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ):
        assert found.count() == 0
