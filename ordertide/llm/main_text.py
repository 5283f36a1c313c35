"""Main text of web pages, by site style trees.

Pages of one host are merged into a tree of styles: a node is a block element
with its class below the same chain of blocks.  Each node has two kinds of
importance:

* presentation: the role its tag and class names give it, such as a menu, a
  form or reader comments, and the share of its text that is links;
* content: the entropy of its texts over the host's pages, and how much it
  says that a text is on a page.  A notice that is the same on every page has
  next to none; an article has nearly all there is.  Pages with the same article
  count once, so that copies of an article don't make it a notice.

Nodes and single texts with low importance are cut from every page, and the rest
is the main text.  An ``article`` or ``main`` element only shifts the limits:
text inside it needs less importance to stay, and text beside it needs more.
"""

from __future__ import annotations

import re
import zlib
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.storage import stage

LEAST_PAGES = 10
"""Pages of a host that must have a node before its content is judged."""
LEAST_ENTROPY, LEAST_BITS = 0.3, 2.0
"""Least importance of a node, and of one of its texts: 2 bits are a quarter of the pages."""
INSIDE = 0.5
"""Factor for these limits inside an article."""
BESIDE_ENTROPY = 0.9
"""Least importance of a node that stays beside an article."""
MOST_LINKED = 0.6
BROADCAST_ROWS = 100_000

#: Elements whose content is never part of an article.
DROPPED = set(
    "nav footer aside form script style noscript template svg iframe head button select "
    "textarea dialog menu object canvas audio video".split()
)
#: Words in class, id or role that name a part around the article.
ROLES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar aside footer cookie cookies consent gdpr notice alert "
    "banner popup modal overlay newsletter subscribe signup login comment comments disqus reply replies "
    "respond share sharing social related recommended widget form search pagination pager toolbar "
    "masthead topbar copyright legal disclaimer complementary contentinfo".split()
)
#: Words that turn a name such as ``has-sidebar``, ``comments-open`` or ``tag-cookies`` into a
#: property or a topic of what holds the text.
PROPERTIES = set("has no with without open closed enabled disabled layout category tag topic".split())
BLOCKS = set(
    "html body div p article main section header h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody "
    "tfoot tr td th caption blockquote pre figure figcaption address hr fieldset details summary center".split()
) | DROPPED
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that the start of another one closes.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"},
}
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names_role(names: str) -> bool:
    """Whether one of the names in a class, id or role says that an element stands around the article."""
    words = ({w.lower() for w in _PART.findall(name)} for name in names.split())
    return any(w & ROLES and not w & PROPERTIES for w in words)


class _Page(HTMLParser):
    """Text blocks of one page: (style node, text, characters in links, inside an article)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str, int, bool]] = []
        self._open: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # tag, node, dropped, article
        self._text: list[str] = []
        self._linked = self._links = 0
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        _, node, dropped, article = self._open[-1]
        if self._text and not dropped and (text := " ".join("".join(self._text).split())):
            self.blocks.append((node, text, self._linked, article))
        self._text, self._linked = [], 0

    def _close_to(self, k: int) -> None:
        self._flush()
        self._links -= sum(tag == "a" for tag, *_ in self._open[k:])
        del self._open[k:]

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag in BLOCKS:
                self._flush()
            elif tag == "br":
                self._text.append(" ")
            return
        closed = {"p"} if tag in BLOCKS else set()
        closed |= CLOSES.get(tag, set())
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] in closed:
                self._close_to(k)
                break
            if self._open[k][0] in BLOCKS and tag not in ("tr", "body"):
                break
        _, node, dropped, article = self._open[-1]
        attrs = {k: v or "" for k, v in attrs}
        if tag in BLOCKS:
            self._flush()
            names = attrs.get("class", "").split()
            node = f"{node}/{tag}" + (f".{names[0]}" if names else "")
        article = article or tag in ("article", "main") or attrs.get("role") in ("article", "main")
        said = " ".join(attrs.get(k, "") for k in ("class", "id", "role"))
        dropped = (
            dropped
            or tag in DROPPED
            or (tag == "header" and not article)
            or "hidden" in attrs
            or bool(re.search(r"display\s*:\s*none", attrs.get("style", "")))
            or (tag not in ("html", "body") and _names_role(said))
        )
        if dropped and not self._open[-1][2]:
            self._flush()
        self._links += tag == "a"
        self._open.append((tag, node, dropped, article))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] == tag:
                if tag in BLOCKS or self._open[k][2]:
                    self._close_to(k)
                elif all(t not in BLOCKS for t, *_ in self._open[k:]):
                    self._links -= tag == "a"
                    del self._open[k]
                return

    def handle_data(self, data):
        if not self._open[-1][2]:
            self._text.append(data)
            if self._links:
                self._linked += len(data.strip())


def page_blocks(html: str | None) -> list[tuple[str, str, int, bool]]:
    """The text blocks of a page that no tag or class name rules out."""
    return _Page(html).blocks if html else []


def _node(node: str, article: bool) -> int:
    return zlib.crc32(f"{node} {article}".encode("utf-8", "surrogatepass"))


def _part(node: int, text: str) -> int:
    """One text of a node; a node itself is ``-1 - node``."""
    return node << 31 | zlib.crc32(text.encode("utf-8", "surrogatepass")) >> 1


def _page_parts(html: str | None):
    """``(page, part, texts, chars, linked, article)`` for each node of a page and each of its texts."""
    blocks = page_blocks(html)
    main = [b[1] for b in blocks if b[3]] or [b[1] for b in blocks]
    page = zlib.crc32("\n".join(main).encode("utf-8", "surrogatepass"))
    nodes: dict[int, list] = {}
    for name, text, linked, article in blocks:
        node = _node(name, article)
        found = nodes.setdefault(node, [set(), 0, 0, article])
        found[0].add(_part(node, text))
        found[1] += len(text)
        found[2] += linked
    for node, (texts, chars, linked, article) in nodes.items():
        yield page, -1 - node, len(texts), chars, linked, article
        for part in texts:
            yield page, part, 0, 0, 0, article


def _judged(parts: DataFrame) -> DataFrame:
    """``(host, cut, beside)``: parts of each host that matter little, and nodes that matter beside an article."""
    pages = parts.groupBy("host", "page", "part").agg(
        *(F.max(c).alias(c) for c in ("texts", "chars", "linked", "article"))
    )
    counted = stage(
        pages.groupBy("host", "part")
        .agg(
            F.count("*").alias("pages"), F.max("article").alias("article"),
            *(F.sum(c).alias(c) for c in ("texts", "chars", "linked")),
        )
        .where("part < 0 or pages > 1"),
        "styles",
    )
    k = F.col("pages")
    nodes = counted.where((F.col("part") < 0) & (k >= LEAST_PAGES)).withColumn("node", -1 - F.col("part"))
    texts = counted.where("part >= 0").select("host", F.shiftright("part", 31).alias("node"), "part", k.alias("on"))
    limit = F.when(F.col("article"), INSIDE).otherwise(1.0)
    notices = (
        texts.where(F.col("on") > LEAST_PAGES * 2**-LEAST_BITS)
        .join(nodes.select("host", "node", "pages", "article"), ["host", "node"])
        .where(F.log2(k / F.col("on")) < LEAST_BITS * limit)
        .select("host", "part", F.lit(True).alias("low"))
    )
    same = texts.groupBy("host", "node").agg(F.sum(F.col("on") * F.log2("on")).alias("same"))
    n = F.col("texts")
    entropy = 1 - F.coalesce("same", F.lit(0.0)) / n / F.log2(n)
    # Headings of articles often link to themselves, so links count only outside.
    links = ~F.col("article") & (F.col("linked") > MOST_LINKED * F.col("chars"))
    low = (entropy < LEAST_ENTROPY * limit) | links
    judged = nodes.join(same, ["host", "node"], "left").select("host", "part", low.alias("low"), "article", entropy.alias("e"))
    judged = judged.where(F.col("low") | (~F.col("article") & (F.col("e") >= BESIDE_ENTROPY)))
    return notices.unionByName(judged.select("host", "part", "low")).groupBy("host").agg(
        F.collect_set(F.when(F.col("low"), F.col("part"))).alias("cut"),
        F.collect_set(F.when(~F.col("low"), F.col("part"))).alias("beside"),
    )


def _main_text(html: str | None, cut: set[int], beside: set[int]) -> str:
    left, articles = [], False
    for name, text, _, article in page_blocks(html):
        node = _node(name, article)
        articles |= article
        if -1 - node not in cut and _part(node, text) not in cut:
            left.append((text, article or -1 - node in beside))
    return "\n".join(text for text, stays in left if stays or not articles)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``(id, url, text)``, one row per page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by a line end.  A missing page,
    or one without main text, has an empty text.  Pages without a host in their
    address are judged together.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
        F.coalesce(F.regexp_extract(url_col, r"^[a-zA-Z]+://([^/?#:]*)", 1), F.lit("")).alias("host"),
    )

    def styles(frames):
        for frame in frames:
            found = [
                (host, *part)
                for host, html in zip(frame["host"], frame["html"], strict=True)
                for part in _page_parts(html)
            ]
            yield pd.DataFrame(found, columns=["host", "page", "part", "texts", "chars", "linked", "article"])

    parts = rows.select("host", "html").mapInPandas(
        styles, "host string, page long, part long, texts long, chars long, linked long, article boolean"
    )
    judged = stage(_judged(parts), "judged")
    if (judged.agg(F.sum(F.size("cut") + F.size("beside"))).first()[0] or 0) <= BROADCAST_ROWS:
        judged = F.broadcast(judged)

    @F.pandas_udf("string")
    def main_text(html: pd.Series, cut: pd.Series, beside: pd.Series) -> pd.Series:
        sets = ([set() if x is None else set(x) for x in column] for column in (cut, beside))
        return pd.Series(list(map(_main_text, html, *sets)), dtype=object)

    return rows.join(judged, "host", "left").select("id", "url", main_text("html", "cut", "beside").alias("text"))
