"""Main text of web pages, with the repeated parts of their sites removed.

Pages of a host are merged into a style tree: elements of the same kind at the
same place are one node.  What the pages repeat at a node is furniture of the
site and removed from each page, inside articles too; for sites of few pages, so
is what other sites repeat.  Elements that say what
they are (navigation, footers, forms, comments and the like) are removed on any
page, unless they wrap its main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.llm.text_arrays import runs
from tablegrow.llm.url_rules import url_host
from tablegrow.sources.storage import materialize

#: Nodes and texts with at least this importance, from 0 (on every page) to 1, are kept.
MIN_IMPORTANCE = 0.3
#: Pages that agree in every text of at least this share of a page are copies, which count once.
LEAST_TEXT = 0.05
#: Texts that a node is taken to have had before any host is read, all of them new.
POOL_WEIGHT = 2

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
_STYLE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold a page's main text.
FURNITURE = frozenset("head nav footer aside button select menu script style".split())
#: Elements whose classes and ids say nothing about their own text.
_UNNAMED = frozenset("html body h1 h2 h3 h4 h5 h6".split())
_WORDS = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|nav\w*|menu|breadcrumbs?|cookies?|consent|notice|gdpr|popup|modal"
    r"|overlay|newsletter|subscribe|share|sharing|social|comments?|replies|respond|disqus|related|recommended|footer|header|masthead|widget|login|search|form|dialog)(?:$|[-_\s])"
)
_FURNITURE_STYLE = re.compile(r"(?:^|[-_\s])" + _WORDS, re.I)
#: A name that begins with such a word says what the element is; "with-sidebar" only says what is near.
_FURNITURE_NAME = re.compile(r"(?:^|\s)" + _WORDS, re.I)


@dataclass
class _Part:
    """An article, or an element named like furniture: its place in the page's text."""

    start: int
    outer: _Part | None = None
    certain: bool = False
    end: int = 0
    has_article: bool = False
    removed: bool = False

    def holds_most(self, start: int, end: int) -> bool:
        return 2 * (min(self.end, end) - max(self.start, start)) > end - start


def _judge(named: list[_Part], articles: list[_Part], size: int) -> None:
    """Remove the named parts, but none with most of the longest article, or of the text if there is no article.

    A part whose name is not certain also stays if it has any article or most of the text.
    """
    longest = max(articles, key=lambda part: part.end - part.start, default=None)
    start, end = (longest.start, longest.end) if longest and longest.end > longest.start else (0, size)
    for part in named:
        stays = part.holds_most(start, end) or not part.certain and (part.has_article or part.holds_most(0, size))
        part.removed = not stays or part.outer is not None and part.outer.removed


def blocks(page: str) -> list[tuple[str, bool, str]]:
    """The page's text blocks in order: node in the style tree, whether it may be kept, and text."""
    out: list[tuple[str, bool, _Part | None, str]] = []
    # Name, node, whether it may be kept, innermost part named like furniture, whether in an article, parts that end with it.
    stack: list[tuple[str, str, bool, _Part | None, bool, list[_Part]]] = [("", "", True, None, False, [])]
    named: list[_Part] = []
    articles: dict[str, list[_Part]] = {"article": [], "main": []}
    text: list[str] = []
    size = 0

    def close_block() -> None:
        nonlocal size
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                _, path, kept, part, _, _ = stack[-1]
                out.append((path, kept, part, joined))
                size += len(joined) if kept else 0
            text.clear()

    def leave(depth: int) -> None:
        for element in stack[depth:]:
            for part in element[5]:
                part.end = size
        del stack[depth:]

    at = 0
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            text.append(page[at : tag.start()])
        at = tag.end()
        if not tag[3]:
            continue
        name = tag[3].lower()
        style = " ".join(m[2].strip("\"'") for m in _STYLE.finditer(tag[4])) if tag[4] else ""
        if name in INLINE and not _FURNITURE_STYLE.search(style):
            if tag[2] and stack[-1][0] == name:
                close_block()
                leave(len(stack) - 1)
            elif name == "br":
                text.append(" ")
            continue
        close_block()
        if name in VOID:
            continue
        if tag[2]:
            names = [s[0] for s in stack]
            if name in names[1:]:
                leave(len(names) - 1 - names[::-1].index(name))
            continue
        if stack[-1][0] == "p" and name not in INLINE:
            leave(len(stack) - 1)
        if name in ("li", "td", "th", "tr", "dd", "dt", "option") and stack[-1][0] == name:
            leave(len(stack) - 1)
        _, path, kept, part, article, _ = stack[-1]
        kept = kept and name not in FURNITURE
        ends: list[_Part] = []
        article = article or name in articles
        # An article's own header holds its title.
        says = f"{style.replace('header', '')} {name if name != 'header' else ''}" if article else f"{style} {name}"
        if kept and name not in _UNNAMED and _FURNITURE_STYLE.search(says):
            part = _Part(size, part, bool(_FURNITURE_NAME.search(says)))
            named.append(part)
            ends.append(part)
        if kept and name in articles:
            articles[name].append(_Part(size))
            ends.append(articles[name][-1])
            around = part
            while around is not None and not around.has_article:
                around.has_article = True
                around = around.outer
        stack.append((name, f"{path}/{name}.{style}" if style else f"{path}/{name}", kept, part, article, ends))
    text.append(page[at:])
    close_block()
    leave(0)
    _judge(named, articles["article"] or articles["main"], size)
    return [(path, kept and not (part and part.removed), joined) for path, kept, part, joined in out]


def _key(*parts: str) -> int:
    """A 64-bit name for a node, or for a text at a node."""
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _page_texts(pages: DataFrame) -> DataFrame:
    """Nodes of each host's distinct pages and the distinct texts at them: ``host``, ``page``, ``node`` and ``text``.

    ``text`` is null once for each node of a page.  Pages with the same text are one page.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "html"):
            names, nodes, texts = [], [], []
            for page in batch.column("html").to_pylist():
                found = [(node, text) for node, kept, text in blocks(page or "") if kept]
                size = sum(len(text) for _, text in found)
                names.append(_key(*(text for _, text in found if len(text) >= LEAST_TEXT * size)))
                own = [_key(node) for node in dict.fromkeys(node for node, _ in found)]
                leaves = dict.fromkeys(found)
                nodes.append(own + [_key(node) for node, _ in leaves])
                texts.append([None] * len(own) + [_key(node, text) for node, text in leaves])
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (nodes, texts)]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(names, pa.int64()), *lists], names=["host", "page", "nodes", "texts"])

    described = pages.select("host", "html").mapInArrow(describe, "host string, page long, nodes array<long>, texts array<long>")
    distinct = described.groupBy("host", "page").agg(F.min(F.struct("nodes", "texts")).alias("at"))
    return distinct.select("host", "page", F.explode(F.arrays_zip("at.nodes", "at.texts")).alias("at")).select(
        "host", "page", F.col("at.nodes").alias("node"), F.col("at.texts").alias("text")
    )


def _site_furniture(pages: DataFrame) -> DataFrame:
    """What each host repeats: ``host`` and ``removed``, the keys of nodes and of single texts.

    A text on n of a node's m pages has the entropy log n / log m.  A node is
    furniture if its texts have much of it on average; in other nodes, such as an
    article's paragraphs, a text is furniture if it is on most pages.  The fewer
    pages of the host have a node, the more counts how new its texts are on all
    hosts; on a single page only that counts.
    """
    n, is_text = F.col("n"), F.col("text").isNotNull()
    uses = materialize(
        _page_texts(pages).groupBy("host", "node", "text").agg(F.count(F.lit(1)).alias("n"), F.min("page").alias("low"), F.max("page").alias("high")),
        "site-texts",
    )
    # The same page on several hosts is one page.
    everywhere = uses.groupBy("node", "text").agg(F.sum("n").alias("n"), (F.min("low") == F.max("high")).alias("new"))
    pooled = everywhere.groupBy("node").agg(
        F.max(F.when(~is_text, n)).alias("all_pages"),
        ((F.sum(F.when(is_text & F.col("new"), n).otherwise(0)) + POOL_WEIGHT) / (F.sum(F.when(is_text, n)) + POOL_WEIGHT)).alias("newness"),
    )
    nodes = uses.groupBy("host", "node").agg(
        F.max(F.when(~is_text, n)).alias("pages"),
        (F.sum(F.when(is_text, n * F.log(n))) / F.sum(F.when(is_text, n))).alias("repeated"),
    ).join(pooled.select("node", "newness"), "node")
    several = F.col("pages") > 1

    def smoothed(importance: Column) -> Column:
        return F.when(several, (F.col("pages") * importance + F.col("newness")) / (F.col("pages") + 1)).otherwise(F.col("newness"))

    nodes = nodes.withColumn("importance", smoothed(1 - F.col("repeated") / F.log(F.when(several, F.col("pages")))))
    texts = uses.where(is_text & (n > 1)).join(nodes, ["host", "node"]).where(smoothed(1 - n / F.col("pages")) < MIN_IMPORTANCE)
    common = everywhere.where(is_text & ~F.col("new")).join(pooled, "node").where(
        (F.col("all_pages") - n + POOL_WEIGHT) / (F.col("all_pages") + POOL_WEIGHT) < MIN_IMPORTANCE
    )
    on_single_pages = uses.where(n == 1).join(common.select("text"), "text").join(nodes.where(~several), ["host", "node"])
    return (
        nodes.where(F.col("importance") < MIN_IMPORTANCE).select("host", F.col("node").alias("key"))
        .union(texts.select("host", "text"))
        .union(on_single_pages.select("host", "text"))
        .groupBy("host")
        .agg(F.collect_set("key").alias("removed"))
    )


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``id_col``, ``url`` and ``text``.

    Character references are decoded and white space is one space.  Null or
    empty pages, and pages of navigation and the like only, have an empty text; null URLs
    count as one host; repeated rows stay; other columns are not read.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    rows = rows.withColumn("host", url_host(F.col("url")))
    furniture = materialize(_site_furniture(rows), "site-furniture")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "html"):
            texts = []
            for page, keys in zip(batch.column("html").to_pylist(), batch.column("removed").to_pylist()):
                removed = frozenset(keys or ())
                found = [(node, text) for node, kept, text in blocks(page or "") if kept]
                texts.append(" ".join(text for node, text in found if not (_key(node) in removed or _key(node, text) in removed)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.join(furniture, "host", "left").select("id", "url", "html", "removed").mapInArrow(
        extract, f"id {kind}, url string, text string"
    ).withColumnRenamed("id", id_col)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
