"""Main text of web pages: the contiguous part of a page whose words outweigh its tags the most.

A page becomes a sequence of text runs and tags. Each word adds to the score of a region and each tag takes
from it; how much is learned from pages that mark their article themselves. One scan then finds the
region with the highest score. Parts that never belong to an article, such as menus, adverts,
forms, scripts and comments, are taken out first, wherever they stand.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.frames import map_texts

# A comment, another declaration, or a tag with its name and attributes; quoted values may hold '>'.
MARKUP = re.compile(r"""<!--(?:>|->|(?s:.*?)(?:--!?>|\Z))|<(?:!|\?|/(?![A-Za-z]))[^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+>|[^>]*>?)""")
ATTRIBUTES = re.compile(r"""(?<![^\s"'/])(class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is not marked-up text: it ends at their own end tag only.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object"}
# Elements that hold no article text.
APART = {"head", "nav", "aside", "footer", "form", "button", "select", "dialog", "menu", *RAW}
# The same said by a word of the class, id or role.
APART_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies", "footer",
    "gdpr", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "recommended", "related", "replies", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
COMMENT_NAMES = {"comment", "comments", "disqus", "respond"}
# Elements that never contain others, so their start tag opens nothing.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that run on within a line of text; all others, and line breaks, separate words.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
ARTICLE = {"article", "main"}

WORD = "word"
EVEN = 0.01  # added to both shares, so that a tag seen on one side only has a bounded weight
LEAST = 0.05  # weight of a word or tag that says nothing about where it stands
UNKNOWN_TAG = -1.0

Piece = tuple[str, str, int]  # kind ('word' or a tag), text, number of words


def name_words(attributes: str) -> set[str]:
    """Words that the class, id and role of an element are made of."""
    return {w.lower() for m in ATTRIBUTES.finditer(attributes) for w in NAME_PARTS.findall(m[2] or m[3] or m[4] or "")}


def is_apart(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element stands apart from the article. Headers of the article itself belong to it."""
    if name in APART:
        return True
    if name in VOID or name in ("html", "body"):
        return False
    if name == "header":
        return not in_article
    words = name_words(attributes)
    return bool(words & COMMENT_NAMES or words & (APART_NAMES - {"header", "banner"} if in_article else APART_NAMES))


def tags_of(page: str) -> list[re.Match]:
    """All markup of a page in order; what stands in scripts and the like is none."""
    tags, at = [], 0
    while tag := MARKUP.search(page, at):
        tags.append(tag)
        at = tag.end()
        if tag[2] and not tag[1] and tag[2].lower() in RAW:
            close = re.compile(rf"</{re.escape(tag[2])}(?=[\s/>])", re.IGNORECASE).search(page, at)
            at = close.start() if close else len(page)
    return tags


def closing_tags(tags: list[re.Match]) -> dict[int, int]:
    """For each start tag that is closed, the place of its end tag."""
    opened: dict[str, list[int]] = {}
    closed = {}
    for place, tag in enumerate(tags):
        if tag[2]:
            if not tag[1]:
                opened.setdefault(tag[2].lower(), []).append(place)
            elif opened.get(tag[2].lower()):
                closed[opened[tag[2].lower()].pop()] = place
    return closed


def first_article(tags: list[re.Match], closed: dict[int, int]) -> int | None:
    """Place of the first article; readers' comments may be marked as articles too and don't count."""
    place = 0
    while place < len(tags):
        tag = tags[place]
        if tag[2] and not tag[1]:
            if name_words(tag[3]) & COMMENT_NAMES:
                place = closed.get(place, place)
            elif tag[2].lower() in ARTICLE:
                return place
        place += 1
    return None


def pieces_of(page: str, whole: bool = False) -> Iterator[Piece]:
    """Text runs and tags of a page in order; unless ``whole``, without the parts that stand apart from an article.

    A part whose end tag is missing would swallow the article. So it ends where the first article begins at the latest.
    """
    tags = tags_of(page)
    closed = closing_tags(tags)
    article = first_article(tags, closed)
    at = place = depth = 0
    while place < len(tags):
        tag = tags[place]
        if tag.start() > at:
            text = html.unescape(page[at:tag.start()])
            yield WORD, text, count_words(text)
        at, name, following = tag.end(), (tag[2] or "").lower(), place + 1
        if tag[1]:
            depth -= name in ARTICLE and depth > 0
            yield f"/{name}", "", 0
        elif name in RAW or name and not whole and is_apart(name, tag[3], depth > 0):
            following = closed.get(place, len(tags) - 1) + 1
            if name not in RAW and article is not None and place < article < following:
                following = article
                at = tags[following].start()
            else:
                at = tags[following - 1].end() if place in closed else len(page)
            yield "apart", "", 0
        elif name:
            depth += name in ARTICLE
            yield name, "", 0
        place = following
    if at < len(page):
        text = html.unescape(page[at:])
        yield WORD, text, count_words(text)


def count_words(text: str) -> int:
    """Words of a text; scripts without spaces count one for every ten characters."""
    words = len(text.split())
    return max(words, len(text.strip()) // 10) if words else 0


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous part with the greatest sum, the longest of the earliest such; (0, 0) if none is positive."""
    best = total = 0.0
    start = first = last = 0
    for place, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, place
        total += score
        if total > best:
            best, first, last = total, start, place + 1
    return first, last


def region_text(pieces: list[Piece]) -> str:
    """Text of some pieces: tags within a line join words, others separate them, and white space is one space."""
    parts = [text if kind == WORD else "" if kind.lstrip("/") in INLINE else " " for kind, text, _ in pieces]
    return " ".join("".join(parts).split())


def inside_article(pieces: list[Piece]) -> list[bool]:
    """For each piece, whether it is in an article element, or in the main element of a page without articles."""
    kinds = {kind for kind, _, _ in pieces}
    mark = "article" if "article" in kinds else "main"
    depth, inside = 0, []
    for kind, _, _ in pieces:
        depth = max(0, depth + (kind == mark) - (kind == f"/{mark}"))
        inside.append(depth > 0 and kind != mark)
    return inside


def main_text(page: str, weights: dict[str, float]) -> str:
    """Text of the region of a page with the greatest score.

    Where a page marks its article, tags in there and words elsewhere have the least weight they can have.
    """
    pieces = list(pieces_of(page))
    inside = inside_article(pieces)
    word, marked = weights[WORD], any(inside)
    scores = [(word if here or not marked else LEAST) * count if kind == WORD else -LEAST if here else weights.get(kind, UNKNOWN_TAG)
              for (kind, _, count), here in zip(pieces, inside)]
    first, last = best_region(scores)
    return region_text(pieces[first:last])


def marked_counts(page: str) -> tuple[Counter, Counter]:
    """How often words and tags occur inside and outside the article that a page marks; nothing for other pages."""
    pieces = list(pieces_of(page, whole=True))
    inside = inside_article(pieces)
    counts = Counter(), Counter()
    if any(inside):
        for (kind, _, count), here in zip(pieces, inside):
            counts[not here][kind] += count if kind == WORD else 1
    return counts


def learn_weights(pages: DataFrame, markup: str = "html") -> dict[str, float]:
    """Weights of words and tags from all pages that mark their article with an article or main element.

    A weight is the log ratio of how frequent something is inside and outside of articles. Words always keep a
    positive and tags a negative weight. Without such pages words weigh 1 and tags -1.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                for total, own in zip((inside, outside), marked_counts(page or "")):
                    total.update({k if k == WORD or k.lstrip("/") in KNOWN else "other": n for k, n in own.items()})
        kinds = sorted(inside | outside)
        yield pa.RecordBatch.from_pydict({"kind": pa.array(kinds, pa.string()), "inside": pa.array([inside[k] for k in kinds], pa.int64()),
                                          "outside": pa.array([outside[k] for k in kinds], pa.int64())})

    counted = pages.select(F.col(markup).cast("string")).mapInArrow(count, "kind string, inside bigint, outside bigint")
    rows = counted.groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()  # a row for each known tag
    totals = [max(1, sum(r[side] for r in rows)) for side in ("inside", "outside")]
    weights = {WORD: 1.0}
    for r in rows:
        ratio = math.log((r["inside"] / totals[0] + EVEN) / (r["outside"] / totals[1] + EVEN))
        weights[r["kind"]] = max(ratio, LEAST) if r["kind"] == WORD else min(ratio, -LEAST)
    return weights


KNOWN = INLINE | VOID | ARTICLE | {
    "apart", "html", "body", "div", "section", "header", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody",
    "tfoot", "tr", "td", "th", "caption", "blockquote", "pre", "figure", "figcaption", "picture", "video", "audio", "details", "summary", "address", "center",
}


def extract_main_text(pages: DataFrame, weights: dict[str, float], markup: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its number of code points.

    Null and empty pages, and pages without words outside of menus and the like, have an empty text. Broken markup is
    read as browsers do as far as it matters here. Rows that repeat are treated alike, and columns called text or
    n_chars are replaced.
    """

    def prepare() -> Callable[[pa.Array], dict]:
        def compute(texts: pa.Array) -> dict:
            found = [main_text(page or "", weights) for page in texts.to_pylist()]
            return {"text": pa.array(found, pa.string()), "n_chars": pa.array([len(t) for t in found], pa.int64())}
        return compute

    fields = [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    return map_texts(pages, markup, pages.columns, fields, prepare)


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all pages, with weights learned from those that mark their article."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, learn_weights(pages)).drop("html")
