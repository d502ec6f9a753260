"""Main text of web pages by a maximum-scoring run of blocks.

A page is read as words and tags. Words score by the kind of element around
them, tags cost; the weights are learned from pages that mark their own
article. One pass finds the run of blocks with the highest sum. Inside the
run, elements that say they are something else (menus, adverts, forms,
notices, comments) are left out. A wrapper around the article or most of the
page can say so too, by one word in its class; it is not believed.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetstar.llm.tables import hashed_sample

# Pages that the weights are learned from.
SAMPLE_PAGES = 1000

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+|[^>]*)>|<[!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""(?i)\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is no text, elements without content, and elements that start a new block.
HIDDEN = set("script style textarea title noscript template iframe svg math object canvas audio video select".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
# Elements that end an open paragraph no further up than here.
CONTAINERS = set("article aside blockquote body div footer form header li main nav section table td th ul ol".split())
# What an element is when it isn't part of the article: by its tag, or by a word in its class, id or role.
OTHER_TAGS = set("nav aside footer form menu dialog button fieldset".split())
# Those of them that can be wrapped around a whole page.
WRAPPERS = {"form", "fieldset"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Share of a page's words that a marked article has at least, besides headings; less is a byline or the like.
LEAST_ARTICLE = 0.1
OTHER_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form header login masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promotion related search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split())
ARTICLE = {"article", "main"}

# Bounds of learned weights, and the weights of what the sample didn't show.
WORD_BOUNDS, NEW_WORD = (-0.3, 1.0), 0.5
TAG_BOUNDS, NEW_TAG = (-1.5, -0.05), -0.3

# (words of the block, their context, tags before it and in it, left out, inside a marked article)
Block = tuple[str, str, list[str], bool, bool]


class Element(NamedTuple):
    """An open element: what it lies in that isn't part of the article, by number, and whether in a marked article.

    Numbers below 0 are of elements that can't be wrappers.
    """

    tag: str
    others: tuple[int, ...]
    marked: bool
    context: str  # the nearest element around the text that is a block or a link


OUTSIDE = Element("", (), False, "")


def _named_other(attributes: str) -> bool:
    return any(OTHER_NAMES & {w.lower() for w in NAME_PARTS.findall("".join(values))}
               for _, *values in ATTRIBUTE.findall(attributes))


def _is_other(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in OTHER_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ARTICLE or tag in ("body", "html") or "=" not in attributes:
        return False
    return not (in_article and tag == "header") and _named_other(attributes)


def _inside(parent: Element, tag: str, attributes: str, number: int) -> Element:
    """The element that ``tag`` opens in ``parent``. An article ends what its wrappers say, unless it says so itself."""
    others = parent.others
    if tag in ARTICLE:
        if others and not parent.marked and not _named_other(attributes):
            others = tuple(o for o in others if o < 0)
    elif _is_other(tag, attributes, parent.marked):
        others += (-number if tag in OTHER_TAGS - WRAPPERS or tag == "header" else number,)
    return Element(tag, others, parent.marked or tag in ARTICLE, tag if tag in BLOCKS or tag == "a" else parent.context)


def blocks_of(page: str) -> list[Block]:
    """The page's blocks of text in order; malformed markup is read as far as it goes.

    Wrappers that hold most of the page's words are not left out, unless an article is marked outside of them.
    """
    found = list(_read(page))
    words: Counter[int] = Counter()
    total = article = 0
    for text, context, _, others, marked in found:
        if min(others, default=0) < 0:
            continue
        n = text.count(" ") + 1
        total += n
        if marked and not others and context not in HEADINGS:
            article += n
        for other in others:
            words[other] += n
    wrappers = {o for o, n in words.items() if n > total / 2 and article < LEAST_ARTICLE * total}
    return [(text, "other" if left_out else context, tags, left_out, marked)
            for text, context, tags, others, marked in found
            for left_out in [not wrappers.issuperset(others)]]


def _read(page: str) -> Iterator[tuple[str, str, list[str], tuple[int, ...], bool]]:
    """Blocks with the numbers of the elements around them that say they aren't part of the article.

    Time grows with the page's length, also if tags are cut off or never closed.
    """
    stack: list[Element] = []
    is_open: Counter[str] = Counter()
    pieces: list[str] = []
    tags: list[str] = []
    at, end = 0, len(page)

    def block() -> Iterator[tuple[str, str, list[str], tuple[int, ...], bool]]:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            _, others, marked, context = stack[-1] if stack else OUTSIDE
            yield text, context, tags.copy(), others, marked
            tags.clear()

    def close_from(depth: int) -> None:
        is_open.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    last = page.rfind(">")
    while at < end:
        if at > last:  # only a comment that never ends can still be markup
            pieces.append(page[at:].partition("<!--")[0])
            break
        found = MARKUP.search(page, at)
        pieces.append(page[at:found.start() if found else end])
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            yield from block()
        elif tag == "br":
            pieces.append(" ")
        if tag not in ARTICLE:
            tags.append(tag)
        if found[1]:
            if is_open[tag]:
                close_from(next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag))
            continue
        if tag in EMPTY or found[3].endswith("/"):
            continue
        if tag in HIDDEN:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else end
            continue
        # A new block ends an open paragraph, a new item the one before.
        if tag in BLOCKS and (is_open["p"] or tag == "li" and is_open["li"]):
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].tag == "p" or stack[i].tag == tag == "li":
                    close_from(i)
                    break
                if stack[i].tag in CONTAINERS:
                    break
        is_open[tag] += 1
        stack.append(_inside(stack[-1] if stack else OUTSIDE, tag, found[3], at))
    yield from block()


def features(page: str | None) -> Counter[tuple[str, bool]]:
    """How often each kind of word and tag lies inside and outside the marked article; empty without one."""
    blocks = blocks_of(page or "")
    seen: Counter[tuple[str, bool]] = Counter()
    if any(marked for *_, marked in blocks):
        for text, context, tags, other, marked in blocks:
            inside = marked and not other
            seen[f"word {context}", inside] += text.count(" ") + 1
            for tag in tags:
                seen[f"tag {tag}", inside] += 1
    return seen


def learn_weights(pages: DataFrame, key: str, page: str) -> dict[str, float]:
    """Weight of each kind of word and tag, from SAMPLE_PAGES pages that mark their article.

    Weights are log-odds of lying in the article, kept within WORD_BOUNDS and
    TAG_BOUNDS, so tags always cost. Without marked pages the result is empty
    and the weights for unseen kinds hold everywhere.
    """

    @F.arrow_udf("array<struct<name string, inside boolean, n long>>")
    def counted(pages: pa.Array) -> pa.Array:
        rows = [[{"name": k, "inside": i, "n": n} for (k, i), n in features(p).items()] for p in pages.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct(
            [("name", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())])))

    marked = pages.select(F.col(key).alias("key"), F.col(page).alias("page")).where(
        F.col("page").rlike("(?i)<(article|main)[ >]"))
    sample = hashed_sample(marked, "key", SAMPLE_PAGES)
    rows = sample.select(F.inline(counted("page"))).groupBy("name").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")).collect()
    weights = {}
    for row in rows:  # one row per element name
        low, high = WORD_BOUNDS if row["name"].startswith("word") else TAG_BOUNDS
        odds = math.log((row["inside"] + 1) / (row["n"] - row["inside"] + 1))
        weights[row["name"]] = min(high, max(low, odds))
    return weights


def extract(page: str | None, weights: dict[str, float]) -> str:
    """The main text: blocks joined by line feeds; empty if no block scores above 0."""
    blocks = blocks_of(page or "")
    best, chosen, score, start = 0.0, (0, 0), 0.0, 0
    for i, (text, context, tags, _, _) in enumerate(blocks):
        score += sum(weights.get(f"tag {t}", NEW_TAG) for t in tags)
        if score <= 0:
            score, start = 0.0, i
        score += (text.count(" ") + 1) * weights.get(f"word {context}", NEW_WORD)
        if score > best:
            best, chosen = score, (start, i + 1)
    return "\n".join(text for text, _, _, other, _ in blocks[slice(*chosen)] if not other)


def main_text(page: Column, weights: dict[str, float]) -> Column:
    """Main text of a column of pages; null and empty pages give an empty text."""
    shared = SparkSession.active().sparkContext.broadcast(weights)

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([extract(p, shared.value) for p in pages.to_pylist()], pa.string())

    return extracted(page)
