"""Main text of web pages, by container paths that the pages of a host agree on.

Each page is split into containers (article, div, section, ...) whose text
earns points; the one with most points, or the article around it, is the page's
own choice.  A container's path lists its ancestors' tags and classes with digits
generalised.  Every page votes for the path of its choice, and Spark counts the
votes of each host.  A second pass extracts the text inside the winning path, or
inside the page's own choice where the page has no text there.

Defined results: null or empty html gives an empty text; pages without a host
vote together; broken markup is read leniently (an unclosed element ends with
its parent); repeated rows vote and are returned once each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import materialize
from riskloom.session import ship_package

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|object|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+[^>]*)>"
    r"|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
                   "sup time tt u var wbr img".split())
CONTAINERS = frozenset("article main section div td body".split())
#: Elements that never hold article text.
OUTSIDE = frozenset("head nav header footer aside form menu button select dialog address".split())
#: Words in a class, id or role that mark what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads adv advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies "
    "consent disqus footer form header hidden login masthead menu modal nav navbar navigation newsletter notice notices notification "
    "pagination pager popup promo promotion related reply replies respond search share sharing sidebar signup social sponsor "
    "sponsored sponsors subscribe subscription toolbar widget widgets".split())
#: Words that say nothing about what an element holds when they end its name, as in ``comments-area``.
PARTS = frozenset("area bar block body bottom box buttons container content inner items left links list panel posts right section slot top wrap wrapper".split())
#: A name that begins with one of these describes what stands beside the text, as in ``has-sidebar``.
STATES = frozenset("has no with without".split())
#: Elements that are text themselves, whatever their names.
TEXT = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
#: Outside an article these hold the site's name or owner, inside one its headline or author.
OF_ARTICLE = frozenset("header address".split())
DIGITS = re.compile(r"\d+")
#: Hosts whose paths are broadcast (a few MB), and slices of a host's pages where there are more.
BROADCAST_HOSTS = 50_000
HOST_SLICES = 64


def _surrounds(name: str) -> bool:
    """Whether a class, id or role names something beside the article: by its last word that tells what it is."""
    words = re.findall("[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())
    if not words or words[0] in STATES:
        return False
    while len(words) > 1 and words[-1] in PARTS:
        words.pop()
    return words[-1] in SURROUNDINGS


def _label(tag: str, attributes: str) -> tuple[str, bool]:
    """The generalised tag-class name of an element, and whether it stands outside the article."""
    outside, classes = tag in OUTSIDE, ""
    if attributes:
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name == "class":
                classes = ".".join(sorted(DIGITS.sub("#", value).split()))
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in value.replace(" ", ""):
                outside = True
            if name in ("class", "id", "role") and tag not in ("body", "html", "article", "main") and tag not in TEXT:
                outside = outside or any(map(_surrounds, value.split()))
    return f"{tag}.{classes}" if classes else tag, outside


def read_blocks(html: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int]]]:
    """Text blocks as (text, number of its container, characters in links), and containers as (path, number of the parent)."""
    blocks, containers = [], [("", -1)]
    stack = [("", "", False, 0)]  # tag, path, outside, container
    piece: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(piece).split())
        if text:
            blocks.append((text, stack[-1][3], linked))
        piece.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1][2]:
            piece.append(unescape(text))
            if in_link:
                linked += len(text)

    at, in_link, html = 0, False, html or ""
    for m in MARKUP.finditer(html):
        add(html[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br" or tag == "hr":
            piece.append(" ")
            continue
        inline = tag in INLINE
        if tag == "a":
            in_link = not m["end"]
        if not inline:
            flush()
        if m["end"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        if tag in VOID or m["attributes"].endswith("/") and tag not in CONTAINERS:
            continue
        if not inline:  # a paragraph ends where the next block begins
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == "p" or stack[i][0] == tag == "li":
                    del stack[i:]
                    break
                if stack[i][0] in CONTAINERS or stack[i][0] in ("ul", "ol"):
                    break
        name, outside = _label(tag, m["attributes"])
        _, path, above, container = stack[-1]
        if tag in OF_ARTICLE and ">article" in path and not _label("div", m["attributes"])[1]:
            outside = False
        if tag in CONTAINERS:
            path = f"{path}>{name}"
            containers.append((path, container))
            container = len(containers) - 1
        stack.append((tag, path, above or outside, container))
    add(html[at:])
    flush()
    return blocks, containers


def container_points(blocks: list, containers: list) -> list[float]:
    """Points of each container: characters outside links, less for text further down."""
    points = [0.0] * len(containers)
    for text, container, linked in blocks:
        worth = max(len(text) - 2 * linked, 0)
        while container >= 0:
            points[container] += worth
            worth *= 0.9
            container = containers[container][1]
    return points


def best_container(blocks: list, containers: list) -> int | None:
    """The container with most points, or the whole article around it; none if the page has no text outside links.

    Without an ``article`` or ``main`` element around it, the parent is taken as
    long as it adds text and is not the whole page.
    """
    points = container_points(blocks, containers)
    best = max(range(len(points)), key=points.__getitem__)
    if points[best] <= 0:
        return None
    tag = lambda i: containers[i][0].rpartition(">")[2].partition(".")[0]
    above = [best]
    while containers[above[-1]][1] >= 0:
        above.append(containers[above[-1]][1])
    for whole in ("article", "main"):
        if whole in map(tag, above):
            return max((i for i in above if tag(i) == whole), key=above.index)
    text = [0] * len(containers)
    for words, container, linked in blocks:
        while container >= 0:
            text[container] += max(len(words) - 2 * linked, 0)
            container = containers[container][1]
    for i in above[1:]:
        if tag(i) in ("", "body") or text[i] <= text[best]:
            break
        best = i
    return best


def _vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        votes: dict = {}
        for host, html in zip(batch["host"], batch["html"]):
            blocks, containers = read_blocks(html)
            best = best_container(blocks, containers)
            if best is not None:
                votes[host, containers[best][0]] = votes.get((host, containers[best][0]), 0) + 1
        yield pd.DataFrame([(*k, v) for k, v in votes.items()], columns=["host", "path", "votes"])


def main_text(html: str | None, agreed: str | None) -> str:
    """Text of the containers at the agreed path, or of the page's best container if they hold none."""
    blocks, containers = read_blocks(html)

    def text(chosen: list[bool]) -> str:
        for i, (_, parent) in enumerate(containers):
            chosen[i] = chosen[i] or parent >= 0 and chosen[parent]
        return " ".join(words for words, container, _ in blocks if chosen[container])

    found = text([path == agreed for path, _ in containers])
    if not found:
        best = best_container(blocks, containers) or 0
        found = text([i == best for i in range(len(containers))])
    return found


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        text = [main_text(h, p) for h, p in zip(batch["html"], batch["path"])]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": text, "path": batch["path"]})


def extract_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id, url, text, path`` of every page; ``pages`` needs ``page_id, url, html``."""
    ship_package(spark)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit("")).alias("host")
    votes = pages.select(host, "html").mapInPandas(_vote, "host string, path string, votes long")
    winners = (votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
               .groupBy("host").agg(F.max(F.struct("votes", "path")).path.alias("path")))
    winners = materialize(winners, "host-paths")
    # Pages of one host are dealt to many tasks: beside a broadcast table, or by a slice number that every path is repeated for.
    rows, keys = pages.select("page_id", "url", "html", host), ["host"]
    if winners.count() <= BROADCAST_HOSTS:
        winners = F.broadcast(winners)
    else:
        rows, keys = rows.withColumn("slice", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_SLICES))), ["host", "slice"]
        winners = winners.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_SLICES - 1).cast("long"))))
    return (rows.join(winners, keys, "left").select("page_id", "url", "html", "path")
            .mapInPandas(_extract, "page_id long, url string, text string, path string"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text and its length for every row of the ``pages`` table."""
    pages = extract_pages(spark, spark.read.parquet(f"{tables}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path")
