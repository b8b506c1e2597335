"""The main text of web pages, by minimum-cut labelling of their blocks.

A page is read as blocks of text.  A linear classifier gives each block a cost for being
labelled boilerplate or content; neighbours, and blocks below one parent, pay for different
labels.  The cheapest labelling is a minimum cut between a source (content) and a sink
(boilerplate), found by maximum flow.  Short paragraphs thus follow the article around them.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose contents are never text of the page.
_SILENT = "script|style|head|title|noscript|template|textarea|select|option|button|svg|iframe|object|audio|video|canvas"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{_SILENT.replace('head|', '')})\b(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^<>]*+)>|<[!?/][^<>]*+>",
    re.DOTALL | re.IGNORECASE,
)
_SILENT_NAME = re.compile(r"<([a-zA-Z]+)")
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CONTENT_ELEMENTS = frozenset(("article", "main"))
_BOILERPLATE_ELEMENTS = frozenset("nav footer aside form menu dialog header fieldset".split())
# Elements that hold one block each; such blocks belong together if one element holds them all.
_BLOCK_ELEMENTS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption".split())
# What lies in these is never the article, even if it is marked up as one (a teaser, a reader's comment).
_APART_ELEMENTS = frozenset("nav footer aside menu dialog".split())
_APART_NAMES = frozenset("comment comments disqus related replies reply respond".split())
# Class names such as has-sidebar or with-header tell what an element holds, not what it is.
_HOLDS = ("has", "no", "with", "without")
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[a-z]+")
# Parts of class names, ids and roles that tell what an element is for.
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer form gdpr header menu modal nav navbar navigation newsletter notice pagination popup "
    "promo promotion related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)


@dataclass(frozen=True)
class Costs:
    """Weights of the block classifier (positive for content), and prices of different labels."""

    start: float = -0.5
    in_content: float = 3.0
    in_boilerplate: float = -8.0
    words: float = 0.07  # for each of the first 40 words
    links: float = -3.0  # times the share of characters in links
    content_links: float = -1.0  # the same within content
    sentence: float = 0.5  # the block ends like a sentence
    copyright: float = -2.0
    neighbours: float = 0.5
    same_parent: float = 0.5


@dataclass
class _Element:
    name: str
    number: int
    in_content: bool
    in_boilerplate: bool
    apart: bool


def _roles(attributes: str) -> set[str]:
    """The words in an element's class names, id and role that tell what it is for."""
    names = "".join(f" {a}{b}{c}" for a, b, c in _ATTRIBUTE.findall(attributes)).lower().split()
    parts = (_NAME_PARTS.findall(name) for name in names)
    return {part for found in parts if found and found[0] not in _HOLDS for part in found}


def _child(parent: _Element, name: str, attributes: str, number: int) -> _Element:
    """An element within ``parent``: an article starts afresh, whatever surrounds it, unless it stands apart."""
    roles = _roles(attributes)
    apart = name in _APART_ELEMENTS or name != "body" and bool(roles & _APART_NAMES)
    if name == "main" or name == "article" and not (parent.apart or apart):
        return _Element(name, number, True, False, False)
    content = bool(roles & _CONTENT_NAMES)
    if parent.in_content:
        # An article's own header holds its title.
        roles.discard("header")
    boilerplate = name in _BOILERPLATE_ELEMENTS and not (name == "header" and parent.in_content)
    boilerplate |= bool(roles & _BOILERPLATE_NAMES) and name not in ("html", "body")
    # Some sites put the whole page into one form.
    around = parent.in_boilerplate and not (parent.name == "form" and content)
    return _Element(name, number, parent.in_content or content, around or boilerplate, parent.apart or apart)


def read_blocks(html: str, costs: Costs) -> tuple[list[str], list[float], list[int]]:
    """Text, content score and number of the parent element of every block, in page order."""
    texts, scores, parents = [], [], []
    stack = [_Element("", 0, False, False, False)]
    parts: list[str] = []
    linked, in_link, at, number = 0, 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            element = stack[-1]
            score = costs.start + costs.in_content * element.in_content + costs.in_boilerplate * element.in_boilerplate
            link_cost = costs.content_links if element.in_content else costs.links
            score += costs.words * min(text.count(" ") + 1, 40) + link_cost * min(linked / len(text), 1)
            score += costs.sentence * (text[-1] in ".!?…:\"”»") + costs.copyright * ("©" in text)
            texts.append(text)
            scores.append(score)
            parents.append(stack[-2].number if element.name in _BLOCK_ELEMENTS and len(stack) > 1 else element.number)
        parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if in_link else 0

    while token := _TOKEN.search(html, at):
        take(html[at : token.start()])
        at = token.end()
        end, name, attributes = token.groups()
        if name is None:
            silent = _SILENT_NAME.match(token[0])
            if silent:
                closing = re.compile(f"</{silent[1]}[^a-zA-Z]", re.IGNORECASE).search(html, at)
                at = (html.find(">", closing.end() - 1) + 1 or len(html)) if closing else len(html)
            continue
        name = name.lower()
        if name in _INLINE:
            if name == "a":
                in_link = not end
            elif name == "br":
                parts.append(" ")
            continue
        if name == "head" and not end:
            continue
        close_block()
        in_link = 0
        if end:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].name == name:
                    del stack[k:]
                    break
        elif name not in _VOID:
            if stack[-1].name == "p" or name == "li" and stack[-1].name == "li":
                stack.pop()
            number += 1
            stack.append(_child(stack[-1], name, attributes, number))
    take(html[at:])
    close_block()
    return texts, scores, parents


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels of nodes (true on the source's side) with the least total cost.

    A node with a positive score pays it on the sink's side, one with a negative score
    on the source's side; an edge pays its weight if its ends differ.
    """
    links: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), weight in edges.items():
        links[a][b] = links[a].get(b, 0) + weight
        links[b][a] = links[b].get(a, 0) + weight
    supply = list(scores)
    # A node that outweighs all its links keeps its own side; its neighbours feel the link as a score.
    fixed = [abs(score) > sum(own.values()) for score, own in zip(scores, links)]
    for node in (k for k, known in enumerate(fixed) if known):
        for other, weight in links[node].items():
            supply[other] += weight if scores[node] > 0 else -weight
            links[other].pop(node)
        links[node] = {}
    nodes = [k for k, known in enumerate(fixed) if not known]
    # Nodes on the source's side: they hold flow that no path leads to the sink any more.
    full: set[int] = set()
    for source in nodes:
        while supply[source] > 1e-9 and source not in full:
            before: dict[int, int | None] = {source: None}
            queue, end = deque(before), None
            while queue and end is None:
                node = queue.popleft()
                for other, room in links[node].items():
                    if room > 1e-9 and other not in before and other not in full:
                        before[other] = node
                        if supply[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                full |= before.keys()
                break
            path = [end]
            while (node := before[path[-1]]) is not None:
                path.append(node)
            flow = min(supply[source], -supply[end], *(links[b][a] for a, b in zip(path, path[1:])))
            supply[source] -= flow
            supply[end] += flow
            for a, b in zip(path, path[1:]):
                links[b][a] -= flow
                links[a][b] += flow
    return [score > 0 if known else k in full for k, (score, known) in enumerate(zip(scores, fixed))]


def main_text(html: str, costs: Costs = Costs()) -> str:
    """The content blocks of a page, joined by line feeds."""
    texts, scores, parents = read_blocks(html, costs)
    edges = {(k - 1, k): costs.neighbours for k in range(1, len(texts)) if parents[k - 1] == parents[k]}
    last: dict[int, int] = {}
    for k, parent in enumerate(parents):
        if parent in last:
            pair = (last[parent], k)
            edges[pair] = edges.get(pair, 0) + costs.same_parent
        last[parent] = k
    return "\n".join(text for text, keep in zip(texts, minimum_cut(scores, edges)) if keep)


def extract_main_text(pages: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """``pages`` with the column ``text``: the article in ``html``, a block to a line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out.  Character references are decoded, and white space within a
    block becomes one space.  The text is empty if a page is NULL or has no article.  All
    rows and other columns stay, except ``html``; a column named ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]
    rows = pages.select(*(F.col(f"`{c}`") for c in kept), F.col("html").cast("string").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.num_columns - 1
            texts = [main_text(html or "", costs) for html in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.column(at).type))

    return rows.mapInArrow(extract, rows.schema)
