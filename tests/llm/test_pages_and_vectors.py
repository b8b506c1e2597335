"""Main text of pages, and near-duplicate vectors against all pairs."""

import itertools
import math
import time

import numpy as np
import pytest

from tidyframe.llm import main_text, near_vectors

# A page made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a">Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies to give you the best experience here.</p></div>
<article><h1>Fish &amp; chips</h1><p>A first   paragraph, with <a href="/b">a link</a> in it.<br><p>Yes.</p>
<div class="ad">Buy something today, it is really cheap.</div><p>Last &eacute;nd.</p></article>
<div id="comments"><p>I liked this article a lot, thanks for writing it.</p></div><footer>&copy; Site</footer>"""


def test_article_without_its_surroundings(spark):
    rows = [(1, "u", PAGE, "old"), (2, None, None, "old"), (3, "u", "", None), (4, "u", PAGE[: PAGE.index("</article>")], "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    article = "Fish & chips\nA first paragraph, with a link in it.\nYes.\nLast énd."
    assert found == {1: article, 2: "", 3: "", 4: article}


PARAGRAPH = "The committee met on Monday and agreed on a plan for the new bridge, which opens next year."
NOISE = "<nav><a href='/'>Home</a></nav>{}<footer>All rights reserved by the site.</footer>"


@pytest.mark.parametrize(
    "around",
    [
        "<div class='content has-sidebar'><article>{}</article></div>",
        "<div class='with-sidebar'><div class='entry-content'>{}</div></div>",
        "<form id='page'><div class='header'>Site</div><article>{}</article></form>",
        "<form><div class='main'>{}</div></form>",
        "<div class='sidebar-layout'><main class='no-comments'>{}</main></div>",
        "<body class='single-post sidebar'><div class='post'>{}</div></body>",
    ],
)
def test_common_layouts_give_the_whole_article(around):
    title, items = "<div class='post-header'><h1>A bridge</h1></div>", "<ul><li><a href='/a'>The plan</a></li><li>Two</li></ul>"
    page = NOISE.format(around.format(f"{title}<p>{PARAGRAPH}</p>{items}<p>{PARAGRAPH}</p>"))
    assert main_text.main_text(page) == f"A bridge\n{PARAGRAPH}\nThe plan\nTwo\n{PARAGRAPH}"


def test_teasers_and_comments_marked_as_articles_are_left_out():
    comment = f"<article class='comment'><p>{PARAGRAPH}</p></article>"
    page = f"<article><p>{PARAGRAPH}</p></article><aside><article><p>{PARAGRAPH}</p></article></aside>{comment}"
    page += f"<section id='comments'><article><p>{PARAGRAPH}</p></article></section>"
    assert main_text.main_text(NOISE.format(page)) == PARAGRAPH


def test_the_cut_keeps_short_lines_between_paragraphs():
    page = NOISE.format(f"<div><p>{PARAGRAPH}</p><h2>Costs</h2><p>{PARAGRAPH}</p></div><div>Imprint</div>")
    texts, scores, _ = main_text.read_blocks(page, main_text.Costs())
    assert scores[texts.index("Costs")] < 0
    assert main_text.main_text(page) == f"{PARAGRAPH}\nCosts\n{PARAGRAPH}"


def test_very_long_pages_take_time_in_proportion():
    def seconds(blocks):
        page = "".join(f"<p>{'word ' * (k % 14)}</p>" for k in range(blocks))
        started = time.process_time()
        main_text.main_text(page)
        return time.process_time() - started

    assert seconds(100_000) < 25 * max(seconds(10_000), 0.05)


def test_no_pages(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, html string")).collect() == []


def test_minimum_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(2)
    for _ in range(60):
        scores = rng.normal(size=6).tolist()
        edges = {pair: abs(rng.normal()) for pair in itertools.combinations(range(6), 2) if rng.random() < 0.5}

        def cost(labels):
            ends = sum(abs(s) for s, label in zip(scores, labels) if (s > 0) != label)
            return ends + sum(w for (a, b), w in edges.items() if labels[a] != labels[b])

        best = min(map(cost, itertools.product([False, True], repeat=6)))
        assert math.isclose(cost(main_text.minimum_cut(scores, edges)), best)


@pytest.mark.parametrize("part", [8192, 60])
def test_near_vectors_match_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(near_vectors, "_PART_VECTORS", part)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(200, 16))
    vectors[100:150] = vectors[:50] * 3 + rng.normal(size=(50, 16)) * 0.6
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16]
    rows += [(200 + k, v) for k, v in enumerate(odd)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows)
    for row in found:
        reach, new = set(), {row.vec_id}
        while new:
            reach |= new
            new = {int(j) for n in new if n < 200 for j in np.flatnonzero(linked[n])} - reach
        links = int(linked[row.vec_id].sum()) - 1 if row.vec_id < 200 else 0
        assert (row.n_links, row.component_id, row.kept) == (links, min(reach), row.vec_id == min(reach))


def test_no_vectors(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
