from __future__ import annotations

import re
import time

import numpy as np
import pytest

from logrill.llm import pages


@pytest.fixture(scope="module")
def model():
    return pages.default_model()


@pytest.mark.parametrize("plain_share, least", [(0, 0.98), (1, 0.9)])
def test_labels_of_held_out_pages(model, plain_share, least):
    """Where parts have no names, a short line can be either."""
    right = total = 0
    for page in pages.sample_pages(200, seed=99, plain_share=plain_share):
        blocks = pages.leaf_blocks(page)
        right += sum(a == b.main for a, b in zip(model.labels(blocks), blocks))
        total += len(blocks)
    assert right / total > least


def test_viterbi_finds_the_best_labels(model):
    pick = np.random.default_rng(2)
    for _ in range(50):
        blocks = [pages.Block("x", frozenset([f"f{i}"])) for i in range(7)]
        field = pages.PageModel({f"f{i}": w for i, w in enumerate(pick.normal(size=7))}, pick.normal(size=(2, 2)))
        def total(labels):
            return (sum(field.score(b) for b, x in zip(blocks, labels) if x)
                    + sum(field.pairs[int(a), int(b)] for a, b in zip(labels, labels[1:])))
        best = max(([bool(n >> i & 1) for i in range(7)] for n in range(128)), key=total)
        assert field.labels(blocks) == best


def test_blocks():
    page = """<!doctype html><title>no</title><script>var a = "<p>no</p>";</script><body><p>a<b>b</b> &amp; c<br>d
        <p>e &lt;f&gt;<!-- no --></div><ul><li>g<li>h</ul>i<style>no"""
    assert [b.text for b in pages.leaf_blocks(page)] == ["ab & c", "d", "e <f>", "g", "h", "i"]
    assert pages.leaf_blocks("") == [] == pages.leaf_blocks("<p") == pages.leaf_blocks("<p> </p>")


# Made-up pages in common layouts, with the text that a reader would call the article.
FIRST = "The old mill by the river was sold last spring to a family from the next valley, who plan to live there."
SECOND = "They have repaired the wheel, and by autumn it should turn again for the first time in forty years."
LINKS = "<ul><li><a href=/>Home</a></li><li><a href=/news>News</a></li><li><a href=/about>About us</a></li></ul>"
LAYOUTS = {
    "no names at all": f"<body>{LINKS}<h1>The mill</h1><p>{FIRST}</p><p>{SECOND}</p><p>&copy; 2024 Valley Press</p></body>",
    "plain divs": f"<div>{LINKS}</div><div><h1>The mill</h1><p>{FIRST}<p>{SECOND}</div><div><a href=/a>Terms</a> <a href=/b>Privacy</a></div>",
    "table layout": f"<table><tr><td>{LINKS}</td><td><h1>The mill</h1><p>{FIRST}</p><p>{SECOND}</p></td></tr></table>",
    "article in main": f"<header>{LINKS}</header><main><article><h1>The mill</h1><p>{FIRST}</p><p>{SECOND}</p></article></main><footer>Valley Press</footer>",
    "heading in a header of the article": f"<nav>{LINKS}</nav><article><header><h1>The mill</h1></header><p>{FIRST}</p><p>{SECOND}</p></article>",
    "blog with comments": f"<div id=page><div class=menu>{LINKS}</div><div class=post><h1>The mill</h1><div class=entry-content><p>{FIRST}</p><p>{SECOND}</p></div></div>"
                          "<div id=comments class=comments-area><h2>2 thoughts</h2><ol class=comment-list><li class=comment><p>What lovely news this is for all of us.</p></li></ol></div></div>",
    "controls and graphics": f"<article><h1>The mill</h1><select><option>English<option>French</select><svg><text>logo</text></svg><p>{FIRST}</p><button>Share</button><p>{SECOND}</p></article>",
    "hidden parts": f"<article><h1>The mill</h1><p style='display: none'>Not for readers, only for machines that read pages.</p><p>{FIRST}</p><div hidden>Subscribe now to read more of this.</div><p>{SECOND}</p></article>",
    "frames and scripts": f"<main><h1>The mill</h1><iframe src=x>Your browser shows no frames.</iframe><p>{FIRST}</p><script>if (a < b) document.write('<p>no</p>')</script><p>{SECOND}</p></main>",
    "sidebar and notice": f"<div class=cookie-notice><p>We use cookies to make this site better for you.</p></div><div class=content><h1>The mill</h1><p>{FIRST}</p><p>{SECOND}</p></div>"
                          f"<div class=sidebar><h3>Most read</h3>{LINKS}</div>",
    "newsletter form": f"<section class=post-content><h1>The mill</h1><p>{FIRST}</p><form><label>Your address</label><input><p>Sign up for our letter.</p></form><p>{SECOND}</p></section>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_common_layouts(model, layout):
    assert model.main_text(LAYOUTS[layout]) == f"The mill {FIRST} {SECOND}"


@pytest.mark.parametrize("page", ["<a href=\"x>" * 40_000 + "'", "<div>" * 40_000 + "</p>" * 100_000, "<!-- " * 200_000, "<p 'a" * 150_000,
                                  "<script" * 100_000, "<script>" * 100_000, "<b " * 200_000, "</div><div>" * 80_000])
def test_broken_markup_takes_little_time(page):
    start = time.process_time()
    pages.leaf_blocks(page)
    assert time.process_time() - start < 3


def test_articles_of_stored_pages(spark, sf_small, model):
    table = spark.read.parquet(f"{sf_small}/pages.parquet")
    found = pages.extract_main_text(table, model).select("page.page_id", "main_text").join(table, "page_id").collect()
    assert len(found) == table.count()
    for row in found:
        article = re.search(r"<article>(.*?)</article>", row["html"], re.S)[1]
        want = " ".join(b.text for b in pages.leaf_blocks(article))
        assert row["main_text"] == want


def test_odd_rows(spark, model):
    rows = [(1, None, "a"), (2, "", "b"), (2, "", "b"), (None, "<article><p>Some text here.</p></article>", None),
            (3, "<article>" + "<div>" * 3000 + "deep" + "<p>word " * 20_000, "c")]
    table = spark.createDataFrame(rows, "page_id bigint, html string, main_text string")
    found = [(r["page"]["page_id"], len(r["main_text"])) for r in pages.extract_main_text(table, model).collect()]
    assert sorted(found, key=str) == [(1, 0), (2, 0), (2, 0), (3, 5 * 20_000 + 4), (None, 15)]
    assert pages.extract_main_text(table.limit(0), model).count() == 0
