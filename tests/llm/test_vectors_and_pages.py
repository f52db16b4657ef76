"""Embedding and page operators against plain versions, and the pipeline on a small table."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from caskade.llm import hyperplanes, sitetree, topk
from caskade.llm.components import connected_components


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 16))
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(np.concatenate((base, base[:25] + 0.02 * rng.standard_normal((25, 16)), base[:6])))]
    rows = [(i, v, 1 if i in (0, 40, 65) else label) for i, v, label in rows]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(100 + k, v, 1) for k, v in enumerate(odd)] + [(110, rows[0][1], None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)


def _usable(rows):
    return [r for r in rows if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]


@pytest.mark.parametrize("block_rows", [2, 2048])
def test_near_duplicate_vectors_equal_all_pairs(vectors, block_rows):
    rows = vectors.collect()
    known = [r for r in _usable(rows) if any(r.embedding) and r.label is not None]
    links = {r.vec_id: set() for r in rows}
    for a in known:
        for b in known:
            x, y = np.array(a.embedding), np.array(b.embedding)
            if a.vec_id != b.vec_id and a.label == b.label and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                links[a.vec_id].add(b.vec_id)
    low = {i: i for i in links}
    for _ in links:
        low = {i: min([low[i], *(low[j] for j in own)]) for i, own in links.items()}
    found = hyperplanes.near_duplicate_vectors(vectors, block_rows=block_rows).collect()
    assert {r.id: (r.n_links, r.component) for r in found} == {i: (len(own), low[i]) for i, own in links.items()}
    assert any(links.values())


@pytest.mark.parametrize("block", [3, 8192])
def test_top_products_equal_full_search(vectors, block):
    rows = _usable(vectors.collect())
    whole = {r.vec_id: np.floor(64 * np.array(r.embedding, float)).astype(int) for r in rows}
    expected = []
    for q in (i for i in whole if i % 5 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    found = topk.top_products(vectors, F.col("vec_id") % 5 == 0, top=7, block_rows=block, block_queries=block).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert topk.top_products(vectors.filter("embedding is null"), F.lit(True)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 70), (80, 90), (80, 80)], "src long, dst long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 70: 70, 80: 70, 90: 70}


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li>Menu</li></ul></nav>
<div class="box7">Same on {site}</div><div class="body"><h1>Head {n}</h1><p>First&nbsp;part &amp; <b>bold {n}</b><br>more
<p>Second {n}</div><div id="comments"><p>Reader says {n}</p></div><footer>Foot</footer></body></html>"""


def test_pages_lose_furniture(spark):
    # Pages are made up: furniture named by markup, and a box that only its sameness gives away.
    rows = [(n, f"https://Site.example/{n}", PAGE.format(n=n, site="every page")) for n in range(12)]
    rows += [(50, "https://small.example/", PAGE.format(n=50, site="one page")), (51, None, "<p>Loose &lt;text&gt; <a href='x"), (52, "x", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in sitetree.extract_main_text(pages).collect()}
    article = lambda n: f"Head {n}\nFirst part & bold {n} more\nSecond {n}"
    assert all(found[n] == article(n) for n in range(12))
    assert found[50] == f"Same on one page\n{article(50)}"  # one page can't tell what the site repeats
    assert found[51] == "Loose <text>" and found[52] == ""


def test_few_pages_tell_what_a_site_repeats(spark):
    # Pages are made up: three articles below one box, and two copies of an article that differ in their date.
    box = "<div class='box7'>Same on all</div><div class='body'><p>Article {n} tells its own story</div>"
    copy = "<div class='date'>Day {n}</div><div class='body'><div class='lead'>Lead</div><p>One story, told twice</div>"
    rows = [(n, "https://few.example/", box.format(n=n)) for n in range(3)]
    rows += [(n, "https://copies.example/", copy.format(n=n)) for n in (3, 4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in sitetree.extract_main_text(pages).collect()}
    assert found == {n: f"Article {n} tells its own story" if n < 3 else f"Day {n}\nLead\nOne story, told twice" for n in range(5)}


@pytest.mark.parametrize(("page", "text"), [
    ('<div class="content-sidebar-wrap"><p>Long story</div><div class="sidebar">Links</div>', "Long story"),
    ('<div class="layout has-sidebar"><ul class="menu"><li>A long list of links</ul><p>Story</div>', "Story"),
    ('<div class="sidebar"><article><header><h2>Head</h2></header><p>Story</article></div>', "Head\nStory"),
    ('<form id="page"><nav>Menu</nav><div class="entry-header"><h1>Head</h1></div><p>A story told</form>', "Head\nA story told"),
    ('<p>A story told</p><aside><article>Teaser</article></aside><div class="site-footer">Foot</div>', "A story told"),
    ('<p>Story</p><div id="comments"><article class="comment-body">A reader says more</article></div>', "Story"),
    ("<div><p>A long story told</div><article>Teaser</article>", "A long story told\nTeaser"),
    ("<p>Top<h1>Head</h1><p>Lead</p><article><p>The story itself</p></article><p>Foot", "Head\nLead\nThe story itself"),
    ("<h1>Site</h1><article><h1>Head</h1><p>The story</article>", "Head\nThe story"),
])
def test_names_do_not_cut_the_article(page, text):
    # Pages are made up for the test.
    assert sitetree.main_text(f"<html><body>{page}</body></html>") == text


def test_deep_and_missing_pages(spark):
    # Pages are made up: tags that are never closed, and closing tags that were never opened.
    deep = "".join(f"<div>a{n}" for n in range(10_000)) + "</section>" * 10_000
    began = time.monotonic()
    assert sitetree.main_text(deep).count("\n") == 9_999
    assert len(list(sitetree._page_branches(deep))) == 10_001
    assert time.monotonic() - began < 10
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert sitetree.extract_main_text(pages).count() == 0


def test_pipeline_stages_keep_columns(spark, small_dir):
    import corpus_pipeline
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
    assert docs.count() > 100
    assert corpus_pipeline.run(spark, small_dir).agg(F.countDistinct("doc_id")).first()[0] == docs.count()
