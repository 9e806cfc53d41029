"""Web archives, page texts and vector search on small made-up tables."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from marketlens.llm import ball_tree, html_text, warc
from marketlens.session import scratch_path

PAGES = [
    (1, "http://a.example.com/x", "<p>one"),
    (2, "https://b.example.com:80/x y\n", "<p>one"),
    (3, None, None),
    (4, "http://a.example.com/x", ""),
    (5, "not a url", "long " * 50_000),
]


def test_archive_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "LINES", 2)
    pages, folder = spark.createDataFrame(PAGES, "page_id long, url string, html string"), scratch_path(spark, "archive")
    warc.write_archive(pages, folder)
    found = {r.page_id: r for r in warc.read_captures(spark, folder, pages.select("url")).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None}
    for i, _, html in PAGES:
        payload = (html or "").encode()
        assert found[i].payload_bytes == len(payload)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[i].record_type == ("response" if found[i].refers_to is None else "revisit")
    one = warc.read_captures(spark, folder, spark.createDataFrame([("http://A.example.com/x",)], "u string"))
    assert sorted(r.page_id for r in one.collect()) == [1, 4]


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("Only text &amp;amp; more", "Only text &amp; more"),
        ("<nav><a href=/>Home</a></nav><article><h1>T</h1><p>a  <b>b</b>c<br>d<p>e</article><footer>f</footer>", "T\na bc d\ne"),
        ("<main><p>Text<script>var t='</p>'</script><div class='comments'><p>I like this very much</div></main>", "Text"),
        ("<article><p>Kept</p><div class=ad>Buy</div><form>Name</form><!-- <p>x --><p>Too</article><aside>More</aside>", "Kept\nToo"),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_page_texts_of_odd_rows(spark):
    found = html_text.extract_main_text(spark.createDataFrame(PAGES, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.n_chars for r in found} == {1: 3, 2: 3, 3: 0, 4: 0, 5: 249_999}


@pytest.mark.parametrize("wrapper", ["<form>{}</form>", '<div class="no-sidebar">{}</div>', '<div class="notice-board">{}</div>', "<div>{}</div>"])
def test_wrappers_keep_their_article(wrapper):
    article = f"<article><h1>A title</h1><p>{'word ' * 40}</p><p>Short.</p></article>"
    page = f"<nav><a href=x>Home</a></nav>{wrapper.format(article)}<div class='comments'><article>Nice text</article></div>"
    expected = "A title\n" + " ".join(["word"] * 40) + "\nShort."
    assert html_text.main_text(page) == expected
    assert html_text.main_text(f'<main class="has-comments">{article}</main>') == expected


def test_pages_with_clashing_columns_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "u", "<article>x</article>", 5, 6)], "page_id long, url string, html string, text int, n_chars int")
    assert [tuple(r) for r in html_text.extract_main_text(pages).collect()] == [(1, "u", "x", 1)]
    assert not html_text.extract_main_text(pages.limit(0)).count()


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ball_tree, "SHARD", 150)
    monkeypatch.setattr(ball_tree, "BLOCK", 10)
    points = np.random.default_rng(3).integers(-20, 20, (600, 6)).astype(float)
    points[100:300] = points[100]  # many ties
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    found = ball_tree.top_products(vectors, vectors.where("vec_id % 20 = 0"), k=4).collect()
    expected = set()
    for q in range(0, 600, 20):
        order = sorted((-int(points[q] @ points[i]), i) for i in range(600) if i != q)[:4]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(order)}
    assert {tuple(r) for r in found} == expected
    few = vectors.where("vec_id < 3")
    assert ball_tree.top_products(few, few, k=5).count() == 6
    assert not ball_tree.top_products(vectors.limit(0), vectors.limit(0)).count()
