"""Article text on common page layouts, and the vote of a host's pages."""

from __future__ import annotations

import pytest

from riskloom.llm import web

LONG = "This paragraph belongs to the article and is long enough to count. " * 12
TEXT = " ".join(LONG.split())


@pytest.mark.parametrize("body, want", [
    (f'<article><h2 id="search">Search trees</h2><p>{LONG}</p></article>', f"Search trees {TEXT}"),
    (f'<article><p>{LONG}</p><section id="related-work"><p>Others did it.</p></section></article>', f"{TEXT} Others did it."),
    (f'<div class="has-sidebar"><article><p>{LONG}</p></article></div>', TEXT),
    (f'<article><h1>Headline</h1><p>Lead.</p><div class="entry"><p>{LONG}</p></div></article>', f"Headline Lead. {TEXT}"),
    (f'<div class="x1"><section><p>{LONG}</p></section><section><p>Short end.</p></section></div>', f"{TEXT} Short end."),
    (f'<article><header><h1>Headline</h1><nav><a href="/">Home</a></nav></header><p>{LONG}</p><address>By A. Writer</address></article>', f"Headline {TEXT} By A. Writer"),
    (f'<header><h1>Site</h1></header><div class="site-nav">Menu</div><div class="cookie-notice">Cookies</div><main><p>{LONG}</p><div id="comments-area">First!</div></main><footer>x</footer>', TEXT),
])
def test_article_text_is_whole(body, want):
    assert web.main_text(f"<html><body>{body}</body></html>", None) == want


def test_pages_of_a_host_agree_on_a_container(spark, monkeypatch):
    page = lambda n, text, more="": f'<body><div class="post-{n}"><p>{text}</p></div><div class="z{n % 2}"><p>{more}</p></div></body>'
    rows = [("x", i, f"https://a.example/{i}", page(i, LONG, "Terms of use.")) for i in range(9)]
    # On this page the surroundings are longer than the article, on the next the agreed element is empty.
    rows += [("x", 20, "https://A.example/20", page(20, "Short news.", LONG)), ("x", 21, "https://a.example/21", page(21, "", LONG))]
    rows += [("x", 30, "https://b.example/", page(0, "Short news.", LONG)), ("x", 31, None, None), ("x", 32, "", ""), ("x", 32, "", "")]
    pages = spark.createDataFrame(rows, "path string, page_id long, url string, html string")
    for hosts in (100, 0):
        monkeypatch.setattr(web, "BROADCAST_HOSTS", hosts)
        out = web.extract_pages(spark, pages).collect()
        assert len(out) == len(rows)
        text = {r.page_id: r.text for r in out}
        assert text[3] == TEXT and text[20] == "Short news." and text[21] == TEXT and text[30] == TEXT and text[31] == text[32] == ""
    assert web.extract_pages(spark, pages.limit(0)).count() == 0
