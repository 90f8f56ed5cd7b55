"""Main text of made-up pages whose article is known."""

from __future__ import annotations

import os
import re
import time

import pytest

from podium.llm import pages

# Made up for the tests: one layout around an article, and the article's text.
LAYOUT = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head>
<body class="page-%d"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div><!-- <p>hidden</p> --><div id="wrap"><div class="story post-%d">%s</div>
<aside>Side bar</aside><div class='comments'><p>First! A long reader comment that says very little indeed.</p></div></div>
<form><p>Subscribe</p></form><footer>&copy; Site</footer></body></html>"""
ARTICLE = ("<h1>A &amp; B</h1><p title='a > b'>One <b>bo</b>ld\n\n  word<br>next&nbsp;line<p>Unclosed "
           "<ul><li>first<li>second <a href=x>link</a></ul><div class=ad>Buy</div><p>1 < 2 &lt;tag&gt;</p>" + "<p>more text</p>" * 9)
TEXT = "A & B One bold word next line Unclosed first second link 1 < 2 <tag>" + " more text" * 9


def test_article_alone_is_kept():
    assert pages.main_text(LAYOUT % (1, 1, ARTICLE), None) == TEXT


@pytest.mark.parametrize("wrapper", ["content has-sidebar", "no-sidebar", "layout sidebar-left", "page-search"])
@pytest.mark.parametrize("article", ["article", "div"])
def test_wrappers_named_after_noise_keep_the_article(wrapper, article):
    comments = "<div class=comments><article class=comment><p>" + "A long comment. " * 30 + "</p></article></div>"
    page = (f"<body><div class='{wrapper}'><{article}><div class='article-header'><h1>Title</h1></div><p>{'Some text. ' * 9}</p>"
            f"</{article}><div class=sidebar>Side</div>{comments}</div><div class=cookie-notice>{'Cookies! ' * 90}</div></body>")
    assert pages.main_text(page, None) == "Title" + " Some text." * 9


@pytest.mark.parametrize("article", ["article", "div class=story"])
@pytest.mark.parametrize("head", ["<h1>Title</h1><p>Lead</p>", "<div class=article-header><h1>Title</h1><p>Lead</p></div>"])
def test_title_and_lead_before_the_body_stay(article, head):
    page = (f"<body><div id=top>Site</div><div id=wrap><{article}>{head}<div class=body><p>{'Some text. ' * 30}</p></div>"
            f"</{article.split()[0]}></div></body>")
    assert pages.main_text(page, None) == "Title Lead" + " Some text." * 30


@pytest.mark.parametrize("article", ["article", "main"])
def test_names_taken_from_headings_are_no_noise(article):
    parts = ["<h2 id='related-work'>Related</h2>", "<section id='search-algorithms'><p>Search text.</p></section>",
             "<p class='comment-on-method'>A comment.</p>", "<div class='related-posts'>More!</div>", "<div class='ad-banner'>Buy!</div>"]
    page = f"<body><{article}><p>{'Some text. ' * 30}</p>{''.join(parts)}</{article}></body>"
    assert pages.main_text(page, None) == "Some text. " * 30 + "Related Search text. A comment."


def test_broken_pages_take_time_in_proportion():
    start = time.process_time()
    broken = "if a <b " * 130_000
    assert pages.main_text("<p>x</p>" + broken, None) == ("x " + broken).strip()
    deep = "".join(f"<div>t{i} " for i in range(20_000))
    assert pages.main_text(deep, None).split() == [f"t{i}" for i in range(20_000)]
    assert time.process_time() - start < 40


@pytest.mark.parametrize("rest", ["<!-- a > b", "<!-- a", "<script>var a = 1", "<script>if (a > b) c", "<style>p"])
def test_what_nothing_closes_is_left_out(rest):
    assert pages.main_text("<p>text</p>" + rest, None) == "text"


def test_pages_of_a_host_agree(spark):
    rows = [(i, f"https://a.example/{i}", LAYOUT % (i, i, ARTICLE), None) for i in range(6)]
    # Alone, this page would choose its long side story.
    other = "<section><p>" + "Other story. " * 30 + "</p></section><aside>"
    rows.append((6, "https://A.example/6", (LAYOUT % (6, 6, "<p>Short.</p>")).replace("<aside>", other), None))
    rows += [(7, None, None, None), (8, "", "", None), (9, "not a url", "just text", None), (9, "x://b", "<p>a<p>b", None)]
    got = pages.extract(spark.createDataFrame(rows, "page_id int, url string, html string, text string")).collect()
    texts = {(r.page_id, r.url): r.text for r in got}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert all(texts[i, f"https://a.example/{i}"] == TEXT for i in range(6))
    assert texts[6, "https://A.example/6"] == "Short."
    assert [texts[k] for k in ((7, None), (8, ""), (9, "not a url"), (9, "x://b"))] == ["", "", "just text", "a b"]


def test_supplied_pages(spark, data_root):
    """Each holds one article element, so a plain cut finds the same text."""
    import html
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "pages.parquet"))
    got = {r.page_id: r.text for r in pages.extract(table).collect()}
    for r in table.collect():
        body = re.search(r"<article>(.*?)</article>", r.html, re.S)[1]
        parts = re.split(r"</?(?:p|h1|br)>", re.sub(r"</?b>", "", body))
        assert got[r.page_id] == " ".join(" ".join(map(html.unescape, parts)).split())


def test_empty_table(spark):
    assert pages.extract(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
