"""Main texts of small web pages that the tests make up."""

import time

import pytest

from millrace.llm.html_text import main_text, page_text_report

PAGE = (
    "<html><head><title>T</title><script>if (a<b) x('<p>no</p>')</script></head><body><nav><a href='/'>Home</a></nav>"
    "<div class='cookie-notice'>We use cookies</div>{}<div id=comments><p>{}</p></div><footer>&copy; me</footer></body></html>"
)


def test_main_text():
    long = "sentence after sentence " * 5
    article = f"<h1>Short</h1><p>{long}&amp;amp;<br>next\n  line</p><div class='ad'>BUY</div><p>x</p>"
    want = f"Short\n{(long + '&amp;').strip()} next line\nx"
    assert main_text(PAGE.format(f"<article>{article}</article>", "reader " * 40)) == want
    assert main_text(PAGE.format(f"<div class='has-sidebar'>{article}</div>", "reader " * 40)) == want
    assert main_text("") == main_text("<nav>only a menu</nav>") == ""
    assert main_text("<article><p>never <b>closed") == "never closed"


def test_page_report(spark):
    pages = spark.createDataFrame([(1, "u", "<p>é😀"), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert [tuple(r) for r in page_text_report(pages).orderBy("page_id").collect()] == [(1, "u", "é😀", 2), (2, None, "", 0), (3, "u", "", 0)]


LONG = ("sentence after sentence, and another one. " * 4).strip()
BODY = f"<h1>Title</h1><p>{LONG}</p><p>x</p><p>{LONG}"
TEXT = f"Title\n{LONG}\nx\n{LONG}"


@pytest.mark.parametrize("page", [
    f"<form id=aspnetForm><nav><a href=/>Home</a></nav><div>{BODY}</div><footer>All rights reserved by the owners of this page.</footer></form>",
    f"<div class='elementor-widget'>{BODY}</div><footer>f</footer>",
    f"<div class='layout-sidebar'><div>{BODY}</div><div class=sidebar><p>{LONG}</div></div>",
    f"<article>Read next</article><div>{BODY}</div>",
    f"<div>{BODY}</div><article><a href=/x>Read next</a></article>",
    f"<article><h1>Title</h1><p class=share>Share this<p>{LONG}<p>x<p>{LONG}</article>",
    f"<div><h1>Title</h1><p class=share>Share this<p>{LONG}<p>x<p>{LONG}</div>",
    f"<div><a href=/>Home</a></div><div>About us</div><div>{BODY}</div><div><a href=/>Contact</a></div>",
    f"<ul><li><a href=/>Home</a><li><a href=/us>About us</a></ul><div>{BODY}</div><select><option>A<option>B</select>",
])
def test_names_only_weigh_lines(page):
    assert main_text(f"<html><body class='has-menu'>{page}</body></html>") == TEXT


@pytest.mark.parametrize("page", ["<article><p>Short one.</p></article>", "<div><p>Short one.</p></div>"])
def test_comments_longer_than_the_article_stay_out(page):
    assert main_text(f"{page}<div id=comments><h3>3 comments</h3><article><p>{LONG * 5}</p></article></div>") == "Short one."


def test_time_grows_with_the_page():
    for tags in ("<b>a", "<div><i>", "<p>word</i>", "<svg>", "<li class=ad>x", "<!-- "):
        start = time.process_time()
        main_text(tags * 100_000)
        assert time.process_time() - start < 20


def test_no_pages(spark):
    assert page_text_report(spark.createDataFrame([], "page_id long, url string, html string, text string")).count() == 0
