"""Articles on pages whose class names also speak of other things."""

from __future__ import annotations

import pytest

from chronicle.llm.html_text import extract_main_text, main_text

TEXT = "Running text of an article that is long enough to be told from a menu. " * 4


@pytest.mark.parametrize(
    "page",
    [
        "<article class='post category-social'><p>{}</p></article>",
        "<article class='post tag-notice'><p>{}</p></article>",
        "<div class='content has-sidebar'><p>{}</p></div>",
        "<div class='has-sidebar'><article><p>{}</p></article><div class='sidebar'>no</div></div>",
        "<div class='content has-sidebar'><p>{}</p><div class='share'>no</div></div>",
        "<article><p>{}</p></article><div class='comments'><p>" + TEXT * 3 + "</p></div>",
    ],
)
def test_an_article_stays_whatever_its_class(page):
    assert main_text(f"<body><nav>no</nav>{page.format(TEXT)}<div class='ad'>no</div></body>") == TEXT.strip()


@pytest.mark.parametrize("name", ["id='discussion'", "class='share-prices'", "class='social-history'", "class='notice-period'"])
def test_sections_of_an_article_stay(name):
    assert main_text(f"<article><p>{TEXT}</p><section {name}><h2>Title</h2><p>{TEXT}</p></section></article>") == f"{TEXT.strip()}\nTitle\n{TEXT.strip()}"


@pytest.mark.parametrize("name", ["class='share'", "id='comments'", "class='social-links'"])
def test_buttons_and_comments_in_an_article_go(name):
    assert main_text(f"<article><p>{TEXT}</p><div {name}><p>No.</p></div></article>") == TEXT.strip()


@pytest.mark.parametrize("tag", ["aside", "form", "nav", "footer"])
@pytest.mark.parametrize("inner", ["<p>no<p>no", "<p>no</p></p>no", "no</b>no", "<ul><li>no</ul></li>no"])
def test_an_unclosed_paragraph_lets_nothing_in(tag, inner):
    assert main_text(f"<article><p>{TEXT}<b>bold<{tag}>{inner}</{tag}><p>End.</article>") == f"{TEXT}bold\nEnd."


def test_odd_tables_of_pages(spark):
    pages = spark.createDataFrame([(1, "u", f"<p>{TEXT}", "x", 3)], "page_id long, url string, html string, text string, n_chars int")
    assert [tuple(r) for r in extract_main_text(pages).collect()] == [(1, "u", TEXT.strip(), len(TEXT.strip()))]
    assert extract_main_text(pages.limit(0)).count() == 0
