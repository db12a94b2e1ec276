"""Tests for extracting the main text of web pages. All pages defined here are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product

import pytest

from quayflow.llm import queries
from quayflow.llm.extraction import extract_main_text, vote_on_paths
from quayflow.llm.page_outline import Outline
from tests.llm.corpus import provided, with_clashing_columns
from tests.support import assert_same_rows, get_data_dir, make_df

PAGE_SCHEMA = "page_id long, url string, html string"
LINE = "The tide came in and the cranes stood still until morning."
ARTICLE_HTML = f"<h1>Title</h1><p>{LINE}</p><p>{LINE}</p>"
EXPECTED_TEXT = f"Title\n{LINE}\n{LINE}"
LINKS_HTML = "<ul>" + "<li><a href='/more'>Another story to read</a></li>" * 9 + "</ul>"
COMMENT_HTML = f"<div><p>{LINE * 3}</p></div>"

LAYOUTS = {
    "tags": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{LINE * 9}</aside></main><footer>{LINE * 9}</footer>",
    "classes": f"<div class='cookieBanner'>{LINE * 5}</div><div class='page has-sidebar'>"
    f"<div class='post tag-social'>{ARTICLE_HTML}</div><div id='comments'>{COMMENT_HTML * 9}</div></div>",
    "no names": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved</table>",
    "bare": f"<title>Site</title>{LINKS_HTML}{ARTICLE_HTML}",
    "page in a form": f"<form><div class='menu'>Home</div><div>{ARTICLE_HTML}</div></form>",
    "furniture within": f"<article><header><h1>Title</h1>by someone</header><div><p>{LINE}</p>"
    f"<div class='ad-slot'>Buy</div><form>Sign up<input></form><script>a='<p>b</p>'</script>"
    f"<p>{LINE}<button>Like</button></p><p hidden>Unseen</p></div>"
    f"<section class='comments'><article>{COMMENT_HTML * 9}</article></section></article>",
    "unclosed control": f"<div><button>Menu</div><div>{ARTICLE_HTML}<ol class=commentlist>{LINE}</div>",
    "site title": f"<div><header><h1>Site</h1></header><div>{ARTICLE_HTML.replace('h1', 'h2')}</div>"
    "<div>All rights reserved</div></div>",
    "in parts": f"<div class='text'><h1>Title</h1><p>{LINE}</p></div><div>Buy now</div>"
    f"<div class='text'><p>{LINE}</p></div>",
    "inline adverts": f"<article><h1>Title</h1><p>{LINE}<span class='ad-label'>Buy</span></p>"
    f"<ins class='advert'>Buy</ins><p><span class='comment address'>{LINE}</span></p></article>",
    "custom elements": f"<cookie-banner><p>{LINE * 9}</p></cookie-banner><story-body>{ARTICLE_HTML}"
    "</story-body><site-footer>All rights reserved</site-footer>",
    "very deep": "<div>" * 3_000 + f"{LINE}<br>{LINE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_single_page(layout):
    expected = (
        EXPECTED_TEXT.removeprefix("Title\n")
        if layout == "very deep"
        else EXPECTED_TEXT
    )
    assert Outline(LAYOUTS[layout]).main_text()[1] == expected


def test_handles_block_elements_entities_and_whitespace():
    page = """<article><h2> Fish &amp;\n chips </h2><p>un<b>broken</b> &lt;p&gt; &#233;<p>open
        <ul><li>one<li><a href=x>two</a></ul>loose<!-- note --><pre>a\n\tb</pre>"""
    expected = ["Fish & chips", "unbroken <p> é", "open", "one", "two", "loose", "a b"]
    assert Outline(page).main_text()[1].split("\n") == expected


def test_host_level_vote_overrides_page_level_choice(spark):
    def build_page(class_suffix: int, article: str, comments: str) -> str:
        return f"<div class='k-{class_suffix} x{class_suffix}'>{article}</div><div class='q'>{comments}</div>"

    misleading_html = build_page(99, "Short news.", LINE * 9)
    rows = [
        (page_id, f"http://a.example/{page_id}", build_page(page_id, LINE * 3, "Nice."))
        for page_id in range(5)
    ]
    rows += [
        (page_id, "http://a.example/blog", f"<article>{ARTICLE_HTML}</article>")
        for page_id in (5, 6)
    ]
    rows += [
        (7, "https://me@A.example:8080?x", misleading_html),
        (8, "http://b.example", misleading_html),
    ]
    pages_df = make_df(spark, rows, PAGE_SCHEMA)
    expected_paths = [
        ("a.example", "body/article", 2, 2),
        ("a.example", "body/div.k-#", 5, 6),
    ]
    assert_same_rows(vote_on_paths(pages_df).drop("path_hash"), expected_paths)
    texts = dict(extract_main_text(pages_df).select("page_id", "text").collect())
    assert [texts[page_id] for page_id in (0, 5, 7, 8)] == [
        LINE * 3,
        EXPECTED_TEXT,
        "Short news.",
        LINE * 9,
    ]


def test_class_digits_shared_by_all_pages_distinguish_containers(spark):
    contents = {
        1: (LINE * 2, "Nice."),
        2: (LINE * 3, "Good."),
        3: ("Short news.", LINE * 9),
    }
    template = "<div class='c1'>{}</div><div class='c2'>{}</div>"
    rows = [
        (page_id, "http://a.example", template.format(*parts))
        for page_id, parts in contents.items()
    ]
    result_df = extract_main_text(make_df(spark, rows, PAGE_SCHEMA)).select(
        "page_id", "text"
    )
    assert_same_rows(
        result_df, [(page_id, article) for page_id, (article, _) in contents.items()]
    )


def test_selects_content_path_for_each_template_of_large_host(spark):
    contents = [(LINE * 2, "Nice."), (LINE * 3, "Good."), ("Short news.", LINE * 9)]
    class_names = ["k" + "".join(letters) for letters in product("bcdfghjk", repeat=2)]
    cases = list(enumerate(product(class_names, contents)))
    template = "<div class='{0}'>{1}</div><div class='q{0}'>{2}</div>"
    rows = [
        (page_id, "http://a.example", template.format(name, *parts))
        for page_id, (name, parts) in cases
    ]
    result_df = extract_main_text(make_df(spark, rows, PAGE_SCHEMA)).select(
        "page_id", "text"
    )
    assert_same_rows(
        result_df, [(page_id, article) for page_id, (_, (article, _)) in cases]
    )


def test_paths_from_previous_crawl_override_many_higher_scoring_containers(spark):
    previous_crawl = [
        (page_id, "http://a.example", f"<div class='k'>{LINE * page_id}</div>")
        for page_id in (1, 2)
    ]
    boilerplate = "".join(f"<div class='q{i}'>{LINE}</div>" for i in range(50))
    current_crawl = [
        (None, "http://a.example", f"{boilerplate}<div class='k'>Short news.</div>")
    ] * 2
    paths_df = vote_on_paths(make_df(spark, previous_crawl, PAGE_SCHEMA))
    result_df = extract_main_text(
        make_df(spark, current_crawl, PAGE_SCHEMA), paths_df
    ).select("text", "path")
    assert_same_rows(result_df, [("Short news.", "body/div.k")] * 2)


def test_handles_edge_case_rows(spark):
    url = "http://a.example"
    long_article = f"<p>{LINE}</p>" * 9_000
    cases = [
        (1, url, None, ""),
        (2, url, "", ""),
        (
            3,
            url,
            f"<nav>{LINKS_HTML}</nav><div class='ad'>{LINE}</div><article></article>",
            "",
        ),
        (4, None, ARTICLE_HTML, EXPECTED_TEXT),
        (None, "not an address", "plain text", "plain text"),
        (5, url, "</div></p>a < b <![x]> <p", "a < b"),
        *[(6, url, long_article, "\n".join([LINE] * 9_000))] * 2,
    ]
    pages_df = with_clashing_columns(
        make_df(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    expected = [(page_id, url, text) for page_id, url, _, text in cases]
    assert_same_rows(extract_main_text(pages_df).drop("path"), expected)


def test_handles_empty_input(spark):
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).isEmpty()


def test_extracts_article_text_from_provided_pages(spark):
    expected = []
    for page_id, url, page in provided(
        "pages", "page_id", "url", "html", scale="sf0.01"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, get_data_dir("sf0.01")), expected)
