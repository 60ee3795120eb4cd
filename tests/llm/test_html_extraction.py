"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, generate_text, read_sample_rows
from tests.support import make_df, collect_rows
from tickwright.llm import queries
from tickwright.llm.corpus import TABLES
from tickwright.llm.html_extraction import Page, extract_main_text, extract_host
from tickwright.operators import joins

LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
STORY = "The story runs for a good many words."


def extract_single_page(markup):
    page = Page(markup)
    return page.text(page.best()) if page.best() else ""


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("bare  text", "bare text"),
        ("<p>one<p>t<b>w</b>o <i>too<br>three", "one\ntwo too\nthree"),
        (
            "<p> &lt;a&gt;\n &amp;amp; &#233;&#xE9;&eacute;&nbsp; 1 < 2 </p>",
            "<a> &amp; ééé 1 < 2",
        ),
        (
            '<title>t</title><script>a="</p><p>x"</script><style>p{}</style><!-- <p>c --><P title="a>b">kept',
            "kept",
        ),
        ("<p>kept<script>never closed <p>lost", "kept"),
        (
            '<p>a<span hidden>x</span> b<svg><title>i</title><path d="1"/></svg> <button>Buy</button>c',
            "a b c",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table><pre>f\n  g</pre>",
            "a\nb\nc\nd\ne\nf g",
        ),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            "<article><p>text</p><p><a href=/x>only a link</a></p></article>",
            "text\nonly a link",
        ),
        (
            f"<article><header><h1>Head</h1><p>By me</p></header><div><p>{STORY}</div></article>",
            f"Head\n{STORY}",
        ),
        (
            f"<main><div class=entry-header><h1>Head</h1>Today</div><p>{STORY}</main>",
            f"Head\n{STORY}",
        ),
        (
            f"<div><h1>Head</h1><div class=body><p>{STORY}<p>{STORY}</div></div>",
            f"Head\n{STORY}\n{STORY}",
        ),
        (
            f"<form><div class='content-sidebar'><h1>Head</h1><p>{STORY}</div></form>",
            f"Head\n{STORY}",
        ),
        (
            f"<div class='post has-sidebar tag-ads'><h2 id=related>Related</h2><p>{STORY}</div>",
            f"Related\n{STORY}",
        ),
        (f"<nav>menu</nav><footer>{STORY}</footer>", ""),
    ],
)
def test_extracts_text_blocks_from_markup(markup, expected):
    assert extract_single_page(markup) == expected


@pytest.mark.parametrize(
    "furniture",
    [
        f"<ul>{LINKS}</ul>",
        f"<aside><p>{STORY * 9}</aside>",
        f"<div class='ad-slot'>{STORY}</div>",
        f"<div id=cookieBanner>{STORY}</div>",
        f"<form><p>{STORY}<input></form>",
        f"<section class=comments><article><p>{STORY * 9}</article></section>",
        f"<div style='display: none'>{STORY}</div>",
    ],
)
def test_removes_boilerplate_outside_and_inside_article(furniture):
    assert (
        extract_single_page(
            f"{furniture}<article><h1>Head</h1>{furniture}<p>{STORY}</article>"
        )
        == f"Head\n{STORY}"
    )


def test_extracts_host_from_url(spark):
    urls = [
        "HTTPS://me@News.Example.test:8/a?b=//c",
        "//a.test#x",
        "http://[::1]:80/",
        "/relative",
        None,
    ]
    hosts = collect_rows(
        make_df(spark, [(url,) for url in urls], "url string").select(
            extract_host(F.col("url"))
        )
    )
    assert hosts == [("news.example.test",), ("a.test",), ("[::1]",), (None,), (None,)]


def make_non_semantic_html(page_number, article, boilerplate):
    return f"<div class='w'><div class='k n{page_number}'><p>{article}</div><div class='z'><p>{boilerplate}</div></div>"


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_KEYS, 0])
def test_host_consensus_overrides_misleading_pages(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    articles = [generate_text(60 if seed else 5, seed) for seed in range(12)]
    thread = generate_text(300, "thread")
    terms = generate_text(300, "terms")
    pages = [
        (
            "forum",
            make_non_semantic_html(n, text, generate_text(4, -n) if n else thread),
        )
        for n, text in enumerate(articles)
    ]
    pages += [
        ("legal", make_non_semantic_html(n, text, terms))
        for n, text in enumerate(articles)
    ]
    pages += [("forum", "<main><p>Another template.</main>"), ("alone", pages[0][1])]
    rows = [
        (page_id, f"http://{host}.test/{page_id}", markup)
        for page_id, (host, markup) in enumerate(pages)
    ]
    extracted = extract_main_text(make_df(spark, rows, TABLES["pages"]))
    result = collect_rows(extracted.orderBy("page_id"), "text", "path", "by_consensus")
    assert result[:24] == [(text, "body/div.w/div.#.k", True) for text in articles * 2]
    assert result[24:] == [
        ("Another template.", "body/main", False),
        (thread, "body/div.w/div.z", False),
    ]


def extract_by_consensus(spark, pages):
    rows = [
        (page_id, f"http://news.test/{page_id}", markup)
        for page_id, markup in enumerate(pages)
    ]
    result = (
        extract_main_text(make_df(spark, rows, TABLES["pages"]))
        .orderBy("page_id")
        .collect()
    )
    assert all(row.by_consensus for row in result)
    return [row.text for row in result]


@pytest.mark.parametrize(
    "section",
    ["<div class=text><p>{}</div>", "<div class=row><div class=text><p>{}</div></div>"],
)
def test_extracts_multi_section_article_in_full(spark, section):
    short_articles, (first, second, third) = [
        generate_text(30, n) for n in range(12)
    ], (generate_text(n, n) for n in (40, 60, 50))
    fragments = [
        section.format(first),
        "<div class=ad>Buy</div><h2>Later</h2><p>Loose</p>",
        section.format(second),
    ]
    fragments += [
        "<div class=text hidden>Draft</div><div class=z>Buy more</div>",
        section.format(third),
    ]
    posts = [
        f"<div class=post>{body}</div>"
        for body in [*map(section.format, short_articles), "".join(fragments)]
    ]
    assert extract_by_consensus(spark, posts) == [
        *short_articles,
        f"{first}\nLater\nLoose\n{second}\n{third}",
    ]


def test_sibling_articles_are_not_merged_into_complete_article(spark):
    stories = [generate_text(30, seed) for seed in range(4)]
    pages = [
        f"<article><h1>Head</h1><p>{story}</article><article><p>{STORY}</article>"
        for story in stories
    ]
    assert extract_by_consensus(spark, pages) == [f"Head\n{story}" for story in stories]


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    result = collect_by_id(queries.main_texts(spark, sample_dir), "page_id")
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        expected = "\n".join(filter(None, blocks))
        assert (
            result[page["page_id"]]["text"],
            result[page["page_id"]]["n_chars"],
        ) == (expected, len(expected))
