"""Tests for main text extraction from HTML. All sites and pages are synthetic."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm.alignment import find_lcs_indices
from stallbook.llm.html_extraction import extract_main_text
from stallbook.llm.html_lines import parse_layout
from tests.llm.corpus import random_text, table
from tests.support import assert_same_rows, collect_rows

SEMANTIC_HTML = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style>
<script>let end = "</p>";</script></head><body class="has-sidebar"><header>Site</header>
<nav><ul><li><a href="/a>b">Home</a><li>News</ul></nav><!-- <p>old</p> -->
<div class="cookie-notice">We use cookies</div><div>Stray teaser</div>
<main><article><header><h1>Fish &amp; <i>chips</i></h1></header>
<p>One   line,
 split &lt;b&gt;<span class="ad">Buy</span> here&#33;<p><b>Unclosed<br><p>Twice</p><p>Twice</p>
<div class="ad-slot"><p>Advert</div><form>Name <input></form><p hidden>Secret<p>Last
<section id="comments"><article><p>First!</p></article></section></article>
<aside>Related</aside></main><footer>&copy; Site"""

CLASS_ANNOTATED_HTML = """<div><a href="/">Home</a> &raquo; <a href="/n">News</a></div>
<div class="cookieBanner">Agree?</div><div id="content"><div class="post">
<div class="post-header"><h1 class="post-title">Headline</h1></div>
<div class="post-text">The body of the article<p>* * *</div></div><div>Teaser</div></div>"""


def create_pages_df(spark, rows):
    return table(spark, "page_id long, url string, html string", rows)


def build_non_semantic_page(site: str, title: str, *blocks: str) -> str:
    """Build a page of plain divs, with no markup to distinguish content from boilerplate."""
    lines = [f"Welcome to {site}", "Home", *blocks, "Home", f"All rights with {site}"]
    return f"<title>{title}</title>" + "".join(f"<div>{line}</div>" for line in lines)


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = sorted(find_lcs_indices(left, right))
    right_iter = iter(right)
    assert len(indices) == lcs_length(0, 0) and all(
        left[index] in right_iter for index in indices
    )


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<script>", "<div>", "</b>", "<!["]
)
def test_parses_long_malformed_markup_in_one_pass(piece):
    assert parse_layout("<p>Text</p>" + piece * 50_000).lines[0].text == "Text"


def test_removes_lines_shared_with_neighbors_regardless_of_range_boundaries(spark):
    articles = {
        n: [random_text(n, 12), random_text(100 + n, 30)] for n in range(10, 40)
    }
    articles[21] = articles[22] = articles[20]
    articles[30].insert(1, "Home")
    articles[33].append("A line that only two pages quote")
    articles[34].append("A line that only two pages quote")
    sites = {n: "small.test" if n < 12 else "large.test" for n in articles}
    rows = [
        (
            n,
            f"http://{sites[n]}/news/{n}",
            build_non_semantic_page(sites[n], blocks[0], *blocks),
        )
        for n, blocks in articles.items()
    ]
    expected = [(n, "\n".join(blocks), 4, 0) for n, blocks in articles.items()]
    for range_rows in (1, 1000):
        result_df = extract_main_text(
            create_pages_df(spark, rows), range_rows=range_rows
        )
        assert_same_rows(collect_rows(result_df.drop("url")), expected)


@pytest.mark.parametrize("range_rows", [7, 1000])
def test_removes_boilerplate_in_long_runs_of_duplicates_and_near_duplicates(
    spark, range_rows
):
    articles = {
        n: [random_text(n, 12), random_text(1000 + n, 60)] for n in range(100, 210)
    }
    articles |= {n: articles[103] for n in range(103, 153)}
    articles |= {n: [*articles[160], f"Seen {n} times"] for n in range(160, 210)}
    rows = [
        (
            n,
            f"http://a.test/news/{min(n, 160)}?v={n}",
            build_non_semantic_page("a.test", blocks[0], *blocks),
        )
        for n, blocks in articles.items()
    ]
    result_df = extract_main_text(create_pages_df(spark, rows), range_rows=range_rows)
    expected = [(n, "\n".join(blocks), 4, 0) for n, blocks in articles.items()]
    assert_same_rows(collect_rows(result_df.drop("url")), expected)


def test_neighbor_search_skips_superset_pages_and_stays_within_host(spark):
    quote = random_text(1, 20)
    articles = {
        n: [random_text(n, 30)] + [quote] * (11 < n < 29) for n in range(10, 31)
    } | {20: [quote]}
    rows = [
        (
            n,
            f"http://a.test/{n}",
            build_non_semantic_page("a.test", f"Title {n}", *blocks),
        )
        for n, blocks in articles.items()
    ]
    rows += [
        (n, f"http://b.test/{n}", build_non_semantic_page("a.test", "Copy", "Text"))
        for n in (1, 2)
    ]
    result_df = extract_main_text(create_pages_df(spark, rows)).filter(
        "page_id IN (1, 2, 20)"
    )
    assert_same_rows(
        collect_rows(result_df, "page_id", "n_shared_lines"), [(1, 0), (2, 0), (20, 4)]
    )


def test_sitewide_notice_is_removed_from_main_tag_but_kept_in_article_tag(spark):
    notice = "Prices may change"
    rows = [
        (
            n,
            f"http://{tag}.test/{n}",
            f"<{tag}><p>{random_text(n, 30)}<p>{notice}</{tag}>",
        )
        for n, tag in enumerate(["main"] * 3 + ["article"] * 3)
    ]
    expected = [(n, random_text(n, 30), 1, 0) for n in range(3)]
    expected += [(n, f"{random_text(n, 30)}\n{notice}", 0, 0) for n in range(3, 6)]
    assert_same_rows(
        collect_rows(extract_main_text(create_pages_df(spark, rows)).drop("url")),
        expected,
    )


def test_falls_back_to_markup_heuristics_and_preserves_edge_case_rows(spark):
    article_text = (
        "Fish & chips\nOne line, split <b> here!\nUnclosed\nTwice\nTwice\nLast"
    )
    long_text = random_text(1, 60_000)
    overlapping_html = "<article><p>Twice</p><p>Other</p></article>"
    cases = [
        (1, "http://one.test/a", SEMANTIC_HTML, article_text),
        (1, "http://one.test/a", SEMANTIC_HTML, article_text),
        (2, "http://one.test/b", overlapping_html, "Twice\nOther"),
        (3, "http://one.test/c", None, ""),
        (4, "http://alone.test/", f"<p>{long_text}", long_text),
        (None, None, "<p>Same</p>first", "Same\nfirst"),
        (None, None, "<p>Same</p>second", "Same\nsecond"),
        (5, "no address", "", ""),
        (
            6,
            "http://classes.test/",
            CLASS_ANNOTATED_HTML,
            "Headline\nThe body of the article\n* * *",
        ),
    ]
    result_df = extract_main_text(create_pages_df(spark, [case[:3] for case in cases]))
    assert_same_rows(
        collect_rows(result_df, "page_id", "url", "text"),
        [(*case[:2], case[3]) for case in cases],
    )


def test_empty_input_returns_empty_result(spark):
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()
