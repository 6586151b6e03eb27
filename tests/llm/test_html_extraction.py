"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulseloom.llm.html_extraction import longest_common_subsequence, extract_main_text
from pulseloom.llm.html_lines import page_lines
from pulseloom.llm.tables import PAGES
from tests.llm.corpus import (
    collect_by_id,
    make_df,
    make_prose,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

LINES = st.lists(st.integers(0, 4), max_size=14)


def make_plain_html(*lines: str) -> str:
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_texts(spark, pages: list[tuple[str, str]], **options) -> list[str]:
    pages_df = make_df(
        spark, [(n, *page) for n, page in enumerate(pages)], PAGES.schema
    )
    return collect_by_id(extract_main_text(pages_df, **options), "text", key="page_id")


@pytest.mark.parametrize(
    "html, lines",
    [
        (
            "<p>a<b>b</b>\n c<br>d<P>&lt;e&gt; &amp;amp; &#x1F600;",
            ["ab c d", "<e> &amp; 😀"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x -->a',
            ["a"],
        ),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>c",
            ["a"],
        ),
        (
            '<p class=ad>x<p>a<div id=cookieNotice><div>y</div>z</div><p class="made">b',
            ["a", "b"],
        ),
        ("<p>x<article><header><h1>a</h1></header>b</article><p>y", ["a", "b"]),
        ('<article>a</article><div class="comments"><article>x</article></div>', ["a"]),
        (
            '<article class="post tag-social">a</article><article class="sponsored">x',
            ["a"],
        ),
        ("<p>x</p><form><main><p>a</main></form>", ["a"]),
        ("<p>x</p><article></article>", []),
        ('<div class="has-sidebar">a<p hidden>x<p style="display: none">y', ["a"]),
        (
            '<li><a href="/">x</a> | <a href="/y">y</a><li>a <a title="1 > 0">b</a>',
            ["a b"],
        ),
        ("<p><a href=/x/>x</a><p><svg/>a", ["a"]),
        ("1 < 2 </i></div><![if x]>b <p class='cut", ["1 < 2", "b"]),
        pytest.param(
            "<div>" * 50_000 + "a" + "<!--" * 50_000, ["a"], id="deep and unclosed"
        ),
        pytest.param("&#" + "9" * 5000 + ";", ["�"], id="endless reference"),
    ],
)
def test_extracts_content_lines(html, lines):
    assert [line.text for line in page_lines(html)] == lines


@settings(deadline=None, max_examples=300)
@given(LINES, LINES)
def test_lcs_matches_dynamic_programming_reference(left, right):
    table = np.zeros((len(left) + 1, len(right) + 1), dtype=int)
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            table[i + 1, j + 1] = max(
                table[i, j] + (a == b), table[i, j + 1], table[i + 1, j]
            )
    left_indices, right_indices = longest_common_subsequence(
        np.array(left), np.array(right)
    )
    assert [left[i] for i in left_indices] == [right[j] for j in right_indices]
    assert (
        len(set(left_indices))
        == len(set(right_indices))
        == len(left_indices)
        == table[-1, -1]
    )


def test_removes_unmarked_boilerplate_per_section_on_large_host(spark, small_segments):
    articles = [make_prose(seed, 20) for seed in range(60)]
    sections = ["news", "shop", "wiki"] * 20
    pages = [
        (
            f"http://Site.example/{section}/{n}#top",
            make_plain_html("Welcome", f"In {section}", text, "Imprint"),
        )
        for n, (section, text) in enumerate(zip(sections, articles))
    ]
    other_host_page = (
        "http://other.example/news/1",
        make_plain_html("Welcome", "Alone"),
    )
    assert extract_texts(spark, [*pages, other_host_page]) == [
        *articles,
        "Welcome Alone",
    ]


def test_alignment_skips_duplicate_pages_and_respects_line_order(spark):
    article = make_prose(1)
    other_article = make_prose(2)
    bodies = [
        ["Top", other_article, "End"],
        ["Top", article, "End", "Top"],
        ["Top", article, "End", "Top"],
    ]
    pages = [
        (f"https://a.example/{n}", make_plain_html(*body))
        for n, body in enumerate(bodies)
    ]
    assert extract_texts(spark, pages) == [
        other_article,
        f"{article} Top",
        f"{article} Top",
    ]


def test_removes_boilerplate_from_many_duplicates_on_same_host_only(
    spark, small_segments
):
    article = make_prose(1)
    other_article = make_prose(2)
    duplicates = [
        (f"https://a.example/1?visit={n}", make_plain_html("Top", article, "End"))
        for n in range(40)
    ]
    neighbour = ("https://a.example/2", make_plain_html("Top", other_article, "End"))
    mirror = ("https://b.example/1", duplicates[0][1])
    texts = extract_texts(spark, [*duplicates, neighbour, mirror])
    assert texts == [*[article] * 40, other_article, f"Top {article} End"]


def test_keeps_shared_paragraph_unless_trust_articles_is_disabled(spark):
    pages = [
        (
            f"https://a.example/{n}",
            f"<article><p>Text {n}<p>Quote<div>Print this</div></article>",
        )
        for n in range(2)
    ]
    assert extract_texts(spark, pages) == ["Text 0 Quote", "Text 1 Quote"]
    assert extract_texts(spark, pages, trust_articles=False) == ["Text 0", "Text 1"]


def test_handles_edge_cases_and_conflicting_columns(spark):
    lines = [f"line {n}" for n in range(60_000)]
    rows = [(None, None, "😀"), (1, "http://a.example", None), (2, "::", "")]
    rows += [(3, "http://b.example/", "<p>Twice")] * 2 + [
        (4, "//b.example/x", make_plain_html(*lines))
    ]
    pages = with_conflicting_columns(
        make_df(spark, rows, PAGES.schema), "text", "row", "lines"
    )
    assert collect_sorted_rows(
        extract_main_text(pages), "page_id", "text", "n_chars"
    ) == [
        (None, "😀", 1),
        (1, "", 0),
        (2, "", 0),
        (3, "Twice", 5),
        (3, "Twice", 5),
        (4, " ".join(lines), len(" ".join(lines))),
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()
