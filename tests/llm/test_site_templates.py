"""Tests for main text extraction. All pages, including malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from requestlake.llm import corpus, queries
from requestlake.llm.page_tree import parse_page
from requestlake.llm.site_templates import extract_main_text, site_templates
from tests.llm.support import (
    assert_clashing_columns_preserved,
    pages,
    generate_text,
    with_clashing_columns,
)
from tests.support import rows, values

SLOGAN = "All the news from the valley"


def unmarked_page(seed: int) -> str:
    """Build a page with no semantic markup to identify the article."""
    return (
        f'<div class="c{seed}"><div>{SLOGAN}</div><ul><li>Open daily<li>Call us</ul></div>'
        f"<div><p>{generate_text(seed, 2)}</p><div>Tell a friend</div><p>{generate_text(-seed - 1, 1)}</div>"
    )


def extract_texts(spark, *html_pages):
    pages_df = pages(spark, [(n, None, markup) for n, markup in enumerate(html_pages)])
    return [text for _, text in rows(extract_main_text(pages_df), "page_id", "text")]


def test_detects_unmarked_template_by_frequency_per_host(spark, as_if_large):
    site_rows = [
        (n, f"https://Valley.example/{n}", unmarked_page(n)) for n in range(12)
    ]
    result_df = extract_main_text(
        pages(spark, [*site_rows, (99, "http://x.example/", unmarked_page(99))])
    )
    *same_host_rows, other_host_row = rows(
        result_df, "page_id", "text", "n_template_chars"
    )
    assert [text for _, text, _ in same_host_rows] == [
        f"{generate_text(n, 2)}\n{generate_text(-n - 1, 1)}" for n in range(12)
    ]
    assert {row[2] for row in same_host_rows} == {
        len(f"{SLOGAN}Open dailyCall usTell a friend")
    }
    assert SLOGAN in other_host_row[1] and other_host_row[2] == 0


@pytest.mark.parametrize("limit, value", [("LARGE_HOSTS", 1), ("BROADCAST_BYTES", 0)])
def test_removes_templates_for_hosts_beyond_broadcast_limit(
    spark, as_if_large, monkeypatch, limit, value
):
    monkeypatch.setattr(f"requestlake.llm.site_templates.{limit}", value)
    hosts = ["large"] * 12 + ["medium"] * 6 + ["small"] * 4
    page_rows = [
        (n, f"http://{host}.example/", unmarked_page(n)) for n, host in enumerate(hosts)
    ]
    result_df = extract_main_text(
        with_clashing_columns(pages(spark, [*page_rows, (99, None, "<p>Alone")]))
    )
    articles = [
        (n, url, f"{generate_text(n, 2)}\n{generate_text(-n - 1, 1)}")
        for n, url, _ in page_rows
    ]
    assert rows(result_df, "page_id", "url", "text") == [*articles, (99, None, "Alone")]
    assert_clashing_columns_preserved(result_df)


def test_duplicate_pages_are_not_detected_as_template(spark):
    duplicates_df = pages(
        spark, [(n, f"http://a.example/{n}", unmarked_page(1)) for n in range(12)]
    )
    assert site_templates(duplicates_df).isEmpty()


def test_removes_site_wide_boilerplate_from_article_but_keeps_shared_quotes(spark):
    def make_article(n: int) -> str:
        return f"<article><p>{generate_text(n, 2)}<p>{'Often quoted' * (n % 2)}<p>Tell a friend</article>"

    pages_df = pages(
        spark, [(n, "http://a.example", make_article(n)) for n in range(12)]
    )
    actual = [text for _, text in rows(extract_main_text(pages_df), "page_id", "text")]
    assert actual == [
        generate_text(n, 2) + "\nOften quoted" * (n % 2) for n in range(12)
    ]


def test_preserves_near_duplicate_articles(spark):
    site_rows = [
        (n, "http://a.example", f"<main><p>{generate_text(0, 5)}<p>{n}</main>")
        for n in range(12)
    ]
    actual = values(extract_main_text(pages(spark, site_rows)), "text")
    assert all(generate_text(0, 5) in text for text in actual)


def test_unmarked_pages_drop_rotating_banners_and_comments_but_keep_quotes_and_duplicates(
    spark,
):
    def make_article_lines(n: int) -> list[str]:
        return [f"Title {n}", generate_text(n, 6), f"Licence {n % 3}"]

    def make_page(n: int) -> str:
        title, body, licence = make_article_lines(min(n, 25))
        return f"""<div class=k><p>{SLOGAN}</div><div><div class=q><h1>{title}</h1><p>{body}
            <div class=z>Offer {n % 5}</div><p>{licence}</div>
            <div><div><p>Reader {n}: {generate_text(-n - 1, 4)}</div><div><p>{generate_text(n + 99, 4)}</div></div>
            <p>Tip {n % 4}</div>"""

    pages_df = pages(spark, [(n, "http://a.example", make_page(n)) for n in range(30)])
    actual = [text for _, text in rows(extract_main_text(pages_df), "page_id", "text")]
    assert actual == ["\n".join(make_article_lines(min(n, 25))) for n in range(30)]


def test_falls_back_to_markup_without_frequency_data(spark):
    semantic_html = f"""<html><head><title>Tab</title><script>var p = "</p>";</script></head>
        <body class="has-sidebar"><form><header>Site</header><nav>Home</nav>
        <div class="cookieNotice">Accept?</div>
        <article class="post has-ads"><header><h1>Title</h1><p>By someone</p></header>
          <p>Fish &amp; <b>chips</b>,\n  caf&eacute;&#33;<br>Next<p style="display: none">Unseen
          <div class="ad-slot">Buy</div><p>{generate_text(1, 3)}<!-- note --></p>
          <section id="comments"><article>First!</article></section>
        </article><article>Teaser</article><aside>More</aside><footer>©</footer></form>"""
    plain_html = "<div><a href=/>Home</a> | <a href=/a>About</a></div><table><tr><td>A<td>B</table>"
    titled_html = f"<div><div><h1>Title</h1><p>{generate_text(2, 3)}</div><div><p>Nice post!</div></div>"
    assert extract_texts(spark, semantic_html, plain_html, titled_html) == [
        f"Title\nFish & chips, café!\nNext\n{generate_text(1, 3)}",
        "A\nB",
        f"Title\n{generate_text(2, 3)}",
    ]


def test_handles_null_malformed_deeply_nested_and_long_pages(spark):
    nested_html = "<div><b>" * 20_000 + "bottom"
    long_html = "<p>line" * 100_000
    actual = extract_texts(
        spark,
        None,
        "",
        "no markup",
        "</i>a < b<![x]]><p>c<a href='",
        nested_html,
        long_html,
    )
    assert actual == [
        "",
        "",
        "no markup",
        "a < b\nc",
        "bottom",
        "\n".join(["line"] * 100_000),
    ]


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <div> </div> <b> <svg> <td> </html> < & x".split()
        )
    )
)
def test_arbitrary_markup_parses_to_consistent_tree(fragments):
    page = parse_page("".join(fragments))
    assert page.elements[0].chars == sum(len(block.text) for block in page.blocks)


def test_handles_duplicate_rows_clashing_columns_and_empty_input(spark):
    pages_df = pages(spark, [(None, "http://a.example", "<p>é🚧")] * 2)
    result_df = extract_main_text(
        with_clashing_columns(pages_df, "text", "page", "subtrees")
    )
    assert rows(result_df, "text", "n_chars") == [("é🚧", 2)] * 2
    assert_clashing_columns_preserved(result_df)
    assert rows(extract_main_text(pages(spark, []))) == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_query_extracts_exact_article_text(spark, test_data, scale):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    data_dir = str(test_data / scale)
    page_rows = rows(corpus.pages(spark, data_dir), "page_id", "html")
    actual = rows(queries.page_main_texts(spark, data_dir), "page_id", "text")
    assert actual == [
        (page_id, extract_article_text(page)) for page_id, page in page_rows
    ]
