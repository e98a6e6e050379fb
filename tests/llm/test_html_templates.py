"""Tests for main text extraction from HTML. All sites and pages are synthetic."""

import html
import re

import pytest

from hazecast.llm import queries
from hazecast.llm.html_templates import (
    hash_class_orders,
    infer_templates,
    extract_main_text,
    select_main_text,
)
from hazecast.llm.html_tokens import tokenize
from tests.llm.building import (
    make_dataframe,
    prose,
    stored,
    collect_sorted_tuples,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def article(page_id: int) -> list[str]:
    return [
        prose(100 * page_id + block_index, 40 if block_index else 5)
        for block_index in range(3 + page_id % 3)
    ]


def make_non_semantic_page(page_id: int) -> str:
    """Build a page with no semantic markup, so only the site template can separate content from boilerplate."""
    title, *paragraphs = article(page_id)
    return f"""<div class=a>{prose(-1, 150)}</div><div class=b><p>Today: {prose(-10 - page_id, 4)}</p></div>
        <div class="c post-{page_id}"><h2>{title}</h2><div class=d>Print this page</div>
        {"".join(f"<p>{text}" for text in paragraphs)}<p>Thanks for reading</p></div>
        <div class=e><p>{prose(-2, 50)}</p><p>Page {page_id}</p></div>"""


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "plain &amp;amp; <i>sim</i>ple&nbsp;&#x1F600; a < b",
            "plain &amp; simple 😀 a < b",
        ),
        ("<p><b>one<br>line<p> two\n\t2 </p></span></div>", "one line\n\ntwo 2"),
        ("<ul><li>3<li>4</ul>5<hr>6", "3\n\n4\n\n5\n\n6"),
        ('<title>t</title><SCRIPT>x="</p>"</SCRIPT ><style>p{}</style>yes', "yes"),
        ('<!-- <p>no --><p title="a>b">yes<img alt="', "yes"),
        ("<p>kept<svg/> too<script>never closed", "kept too"),
        (
            "<header>site</header><p><a href=/>home</a><p>a<p><a href=/>b</a><p>c<footer>end</footer>",
            "a\n\nb\n\nc",
        ),
        (
            "<div class=has-sidebar><p>a</p><p hidden>b<div id=cookieNotice>c</div><form>d</form></div>",
            "a",
        ),
        (
            """intro<article><header><h1>title</h1></header><p>the body<div class="ad top">buy</div><aside>see</aside>
            <section id=comments><article>a long reader comment</article></section></article>
            <article>teaser</article>""",
            "title\n\nthe body",
        ),
    ],
)
def test_selects_main_text_without_template(page, expected):
    assert select_main_text(tokenize(page), set(), set()) == expected


@pytest.mark.parametrize(
    "junk", ["<div>", "</div>", "<a x='", "<!--", "<script ", "<", "<p a=b "]
)
def test_parses_large_malformed_html_in_linear_time(junk):
    assert select_main_text(
        tokenize("<p>start</p>" + junk * 100_000), set(), set()
    ).startswith("start")


@pytest.mark.parametrize(
    ("roles", "valid"),
    [
        ([10, 20, 21, 20, 21, 11, 99, 12], {1, 2}),
        ([10, 20, 21, 21, 20, 11, 12], {1}),
        ([10, 20, 11, 21, 12], {1}),
    ],
    ids=["nested", "unordered", "crossing"],
)
def test_valid_classes_are_ordered_and_nested(roles, valid):
    order_hashes = hash_class_orders(roles, {10: 1, 11: 1, 12: 1, 20: 2, 21: 2})
    assert {
        class_id
        for class_id, order_hash in order_hashes.items()
        if order_hash is not None
    } == valid


def test_template_removes_boilerplate_from_non_semantic_pages(spark, everything_hot):
    rows = [
        (page_id, f"https://Site.example/{page_id}", make_non_semantic_page(page_id))
        for page_id in range(12)
    ]
    templates = infer_templates(make_dataframe(spark, PAGE_SCHEMA, rows))
    rows += [
        (50, "http://site.example/new", make_non_semantic_page(50)),
        (51, "http://other.example/", make_non_semantic_page(51)),
    ]
    *known_host_rows, (_, _, unknown_host_text) = collect_sorted_tuples(
        extract_main_text(make_dataframe(spark, PAGE_SCHEMA, rows), templates)
    )
    assert known_host_rows == [
        (page_id, url, "\n\n".join(article(page_id))) for page_id, url, _ in rows[:-1]
    ]
    assert (
        "Print this page" in unknown_host_text and article(51)[1] in unknown_host_text
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    blocks = article(1)
    body = f"<h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}"
    cases = [
        ((None, "http://a.example/", "<p>no id"), "no id"),
        ((1, None, body), "\n\n".join(blocks)),
        ((2, "http://a.example/", None), ""),
        ((3, "not a url", ""), ""),
        *[((4, "http://copies.example/", body), "\n\n".join(blocks))] * 10,
        *(
            (
                (5, f"http://b.example/{n}", f"<div class=ad>{n}</div>{body}"),
                "\n\n".join(blocks),
            )
            for n in range(10)
        ),
        (
            (6, "http://a.example/", "<p>again and again" * 100_000),
            "\n\n".join(["again and again"] * 100_000),
        ),
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, PAGE_SCHEMA, [row for row, _ in cases]),
        "host",
        "text",
        "fixed",
        "roles",
    )
    assert collect_sorted_tuples(extract_main_text(pages_df)) == [
        (page_id, url, text) for (page_id, url, _), text in cases
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_main_texts_query_extracts_article_from_every_page(spark, medium_data):
    def build_expected_row(page: dict) -> tuple:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        text = "\n\n".join(filter(None, texts))
        return page["page_id"], page["url"], text, len(text)

    result_df = queries.main_texts(spark, medium_data)
    assert result_df.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    assert collect_sorted_tuples(result_df) == list(
        map(build_expected_row, stored(medium_data, "pages"))
    )
