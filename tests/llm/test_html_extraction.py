"""Tests for text block parsing, block classification and page extraction. Pages are synthetic."""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rosterlake.llm import queries
from rosterlake.llm.decision_tree import Split, fit_tree
from rosterlake.llm.html_blocks import extract_text_blocks
from rosterlake.llm.html_extraction import (
    load_example_blocks,
    extract_main_text,
    train_block_tree,
)
from tests.llm.corpus import (
    preserves_conflicting_columns,
    prose,
    stored_rows,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

PAGE_SCHEMA = "page_id bigint, html string"
ARTICLE_LINES = [
    "A title of words",
    prose(1, 60),
    "Just this.",
    "A subheading",
    prose(2, 25),
]
ARTICLE_HTML = "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><p>{}</p>".format(*ARTICLE_LINES)
MENU_HTML = "<ul>" + "<li><a href='/x'>Section name</a>" * 4 + "</ul>"
BOILERPLATE_HTML = f"<p>{prose(3, 70)}</p>"
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}<aside>{BOILERPLATE_HTML}</aside>"
    f"<form><label>Mail</label></form></article><section id=comments><article>{BOILERPLATE_HTML}</article>"
    f"</section></main><footer>{BOILERPLATE_HTML}</footer>",
    f"<body class='sidebar-left'><div class='cookieBanner'>{BOILERPLATE_HTML}</div><div class='has-sidebar'>"
    f"<div class='post-body'>{ARTICLE_HTML}<div class='ad ad-wide'>Buy now</div></div>"
    f"<div class='comment'><div class='content'>{BOILERPLATE_HTML}</div></div></div><div>{BOILERPLATE_HTML}</div>",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>All rights reserved.</div>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Home</a> | <a href=/a>About</a></table>",
    f"<form id=page><div class=menu>{MENU_HTML}</div><article>{ARTICLE_HTML}</article></form>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(load_example_blocks(spark))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a<b>b</b> \n c &amp;lt; &#233;&nbsp;d", ["ab c &lt; é d"]),
        ("<p>a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ('<P title="a > b">1 < 2</P></span></div>3', ["1 < 2", "3"]),
        ("<p hidden>a<p style='display: none'>b<p>c<button>d</button><svg/>e", ["ce"]),
        ("a<script>never closed", ["a"]),
        ("a<div class='never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(8),
)
def test_extracts_text_blocks(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


def test_computes_block_features():
    (block,) = extract_text_blocks("<article><p>abc <a href=x>d</a>")
    assert block == ("abc d", 2, 0.25, 0, 1, 1, 0)


@given(
    st.lists(
        st.sampled_from([*"<>/='\"& a", *"<p <li> </p> <!-- <br> <td> <tr>".split()])
    )
)
def test_blocks_are_non_empty_and_whitespace_normalized(fragments):
    assert all(
        b.text == " ".join(b.text.split()) != ""
        for b in extract_text_blocks("".join(fragments))
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<b></p>", "<a b='", "<", "<!--", "<script ", "&"]
)
def test_parser_terminates_on_pathological_markup(unit):
    assert extract_text_blocks("a " + unit * 100_000)[0].text.startswith("a")


def test_fit_tree_finds_expected_splits():
    features = {
        "x": np.array([0, 0, 1, 1, 1, 1.0]),
        "y": np.array([0, 9, 0, 2, 4, 9.0]),
    }
    labels = np.array([False, False, False, True, True, True])
    assert fit_tree(features, labels, 3, 1) == Split(
        "x", 0.5, False, Split("y", 1, False, True)
    )


def test_generalizes_to_unseen_layouts(spark, tree):
    extracted_df = extract_main_text(
        spark.createDataFrame(enumerate(LAYOUTS), PAGE_SCHEMA), tree
    )
    assert [row.text.split("\n") for row in extracted_df.collect()] == [
        ARTICLE_LINES
    ] * len(LAYOUTS)


def test_handles_long_pages_and_edge_cases(spark, tree):
    long_page_lines = [prose(n, 20) for n in range(30_000)]
    expected_by_html = {None: "", "": "", MENU_HTML: "", "Bare text": "Bare text"}
    expected_by_html["<p>" + "<p>".join(long_page_lines)] = "\n".join(long_page_lines)
    pages_df = spark.createDataFrame(
        [(None, html) for html in [*expected_by_html, "Bare text"]], PAGE_SCHEMA
    )
    rows = extract_main_text(
        add_conflicting_columns(pages_df, "text", "blocks"), tree
    ).collect()
    assert [row.text for row in rows] == [
        *expected_by_html.values(),
        "Bare text",
    ] and preserves_conflicting_columns(rows)


def test_handles_empty_tables(spark, tree):
    assert (
        extract_main_text(spark.createDataFrame([], PAGE_SCHEMA), tree).collect() == []
    )
    assert train_block_tree(load_example_blocks(spark).limit(0)) is True


def test_page_texts_extracts_articles_without_shuffle(spark, medium_dir):
    expected = []
    for page_id, url, html in stored_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        fragments = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", html)[1]
        )
        text = "\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )
        expected.append((page_id, url, text, len(text)))
    report_df = queries.page_texts(spark, medium_dir)
    assert to_multiset(report_df) == to_multiset(expected)
    assert "Exchange" not in get_physical_plan(report_df)
