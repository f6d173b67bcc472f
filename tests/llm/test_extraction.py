"""Test main-text extraction on held-out and hand-written pages, and marginals against brute-force enumeration."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.example_pages import generate_example_pages
from cupel.llm.extraction import (
    default_content_model,
    extract_main_text,
    fit_content_model,
    extract_main_text_batch,
)
from cupel.llm.page_trees import parse_pages
from cupel.llm.tree_model import Potentials, Trees, compute_marginals
from cupel.sources.tables import create_local_df

LONG_PARAGRAPH = "The valley road was closed for most of the winter, and the village made do with what it had stored."
COMMENT_TEXT = (
    "I have lived there for thirty years and I can tell you that none of this is true at all. "
    * 4
)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
ARTICLE_HTML = f"<h1>Snow</h1><p>{LONG_PARAGRAPH}</p><p>It held.</p><h2>Thaw</h2><p>{LONG_PARAGRAPH} See <a href=/x>the map</a>.</p>"
ARTICLE_TEXT = f"Snow\n{LONG_PARAGRAPH}\nIt held.\nThaw\n{LONG_PARAGRAPH} See the map."

LAYOUTS = {
    "semantic": f"<header><h1><a href=/>Paper</a></h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><h2>Comments</h2><article><p>{COMMENT_TEXT}</p></article></section></main>"
    f"<aside><p>{LONG_PARAGRAPH}</p></aside><footer>All rights reserved</footer>",
    "named": f'<div class="cookie-bar">We use cookies. {LONG_PARAGRAPH}</div><div id=nav>{MENU_HTML}</div><div class=wrap>'
    f'<div class="post">{ARTICLE_HTML}</div><div class="commentList"><div><b>Ann</b><p>{COMMENT_TEXT}</p></div></div>'
    f'<div class="sidebar"><h3>About</h3><p>{LONG_PARAGRAPH}</p></div></div><div class=footer>Imprint</div>',
    "meaningless": f"<div class=a1>{MENU_HTML}</div><div class=b2><div class=c3>{ARTICLE_HTML}</div>"
    f"<div class=d4><h3>More</h3>{MENU_HTML}</div></div>"
    f"<div class=e5><div><div><a href=/u>Ann</a></div><p>{COMMENT_TEXT}</p></div></div><div>Imprint 2020</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><a href=/buy>Buy now</a><tr><td>Imprint 2020</table>",
    "cluttered": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>",
        '<div class="ad">Buy warm socks today</div><form>Sign up <input></form><h2>',
    )
    + f'<aside>{MENU_HTML}</aside><div class="comments"><p>{COMMENT_TEXT}</p></div></article>',
    "site_title": f"<div class=header><h1>The Valley Paper</h1></div><p class=notice>{LONG_PARAGRAPH}</p><div class=post>"
    + ARTICLE_HTML.replace("h1", "h2")
    + "<p class=sponsored>Buy warm socks today</p></div>",
    "sections": f"<nav>{MENU_HTML}</nav><article>"
    + ARTICLE_HTML.replace("<h2>", "<section><h3>").replace("</h2>", "</h3>"),
    "bare": ARTICLE_HTML,
}


def extract_text_blocks(page):
    return [text for text in parse_pages([page]).texts if text]


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    kinds = rng.integers(0, 3, 7)
    trees = Trees(
        parents, [np.array([1, 4, 6]), np.array([2, 3])], kinds, rng.normal(size=(7, 4))
    )
    potentials = Potentials(rng.normal(size=(4, 3)), rng.normal(size=(3, 3, 3)))
    nodes = np.arange(7)
    has_parent = parents != np.arange(7)
    expected = np.zeros((7, 3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        score = (trees.features @ potentials.nodes)[nodes, states].sum()
        score += potentials.edges[kinds, states[parents], states][has_parent].sum()
        expected[nodes, states[parents], states] += np.exp(score)
    expected /= expected[0].sum()
    states, edge_marginals = compute_marginals(trees, potentials)
    assert states == pytest.approx(expected.sum(axis=1))
    assert edge_marginals[has_parent] == pytest.approx(expected[has_parent])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(layout):
    assert extract_main_text_batch([LAYOUTS[layout]], default_content_model()) == [
        ARTICLE_TEXT
    ]


def test_fitted_model_extracts_text_from_held_out_pages(spark):
    model = fit_content_model(
        create_local_df(
            spark,
            [*generate_example_pages(500, 1), (None, None)],
            "html string, text string",
        )
    )
    pages, texts = zip(*generate_example_pages(200, 2), strict=True)
    actual, expected = (
        {
            (page_index, line)
            for page_index, text in enumerate(page_texts)
            for line in text.split("\n")
        }
        for page_texts in (extract_main_text_batch(pages, model), texts)
    )
    assert len(actual & expected) / len(actual | expected) > 0.95


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a&amp;b &lt;p&gt; &#x1F600;&nbsp;\n c<i>d</i>", ["a&b <p> 😀 cd"]),
        ("<P><b>a<br><p>b</b> c</P>d", ["a", "b c", "d"]),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            'a<span hidden>x</span><button>y</button><svg><text>z</text></svg>b<p style="display: none">w',
            ["ab"],
        ),
        ("a</div></p><script>never closed", ["a"]),
        (
            "&#" + "0" * 5_000 + "65;&#" + "9" * 5_000 + ";",
            ["A\N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=[
        "references",
        "unclosed",
        "no-text",
        "hidden",
        "stray-ends",
        "long-references",
    ],
)
def test_html_parsing_matches_browsers(page, expected):
    assert extract_text_blocks(page) == expected


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div> </div> <li> <td> <h1> <a </a> <svg> </svg> <!-- = " > < & x'.split()
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    assert (
        len(extract_main_text_batch(["".join(fragments)], default_content_model())) == 1
    )


def test_handles_edge_case_pages_and_tables(spark):
    long_page = "<article>" + f"<p>{LONG_PARAGRAPH}" * 5_000
    nested_page = "<div>" * 3_000 + f"<article>{ARTICLE_HTML}"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}</nav>"),
        (4, long_page),
        (5, nested_page),
        (None, ARTICLE_HTML),
        (None, ARTICLE_HTML),
    ]
    schema = "page_id int, html string, TEXT string, url string"
    pages_df = create_local_df(spark, [(*row, "mine", "mine") for row in rows], schema)
    extracted_df = extract_main_text(pages_df, default_content_model())
    assert extracted_df.columns == ["page_id", "html", "url", "text"]
    assert [row.text for row in extracted_df.collect()] == [
        "",
        "",
        "",
        "\n".join([LONG_PARAGRAPH] * 5_000),
        *[ARTICLE_TEXT] * 3,
    ]
    assert extract_main_text(pages_df.limit(0), default_content_model()).collect() == []
    assert extract_main_text_batch(
        [ARTICLE_HTML], fit_content_model(extracted_df.limit(0))
    ) == [""]
