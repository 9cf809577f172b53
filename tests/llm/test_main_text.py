"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import html
import itertools
import random
import re

import pyarrow as pa
import pytest

from millwright.llm import queries
from millwright.llm.frames import read_table
from millwright.llm.main_text import (
    INITIAL_WEIGHTS,
    extract_main_text,
    extract_page_text,
    find_min_cut_source_side,
    train_block_classifier,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import create_test_df, read_sample_rows

FIRST_PARAGRAPH = "The river rose by two metres overnight, and by morning the lower town had been cleared by volunteers."
LAST_PARAGRAPH = "Engineers expect the bridge to open again next week, once its piers have been inspected by divers."
ARTICLE_HTML = (
    f"<h1>Flood &amp; after</h1><p>{FIRST_PARAGRAPH}<p>Nobody\n was <b>hu</b>rt.</p>"
    f"<p>See <a href='/m'>the map</a> here.</p><p>{LAST_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Flood & after\n{FIRST_PARAGRAPH}\nNobody was hurt.\nSee the map here.\n{LAST_PARAGRAPH}"
MENU_HTML = (
    "<ul>"
    + "".join(
        f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "World", "Sport")
    )
    + "</ul>"
)
COMMENT_HTML = "<p>I have lived in this town for forty years and have never seen the water come up as fast as this.</p>"
AD_HTML = "<div class='ad-slot'><p>Buy the finest boots in the whole valley today, and get a second pair free.</p></div>"

LAYOUTS = {
    "semantic": f"<header><h1>Daily</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id='comments'><article>{COMMENT_HTML}</article></section></main><aside>{COMMENT_HTML}</aside><footer>Bye.</footer>",
    "named": f"<div class='page has-sidebar'><div id='topMenu'>{MENU_HTML}</div><div class='post'>{ARTICLE_HTML}</div>"
    f"<div class='comment-list'>{COMMENT_HTML}</div></div><div class='cookie-notice'><p>We store things.</p></div>",
    "unnamed": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>{MENU_HTML}<p>© Daily. All rights reserved.</p></div>",
    "unnamed comments": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{f'<div>{COMMENT_HTML}</div>' * 9}</div>",
    "sections": f"<div>{ARTICLE_HTML.replace('</h1>', '</h1><section>').replace('<p>See', '</section><section><p>See')}</div>"
    f"<div>{COMMENT_HTML}</div>",
    "tagged": f"<article class='tag-social'>{ARTICLE_HTML}</article><div class='comments'>{COMMENT_HTML * 9}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Log in</table>",
    "one form": f"<form>{MENU_HTML}<div>{ARTICLE_HTML}</div><select><option>Choose a region.</select></form>",
    "interrupted": f"<article>{ARTICLE_HTML.replace('<p>See', AD_HTML + '<p>See')}{MENU_HTML}<form><p>Your name.</form></article>",
    "article header": f"<article>{ARTICLE_HTML.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}</article>",
    "unseen": f"<title>Daily</title><style>p {{}}</style><script>x = '</p><p>no'</script><!-- <p>no</p> --></div>"
    f"<article><![if x]>{ARTICLE_HTML}<p hidden>{FIRST_PARAGRAPH}</p><div style='display: none'>{COMMENT_HTML}</div>",
}


def create_pages_df(spark, rows):
    return create_test_df(
        spark,
        rows,
        page_id=pa.int64(),
        url=pa.string(),
        html=pa.string(),
        text=pa.string(),
    )


@pytest.fixture(scope="module")
def trained(spark, sample):
    return train_block_classifier(read_table(spark, sample, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(trained, layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT
    assert (
        trained != INITIAL_WEIGHTS
        and extract_page_text(LAYOUTS[layout], trained) == ARTICLE_TEXT
    )


def test_min_cut_minimizes_cost_and_breaks_ties_by_smallest_source_side():
    rng = random.Random(1)
    for _ in range(400):
        terminals = [rng.randint(-6, 6) for _ in range(7)]
        edges = [
            (*rng.sample(range(7), 2), rng.randint(0, 4))
            for _ in range(rng.randrange(14))
        ]

        def compute_cut_cost(source_side):
            terminal_cost = sum(
                abs(value)
                for node, value in enumerate(terminals)
                if (value > 0) != (node in source_side)
            )
            return terminal_cost + sum(
                capacity
                for u, v, capacity in edges
                if (u in source_side) != (v in source_side)
            )

        candidate_cuts = [
            set(nodes)
            for size in range(8)
            for nodes in itertools.combinations(range(7), size)
        ]
        assert find_min_cut_source_side(terminals, edges) == min(
            candidate_cuts, key=compute_cut_cost
        )


def test_page_texts_match_reference_on_sample(spark, sample):
    expected = []
    for page_id, url, page_html in read_sample_rows(
        sample, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, sample), expected)


def test_fuzzed_html_does_not_raise():
    rng = random.Random(2)
    tags = "p li td tr div a b select script form main svg html body".split()
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    fragments += [FIRST_PARAGRAPH, "<", "<![", "&#99999999;", "<b hidden>"]
    for _ in range(3000):
        extract_page_text("".join(rng.choices(fragments, k=rng.randrange(25))))


def test_handles_edge_case_pages(spark):
    text_by_html = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        "<article><p>😀 &#x1F600;": "😀 😀",
        "<div>" * 5000 + FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        "<article>"
        + f"<p>{FIRST_PARAGRAPH}" * 20_000: "\n".join([FIRST_PARAGRAPH] * 20_000),
    }
    rows = [
        (None if i % 2 else 1, None, page_html)
        for i, page_html in enumerate([*text_by_html, FIRST_PARAGRAPH])
    ]
    pages_df = create_pages_df(spark, rows)
    expected = [
        (page_id, url, text_by_html[page_html], len(text_by_html[page_html]))
        for page_id, url, page_html in rows
    ]
    assert_rows_equal(
        extract_main_text(pages_df, train_block_classifier(pages_df)), expected
    )


def test_handles_empty_input(spark):
    assert train_block_classifier(create_pages_df(spark, [])) == INITIAL_WEIGHTS
    assert_rows_equal(extract_main_text(create_pages_df(spark, [])), [])
