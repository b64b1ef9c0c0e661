"""Tests for HTML main-text extraction, using one synthetic article in many page layouts."""

import random
from html import escape

import numpy as np
import pytest

from tests.helpers import create_df, collect_sorted_rows
from tonegauge.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    main_text,
)

LONG_SENTENCE = "The river rose slowly through the night, and the town woke to water in every street. "
BLOCKS = [
    "A flood",
    LONG_SENTENCE + "Fish & chips <3",
    "Short.",
    LONG_SENTENCE + "See the map now.",
    "The end.",
]
TITLE = "<h1>A flood</h1>"
OPENING = f"<p>{LONG_SENTENCE}\n  Fish &amp; <b>chi</b>ps&nbsp;&lt;3<p>Short.</p>"
CLOSING = f'<p>{LONG_SENTENCE}See <a href="/m">the map</a> now.<br>The end.</p>'
ARTICLE = TITLE + OPENING + CLOSING
LINKS = "<ul>" + '<li><a href="/x">Another section</a>' * 6 + "</ul>"
COMMENT_TEXT = (
    "I have lived here for years and never saw anything like it, what a night that was."
)
COMMENTS = f'<div><a href="/u">reader</a><p>{COMMENT_TEXT}</p></div>' * 4
HEAD = '<!DOCTYPE html><head><title>Site</title><script>a="</p>"</script><style>p{}</style></head>'

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>
        <header>{TITLE}</header>{OPENING}<aside>{COMMENT_TEXT}</aside>
        <div class="ad-slot">{COMMENT_TEXT}</div>{CLOSING}
        <form><label>Mail</label><input></form><section id="comments">{COMMENTS}</section>
        </article></main><footer>{COMMENT_TEXT}</footer>""",
    "named divs": f"""<div class="page has-sidebar"><div class="cookieNotice">{COMMENT_TEXT}</div>
        <div id="menu">{LINKS}</div><div class="post">{ARTICLE}</div>
        <div class="sidebar">{COMMENT_TEXT * 9}</div><div class="comment-list">{COMMENTS}</div></div>""",
    "unnamed divs": f"""<div><div>{LINKS}</div><div>{ARTICLE}</div><div>{COMMENTS}</div>
        <div>{LINKS}<div>All rights reserved.</div></div></div>""",
    "meaningless names": f"""<div class="x1">{LINKS}</div><div class="x2">{TITLE}<div class="x3">
        {OPENING}{CLOSING}</div></div><div class="x4">{COMMENTS}</div>""",
    "divs as paragraphs": f"""<div>{LINKS}</div>
        <div>{"".join(f"<div>{escape(block)}</div>" for block in BLOCKS)}</div>{LINKS}""",
    "longer unnamed comments": f"<div>{ARTICLE}</div><div>{f'<p>{COMMENT_TEXT}' * 4}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{LINKS}<tr><td>All rights reserved.</table>",
    "flat": f"{LINKS}{ARTICLE}{LINKS}<div>All rights reserved.</div>",
    "in parts": f"""{LINKS}<div>{TITLE}<div class="part">{OPENING}</div><div>{LINKS}</div>
        <div class="part">{CLOSING}</div></div><p hidden>{COMMENT_TEXT}</p>""",
    "within a form": f"<form><div>{LINKS}</div><div>{ARTICLE}</div><div>{LINKS}</div></form>",
    "misleading names": f"""<div class="comments-open"><div class="social-news">{ARTICLE}</div>
        <aside>{COMMENT_TEXT * 9}</aside></div>""",
    "unclosed": f"<nav>{LINKS}</nav><!-- {COMMENT_TEXT} --><article><i>{ARTICLE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(f"<html>{HEAD}<body>{LAYOUTS[layout]}").split("\n") == BLOCKS


def test_preserves_lists_tables_and_blockquotes_in_article():
    extra_html = (
        "<h2>More</h2><ul><li>one<li>two</ul><table><tr><td>a<td>b</table><blockquote>q"
    )
    page = f"<div>{LINKS}</div><div>{ARTICLE}{extra_html}</div><div>{LINKS}</div>"
    assert main_text(page).split("\n") == [*BLOCKS, "More", "one", "two", "a", "b", "q"]


def test_smoothing_keeps_short_line_and_clustering_drops_boilerplate():
    smoothed = gaussian_smooth(np.array([0, 0, 0, 5, 5, 1, 5, 5, 0, 0, 0, 2, 0.0]), 1.0)
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        3,
        4,
        5,
        6,
        7,
    ]


def test_handles_malformed_html():
    # Fuzz the extractor with deliberately malformed pages.
    fragments = "< > </ <p> </p> <a <li> <td> <svg> <![ <!-- <? & &#x; text </div> <nav> <h1>".split()
    fragments += [
        '<a href="x">',
        '<div class="">',
        '<b class="ad">',
        "<br/>",
        "<button>",
        " ",
    ]
    fragments.append(f"&#{'9' * 5000};")
    rng = random.Random(1)
    for _ in range(3000):
        text = main_text("".join(rng.choices(fragments, k=rng.randrange(15))))
        assert text == text.strip() and "\n\n" not in text
    assert main_text("<div>" * 20_000 + "deep") == "deep"


def test_extraction_preserves_all_rows_without_truncating_text(spark):
    pages = [(1, None), (2, ""), (3, LINKS), (None, "plain"), *[(4, ARTICLE)] * 2]
    pages.append((5, OPENING * 3000))
    pages_df = create_df(spark, pages, "page_id bigint, html string").selectExpr(
        "*", "7 AS text"
    )
    assert collect_sorted_rows(extract_main_text(pages_df)) == [
        (None, "plain"),
        *((page_id, "") for page_id in (1, 2, 3)),
        *[(4, "\n".join(BLOCKS))] * 2,
        (5, "\n".join(BLOCKS[1:3] * 3000)),
    ]
