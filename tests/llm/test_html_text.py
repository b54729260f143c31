"""All HTML pages in these tests are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from curbstar.llm import queries
from curbstar.llm.html_text import extract_main_text, main_text
from tests.llm.support import sample_folder, sample_rows, with_clashing_columns
from tests.support import to_multiset, create_dataframe

FIRST_PARAGRAPH = (
    "The council met on Monday, and after a long debate, it voted to close the old bridge to cars. "
    * 3
    + "So."
)
SECOND_PARAGRAPH = (
    "Residents, who had asked for this since spring, welcomed the vote; traders, however, did not. "
    * 3
    + "Ah."
)
ARTICLE_HTML = f"<h1>Bridge closed</h1><p>{FIRST_PARAGRAPH}</p><h2>Reactions</h2><p>{SECOND_PARAGRAPH}</p><ul><li>One<li>Two</ul><p>End</p>"
ARTICLE_TEXT = "\n\n".join(
    [
        "Bridge closed",
        FIRST_PARAGRAPH,
        "Reactions",
        SECOND_PARAGRAPH,
        "One",
        "Two",
        "End",
    ]
)
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/'>Another story that you might like, in full.</a></li>" * 20
    + "</ul>"
)
COMMENTS_HTML = f"<div><p>{SECOND_PARAGRAPH} I disagree, strongly.</p></div>" * 10
FRAGMENTS = "<p> </p> <li> <td> <a> </a> <div> </div> </body> <script> <!-- <![ < > &# ; x".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside><p>{FIRST_PARAGRAPH}</p></aside><footer><p>All rights reserved.</p></footer>",
    "meaningless names": f"<div class=a>Site, the best.</div><div class=b><div class=c>{LINKS_HTML}</div>"
    f"<div class=d>{ARTICLE_HTML}</div><div class=e><p>Buy now, pay later.</p></div></div><div class=f><p>Imprint.</p></div>",
    "no names": f"<div><div>{ARTICLE_HTML}</div></div><div>{LINKS_HTML}</div><div><p>Imprint, contact.</p></div>Stray words.",
    "table": f"<table><tr><td class=a>{LINKS_HTML}<td class=b>{ARTICLE_HTML}<td class=c><p>Weather: fine.</p></table>",
    "long comments": f"<div class=post>{ARTICLE_HTML}</div><div id=comments><h3>10 comments</h3>{COMMENTS_HTML}</div>",
    "unnamed comments": f"<div class=a><div class=b>{ARTICLE_HTML}</div><div class=c>{COMMENTS_HTML}</div></div>",
    "unnamed long notice": f"<div class=a><p>{FIRST_PARAGRAPH}</p></div><div class=b>{ARTICLE_HTML}</div>",
    "teasers as articles": f"<div class=a>{ARTICLE_HTML}</div><div>{'<article><p>Read on, now.</p></article>' * 9}</div>",
    "furniture inside": f"<article><div class='ad-slot'>Buy, buy.</div>{ARTICLE_HTML}<div class=shareBar>Share it.</div>"
    f"<form><p>Sign up, now.</p></form><section class=comment-list>{COMMENTS_HTML}</section></article>",
    "wrapped": f"<form><div class='page has-sidebar'><div>{ARTICLE_HTML}</div><div class=sidebar>{FIRST_PARAGRAPH}</div></div></form>",
    "unseen": f"<div>{ARTICLE_HTML}<p hidden>a</p><p style='display: none'>b</p><script>'</p>c'</script><!-- d --></div>",
    "sections": "<article>"
    + ARTICLE_HTML.replace("<h1>", "<header><h1>").replace(
        "</h1>", "</h1></header><section>"
    ),
    "anchored sections": "<div><section id=one>"
    + ARTICLE_HTML.replace("<ul>", "</section><section id=two><ul>"),
    "bare": f"<title>Site</title>{ARTICLE_HTML}<div><p>Imprint, contact.</p></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("around", ["{}", "<div class=page>{}</div>"])
@pytest.mark.parametrize(
    "box", ["<div class={}>{}</div>", "<div class={}><div class=inner>{}</div></div>"]
)
@pytest.mark.parametrize("title", [[], ["Bridge closed"]])
@pytest.mark.parametrize(("opening", "further"), [(1, 1), (2, 2), (1, 12), (12, 1)])
def test_extracts_full_article_split_across_sibling_containers(
    around, box, title, opening, further
):
    intro = (
        "".join(f"<h1>{line}</h1>" for line in title)
        + f"<p>{FIRST_PARAGRAPH}</p>" * opening
    )
    body = (
        "<h2>Reactions</h2>"
        + f"<p>{SECOND_PARAGRAPH}</p>" * further
        + "<ul><li>One<li>Two</ul>"
    )
    parts = {
        "intro": intro,
        "a": "<p>Buy now, pay later.</p>",
        "body": body,
        "b": LINKS_HTML,
    }
    page = around.format("".join(box.format(*part) for part in parts.items()))
    assert main_text(page).split("\n\n") == [
        *title,
        *[FIRST_PARAGRAPH] * opening,
        "Reactions",
        *[SECOND_PARAGRAPH] * further,
        "One",
        "Two",
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a&amp;b &lt;i&gt;\n\t&#233;&nbsp;c<b>d</b><br>e </p>", "a&b <i> é cd e"),
        ("<div>one<br> <br>two<br>more</div>", "one\n\ntwo more"),
        ("<p>one<p><b>two<p>three</i></div>", "one\n\ntwo\n\nthree"),
        ("<p>Some words and <a href='/'>a link</a>.</p>", "Some words and a link."),
        ("<p>cut off</p><p cla", "cut off"),
        ("<p>cut off</", "cut off"),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<![odd]><p>text</p>", "text"),
        ("<nav>Home</nav><footer>Imprint.</footer>", ""),
    ],
)
def test_decodes_entities_and_tolerates_malformed_html(page, text):
    assert main_text(page) == text


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_parser_handles_arbitrary_markup(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_extracts_exact_article_text_from_sample_pages(spark):
    def build_expected_row(page):
        article_match = re.search(
            "<article>(.*?)(</article>|$)",
            re.sub("<[^>]*$", "", page["html"]),
            re.DOTALL,
        )
        blocks = re.split("</?(?:p|h1)>", article_match[1]) if article_match else []
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        return page["page_id"], page["url"], text, len(text)

    assert to_multiset(queries.page_texts(spark, sample_folder())) == Counter(
        map(build_expected_row, sample_rows("pages"))
    )


def test_extract_main_text_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (None, "<p>a"),
        (3, "<div>" * 20_000 + "deep"),
        (4, "<p>x." * 50_000),
    ]
    pages_df = with_clashing_columns(
        create_dataframe(spark, rows, "page_id bigint, html string")
    ).withColumn("text", lit(0))
    result_df = extract_main_text(pages_df)
    assert result_df.columns == pages_df.columns
    expected = [
        (1, ""),
        (2, ""),
        (None, "a"),
        (None, "a"),
        (3, "deep"),
        (4, "\n\n".join(["x."] * 50_000)),
    ]
    assert to_multiset(result_df, "page_id", "text") == Counter(expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
