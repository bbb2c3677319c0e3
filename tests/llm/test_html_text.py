import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quaymart.llm.html_text import extract_text, extract_main_text
from tests.llm.corpora import documents, generate_prose, with_conflicting_columns

ONE = generate_prose(1, 60)
TWO = generate_prose(2, 45)
THREE = generate_prose(3, 70)
ASIDE = generate_prose(4, 25)
REMARK = generate_prose(5, 30)
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>' for name in generate_prose(6, 12).split()
    )
    + "</ul>"
)
BODY = f"<h1>Title</h1><p>{ONE}<p>{TWO}</p><h2>Part</h2><p>{THREE}</p>"
TEXT = f"Title {ONE} {TWO} Part {THREE}"
COMMENTS_HTML = f"<div><b>Someone</b><p>{REMARK}</p></div>"
LAYOUTS = {
    "sectioning tags": f"<header><p>{ASIDE}</header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<section>{COMMENTS_HTML * 12}</section></main><aside><p>{ASIDE}</aside><footer><p>{ASIDE}</footer>",
    "named divisions": f'<div class="cookie-notice"><p>{ASIDE}</div><div id="topNav">{MENU}</div>'
    f'<div class="post">{BODY}</div><div id="comments">{COMMENTS_HTML * 40}</div><div class="sidebar"><p>{ASIDE}</div>',
    "meaningless names": f'<div class="x1">{MENU}</div><div class="x2"><p>{ASIDE}</div><div class="x3">{BODY}</div>'
    f'<div class="x4">{COMMENTS_HTML * 5}</div><div class="x5">{ASIDE}</div>',
    "no names": f"<div>{MENU}</div><div><div>{BODY}</div><div><h3>Also</h3><p>{ASIDE}</div></div><div>{ASIDE}</div>",
    "no wrapper": f"{MENU}{BODY}<div>Printed with care</div>",
    "a table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>{ASIDE}</table>",
    "a form around all": f"<form><nav>{MENU}</nav><div>{BODY}</div><footer>{ASIDE}</footer></form>",
    "a misleading wrapper": f'<div class="with-sidebar"><div>{BODY}</div><aside>{ASIDE}</aside></div><div>Go up</div>',
    "furniture inside": f'<article><header><h1>Title</h1></header><p>{ONE}</p><div class="ad"><p>{ASIDE}</div><p>{TWO}'
    f"<form><p>{ASIDE}<button>Send</button></form><h2>Part</h2><script>document.write('<p>no</p>')</script>"
    f"<p hidden>{ASIDE}</p><p>{THREE}</p>{MENU}<section class='comments'>{COMMENTS_HTML * 9}</section></article>",
    "a wrapper per paragraph": f"{MENU}<div><h1>Title</h1><div><p>{ONE}</div><div><p>{TWO}</div><h2>Part</h2>"
    f"<div><p>{THREE}</div></div><div>{ASIDE}</div>",
    "uneven sections": f"{MENU}<div><section><h1>Title</h1><p>{ONE}</section><section><p>{TWO}<h2>Part</h2><p>{THREE}"
    f"</section></div><div><p>{ASIDE}</div>",
    "a lead above the body": f'{MENU}<div><h1>Title</h1><p class="x1">{ONE}</p><div><p>{TWO}<h2>Part</h2><p>{THREE}'
    f"</div><div>{COMMENTS_HTML * 3}</div></div>",
    "unnamed inserts": f'<article><h1>Title</h1><div class="x1"><p>{ONE}</div><p>{TWO}</p><div class="x2">{ASIDE}</div>'
    f"<h2>Part</h2><p>{THREE}</p><div><h3>Readers say</h3>{COMMENTS_HTML * 4}</div></article>",
    "line breaks": f"{MENU}<h1>Title</h1><div>{ONE}<br><br>{TWO}<br>Part<br>{THREE}</div><p>{ASIDE}</p>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_text(
            f"<html><head><title>No</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
        )
        == TEXT
    )


def test_preserves_text_in_lists_tables_quotes_and_inline_links():
    page = (
        f"<div><p>{ONE} <a href=x>a link</a>, <b>bo</b>ld &amp;amp; &#233;&lt;p&gt;\n\t end<ul><li>first<li>second</ul>"
        f"<table><tr><th>a<td>1</table><blockquote>Quoted.</blockquote><pre> x\n  y </pre><!-- no --><p>{TWO}</div>"
    )
    assert (
        extract_text(page)
        == f"{ONE} a link, bold &amp; é<p> end first second a 1 Quoted. x y {TWO}"
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_text(
            f'<nav>{MENU}</nav><div class="ad">{ASIDE}</div><article></article><footer>{ASIDE}'
        )
        == ""
    )


def test_extracts_exact_article_text_from_sample_pages(sample_data):
    for page in pq.read_table(sample_data / "sf0.1" / "pages.parquet")[
        "html"
    ].to_pylist():
        article = page.partition("<article>")[2].partition("</article>")[0]
        assert extract_text(page) == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


# Synthetic fragments for generating intentionally malformed HTML.
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <a/> <article> </b> <![x <!-- <script> < & &# text. \0".split()


@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, "<a href=x>", "9" * 5000])))
@settings(deadline=None, max_examples=300)
def test_malformed_html_does_not_raise(fragments):
    text = extract_text("".join(fragments))
    assert text == text.strip()


def test_handles_null_empty_deeply_nested_and_long_pages(spark):
    expected_by_html = {
        None: "",
        "": "",
        "plain words": "plain words",
        "<div>" * 20_000 + ONE: ONE,
    }
    expected_by_html[f"<p>{ONE}" * 5000] = " ".join([ONE] * 5000)
    pages_df = with_conflicting_columns(
        documents(spark, [(page,) for page in expected_by_html] * 2, "html string")
    )
    assert (
        dict(pages_df.select("html", extract_main_text(col("html"))).collect())
        == expected_by_html
    )
    assert pages_df.limit(0).select(extract_main_text(col("html"))).collect() == []
