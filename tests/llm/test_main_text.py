from __future__ import annotations

import pytest

from gridmetrics.llm.main_text import extract_main_text, main_text

# Made-up pages.
LONG = "A paragraph, with some commas, that is long enough to be read as running text by anyone."
AROUND = """<header><h1>Site name</h1></header><nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, many of them, and would like you to accept every single one.</p></div>{}
<div class="sidebar-left"><p>{}</p></div><div id="comments"><p>Great, really great, thanks, I liked it, all of it, very much.</p></div>
<form><p>Sign up, now, please, today, for news, offers, and more.</p></form><footer>&copy; nobody</footer>"""


def page(content: str) -> str:
    return "<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class='has-sidebar'>" + AROUND.format(content, LONG) + "</body></html>"


@pytest.mark.parametrize("content", [
    "<article><h1>Title</h1><p>{}</p><p>Short.</p></article>",
    "<div id=content><h1>Title</h1><p>{}<p>Short.</div>",
    "<div><div><h1>Title</h1><script>var a = '<p>no</p>';</script><p>{}</p><div class=ad>Buy this</div><p>Short.</p></div></div>",
    "<main><h1>Title<p><b>{}<br><p>Short.</b></main>",
    "<article><section><h1>Title</h1><p>{}</p></section><!-- <p>no</p> --><section><p>Short.</p></section></article>",
])
def test_finds_the_article(content):
    assert main_text(page(content.format(LONG))) == f"Title\n\n{LONG}\n\nShort."


@pytest.mark.parametrize("beside", ["<p>{}</p>", "<blockquote>{}</blockquote>", "{}"])
def test_running_text_beside_the_article_belongs_to_it(beside):
    first, last, links = "First. " + LONG, "Last. " + LONG, f"<p><a href=/x>{LONG}</a></p>"
    content = f"<div>{beside.format(first)}<div>{f'<p>{LONG}</p>' * 10}</div>{beside.format(last)}{links}<p>Next page</p></div>"
    assert main_text(page(content)) == "\n\n".join([first, *[LONG] * 10, last])


@pytest.mark.parametrize("word", "ad advert sponsor promo banner nav menu breadcrumb pagination sidebar widget footer header toolbar comments replies "
                         "cookies consent notice alert popup newsletter subscribe login share social related search form hidden skip".split())
def test_a_misleading_name_costs_no_article(word):
    for start in (f'<div class="post type-post tag-{word}">', f'<div id="post-{word}-of-renewables" class="post">', f'<div class="post {word}">',
                  f'<div class="{word}">', f'<div id="{word}">', f'<article class="{word}" id="{word}">', f'<article title="The {word} cost, {word}">'):
        text = [LONG, "Second. " + LONG]
        assert main_text(page(start + "".join(f"<p>{t}</p>" for t in text) + start[:4].replace("<", "</") + ("icle>" if start[1] == "a" else ">"))) == "\n\n".join(text), start


@pytest.mark.parametrize("attribute", ["hidden", "hidden=''", "aria-hidden=true", "style='color: red; display : none'"])
def test_hidden_parts_are_left_out(attribute):
    assert main_text(page(f"<article><p>{LONG}</p><p {attribute}>{LONG}</p></article>")) == LONG


def test_a_marked_article_ends_where_it_says():
    assert main_text(f"<div><p>{LONG}</p><article><p>{LONG} {LONG}</p></article></div>") == f"{LONG} {LONG}"


def test_a_short_article_beside_a_longer_advert():
    assert main_text(f"<div class=ad><p>{LONG}</p></div><article><h1>Title</h1><p>Short.</p></article>") == "Title\n\nShort."


def test_blocks_and_characters():
    content = "<article><p>a\n &amp;  b&nbsp;c<br>d &lt;e&gt;</p>loose<ul><li>one<li>two</ul><table><tr><td>1<td>2</table><pre>x\n y</pre></article>"
    assert main_text(content) == "a & b c d <e>\n\nloose\n\none\n\ntwo\n\n1\n\n2\n\nx y"


@pytest.mark.parametrize("html, text", [
    ("", ""), ("  ", ""), ("plain", "plain"), ("<p>a<p>b", "a\n\nb"), ("<nav>x</nav>", ""), ("1 < 2", "1 < 2"), ("<!-- open", ""), ("<script>x", ""),
    ("</div></p>x", "x"), ("<div>" * 5000 + "x", "x"), ("<p>" + "long " * 50_000, ("long " * 50_000).strip()),
])
def test_broken_and_extreme_pages(html, text):
    assert main_text(html) == text


def test_table_keeps_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a</p>", "x"), (1, "u", "<p>a</p>", "x"), (None, None, None, None), (2, "v", "", "y")],
                                  "page_id long, url string, html string, id string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "id", "text"]
    assert sorted((r.page_id or 0, r.text) for r in found.collect()) == [(0, ""), (1, "a"), (1, "a"), (2, "")]
    assert extract_main_text(pages.where("false")).count() == 0
