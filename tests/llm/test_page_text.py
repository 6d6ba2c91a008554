"""Main texts of web pages that the tests make up."""

from __future__ import annotations

import re
from html import escape

from tests.llm.rows import sentence
from trendlens.llm.page_blocks import page_blocks
from trendlens.llm.page_text import page_texts, repeated_branches

SCHEMA = "page_id long, url string, html string, text string, site string, path string, paths string, n_rows string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "t", "s", "p", "q", "n") for r in rows], SCHEMA)


def texts(spark, rows):
    return [(r.page_id, r.text) for r in page_texts(pages(spark, rows)).orderBy("page_id", "text").collect()]


def text_of(html: str) -> str:
    return "\n".join(block.text for block in page_blocks(html)[1])


def test_blocks_follow_the_markup():
    assert text_of("<h1>A &amp; B</h1><p>one\n <b>two</b><br>three<p>four <!-- <p>no</p> --> five") == "A & B\none two three\nfour five"
    assert text_of("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>e") == "a\nb\nc\nd\ne"
    assert text_of("<table><tr><td>1<td>2<tr><td>3</table>") == "1 2\n3"
    assert text_of('<p title="a > b">x</p><script>var t = "<p>y</p>";</script><style>p{}</style>z') == "x\nz"
    assert text_of("a < b <i>c") == "a < b c"
    assert text_of("</div></p>x<div") == "x<div"


def framed(article: str, k: int) -> str:
    """A page whose frame carries no telling names."""
    return (f'<html><head><title>T</title></head><body><div class="top"><span>Daily Paper</span> No. {k}</div><div class="c1"><h1>Story {sentence(k, length=5)}</h1>'
            f'{article}<p class="end">Send us your view, {k} readers did.</p></div><div class="c2"><div>About us</div><div>Contact {k}</div></div></body></html>')


def test_repeated_branches_leave_every_page_of_a_site(spark):
    articles = {k: "".join(f"<p>{sentence(k * 10 + p, length=20)}</p>" for p in range(1 + k % 4)) for k in range(30)}
    rows = [(k, f"http://Paper.example/{k}", framed(articles[k], k)) for k in articles]
    # Copies of one page count once, so their text isn't taken for a menu.
    rows += [(100 + k, f"http://paper.example/copy/{k}", framed(articles[3], 3)) for k in range(40)]
    wanted = {k: "\n".join([f"Story {sentence(k, length=5)}", *re.findall("<p>(.*?)</p>", articles[k])]) for k in articles}
    assert texts(spark, rows) == [(k, wanted[k]) for k in articles] + [(100 + k, wanted[3]) for k in range(40)]


def test_importance_by_hand(spark):
    rows = [("s", f"<div class=a>Same {k}</div><div class=b>{sentence(k)}</div><div class=d>{'x' if k < 2 else 'y'}</div>") for k in range(16)]
    found = repeated_branches(spark.createDataFrame(rows, "site string, html string")).collect()
    # d has two texts, on 2 and 14 of 16 pages: 1 - (ln 2 + ln 14) / 2 / ln 16 = 0.399.
    assert [(r.site, sorted(r.paths)) for r in found] == [("s", ["/div.a"])]


def test_marked_parts_leave_single_pages(spark):
    html = (f"<body class='has-sidebar'><header><h1>Site</h1></header><nav><a href=/>Home</a></nav><form><main><article><header><h1>Title</h1></header><p>{escape('1 < 2')}</p>"
            "<aside>More</aside><div class='ad-box'>Buy</div><p>End.</p><div id='cookieNotice'>We use cookies</div></article></main></form>"
            "<section class=comments><article class=comment>First!</article></section><footer>(c)</footer></body>")
    bare = "<div><a href=/>Home</a> <a href=/x>News</a></div><h2>Head</h2>Text with <a href=/y>link</a>"
    rows = [(1, "http://one.example/", html), (2, None, html), (3, "no host", bare), (4, "http://two.example", None), (5, "http://two.example", ""),
            (6, "http://two.example", "<p>" + "word " * 300000 + "</p>"), (6, "http://two.example", "<p>again"), (None, "http://x", "a&nbsp;&eacute;")]
    assert texts(spark, rows) == [(None, "a é"), (1, "Title\n1 < 2\nEnd."), (2, "Title\n1 < 2\nEnd."), (3, "Head\nText with link"), (4, ""), (5, "")] + sorted(
        [(6, ("word " * 300000).strip()), (6, "again")], key=lambda r: r[1])


def test_no_pages(spark):
    assert texts(spark, []) == []
