"""Articles of small pages, which the tests build."""

from __future__ import annotations

import pytest

from tablework.llm.pages import Page, extract_articles


@pytest.mark.parametrize("source,text", [
    (None, ""), ("", ""), ("plain  text &amp; more", "plain text & more"),
    ("<body><nav>menu</nav><p>One<b>two</b><br>three\n four</p></body>", "Onetwo three four"),
    ("<p>out</p><article><h1>T</h1><p>a<p>b &lt;i&gt;</article><footer>f</footer>", "T a b <i>"),
    ('<article><div class="ad">x</div><aside>y</aside><form>z</form><p>in</p><section id="comments">c</section></article>', "in"),
    ('<article><p>x</p><script>var t = "</p><p>no";</script><style>p{}</style><!-- <p>no</p> --><p>y</p></article>', "x y"),
    ("<header>site</header><p>text</p>", "text"), ("<article><header><h1>Title</h1></header>text</article>", "Title text"),
    ("<article><p>cut off in a ta", "cut off in a ta"), ("<article><p>cut</p><p cla", "cut"), ("1 < 2 and <b>3</b> > 2", "1 < 2 and 3 > 2"),
    ('<p title="a > b">t</p>', "t"), ("</p></div>stray<p>end", "stray end"), ("<title>no</title><p>yes", "yes"),
    ("<article>a b&nbsp;c</article>", "a b c"),
    ('<div class="layout with-sidebar"><article>text</article><div class="sidebar">s</div></div>', "text"),
    ('<form id="page"><div><article>text</article></div><footer>f</footer></form>', "text"),
    ('<form id="page"><p>a page without an article, all in one form</p></form><div class="ad">x</div>', "a page without an article, all in one form"),
    ('<article><section id="social-effects">one</section><p class="market-share">two</p></article>', "one two"),
    ('<article><p>text</p><article class="comment">I disagree</article><div class="comment-list"><p>Me too</p></div></article>', "text"),
    ('<div id="comments"><article class="comment">first!</article></div><article>text</article>', "text"),
    ('<article class="promo">the only one</article><nav>n</nav>', "the only one"),
    ("<article>First text</article><article>Second text</article>", "First text Second text"),
    ("<article>a<nav>menu</nav>b</article>", "a b"),
])
def test_single_pages(source, text):
    assert Page(source).article(set()) == text


def test_repeated_elements_go(spark):
    page = "<article><h1>T{0}</h1><div><i>Follow us</i></div><p>Same words.</p><div>own {0}</div></article>"
    rows = [(i, f"http://A.example/{i}", page.format(i), "x") for i in range(6)]
    rows += [(10 + i, f"http://b.example/{i}", page.format(i), "x") for i in range(3)]
    rows += [(20, f"http://c.example/{i}", page.format(0), "x") for i in range(9)]  # copies of one page are no template
    rows += [(None, None, None, None), (None, None, None, None)]
    got = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, repeated string")).collect()
    text = {}
    for r in got:
        text.setdefault(r["page_id"], []).append(r["text"])
    assert text[3] == ["T3 Same words. own 3"] and text[11] == ["T1 Follow us Same words. own 1"]
    assert text[20] == ["T0 Follow us Same words. own 0"] * 9 and text[None] == ["", ""]
    assert extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_repeated_parts_of_articles_stay(spark):
    body = "<div><p>A long story that is told in full here.</p><ul><li>Yes</li></ul></div>"
    rows = [(i, f"http://a.example/{i}", f"<div>menu {i}</div>{body}") for i in range(6)]  # one article, six addresses
    listed = "<article><p>own text {0}</p><table><tr><td>Yes</td></tr></table></article>"
    plain = "<article><p>own text {0}</p></article>"
    rows += [(100 + i, f"http://b.example/{i}", (listed if i < 6 else plain).format(i)) for i in range(700)]
    posts = "<div>first {0} has very many words of its own, {0} and {0}, and goes on for longer than the story does</div>"
    rows += [(1000 + i, f"http://c.example/{i}", body + posts.format(i)) for i in range(6)] + [(1010, "http://c.example/story", body)]
    text = {r["page_id"]: r["text"] for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = "A long story that is told in full here. Yes"
    assert text[3] == f"menu 3 {story}" and text[102] == "own text 2 Yes" and text[1010] == story


def test_deep_and_long_page():
    source = "<div>" * 20_000 + "x" + "</div>" * 20_000 + "<p>word</p>" * 20_000
    assert Page(source).article(set()).startswith("x word word")
