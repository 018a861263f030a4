"""Main text of web pages. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from dualmode.llm.webpages import main_text, with_main_text

SCHEMA = "page_id long, url string, html string, text string, host long"


def article(i: int) -> str:
    """A page whose menu, notice and byline come with the template, and one paragraph without any mark of its own."""
    return (
        f"<!DOCTYPE html><title>Page {i}</title><body class='no-sidebar'><nav><a href=/>Home</a></nav><div id=post-{i}><h1>Title {i}</h1>"
        f"<p>First &amp; {i}<p>same line twice a page<p>same line twice a page<div class=legal>All rights reserved</div><p>copied story {i // 3}</div>"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain", "plain"),
        ("<article><h1>A  b</h1>\n<p>c<br>d&nbsp;e &eacute;&#33;<p><b>f</article>g", "A b\nc d e é!\nf"),
        ("<p>a<!-- <p>no --><script>'</p>'</script><style>p{}</style>b", "ab"),
        ("<header>top</header><main><header><h1>t</h1></header><p>x</main><footer>end</footer>", "t\nx"),
        ("<article>x<section class='readerComments'><p>first!</section><form>mail</form><span class=ad>buy <i>now</i></span> y</article>", "x\ny"),
        ("<div role=navigation>m</div><ul><li>a<li>b</ul><p title='a>b'>c</p></span></div>d", "a\nb\nc\nd"),
        ("<nav>menu</nav><p>cut off at a ta<a hre", "cut off at a ta"),
        ("<p>a < b & c &amp", "a < b & c &"),
        ("<div>" * 3000 + "deep" + "</p>" * 3000, "deep"),
        ("<aside>only this</aside>", ""),
    ],
)
def test_markup_alone(html, text):
    assert main_text(html, {}) == text


def test_template_of_a_host_is_left_out(spark):
    rows = [(i, f"https://A.example/{i}", article(i), "old", 1) for i in range(30)]
    rows += [(100 + i, f"http://b.example:80/{i}", article(0), None, None) for i in range(12)]
    rows += [(200, "https://c.example/", article(5), None, None), (201, None, article(6), None, None), (202, "https://A.example/x", None, None, None), (203, "nonsense", "", None, None), rows[3]]
    pages = spark.createDataFrame(rows, SCHEMA)
    found = with_main_text(pages)
    assert found.columns == ["page_id", "url", "html", "host", "text"]
    got = {r.page_id: r.text for r in found.collect()}
    assert found.count() == len(rows)
    own = "Title {0}\nFirst & {0}\nsame line twice a page\nsame line twice a page\n{2}copied story {1}"
    for i in range(30):
        assert got[i] == own.format(i, i // 3, "")
    # A host that repeats one article, and pages that stand alone, show no template.
    assert got[100] == own.format(0, 0, "All rights reserved\n")
    assert got[200] == own.format(5, 1, "All rights reserved\n") and got[201] == own.format(6, 2, "All rights reserved\n")
    assert got[202] == "" and got[203] == ""
    assert with_main_text(pages.limit(0)).count() == 0


def test_slots_of_links_are_menus(spark):
    page = "<body><div class=top><a href=/{0}>Link {0}</a> | <a href=/x{0}>More {0}</a></div><div class=story>Text {0} with <a href=/>a link</a></div>"
    pages = spark.createDataFrame([(i, "http://d.example/", page.format(i), None, None) for i in range(10)], SCHEMA)
    assert {r.text for r in with_main_text(pages).collect()} == {f"Text {i} with a link" for i in range(10)}
