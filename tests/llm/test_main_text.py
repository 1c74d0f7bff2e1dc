import html as html_lib
import re

import pytest

from marketlake.llm.main_text import extract_main_text, main_text

PROSE = "The committee met on Tuesday and agreed on a plan for the harbour, which had been closed since spring. "
PAGES = [
    ("<html><body><nav><a href='/'>Home</a></nav><article><h1>Title</h1><p><b>One &amp; two<br><p>Three\n  four</article>"
     "<footer>&copy; x</footer></body></html>", "Title One & two Three four"),
    ("<body class='has-sidebar'><header><h1>Site</h1></header><div class='cookie-notice'>We use cookies</div><main><article><header><h1>A</h1>"
     f"</header><p>{PROSE}</p><div class=ad>Buy</div><form><label>Mail</label></form><p>B<i>C</i></p></article>"
     f"<section id='comments'><p>{PROSE * 9}</p></section></main><aside>More</aside></body>", f"A {PROSE}BC"),
    (f"<div id=menu><a href=1>x</a></div><div class=post><div><p>{PROSE}</p><p>{PROSE}</p></div><div><p>{PROSE * 2}</p></div></div>"
     "<div><a href=2>one</a> <a href=3>two</a></div>", (PROSE * 4).strip()),
    (f"<article><h2 id='search-and-sharing'>Finding</h2><p>{PROSE}</p><section id='related-work'><p>Others</p></section></article>",
     f"Finding {PROSE}Others"),
    (f"<div class='layout has-sidebar'><div><p>{PROSE}</p><p>{PROSE}</p></div><div class=sidebar><p>More</p></div></div>", (PROSE * 2).strip()),
    (f"<form id=aspnetForm><div class=nav><a href=1>x</a></div><article><p>{PROSE}</p><form>Mail</form></article></form>", PROSE.strip()),
    (f"<form><div class='post comments-open'><p>{PROSE}</p></div></form>", PROSE.strip()),
    (f"<main><div><p>{PROSE}</p></div><div id=comments><p>{PROSE * 3}</p></div></main>", PROSE.strip()),
    (f"<div class=post><p>{PROSE}</p></div><div id=comments><h2>2 replies</h2><article class=comment-body><p>{PROSE * 3}</p></article>"
     f"<article><p>{PROSE * 2}</p></article></div>", PROSE.strip()),
    (f"<article><p>{PROSE}</p><div class='comment-list'><article><p>{PROSE * 4}</p></article></div></article>", PROSE.strip()),
    (f"<div class='page has-comments'><article><p>{PROSE}</p></article><section id=comments><article>{PROSE * 4}</article></section></div>", PROSE.strip()),
    ("<article><div class='article-header'><h1>Title</h1></div><p class='share-price'>Up 3%</p><section class='notice-period'>Two months</section>"
     f"<div class='long-form-intro'>So</div><p>The <span class='social'>social</span> contract</p><div class='ad-slot'>Buy</div><p>{PROSE}</p></article>",
     f"Title Up 3% Two months So The social contract {PROSE}".strip()),
    ("<article><p><a title=don't>We</a> can't <b class=x\">say</b> <i title='a>b'>more</i></article>", "We can't say more"),
    ("", ""), ("plain text only", "plain text only"), ("<script>var a='</p>';<!-- </script>", ""), ("<p>a < b && c", "a < b && c"),
    ("<article><ul><li>a<li>b</ul><!-- no --><p>c</article>", "a b c"), ("<!-- never closed <p>x</p>", ""),
]


@pytest.mark.parametrize(("page", "text"), PAGES)
def test_pages(page, text):
    assert main_text(page) == text


def test_deep_and_long_pages():
    assert main_text("<div>" * 20_000 + "deep" + "</div>" * 20_000) == "deep"
    assert len(main_text("<article><p>" + "word " * 200_000 + "</article>")) == 999_999
    main_text("<a href=\"" * 3000)


def test_landed_pages_keep_exactly_the_article(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    for row in extract_main_text(pages).join(pages.select("page_id", "html"), "page_id").collect():
        inner = re.search(r"<article>(.*)</article>", row.html, re.S)[1]
        blocks = re.sub(r"</?(?:p|h1|br|ul|li|div)\b[^>]*>", " ", inner)
        assert row.text == " ".join(html_lib.unescape(re.sub("<[^>]*>", "", blocks)).split())


def test_null_rows_and_empty_table(spark):
    pages = spark.createDataFrame([(1, None, None, "t"), (None, "u", "<p>x", "t")], "page_id long, url string, html string, text string")
    assert sorted(r.text for r in extract_main_text(pages).collect()) == ["", "x"]
    assert extract_main_text(pages.limit(0)).count() == 0
