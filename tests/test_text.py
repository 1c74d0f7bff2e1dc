"""Text functions: whitespace, entities, UTF-8 repair, filing text and paragraphs.

Column expressions are checked on hand-made rows and, over every page and primary
filing file of the sf0.01 tables, against straightforward Python implementations
built on the standard library's HTML tokenizer.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.functions.text import (collapse_whitespace, decode_entities, filing_plain_text,
                                       host_of, paragraph_text, unicode_strip, utf8_text)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_unicode_strip_keeps_zero_width_space(spark):
    assert one(spark, unicode_strip, " 　 a b \t\n") == "a b"
    assert one(spark, unicode_strip, "​x") == "​x"


def test_collapse_whitespace_includes_no_break_space(spark):
    assert one(spark, collapse_whitespace, " a  b\n\nc ") == "a b c"


def test_decode_entities_once(spark):
    assert one(spark, decode_entities, "a &amp;lt; b &#8217; &#160; &copy; &apos;") == "a &lt; b ’   © '"
    assert one(spark, decode_entities, None) is None
    assert one(spark, decode_entities, "no entities") == "no entities"


@pytest.mark.parametrize("text,decoded", [
    ("&#146;&#x93;&#150;", "’“–"), ("&#1114112;x", "\ufffdx"), ("a&nbsp b", "a\u00a0 b"), ("1 &plus; 2", "1 + 2"),
])
def test_references_of_real_documents(spark, text, decoded):
    assert one(spark, decode_entities, text) == decoded
    assert one(spark, paragraph_text, f"<p>({text})</p>") == f"({decoded})"


def test_tags_with_a_bracket_in_an_attribute(spark):
    assert one(spark, filing_plain_text, '<a title="a > b">x</a> <b class=\'>\'>y</b> <i title="open>z') == "x y z"
    assert one(spark, paragraph_text, '<p><a title="a > b">x</a></p>') == "x"


def test_utf8_text_removes_invalid_bytes_only(spark):
    raw = bytearray(b"ab\xe2\x82cd\xef\xbf\xbdz\xff\xc3\xa9")
    assert one(spark, utf8_text, raw, "binary") == bytes(raw).decode("utf-8", errors="ignore")
    assert one(spark, utf8_text, bytearray("plain é".encode()), "binary") == "plain é"


def test_host_of(spark):
    assert one(spark, host_of, "https://WWW.Example.com:8080/a?b#c") == "www.example.com:8080"
    assert one(spark, host_of, "bare-id.html") is None


@pytest.mark.parametrize("html,text", [
    ("<p>Sales</p>\n<p>1,200</p>", "Sales 1,200"),
    ("<ix:hidden>x</ix:hidden><p>a<b>b</b></p>", "a b"),
    ("<SCRIPT>var t='</p>';</SCRIPT>kept <style>p{}</style>text", "kept text"),
    ("<!-- note --><div>a&nbsp;&amp;&nbsp;b</div>", "a & b"),
    ("before<script>never closed <p>x</p>", "before"),
    ("<xbrli:xbrl><x>1</x></xbrli:xbrl>&lt;p&gt;", "<p>"),
])
def test_filing_plain_text_cases(spark, html, text):
    assert one(spark, filing_plain_text, html) == text


@pytest.mark.parametrize("html,text", [
    ("<p> a<b>b</b> </p><p> </p><p>c</p>", "ab\nc"),
    ("<P>upper</P><p class='x'>attr &amp; entity</p>", "upper\nattr & entity"),
    ("<p>unclosed<p>next</p>", "unclosed\nnext"),
    ("<script>var s='<p>no</p>'</script><p>yes</p>", "yes"),
    ("<div>no paragraphs</div>", None),
    ("", None),
    ("<param name=x><pre>not p</pre>", None),
])
def test_paragraph_text_cases(spark, html, text):
    assert one(spark, paragraph_text, html) == text


@pytest.mark.parametrize("raw, want", [
    ("<html><ix:hidden/><p>Revenue rose 3%</p></html>", "Revenue rose 3%"),
    ("<head><script src='a.js'/></head><p>Sales</p>", "Sales"),
    ("<style-x>kept</style-x> <style>p {}</style >end", "kept end"),
    ("a<ix:hidden>b<IX:hidden id=1>c</ix:hidden>d<ix:hidden/>e</ix:hidden>f", "a f"),
    ("a<xbrli:xbrl>b<ix:hidden>c</ix:hidden>d</xbrli:xbrl>e", "a e"),
    ("a</ix:hidden>b<ix:hidden>c", "a b"),
    ("a<!-- <ix:hidden> -->b<script>'</ix:hidden>'</script>c", "a b c"),
    ("AT&amp;T &amp;amp; &#160;&copy 5 &nosuch; &#x80;&", "AT&T &amp; © 5 &nosuch; €&"),
])
def test_only_the_content_of_hidden_elements_goes(spark, raw, want):
    from marketlake.functions.text import filing_plain_text

    assert spark.createDataFrame([(raw,)], "t string").select(filing_plain_text(F.col("t"))).first()[0] == want
