"""Feed parsing, entry resolution, mention matching, visiting order and ticker tags."""

from __future__ import annotations

import datetime as dt
import re
import tracemalloc
import xml.etree.ElementTree as ET

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.functions.tokens import ticker_tags
from marketlake.functions.xml import parse_item, xml_well_formed
from marketlake.operators import news as ops
from marketlake.plans import news as news_plan
from marketlake.sources.feeds import scan_feed_entries
from marketlake.sources.fetch import fetch_payloads
from marketlake.sources.landing import read_landed
from marketlake.sources.watchlist import feed_requests

RUN_TS = dt.datetime(2026, 6, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
FEEDS = [
    {"feed_pos": 0, "feed_name": "Ticker Wire", "url_template": "https://t.example.com/{ticker}", "generic": False},
    {"feed_pos": 1, "feed_name": "Market Wire", "url_template": "https://m.example.com/all", "generic": True},
]
PAYLOAD_SCHEMA = ("fetch_id bigint, run_id bigint, feed_pos int, ticker_pos bigint, ticker string, "
                  "fetched_at timestamp, landed_at timestamp, xml string")


def rss(*items: str) -> str:
    return '<?xml version="1.0"?><rss version="2.0"><channel><title>x</title>' + "".join(items) + "</channel></rss>"


def item(title=None, link=None, guid=None, desc=None, source=None):
    parts = []
    if title is not None:
        parts.append(f"<title>{title}</title>")
    if link is not None:
        parts.append(f"<link>{link}</link>")
    if guid is not None:
        parts.append(f"<guid>{guid}</guid>")
    if desc is not None:
        parts.append(f"<description>{desc}</description>")
    if source is not None:
        parts.append(f'<source url="https://src.example.com/">{source}</source>')
    return "<item>" + "".join(parts) + "</item>"


def payloads(spark, rows):
    ts = dt.datetime(2026, 6, 1, 10, 0, tzinfo=dt.timezone.utc)
    full = [(fid, run, fpos, tpos, tick, ts, ts + dt.timedelta(minutes=fid), xml)
            for fid, run, fpos, tpos, tick, xml in rows]
    return spark.createDataFrame(full, PAYLOAD_SCHEMA)


def test_tags_follow_title_order_and_stopwords(spark):
    rows = [("Meta and AAPL's rally", "META"),
            ("S&P 500: BRK.B, NVDA and U.S. CEO lift Q3 EPS; NVDA tops NASDAQ", "AAPL"),
            (None, "XYZ")]
    df = spark.createDataFrame(rows, "title string, primary string")
    got = [r["t"] for r in df.select(ticker_tags(F.col("title"), F.col("primary")).alias("t")).collect()]
    assert got == [["META", "AAPL"], ["AAPL", "S", "P", "BRK", "B", "NVDA", "U", "Q", "EPS"], ["XYZ"]]


def test_item_fields_cdata_entities_missing_and_empty(spark):
    doc = rss(
        "<item><title><![CDATA[A & B <b>]]></title><link>https://x.example.com/1</link>"
        "<description></description></item>",
        "<item><title>bare & ampersand</title></item>",
        "<item><title>T&amp;C &#8217;</title><guid>id-3</guid><source url='https://s.example.com/'>Src</source></item>",
        "<item><title>cut off",
    )
    df = scan_feed_entries(payloads(spark, [(1, 0, 0, 0, "AAA", doc)]))
    rows = {r["entry_pos"]: r for r in df.collect()}
    assert sorted(rows) == [0, 2]
    assert rows[0]["title"] == "A & B <b>" and rows[0]["description"] == "" and rows[0]["id"] is None
    assert rows[2]["title"] == "T&C ’" and rows[2]["source_title"] == "Src"
    assert rows[2]["source_href"] == "https://s.example.com/"


def _python_items(xml):
    """Standard-library parse of each complete item block."""
    out = []
    if xml is None:
        return out
    for pos, block in enumerate(re.findall(r"(?s)<item(?:\s[^>]*)?>.*?</item\s*>", xml)):
        try:
            el = ET.fromstring(block)
        except ET.ParseError:
            continue

        def text(tag):
            child = el.find(tag)
            return None if child is None else "".join(child.itertext())

        src = el.find("source")
        out.append((pos, text("title"), text("link"), text("guid"), text("pubDate"), text("description"),
                    text("source"), None if src is None else src.get("url")))
    return out


def test_scan_matches_standard_library_parse(spark, sf001):
    landed = read_landed(spark, sf001, "feed_payloads")
    want = set()
    for r in landed.select("fetch_id", "xml").collect():
        for row in _python_items(r["xml"]):
            want.add((r["fetch_id"],) + row)
    got = {tuple(r) for r in scan_feed_entries(landed).select(
        "fetch_id", "entry_pos", "title", "link", "id", "published", "description", "source_title", "source_href"
    ).collect()}
    assert got == want


def feeds(spark):
    return spark.createDataFrame([(r["feed_pos"], r["feed_name"], r["generic"]) for r in FEEDS],
                                 "feed_pos int, feed_name string, generic boolean")


def test_resolve_fallbacks(spark):
    doc = rss(item(title="  Padded　", guid="x.html", desc=""),
              item(title="", link="https://a.example.com/2", source=""))
    entries = ops.with_feed(scan_feed_entries(payloads(spark, [(1, 0, 0, 0, "AAA", doc)])), feeds(spark))
    rows = {r["entry_pos"]: r for r in ops.resolve_entries(entries, RUN_TS).collect()}
    assert rows[0]["url"] == "x.html" and rows[0]["title"] == "Padded"
    assert rows[0]["summary"] is None and rows[0]["published"] == "2026-06-01T12:00:00"
    assert rows[0]["source_name"] == "Ticker Wire"
    assert rows[1]["title"] is None
    assert ops.usable_entries(ops.resolve_entries(entries, RUN_TS)).count() == 1


def _visit(spark, docs, watchlist_rows):
    wl = spark.createDataFrame(
        [(pos, run, raw, dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)) for pos, run, raw in watchlist_rows],
        "ticker_pos bigint, run_id bigint, ticker_raw string, run_started_at timestamp")
    entries = ops.with_feed(scan_feed_entries(payloads(spark, docs), cap=ops.FEED_CAP), feeds(spark))
    usable = ops.usable_entries(ops.resolve_entries(
        entries, RUN_TS, keep=("run_id", "feed_pos", "ticker_pos", "fetched_at", "landed_at", "generic")))
    return ops.dedupe_urls(news_plan.entry_candidates(usable, wl))


def test_rejected_entries_use_the_cap_and_never_claim_a_url(spark):
    blanks = [item(title=" ", link=f"https://b.example.com/{i}") for i in range(ops.FEED_CAP)]
    late = item(title="Beyond the cap", link="https://b.example.com/late")
    rows = _visit(spark, [(1, 0, 0, 0, "AAA", rss(*blanks, late))], [(0, 0, "AAA")])
    assert rows.count() == 0
    twice = rss(item(title="", link="https://d.example.com/u"), item(title="Kept", link="https://d.example.com/u"))
    rows = _visit(spark, [(2, 0, 0, 0, "AAA", twice)], [(0, 0, "AAA")]).collect()
    assert [(r["url"], r["entry_pos"]) for r in rows] == [("https://d.example.com/u", 1)]


def test_ticker_feed_wins_over_generic_and_generic_needs_a_mention(spark):
    ticker_doc = rss(item(title="AAA news", link="https://e.example.com/same"))
    generic_doc = rss(item(title="AAA rallies", link="https://e.example.com/same"),
                      item(title="Aaa lower case", link="https://e.example.com/lower"),
                      item(title="BBB's deal", link="https://e.example.com/b"))
    rows = _visit(spark, [(1, 0, 0, 0, "AAA", ticker_doc), (2, 0, 1, None, None, generic_doc)],
                  [(0, 0, "AAA"), (1, 0, "bbb"), (2, 0, "BRK.B")]).collect()
    got = sorted((r["ticker_pos"], r["url"], r["feed_pos"]) for r in rows)
    assert got == [(0, "https://e.example.com/same", 0), (1, "https://e.example.com/b", 1)]


def test_fetch_isolates_failures(spark):
    from marketlake.sources.fetch import fetch_payloads

    # Made-up request URLs for the test; the fetcher never touches the network.
    requests = spark.createDataFrame([(i, f"https://feeds.example.com/{i}") for i in range(20)], "id int, url string")

    def fetcher(url):
        n = int(url.rsplit("/", 1)[1])
        if n % 7 == 3:
            raise TimeoutError("no answer")
        return b"<rss/>" if n % 2 else "<rss></rss>"

    rows = {r["id"]: r for r in fetch_payloads(requests, fetcher, partitions=4).collect()}
    assert len(rows) == 20
    for i, r in rows.items():
        if i % 7 == 3:
            assert r["payload"] is None and r["error"].startswith("TimeoutError")
        else:
            assert r["error"] is None and r["payload"].startswith("<rss") and r["fetched_at"] is not None


@pytest.mark.parametrize("title,tags", [
    ("Plain words only", ["AAA"]),
    ("AAA beats ZZQ and BRK", ["AAA", "ZZQ", "BRK"]),
    ("ZZQ, ZZQ and TOOLONG; Mixed", ["AAA", "ZZQ"]),
    ("", ["AAA"]),
])
def test_tags_of_a_title(spark, title, tags):
    rows = spark.createDataFrame([(title, "AAA")], "title string, primary string")
    assert ops.with_tags(rows).first()["tickers_mentioned"] == tags


def test_feed_health_by_document(spark, tmp_path):
    good = rss(item(title="one"), item(title="two"))
    bad_item = rss(item(title="fine"), "<item><title>a & b</title></item>")
    docs = {1: good, 2: good[:good.rindex("</channel>")], 3: bad_item, 4: None, 5: "<html><body>down</body></html>",
            6: rss(*[item(title=str(i)) for i in range(51)])}
    payloads(spark, [(i, 0, 0, 0, "AAA", doc) for i, doc in docs.items()]).write.parquet(f"{tmp_path}/feed_payloads.parquet")
    got = {r["fetch_id"]: (r["is_rss"], r["well_formed"], r["blocks"], r["items_ok"], r["cut_off"], r["over_cap"])
           for r in news_plan.feed_parse_health(spark, str(tmp_path)).collect()}
    assert got == {1: (True, True, 2, 2, False, False), 2: (True, False, 2, 2, True, False), 3: (True, False, 2, 1, False, False),
                   4: (False, False, 0, 0, False, False), 5: (False, True, 0, 0, False, False), 6: (True, True, 51, 51, False, True)}


def test_requests_of_many_feeds_and_their_failures(spark):
    """A made-up registry of over a thousand feeds, all of which fail with a long message."""
    many = spark.range(1001).selectExpr("cast(id as int) feed_pos", "concat('feed ', id) feed_name",
                                        "concat('https://f.example.com/', id, '/{ticker}') url_template", "id = 7 generic")
    wl = spark.createDataFrame([(0, 5, "aa$"), (1, 5, "bb")], "ticker_pos bigint, run_id bigint, ticker_raw string")
    requests = feed_requests(wl, many)
    assert requests.count() == 2 * 1000 + 1

    def fail(url):
        raise ValueError("x" * 2000)

    fetched = fetch_payloads(requests, fail)
    assert fetched.select(F.spark_partition_id()).distinct().count() == 8
    assert {len(r["error"]) for r in fetched.collect()} == {2000 + len("ValueError: ")}


@pytest.mark.parametrize("parse", [xml_well_formed, parse_item])
def test_documents_are_parsed_one_at_a_time(parse):
    docs = pa.array([f"<item><a>{'x' * 5000}</a></item>", None, "<item>"] * 3000)
    tracemalloc.start()
    try:
        found = parse.func(docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    ok = [f["ok"] for f in found.to_pylist()] if parse is parse_item else found.to_pylist()
    assert ok == [True, False if parse is parse_item else None, False] * 3000
    assert peak < docs.nbytes / 10
