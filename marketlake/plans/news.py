"""The news job and the reports on feeds, pages and the news table.

Job: every watchlist entry visits its own templated feed downloads, then its run's
generic downloads (only items whose title mentions its symbol), each capped at 50
items; items need a URL and a title, and within an entry a URL is kept once.  Across
the whole input the first row per URL in arrival order is stored (skip mode).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.text import host_of, paragraph_text, unicode_strip
from marketlake.functions.xml import item_blocks, parse_item, xml_well_formed
from marketlake.operators import news as ops
from marketlake.operators import tables
from marketlake.operators.conform import conform
from marketlake.operators.tables import classify_changes, read_table
from marketlake.plans.common import default_cutoff, run_ts_lit, run_ts_value
from marketlake.schemas import NEWS
from marketlake.session import fresh_work_dir, materialize
from marketlake.sources.feeds import scan_feed_entries as scan_entries
from marketlake.sources.landing import read_landed
from marketlake.sources.watchlist import feed_requests as requests_of, utc_date

log = logging.getLogger(__name__)

# Arrival order of built rows: entry order, then the visiting order within the entry.
ARRIVAL = ["run_started_at", "ticker_pos", "feed_pos", "fetch_id", "entry_pos"]
CANDIDATE_COLS = ["ticker_pos", "url", "fetch_id", "feed_pos", "entry_pos", "title", "published",
                  "source_name", "summary", "landed_at"]


def usable_feed_entries(spark: SparkSession, base: str, run_ts=None, cap: int | None = ops.FEED_CAP,
                        payloads: DataFrame | None = None) -> DataFrame:
    """Usable entries (URL and title present) of all downloads."""
    pl = payloads if payloads is not None else read_landed(spark, base, "feed_payloads")
    entries = ops.with_feed(scan_entries(pl, cap), read_landed(spark, base, "feeds"))
    keep = ("run_id", "feed_pos", "ticker_pos", "fetched_at", "landed_at", "generic")
    return ops.usable_entries(ops.resolve_entries(entries, run_ts_value(run_ts), keep=keep))


def entry_candidates(usable: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Templated items of each entry plus the generic items of its run that mention it."""
    is_generic = F.coalesce("generic", F.lit(False))
    templated = usable.where(~is_generic & F.col("ticker_pos").isNotNull()).select(*CANDIDATE_COLS)
    matched = ops.match_ticker_mentions(usable.where(is_generic), watchlist).select(*CANDIDATE_COLS)
    return templated.unionByName(matched)


def visited_articles(spark: SparkSession, base: str, run_ts=None, watchlist: DataFrame | None = None,
                     payloads: DataFrame | None = None, per_entry_dedupe: bool = True) -> DataFrame:
    """Tagged articles of each watchlist entry, still without body text: one per (entry, url).

    With ``per_entry_dedupe=False`` every accepted candidate is returned, so a caller
    can choose the winner per URL by another order (the incremental job orders by
    landing time first).
    """
    wl = watchlist if watchlist is not None else read_landed(spark, base, "watchlist")
    usable = materialize(usable_feed_entries(spark, base, run_ts, payloads=payloads), "feed-entries")
    # All have a URL.  Said again for the rows read back, it lets the search for pages share their shuffle.
    per_entry = entry_candidates(usable.where(F.col("url").isNotNull()), wl)
    if per_entry_dedupe:
        per_entry = ops.dedupe_urls(per_entry)
    entries = wl.select("ticker_pos", "run_started_at", F.upper("ticker_raw").alias("primary"))
    return ops.with_tags(per_entry.join(entries, "ticker_pos"))


def news_rows(spark: SparkSession, base: str, run_ts=None, watchlist: DataFrame | None = None,
              payloads: DataFrame | None = None, per_entry_dedupe: bool = True, pages: DataFrame | None = None) -> DataFrame:
    """Rows the news job builds before its upsert; see :func:`visited_articles`."""
    rows = visited_articles(spark, base, run_ts, watchlist, payloads, per_entry_dedupe)
    return with_body(rows, pages if pages is not None else read_landed(spark, base, "article_pages"), run_ts)


def with_body(articles: DataFrame, pages: DataFrame, run_ts=None) -> DataFrame:
    """News rows from visited articles: body text from the summary or the page, and the load time."""
    return ops.backfill_content(articles, pages).select(
        "title", "url", F.col("published").alias("published_at"), "source_name", "content",
        "tickers_mentioned", run_ts_lit(run_ts).alias("fetched_at"),
        "run_started_at", "ticker_pos", "feed_pos", "fetch_id", "entry_pos", "landed_at", "from_page",
    )


def conformed_news(rows: DataFrame) -> DataFrame:
    """News rows in schema order and types, with the default tag list and a status per row."""
    defaults = {"tickers_mentioned": F.array().cast("array<string>")}
    return conform(rows, NEWS, defaults, extra=tuple(ARRIVAL) + ("landed_at",))


def store_news(spark: SparkSession, rows: DataFrame, table: str, batch: int | None = None,
               order: list[str] | None = None) -> int:
    """Quarantine rows missing a required field, skip-upsert the rest keyed by url.

    Returns the number of new urls.
    """
    batch = tables.next_batch(spark, table) if batch is None else batch
    with tables.staged_batch(spark, conformed_news(rows), table, batch) as ok:
        return tables.upsert_skip(spark, ok, table, NEWS.keys, order or ARRIVAL, batch, NEWS.schema)


# ---------------------------------------------------------------- queries


def ingest_news(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                table: str | None = None, pages: DataFrame | None = None) -> DataFrame:
    """Run the news job into a stored table and return the stored rows.

    ``pages`` are the article pages to take text from, by default the landed ones.
    """
    table = table or fresh_work_dir(spark, "news")
    saved = store_news(spark, news_rows(spark, base, run_ts, pages=pages), table)
    log.info("news: %d new urls in %s", saved, table)
    return read_table(spark, table, NEWS.schema, "skip")


def feed_requests(spark: SparkSession, base: str) -> DataFrame:
    """Feed requests of every run: templated feeds per watchlist entry, generic feeds once per run."""
    return requests_of(read_landed(spark, base, "watchlist"), read_landed(spark, base, "feeds"))


def scan_feed_entries(spark: SparkSession, base: str) -> DataFrame:
    """Every well-formed item of every feed download with its position and raw fields."""
    out = scan_entries(read_landed(spark, base, "feed_payloads"))
    return out.select("fetch_id", "run_id", "feed_pos", "ticker_pos", "ticker", "entry_pos", "title", "link", "id",
                      "published", "description", "source_title", "source_href")


def cap_feed_entries(spark: SparkSession, base: str, n: int = ops.FEED_CAP) -> DataFrame:
    """The first ``n`` items of each download (positions count malformed items too)."""
    entries = scan_entries(read_landed(spark, base, "feed_payloads"), cap=n)
    return ops.cap_feed_entries(entries, n).select("fetch_id", "entry_pos", "title", "link", "id")


def resolve_entries(spark: SparkSession, base: str, run_ts=None) -> DataFrame:
    """URL, title, published text, outlet and summary of every feed entry, with fallbacks."""
    entries = ops.with_feed(scan_entries(read_landed(spark, base, "feed_payloads")), read_landed(spark, base, "feeds"))
    return ops.resolve_entries(entries, run_ts_value(run_ts))


def usable_entries(spark: SparkSession, base: str, run_ts=None) -> DataFrame:
    """Resolved entries with a URL and a non-blank title, over all downloads and positions."""
    usable = usable_feed_entries(spark, base, run_ts, cap=None)
    return usable.select("fetch_id", "entry_pos", "url", "title", "published", "source_name", "summary")


def match_ticker_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Generic-feed entries (first 50 items) assigned to each requested symbol of their run they mention."""
    usable = usable_feed_entries(spark, base)
    matched = ops.match_ticker_mentions(usable.where("generic"), read_landed(spark, base, "watchlist"))
    return matched.select("fetch_id", "entry_pos", "ticker_pos", "ticker", "url")


def dedupe_urls(spark: SparkSession, base: str) -> DataFrame:
    """Per watchlist entry, the first accepted entry of every URL in visiting order."""
    usable = usable_feed_entries(spark, base)
    wl = read_landed(spark, base, "watchlist")
    per_entry = ops.dedupe_urls(entry_candidates(usable, wl)).join(wl.select("ticker_pos"), "ticker_pos")
    return per_entry.select("ticker_pos", "url", "fetch_id", "feed_pos", "entry_pos")


def tag_tickers(spark: SparkSession, base: str) -> DataFrame:
    """Ticker tags of every de-duplicated entry: the visiting symbol first, then symbol-like tokens."""
    usable = usable_feed_entries(spark, base)
    wl = read_landed(spark, base, "watchlist")
    per_entry = ops.dedupe_urls(entry_candidates(usable, wl))
    rows = per_entry.join(wl.select("ticker_pos", F.upper("ticker_raw").alias("primary")), "ticker_pos")
    return ops.with_tags(rows).select("ticker_pos", "url", "tickers_mentioned")


def extract_paragraphs(spark: SparkSession, base: str) -> DataFrame:
    """Paragraph text of every successful page download (re-delivered copies once)."""
    pages = read_landed(spark, base, "article_pages")
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull()).select("url", "fetched_at", "html")
    return ok.distinct().select("url", "fetched_at", paragraph_text(F.col("html")).alias("text"))


def backfill_content(spark: SparkSession, base: str) -> DataFrame:
    """Body text of every usable entry: its summary, else the paragraph text of its article page."""
    usable = usable_feed_entries(spark, base, cap=None)
    filled = ops.backfill_content(usable, read_landed(spark, base, "article_pages"))
    return filled.select("fetch_id", "entry_pos", "url", "content", "from_page")


def conform_news(spark: SparkSession, base: str, run_ts=None, work: str | None = None) -> DataFrame:
    """Status of every built news row against the news schema.

    Accepted rows go to ``<work>/accepted``, rejected ones to ``<work>/quarantine``.
    """
    checked = tables.write_conformed(spark, conformed_news(news_rows(spark, base, run_ts)),
                                     work or fresh_work_dir(spark, "conformed-news"), NEWS.schema)
    return checked.select("url", "ticker_pos", "status", "reason")


def _split_rows(spark, base, cutoff, run_ts=None):
    rows = conformed_news(news_rows(spark, base, run_ts)).where(F.col("status") == "ok").drop("status", "reason")
    rows = materialize(rows, "news-rows")
    if cutoff is None:
        cutoff = default_cutoff(read_landed(spark, base, "watchlist"))
    early = F.col("run_started_at") < F.lit(cutoff).cast("timestamp")
    return rows.where(early), rows.where(~early)


def classify_news_changes(spark: SparkSession, base: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Label later runs' built rows insert or skip against the earlier runs' news table."""
    stored, batch = _split_rows(spark, base, cutoff)
    labelled = classify_changes(batch, stored, ["url"], ARRIVAL, "skip", "insert")
    return labelled.select("ticker_pos", "url", "action")


def upsert_skip(spark: SparkSession, base: str, cutoff: dt.datetime | None = None,
                table: str | None = None) -> DataFrame:
    """Store the earlier runs' news, then skip-upsert the later runs; returns the new table."""
    stored, batch = _split_rows(spark, base, cutoff)
    table = table or fresh_work_dir(spark, "news-skip")
    tables.upsert_skip(spark, stored, table, NEWS.keys, ARRIVAL, 0, NEWS.schema)
    saved = tables.upsert_skip(spark, batch, table, NEWS.keys, ARRIVAL, 1, NEWS.schema)
    return read_table(spark, table, NEWS.schema, "skip").select(
        "url", "title", "tickers_mentioned", F.lit(saved).cast("bigint").alias("saved")
    )


def _news_table(spark, base, table):
    return table if table is not None else ingest_news(spark, base)


def ticker_mention_counts(spark: SparkSession, base: str, table: DataFrame | None = None) -> DataFrame:
    """Articles per ticker tag, in any position and as the primary ticker."""
    news = _news_table(spark, base, table)
    tags = news.select(F.posexplode(F.array_distinct("tickers_mentioned")).alias("pos", "tag"))
    return tags.groupBy("tag").agg(
        F.count(F.lit(1)).alias("articles"), F.count_if(F.col("pos") == 0).alias("as_primary")
    )


def top_mentioned_tickers(spark: SparkSession, base: str, k: int = 20, table: DataFrame | None = None) -> DataFrame:
    """The ``k`` most mentioned tags (ties by tag); a top-k report, so the limit is the feature."""
    counts = ticker_mention_counts(spark, base, table)
    top = counts.orderBy(F.col("articles").desc(), F.col("tag").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("articles").desc(), F.col("tag").asc()))
    return top.select(rank.cast("int").alias("rank"), "tag", "articles")


def ticker_co_mentions(spark: SparkSession, base: str, table: DataFrame | None = None) -> DataFrame:
    """Articles per unordered pair of distinct tags on the same article."""
    news = _news_table(spark, base, table)
    tags = news.select(F.array_distinct("tickers_mentioned").alias("t"))
    pairs = tags.select(F.explode("t").alias("tag_a"), "t").select("tag_a", F.explode("t").alias("tag_b"))
    return pairs.where(F.col("tag_a") < F.col("tag_b")).groupBy("tag_a", "tag_b").agg(
        F.count(F.lit(1)).alias("articles")
    )


def outlet_summary(spark: SparkSession, base: str, table: DataFrame | None = None) -> DataFrame:
    """Stored articles per outlet: count, how many have body text, and its mean length."""
    news = _news_table(spark, base, table)
    return news.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count("content").alias("with_content"),
        F.avg(F.length("content")).alias("avg_content_chars"),
    )


def cross_feed_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """URLs offered by at least two downloads, with the downloads, symbols and feeds involved."""
    usable = usable_feed_entries(spark, base)
    agg = usable.groupBy("url").agg(
        F.count_distinct("fetch_id").alias("downloads"),
        F.count_distinct("ticker_pos").alias("symbols"),
        F.array_sort(F.collect_set("feed_pos")).alias("feeds"),
        F.min("fetched_at").alias("first_fetched"),
    )
    return agg.where(F.col("downloads") >= 2)


def page_fetch_health(spark: SparkSession, base: str) -> DataFrame:
    """Article page downloads per host: successes, errors, time-outs, empty pages, refetches."""
    pages = read_landed(spark, base, "article_pages").select(
        host_of(F.col("url")).alias("host"), "url", "status", "html"
    )
    per_url = pages.groupBy("host", "url").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("status") == 200) & (F.length("html") > 0)).alias("ok"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("errors"),
        F.count_if(F.col("status").isNull()).alias("timeouts"),
        F.count_if((F.col("status") == 200) & (F.col("html").isNull() | (F.col("html") == ""))).alias("empty"),
    )
    return per_url.groupBy("host").agg(
        F.sum("n").alias("requests"), F.sum("ok").alias("ok"), F.sum("errors").alias("errors"),
        F.sum("timeouts").alias("timeouts"), F.sum("empty").alias("empty"),
        F.count_if(F.col("n") > 1).alias("refetched_urls"),
    )


def news_search(spark: SparkSession, base: str, phrase: str = "earnings",
                table: DataFrame | None = None) -> DataFrame:
    """Stored articles whose title or content contains ``phrase`` (Unicode case-insensitive)."""
    if not phrase:
        raise ValueError("phrase must be non-empty")
    news = _news_table(spark, base, table)
    needle = phrase.lower()
    in_title = F.coalesce(F.instr(F.lower("title"), needle) > 0, F.lit(False))
    in_content = F.coalesce(F.instr(F.lower("content"), needle) > 0, F.lit(False))
    return news.where(in_title | in_content).select("url", "title", in_title.alias("in_title"))


def approx_distinct_urls_by_outlet(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct URLs per outlet over all downloads (HyperLogLog++ sketches)."""
    usable = usable_feed_entries(spark, base, cap=None)
    return usable.groupBy("source_name").agg(F.approx_count_distinct("url", rsd).alias("est_urls"))


def approx_top_tags(spark: SparkSession, base: str, phi: float = 0.01, eps: float = 0.001,
                    table: DataFrame | None = None) -> DataFrame:
    """Tags whose share of all tag occurrences is at least ``phi``.

    Counts are exact (a combining aggregate over tags), which is within any ``eps``.
    """
    news = _news_table(spark, base, table)
    tags = news.select(F.explode("tickers_mentioned").alias("tag"))
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("est_count"))
    total = news.agg(F.sum(F.size("tickers_mentioned"))).first()[0] or 0
    return counts.where(F.col("est_count") >= F.lit(phi * total))


def feed_parse_health(spark: SparkSession, base: str, cap: int = ops.FEED_CAP) -> DataFrame:
    """Per download: RSS or not, well-formed or not, item blocks, parseable items, cut off."""
    docs = read_landed(spark, base, "feed_payloads").dropDuplicates(["fetch_id"])
    blocks = docs.select("fetch_id", "feed_pos", "xml", item_blocks(F.col("xml")).alias("blocks"))
    items = blocks.select("fetch_id", F.explode("blocks").alias("b")).select(
        "fetch_id", parse_item(F.col("b")).alias("it")
    ).groupBy("fetch_id").agg(F.count_if(F.col("it.ok")).alias("items_ok"))
    is_rss = F.coalesce(F.col("xml").rlike(r"<rss[\s>/]"), F.lit(False))
    out = blocks.join(items, "fetch_id", "left").select(
        "fetch_id", "feed_pos", is_rss.alias("is_rss"),
        F.coalesce(xml_well_formed(F.col("xml")), F.lit(False)).alias("well_formed"),
        F.coalesce(F.size("blocks"), F.lit(0)).cast("int").alias("blocks"),
        F.coalesce(F.col("items_ok"), F.lit(0)).cast("int").alias("items_ok"),
        (is_rss & ~unicode_strip(F.col("xml")).endswith("</rss>")).alias("cut_off"),
    )
    return out.withColumn("over_cap", F.col("blocks") > cap)


def approx_content_length_quantiles(spark: SparkSession, base: str, accuracy: int = 10000,
                                    news: DataFrame | None = None, filings: DataFrame | None = None) -> DataFrame:
    """Approximate body-length quantiles (0.5, 0.9, 0.99) and the exact maximum per table."""
    from marketlake.plans.filings import ingest_filings

    n = news if news is not None else ingest_news(spark, base)
    f = filings if filings is not None else ingest_filings(spark, base)
    qs = [0.5, 0.9, 0.99]

    def per_table(df, name):
        lengths = df.where(F.col("content").isNotNull()).select(F.length("content").alias("n"))
        agg = lengths.agg(F.percentile_approx("n", qs, accuracy).alias("p"), F.max("n").alias("mx"),
                          F.count(F.lit(1)).alias("cnt"))
        pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs + [1.0]]).alias("q"),
                             F.concat(F.col("p"), F.array(F.col("mx"))).alias("v"))
        return agg.where(F.col("cnt") > 0).select(F.explode(pairs).alias("z")).select(
            F.lit(name).alias("table_name"), F.col("z.q").alias("q"), F.col("z.v").cast("bigint").alias("est_chars")
        )

    return per_table(n, "news").unionByName(per_table(f, "filings"))


def fetch_feeds(spark: SparkSession, base: str, fetcher=None, partitions: int | None = None,
                landing: str | None = None) -> DataFrame:
    """Download every feed request of the watchlist with ``fetcher`` (HTTP by default).

    The results are landed (written once) before they are returned, so reading them
    again never repeats a download; a failed request is a row with its error.
    """
    from marketlake.sources.fetch import fetch_payloads, http_fetcher

    requests = feed_requests(spark, base)
    fetched = fetch_payloads(requests, fetcher or http_fetcher(timeout=5.0), partitions=partitions)
    landing = landing or fresh_work_dir(spark, "feed-downloads")
    fetched.write.mode("overwrite").parquet(landing)
    return spark.read.parquet(landing)


def publication_day(published) -> F.Column:
    """UTC date of a publication text in mail or ISO form; NULL for any other text."""
    mail = F.try_to_timestamp(F.regexp_extract(published, r"^[A-Za-z]{3}, (\d{1,2} [A-Za-z]{3} \d{4} \d\d:\d\d:\d\d [+-]\d{4})$", 1),
                              F.lit("d MMM yyyy HH:mm:ss xx"))
    iso = F.try_to_timestamp(F.regexp_extract(published, r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ)$", 1), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return utc_date(F.coalesce(mail, iso))


def news_by_symbol_day(spark: SparkSession, base: str) -> DataFrame:
    """Articles per requested symbol and publication day, and the share with text from their page.

    An article counts once for each symbol that found it.  Articles without a readable
    publication time are counted under a NULL day.
    """
    rows = news_rows(spark, base).withColumn("symbol", F.get("tickers_mentioned", F.lit(0)))
    rows = tables.first_per_key(rows.select("symbol", "url", "published_at", "from_page", *ARRIVAL), ["symbol", "url"], ARRIVAL)
    return rows.groupBy("symbol", publication_day(F.col("published_at")).alias("day")).agg(
        F.count("*").alias("articles"), F.count_if("from_page").alias("from_page"),
        (F.count_if("from_page") / F.count("*")).alias("page_share"))
