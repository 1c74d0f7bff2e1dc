"""The filings job and the reports on filings, each a function of ``(spark, base_dir)``.

Job: for every requested symbol, choose the latest 10-K, 10-Q and 8-K from the
filing index, pick each accession's primary file, reduce it to clean text with its
header dates and company name, and store it keyed by accession number (skip mode).
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import figures
from marketlake.operators import filings as ops
from marketlake.operators.conform import conform
from marketlake.operators.tables import next_batch, read_table, staged_batch, upsert_skip, write_conformed
from marketlake.plans.common import run_ts_lit, symbols_of
from marketlake.schemas import FILINGS
from marketlake.session import fresh_work_dir, materialize
from marketlake.sources.filings import file_listing, scan_filing_files as scan_files
from marketlake.sources.folder import configured_tickers, list_filings, read_files
from marketlake.sources.landing import read_landed
from marketlake.functions.text import utf8_text

# Primary files that one task reads from a download folder.
FILES_A_TASK = 64

log = logging.getLogger(__name__)


def primary_documents(files: DataFrame, chosen: DataFrame | None = None,
                      forms=ops.FILING_FORMS) -> DataFrame:
    """Primary file of each accession with its decoded text.

    Ranking reads only paths and sizes.  The content scan is filtered to candidates and
    joined to the winners; adaptive execution decides at run time whether to broadcast them.
    Winners are spread evenly, as reducing them to text takes far longer than moving them.
    """
    candidates = ops.filing_candidates(file_listing(files), forms)
    if chosen is not None:
        candidates = candidates.join(chosen.select(*ops.ACCESSION_KEY), ops.ACCESSION_KEY, "left_semi")
    primary = ops.primary_filing_file(candidates)
    content = files.where(ops.may_be_primary(forms)).select("path", "content")
    return content.join(primary, "path").repartition("path").select(
        *ops.ACCESSION_KEY, "path", "length", utf8_text(F.col("content")).alias("text")
    )


def chosen_filings(watchlist: DataFrame, index: DataFrame, n: int = 1, forms=ops.FILING_FORMS) -> DataFrame:
    """Latest ``n`` listed filings per requested symbol and form."""
    return ops.latest_filings(index, n, forms).join(symbols_of(watchlist), "ticker", "left_semi")


def filing_records(docs: DataFrame, run_ts=None, limit: int = ops.CONTENT_LIMIT,
                   spaced_labels: bool = False) -> DataFrame:
    """Build filings records from primary documents (clean text, headers, link)."""
    cleaned = ops.clean_filing_text(docs)
    kept = ops.drop_noise_filings(cleaned)
    content, _ = ops.truncate_column(F.col("clean"), limit)
    form_order = F.array_position(F.array(*[F.lit(f) for f in ops.FILING_FORMS]), F.col("filing_type"))
    return kept.select(
        "ticker", "filing_type", "accession_number",
        *ops.header_columns(F.col("text"), F.col("ticker"), spaced_labels),
        content.alias("content"),
        ops.browse_url(F.col("ticker")).alias("url"),
        run_ts_lit(run_ts).alias("fetched_at"),
        form_order.alias("form_order"),
    ).select(*FILINGS.schema.fieldNames(), "form_order")


def build_filings(spark: SparkSession, base: str, run_ts=None, n: int = 1,
                  forms=ops.FILING_FORMS, limit: int = ops.CONTENT_LIMIT,
                  watchlist: DataFrame | None = None, spaced_labels: bool = False) -> DataFrame:
    """Filing records of the requested symbols, before the upsert."""
    wl = watchlist if watchlist is not None else read_landed(spark, base, "watchlist")
    chosen = chosen_filings(wl, read_landed(spark, base, "filing_index"), n, forms)
    docs = primary_documents(read_landed(spark, base, "filing_files"), chosen, forms)
    return filing_records(docs, run_ts, limit, spaced_labels)


def store_filings(spark: SparkSession, records: DataFrame, table: str, batch: int | None = None,
                  order: Sequence[str] = ("ticker", "form_order", "accession_number")) -> int:
    """Quarantine records missing a required field, skip-upsert the rest by accession.

    The number of records built per symbol and form goes to ``<table>/_fetched/batch=<id>``.
    Returns the number of new accessions.
    """
    batch = next_batch(spark, table) if batch is None else batch
    extra = tuple(c for c in order if c not in FILINGS.schema.fieldNames())
    with staged_batch(spark, conform(records, FILINGS, extra=extra), table, batch) as ok:
        ok.groupBy("ticker", "filing_type").count().write.mode("overwrite").parquet(f"{table}/_fetched/batch={batch}")
        return upsert_skip(
            spark, ok, table, FILINGS.keys, order, batch, FILINGS.schema,
        )


# ---------------------------------------------------------------- queries


def ingest_filings(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                   table: str | None = None, spaced_labels: bool = False) -> DataFrame:
    """Run the filings job into a stored table and return the stored rows."""
    table = table or fresh_work_dir(spark, "filings")
    saved = store_filings(spark, build_filings(spark, base, run_ts, spaced_labels=spaced_labels), table)
    log.info("filings: %d new accessions in %s", saved, table)
    return read_table(spark, table, FILINGS.schema, "skip")


def ingest_from_disk(spark: SparkSession, config: str, folder: str, run_ts: dt.datetime | None = None,
                     table: str | None = None) -> DataFrame:
    """Store the filings that a download folder holds for the tickers of a configuration file.

    All downloaded accessions of the wanted forms count, not only the latest.  File contents are
    read for primary files alone.  Of several folders with one accession number the first usable
    one is stored, by list position, then form.
    """
    table = table or fresh_work_dir(spark, "filings")
    tickers = [t.upper() for t in configured_tickers(config)]
    if not tickers:
        log.warning("filings: %s lists no tickers", config)
        return spark.createDataFrame([], FILINGS.schema)
    listed = spark.createDataFrame([(t, i) for i, t in enumerate(dict.fromkeys(tickers))], "ticker string, position int")
    forms = spark.createDataFrame([(f,) for f in ops.FILING_FORMS], "filing_type string")
    listing = file_listing(list_filings(listed.crossJoin(forms), folder))  # the folders to look in are this product
    primary = materialize(ops.primary_filing_file(ops.filing_candidates(listing)), "primary-files")
    docs = read_files(primary.repartition(1 + primary.count() // FILES_A_TASK), folder).select(*ops.ACCESSION_KEY, utf8_text(F.col("content")).alias("text"))
    saved = store_filings(spark, filing_records(docs, run_ts).join(F.broadcast(listed), "ticker"), table, order=["position", "form_order"])
    log.info("filings: %d new accessions in %s", saved, table)
    return read_table(spark, table, FILINGS.schema, "skip")


def scan_filing_files(spark: SparkSession, base: str) -> DataFrame:
    """Every file of the filing tree with ticker, form and accession from its path, and its UTF-8 text."""
    return scan_files(read_landed(spark, base, "filing_files"))


def filing_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Files that can be a primary document: 10-K, 10-Q or 8-K, a text suffix, over 1,000 bytes."""
    return ops.filing_candidates(file_listing(read_landed(spark, base, "filing_files")))


def latest_filings(spark: SparkSession, base: str, n: int = 1, forms=ops.FILING_FORMS) -> DataFrame:
    """The ``n`` most recent listed filings per symbol and form, from the filing index."""
    return ops.latest_filings(read_landed(spark, base, "filing_index"), n, forms)


def primary_filing_file(spark: SparkSession, base: str) -> DataFrame:
    """The primary file of each downloaded accession: the largest candidate, whatever its suffix."""
    return ops.primary_filing_file(filing_candidates(spark, base))


def _all_primary_docs(spark, base):
    return primary_documents(read_landed(spark, base, "filing_files"))


def clean_filing_text(spark: SparkSession, base: str) -> DataFrame:
    """Plain text of each accession's primary file (blocks, tags and entities removed)."""
    return ops.clean_filing_text(_all_primary_docs(spark, base)).select("accession_number", "clean")


def drop_noise_filings(spark: SparkSession, base: str) -> DataFrame:
    """Clean filing texts that are neither empty nor made only of numbers and punctuation."""
    return ops.drop_noise_filings(clean_filing_text(spark, base))


def extract_filing_headers(spark: SparkSession, base: str) -> DataFrame:
    """Filed date, report period and company name read from each primary file's raw header."""
    return ops.extract_filing_headers(_all_primary_docs(spark, base)).select(
        "accession_number", "filed_date", "period_of_report", "company_name"
    )


def truncate_content(spark: SparkSession, base: str, limit: int = ops.CONTENT_LIMIT) -> DataFrame:
    """Clean filing text cut at ``limit`` characters, with the truncation marker and a flag."""
    return ops.truncate_content(drop_noise_filings(spark, base), limit).select(
        "accession_number", "content", "truncated"
    )


def filing_urls(spark: SparkSession, base: str) -> DataFrame:
    """The company-browse link stored with each accession that has a primary file."""
    return ops.filing_urls(primary_filing_file(spark, base))


def conform_filings(spark: SparkSession, base: str, run_ts=None, work: str | None = None) -> DataFrame:
    """Status of every built filing record against the filings schema.

    Accepted records go to ``<work>/accepted``, rejected ones to ``<work>/quarantine``.
    """
    checked = write_conformed(spark, conform(build_filings(spark, base, run_ts), FILINGS),
                              work or fresh_work_dir(spark, "conformed-filings"), FILINGS.schema)
    return checked.select(
        "accession_number", "status", "reason", (F.col("filed_date") != "").alias("filed_date_found")
    )


def filing_counts_by_form(spark: SparkSession, base: str) -> DataFrame:
    """Listed filings per symbol and form, with first and latest listing dates."""
    idx = read_landed(spark, base, "filing_index").select(
        "ticker", "filing_type", "accession_number", "listed_date"
    )
    return idx.groupBy("ticker", "filing_type").agg(
        F.count_distinct("accession_number").alias("filings"),
        F.min("listed_date").alias("first_listed"),
        F.max("listed_date").alias("last_listed"),
        F.count_distinct(F.when(F.col("listed_date").isNull(), F.col("accession_number"))).alias("undated"),
    )


def filing_download_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Chosen latest filings that the job cannot store, with the first reason that applies."""
    files = read_landed(spark, base, "filing_files")
    chosen = chosen_filings(read_landed(spark, base, "watchlist"), read_landed(spark, base, "filing_index"))
    key = ops.ACCESSION_KEY
    listing = file_listing(files)
    downloaded = listing.select(*key).distinct().withColumn("has_files", F.lit(True))
    with_primary = ops.primary_filing_file(ops.filing_candidates(listing).join(chosen.select(*key), key, "left_semi"))
    docs = primary_documents(files, chosen)
    texts = ops.clean_filing_text(docs).select(*key, (~ops.is_noise(F.col("clean"))).alias("has_text"))
    status = (
        chosen.select(*key)
        .join(downloaded, key, "left")
        .join(with_primary.select(*key).withColumn("has_primary", F.lit(True)), key, "left")
        .join(texts, key, "left")
    )
    reason = (
        F.when(F.col("has_files").isNull(), "not_downloaded")
        .when(F.col("has_primary").isNull(), "no_primary")
        .when(~F.coalesce(F.col("has_text"), F.lit(False)), "no_text")
    )
    return status.select(*key, reason.alias("reason")).where(F.col("reason").isNotNull())


def filing_text_changes(spark: SparkSession, base: str) -> DataFrame:
    """How much each symbol's newest filing of a form differs from the one before, in length and words."""
    texts = ops.drop_noise_filings(ops.clean_filing_text(_all_primary_docs(spark, base)))
    return ops.text_changes(texts, read_landed(spark, base, "filing_index"))


def filing_figures(spark: SparkSession, base: str) -> DataFrame:
    """The figures in the tables of the stored filings, with their row labels."""
    chosen = chosen_filings(read_landed(spark, base, "watchlist"), read_landed(spark, base, "filing_index"))
    docs = primary_documents(read_landed(spark, base, "filing_files"), chosen)
    stored = ingest_filings(spark, base).select(*ops.ACCESSION_KEY)
    return figures.filing_figures(docs.join(stored, ops.ACCESSION_KEY, "left_semi"))


def count_occurrences(text, phrase: str):
    """Non-overlapping occurrences of ``phrase`` in ``text`` (both already lower-cased)."""
    return F.size(F.split(text, F.lit(_quote(phrase)))) - 1


def _quote(s: str) -> str:
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def filing_search(spark: SparkSession, base: str, phrase: str = "revenue",
                  table: DataFrame | None = None) -> DataFrame:
    """Stored filings containing ``phrase`` (Unicode case-insensitive) with hit counts."""
    if not phrase:
        raise ValueError("phrase must be non-empty")
    stored = table if table is not None else ingest_filings(spark, base)
    low = F.lower("content")
    needle = phrase.lower()
    hits = F.when(F.instr(low, needle) > 0, count_occurrences(low, needle)).otherwise(F.lit(0))
    return stored.select("accession_number", "ticker", "filing_type", hits.cast("bigint").alias("hits")).where(
        F.col("hits") > 0
    )


def filing_header_coverage(spark: SparkSession, base: str, table: DataFrame | None = None) -> DataFrame:
    """Per form: how many stored filings have a filed date, a period and a header name."""
    stored = table if table is not None else ingest_filings(spark, base)
    return stored.groupBy("filing_type").agg(
        F.count(F.lit(1)).alias("filings"),
        F.count_if(F.col("filed_date") != "").alias("with_filed_date"),
        F.count_if(F.col("period_of_report") != "").alias("with_period"),
        F.count_if(F.col("company_name") != F.col("ticker")).alias("name_from_header"),
        F.count_if(F.col("content").endswith(F.lit(ops.TRUNCATION_MARKER))).alias("truncated"),
    )
