"""The downloaded filing tree: ``sec-edgar-filings/<TICKER>/<form>/<accession>/<file>``.

Ticker, form and accession are taken from the path, never from the content.  Files at
any other depth are stray and ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import utf8_text

FILING_PATH = r"^sec-edgar-filings/([^/]+)/([^/]+)/([^/]+)/([^/]+)$"


def with_path_parts(files: DataFrame) -> DataFrame:
    """Add ticker, filing_type, accession_number and file_name; drop stray paths."""
    parts = [
        F.regexp_extract("path", FILING_PATH, i).alias(name)
        for i, name in enumerate(("ticker", "filing_type", "accession_number", "file_name"), 1)
    ]
    return files.where(F.col("path").rlike(FILING_PATH)).select("*", *parts)


def file_listing(files: DataFrame) -> DataFrame:
    """Metadata of every filing file (no content is read)."""
    return with_path_parts(files.select("path", "length")).select(
        "path", "ticker", "filing_type", "accession_number", "file_name", "length"
    )


def scan_filing_files(files: DataFrame) -> DataFrame:
    """Every filing file with path parts and its text (UTF-8, invalid bytes removed)."""
    return with_path_parts(files).select(
        "path", "ticker", "filing_type", "accession_number", "file_name", "length",
        utf8_text(F.col("content")).alias("text"),
    )
