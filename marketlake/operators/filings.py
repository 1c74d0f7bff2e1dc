"""Filing steps: choose the latest filings, pick each one's primary file, reduce it to text.

Ranking runs on metadata only (index rows, file paths and sizes); file content is read
for the winning files alone, and only after the winners are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.text import filing_plain_text, unicode_strip
from marketlake.session import materialize

# Forms the filings job keeps (exact match: '10-K/A' is not a 10-K).
FILING_FORMS = ("10-K", "10-Q", "8-K")
# Text suffixes of a primary document, in tie-break order (case-sensitive).
TEXT_SUFFIXES = (".htm", ".html", ".txt")
# A candidate file must be larger than this many bytes.
MIN_PRIMARY_BYTES = 1000
# Stored text is cut at this many characters and the marker appended.
CONTENT_LIMIT = 10_000_000
TRUNCATION_MARKER = "\n...[TRUNCATED TO FIT DB LIMIT]..."
# Company-browse link stored with every filing; it always names form 10-K.
BROWSE_URL_PREFIX = "https://www.sec.gov/cgi-bin/browse-edgar?action=getcompany&CIK="
BROWSE_URL_SUFFIX = "&type=10-K&dateb=&owner=include&count=40"

# Nothing but digits, whitespace and . , - $ % ( ): an empty filing, or one of numbers and punctuation.
_NOISE = r"(?U)^[\d\s.,\-$%()]*$"
_FILED = r"(?iU)FILED-AS-OF-DATE[:\s>]+(\d{8})"
_PERIOD = r"(?iU)PERIOD-OF-REPORT[:\s>]+(\d{8})"
_COMPANY = r"(?iU)COMPANY-CONFORMED-NAME[:\s>]+([^\n<]+)"
# Opt-in: also accept the spaced labels of real submission headers
# ("FILED AS OF DATE:", "CONFORMED PERIOD OF REPORT:", "COMPANY CONFORMED NAME:").
_FILED_ANY = r"(?iU)FILED[- ]AS[- ]OF[- ]DATE[:\s>]+(\d{8})"
_PERIOD_ANY = r"(?iU)PERIOD[- ]OF[- ]REPORT[:\s>]+(\d{8})"
_COMPANY_ANY = r"(?iU)COMPANY[- ]CONFORMED[- ]NAME[:\s>]+([^\n<]+)"

ACCESSION_KEY = ["ticker", "filing_type", "accession_number"]


def may_be_primary(forms=FILING_FORMS, min_bytes: int = MIN_PRIMARY_BYTES) -> Column:
    """Whether a file can be a primary document, by its path and size alone."""
    return (F.col("length") > min_bytes) & F.col("path").rlike(r"\.(?:html?|txt)$") & F.get(F.split("path", "/"), F.lit(2)).isin(list(forms))


def filing_candidates(listing: DataFrame, forms=FILING_FORMS, min_bytes: int = MIN_PRIMARY_BYTES) -> DataFrame:
    """Files that can be a primary document: wanted form, text suffix, over ``min_bytes``."""
    suffix = F.regexp_extract("file_name", r"(\.html?|\.txt)$", 1)
    return listing.where(
        F.col("filing_type").isin(list(forms)) & (suffix != "") & (F.col("length") > min_bytes)
    ).select("path", "ticker", "filing_type", "accession_number", suffix.alias("suffix"), "length")


def latest_filings(index: DataFrame, n: int = 1, forms=FILING_FORMS) -> DataFrame:
    """The ``n`` most recent listed filings per symbol and form.

    Ranked by listing date (NULL last), then accession number, both descending.
    Re-delivered copies are removed first by an aggregate that combines map-side, so
    copies of one row never pile up; the rank filter then runs per partition before
    the shuffle (window group limit), sending at most ``n`` rows per symbol and form
    from each partition.
    """
    order = Window.partitionBy("ticker", "filing_type").orderBy(
        F.col("listed_date").desc_nulls_last(), F.col("accession_number").desc()
    )
    listed = (
        index.where(F.col("filing_type").isin(list(forms)))
        .select("ticker", "filing_type", "accession_number", "listed_date")
        .distinct()
    )
    return (
        listed.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("ticker", "filing_type", "accession_number", "listed_date", F.col("rank").cast("int"))
    )


def primary_filing_file(candidates: DataFrame) -> DataFrame:
    """Largest candidate of each accession; ties: suffix order, then the smaller path.

    A min-aggregate over a struct sort key combines map-side, so an accession with
    many files never gathers them in one task.
    """
    suffix_rank = F.array_position(F.array(*[F.lit(s) for s in TEXT_SUFFIXES]), F.col("suffix"))
    best = F.min(F.struct((-F.col("length")).alias("neg_len"), suffix_rank.alias("sfx"), F.col("path")))
    return candidates.groupBy(*ACCESSION_KEY).agg(best.alias("b")).select(
        *ACCESSION_KEY, F.col("b.path").alias("path"), (-F.col("b.neg_len")).alias("length")
    )


def clean_filing_text(raw: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``clean``: markup-free, entity-decoded, whitespace-collapsed text."""
    return raw.withColumn("clean", filing_plain_text(F.col(text_col)))


def is_noise(clean):
    return clean.rlike(_NOISE)


def drop_noise_filings(cleaned: DataFrame) -> DataFrame:
    """Drop filings whose clean text is empty or only numbers and punctuation.

    The text passes as a list of none or one: a plain filter would be pushed below the cleaning
    and clean every text twice.
    """
    kept = F.explode(F.filter(F.array("clean"), lambda text: ~is_noise(text))).alias("clean")
    return cleaned.select(*(kept if c == "clean" else F.col(c) for c in cleaned.columns))


def header_columns(text, ticker, spaced_labels: bool = False) -> list:
    """filed_date, period_of_report ('' when absent) and company_name (else the ticker).

    Labels are matched case-insensitively in the raw text, first match.  By default
    only the hyphenated labels count; ``spaced_labels`` also accepts spaced ones.
    """
    filed, period, company = (_FILED_ANY, _PERIOD_ANY, _COMPANY_ANY) if spaced_labels else (_FILED, _PERIOD, _COMPANY)
    name = unicode_strip(F.regexp_extract(text, company, 1))
    return [
        F.regexp_extract(text, filed, 1).alias("filed_date"),
        F.regexp_extract(text, period, 1).alias("period_of_report"),
        F.when(name == "", ticker).otherwise(name).alias("company_name"),
    ]


def extract_filing_headers(raw: DataFrame, text_col: str = "text", spaced_labels: bool = False) -> DataFrame:
    return raw.select("*", *header_columns(F.col(text_col), F.col("ticker"), spaced_labels))


def truncate_column(clean, limit: int = CONTENT_LIMIT):
    over = F.length(clean) > limit
    cut = F.concat(F.substring(clean, 1, limit), F.lit(TRUNCATION_MARKER))
    return F.when(over, cut).otherwise(clean), over


def truncate_content(df: DataFrame, limit: int = CONTENT_LIMIT) -> DataFrame:
    """Cut ``clean`` at ``limit`` characters (code points) and append the marker."""
    content, over = truncate_column(F.col("clean"), limit)
    return df.withColumn("content", content).withColumn("truncated", over)


def text_changes(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Length and vocabulary of each symbol's newest filing of a form, compared with the one before.

    ``texts`` holds the accession key and the ``clean`` text.  Filings are ordered by listing
    day (unlisted last), then accession number, newest first; symbols with one filing of a form
    give no row.  Words are runs of letters of the lower-cased text.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("clean"), F.lit(r"\p{L}+"), F.lit(0)))
    texts = materialize(texts.select(*ACCESSION_KEY, F.length("clean").cast("long").alias("length"), words.alias("words")), "filing-words")
    newest_first = Window.partitionBy("ticker", "filing_type").orderBy(
        F.col("listed_date").desc_nulls_last(), F.col("accession_number").desc())
    listed = index.groupBy(*ACCESSION_KEY).agg(F.max("listed_date").alias("listed_date"))
    pairs = (texts.select(*ACCESSION_KEY).join(listed, ACCESSION_KEY, "left")
             .select(*ACCESSION_KEY, F.row_number().over(newest_first).alias("rank"),
                     F.lead("accession_number").over(newest_first).alias("previous_accession"))
             .where("rank = 1 and previous_accession is not null").drop("rank"))
    previous = texts.select("ticker", "filing_type", F.col("accession_number").alias("previous_accession"),
                            F.col("length").alias("old_length"), F.col("words").alias("old_words"))
    # Word lists take far less room in files than in memory; by their files' size they would be broadcast.
    both = pairs.join(texts.hint("merge"), ACCESSION_KEY).join(previous.hint("merge"), ["ticker", "filing_type", "previous_accession"])
    counted = both.select("*", F.size(F.array_except("words", "old_words")).cast("long").alias("words_added"),
                          F.size(F.array_except("old_words", "words")).cast("long").alias("words_dropped"))
    changed, total = F.col("words_added") + F.col("words_dropped"), F.size("words") + F.col("words_dropped")
    return counted.select(*ACCESSION_KEY, "previous_accession", "length", (F.col("length") - F.col("old_length")).alias("length_change"),
                          "words_added", "words_dropped", F.when(total > 0, changed / total).otherwise(0.0).alias("vocabulary_change"))


def browse_url(ticker):
    """The regulator's company-browse link; the ticker is inserted unescaped."""
    return F.concat(F.lit(BROWSE_URL_PREFIX), ticker, F.lit(BROWSE_URL_SUFFIX))


def filing_urls(primary: DataFrame) -> DataFrame:
    return primary.select("accession_number", "ticker", browse_url(F.col("ticker")).alias("url"))
