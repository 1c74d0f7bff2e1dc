"""Landed RSS downloads turned into ordered feed entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.xml import item_blocks, parse_item

DOWNLOAD_COLS = ("fetch_id", "run_id", "feed_pos", "ticker_pos", "ticker", "fetched_at", "landed_at")
ENTRY_FIELDS = ("title", "link", "id", "published", "description", "source_title", "source_href")


def item_rows(payloads: DataFrame, cap: int | None = None) -> DataFrame:
    """One row per complete item block with its 0-based position in the document.

    With ``cap``, blocks at positions ``>= cap`` are dropped before any parsing; the
    position still counts every block, malformed ones included.
    """
    rows = payloads.select(
        *DOWNLOAD_COLS, F.posexplode(item_blocks(F.col("xml"))).alias("entry_pos", "block")
    )
    if cap is not None:
        rows = rows.where(F.col("entry_pos") < cap)
    return rows.repartition("fetch_id")


def scan_feed_entries(payloads: DataFrame, cap: int | None = None) -> DataFrame:
    """Entries of every download with their raw fields, in document order.

    A block that is not well-formed yields no row but keeps its position; NULL or
    item-less documents yield nothing.  Re-delivered downloads (same ``fetch_id``)
    count once.  Item blocks are shuffled by ``fetch_id``: this serves the copy removal, and
    the parse runs spread over all tasks.  Copies go before it, as Spark does not know how
    rows are spread once Python has read them.
    """
    parsed = item_rows(payloads, cap).dropDuplicates(["fetch_id", "entry_pos"]).select(
        *DOWNLOAD_COLS, "entry_pos", parse_item(F.col("block")).alias("it")
    )
    return parsed.where(F.col("it.ok")).select(*DOWNLOAD_COLS, "entry_pos", *[F.col(f"it.{f}").alias(f) for f in ENTRY_FIELDS])
