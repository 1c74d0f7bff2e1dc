"""Alerts on quotes that arrive as a stream: price jumps and changed recommendations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators import stocks as stock_ops
from marketlake.operators import tables
from marketlake.operators.bars import is_number, price_change
from marketlake.session import fresh_work_dir, materialize
from marketlake.sources.quotes import parsed_quotes
from marketlake.streaming.incremental import landed_files, landed_stream, run_until_done

ALERTS_SCHEMA = ("ticker_pos bigint, landed_at timestamp, ticker string, change double, "
                 "previous_recommendation string, recommendation string")
# What is known of a ticker: its last price and recommendation, and the latest quote applied.
KNOWN_SCHEMA = "ticker string, landed_at timestamp, ticker_pos bigint, price double, recommendation string"

def _place() -> Column:
    """A quote's place in landing order."""
    return F.struct("landed_at", "ticker_pos")


def _last(column: str) -> Column:
    """A group's latest value that is not NULL."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), _place())).alias(column)


def with_last_known(quotes: DataFrame) -> DataFrame:
    """Quotes with ``known_price`` and ``known_recommendation``: the last ones of earlier quotes.

    A ticker's quotes are cut into hours.  What is known before an hour comes from one row for
    each earlier hour, so that a ticker with very many quotes is spread over many tasks.
    """
    hour = F.date_trunc("hour", "landed_at").alias("hour")
    quotes = quotes.withColumn("hour", hour)
    earlier_hours = Window.partitionBy("ticker").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    in_hour = Window.partitionBy("ticker", "hour").orderBy("landed_at", "ticker_pos").rowsBetween(Window.unboundedPreceding, -1)
    values = ("price", "recommendation")
    hours = quotes.groupBy("ticker", "hour").agg(*map(_last, values)).select(
        "ticker", "hour", *(F.last(c, ignorenulls=True).over(earlier_hours).alias(f"before_{c}") for c in values))
    return quotes.select("*", *(F.last(c, ignorenulls=True).over(in_hour).alias(f"within_{c}") for c in values)).join(
        hours, ["ticker", "hour"]).select(
        *quotes.drop("hour").columns, *(F.coalesce(f"within_{c}", f"before_{c}").alias(f"known_{c}") for c in values))


def alerts_batch(spark: SparkSession, work: str, move: float) -> Callable[[DataFrame, int], None]:
    """Compare one micro-batch of quotes with what is known, store its alerts and what is known now.

    Both are written to the batch's own folders, so a replayed batch repeats no alert.
    """
    alerts_schema, known_schema = (spark.createDataFrame([], s).schema for s in (ALERTS_SCHEMA, KNOWN_SCHEMA))

    def apply(quotes: DataFrame, batch_id: int) -> None:
        known = tables.read_table(spark, f"{work}/known", known_schema, "replace", before=batch_id)
        valid = stock_ops.stock_profiles(stock_ops.valid_quotes(parsed_quotes(quotes)))
        price = F.when(is_number(F.col("current_price")) & (F.col("current_price") > 0), F.col("current_price"))
        applied = known.select("ticker", _place().alias("applied"))
        new = valid.select("ticker", "landed_at", "ticker_pos", price.alias("price"), "recommendation").join(applied, "ticker", "left").where(
            F.col("applied").isNull() | (_place() > F.col("applied"))).drop("applied").withColumn("new", F.lit(True))
        rows = materialize(known.withColumn("new", F.lit(False)).unionByName(new), "quotes-to-compare")
        change = price_change(F.col("price"), F.col("known_price"))
        jumped = F.coalesce(~F.isnan(change) & (F.abs(change) >= move), F.lit(False))
        changed = F.coalesce(F.col("recommendation") != F.col("known_recommendation"), F.lit(False))
        alerts = with_last_known(rows).where(F.col("new") & (jumped | changed)).select(
            "ticker_pos", "landed_at", "ticker", change.alias("change"), F.col("known_recommendation").alias("previous_recommendation"),
            "recommendation")
        tables.write_snapshot(spark, alerts.select(*alerts_schema.fieldNames()), f"{work}/alerts", batch_id)
        latest = rows.groupBy("ticker").agg(F.max(_place()).alias("at"), _last("price"), _last("recommendation"))
        tables.write_snapshot(spark, latest.select("ticker", "at.*", "price", "recommendation"), f"{work}/known", batch_id)

    return apply


def quote_alerts(spark: SparkSession, base: str, move: float = 0.1, quotes_path: str | None = None,
                 work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Process all newly landed quotes; returns every alert raised so far.

    A quote raises an alert when its price is at least ``move`` above or below the last known
    price of its ticker, or when its recommendation differs from the last known one.  Quotes
    arrive in landing order.  A ticker's quotes up to the latest one applied count as seen, so
    later copies of them raise nothing.
    """
    work = work or fresh_work_dir(spark, "quote-alerts")
    stream = landed_stream(spark, *landed_files(spark, base, "quotes", quotes_path), max_files=max_files)
    run_until_done(stream, alerts_batch(spark, work, move), f"{work}/_checkpoint")
    return tables.read_table(spark, f"{work}/alerts", spark.createDataFrame([], ALERTS_SCHEMA).schema, "skip")
