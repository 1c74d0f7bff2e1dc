"""What the stored tables know about each symbol: dossiers, and texts that answer a question.

Both read the stocks, news and filings tables.  Pass stored tables to use them as they are;
without them the jobs are run over the landing folder first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators import panel
from marketlake.operators import stocks as stock_ops
from marketlake.operators.bars import price_change
from marketlake.operators.filings import FILING_FORMS
from marketlake.plans.common import symbols_of
from marketlake.plans.filings import ingest_filings
from marketlake.plans.news import ingest_news, publication_day
from marketlake.plans.stocks import ingest_stocks
from marketlake.session import materialize
from marketlake.sources.landing import read_landed
from marketlake.sources.quotes import parsed_quotes

# BM25's saturation of repeated words and its weight of the text length.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _sorted_list(order: list[Column], row: Column) -> Column:
    """All rows of a group as one list in the given order."""
    keyed = F.struct(*(c.alias(f"k{i}") for i, c in enumerate(order)), row.alias("row"))
    return F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["row"])


def symbol_dossier(spark: SparkSession, base: str, stocks: DataFrame | None = None, news: DataFrame | None = None,
                   filings: DataFrame | None = None) -> DataFrame:
    """One record for each requested symbol: profile, price change over the year, filings and articles.

    Filings are listed by form, then accession number; articles that mention the symbol by
    publication day, newest first and unknown days last, then by URL.  A symbol without stored
    rows has nulls and empty lists.  The lists hold titles and keys only, never texts.
    """
    stocks = stocks if stocks is not None else ingest_stocks(spark, base)
    news = news if news is not None else ingest_news(spark, base)
    filings = filings if filings is not None else ingest_filings(spark, base)
    symbols = materialize(symbols_of(read_landed(spark, base, "watchlist")).withColumnRenamed("ticker", "symbol"), "symbols")
    first, last = F.get("price_history", F.lit(0))["close"], F.get("price_history", F.size("price_history") - 1)["close"]
    profiles = stocks.select(F.col("ticker").alias("symbol"), "company_name", "sector", "current_price", "recommendation",
                             price_change(last, first).alias("year_change"))
    form = F.array_position(F.array(*map(F.lit, FILING_FORMS)), F.col("filing_type"))
    filed = filings.groupBy(F.col("ticker").alias("symbol")).agg(
        _sorted_list([form, F.col("accession_number")], F.struct("filing_type", "accession_number", "filed_date")).alias("filings"))
    mentions = news.select(F.explode(F.array_distinct("tickers_mentioned")).alias("symbol"),
                           publication_day(F.col("published_at")).alias("day"), "title", "url").join(symbols, "symbol", "left_semi")
    newest_first = [F.col("day").isNull(), -F.unix_date("day"), F.col("url")]
    articles = mentions.groupBy("symbol").agg(_sorted_list(newest_first, F.struct("day", "title", "url")).alias("articles"))
    return symbols.join(profiles, "symbol", "left").join(filed, "symbol", "left").join(articles, "symbol", "left").select(
        "symbol", "company_name", "sector", "current_price", "recommendation", "year_change",
        *(F.coalesce(c, F.array().cast(dict(t.dtypes)[c])).alias(c) for c, t in (("filings", filed), ("articles", articles))))


def text_words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased, repeats kept."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def _occurrences(words: str, word: str) -> Column:
    return F.size(F.filter(words, lambda w: w == word))


def rank_texts(texts: DataFrame, question: str, k: int = 5) -> DataFrame:
    """The ``k`` texts of each symbol that answer a question best, by BM25: symbol, rank, source, id, score.

    ``texts`` has source, id, text and the list of symbols it belongs to.  Every text is read once
    and reduced to its length and its counts of the question's words; word statistics cover all
    texts.  Texts without any of the words are left out.  Ties go by source, then id.
    """
    spark = texts.sparkSession
    asked = spark.range(1).select(F.array_sort(F.array_distinct(text_words(F.lit(question)))).alias("words")).first()["words"]
    if not asked:
        return spark.createDataFrame([], "symbol string, rank int, source string, id string, score double")
    words = texts.select("source", "id", "symbols", text_words(F.coalesce("text", F.lit(""))).alias("words"))
    hits = words.select("source", "id", "symbols", F.size("words").alias("length"),
                        F.filter("words", lambda w: w.isin(asked)).alias("hits"))
    counts = [_occurrences("hits", word).alias(f"n{i}") for i, word in enumerate(asked)]
    counted = materialize(hits.select("source", "id", "symbols", "length", *counts), "question-words")
    total = counted.agg(F.count("*").alias("texts"), F.avg("length").alias("length"),
                        *(F.count_if(F.col(f"n{i}") > 0).alias(f"n{i}") for i in range(len(asked)))).first()
    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(total["length"] or 1.0))
    score = F.lit(0.0)
    for i in range(len(asked)):
        rarity = math.log(1 + (total["texts"] - total[f"n{i}"] + 0.5) / (total[f"n{i}"] + 0.5))
        score += F.lit(rarity) * F.col(f"n{i}") * (SATURATION + 1) / (F.col(f"n{i}") + norm)
    found = counted.where(F.greatest(F.lit(0), *(F.col(f"n{i}") for i in range(len(asked)))) > 0).select(
        F.explode(F.array_distinct("symbols")).alias("symbol"), "source", "id", F.round(score, 6).alias("score"))
    best_first = Window.partitionBy("symbol").orderBy(F.col("score").desc(), "source", "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("symbol", "rank", "source", "id", "score")


def stored_texts(news: DataFrame, filings: DataFrame) -> DataFrame:
    """Stored articles and filings as texts with source, id and the symbols they belong to."""
    return news.select(F.lit("news").alias("source"), F.col("url").alias("id"), F.concat_ws("\n", "title", "content").alias("text"),
                       F.col("tickers_mentioned").alias("symbols")).unionByName(
        filings.select(F.lit("filings").alias("source"), F.col("accession_number").alias("id"), F.col("content").alias("text"),
                       F.array("ticker").alias("symbols")))


def relevant_context(spark: SparkSession, base: str, question: str = "revenue growth and debt risk", k: int = 5,
                     news: DataFrame | None = None, filings: DataFrame | None = None) -> DataFrame:
    """The stored articles and filings of each requested symbol that answer a question best."""
    news = news if news is not None else ingest_news(spark, base)
    filings = filings if filings is not None else ingest_filings(spark, base)
    requested = symbols_of(read_landed(spark, base, "watchlist")).withColumnRenamed("ticker", "symbol")
    # Statistics cover all stored texts; only then are the requested symbols kept.
    return rank_texts(stored_texts(news, filings), question, k).join(requested, "symbol", "left_semi")


def point_in_time_panel(spark: SparkSession, base: str) -> DataFrame:
    """A research table free of hindsight: what was known at each month's end, and the return that followed."""
    valid = stock_ops.valid_quotes(parsed_quotes(read_landed(spark, base, "quotes"), dedupe=False))
    return panel.point_in_time_panel(stock_ops.stock_profiles(valid), read_landed(spark, base, "price_bars"), read_landed(spark, base, "filing_index"))
