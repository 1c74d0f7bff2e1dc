"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import read_table
from marketlake.session import materialize

SEED = 20_260_105
# A source's documents are put in a seeded order through this many buckets, so that no
# task has to order a whole source.
ORDER_BUCKETS = 1024
# Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def count_words(text: str = "text"):
    """Words separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _water_level(sources: DataFrame, total: float) -> float:
    """The amount per unit of weight at which the sources, held at their caps, share the total.

    Each pass clamps the sources above their cap and spreads the excess over the others;
    only sums come to the driver.
    """
    clamped, level = -1, 0.0
    while True:
        over = F.col("cap") <= F.lit(level) * F.col("weight")
        row = sources.agg(F.count_if(over).alias("n"), F.sum(F.when(over, F.col("cap"))).alias("held"),
                          F.sum(F.when(~over, F.col("weight"))).alias("weight")).first()
        if row.n == clamped or not row.weight:
            return level
        clamped, level = row.n, (total - (row.held or 0.0)) / row.weight


def mix_sources(docs: DataFrame, weights: DataFrame, max_epochs: int = 3, seed: int = SEED) -> DataFrame:
    """Decide how many words of each document a weighted mix of all sources takes.

    ``weights`` gives a positive weight for each source (null is a source too; one without a
    weight gets nothing).  The mix is as large as the input.  A source's share follows its
    weight but stops at ``max_epochs`` times its size; the excess goes to the others by
    weight.  A source is repeated whole as often as its target allows, then its documents
    are taken in a seeded order until the target is met, the last one in part.

    Returns doc_id, source, size, source_size, target and taken (words, repeats counted),
    one row per input row.  Null and empty texts have size 0 and take nothing.  Other
    columns are left out.  The result depends on the rows and the seed alone.
    """
    key = [F.coalesce("source", F.lit("")).alias("key"), F.col("source").isNull().alias("unnamed")]
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = materialize(docs.select("doc_id", "source", *key, count_words().alias("size"), order.alias("order"),
                                    F.pmod(order, F.lit(ORDER_BUCKETS)).alias("bucket")), "mix-sizes")
    weights = weights.select(*key, F.col("weight").cast("double").alias("weight"))
    buckets = sized.groupBy("key", "unnamed", "bucket").agg(F.sum("size").alias("words"))
    sources = materialize(buckets.groupBy("key", "unnamed").agg(F.sum("words").alias("source_size"))
                          .join(weights, ["key", "unnamed"], "left").fillna(0.0, ["weight"])
                          .withColumn("cap", F.when(F.col("weight") > 0, F.col("source_size") * float(max_epochs))
                                      .otherwise(0.0)), "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = _water_level(sources, float(total))
    target = F.least("cap", F.lit(level) * F.col("weight"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = (sources.withColumn("target", target).withColumn("whole", whole)
               .withColumn("rest", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))
               .select("key", "unnamed", "source_size", "target", "whole", "rest"))
    earlier = Window.partitionBy("key", "unnamed").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (buckets.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
               .join(sources, ["key", "unnamed"]).drop("words"))
    within = (Window.partitionBy("key", "unnamed", "bucket").orderBy("order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(within), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), left))
    return (sized.join(buckets, ["key", "unnamed", "bucket"])
            .withColumn("taken", (F.col("whole") * F.col("size") + part).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "taken"))


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Weights for the sources in code-point order, null last, repeating the cycle.

    The order is taken over one row per source.
    """
    names = docs.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.select("source", F.element_at(F.array(*map(F.lit, cycle)),
                                               F.pmod(place, F.lit(len(cycle))) + 1).alias("weight"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the weighted mix takes from each document."""
    docs = read_table(spark, base_dir, "documents")
    return mix_sources(docs, cycled_weights(docs)).drop("source")
