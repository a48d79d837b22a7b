"""Mixing sources: repeat or thin out documents so that every source nears a target share of the words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ludica.llm.saved import saved
from ludica.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

# Coins tried per source; the one whose total comes nearest to the target is used.
COINS = 32


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   most_repeats: float = 3) -> DataFrame:
    """(source, source_size, target) for a table of (source, size).

    Sources in code-point order, null last, take the weights in turn. Targets
    share the total size by weight; none exceeds ``most_repeats`` times its
    source's size, and what is cut off goes to the others by weight. The result
    is the level at which ``least(cap, level * weight)`` adds up to the total:
    in the order of cap / weight, the first source that stays below its cap
    fixes it.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before = Window.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("place", F.row_number().over(in_order))
            .withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("left_size", F.sum("source_size").over(everything)
                        - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            .withColumn("left_weight", F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("level_here", F.col("left_size") / F.col("left_weight"))
            .withColumn("level", F.max(F.when(F.col("level_here") < F.col("full_at"), F.col("level_here")))
                        .over(everything))
            .select("source", "source_size",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _coin(seed: Column) -> Column:
    """A number in [0, 1) fixed by the document and the seed."""
    return (F.pmod(F.xxhash64(F.coalesce(F.col("doc_id"), F.lit(-1)), seed), F.lit(1 << 52))
            / F.lit(float(1 << 52)))


def repetition_rates(sizes: DataFrame, **targets) -> DataFrame:
    """(source, source_size, target, whole, part, seed): how often each source's documents are taken.

    A document is taken ``whole`` times, and once more if its coin with ``seed``
    falls below ``part``. Of ``COINS`` seeds each source gets the one whose
    words come nearest to its target.
    """
    rates = saved(source_targets(sizes, **targets)
                  .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
                  # A rate of 2.9999999 or 3.0000001 is a rounding error of 3.
                  .withColumn("rate", F.round("rate", 9))
                  .withColumn("whole", F.floor("rate").cast("int"))
                  .withColumn("part", F.col("rate") - F.col("whole")), "source-rates")
    drawn = (_with_rates(sizes, rates)
             .groupBy(F.col("rate_of").alias("source"))
             .agg(F.array(*[F.sum(F.when(_coin(F.lit(seed)) < F.col("part"), F.col("size")).otherwise(0))
                            for seed in range(COINS)]).alias("drawn")))
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    misses = F.transform("drawn", lambda words: F.abs(words - wanted))
    return (rates.alias("r").join(drawn.alias("d"), F.col("r.source").eqNullSafe(F.col("d.source")))
            .select("r.*", (F.array_position(misses, F.array_min(misses)) - 1).cast("int").alias("seed")))


def _with_rates(documents: DataFrame, rates: DataFrame) -> DataFrame:
    return documents.join(rates.withColumnRenamed("source", "rate_of"),
                          documents["source"].eqNullSafe(F.col("rate_of")))


def _copies() -> Column:
    return F.col("whole") + (_coin(F.col("seed")) < F.col("part")).cast("int")


def word_sizes(documents: DataFrame) -> DataFrame:
    return saved(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")), "word-sizes")


def mix_sources(documents: DataFrame, **targets) -> DataFrame:
    """Documents repeated or left out so that each source nears its target; columns unchanged.

    Only ``doc_id``, ``source`` and ``text`` are read. A null text has no words,
    documents without a source form one source of their own, and rows that share
    a ``doc_id`` and source are taken equally often. An empty table stays empty.
    """
    rates = saved(repetition_rates(word_sizes(documents), **targets), "mix-rates")
    named = rates.select(F.struct("source", "whole", "part", "seed").alias("mix_rate"))
    copies = (F.col("mix_rate.whole")
              + (_coin(F.col("mix_rate.seed")) < F.col("mix_rate.part")).cast("int"))
    # Packed into one column, the documents' own names can't clash with those used here.
    packed = documents.select("doc_id", F.struct("*").alias("document"))
    return (packed.join(named, F.col("document.source").eqNullSafe(F.col("mix_rate.source")))
            .select("document", F.explode(F.array_repeat(F.lit(True), copies)))
            .select("document.*"))


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes from it."""
    sizes = word_sizes(read_table(spark, folder, "documents"))
    rates = saved(repetition_rates(sizes), "mix-rates")
    return (_with_rates(sizes, rates)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * _copies()).cast("long").alias("taken")))
