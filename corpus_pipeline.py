"""From raw documents to packed training sequences.

Every stage takes (spark, documents, tables folder) and works on what the stage
before it kept. ``run`` writes each result and reads it again, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ludica.llm.line_quality import keep_good, train
from ludica.llm.near_copies import keep_one_of_each
from ludica.llm.saved import saved
from ludica.llm.secret_scan import mask_secrets
from ludica.llm.sequence_packing import pack_documents
from ludica.llm.source_mix import mix_sources
from ludica.sources.tables import read_table


def keep_good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines are more likely good than bad, by a classifier trained on the folder's labels."""
    field = train(documents, read_table(spark, folder, "labels"))
    return keep_good(documents, field)


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(documents, shingle_words=4, most_bits=4)


def hide_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret and ``n_chars`` to match."""
    return mask_secrets(documents).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that every source nears its share of the words."""
    return mix_sources(documents)


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Where the tokens of every document lie in sequences of 2,048."""
    return pack_documents(documents)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
