"""Dealing documents to shards of equal size by vector bin packing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ludica.llm.saved import saved
from ludica.llm.source_mix import count_words
from ludica.sources.tables import read_table

MEASURES = ("size", "words", "rows")
# Weights of the three in the dot product: sizes have to come out even, the others nearly so.
WEIGHTS = np.array([1, 0.1, 0.01])
# Groups above this share of all bytes, words or rows are placed first, in one
# list of at most three times the inverse.
LARGE_SHARE = 1 / 4096
# A group that fits no shard is split by document into pieces that fill this part of one,
# but have at least so many documents; fewer would come out uneven.
PIECE_OF_SHARD = 1 / 8
PIECE_ROWS = 32
# Rows dealt out by one task.
TASK_ROWS = 200_000

_PLACED = "doc_id long, size long, text_crc32 long, shard int, task int, place long"


def place_groups(measures: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Shard of each group, largest first.

    A group goes where the dot product of its bytes, words and rows with the
    shard's residual capacity is highest. ``capacity`` (shards x measures) is
    reduced in place and may become negative.
    """
    total = np.maximum(capacity.sum(axis=0), 1)
    demand = measures / total
    shards = np.empty(len(measures), np.int32)
    for group in np.argsort(-(demand @ WEIGHTS), kind="stable"):
        shard = int(np.argmax((capacity / total) @ (WEIGHTS * demand[group])))
        capacity[shard] -= measures[group]
        shards[group] = shard
    return shards


def place_large_groups(measures: np.ndarray, room: np.ndarray) -> list[np.ndarray]:
    """Shards of each large group's pieces: one piece if the group fits any shard as a whole.

    ``room`` (shards x measures) is reduced in place.
    """
    capacity = np.maximum(room.mean(axis=0), 1)
    chosen: list[np.ndarray] = [np.zeros(0, np.int32)] * len(measures)
    for group in np.argsort(-((measures / capacity) @ WEIGHTS), kind="stable"):
        size = measures[group]
        fits = (room >= size).all(axis=1)
        if fits.any():
            shard = int(np.argmax(np.where(fits, (room / capacity) @ (WEIGHTS * size / capacity), -np.inf)))
            room[shard] -= size
            chosen[group] = np.array([shard], np.int32)
        else:
            pieces = int(max(1, min(size[2] // PIECE_ROWS, np.ceil((size / capacity).max() / PIECE_OF_SHARD))))
            chosen[group] = place_groups(np.tile(size / pieces, (pieces, 1)), room)
    return chosen


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): shards with nearly equal bytes, words and rows.

    ``size`` is the text's UTF-8 bytes plus 1 (a null text has none). Equal texts
    stay in one shard if any has room for all of them; otherwise the group is
    split by ``doc_id``. The few groups that are large against the whole corpus
    are placed first; the others are dealt to tasks, each of which fills its part
    of what the shards have left. ``slot`` numbers a shard's documents from 0.
    Only ``doc_id`` and ``text`` are read; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    items = saved(documents.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        count_words(F.col("text")).alias("words"), F.lit(1).cast("long").alias("rows"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same")), "shard-items")
    total = np.array([row or 0 for row in items.agg(*[F.sum(m) for m in MEASURES]).first()], np.float64)
    spark = documents.sparkSession
    groups = items.groupBy("same").agg(*[F.sum(m).alias(m) for m in MEASURES])
    is_large = F.lit(False)
    for measure, sum_ in zip(MEASURES, total.tolist()):
        is_large |= F.col(measure) > F.lit(sum_ * LARGE_SHARE)
    # At most three groups per LARGE_SHARE can pass.
    large = groups.where(is_large).orderBy("same").toPandas()
    room = np.tile(total / shards, (shards, 1))
    placed_large = place_large_groups(large[list(MEASURES)].to_numpy(np.float64), room)
    fixed = spark.createDataFrame(
        [(int(same), chosen.tolist()) for same, chosen in zip(large["same"], placed_large)],
        "fixed_same long, fixed array<int>")
    part = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(-1))), F.size("fixed")).cast("int")
    dealt = (items.join(F.broadcast(fixed), F.col("same") == F.col("fixed_same"), "left")
             .withColumn("fixed_shard", F.get("fixed", part))
             .withColumn("dealt_by", F.when(F.col("fixed").isNull(), F.col("same"))
                         .otherwise(F.xxhash64("same", "doc_id"))))
    left = room.clip(min=0)

    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        if not parts:
            return
        frame = pd.concat(parts, ignore_index=True)
        # A fixed order, so that a repeated task returns the same shards.
        frame = frame.sort_values(["same", "doc_id"], ignore_index=True)
        free = frame["fixed_shard"].isna().to_numpy()
        shard = frame["fixed_shard"].fillna(-1).to_numpy(np.int32, copy=True)
        own = frame[free].groupby("same", sort=True)[list(MEASURES)].sum()
        measures = own.to_numpy(np.float64)
        part = left / np.maximum(left.sum(axis=0), 1) * measures.sum(axis=0)
        chosen = pd.Series(place_groups(measures, part), index=own.index)
        shard[free] = chosen.loc[frame["same"][free]].to_numpy()
        frame["shard"] = shard
        frame["task"] = TaskContext.get().partitionId()
        frame["place"] = frame.groupby("shard").cumcount()
        yield frame[["doc_id", "size", "text_crc32", "shard", "task", "place"]]
    tasks = int(total[2]) // TASK_ROWS + 1
    columns = ["doc_id", *MEASURES, "text_crc32", "same", "fixed_shard"]
    placed = saved(dealt.repartition(tasks, "dealt_by").select(columns).mapInPandas(place, _PLACED), "shard-places")
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "task").count()
              .select("shard", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    return (placed.join(starts, ["shard", "task"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 16 with nearly equal sizes, and its slot there."""
    return (shard_documents(read_table(spark, folder, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
