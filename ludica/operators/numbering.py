"""Dense row numbers within groups, computed without funnelling a group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a
group to one task, which fails when one group holds a large share of the data.
Here the rows are range-partitioned on (g, o) instead, so a large group is
spread over many partitions. Each partition numbers its rows locally; a small
table of per-(group, partition) counts gives each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.session import checkpoint_root

_LOCAL_BITS = 33


def number_rows(df: DataFrame, partition_by: list[str], order_by: list[Column],
                name: str = "rn", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``, a 0-based dense row number within ``partition_by`` in ``order_by`` order.

    ``order_by`` must be a total order within each group (end it with a unique
    key), so that the numbering is the same on every recomputation. The ranged
    rows are checkpointed to the shared checkpoint folder, which pins the
    partition layout the local numbers refer to.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [F.col(c) for c in partition_by] + list(order_by)
    # Without an explicit count, adaptive execution sizes the range partitions
    # from the data (coalescing small ones); local numbers refer to the
    # partitions as they were checkpointed, so either way is consistent.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys)
    tagged = ranged.withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright("_row_id", _LOCAL_BITS)) \
                   .withColumn("_idx", F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    stats = tagged.groupBy(*partition_by, "_part").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*partition_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    joined = tagged.join(stats.drop("_cnt"), [*partition_by, "_part"], "inner")
    numbered = joined.withColumn(name, (F.col("_offset") + F.col("_idx") - F.col("_first")).cast("bigint"))
    return numbered.drop("_row_id", "_part", "_idx", "_first", "_offset")
