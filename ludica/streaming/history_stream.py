"""Upsert staged rows into the type 2 history continuously, in any arrival order.

The history is kept merge-on-read: an immutable base snapshot (the history
the stream starts from) and, for each batch, the whole history of every app
that the batch touched. Readers take an app's rows from the last batch that
touched it, or else from the base (:func:`read_upserted_history`).

All tables are split into ``BUCKETS`` folders by a hash of ``appid``. Each
micro-batch is handled in ``foreachBatch``:

1. its rows are stored under the batch id among the staged rows (overwritten
   on replay, so a restarted batch is not counted twice);
2. the apps it touches are recomputed from the base snapshot and every staged
   row of those apps seen so far, with the one-pass merge, so a late row is
   placed by its load date whatever day already arrived. Only the buckets of
   those apps are read;
3. those apps' rows are written as the batch's own folder, with a marker once
   it is complete, so readers always see a whole history between batches.

A batch writes the apps it touches and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ludica.operators.history import history_rows, merge_history
from ludica.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA
from ludica.session import apply_required_conf
from ludica.sources import fs
from ludica.sources.tables_store import PUBLISHED

BUCKETS = 32

_FOLDERS = [StructField("batch_id", LongType()), StructField("bucket", IntegerType())]


def _write_buckets(rows: DataFrame, path: str) -> None:
    """Write ``rows`` by bucket, each bucket in few files, and mark the folder as complete."""
    bucket = F.pmod(F.xxhash64("appid"), F.lit(BUCKETS)).cast("int")
    (rows.withColumn("bucket", bucket).hint("rebalance", "bucket").sortWithinPartitions("bucket", "appid")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(path))
    fs.touch(rows.sparkSession, f"{path}/{PUBLISHED}")


def _read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Rows of all complete batches under ``root`` with their ``batch_id`` and ``bucket``."""
    schema = StructType([*schema.fields, *_FOLDERS])
    complete = [f"{root}/{name}" for name in fs.list_dirs(spark, root) if fs.exists(spark, f"{root}/{name}/{PUBLISHED}")]
    if not complete:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*complete)


def _read_base(spark: SparkSession, work_root: str) -> DataFrame:
    return spark.read.schema(StructType([*HISTORY_SCHEMA.fields, _FOLDERS[1]])).parquet(f"{work_root}/base_snapshot")


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, work_root: str) -> None:
    """Apply one micro-batch of staged rows to the history of the apps it touches."""
    _write_buckets(batch.select(*STAGING_COLUMNS), f"{work_root}/staged_rows/batch_id={batch_id}")
    staged = _read_batches(spark, f"{work_root}/staged_rows", STAGING_SCHEMA)
    touched = staged.filter(F.col("batch_id") == batch_id).select("appid", "bucket").distinct()
    # At most BUCKETS numbers.
    buckets = [row[0] for row in touched.select("bucket").distinct().collect()]
    own = F.col("bucket").isin(buckets)
    seen = staged.filter(own).join(touched.select("appid"), "appid", "left_semi")
    base = _read_base(spark, work_root).filter(own).join(touched.select("appid"), "appid", "left_semi")
    recomputed = merge_history(base, seen, history_is_distinct=True)
    _write_buckets(recomputed, f"{work_root}/touched_apps/batch_id={batch_id}")


def read_upserted_history(spark: SparkSession, work_root: str) -> DataFrame:
    """The history as the stream keeps it: each app as its last batch left it, untouched apps as in the base."""
    touched = _read_batches(spark, f"{work_root}/touched_apps", HISTORY_SCHEMA)
    last = touched.groupBy("appid").agg(F.max("batch_id").alias("batch_id"))
    untouched = _read_base(spark, work_root).join(last, "appid", "left_anti")
    return (untouched.select(*HISTORY_COLUMNS)
            .unionByName(touched.join(last, ["appid", "batch_id"], "left_semi").select(*HISTORY_COLUMNS)))


def start_history_upsert(spark: SparkSession, staged_source: str, base_history: str, work_root: str,
                         checkpoint_dir: str, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream over staged-row files landing in ``staged_source``.

    ``base_history`` is the Parquet history the stream starts from; it is
    copied once, without exact repeats, as the base snapshot under
    ``work_root``. Read the result with :func:`read_upserted_history`.
    """
    apply_required_conf(spark)
    if not fs.exists(spark, f"{work_root}/base_snapshot/{PUBLISHED}"):
        _write_buckets(history_rows(spark.read.parquet(base_history)), f"{work_root}/base_snapshot")
    reader = spark.readStream.schema(STAGING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(staged_source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, batch, batch_id, work_root)

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
