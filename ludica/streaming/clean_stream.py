"""Clean landed detail responses continuously as their files arrive.

The source is a folder where response files land (Parquet, ``app_payloads``
layout). Each micro-batch is cleaned with the same expressions as the batch
job and appended to a Parquet sink partitioned by the row's own ``load_date``,
so a response that lands days late still goes to its own date's partition.
The file sink and the checkpoint make delivery exactly once: a restart
resumes after the last committed batch, neither losing nor repeating rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ludica.operators.payloads import clean_catalog
from ludica.session import apply_required_conf

PAYLOAD_SCHEMA = ("fetch_id bigint, appid bigint, load_date date, run_id bigint, "
                  "fetched_at timestamp_ntz, http_status int, payload string")


def start_clean_stream(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the cleaning stream; with ``available_now`` it processes what has landed and stops."""
    apply_required_conf(spark)
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    cleaned = clean_catalog(reader.parquet(landing_dir))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir)
              .partitionBy("load_date"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_dir)
