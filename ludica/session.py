"""Spark session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package relies on.
REQUIRED_CONF = {
    # A detail response may repeat a key; the last value wins, as in most JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that make the plans behave well at scale.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ludica") -> SparkSession:
    """Create (or reuse) a session with the package's settings and no web UI."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the session options the operators need (cheap, idempotent)."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage. Only a local
    session without the setting gets a fresh temporary folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if not current.isDefined():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ludica jobs")
    local = tempfile.mkdtemp(prefix="ludica-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one job's tables and zones."""
    return f"{checkpoint_root(spark)}/ludica-work/{label}-{uuid.uuid4().hex[:12]}"


def written_once(frame: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write an intermediate table to shared storage and read it back.

    Unlike a checkpoint it is computed once, and Spark knows its true size. The
    folder goes when the application ends. With ``partition_by``, readers that filter
    by those columns open only what they need.
    """
    spark = frame.sparkSession
    folder = new_work_dir(spark, label)
    frame.write.partitionBy(*partition_by).parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(frame.schema).parquet(folder).select(*frame.columns)
