"""Intermediate tables kept on the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ludica.session import checkpoint_root

_folders: dict[str, str] = {}


def work_folder(spark: SparkSession) -> str:
    """This application's own folder under the checkpoint root, removed when the application ends."""
    application = spark.sparkContext.applicationId
    if application not in _folders:
        folder = f"{checkpoint_root(spark)}/ludica-llm-{uuid.uuid4().hex[:12]}"
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        store = path.getFileSystem(spark._jsc.hadoopConfiguration())
        store.mkdirs(path)
        store.deleteOnExit(path)
        _folders[application] = folder
    return _folders[application]


def new_table_path(spark: SparkSession, label: str) -> str:
    return f"{work_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def saved(frame: DataFrame, label: str) -> DataFrame:
    """Write a table once and read it back.

    The files outlive a lost executor, later steps do not repeat the work, and
    Spark knows the table's true size when it chooses a join.
    """
    path = new_table_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
