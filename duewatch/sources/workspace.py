"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from duewatch.sources.folders import Folder


def get_workspace_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session that runs on one machine may do without, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duewatch-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the workspace root."""
    return f"{get_workspace_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary Parquet table, deleted on application exit, and read it back.

    This truncates the lineage, enables column pruning downstream, and gives the optimizer
    accurate size statistics.
    """
    spark = df.sparkSession
    temp_dir = Folder(spark, make_temp_path(spark, "intermediate"))
    df.write.parquet(temp_dir.path)
    temp_dir.file_system.deleteOnExit(temp_dir.hadoop_path(temp_dir.path))
    return spark.read.schema(df.schema).parquet(temp_dir.path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and collect `aggregates` as observed metrics during the write."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metrics)), observation.get
