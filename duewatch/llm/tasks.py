"""Helpers for passing text to Python UDFs and materializing intermediate results."""

from collections.abc import Callable
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from duewatch.session import session_settings
from duewatch.sources.folders import Folder
from duewatch.sources.workspace import materialize, make_temp_path

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitise_text(name: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def prepare_for_python_udf(df: DataFrame) -> DataFrame:
    """Prepare `df` for a UDF that needs far more time and memory per byte than a scan.

    Limits Arrow batches to 4 MB for the rest of the session, unless a limit is already set.
    Repartitions inputs that are too small for Spark to create a partition for every core.
    """
    spark = df.sparkSession
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    num_cores = spark.sparkContext.defaultParallelism
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(num_cores) if 2**20 < estimated_bytes < num_cores * 2**22 else df
    )


def make_batch_udf(
    batch_fn: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls `batch_fn` with one Arrow array per argument.

    Each task gets its own copy of `batch_fn`, so cached state is reused across that task's batches.
    """
    return F.arrow_udf(lambda *columns: batch_fn(*columns), result_type)


def sample_by_hash(df: DataFrame, column: str, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` distinct rows by the hash of `column`, regardless of partitioning.

    The input is filtered to about twice the sample size before the shuffle.
    """
    hash_fraction = F.shiftrightunsigned(F.xxhash64(column), 1) / 2.0**63
    candidates = df.filter(
        hash_fraction <= 2 * sample_size / max(df.count(), 1)
    ).distinct()
    return candidates.orderBy(hash_fraction, *df.columns).limit(sample_size)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` as a session-scoped table in the shared folder.

    This truncates the lineage, so upstream shuffle files are released immediately.
    """
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


class ScratchTables:
    """Context manager that materializes tables like `store` and deletes them on exit."""

    def __init__(self) -> None:
        self._tables: list[Folder] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for table in self._tables:
            table.file_system.delete(table.hadoop_path(table.path), True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a new scratch table."""
        spark = df.sparkSession
        table = Folder(spark, make_temp_path(spark, "scratch"))
        self._tables.append(table)
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(table.path, compression="zstd")
        return spark.read.schema(df.schema).parquet(table.path)

    def store_measured(self, df: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
        """Materialize `df` and return it with the value of `aggregate` observed during the write."""
        observation = Observation()
        stored = self.store(df.observe(observation, aggregate.alias("value")))
        return stored, observation.get["value"]
