"""Streaming file source for landing directories."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark skips files over a week older than the latest one, even if they just arrived.
_MAX_FILE_AGE = "36500d"


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader that processes each file once, regardless of its age."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
