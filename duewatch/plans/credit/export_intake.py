"""Ingest all delivered export files regardless of name, subdirectory, encoding or line endings."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.operators.joins import lookup_join
from duewatch.sources.folders import Folder
from duewatch.sources.hidden_files import is_hidden
from duewatch.sources.stored import SnapshotTable
from duewatch.sources.text_files import decode, number_lines, scan_files
from duewatch.sources.workspace import materialize


def ingest_exports(
    spark: SparkSession,
    input_dir: str,
    output: str,
    fallback_encoding: str = "windows-1252",
) -> DataFrame:
    """Recursively ingest all files under `input_dir` and return the resulting `lines` table.

    The `lines` table in `output` has `path`, `line_no`, `encoding` and `line`, and includes header,
    blank and invalid lines. A file is decoded as UTF-8 if the entire file is valid UTF-8, and with
    `fallback_encoding` otherwise. The `files` table is the manifest, with each file's `path`,
    `encoding` and number of `lines`, which may be 0.
    """
    folder = Folder(spark, input_dir)
    file_sizes = folder.files(recursive=True)
    relative_paths = {
        path: path.removeprefix(folder.path_of("")) for path in file_sizes
    }
    hidden_files = {
        path: size
        for path, size in file_sizes.items()
        if size and is_hidden(relative_paths[path])
    }
    raw_lines = number_lines(scan_files(folder, hidden_files, recursive=True))
    raw_lines = raw_lines.withColumnRenamed("file_name", "path")

    is_utf8 = F.count_if(~F.is_valid_utf8("line")) == 0
    file_listing = spark.createDataFrame(
        pa.table({"path": pa.array(relative_paths.values(), pa.string())})
    )
    manifest = materialize(
        raw_lines.unionByName(file_listing, allowMissingColumns=True)
        .groupBy("path")
        .agg(
            F.when(is_utf8, "utf-8").otherwise(fallback_encoding).alias("encoding"),
            F.count("line").alias("lines"),
        )
    )
    text = F.when(F.col("encoding") == "utf-8", F.col("line")).otherwise(
        decode("line", fallback_encoding)
    )
    decoded_lines = lookup_join(raw_lines, manifest, ["path"]).select(
        "path", "line_no", "encoding", text.alias("line")
    )
    lines_table = SnapshotTable(spark, f"{output}/lines")
    lines_table.replace(decoded_lines)
    SnapshotTable(spark, f"{output}/files").replace(manifest)
    return lines_table.read()
