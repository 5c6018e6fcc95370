"""Tests for stored tables and the shared workspace directory, with a focus on write failures."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from duewatch.sources.folders import Folder
from duewatch.sources.stored import (
    BatchTable,
    DatePartitionedTable,
    KeyedTable,
    SnapshotTable,
)
from duewatch.sources.workspace import (
    materialize,
    materialize_with_metrics,
    get_workspace_root,
)
from tests.builders import list_manifest_files, collect_sorted_rows


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, value string")


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    fails_on_last_row = F.assert_true(F.col("id") < 99, "made to fail").isNull()
    with pytest.raises(Exception, match="made to fail"):
        table.replace(spark.range(100).filter(fails_on_last_row))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.replace(spark.range(1))
    assert collect_sorted_rows(spark.read.parquet(table.current_path())) == [(0,)]


def test_uncommitted_files_are_neither_read_nor_deleted(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/version=1")
    (tmp_path / "notes.txt").write_text("not ours")
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(0))
    assert collect_sorted_rows(table.read(), "id") == []
    names = Folder(spark, str(tmp_path)).names()
    assert names == ["_manifest", "notes.txt", "version=1", "version=2"]
    spark.range(5).write.parquet(f"{tmp_path}/version=3")
    assert table.obsolete_paths() == [f"file:{tmp_path}/version=1"]


@pytest.mark.parametrize(("compact_after", "obsolete"), [(2, 3), (50, 0)])
def test_merge_applies_inserts_updates_and_deletes(
    spark, tmp_path, compact_after, obsolete
):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after)
    is_deleted = F.col("value") == "gone"
    table.replace(pairs(spark, (1, "kept"), (2, "old"), (3, "old"), (4, "old")))
    for _ in range(2):
        table.merge(
            pairs(spark, (2, None), (3, "gone"), (4, "gone"), (5, "gone")), is_deleted
        )
    table.merge(pairs(spark, (4, "back"), (6, "new")), is_deleted)
    assert collect_sorted_rows(table.read()) == [
        (1, "kept"),
        (2, None),
        (4, "back"),
        (6, "new"),
    ]
    assert len(table.obsolete_paths()) == obsolete


def test_existing_reader_sees_new_writes(spark, tmp_path):
    reader = SnapshotTable(spark, str(tmp_path))
    assert not reader.exists()
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1))
    assert collect_sorted_rows(reader.read()) == [(0,)]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    for batch_id, rows in [
        (0, []),
        (1, [(1, "a"), (2, "b")]),
        (1, [(1, "a")]),
        (2, [(1, "a")]),
    ]:
        table.append(pairs(spark, *rows), batch_id, partition_by=["key"])
    assert collect_sorted_rows(table.read()) == [(1, "a"), (1, "a"), (2, "b")]


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_batches_are_compacted_in_tiers(spark, tmp_path, partition_by):
    batches = [[], [], [(1, "a"), (1, "a")], [(2, "b")], [(1, "c")], [], [(3, None)]]
    for batch_id, rows in enumerate(batches):
        table = BatchTable(spark, str(tmp_path), compact_after=2)
        table.append(pairs(spark, *rows).coalesce(1), batch_id, partition_by)
    assert collect_sorted_rows(table.read()) == [
        (1, "a"),
        (1, "a"),
        (1, "c"),
        (2, "b"),
        (3, None),
    ]
    # Seven appends and four compactions leave three live versions, of four, two and one batches.
    assert len(list(tmp_path.glob("version=*"))) == 11
    assert len(table.obsolete_paths()) == 8


def test_failed_compaction_is_retried_without_data_loss(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path), compact_after=2)
    table.append(spark.range(0, 1), 0)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        failing_predicate = F.assert_true(F.col("id") < 0, "made to fail").isNull()
        patch.setattr(
            table, "_load", lambda _: spark.range(1).filter(failing_predicate)
        )
        table.append(spark.range(1, 2), 1)
    table.append(spark.range(1, 2), 1)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.append(spark.range(2, 3), 2)
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    assert len(table.read().inputFiles()) == 1


def test_replace_dates_overwrites_or_clears_only_requested_partitions(spark, tmp_path):
    days = [date(2021, month, 1) for month in (1, 2, 3)]
    table = DatePartitionedTable(spark, str(tmp_path), "day")
    table.replace_dates(
        spark.createDataFrame([(day, "old") for day in days], ["day", "v"]), days
    )
    table.replace_dates(
        spark.createDataFrame([(days[1], "new")], ["day", "v"]), days[1:]
    )
    assert collect_sorted_rows(table.read()) == [(days[0], "old"), (days[1], "new")]
    assert table.dates() == set(days)
    assert table.obsolete_paths() == []
    assert collect_sorted_rows(spark.read.parquet(*list_manifest_files(tmp_path))) == [
        ("new",),
        ("old",),
    ]


@pytest.mark.parametrize("is_dated", [False, True])
def test_metadata_reads_do_not_grow_with_version_count(
    spark, tmp_path, monkeypatch, is_dated
):
    table = (
        DatePartitionedTable(spark, str(tmp_path), "d")
        if is_dated
        else BatchTable(spark, str(tmp_path))
    )
    metadata_reads = []
    read_counts = []
    read_text = Folder.read_text
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda *args: metadata_reads.append(args) or read_text(*args),
    )
    for batch_id in range(5):
        df = spark.range(1).withColumn("d", F.lit(date(2021, 1, 1 + batch_id % 3)))
        table.append(df) if is_dated else table.append(df, batch_id)
        if batch_id == 1:
            # Simulate orphan files from a write that failed before committing.
            df.write.parquet(f"{tmp_path}/version=3")
        metadata_reads.clear()
        assert table.read().count() == batch_id + 1
        read_counts.append(len(metadata_reads))
    assert read_counts[-1] == read_counts[0]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_workspace_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_workspace_root(SimpleNamespace(conf={}, sparkContext=context))


def test_materialize_reports_metrics_for_empty_result(spark):
    empty_df = (
        spark.range(9)
        .groupBy("id")
        .count()
        .filter("count > 1")
        .join(spark.range(9), "id")
    )
    assert materialize_with_metrics(empty_df, count=F.count("*"))[1] == {"count": 0}
