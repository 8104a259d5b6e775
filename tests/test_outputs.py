"""Tests for atomic publishing and shared scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fibregrade.sources import outputs
from fibregrade.sources.scratch import (
    CHECKPOINT_SETTING,
    IterationCheckpointer,
    materialize,
    scratch_scope,
    shared_folder,
)
from tests.support import collect_sorted, count_shuffled_rows


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "key int, part int").coalesce(1)


def distinct(table):
    return table.distinct()


def read_parquet_directly(output, table: str):
    return output.spark.read.parquet(f"{output.path}/{table}").drop("release")


def test_failed_run_publishes_no_tables(spark, output):
    with output.publish() as draft:
        draft.replace("first", spark.range(2))
    with pytest.raises(ZeroDivisionError), output.publish() as draft:
        draft.replace("first", spark.range(5))
        draft.replace("second", spark.range(5))
        draft.marks["progress"] = 1 // 0
    assert (
        output.read("first").count()
        == read_parquet_directly(output, "first").count()
        == 2
    )
    with pytest.raises(LookupError, match="second"):
        output.read("second")


def test_rerun_replaces_table_for_direct_readers_and_archives_old_rows(spark, output):
    for row_count in (2, 5):
        with output.publish() as draft:
            draft.replace("numbers", spark.range(row_count))
    assert (
        read_parquet_directly(output, "numbers").count()
        == output.read("numbers").count()
        == 5
    )
    (archived,) = Path(output.path, outputs.ARCHIVE).glob("*/numbers/release=1_*")
    assert pq.read_table(archived)["id"].to_pylist() == [0, 1]


def test_concurrent_writer_that_commits_second_fails(spark, output):
    with pytest.raises(FileExistsError), output.publish() as outer_draft:
        outer_draft.replace("numbers", spark.range(1))
        with output.publish() as inner_draft:
            inner_draft.replace("numbers", spark.range(2))
    assert output.read("numbers").count() == 2


def test_upsert_rewrites_only_affected_partitions(spark, output):
    with output.publish() as draft:
        draft.upsert("table", rows(spark, (1, 10), (2, 20)), "part", ["key"], distinct)
    unaffected_paths = output.current().paths("table", {"10"})
    with output.publish() as draft:
        draft.upsert(
            "table", rows(spark, (2, 20), (3, 20), (4, 30)), "part", ["key"], distinct
        )
    assert collect_sorted(output.read("table")) == [(1, 10), (2, 20), (3, 20), (4, 30)]
    assert output.current().paths("table", {"10"}) == unaffected_paths


def test_large_upsert_avoids_shuffling_partitions_with_few_changes(
    spark, output, monkeypatch
):
    def make_key_range(start: int, end: int, part: int):
        return spark.range(start, end).select(
            F.col("id").alias("key"), F.lit(part).alias("part")
        )

    def upsert(changes_df) -> None:
        with output.publish() as draft:
            draft.upsert("table", changes_df, "part", ["key"], distinct)

    upsert(make_key_range(0, 5000, part=1).union(make_key_range(6000, 6100, part=2)))
    monkeypatch.setattr(outputs, "BROADCAST_KEY_BYTES", 1000)
    batch_df = make_key_range(4998, 5002, part=1).union(
        make_key_range(6050, 6150, part=2)
    )
    assert count_shuffled_rows(spark, lambda: upsert(batch_df)) < 500
    assert collect_sorted(output.read("table").groupBy("part").count()) == [
        (1, 5002),
        (2, 150),
    ]


def test_upsert_drops_partition_emptied_by_merge(spark, output):
    with output.publish() as draft:
        draft.append("table", rows(spark, (1, 10)), "part")
        draft.upsert(
            "table", rows(spark, (1, 10)), "part", ["key"], lambda df: df.limit(0)
        )
    assert output.read("table").dtypes == [("key", "int"), ("part", "int")]
    assert output.read("table").isEmpty()


def test_archives_only_superseded_and_orphaned_directories(spark, output):
    orphaned_dir = Path(output.path, "table", "release=1_0123456789ab")
    rows(spark, (9, 10)).write.parquet(str(orphaned_dir), partitionBy="part")
    unrelated_dir = Path(output.path, "table", "notes")
    unrelated_dir.mkdir()
    for key, parts in enumerate([(10, 20), (20,), (20,), (20,)]):
        with output.publish() as draft:
            draft.replace_partitions(
                "table", rows(spark, *[(key, part) for part in parts]), "part"
            )
    assert collect_sorted(read_parquet_directly(output, "table")) == [(0, 10), (3, 20)]
    assert unrelated_dir.exists() and not orphaned_dir.exists()
    assert len(list(Path(output.path, outputs.RELEASES).glob("*.json"))) == 2


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_appended_directories_are_compacted(spark, output, monkeypatch, partition_by):
    monkeypatch.setattr(outputs, "MAX_FOLDERS", 3)
    for key in range(4):
        with output.publish() as draft:
            assert collect_sorted(
                draft.append("table", rows(spark, (key, 1)), partition_by)
            ) == [(key, 1)]
    assert len(output.current().paths("table")) == 2
    assert collect_sorted(read_parquet_directly(output, "table")) == [
        (key, 1) for key in range(4)
    ]


def test_scratch_tables_are_deleted_on_scope_exit_or_next_checkpoint(spark):
    def exists(table) -> bool:
        return Path(table.inputFiles()[0].removeprefix("file://")).exists()

    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    second_df = checkpointer.store(first_df.filter("id > 0"))
    with scratch_scope():
        scoped_df = materialize(second_df)
        assert exists(scoped_df)
    assert [exists(table) for table in (first_df, second_df, scoped_df)] == [
        False,
        True,
        False,
    ]


def test_publish_once_is_idempotent(spark, output):
    def append_row(draft):
        draft.append("numbers", spark.range(1))

    applied = [
        output.publish_once("feed", append_row, sequence) for sequence in (0, 0, 1, 0)
    ]
    assert applied == [True, False, True, False]
    assert output.read("numbers").count() == 2


def test_materialized_rows_are_stable_and_stored_in_shared_directory(spark):
    df = materialize(spark.range(3).withColumn("now", F.current_timestamp()))
    assert collect_sorted(df) == collect_sorted(df)
    assert all(
        shared_folder(spark).removeprefix("file:") in path for path in df.inputFiles()
    )


def make_fake_session(master, checkpoint_dir=None):
    """Build a fake session, since a running one cannot change its master or checkpoint directory."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(
        conf={CHECKPOINT_SETTING: checkpoint_dir}, sparkContext=context
    )


def test_only_local_mode_falls_back_to_local_directory():
    assert (
        shared_folder(make_fake_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    )
    assert Path(shared_folder(make_fake_session("local[2]"))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
            shared_folder(make_fake_session(master))
