import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rebasket.sources import folders
from rebasket.sources import workspace as storage
from rebasket.sources.scratch import Scratch, materialize, create_small_table
from rebasket.sources.workspace import Workspace


@pytest.fixture
def rows(spark):
    return lambda **values: create_small_table(
        spark, values.items(), "key string, value int"
    )


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Workspace(spark, tmp_path).table("stock", ["key"])


def table_to_dict(table) -> dict:
    records = table.read().collect()
    assert len(records) == len(dict(records))
    return dict(records)


def test_replace_creates_new_version_and_retains_previous(open_table, rows):
    first_version = open_table().replace(rows(a=1, b=2))
    open_table().replace(rows(c=3))
    assert table_to_dict(open_table()) == {"c": 3}
    assert first_version.count() == 2


def test_upserts_insert_update_and_delete(open_table, rows):
    open_table().replace(rows(a=1, b=2, c=3))
    open_table().upsert(rows(a=None, d=4), deleted=rows(b=0, c=0))
    open_table().upsert(rows(c=5, d=6))
    assert table_to_dict(open_table()) == {"a": None, "c": 5, "d": 6}


def test_upserted_batches_are_idempotent_after_compaction(
    open_table, rows, monkeypatch
):
    monkeypatch.setattr(storage, "COMPACT_AFTER", 2)
    open_table().upsert(rows(a=1, b=1), "first")
    open_table().upsert(rows(a=2), "second")
    open_table().upsert(rows(a=1, b=1), "first")
    assert open_table().latest().kind == storage.FULL
    assert table_to_dict(open_table()) == {"a": 2, "b": 1}


def test_appended_batches_are_idempotent_and_survive_compaction(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(storage, "COMPACT_AFTER", 2)
    log = Workspace(spark, tmp_path).table("log")
    for key in "abac":
        log.append(rows(**{key: 1}), batch=key)
    assert table_to_dict(log) == {"a": 1, "b": 1, "c": 1}
    assert {Path(name).parent.name for name in log.read().inputFiles()} == {
        "000003-full",
        "000004-appended-c",
    }


def test_uncommitted_version_is_ignored(open_table, rows):
    open_table().replace(rows(a=1))
    open_table().upsert(rows(a=2), "crashed")
    Path(open_table().latest().path, "_SUCCESS").unlink()
    assert table_to_dict(open_table()) == {"a": 1}

    open_table().upsert(rows(a=3), "crashed")
    assert table_to_dict(open_table()) == {"a": 3}


def test_invalid_table_operations_raise(open_table, rows):
    with pytest.raises(FileNotFoundError):
        open_table().read()
    with pytest.raises(ValueError, match="batch name"):
        open_table().replace(rows(a=1), "../elsewhere")
    with pytest.raises(ValueError, match="use upsert"):
        open_table().append(rows(a=1))
    open_table().upsert(rows(a=1))
    with pytest.raises(ValueError, match="open it with its key"):
        storage.Table(open_table().spark, open_table().path).read()


def test_materialize_writes_to_session_checkpoint_directory(spark, rows):
    files = materialize(rows(a=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in name for name in files)


def test_small_batch_is_merged_without_shuffling_existing_rows(
    spark, open_table, rows, capsys
):
    open_table().upsert(rows(a=1, b=2))
    open_table().upsert(rows(b=3))

    def sum_by_key(df):
        df.explain()
        return df.groupBy("key").agg(F.sum("value").cast("int").alias("value"))

    open_table().fold_in(rows(b=10, c=20), sum_by_key, "third")
    assert table_to_dict(open_table()) == {"a": 1, "b": 13, "c": 20}
    plan = capsys.readouterr().out
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_directory_fingerprint_changes_only_when_files_change(spark, rows, tmp_path):
    path = f"{tmp_path}/table"
    fingerprints = []
    for mode in ("append", "append", "overwrite"):
        rows(a=1).write.mode(mode).parquet(path)
        fingerprints.append(folders.stamp(spark, [path]))
    assert (
        len(set(fingerprints)) == 3 and folders.stamp(spark, [path]) == fingerprints[-1]
    )


def test_fingerprint_detects_same_size_change_to_any_part_file(spark, tmp_path):
    part_files = [tmp_path / f"part-{number}.csv" for number in range(4)]
    for part_file in part_files:
        part_file.write_text("0")
        os.utime(part_file, (0, 0))
    fingerprints = {folders.stamp(spark, [tmp_path])}
    for part_file in part_files:
        part_file.write_text("1")
        fingerprints.add(folders.stamp(spark, [tmp_path]))
    assert len(fingerprints) == 5


def test_single_writer_lists_versions_only_once(open_table, rows, monkeypatch):
    table = open_table()
    table.take_over()
    with monkeypatch.context() as patch:
        patch.delattr(folders, "child_names")
        for batch in "aba":
            table.upsert(rows(**{batch: 1}), batch)
    assert table_to_dict(table) == table_to_dict(open_table()) == {"a": 1, "b": 1}


def test_scratch_tables_are_deleted_on_context_exit(spark, rows):
    with Scratch(spark) as scratch:
        scratch_df = scratch.store(rows(a=1))
        materialized_df = materialize(scratch_df)
        files = scratch_df.inputFiles()
    assert files and not any(folders.exists(spark, name) for name in files)
    assert materialized_df.count() == 1
