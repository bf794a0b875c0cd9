import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from copydesk import Store
from copydesk.session import create_small_dataframe
from copydesk.sources import files
from copydesk.sources.scratch import ScratchTables, stored
from tests.compare import assert_rows, read_parquet_contents

SCHEMA = "id BIGINT, label STRING"


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_dataframe(spark, rows, SCHEMA)


@pytest.fixture
def failing_rows(spark):
    label = F.when(F.col("id") < 3, "fine").otherwise(
        F.raise_error("the job stops here")
    )
    return spark.range(4, numPartitions=4).withColumn("label", label)


def test_unwritten_table_is_empty_with_schema_and_raises_without(store):
    assert_rows(store.table("t", SCHEMA).read(), [])
    with pytest.raises(FileNotFoundError):
        store.table("t").read()


def test_replace_retains_old_files_and_lists_superseded_folders(store, frame):
    table = store.table("t")
    old_df = table.replace(frame((1, "old")))
    old_folders = table.folders()
    old_files = read_parquet_contents(store.root)
    table.replace(frame((2, "new")))
    assert_rows(Store(store.spark, store.root).table("t").read(), [(2, "new")])
    assert_rows(old_df, [(1, "old")])
    assert old_files.items() <= read_parquet_contents(store.root).items()
    assert store.superseded_folders() == old_folders


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_failed_write_leaves_table_unchanged(store, frame, failing_rows, write):
    table = (
        store.keyed_table("t", SCHEMA, ["id"])
        if write == "upsert"
        else store.table("t")
    )
    getattr(table, write)(frame((1, "old")))
    with pytest.raises(PySparkException, match="the job stops here"):
        getattr(table, write)(failing_rows)
    assert_rows(table.read(), [(1, "old")])
    getattr(table, write)(frame((1, "new")))
    assert_rows(table.read(), [(1, "new")])


def remove_last_success_marker(table):
    max(Path(table.path.removeprefix("file:")).glob("*/_SUCCESS")).unlink()


def delete_superseded_folders(store):
    for folder in store.superseded_folders():
        shutil.rmtree(folder.removeprefix("file:"))


def test_append_is_idempotent_per_label_and_retries_uncommitted_write(store, frame):
    table = store.log_table("t")
    table.append(frame((1, "a"), (1, "a")), "first")
    table.append(frame((2, "b")), "second")
    remove_last_success_marker(table)
    for label in ("third", "fourth"):
        assert_rows(
            table.append(frame((2, "b"), (3, "c")), "second"), [(2, "b"), (3, "c")]
        )
        table.append(frame((4, "d")), label)
    assert_rows(
        table.read(), [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, "d"), (4, "d")]
    )
    assert not store.superseded_folders()


def test_compacts_only_fragmented_partitions_and_append_stays_idempotent_after_cleanup(
    store, frame
):
    table = store.log_table("t", SCHEMA, F.col("label"))
    rows = [(1, "a"), (2, None), (3, "b"), (4, None), (3, "b")]
    table.append(frame(*rows[:3]), "first")
    table.append(frame(*rows[3:]), "second")
    untouched_folders = table.folders(["a"])
    assert table.compact() == ["b", "none"]
    assert len(store.superseded_folders()) == 4
    delete_superseded_folders(store)

    compacted_files = read_parquet_contents(store.root)
    assert_rows(table.append(frame(*rows[3:]), "second"), rows[3:])
    assert table.compact() == []
    assert read_parquet_contents(store.root) == compacted_files
    assert table.folders(["a"]) == untouched_folders
    assert_rows(table.read(), rows)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(store, frame):
    table = store.log_table("t", SCHEMA, F.col("label"))
    for label in ("first", "second"):
        table.append(frame((1, "a")), label)
    table.compact()
    remove_last_success_marker(table)
    assert not store.superseded_folders()
    assert_rows(table.read(), [(1, "a")] * 2)
    assert table.compact() == ["a"]
    assert_rows(table.read(), [(1, "a")] * 2)


@pytest.mark.parametrize("compacts", [False, True])
def test_keyed_changes_apply_in_order_with_or_without_compaction(
    store, frame, compacts
):
    table = store.keyed_table("t", SCHEMA, ["id"], F.col("id") % 3)
    table.upsert(frame((1, "a"), (2, "b"), (None, "c")))
    table.upsert(frame((None, "d"), (3, "e")))
    table.exchange(table.read().where("id > 1"), frame((3, None), (4, "f")))
    if compacts:
        table.compact()
        delete_superseded_folders(store)
    assert_rows(table.read(), [(1, "a"), (3, None), (4, "f"), (None, "d")])
    table.upsert(frame((2, "back"), (4, "g")))
    assert_rows(table.read(["1", "2"]), [(1, "a"), (2, "back"), (4, "g")])


def test_exchange_writes_only_changed_rows(spark, store, frame):
    table = store.keyed_table("t", SCHEMA, ["id"])
    table.upsert(frame((1, "same"), (2, "gone")))
    table.exchange(table.read(), frame((1, "same"), (3, "new")))
    (folders,) = table.folders().values()
    assert_rows(
        spark.read.parquet(folders[-1]).select("id", "is_deleted"),
        [(2, True), (3, False)],
    )


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark, frame):
    with ScratchTables(spark) as scratch:
        scratch_df = scratch.stored(frame((1, "a")))
        retained_df, (path,) = stored(scratch_df), scratch_df.inputFiles()
    assert not files.exists(spark, path)
    assert_rows(retained_df, [(1, "a")])


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b"])
def test_rejects_unsafe_table_names(store, name):
    with pytest.raises(ValueError, match="cannot name a folder"):
        store.table(name)
