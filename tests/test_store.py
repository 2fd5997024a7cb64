"""Tests for versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from halfstar.session import create_small_df
from halfstar.sources import scratch
from halfstar.sources.store import Store
from tests.compare import assert_rows_equal
from tests.faults import recorded_writes, stop_at
from tests.tables import append_parquet_file, write_tables


def test_interrupted_write_leaves_table_unchanged(spark, output):
    store = Store(spark, output)
    store.write("numbers", spark.range(2))
    with stop_at("numbers"):
        store.write("numbers", spark.range(5))
    assert_rows_equal(store.read("numbers"), [(0,), (1,)])
    store.write("numbers", store.read("numbers").filter("id > 0"))
    assert_rows_equal(store.read("numbers"), [(1,)])


def test_store_path_supports_special_characters(spark, tmp_path):
    store = Store(spark, tmp_path / "a, b 100%")
    for size in (1, 2):
        store.write("numbers", spark.range(size))
    assert store.read("numbers").count() == 2


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, output):
    store = Store(spark, output)
    assert store.table("numbers", "id long").read().collect() == []
    with pytest.raises(FileNotFoundError):
        store.read("numbers")


def test_append_is_idempotent_per_tag(spark, output):
    table = Store(spark, output).table("numbers")
    for tag in ("first", "second", "first"):
        table.append(spark.range(1), tag)
    assert table.read().count() == 2


@pytest.mark.parametrize("max_changes", [2, 32])
def test_upserts_insert_update_and_delete(spark, output, max_changes):
    schema = "key string, value int"
    table = Store(spark, output).table("keyed")
    table.max_changes = max_changes
    table.write(
        create_small_df(
            spark, [("kept", 0), ("gone", 0), ("back", 0), (None, 0)], schema
        )
    )
    batches = {
        "one": [("new", 1, False), ("back", None, True), (None, 1, False)],
        "two": [("gone", None, True), ("new", 2, False)],
        "three": [("back", 3, False), ("never there", None, True)],
    }
    for tag in (*batches, "one"):
        table.upsert(
            create_small_df(spark, batches[tag], f"{schema}, deleted boolean"),
            ["key"],
            tag,
        )
    assert_rows_equal(table.read(), [("kept", 0), (None, 1), ("new", 2), ("back", 3)])


def test_step_output_is_reused_until_inputs_or_settings_change(spark, tmp_path, output):
    input_dir = write_tables(tmp_path / "in")

    def record_step_writes(settings: int) -> list[str]:
        with recorded_writes() as written_tables:
            Store(spark, output, [input_dir]).step(
                "numbers", lambda: spark.range(1), settings
            )
        return written_tables

    assert [record_step_writes(1), record_step_writes(1), record_step_writes(2)] == [
        ["numbers"],
        [],
        ["numbers"],
    ]
    append_parquet_file(input_dir, "ratings", [(1, 1, 1.0, None)])
    assert record_step_writes(2) == ["numbers"]


def test_release_deletes_only_materialized_dataframes(spark, output):
    materialized_df = scratch.materialize(spark.range(3))
    stored_df = Store(spark, output).write("numbers", spark.range(3))
    scratch_file = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
    assert scratch_file.is_relative_to(
        scratch.get_checkpoint_folder(spark).removeprefix("file:")
    )
    for df in (materialized_df.filter("id > 0"), stored_df):
        scratch.release(df)
    assert materialized_df.count() == stored_df.count() == 3
    scratch.release(materialized_df)
    assert not scratch_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
