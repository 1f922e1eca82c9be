"""Test the atomicity and idempotency guarantees that make jobs safe to restart."""

from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from ledgerwood.errors import LedgerwoodError
from ledgerwood.sources import append_table
from ledgerwood.sources.append_table import AppendTable
from ledgerwood.sources.keyed_table import KeyedTable
from ledgerwood.storage import scratch
from ledgerwood.storage.location import Location, folder_name
from ledgerwood.storage.tables import (
    is_clustered_by,
    publish,
    read_dataset,
    replace_with_backup,
)
from tests.builders import table
from tests.support import read_data_files, on_object_store, collect_sorted, stopped_at


def make_fake_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


@given(st.text(), st.text())
def test_folder_name_is_unique_path_safe_and_not_hidden(text, other_text):
    name = folder_name(text)
    assert 0 < len(name) < 200 and name[0] not in "._" and not set(name) & set("/:*{[")
    assert (name == folder_name(other_text)) == (text == other_text)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.get_shared_folder(session) == "hdfs:///shared"


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert scratch.get_shared_folder(make_fake_session("local[2]", {})).startswith(
        "file:/"
    )
    with pytest.raises(LedgerwoodError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_fake_session("yarn", {}))


def test_publish_replaces_dataset_only_after_successful_write(spark, tmp_path):
    failing_df = spark.range(9).selectExpr("1 DIV (id - 8) AS id")
    with pytest.raises(PySparkException):
        publish(failing_df, tmp_path / "out")
    assert not (tmp_path / "out").exists()

    publish(spark.range(2), tmp_path / "out")
    with pytest.raises(PySparkException):
        publish(failing_df, tmp_path / "out")
    assert read_dataset(spark, tmp_path / "out").count() == 2
    assert publish(spark.range(5), tmp_path / "out").count() == 5


@pytest.mark.parametrize("files", [2, 3, 4])
def test_partially_moved_dataset_is_rejected_until_republished(spark, tmp_path, files):
    df = spark.range(9, numPartitions=3)
    with on_object_store(stop_after=files):
        publish(df, tmp_path / "out")
    with pytest.raises(FileNotFoundError, match="unfinished"):
        read_dataset(spark, tmp_path / "out")
    publish(df, tmp_path / "out")
    assert read_dataset(spark, tmp_path / "out").count() == 9


def test_publish_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        publish(spark.range(2), tmp_path)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_backup_of_replaced_dataset_is_hidden_from_readers(spark, tmp_path):
    root = Location(spark, tmp_path)
    publish(spark.range(1), root / "run")
    publish(spark.range(2), root / "next")
    replace_with_backup(root / "run", root / "next")
    assert spark.read.parquet(root.uri, recursiveFileLookup=True).count() == 2
    assert list((tmp_path / "_superseded").rglob("run/*.parquet"))


def test_read_dataset_normalizes_column_names(spark, tmp_path):
    publish(
        table(spark, "Customer_ID string, `Region_Far North` int", []), tmp_path / "t"
    )
    assert read_dataset(spark, tmp_path / "t").columns == [
        "customer_id",
        "region_far_north",
    ]


def test_is_clustered_by_requires_ordered_keys_across_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(10_000, numPartitions=parallelism + 8)
    assert is_clustered_by(df.selectExpr("id DIV 100 AS folder"), ["folder"])
    assert not is_clustered_by(df.selectExpr("id % 100 AS folder"), ["folder"])


@pytest.mark.parametrize("move", range(1, 7))
def test_append_interrupted_at_any_move_commits_once_on_retry(spark, tmp_path, move):
    store = AppendTable(spark, tmp_path, ["part"])
    store.append(table(spark, "part int, n int", [(0, 0)]), "first")
    files_before = read_data_files(tmp_path)
    batch_df = table(spark, "part int, n int", [(0, 1), (1, 2), (2, 3)])

    with stopped_at(Location, "move_to", move):
        store.append(batch_df, "second")
    assert collect_sorted(store.read(), "n") == [(0,)]
    assert store.append(batch_df, "second")["row_count"] == 3
    assert collect_sorted(store.read(), "n") == [(0,), (1,), (2,), (3,)]
    assert files_before.items() <= read_data_files(tmp_path).items()


@pytest.mark.parametrize("move", range(1, 6))
def test_interrupted_multi_batch_append_commits_once_on_retry(spark, tmp_path, move):
    store = AppendTable(spark, tmp_path)
    df = table(spark, "batch_id string, n int", [("a", 1), ("a", 1), ("../b", 2)])
    with stopped_at(Location, "move_to", move):
        store.append_batches(df)
    assert [manifest["row_count"] for manifest in store.append_batches(df)] == [1, 2]
    assert collect_sorted(store.read()) == [(1,), (1,), (2,)]


def test_batches_over_limit_are_split_into_multiple_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(append_table, "BATCHES_PER_WRITE", 2)
    store = AppendTable(spark, tmp_path)
    manifests = store.append_batches(
        spark.range(10).selectExpr("id", "string(id % 5) batch_id")
    )
    assert [manifest["row_count"] for manifest in manifests] == [2] * 5
    assert len(store.finished_writes()) == 3 and store.read().count() == 10


def test_next_append_recovers_abandoned_batch(spark, tmp_path):
    store = AppendTable(spark, tmp_path, ["part"])
    with stopped_at(Location, "move_to", 4):
        store.append(table(spark, "part int, n int", [(0, 0), (1, 1)]), "abandoned")
    assert read_data_files(tmp_path) and store.read().count() == 0
    store.append(table(spark, "part int, n int", [(2, 2)]), "next")
    assert collect_sorted(store.read(), "n") == [(0,), (1,), (2,)]


def test_batches_from_same_task_can_share_partition_directory(spark, tmp_path):
    store = AppendTable(spark, tmp_path, ["part"])
    df = table(
        spark,
        "batch_id string, part int, n int",
        [("a", 0, 1), ("b", 0, 2), ("c", 0, 3)],
    )
    store.append_batches(df.coalesce(1))
    assert collect_sorted(store.read(), "n") == [(1,), (2,), (3,)]


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    store = KeyedTable(spark, tmp_path, key=["key"], order=["n"], compact_after=2)
    for batch in (
        [("a", 1), ("a", 5), ("b", 1)],
        [("a", 3)],
        [("b", 2), ("c", 1)],
        [("b", 1)],
    ):
        store.upsert(table(spark, "key string, n int", batch))
    assert collect_sorted(store.read()) == [("a", 5), ("b", 2), ("c", 1)]
    assert len(store.superseded()) == 3


def test_small_upserts_do_not_rewrite_large_keyed_table(spark, tmp_path):
    store = KeyedTable(spark, tmp_path, key=["key"], order=["n"], compact_after=2)
    for n, size in enumerate([50_000, 2, 1]):
        store.upsert(spark.range(size).selectExpr("id AS key", f"{n} AS n"))
    assert store.superseded() == []
    assert collect_sorted(store.read().groupBy("n").count()) == [
        (0, 49_998),
        (1, 1),
        (2, 1),
    ]


def test_keyed_table_readers_never_see_partial_commits(spark, tmp_path):
    store = KeyedTable(spark, tmp_path, key=["key"], order=["n"])
    store.upsert(table(spark, "key string, n int", [("a", 1)]))
    initial_snapshot_df = store.read()
    updates_df = table(spark, "key string, n int", [("a", 2), ("b", 2)])

    with stopped_at(Location, "write_json"):
        store.upsert(updates_df)
    assert collect_sorted(store.read()) == [("a", 1)]
    store.upsert(updates_df)
    assert collect_sorted(initial_snapshot_df) == [("a", 1)]
    assert collect_sorted(store.read()) == [("a", 2), ("b", 2)]
