"""Tests for feature log storage and its ingestion and maintenance jobs."""

import os
from datetime import date, datetime

import pytest

from ledgerwood.errors import SchemaMismatchError
from ledgerwood.operators.snapshot import snapshot
from ledgerwood.plans.features import (
    backfill_deliveries,
    get_run_encoding,
    engineer_features,
)
from ledgerwood.plans.ingest import bulk_load, ingest_records
from ledgerwood.plans.snapshots import (
    merge_new_appends,
    snapshot_table,
    unload_snapshot,
    unload_training_set,
)
from ledgerwood.plans.upkeep import (
    compact_log,
    delete_customers,
    publish_log,
    purge_log,
    repartition_log_by_event_time,
)
from ledgerwood.schema import CATEGORICAL_COLUMNS, FOLDER_COLUMNS, LOG_SCHEMA
from ledgerwood.session import overridden
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.sources.online_table import OnlineTable
from ledgerwood.sources.run_log import Run, read_run_events
from ledgerwood.storage.location import Location
from ledgerwood.storage.tables import create_small_dataframe, stream_table
from ledgerwood.streaming.ingest import ingest_record_stream
from tests.builders import (
    DELIVERY_SCHEMA,
    HEADER,
    STAGED_SCHEMA,
    at,
    customer_line,
    make_log_df,
    record,
    staged,
    create_feature_log,
    table,
    tombstone,
    write_lines,
    write_parquet,
)
from tests.support import read_data_files, on_object_store, collect_sorted, stopped_at


def run_features(spark, tmp_path, run_id, hour, *regions, encoding=None):
    lines = (
        customer_line(f"{run_id}{n}", region=region) for n, region in enumerate(regions)
    )
    raw_dir = write_lines(tmp_path / "raw" / run_id / "a.csv", HEADER, *lines)
    run = Run(spark, tmp_path / "runs", run_id)
    run_time = datetime(2025, 1, 2, hour, 4, 5, 678_900)
    return engineer_features(spark, raw_dir, tmp_path / "log", run, run_time, encoding)


@pytest.mark.usefixtures("in_new_york")
def test_feature_job_appends_once_per_run_to_utc_hour_partition(spark, tmp_path):
    first_result = run_features(spark, tmp_path, "a", 3, "North", "North", "East")
    files = read_data_files(tmp_path / "log")
    rerun_result = run_features(spark, tmp_path, "a", 9, "North", "North", "East")

    assert (
        first_result == rerun_result
        and first_result["created_time"] == "2025-01-02T03:04:05.678Z"
    )
    assert read_data_files(tmp_path / "log") == files
    assert all(name.startswith("year=2025/month=01/day=02/hour=03/") for name in files)
    dtypes = dict(spark.read.parquet(str(tmp_path / "log")).dtypes)
    assert dtypes["region_north"] == "int" and not dtypes.keys() & set(
        CATEGORICAL_COLUMNS
    )


def test_refitted_encoding_causes_schema_drift_but_reused_encoding_does_not(
    spark, tmp_path
):
    log = FeatureLog(spark, tmp_path / "log")
    run_features(spark, tmp_path, "a", 3, "North", "West")
    run_features(spark, tmp_path, "b", 3, "East", "North")
    run_features(
        spark, tmp_path, "c", 3, "East", "North", encoding=get_run_encoding(log, "a")
    )
    assert collect_sorted(log.read(), "customer_id", "region_north", "region_east") == [
        ("a0", 1, None),
        ("a1", 0, None),
        ("b0", None, 1),
        ("b1", None, 0),
        ("c0", 0, None),
        ("c1", 1, None),
    ]


def test_snapshot_keeps_last_line_for_duplicate_customer(spark, tmp_path):
    lines = [customer_line("a", score) for score in (10, 90, 40)]
    raw_dir = write_lines(tmp_path / "raw" / "a.csv", HEADER, *lines)
    engineer_features(
        spark, raw_dir, tmp_path / "log", Run(spark, tmp_path / "runs", "r")
    )
    assert (
        snapshot(FeatureLog(spark, tmp_path / "log").read()).first().spending_score
        == 40
    )


@pytest.mark.parametrize("trust_folders", [False, True])
def test_training_set_uses_latest_feature_run_as_cutoff(spark, tmp_path, trust_folders):
    log = create_feature_log(
        spark, tmp_path / "log", record(1, "old", 1), record(2, "new", 2, at(0, 3))
    )
    run_features(spark, tmp_path, "a", 3, "North")
    events_df = read_run_events(spark, tmp_path / "runs")
    result = unload_training_set(
        events_df,
        log.root,
        tmp_path / "sets",
        tmp_path / "runs",
        trust_folders=trust_folders,
    )
    assert result["output_path"] == str(tmp_path / "sets" / "a")
    output_df = spark.read.parquet(result["output_path"])
    assert collect_sorted(output_df, "customer_id") == [("a0",), ("old",)]
    assert not set(output_df.columns) & {"is_deleted", *FOLDER_COLUMNS}


def test_runs_without_id_do_not_reuse_snapshots(spark, tmp_path):
    log = create_feature_log(
        spark, tmp_path / "log", record(1, "a", 1, at(1)), record(2, "b", 2, at(2))
    )
    run = Run(spark, tmp_path / "runs")
    assert unload_snapshot(log, tmp_path / "sets", run, at(1))["row_count"] == 1
    assert unload_snapshot(log, tmp_path / "sets", run, at(2))["row_count"] == 2


def test_partitions_after_cutoff_are_pruned(spark, tmp_path):
    log = create_feature_log(spark, tmp_path, record(1, "a", 1, at(9)))
    # Intentionally invalid Parquet: the read fails unless this partition is pruned.
    write_lines(
        tmp_path / "year=2025/month=01/day=01/hour=10/part.parquet", "unreadable"
    )
    assert collect_sorted(log.read_through(at(9)), "customer_id", "folder_hour") == [
        ("a", "09")
    ]


def test_externally_written_log_is_read_with_declared_column_names(spark, tmp_path):
    schema = (
        "Customer_ID string, Gender_Male int, write_time bigint, is_deleted boolean"
    )
    row = {"Customer_ID": "a", "Gender_Male": 1, "write_time": 1, "is_deleted": False}
    write_parquet(
        tmp_path / "year=2025/month=01/day=02/hour=03/part.parquet", schema, [row, row]
    )
    log_df = FeatureLog(spark, tmp_path).read()
    assert log_df.select("record_id").distinct().count() == 2
    assert collect_sorted(snapshot(log_df), "customer_id", "gender_male", "age") == [
        ("a", 1, None)
    ]
    compacted_log = compact_log(FeatureLog(spark, tmp_path), 0, tmp_path / "_next")
    assert collect_sorted(compacted_log.read()) == collect_sorted(log_df)


def test_appending_to_flat_export_requires_branch(spark, tmp_path):
    write_parquet(tmp_path / "export.parquet", LOG_SCHEMA, [record(1, "a", 1)])
    export = FeatureLog(spark, tmp_path / "export.parquet")
    new_df = make_log_df(spark, record(2, "b", 2))
    with pytest.raises(ValueError, match="flat export"):
        export.append(new_df, "more")

    export.branch(tmp_path / "branch").append(new_df, "more")
    assert collect_sorted(
        FeatureLog(spark, tmp_path / "branch").read(), "record_id"
    ) == [(1,), (2,)]
    assert collect_sorted(export.read(), "record_id") == [(1,)]


def test_backfill_appends_only_missing_deliveries(spark, tmp_path):
    rows = [{"row_id": n, "delivery_date": date(2025, 7, 1 + n // 2)} for n in range(3)]
    backfill_deliveries(
        create_small_dataframe(spark, DELIVERY_SCHEMA, rows[:2]), tmp_path
    )
    files_before = read_data_files(tmp_path)
    manifests = backfill_deliveries(
        create_small_dataframe(spark, DELIVERY_SCHEMA, rows), tmp_path
    )
    assert [tuple(manifest.values()) for manifest in manifests] == [
        ("delivery-2025-07-01", 2, at(0, 1, 7), at(0, 1, 7), 1_751_328_000_000),
        ("delivery-2025-07-02", 1, at(0, 2, 7), at(0, 2, 7), 1_751_414_400_000),
    ]
    assert files_before.items() < read_data_files(tmp_path).items()
    assert FeatureLog(spark, tmp_path).read().count() == 3


def test_bulk_load_keeps_rows_with_invalid_event_time(spark, tmp_path):
    staged_df = create_small_dataframe(
        spark,
        STAGED_SCHEMA,
        [staged(1, "a"), staged(2, None, created_time="yesterday")],
    )
    bulk_load(staged_df, tmp_path, "load")
    assert collect_sorted(
        FeatureLog(spark, tmp_path).read(), "record_id", *FOLDER_COLUMNS
    ) == [
        (1, "2025", "07", "01", "08"),
        (2, None, None, None, None),
    ]


@pytest.mark.parametrize("targets", [["log"], ["online"], ["log", "online"]])
def test_ingest_writes_idempotently_to_selected_stores(spark, tmp_path, targets):
    records = [staged(1, "a"), staged(1, "a"), staged(2, "a", 5), staged(3, " ", age=7)]
    paths = {f"{target}_path": tmp_path / target for target in targets}
    for _ in range(2):
        staged_df = create_small_dataframe(spark, STAGED_SCHEMA, records)
        counts = ingest_records(staged_df, "batch", tmp_path / "failed", **paths)

    assert counts == {"stored_rows": 2, "failed_rows": 1}
    assert {path.name for path in tmp_path.iterdir()} == {"failed", *targets}
    failed_df = spark.read.parquet(str(tmp_path / "failed"))
    assert collect_sorted(failed_df, "record_id", "age", "reason") == [
        (3, 7, "missing_id")
    ]
    if "log" in targets:
        assert collect_sorted(
            FeatureLog(spark, tmp_path / "log").read(), "record_id"
        ) == [(1,), (2,)]
    if "online" in targets:
        assert collect_sorted(
            OnlineTable(spark, tmp_path / "online").live(), "record_id"
        ) == [(2,)]


def test_ingest_rejects_schema_mismatch_before_writing(spark, tmp_path):
    staged_df = create_small_dataframe(
        spark, STAGED_SCHEMA.replace("age int", "age string")
    ).drop("created_time")
    with pytest.raises(
        SchemaMismatchError, match="created_time is missing; age is string"
    ):
        ingest_records(
            staged_df, "batch", tmp_path / "failed", log_path=tmp_path / "log"
        )
    assert not list(tmp_path.iterdir())


def test_delete_customers_is_idempotent(spark, tmp_path):
    log = create_feature_log(
        spark, tmp_path, record(1, "a", 5, age=30), tombstone(2, "b", 5)
    )
    deletions_df = table(
        spark, "customer_id string", [("a",), ("a",), ("b",), ("unknown",), (None,)]
    )
    assert delete_customers(log, deletions_df)["row_count"] == 1
    files = read_data_files(tmp_path)
    assert delete_customers(log, deletions_df)["row_count"] == 0
    assert read_data_files(tmp_path) == files
    appended_df = log.read().filter("write_time = 6")
    assert collect_sorted(appended_df, "customer_id", "is_deleted", "age") == [
        ("a", True, None)
    ]


def test_compaction_preserves_snapshots_at_and_after_horizon(spark, tmp_path):
    old_records = [
        record(1, "a", 1),
        record(2, "a", 2),
        record(3, "b", 1),
        tombstone(4, "b", 2),
    ]
    recent_records = [record(5, "a", 5), record(5, "a", 5), tombstone(6, "a", 6)]
    log = create_feature_log(spark, tmp_path / "log", *old_records, *recent_records)
    compacted_log = compact_log(log, 5, tmp_path / "compact")

    assert collect_sorted(compacted_log.read(), "record_id") == [(2,), (5,), (6,)]
    for write_time in (5, 6):
        before_df, after_df = (
            snapshot(source.read(), written_by=write_time)
            for source in (log, compacted_log)
        )
        assert collect_sorted(after_df) == collect_sorted(before_df)
    assert compacted_log.resume("first")["row_count"] == 7


def test_repartitioning_preserves_undeclared_columns(spark, tmp_path):
    log = FeatureLog(spark, tmp_path / "log")
    mispartitioned_df = make_log_df(spark, record(1, "a", 1, at(3), folder_hour="22"))
    log.append(mispartitioned_df.selectExpr("*", "1 AS `region_n/a`"), "first")
    repartition_log_by_event_time(log, tmp_path / "refiled")
    output_df = spark.read.parquet(str(tmp_path / "refiled"))
    assert collect_sorted(output_df, "hour", "`region_n/a`") == [(3, 1)]


def test_interrupted_purge_leaves_log_unchanged(spark, tmp_path):
    records = [record(1, "gone", 1), tombstone(2, "gone", 2), tombstone(3, "back", 1)]
    log = create_feature_log(
        spark, tmp_path / "log", *records, record(4, "back", 2), record(4, "back", 2)
    )
    files_before = read_data_files(tmp_path / "log")
    with stopped_at(Location, "move_to"):
        purge_log(log, tmp_path / "purged")
    assert (
        read_data_files(tmp_path / "log") == files_before
        and not (tmp_path / "purged").exists()
    )

    assert collect_sorted(purge_log(log, tmp_path / "purged")) == [("gone", 2, 2, 1)]
    assert collect_sorted(
        FeatureLog(spark, tmp_path / "purged").read(), "record_id"
    ) == [(3,), (4,), (4,)]


@pytest.mark.parametrize("split_bytes", ["3000", "32m"])
def test_record_ids_follow_file_arrival_order_regardless_of_size(
    spark, tmp_path, split_bytes
):
    for name, mtime, scores in [
        ("z", 100, [1]),
        ("b", 200, range(200)),
        ("a", 200, [2] * 9),
    ]:
        lines = (customer_line("a", score) for score in scores)
        os.utime(
            write_lines(tmp_path / "raw" / name, HEADER, *lines) / name, (mtime, mtime)
        )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        engineer_features(
            spark, tmp_path / "raw", tmp_path / "log", Run(spark, tmp_path / "runs")
        )
    rows = FeatureLog(spark, tmp_path / "log").read().orderBy("record_id").collect()
    assert [row.spending_score for row in rows] == [1, *[2] * 9, *range(200)]


def test_bulk_load_appends_nothing_on_integer_overflow(spark, tmp_path):
    staged_df = create_small_dataframe(
        spark,
        STAGED_SCHEMA.replace(" age int", " age long"),
        [staged(1, "a", age=2**31)],
    )
    with pytest.raises(SchemaMismatchError, match="age"):
        bulk_load(staged_df, tmp_path / "log", "load")
    assert not (tmp_path / "log").exists()


def test_log_stays_readable_and_replay_does_not_restore_purged_customer(
    spark, tmp_path
):
    def run_ingest_stream(log_name: str) -> None:
        paths = (tmp_path / name for name in (log_name, "failed", "state"))
        ingest_record_stream(
            stream_table(spark, tmp_path / "in"), *paths
        ).awaitTermination()

    log = FeatureLog(spark, tmp_path / "log")
    long_age_df = create_small_dataframe(
        spark,
        STAGED_SCHEMA.replace(" age int", " age long"),
        [staged(1, "wide", age=7)],
    )
    bulk_load(long_age_df, log.root, "load")
    run_features(spark, tmp_path, "f", 3, "Süd", "SÜd", "West")
    write_parquet(tmp_path / "in" / "1.parquet", STAGED_SCHEMA, [staged(2, "gone")])
    run_ingest_stream("log")
    delete_customers(log, table(spark, "customer_id string", [("gone",)]))
    purge_log(log, tmp_path / "purged")
    compacted_log = compact_log(
        FeatureLog(spark, tmp_path / "purged"), 2**62, tmp_path / "compact"
    )
    write_parquet(
        tmp_path / "in" / "2.parquet",
        STAGED_SCHEMA,
        [staged(2, "gone"), staged(3, "new")],
    )
    run_ingest_stream("compact")

    assert dict(collect_sorted(compacted_log.read(), "customer_id", "age")) == {
        **dict.fromkeys(("f0", "f1", "f2"), 40),
        "new": None,
        "wide": 7,
    }
    with compacted_log.everything() as log_df:
        matched_df = log_df.filter("`region_süd` = 1 OR `region_sÜd` = 1")
        assert collect_sorted(matched_df, "customer_id", "`region_süd`") == [
            ("f0", 1),
            ("f1", 0),
        ]


@pytest.mark.parametrize("files", range(7))
def test_appends_are_published_atomically_to_object_store(spark, tmp_path, files):
    initial_records = [record(1, "a", 1, at(1))]
    new_records = [
        record(2, "a", 2, at(1)),
        record(3, "b", 2, at(2)),
        record(4, "b", 3, at(1, day=2)),
    ]
    target_log = FeatureLog(spark, tmp_path / "target")
    for name, records in {
        "first": initial_records,
        "all": initial_records + new_records,
    }.items():
        write_parquet(tmp_path / name, LOG_SCHEMA, records)
    publish_log(FeatureLog(spark, tmp_path / "first"), target_log.root)
    files_before = read_data_files(tmp_path / "target")

    with on_object_store(stop_after=files):
        publish_log(FeatureLog(spark, tmp_path / "all"), target_log.root)
    assert collect_sorted(target_log.read(), "record_id") == [(1,)]
    manifests = publish_log(FeatureLog(spark, tmp_path / "all"), target_log.root)
    assert collect_sorted(target_log.read()) == collect_sorted(
        make_log_df(spark, *initial_records, *new_records)
    )
    assert tuple(manifests[1].values()) == ("written-2", 2, at(1), at(2), 2)
    assert files_before.items() < read_data_files(tmp_path / "target").items()


def corrupt_named_files(directory, names) -> None:
    """Overwrite the named files with invalid Parquet so that reading one fails the test."""
    for name in names:
        (directory / name).write_text("not Parquet")


def test_cutoff_skips_later_appends_but_keeps_mispartitioned_rows(spark, tmp_path):
    log = create_feature_log(
        spark, tmp_path, record(1, "later", 1, at(9), folder_hour="01")
    )
    corrupt_named_files(tmp_path, read_data_files(tmp_path))
    log.append(
        make_log_df(spark, record(2, "misfiled", 2, at(2), folder_hour="23")), "second"
    )
    assert collect_sorted(log.read_until(at(5)), "customer_id") == [("misfiled",)]


def test_merge_reads_only_new_appends(spark, tmp_path):
    log = create_feature_log(
        spark, tmp_path / "log", record(1, "a", 1), record(2, "b", 1)
    )
    merge_new_appends(log, tmp_path / "table")
    corrupt_named_files(tmp_path / "log", read_data_files(tmp_path / "log"))
    log.append(make_log_df(spark, record(3, "c", 2)), "second")
    report = merge_new_appends(log, tmp_path / "table")[-1]
    assert (report["log_rows"], report["live_customers"]) == (1, 3)


def test_merge_detects_changed_month_with_same_row_count(spark, tmp_path):
    log = create_feature_log(
        spark, tmp_path / "log", *[record(1, "a", 1)] * 2, record(2, "b", 1)
    )
    merge_new_appends(log, tmp_path / "table")
    compacted_log = compact_log(log, 0, tmp_path / "compact")
    compacted_log.append(make_log_df(spark, tombstone(3, "a", 2)), "deletion")
    merge_new_appends(compacted_log, tmp_path / "table")
    live_df = snapshot_table(spark, tmp_path / "table").read().filter("NOT is_deleted")
    assert (
        collect_sorted(live_df, "record_id")
        == collect_sorted(snapshot(compacted_log.read()), "record_id")
        == [(2,)]
    )
