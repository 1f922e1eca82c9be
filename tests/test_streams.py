"""Test streams across micro-batches, injecting failures after writes to force batch replay."""

import os
from datetime import date, datetime

from ledgerwood.lifecycle import MODEL_NAME, Step
from ledgerwood.operators.runs import filter_success_events
from ledgerwood.queries import streams
from ledgerwood.queries.shared_sql import CUSTOMER_LINES
from ledgerwood.schema import LOG_SCHEMA
from ledgerwood.sources.append_table import AppendTable
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.sources.keyed_table import KeyedTable
from ledgerwood.sources.online_table import OnlineTable
from ledgerwood.sources.registry import ModelRegistry
from ledgerwood.sources.run_log import read_run_events
from ledgerwood.storage.tables import stream_table
from ledgerwood.streaming import inference
from ledgerwood.streaming.inference import score_new_files, score_request_stream
from ledgerwood.streaming.ingest import (
    ingest_files,
    ingest_record_stream,
    maintain_online_table,
)
from ledgerwood.streaming.monitors import (
    HourlyIngestMonitor,
    LabelMonitor,
    AccuracyMonitor,
)
from ledgerwood.streaming.retraining import (
    retrain_on_new_files,
    read_retraining_history,
)
from tests.builders import (
    DELIVERY_SCHEMA,
    HEADER,
    PREDICTION_SCHEMA,
    REQUEST_SCHEMA,
    SMALL_FOREST,
    STAGED_SCHEMA,
    at,
    customer_line,
    learnable_lines,
    make_log_df,
    record,
    staged,
    create_feature_log,
    create_stump_registry,
    table,
    tombstone,
    version,
    write_lines,
    write_parquet,
)
from tests.support import collect_sorted, corrupt_files, query_duckdb, stopped_at


def run_with_replay(start_query, target, attr_name: str) -> None:
    with stopped_at(target, attr_name, after=True):
        start_query().awaitTermination()
    start_query().awaitTermination()


def run_monitor(spark, tmp_path, monitor_cls, schema, failure_point, *batches):
    monitor = monitor_cls(spark, tmp_path / "counts")
    for batch_id, rows in enumerate(batches):
        write_parquet(tmp_path / "in" / f"{batch_id}.parquet", schema, rows)
        run_with_replay(
            lambda: monitor.start(
                stream_table(spark, tmp_path / "in"), tmp_path / "state"
            ),
            *failure_point,
        )
    return monitor.read()


def test_files_are_ingested_once_with_mtime_as_created_time(spark, stores, tmp_path):
    def start_query():
        landing_dir = tmp_path / "raw"
        return ingest_files(
            spark, landing_dir, stores.feature_log, stores.run_log, tmp_path / "state"
        )

    # The last file simulates an archive restore: its mtime is months older than the others.
    for name, mtime in [
        ("a", 1_751_357_700),
        ("b", 1_751_361_300),
        ("c", 1_735_689_600),
    ]:
        write_lines(
            tmp_path / "raw" / name, HEADER, customer_line(name), customer_line(name)
        )
        os.utime(tmp_path / "raw" / name, (mtime, mtime))
        run_with_replay(start_query, FeatureLog, "append")

    log_df = FeatureLog(spark, stores.feature_log).read()
    assert collect_sorted(
        log_df.groupBy("customer_id", "created_time", "folder_hour").count()
    ) == [
        ("a", "2025-07-01T08:15:00.000Z", "08", 2),
        ("b", "2025-07-01T09:15:00.000Z", "09", 2),
        ("c", "2025-01-01T00:00:00.000Z", "00", 2),
    ]
    assert (
        filter_success_events(
            read_run_events(spark, stores.run_log), Step.FEATURES
        ).count()
        == 3
    )


def test_deduplicates_valid_and_invalid_records_across_batches(spark, tmp_path):
    def start_query():
        paths = (tmp_path / name for name in ("log", "failed", "state"))
        return ingest_record_stream(stream_table(spark, tmp_path / "in"), *paths)

    valid = staged(1, "a")
    invalid = staged(2, "b", region_south=1)
    late = staged(3, "a", created_time="2020-01-01T00:00:00Z")
    for batch_id, rows in enumerate([[valid, valid, invalid], [late, valid, invalid]]):
        write_parquet(tmp_path / "in" / f"{batch_id}.parquet", STAGED_SCHEMA, rows)
        run_with_replay(start_query, FeatureLog, "append")

    assert collect_sorted(FeatureLog(spark, tmp_path / "log").read(), "record_id") == [
        (1,),
        (3,),
    ]
    failed_df = AppendTable(spark, tmp_path / "failed").read()
    assert collect_sorted(failed_df, "record_id", "reason") == [
        (2, "undeclared_feature")
    ]


def test_stale_record_does_not_restore_deleted_customer(spark, tmp_path):
    log = create_feature_log(
        spark, tmp_path / "log", tombstone(1, "a", 5), tombstone(2, "b", 5)
    )

    def start_query():
        return maintain_online_table(
            log.stream(), tmp_path / "online", tmp_path / "state"
        )

    start_query().awaitTermination()
    log.append(
        make_log_df(spark, record(3, "a", 4, at(1)), record(4, "b", 6, at(1))), "later"
    )
    run_with_replay(start_query, OnlineTable, "upsert")
    online_df = OnlineTable(spark, tmp_path / "online").read()
    assert collect_sorted(online_df, "customer_id", "record_id", "is_deleted") == [
        ("a", 1, True),
        ("b", 4, False),
    ]


def test_running_stream_scores_each_batch_with_current_champion(spark, tmp_path):
    registry = create_stump_registry(
        spark, tmp_path / "registry", version(1, "champion"), version(2)
    )
    OnlineTable(spark, tmp_path / "online").upsert(
        make_log_df(
            spark, record(1, "a", 1, spending_score=40), tombstone(2, "gone", 1)
        )
    )

    def submit_request(request_id: int, customer_id: str) -> None:
        request = {"request_id": request_id, "customer_id": customer_id}
        write_parquet(tmp_path / "in" / "_draft", REQUEST_SCHEMA, [request])
        (tmp_path / "in" / "_draft").rename(tmp_path / "in" / f"{request_id}.parquet")

    def start_query(trigger_interval=None):
        paths = (tmp_path / name for name in ("online", "registry", "out", "state"))
        return score_request_stream(
            stream_table(spark, tmp_path / "in"), *paths, trigger_interval
        )

    submit_request(0, "gone")
    run_with_replay(start_query, AppendTable, "append")
    query = start_query("50 milliseconds")
    try:
        for batch_id, champion_version in enumerate([1, 2, 1], start=1):
            registry.set_alias(MODEL_NAME, "champion", champion_version)
            submit_request(batch_id, "a")
            while not (tmp_path / "state" / "commits" / str(batch_id)).exists():
                query.processAllAvailable()
    finally:
        query.stop()

    predictions_df = AppendTable(spark, tmp_path / "out").read()
    assert collect_sorted(
        predictions_df, "request_id", "status", "model_version", "prediction"
    ) == [
        (0, "no_features", 1, None),
        (1, "scored", 1, 1.0),
        (2, "scored", 2, 0.0),
        (3, "scored", 1, 1.0),
    ]


def test_replay_scores_with_champion_as_of_request_time(spark, tmp_path):
    create_stump_registry(spark, tmp_path, version(1), version(2))
    write_parquet(
        tmp_path / "feature_log.parquet",
        LOG_SCHEMA,
        [record(1, "a", 1, spending_score=40)],
    )
    requests = [(day, "list", "a", datetime(2025, 7, day)) for day in range(1, 8)]
    table(spark, REQUEST_SCHEMA, requests).write.parquet(
        f"{tmp_path}/inference_requests.parquet"
    )
    alias_history = [(2, 2), (2, 1), (4, 2), (5, None), (6, 99), (7, 1)]
    table(
        spark,
        "move_id long, model_name string, alias string, model_version long, moved_at timestamp_ntz",
        (
            (move_id, MODEL_NAME, "champion", model_version, datetime(2025, 7, day))
            for move_id, (day, model_version) in enumerate(alias_history)
        ),
    ).write.parquet(f"{tmp_path}/alias_moves.parquet")

    predictions = sorted(
        streams.stream_inference_champion_switch(spark, str(tmp_path)).collect()
    )
    assert [row.model_version for row in predictions] == [1, 1, 1, 2, 2, 2, 1]
    assert [row.prediction for row in predictions] == [1, 1, 1, 0, 0, 0, 1]


def test_each_new_id_file_is_scored_once(spark, stores, tmp_path):
    create_stump_registry(spark, stores.registry, version(1, "champion"))
    create_feature_log(
        spark,
        stores.feature_log,
        record(1, "a", 1, spending_score=40),
        record(2, "b", 1),
    )
    for customer_id in "ab":
        write_lines(tmp_path / "ids" / f"{customer_id}.csv", "Customer_ID", customer_id)
        run_with_replay(
            lambda: score_new_files(
                spark, tmp_path / "ids", stores, tmp_path / "state"
            ),
            inference,
            "run_inference_flow",
        )
    predictions_df = spark.read.parquet(
        stores.output("predictions"), recursiveFileLookup=True
    )
    assert collect_sorted(predictions_df) == [("a", 1.0), ("b", 0.0)]


def test_scoring_later_id_files_reads_only_new_log_appends(spark, stores, tmp_path):
    def write_and_score(file_name):
        write_lines(tmp_path / "ids" / file_name, "Customer_ID", *"abc")
        score_new_files(
            spark, tmp_path / "ids", stores, tmp_path / "state"
        ).awaitTermination()
        last_run_dir = max((stores.outputs / "predictions").glob("[!_.]*"))
        return collect_sorted(spark.read.parquet(str(last_run_dir)))

    create_stump_registry(spark, stores.registry, version(1, "champion"))
    initial_records = [
        record(n, customer_id, 5, spending_score=40)
        for n, customer_id in enumerate("abc")
    ]
    log = create_feature_log(spark, stores.feature_log, *initial_records)
    assert write_and_score("1.csv") == [("a", 1.0), ("b", 1.0), ("c", 1.0)]
    corrupt_files(stores.feature_log)
    log.append(
        make_log_df(spark, record(3, "a", 4), record(4, "b", 6), tombstone(5, "c", 6)),
        "later",
    )
    assert write_and_score("2.csv") == [("a", 1.0), ("b", 0.0)]


def test_label_counts_accumulate_across_batches(spark, tmp_path):
    min_date = date(2025, 1, 1)
    max_date = date(2025, 7, 1)
    first_batch = [
        {"delivery_date": max_date, "region": "North"},
        {"delivery_date": max_date, "region": "Mars"},
    ]
    second_batch = [{"delivery_date": min_date, "region": "Mars"}]
    failure_point = KeyedTable, "apply_changes"
    counts_df = run_monitor(
        spark,
        tmp_path,
        LabelMonitor,
        DELIVERY_SCHEMA,
        failure_point,
        first_batch,
        second_batch,
    )
    assert collect_sorted(counts_df.filter("column_name = 'region'")) == [
        ("region", "Mars", 2, min_date, max_date, False),
        ("region", "North", 1, max_date, max_date, True),
    ]


def test_late_outcomes_update_daily_accuracy(spark, tmp_path):
    row = {"model_id": 1, "scored_at": datetime(2025, 7, 1, 23, 59), "prediction": 1.0}
    batches = [{**row, "target": "1"}] * 3, [{**row, "target": "0"}, row]
    failure_point = KeyedTable, "apply_changes"
    daily_df = run_monitor(
        spark, tmp_path, AccuracyMonitor, PREDICTION_SCHEMA, failure_point, *batches
    )
    assert collect_sorted(daily_df) == [(1, date(2025, 7, 1), 5, 4, 0.75, True)]


def test_hourly_counts_deduplicate_records_and_customers_across_batches(
    spark, tmp_path
):
    first_batch = [staged(1, "a", 60), staged(2, "a", 61), staged(2, "a", 61)]
    second_batch = [staged(2, "a", 61), staged(3, "a"), staged(4, "b"), staged(5, None)]
    failure_point = KeyedTable, "apply_changes"
    hourly_df = run_monitor(
        spark,
        tmp_path,
        HourlyIngestMonitor,
        STAGED_SCHEMA,
        failure_point,
        first_batch,
        second_batch,
    )
    assert collect_sorted(hourly_df) == [(datetime(2025, 7, 1, 8), 5, 2, 1)]
    assert "RocksDB" in (tmp_path / "state" / "offsets" / "0").read_text()


def test_retraining_trains_and_registers_once_per_nonempty_batch(
    spark, stores, tmp_path
):
    def start_query():
        locations = tmp_path / "raw", stores, tmp_path / "state"
        return retrain_on_new_files(spark, *locations, settings=SMALL_FOREST)

    for batch_name in "ab":
        write_lines(
            tmp_path / "raw" / f"{batch_name}.csv",
            HEADER,
            *learnable_lines(50, batch_name),
        )
        run_with_replay(start_query, ModelRegistry, "revise")
    write_lines(tmp_path / "raw" / "only header.csv", HEADER)
    start_query().awaitTermination()

    history = read_retraining_history(spark, stores).orderBy("run_id").collect()
    assert [(row.snapshot_rows, row.champion_version) for row in history] == [
        (50, 1),
        (100, 2),
    ]


def test_replayed_batches_append_all_sample_rows(spark, small_data):
    history = streams.stream_retrain_on_new_data(spark, small_data).collect()
    expected_count = query_duckdb(small_data, f"SELECT count(*) FROM {CUSTOMER_LINES}")
    assert (
        len(history) == 2
        and [(sum(row.appended_rows for row in history),)] == expected_count
    )
    assert all(row.promoted == (row.accuracy > 0.75) for row in history)
