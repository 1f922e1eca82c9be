"""Tests for reading a feature log incrementally, without a full rescan."""

from ledgerwood.schema import LOG_SCHEMA
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.sources.log_index import LogIndex
from tests.builders import make_log_df, record, create_feature_log, table, write_parquet
from tests.support import collect_sorted, corrupt_files

FIRST_HOUR_PARTITION = "year=2025/month=01/day=01/hour=00"


def lookup_records(index, log):
    requests_df = table(log.spark, "customer_id string", ["a", "b"])
    return collect_sorted(
        index.records_for(requests_df, log), "customer_id", "record_id"
    )


def test_index_rebuilds_after_external_write_and_after_rewrite(spark, tmp_path):
    log = create_feature_log(
        spark, tmp_path / "log", record(1, "a", 1), record(2, "b", 1)
    )
    index = LogIndex(spark, tmp_path / "index")
    assert (
        lookup_records(index, log) == lookup_records(index, log) == [("a", 1), ("b", 2)]
    )
    assert len(list((tmp_path / "index").iterdir())) == 1

    write_parquet(
        tmp_path / "log" / FIRST_HOUR_PARTITION / "other.parquet",
        LOG_SCHEMA,
        [record(3, "a", 2)],
    )
    assert lookup_records(index, log) == [("a", 3), ("b", 2)]
    purged_log = log.rewrite(
        log.read().filter("customer_id = 'a'"), tmp_path / "purged"
    )
    assert lookup_records(index, purged_log) == [("a", 3)]


def test_branch_index_detects_overwritten_export(spark, tmp_path):
    export_path = tmp_path / "export.parquet"
    index = LogIndex(spark, tmp_path / "index")
    write_parquet(export_path, LOG_SCHEMA, [record(1, "a", 1)])
    branch = FeatureLog(spark, export_path).branch(tmp_path / "branch")
    assert lookup_records(index, branch) == [("a", 1)]
    write_parquet(export_path, LOG_SCHEMA, [record(2, "b", 1)])
    assert lookup_records(index, branch) == [("b", 2)]


def test_last_write_time_reads_only_files_without_manifest(spark, tmp_path):
    assert FeatureLog(spark, tmp_path / "log").last_write_time() is None
    log = create_feature_log(
        spark, tmp_path / "log", record(1, "a", 7), record(2, "b", 3)
    )
    log.append(make_log_df(spark), "empty")
    corrupt_files(tmp_path / "log")
    assert log.last_write_time() == 7
    write_parquet(
        tmp_path / "log" / FIRST_HOUR_PARTITION / "other.parquet",
        LOG_SCHEMA,
        [record(3, "a", 9)],
    )
    assert log.last_write_time() == 9
