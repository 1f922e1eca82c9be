"""Test that per-task sort size stays bounded regardless of log or table size."""

import pytest

from ledgerwood.queries.catalog import all_queries
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.sources.keyed_table import KeyedTable

SORT_BYTES = "spark.ledgerwood.sortBytes"
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
LOG_SORTING_QUERIES = [
    "snapshot_changes",
    "stream_online_table",
    "training_snapshot_job",
    "champion_challenger_comparison",
    "score_threshold_curve",
    "stream_inference_champion_switch",
    "training_set_profile",
    "online_table_upsert",
    "challenger_promotion_job",
    "snapshot_as_known_then",
    "incremental_snapshot_merge",
    "incremental_rescore_merge",
    "log_compaction",
]


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.session.timeZone", "UTC")
    isolated_session.conf.set(SORT_BYTES, "20000")
    return isolated_session


def test_large_log_uses_small_input_and_shuffle_partitions(session, tmp_path):
    ids_df = session.range(40_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS customer_id"
    )
    ids_df.write.option("parquet.block.size", 10_000).parquet(str(tmp_path / "log"))
    partition_ids_df = (
        FeatureLog(session, tmp_path / "log")
        .read()
        .selectExpr("spark_partition_id() AS task")
    )
    row_counts = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(row_counts) == 40_000 and max(row_counts) < 1500
    assert int(session.conf.get("spark.sql.shuffle.partitions")) > 40


@pytest.mark.parametrize("name", LOG_SORTING_QUERIES)
def test_job_limits_split_size_in_caller_provided_session(session, small_data, name):
    all_queries()[name](session, small_data)
    assert session.conf.get(SPLIT_BYTES) == "20000"


def test_stream_limits_split_size_when_building_log_index(
    session, small_data, monkeypatch
):
    split_sizes = []
    original_replace = KeyedTable.replace

    def replace_spy(table, rows, describe):
        split_sizes.append(rows.sparkSession.conf.get(SPLIT_BYTES))
        original_replace(table, rows, describe)

    monkeypatch.setattr(KeyedTable, "replace", replace_spy)
    all_queries()["stream_inference_on_new_files"](session, small_data)
    assert split_sizes == ["20000"]
