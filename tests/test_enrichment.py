import pytest
from pyspark.sql import functions as F

from ledgerwood.lifecycle import Step
from ledgerwood.operators.enrich import enrich, enrich_as_of
from ledgerwood.plans.inference import enrich_id_files, enrich_requests
from ledgerwood.schema import UNLOAD_COLUMNS
from ledgerwood.sources.run_log import Run
from tests.builders import (
    at,
    make_log_df,
    record,
    create_feature_log,
    table,
    tombstone,
    write_lines,
)
from tests.support import collect_sorted

RECORDS = (
    record(1, "live", 1, at(8)),
    record(2, "live", 2, at(10)),
    record(2, "live", 2, at(10)),
    record(3, "gone", 1, at(8)),
    tombstone(4, "gone", 2, at(10)),
    record(5, "unasked", 1, at(8)),
)
REQUESTED_IDS = ["live", "live", "gone", "Live", None]


def requests(spark, ids):
    return table(spark, "request_id bigint, customer_id string", enumerate(ids))


def test_enrich_keeps_duplicate_requests_and_drops_unmatched_ids(spark):
    enriched_df = enrich(requests(spark, REQUESTED_IDS), make_log_df(spark, *RECORDS))
    assert collect_sorted(enriched_df, "request_id", "record_id") == [(0, 2), (1, 2)]


@pytest.mark.usefixtures("as_if_huge")
def test_left_join_keeps_all_requests_with_skewed_and_missing_keys(spark):
    tagged_df = requests(spark, REQUESTED_IDS * 50).selectExpr(
        "*", "map('channel', 'web') AS tags"
    )
    enriched_df = enrich(tagged_df, make_log_df(spark, *RECORDS), "left")
    assert collect_sorted(enriched_df.groupBy("customer_id", "record_id").count()) == [
        ("Live", None, 50),
        ("gone", None, 50),
        ("live", 2, 100),
        (None, None, 50),
    ]


def test_as_of_join_ignores_events_after_request_cutoff(spark):
    request_keys = [
        (customer_id, at(hour))
        for customer_id in ("live", "gone")
        for hour in (7, 8, 9, 10)
    ]
    requests_df = table(spark, "customer_id string, cutoff string", request_keys)
    enriched_df = enrich_as_of(
        requests_df, make_log_df(spark, *RECORDS), F.col("cutoff")
    )
    record_ids = {
        (row.customer_id, row.cutoff): row.record_id for row in enriched_df.collect()
    }
    assert [record_ids[key] for key in request_keys] == [
        None,
        1,
        1,
        2,
        None,
        3,
        3,
        None,
    ]


def test_unmatched_requests_are_written_separately_and_counted(spark, tmp_path):
    run = Run(spark, tmp_path / "runs", "r")
    log_df = make_log_df(spark, *RECORDS)
    enrich_requests(
        requests(spark, REQUESTED_IDS),
        log_df,
        tmp_path / "all",
        tmp_path / "unmatched",
        run,
    )

    result = run.result(Step.ENRICHMENT)
    assert (result["row_count"], result["unmatched_count"]) == (5, 3)
    unmatched = collect_sorted(
        spark.read.parquet(result["unmatched_path"]), "request_id", "status"
    )
    assert unmatched == [(2, "deleted"), (3, "unknown"), (4, "no_id")]


def test_enrichment_job_writes_records_without_helper_columns(spark, tmp_path):
    log = create_feature_log(spark, tmp_path / "log", *RECORDS)
    ids_dir = write_lines(tmp_path / "ids" / "a.csv", "Customer_ID", '"live"', "gone")
    run = Run(spark, tmp_path / "runs", "r")
    enrich_id_files(spark, ids_dir, log.root, tmp_path / "enriched", run)

    output_df = spark.read.parquet(str(tmp_path / "enriched" / "r"))
    assert output_df.columns == list(UNLOAD_COLUMNS)
    assert collect_sorted(output_df, "customer_id", "record_id") == [("live", 2)]


def test_enrichment_job_rejects_output_in_input_dir_and_missing_log(spark, tmp_path):
    ids_dir = write_lines(tmp_path / "ids" / "a.csv", "Customer_ID", "live")
    run = Run(spark, tmp_path / "runs", "r")
    with pytest.raises(ValueError, match="below the id folder"):
        enrich_id_files(spark, ids_dir, tmp_path / "log", ids_dir, run)
    with pytest.raises(FileNotFoundError, match="no feature log"):
        enrich_id_files(spark, ids_dir, tmp_path / "log", tmp_path / "enriched", run)
