"""Queries that enrich inference requests with customer features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwood.functions.event_time import format_event_time
from ledgerwood.operators.enrich import (
    coverage_by_list,
    enrich_as_of,
    enrich_distinct_customers,
)
from ledgerwood.plans.inference import enrich_id_files, enrich_requests
from ledgerwood.queries.inputs import feature_log, id_files, log_rows
from ledgerwood.schema import RECORD_COLUMNS
from ledgerwood.sources.run_log import Run, new_run_id
from ledgerwood.storage.scratch import create_scratch_folder
from ledgerwood.storage.tables import read_table


def enrich_inference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job on the id files: one row per listed id that has a current record."""
    scratch = create_scratch_folder(spark)
    run = Run(spark, scratch / "runs", new_run_id())
    log = feature_log(spark, data_dir)
    metadata = enrich_id_files(
        spark, id_files(spark, data_dir), log.root, scratch / "enriched", run
    )
    return spark.read.parquet(metadata["output_path"])


def enrich_with_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its customer's current record, or the reason it is unmatched."""
    scratch = create_scratch_folder(spark)
    metadata = enrich_requests(
        _read_requests(spark, data_dir).select("request_id", "customer_id"),
        log_rows(spark, data_dir),
        scratch / "enriched",
        scratch / "unmatched",
        Run(spark, scratch / "runs", new_run_id()),
    )
    return spark.read.parquet(metadata["output_path"])


def point_in_time_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its customer's features as of the request time to avoid data leakage."""
    cutoff = format_event_time(F.col("requested_at"))
    enriched_df = enrich_as_of(
        _read_requests(spark, data_dir), log_rows(spark, data_dir), cutoff
    )
    return enriched_df.select(
        "request_id", "customer_id", "is_matched", *RECORD_COLUMNS
    )


def enrich_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each requested customer, deduplicating repeated ids."""
    return enrich_distinct_customers(
        _read_requests(spark, data_dir), log_rows(spark, data_dir)
    )


def enrichment_coverage_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature coverage per id list, including requests an inner join would silently drop."""
    return coverage_by_list(_read_requests(spark, data_dir), log_rows(spark, data_dir))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inference_requests")
