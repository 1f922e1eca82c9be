"""Status and lineage queries over the run log."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from ledgerwood.errors import ModelNotFoundError, EmptyTrainingSetError
from ledgerwood.lifecycle import CHAMPION_URI
from ledgerwood.operators.lineage import (
    find_ancestors,
    asset_edges,
    raw_input_impact,
    run_report,
)
from ledgerwood.operators.runs import latest_results, step_states
from ledgerwood.plans.features import engineer_features
from ledgerwood.plans.inference import enrich_id_files, score_folder
from ledgerwood.plans.promotion import promote_runs
from ledgerwood.plans.snapshots import unload_training_set
from ledgerwood.plans.training import train_model
from ledgerwood.queries.defaults import RUN_TIME
from ledgerwood.queries.inputs import customer_files, id_files, writable_stores
from ledgerwood.sources.registry import ModelRegistry
from ledgerwood.sources.run_log import Run, read_run_events
from ledgerwood.sources.saved_model import read_metrics, read_receipts
from ledgerwood.storage.location import Location
from ledgerwood.storage.tables import read_table


def run_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six jobs sequentially, each with its own run ID, and summarise their run log.

    A job that fails because there are no labelled rows or no champion model is reported as failed.
    """
    stores = writable_stores(spark, data_dir)
    feature_log_dir = stores.feature_log
    run_log_dir = stores.run_log
    models_dir = stores.output("models")
    runs = {i: Run(spark, run_log_dir, f"r{i}") for i in range(1, 7)}

    engineer_features(
        spark, customer_files(spark, data_dir), feature_log_dir, runs[1], RUN_TIME
    )
    events_df = read_run_events(spark, run_log_dir)
    unload_result = unload_training_set(
        events_df, feature_log_dir, stores.output("snapshots"), run_log_dir, runs[2].id
    )
    artifact_dir = runs[3].folder_in(Location(spark, models_dir).create())
    with suppress(EmptyTrainingSetError):
        train_model(spark, unload_result["output_path"], artifact_dir, runs[3])
    receipts_df = read_receipts(spark, models_dir)
    metrics_df = read_metrics(spark, models_dir)
    promote_runs(
        ModelRegistry(spark, stores.registry), receipts_df, metrics_df, runs[4]
    )
    ids_dir = id_files(spark, data_dir)
    enrich_result = enrich_id_files(
        spark, ids_dir, feature_log_dir, stores.output("enriched"), runs[5]
    )
    scoring_dirs = enrich_result["output_path"], stores.output("predictions")
    with suppress(ModelNotFoundError):
        score_folder(spark, stores.registry, CHAMPION_URI, *scoring_dirs, runs[6])
    return run_report(read_run_events(spark, run_log_dir)).drop("reason")


def latest_materializations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's latest successful result and metadata, as seen by downstream steps."""
    return latest_results(read_table(spark, data_dir, "run_events"))


def run_step_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's final status, attempt count, duration and failure reason per run."""
    return step_states(read_table(spark, data_dir, "run_events"))


def asset_lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the asset dependency graph with their usage counts."""
    return asset_edges(read_table(spark, data_dir, "run_events"))


def lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transitive upstream dependencies of each result, across runs."""
    return find_ancestors(read_table(spark, data_dir, "run_events"))


def raw_data_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count models and predictions downstream of each raw input to assess bad-data impact."""
    return raw_input_impact(
        read_table(spark, data_dir, "run_events"),
        read_table(spark, data_dir, "prediction_log"),
    )
