"""Queries over training runs, registered model versions and their predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwood.errors import ModelNotFoundError
from ledgerwood.lifecycle import CHAMPION, CHAMPION_URI
from ledgerwood.operators.experiments import build_leaderboard, build_receipt_table
from ledgerwood.operators.monitoring import evaluate_versions, provenance
from ledgerwood.operators.registry import resolve_model_versions, signature_report
from ledgerwood.operators.runs import get_scoring_model_uris
from ledgerwood.operators.snapshot import snapshot
from ledgerwood.plans.promotion import promote_challenger, promote_runs, roll_back
from ledgerwood.queries.empty import return_empty_on
from ledgerwood.queries.inputs import log_rows
from ledgerwood.sources.registry import ModelRegistry
from ledgerwood.sources.run_log import Metadata, Run, new_run_id
from ledgerwood.storage.scratch import create_scratch_folder
from ledgerwood.storage.tables import read_table, create_small_dataframe

_ALIAS_MOVE = "model_name string, previous_version bigint, champion_version bigint, previous_accuracy double"
_CHALLENGE = f"{_ALIAS_MOVE}, challenger_accuracy double"
_ROLLBACK = f"{_ALIAS_MOVE}, fallback_accuracy double"


def register_and_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the promotion job on a registry copy and return the resulting model versions."""
    registry, run = _create_registry_sandbox(spark, data_dir)
    promote_runs(
        registry,
        read_table(spark, data_dir, "training_receipts"),
        read_table(spark, data_dir, "run_metrics"),
        run,
    )
    return registry.versions().select(
        "model_name",
        "model_version",
        "training_run_id",
        F.col("registered_by").eqNullSafe(run.id).alias("is_new"),
        F.array_contains("aliases", CHAMPION).eqNullSafe(True).alias("is_champion"),
    )


@return_empty_on(ModelNotFoundError, _CHALLENGE)
def challenger_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """In a registry copy, promote the challenger if it performs better on the current snapshot."""
    registry, run = _create_registry_sandbox(spark, data_dir)
    result = promote_challenger(registry, snapshot(log_rows(spark, data_dir)), run)
    return _with_stored_champion(registry, result, _CHALLENGE)


@return_empty_on(ModelNotFoundError, _ROLLBACK)
def rollback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """In a registry copy, roll back the champion if it fails the quality gate in production."""
    registry, run = _create_registry_sandbox(spark, data_dir)
    result = roll_back(registry, read_table(spark, data_dir, "prediction_log"), run)
    return _with_stored_champion(registry, result, _ROLLBACK)


def training_receipt_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the training jobs' JSON receipts into a typed table."""
    return build_receipt_table(read_table(spark, data_dir, "training_receipts"))


def experiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all training runs by logged metrics, with their quality gate and registration status."""
    return build_leaderboard(
        read_table(spark, data_dir, "run_metrics"), _read_versions(spark, data_dir)
    )


def rollback_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model version's production accuracy and flag the rollback target."""
    return evaluate_versions(
        read_table(spark, data_dir, "prediction_log"), _read_versions(spark, data_dir)
    )


def model_signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the staged columns for compatibility with each model version's signature."""
    staged_df = read_table(spark, data_dir, "staged_features")
    return signature_report(staged_df, _read_versions(spark, data_dir))


def resolve_model_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each scoring run's model URI to the registered version it currently points to."""
    model_uris_df = get_scoring_model_uris(read_table(spark, data_dir, "run_events"))
    return resolve_model_versions(model_uris_df, _read_versions(spark, data_dir))


def prediction_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each prediction batch to its model version, training run, accuracy and artifact."""
    return provenance(
        read_table(spark, data_dir, "prediction_log"),
        _read_versions(spark, data_dir),
        read_table(spark, data_dir, "run_metrics"),
        read_table(spark, data_dir, "training_receipts"),
    )


def _read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ModelRegistry(spark, data_dir).versions()


def _with_stored_champion(
    registry: ModelRegistry, result: Metadata, schema: str
) -> DataFrame:
    champion_metadata = {"champion_version": registry.resolve(CHAMPION_URI).version}
    return create_small_dataframe(registry.spark, schema, [result | champion_metadata])


def _create_registry_sandbox(
    spark: SparkSession, data_dir: str
) -> tuple[ModelRegistry, Run]:
    scratch_dir = create_scratch_folder(spark)
    registry = ModelRegistry(spark, data_dir).copy_to(scratch_dir / "registry")
    return registry, Run(spark, scratch_dir / "runs", new_run_id())
