"""Batch scoring and evaluation queries for registered models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwood.errors import ModelNotFoundError
from ledgerwood.lifecycle import CHALLENGER_URI, CHAMPION_URI, MODEL_NAME
from ledgerwood.operators.evaluation import compute_threshold_curve
from ledgerwood.operators.scoring import compare_models, top_customers
from ledgerwood.operators.snapshot import snapshot
from ledgerwood.plans.feedback import attach_outcomes, log_predictions
from ledgerwood.plans.flows import run_inference_flow
from ledgerwood.plans.inference import refresh_predictions, score_folder
from ledgerwood.queries.defaults import SCORECARD, SCORED_AT, SCORING_ADDRESS
from ledgerwood.queries.empty import return_empty_on
from ledgerwood.queries.inputs import feature_log, id_files, log_rows, serving_stores
from ledgerwood.sources.csv_files import read_id_files
from ledgerwood.sources.prediction_log import PREDICTION_SCHEMA, PredictionLog
from ledgerwood.sources.registry import ModelRegistry
from ledgerwood.sources.run_log import Metadata, Run, new_run_id
from ledgerwood.storage.scratch import create_scratch_folder
from ledgerwood.storage.tables import read_table, table_path


@return_empty_on(ModelNotFoundError, "customer_id string, prediction double")
def batch_inference_job(
    spark: SparkSession, data_dir: str, address: str = SCORING_ADDRESS
) -> DataFrame:
    """Run batch inference on the staged features and return the written predictions."""
    scratch_dir = create_scratch_folder(spark)
    staged_path = table_path(data_dir, "staged_features")
    run = Run(spark, scratch_dir / "runs")
    metadata = score_folder(
        spark, data_dir, address, staged_path, scratch_dir / "predictions", run
    )
    return spark.read.parquet(metadata["output_path"])


@return_empty_on(
    ModelNotFoundError, "customer_id string, model_version bigint, prediction double"
)
def continuous_inference_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end inference flow on the ID files and return the champion's predictions."""
    input_dir = id_files(spark, data_dir)
    stores = serving_stores(spark, data_dir)
    metadata = run_inference_flow(
        read_id_files(spark, input_dir), input_dir, stores, new_run_id()
    )
    return _with_version(spark, metadata)


@return_empty_on(
    ModelNotFoundError,
    "customer_id string, record_id bigint, action string, prediction double",
)
def incremental_rescore_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's current predictions, rescoring only new or changed customers."""
    predictions_df = refresh_predictions(
        feature_log(spark, data_dir),
        read_table(spark, data_dir, "prediction_log"),
        ModelRegistry(spark, data_dir),
        CHAMPION_URI,
        create_scratch_folder(spark) / "predictions",
    )
    return predictions_df.select("customer_id", "record_id", "action", "prediction")


@return_empty_on(
    ModelNotFoundError, "list_name string, place int, customer_id string, score double"
)
def top_scored_customers(
    spark: SparkSession, data_dir: str, places: int = 100
) -> DataFrame:
    """Return the top `places` customers in each ID list, ranked by the champion's score."""
    registry = ModelRegistry(spark, data_dir)
    forest = registry.forest(registry.resolve(CHAMPION_URI))
    requests_df = read_table(spark, data_dir, "inference_requests")
    return top_customers(requests_df, log_rows(spark, data_dir), forest, places)


@return_empty_on(
    ModelNotFoundError,
    "champion_version bigint, challenger_version bigint, customer_count bigint, both_right bigint, "
    "only_champion_right bigint, only_challenger_right bigint, champion_accuracy double, "
    "challenger_accuracy double, promote boolean",
)
def champion_challenger_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare champion and challenger on one labelled snapshot and report whether to promote."""
    registry = ModelRegistry(spark, data_dir)
    champion = registry.resolve(CHAMPION_URI)
    challenger = registry.resolve(CHALLENGER_URI)
    comparison_df = compare_models(
        snapshot(log_rows(spark, data_dir)),
        registry.forest(champion),
        registry.forest(challenger),
    )
    return comparison_df.select(
        F.lit(champion.version).cast("bigint").alias("champion_version"),
        F.lit(challenger.version).cast("bigint").alias("challenger_version"),
        "*",
    )


def foreign_model_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a custom scorecard in a copy of the registry and score the staged features."""
    scratch_dir = create_scratch_folder(spark)
    registry = ModelRegistry(spark, data_dir).copy_to(scratch_dir / "registry")
    input_types = dict.fromkeys(SCORECARD.points, "int")
    model = registry.register_python_model(MODEL_NAME, SCORECARD, input_types)
    staged_path = table_path(data_dir, "staged_features")
    run = Run(spark, scratch_dir / "runs", new_run_id())
    metadata = score_folder(
        spark,
        registry.root,
        model.address,
        staged_path,
        scratch_dir / "predictions",
        run,
    )
    return _with_version(spark, metadata)


@return_empty_on(ModelNotFoundError, PREDICTION_SCHEMA)
def scoring_feedback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every ID list, attach the outcomes observed later and return the prediction log."""
    scratch_dir = create_scratch_folder(spark)
    prediction_log = PredictionLog(spark, scratch_dir / "predictions")
    scoring_run, feedback_run = (
        Run(spark, scratch_dir / "runs", new_run_id()) for _ in range(2)
    )
    requests_df = read_table(spark, data_dir, "inference_requests")
    log_df = log_rows(spark, data_dir)
    registry = ModelRegistry(spark, data_dir)
    log_predictions(
        requests_df, log_df, registry, prediction_log, scoring_run, scored_at=SCORED_AT
    )
    attach_outcomes(
        read_table(spark, data_dir, "customer_rows"), prediction_log, feedback_run
    )
    return prediction_log.read()


@return_empty_on(
    ModelNotFoundError,
    "threshold_percent int, true_positives bigint, false_positives bigint, precision_score double, "
    "recall_score double, roc_auc double",
)
def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's precision and recall at each threshold, along with its ROC AUC."""
    registry = ModelRegistry(spark, data_dir)
    score = registry.forest(registry.resolve(CHAMPION_URI)).score().alias("score")
    return compute_threshold_curve(
        snapshot(log_rows(spark, data_dir)).select("target", score)
    )


def _with_version(spark: SparkSession, scored: Metadata) -> DataFrame:
    version = F.lit(scored["model_version"]).cast("bigint").alias("model_version")
    return spark.read.parquet(scored["output_path"]).select(
        "customer_id", version, "prediction"
    )
