"""Log predictions and later join them to their observed outcomes for monitoring."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwood.functions.event_time import datetime_to_epoch_millis, from_epoch_millis
from ledgerwood.functions.outcomes import is_labelled
from ledgerwood.lifecycle import CHAMPION_URI, Step
from ledgerwood.operators.enrich import get_requested_records
from ledgerwood.operators.skew import salted_join
from ledgerwood.plans.inference import get_model_upstream
from ledgerwood.sources.prediction_log import PredictionLog
from ledgerwood.sources.registry import ModelRegistry
from ledgerwood.sources.run_log import Metadata, Run, Upstream, get_input_metadata
from ledgerwood.storage.scratch import materialized


def log_predictions(
    requests: DataFrame,
    log: DataFrame,
    registry: ModelRegistry,
    prediction_log: PredictionLog,
    run: Run,
    model_uri: str = CHAMPION_URI,
    scored_at: datetime | None = None,
) -> Metadata:
    """Score each request whose customer has a current record, and append it to the prediction log.

    Each `list_name` identifies one scoring run. Runs that are already logged aren't appended again.
    """
    upstream: list[Upstream] = []
    with run.step(Step.SCORING, upstream, serves=[prediction_log.root]) as metadata:
        model = registry.resolve(model_uri)
        upstream += get_model_upstream(model, registry, run)
        prediction = registry.predictor(model).prediction().alias("prediction")
        scores_df = get_requested_records(log, requests).select(
            "customer_id", prediction
        )
        predictions_df = salted_join(
            requests.select("list_name", "customer_id"), scores_df, "inner"
        ).select(
            F.col("list_name").alias("run_id"),
            F.lit(model.model_id).cast("bigint").alias("model_id"),
            from_epoch_millis(F.lit(datetime_to_epoch_millis(scored_at))).alias(
                "scored_at"
            ),
            "customer_id",
            "prediction",
            F.lit(None).cast("string").alias("target"),
        )
        with materialized(predictions_df) as materialized_df:
            manifests = prediction_log.append_runs(materialized_df)
        metadata.update(
            get_input_metadata(requests, log),
            model_uri=model.address,
            output_path=prediction_log.root.uri,
            scoring_runs=len(manifests),
            row_count=sum(manifest["row_count"] for manifest in manifests),
        )
    return metadata


def attach_outcomes(
    deliveries: DataFrame, prediction_log: PredictionLog, run: Run
) -> Metadata:
    """Label each pending prediction with its customer's first label delivered on a later date."""
    with run.step(
        Step.OUTCOMES, run.last_to_serve(Step.SCORING, prediction_log.root)
    ) as metadata:
        prediction_log.resume_all()
        pending_df = prediction_log.open_rows()
        # Deduplicate to one entry per customer and delivery date before collecting the list.
        outcomes_df = (
            deliveries.filter(is_labelled())
            .groupBy("customer_id", "delivery_date")
            .agg(F.min_by("target", "row_id").alias("target"))
            .groupBy("customer_id")
            .agg(F.collect_list(F.struct("delivery_date", "target")).alias("days"))
        )
        later_outcomes = F.filter(
            "days", lambda x: x.delivery_date > F.col("scored_at").cast("date")
        )
        joined_df = salted_join(pending_df, outcomes_df, "inner")
        labelled_df = joined_df.withColumn(
            "target", F.array_min(later_outcomes).target
        ).dropna(subset="target")
        manifest = prediction_log.append_judged(labelled_df.select(*pending_df.columns))
        metadata.update(
            get_input_metadata(deliveries),
            output_path=prediction_log.root.uri,
            row_count=manifest["row_count"],
        )
    return metadata
