"""End-to-end training and inference flows. Rerunning with the same run id skips completed steps."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerwood.errors import EmptyTrainingSetError
from ledgerwood.functions.event_time import datetime_to_epoch_millis
from ledgerwood.lifecycle import CHAMPION_URI, Step
from ledgerwood.operators.encoding import DECLARED_ENCODING
from ledgerwood.operators.forest import DEFAULT_SETTINGS, ForestSettings
from ledgerwood.plans.features import append_features
from ledgerwood.plans.inference import enrich_ids, score_folder
from ledgerwood.plans.promotion import promote_runs
from ledgerwood.plans.snapshots import unload_snapshot
from ledgerwood.plans.training import train_model
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.sources.log_index import LogIndex
from ledgerwood.sources.registry import ModelRegistry
from ledgerwood.sources.run_log import Metadata, Run
from ledgerwood.sources.saved_model import read_metrics, read_receipts
from ledgerwood.storage.location import Path

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stores:
    """Storage locations used by the flows. Each run gets its own folders under `outputs`."""

    feature_log: Path
    registry: Path
    run_log: Path
    outputs: Path

    def output(self, kind: str) -> str:
        """Return the root path for snapshots, models, enriched rows or predictions."""
        return f"{self.outputs}/{kind}"


@dataclass(frozen=True)
class TrainingOutcome:
    """The result of one run of the training flow."""

    appended_rows: int
    snapshot_rows: int
    labelled_rows: int
    test_rows: int
    accuracy: float | None
    promoted: bool
    champion_version: int | None


TRAINING_OUTCOME_SCHEMA = (
    "appended_rows bigint, snapshot_rows bigint, labelled_rows bigint, test_rows bigint, "
    "accuracy double, promoted boolean, champion_version bigint"
)


def run_training_flow(
    raw_df: DataFrame,
    raw_location: Path,
    stores: Stores,
    run_id: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> TrainingOutcome:
    """Append raw rows as the latest records, snapshot the log, train, and promote if eligible."""
    spark = raw_df.sparkSession
    run = Run(spark, stores.run_log, run_id)
    log = FeatureLog(spark, stores.feature_log)
    registry = ModelRegistry(spark, stores.registry)

    features_result = run.result(Step.FEATURES) or append_features(
        raw_df,
        raw_location,
        stores.feature_log,
        run,
        _next_write_time(log),
        DECLARED_ENCODING,
    )
    snapshot_result = run.result(Step.SNAPSHOT) or unload_snapshot(
        log, stores.output("snapshots"), run, written_by=features_result["write_time"]
    )
    row_counts = features_result["row_count"], snapshot_result["row_count"]

    model_folder = run.folder_in(stores.output("models"))
    try:
        training_result = run.result(Step.TRAINING) or train_model(
            spark, snapshot_result["output_path"], model_folder, run, settings
        )
    except EmptyTrainingSetError as error:
        logger.warning("run %s trains no model: %s", run.id, error)
        champion = registry.find(CHAMPION_URI)
        return TrainingOutcome(
            *row_counts, 0, 0, None, False, champion and champion.version
        )

    promotion_result = run.result(Step.PROMOTION) or promote_runs(
        registry,
        read_receipts(spark, model_folder),
        read_metrics(spark, model_folder),
        run,
    )
    return TrainingOutcome(
        *row_counts,
        training_result["labelled_rows"],
        training_result["test_rows"],
        training_result["accuracy"],
        promotion_result["registered_count"] > 0,
        promotion_result["champion_version"],
    )


def run_inference_flow(
    ids: DataFrame,
    id_folder: Path,
    stores: Stores,
    run_id: str,
    model_uri: str = CHAMPION_URI,
    index: LogIndex | None = None,
) -> Metadata:
    """Enrich and score the ids read from a folder, and return the scoring step's metadata.

    Raises `ModelNotFoundError`, and records the failure in the run log, if there is no champion.
    """
    spark = ids.sparkSession
    run = Run(spark, stores.run_log, run_id)
    enrichment_result = run.result(Step.ENRICHMENT) or enrich_ids(
        ids, id_folder, stores.feature_log, stores.output("enriched"), run, index
    )
    return run.result(Step.SCORING) or score_folder(
        spark,
        stores.registry,
        model_uri,
        enrichment_result["output_path"],
        stores.output("predictions"),
        run,
    )


def _next_write_time(log: FeatureLog) -> int:
    """Return the current time, or 1 ms past the last write if another writer's clock ran ahead."""
    return max(datetime_to_epoch_millis(), (log.last_write_time() or 0) + 1)
