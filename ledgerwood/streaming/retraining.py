"""Model retraining triggered by new raw customer files."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerwood.operators.forest import DEFAULT_SETTINGS, ForestSettings
from ledgerwood.plans.flows import TRAINING_OUTCOME_SCHEMA, Stores, run_training_flow
from ledgerwood.sources.append_table import AppendTable
from ledgerwood.sources.csv_files import stream_customer_files
from ledgerwood.storage.location import Path
from ledgerwood.storage.tables import create_small_dataframe
from ledgerwood.streaming.batches import start_foreach_batch

_HISTORY_SCHEMA = f"run_id string, {TRAINING_OUTCOME_SCHEMA}"


def retrain_on_new_files(
    spark: SparkSession,
    raw_dir: Path,
    stores: Stores,
    checkpoint: Path,
    trigger_interval: str | None = None,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Run the training flow once for each micro-batch of new files that contains data rows.

    The batch ID is used as the run ID, so replays are idempotent: a replayed batch resumes after
    its last completed step without duplicating appends or model registrations.
    """

    def retrain(batch_df: DataFrame, batch_id: str) -> None:
        if batch_df.isEmpty():
            return
        outcome = run_training_flow(batch_df, raw_dir, stores, batch_id, settings)
        history_df = create_small_dataframe(
            spark, _HISTORY_SCHEMA, [{"run_id": batch_id, **asdict(outcome)}]
        )
        _get_history_table(spark, stores).append(history_df, batch_id)

    return start_foreach_batch(
        stream_customer_files(spark, raw_dir), retrain, checkpoint, trigger_interval
    )


def read_retraining_history(spark: SparkSession, stores: Stores) -> DataFrame:
    """Return one row per file-triggered run. Within a stream, run IDs sort in execution order."""
    return _get_history_table(spark, stores).read(_HISTORY_SCHEMA)


def _get_history_table(spark: SparkSession, stores: Stores) -> AppendTable:
    return AppendTable(spark, stores.output("retraining"))
