"""Streaming inference for incoming customer IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwood.lifecycle import CHAMPION_URI
from ledgerwood.operators.scoring import Predictor, score_requests
from ledgerwood.plans.flows import Stores, run_inference_flow
from ledgerwood.sources.append_table import AppendTable
from ledgerwood.sources.csv_files import stream_id_files
from ledgerwood.sources.log_index import LogIndex
from ledgerwood.sources.online_table import OnlineTable
from ledgerwood.sources.registry import ModelRegistry, ModelVersion
from ledgerwood.storage.location import Path
from ledgerwood.storage.scratch import cached
from ledgerwood.streaming.batches import start_foreach_batch


class _ServedModel:
    """Cached model for a URI, reloaded only when the URI resolves to a different version."""

    def __init__(self, registry: ModelRegistry, address: str):
        self._registry = registry
        self._address = address
        self._model = registry.resolve(address)
        self._predictor = registry.predictor(self._model)

    def current(self) -> tuple[ModelVersion, Predictor]:
        model = self._registry.resolve(self._address)
        if model.model_id != self._model.model_id:
            self._predictor.release()
            self._model, self._predictor = model, self._registry.predictor(model)
        return self._model, self._predictor


def score_request_stream(
    requests: DataFrame,
    online_path: Path,
    registry_path: Path,
    output_path: Path,
    checkpoint: Path,
    every: str | None = None,
    address: str = CHAMPION_URI,
) -> StreamingQuery:
    """Append every request, with its prediction and the `model_version` used, to a Parquet table.

    Each batch rereads the online table and resolves the model URI, so new features, promotions
    and rollbacks take effect without a restart. Each batch is scored exactly once, by one model.
    """
    spark = requests.sparkSession
    served_model = _ServedModel(ModelRegistry(spark, registry_path), address)
    online_table = OnlineTable(spark, online_path)
    output_table = AppendTable(spark, output_path)

    def score_batch(batch_df: DataFrame, batch_id: str) -> None:
        model, predictor = served_model.current()
        with cached(batch_df):
            scored_df = score_requests(
                batch_df, online_table.live_for(batch_df), predictor
            )
            output_df = scored_df.withColumn(
                "model_version", F.lit(model.version).cast("bigint")
            )
            output_table.append(output_df, batch_id, {"model_uri": model.address})

    return start_foreach_batch(requests, score_batch, checkpoint, every)


def score_new_files(
    spark: SparkSession,
    id_folder: Path,
    stores: Stores,
    checkpoint: Path,
    every: str | None = None,
) -> StreamingQuery:
    """Run the inference flow once for each batch of new ID files.

    The batch ID is used as the run ID, so a replayed batch resumes after its last completed step
    and each file's IDs are scored once. The stream fails to start if there is no champion model.

    Only the first batch scans the full log. It builds an index in the `log_index` output
    directory, which later batches update incrementally from new appends.
    """
    ModelRegistry(spark, stores.registry).resolve(CHAMPION_URI)
    index = LogIndex(spark, stores.output("log_index"))

    def score_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            run_inference_flow(batch_df, id_folder, stores, batch_id, index=index)

    ids = stream_id_files(spark, id_folder).select("customer_id")
    return start_foreach_batch(ids, score_batch, checkpoint, every)
