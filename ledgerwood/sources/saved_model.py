"""Persistence for trained models and the artifacts needed to use and evaluate them later."""

import pickle
import time
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwood.errors import IncompleteModelError, SizeLimitExceededError
from ledgerwood.functions.event_time import from_epoch_millis
from ledgerwood.functions.names import quoted
from ledgerwood.operators.forest import AnyForest
from ledgerwood.operators.python_models import LoadedPythonModel, PythonModel
from ledgerwood.operators.trees import Forest
from ledgerwood.storage.forest_files import read_nodes
from ledgerwood.storage.location import Location, Path
from ledgerwood.storage.shipping import ship_library

# Each executor holds a full copy of a Python model in memory.
MAX_PYTHON_MODEL_BYTES = 256 << 20
METRIC_SCHEMA = (
    "metric_id bigint, training_run_id string, metric string, metric_value double, "
    "logged_at timestamp_ntz"
)


@dataclass(frozen=True)
class _PickledPayload:
    """Wrapper that deserializes to the pickled object, so only executors need its classes."""

    content: bytes

    def __reduce__(self):
        return pickle.loads, (self.content,)


class SavedModel:
    """A directory of model artifacts.

    `model/` holds the Spark ML forest, `signature.json` its inputs and output, and
    `input_example.json` a sample input row. A training job adds `predictions/`, `metrics.json` and
    `receipt.json`. A Python model has `model.pickle` and its signature instead. Unpickling can
    execute arbitrary code, so only trusted users should have write access to model directories.
    """

    def __init__(self, spark: SparkSession, model_dir: Path):
        self.spark = spark
        self.folder = Location(spark, model_dir)
        self.receipt = self.folder / "receipt.json"
        self.predictions = self.folder / "predictions"

    def save(self, forest: AnyForest) -> None:
        """Save a forest with a signature and input example derived from its training data."""
        inputs = forest.records.select(*map(quoted, forest.features))
        signature = [
            {"feature": name, "data_type": dtype} for name, dtype in inputs.dtypes
        ]
        forest.write(self.folder / "model")
        (self.folder / "signature.json").write_json(
            {"inputs": signature, "output": "double"}
        )
        (self.folder / "input_example.json").write_json(inputs.first().asDict())

    def save_python_model(self, model: PythonModel, inputs: Mapping[str, str]) -> None:
        """Save any object with a `predict` method, along with its input names and types."""
        signature = [
            {"feature": name, "data_type": dtype} for name, dtype in inputs.items()
        ]
        with self.folder.drafted() as staging_dir:
            (staging_dir / "model.pickle").write_bytes(cloudpickle.dumps(model))
            (staging_dir / "signature.json").write_json(
                {"inputs": signature, "output": "double"}
            )

    def predictor(self) -> Forest | LoadedPythonModel:
        """Load the forest or Python model for scoring."""
        if self.folder.is_unfinished() or not (self.folder / "signature.json").exists():
            raise IncompleteModelError(
                f"the model in {self.folder} is missing or unfinished"
            )
        if (self.folder / "model" / "data").exists():
            return self.forest()
        pickle_file = self.folder / "model.pickle"
        if not pickle_file.exists():
            raise IncompleteModelError(f"{self.folder} holds a signature but no model")
        if pickle_file.size() > MAX_PYTHON_MODEL_BYTES:
            raise SizeLimitExceededError(
                f"a Python model may have {MAX_PYTHON_MODEL_BYTES} bytes at most"
            )
        ship_library(self.spark)
        broadcast = self.spark.sparkContext.broadcast(
            _PickledPayload(pickle_file.read_bytes())
        )
        return LoadedPythonModel(
            tuple(entry["feature"] for entry in self.signature()), broadcast
        )

    def signature(self) -> list[dict[str, str]]:
        """Return each input's `feature` and `data_type`, in training order."""
        return (self.folder / "signature.json").read_json()["inputs"]

    def spark_model(self) -> RandomForestClassificationModel:
        """Load the native Spark ML model."""
        return RandomForestClassificationModel.load(str(self.folder / "model"))

    def nodes(self) -> DataFrame:
        """Read the trees as a node table."""
        return read_nodes(
            self.folder / "model", [entry["feature"] for entry in self.signature()]
        )

    def forest(self) -> Forest:
        """Load the forest for scoring."""
        return Forest.of_nodes(self.nodes())

    def read_predictions(self) -> DataFrame:
        """Read the model's predictions for the train and test splits."""
        schema = "customer_id string, target string, split string, prediction double"
        return self.spark.read.schema(schema).parquet(self.predictions.uri)

    def log_metrics(self, training_run_id: str, values: Mapping[str, float]) -> None:
        """Save a run's metrics in the format expected by `read_metrics`."""
        first_id = time.time_ns()
        logged_at = datetime.now(UTC).replace(tzinfo=None).isoformat()
        (self.folder / "metrics.json").write_json(
            [
                {
                    "metric_id": metric_id,
                    "training_run_id": training_run_id,
                    "metric": metric,
                    "metric_value": value,
                    "logged_at": logged_at,
                }
                for metric_id, (metric, value) in enumerate(
                    sorted(values.items()), first_id
                )
            ]
        )

    def metrics(self) -> dict[str, Any]:
        """Return the saved metrics, keyed by name."""
        entries = (self.folder / "metrics.json").read_json()
        return {entry["metric"]: entry["metric_value"] for entry in entries}


def read_metrics(spark: SparkSession, models_root: Path) -> DataFrame:
    """Recursively read all model metrics under `models_root`."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="metrics.json")
    return reader.schema(METRIC_SCHEMA).json(str(models_root))


def read_receipts(spark: SparkSession, models_root: Path) -> DataFrame:
    """Recursively read receipts under `models_root` as `receipt_id`, `written_at` and `body`."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="receipt.json")
    return reader.text(str(models_root), wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("receipt_id"),
        from_epoch_millis(F.unix_millis("_metadata.file_modification_time")).alias(
            "written_at"
        ),
        F.col("value").alias("body"),
    )
