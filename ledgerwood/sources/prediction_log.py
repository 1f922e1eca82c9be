"""Log of predictions from scoring runs and the ground-truth labels that arrive later."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwood.operators.skew import salted_join
from ledgerwood.sources.append_table import AppendTable, Manifest
from ledgerwood.storage.location import Location, Path
from ledgerwood.storage.tables import read_dataset, stream_table

PREDICTION_SCHEMA = (
    "run_id string, model_id bigint, scored_at timestamp_ntz, customer_id string, "
    "prediction double, target string"
)


class PredictionLog:
    """Two append-only tables: `scored` holds all predictions and `judged` holds labeled ones.

    Attaching labels therefore writes only the newly labeled rows and never rewrites data.
    """

    def __init__(self, spark: SparkSession, path: Path):
        self.spark = spark
        self.root = Location(spark, path)
        self._scored = AppendTable(spark, self.root / "scored")
        self._judged = AppendTable(spark, self.root / "judged")

    def exists(self) -> bool:
        """Return whether any run has been appended."""
        return self.root.is_folder() and self._scored.root.exists()

    def append_runs(self, predictions: DataFrame) -> list[Manifest]:
        """Append unlabeled predictions for each `run_id` not already in the log."""
        return self._scored.append_batches(
            predictions.withColumn("batch_id", F.col("run_id"))
        )

    def append_judged(self, labeled_df: DataFrame) -> Manifest:
        """Atomically append newly labeled predictions."""
        return self._judged.append(labeled_df, uuid.uuid4().hex)

    def resume_all(self) -> None:
        """Complete all interrupted writes."""
        self._scored.resume_all()
        self._judged.resume_all()

    def open_rows(self) -> DataFrame:
        """Return predictions that have not been labeled yet."""
        return self._without(self._judged.read(PREDICTION_SCHEMA))

    def read(self) -> DataFrame:
        """Return each prediction once, with its target if known."""
        labeled_df = self._judged.read(PREDICTION_SCHEMA)
        return labeled_df.unionByName(self._without(labeled_df))

    def stream(self) -> DataFrame:
        """Stream predictions as they are labeled, for the live accuracy monitor."""
        schema = StructType.fromDDL(PREDICTION_SCHEMA)
        return stream_table(self.spark, self._judged.root.create(), schema)

    def _without(self, labeled_df: DataFrame) -> DataFrame:
        join_key = F.to_json(F.array("run_id", "customer_id")).alias("key")
        scored_df = self._scored.read(PREDICTION_SCHEMA).select("*", join_key)
        labeled_keys_df = labeled_df.select(
            join_key, F.lit(True).alias("is_judged")
        ).distinct()
        joined_df = salted_join(scored_df, labeled_keys_df, "left", "key")
        return joined_df.filter("is_judged IS NULL").drop("key", "is_judged")


def read_predictions(spark: SparkSession, path: Path) -> DataFrame:
    """Read predictions from a prediction log or a plain Parquet table."""
    log = PredictionLog(spark, path)
    return log.read() if log.exists() else read_dataset(spark, path)
