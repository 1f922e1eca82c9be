"""Model registry storing numbered model versions, their aliases and their trees."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwood.errors import IncompleteModelError, ModelNotFoundError
from ledgerwood.functions.addresses import normalize_model_uri, build_model_uris
from ledgerwood.functions.entries import ENTRIES_TYPE
from ledgerwood.operators.python_models import PythonModel
from ledgerwood.operators.registry import SIGNATURE_TYPE, with_alias
from ledgerwood.operators.scoring import Predictor
from ledgerwood.operators.trees import Forest
from ledgerwood.sources.keyed_table import KeyedTable
from ledgerwood.sources.saved_model import SavedModel
from ledgerwood.storage.location import Location, Path
from ledgerwood.storage.tables import create_small_dataframe, table_path

VERSION_SCHEMA = (
    "model_id bigint, model_name string, model_version bigint, training_run_id string, "
    f"registered_at timestamp_ntz, aliases array<string>, tags {ENTRIES_TYPE}, "
    f"signature {SIGNATURE_TYPE}, artifact_uri string, registered_by string"
)
NODE_SCHEMA = (
    "model_id bigint, tree_no int, node_no int, left_no int, right_no int, feature string, "
    "threshold double, share_1 double"
)


@dataclass(frozen=True)
class ModelVersion:
    """A registry entry. `registered_by` is the run that registered it, if known."""

    model_id: int
    name: str
    version: int
    signature: dict[str, str]
    artifact_uri: str | None
    registered_by: str | None

    @property
    def address(self) -> str:
        """The version-pinned model URI, which is unaffected by alias changes."""
        return f"models:/{self.name}/{self.version}"


class ModelRegistry:
    """File-based model registry. Supports one writer at a time; readers see changes atomically.

    It can be seeded with externally trained models from the `model_versions` and `forest_nodes`
    tables. Each change writes a new snapshot of the version table under `revisions/`. Versions
    registered here reference their model directory.
    """

    def __init__(self, spark: SparkSession, path: Path):
        self.spark = spark
        self.root = Location(spark, path)
        self._imported_versions = Location(spark, table_path(path, "model_versions"))
        self._imported_nodes = Location(spark, table_path(path, "forest_nodes"))
        self._revisions = KeyedTable(
            spark, self.root / "revisions", key=["model_id"], order=["registered_at"]
        )

    def versions(self) -> DataFrame:
        """Return the current snapshot of all model versions."""
        if self._revisions.exists():
            return self._revisions.read()
        if self._imported_versions.exists():
            return self.spark.read.schema(VERSION_SCHEMA).parquet(
                self._imported_versions.uri
            )
        return create_small_dataframe(self.spark, VERSION_SCHEMA)

    def revise(self, versions: DataFrame) -> None:
        """Replace the registry contents with `versions`."""
        self._revisions.replace(versions)

    def set_alias(self, model_name: str, alias: str, version: int) -> ModelVersion:
        """Assign an alias to a version, removing it from the version that currently has it."""
        target = self.resolve(f"models:/{model_name}/{version}")
        self.revise(with_alias(self.versions(), model_name, alias, version))
        return target

    def register_python_model(
        self, model_name: str, model: PythonModel, inputs: Mapping[str, str]
    ) -> ModelVersion:
        """Register an external model as the next version of `model_name`. Aliases are unchanged."""
        saved_model = SavedModel(self.spark, self.root / "models" / uuid.uuid4().hex)
        saved_model.save_python_model(model, inputs)
        versions = self.versions()
        matching_version = F.when(
            F.col("model_name") == model_name, F.col("model_version")
        )
        max_id, max_version = versions.agg(
            F.max("model_id"), F.max(matching_version)
        ).first()
        row = {
            "model_id": (max_id or 0) + 1,
            "model_name": model_name,
            "model_version": (max_version or 0) + 1,
            "registered_at": datetime.now(UTC).replace(tzinfo=None),
            "aliases": [],
            "tags": [],
            "signature": saved_model.signature(),
            "artifact_uri": saved_model.folder.absolute().uri,
        }
        self.revise(
            versions.unionByName(
                create_small_dataframe(self.spark, VERSION_SCHEMA, [row])
            )
        )
        return self.resolve(f"models:/{model_name}/{row['model_version']}")

    def resolve(self, model_uri: str) -> ModelVersion:
        """Resolve models:/NAME/NUMBER, models:/NAME@ALIAS or runs:/ID/model to a model version."""
        model = self.find(model_uri)
        if model is None:
            raise ModelNotFoundError(f"the registry has no model {model_uri}")
        return model

    def find(self, model_uri: str) -> ModelVersion | None:
        """Like `resolve`, but return None if no version matches the URI."""
        matches_uri = F.array_contains(
            build_model_uris(), normalize_model_uri(F.lit(model_uri))
        )
        row = (
            self.versions()
            .filter(matches_uri)
            .drop("registered_at")
            .orderBy("model_id")
            .first()
        )
        if row is None:
            return None
        signature = {
            entry.feature: entry.data_type
            for entry in row.signature
            if entry is not None and entry.feature is not None
        }
        return ModelVersion(
            row.model_id,
            row.model_name,
            row.model_version,
            signature,
            row.artifact_uri,
            row.registered_by,
        )

    def predictor(self, model: ModelVersion) -> Predictor:
        """Load any model type for scoring. Raises `IncompleteModelError` if files are missing."""
        if model.artifact_uri is not None:
            return SavedModel(self.spark, model.artifact_uri).predictor()
        if not self._imported_nodes.exists():
            raise IncompleteModelError(
                f"{model.address} has neither a model folder nor stored trees"
            )
        nodes = self.spark.read.schema(NODE_SCHEMA).parquet(self._imported_nodes.uri)
        return Forest.of_nodes(nodes.filter(F.col("model_id") == model.model_id))

    def forest(self, model: ModelVersion) -> Forest:
        """Like `predictor`, but require a forest, the only model type that produces scores."""
        predictor = self.predictor(model)
        if not isinstance(predictor, Forest):
            raise ValueError(f"{model.address} is no forest, and gives no scores")
        return predictor

    def copy_to(self, path: Path) -> "ModelRegistry":
        """Copy all versions to a registry at `path` that can be modified independently."""
        registry_copy = ModelRegistry(self.spark, path)
        registry_copy.revise(self.versions())
        if self._imported_nodes.exists():
            nodes = self.spark.read.schema(NODE_SCHEMA).parquet(
                self._imported_nodes.uri
            )
            nodes.write.parquet(registry_copy._imported_nodes.uri)
        return registry_copy
