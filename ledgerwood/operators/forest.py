"""Random forest training. All trees are trained together on the full dataset.

Small training sets use Spark ML; large ones use `grow_trees`, which follows the same rules.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    IndexToString,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwood.errors import EmptyTrainingSetError
from ledgerwood.functions.names import quoted
from ledgerwood.functions.outcomes import is_labelled, score_to_prediction
from ledgerwood.operators.encoding import check_label_count
from ledgerwood.operators.forest_growth import grow_trees
from ledgerwood.operators.split import SEED
from ledgerwood.operators.trees import MAX_FOREST_NODES, Forest
from ledgerwood.operators.vocabulary import unpivot_labels
from ledgerwood.schema import (
    CATEGORICAL_COLUMNS,
    CLASSES,
    FEATURES,
    MISSING_TEXT,
    NUMBER_COLUMNS,
)
from ledgerwood.session import run_concurrently
from ledgerwood.storage.forest_files import read_nodes, write_forest
from ledgerwood.storage.location import Location
from ledgerwood.storage.scratch import cached, create_scratch_folder

# Spark ML tracks a weight and a node id per row and tree, which is slow above this row count.
_MAX_SPARK_ML_ROWS = 100_000
_SPARK_ML_PARTITIONS = 8
# A row takes up to 2 KB while Spark ML fits a forest of 100 trees, and about 100 bytes once binned.
_ROWS_IN_MEMORY_PER_CORE = 250_000
_BINNED_ROWS_IN_MEMORY_PER_CORE = 4_000_000
# Wider inputs are scored as sparse vectors, since a dense batch would be mostly zeros.
_MAX_DENSE_INPUTS = 500
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "vals": list(CLASSES)}}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each level of depth costs at least one pass over the data.

    Splits are chosen from the boundaries of at most `max_bins` bins per feature. On the sample
    tables, raising depth or bins above the defaults improves accuracy by less than half a point;
    use `tune_model` to measure this on other data.
    """

    trees: int = 100
    max_depth: int = 12
    max_bins: int = 32
    seed: int = SEED


DEFAULT_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class FittedForest:
    """An in-memory Spark ML forest with its feature names and training records."""

    model: RandomForestClassificationModel
    features: tuple[str, ...]
    records: DataFrame
    training_rows: int

    def predict(self, records: DataFrame) -> DataFrame:
        """Return `target` and `prediction` for each record without saving the forest first."""
        inputs = records.select(
            "target", _feature_vector(self.features).alias("features")
        )
        return self.model.transform(inputs).select("target", "prediction")

    def importances(self) -> dict[str, float]:
        """Return impurity-based feature importances in descending order, breaking ties by name."""
        return _rank_importances(self.features, self.model.featureImportances.toArray())

    def write(self, model_dir: Location) -> None:
        """Save the trees as a Spark ML model."""
        self.model.write().save(str(model_dir))


@dataclass(frozen=True)
class NodeTableForest:
    """Like `FittedForest`, for forests that may have too many nodes to hold as JVM objects."""

    nodes: pd.DataFrame
    settings: ForestSettings
    features: tuple[str, ...]
    records: DataFrame
    training_rows: int

    def predict(self, records: DataFrame) -> DataFrame:
        """Return `target` and `prediction` for each record without saving the forest first."""
        scoring_nodes = self.nodes.assign(
            feature=np.array(self.features, object)[self.nodes["feature_no"]],
            share_1=(self.nodes["count_1"] / self._weights()).fillna(0),
        )
        prediction = Forest.of_table(records.sparkSession, scoring_nodes).prediction()
        return records.select("target", prediction.alias("prediction"))

    def importances(self) -> dict[str, float]:
        """Return impurity-based feature importances, weighting all trees equally."""
        impurity_decrease = (self.nodes["gain"] * self._weights())[
            self.nodes["left_no"] >= 0
        ]
        normalized_decrease = impurity_decrease / impurity_decrease.groupby(
            self.nodes["tree_no"]
        ).transform("sum")
        importances = (
            normalized_decrease.groupby(self.nodes["feature_no"]).sum()
            / normalized_decrease.sum()
        )
        return _rank_importances(
            self.features,
            importances.reindex(range(len(self.features))).fillna(0).values,
        )

    def write(self, model_dir: Location) -> None:
        """Save the trees as a Spark ML model."""
        write_forest(
            self.nodes, len(self.features), _tree_params(self.settings), model_dir
        )

    def _weights(self) -> pd.Series:
        return self.nodes["count_0"] + self.nodes["count_1"]


AnyForest = FittedForest | NodeTableForest


def max_concurrent_fits(spark: SparkSession, row_count: int) -> int:
    """Estimate how many fits on `row_count` rows the cluster can run at once without spilling."""
    is_binned = row_count > _MAX_SPARK_ML_ROWS
    rows_per_core = (
        _BINNED_ROWS_IN_MEMORY_PER_CORE if is_binned else _ROWS_IN_MEMORY_PER_CORE
    )
    return spark.sparkContext.defaultParallelism * rows_per_core // max(row_count, 1)


def fit_forest(
    records: DataFrame,
    features: Sequence[str] = FEATURES,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> AnyForest:
    """Fit a forest on the labelled records, imputing nulls as 0. Expects one row per customer."""
    return fit_forests(records, features, [settings])[0]


def fit_forests(
    records: DataFrame, features: Sequence[str], candidates: Sequence[ForestSettings]
) -> list[AnyForest]:
    """Fit one forest per candidate, as in `fit_forest`, running as many at once as memory allows.

    On large datasets, forests that differ only in depth share the passes for their common levels.
    """
    spark, features = records.sparkSession, tuple(features)
    labelled_df, row_count = _prepare_labelled_rows(
        records.select("customer_id", "target", *map(quoted, features))
    )

    def fit_binned(settings_group: Sequence[ForestSettings]) -> list[AnyForest]:
        node_tables = _fit_node_tables(
            labelled_df,
            "customer_id",
            _feature_array(features),
            row_count,
            settings_group,
        )
        return [
            NodeTableForest(nodes, settings, features, records, row_count)
            for nodes, settings in zip(node_tables, settings_group, strict=True)
        ]

    def fit_with_spark_ml(settings_group: Sequence[ForestSettings]) -> list[AnyForest]:
        with cached(
            _repartition_deterministically(labelled_df, "customer_id")
        ) as training_df:
            vectors = training_df.select(
                _feature_vector(features).alias("features"), "label"
            )
            models = [_classifier(settings).fit(vectors) for settings in settings_group]
        return [FittedForest(model, features, records, row_count) for model in models]

    is_large = row_count > _MAX_SPARK_ML_ROWS
    groups = {}
    for settings in dict.fromkeys(candidates):
        group_key = replace(settings, max_depth=0) if is_large else settings
        groups.setdefault(group_key, []).append(settings)
    fit_tasks = [
        partial(fit_binned if is_large else fit_with_spark_ml, group)
        for group in groups.values()
    ]
    concurrency = max(1, max_concurrent_fits(spark, row_count))
    results = (
        [fit_tasks[0]()]
        if len(fit_tasks) == 1
        else run_concurrently(spark, fit_tasks, concurrency)
    )
    forests = dict(zip(chain(*groups.values()), chain(*results), strict=True))
    return [forests[settings] for settings in candidates]


def fit_raw_model(
    raw: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
) -> PipelineModel:
    """Fit an imputation, encoding and random forest pipeline on the labelled raw rows."""
    numeric_cols = [f"{column}_filled" for column in NUMBER_COLUMNS]
    categorical_cols = [f"{column}_filled" for column in CATEGORICAL_COLUMNS]
    index_cols = [f"{column}_index" for column in CATEGORICAL_COLUMNS]
    one_hot_cols = [f"{column}_block" for column in CATEGORICAL_COLUMNS]
    impute_exprs = [
        f"coalesce({column}, 0) AS {column}_filled" for column in NUMBER_COLUMNS
    ]
    # Prefix '=' because the encoder names vector slots after categories and rejects empty names.
    impute_exprs += [
        f"concat('=', coalesce({column}, '{MISSING_TEXT}')) AS {column}_filled"
        for column in CATEGORICAL_COLUMNS
    ]
    labelled_df, row_count = _prepare_labelled_rows(raw)
    check_label_count(unpivot_labels(labelled_df).distinct().count())
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"),
        StringIndexer(
            inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=numeric_cols + one_hot_cols, outputCol="features"),
    ]
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=list(CLASSES)
    )
    if row_count > _MAX_SPARK_ML_ROWS:
        feature_pipeline = Pipeline(stages=feature_stages).fit(labelled_df)
        forest = _fit_on_encoded(
            feature_pipeline.transform(labelled_df), row_count, settings
        )
        return PipelineModel([*feature_pipeline.stages, forest, decoder])
    with cached(_repartition_deterministically(labelled_df, "row_id")) as training_df:
        return Pipeline(stages=[*feature_stages, _classifier(settings), decoder]).fit(
            training_df
        )


def score_raw_rows(model: PipelineModel, raw: DataFrame) -> DataFrame:
    """Add `score` (probability of class '1') and `predicted`. Unseen categories encode as zeros."""
    *feature_stages, classifier, decoder = model.stages
    scored_df = decoder.transform(
        _with_predictions(classifier, PipelineModel(feature_stages).transform(raw))
    )
    return scored_df.select(*raw.columns, F.col("_score").alias("score"), "predicted")


def _with_predictions(
    model: RandomForestClassificationModel, encoded_df: DataFrame
) -> DataFrame:
    """Add `_score` and `prediction`. Prefer batch scoring, which is much faster than row by row."""
    if model.numFeatures > _MAX_DENSE_INPUTS or model.totalNumNodes > MAX_FOREST_NODES:
        score = vector_to_array(F.col("probability"))[1]
        return model.transform(encoded_df).withColumn("_score", score)
    feature_indices = {f"_input_{index}": index for index in range(model.numFeatures)}
    # Spark ML exposes leaf class counts only through the saved model files.
    model_dir = create_scratch_folder(encoded_df.sparkSession) / "forest"
    model.save(str(model_dir))
    forest = Forest.of_nodes(read_nodes(model_dir, list(feature_indices)))
    return (
        encoded_df.withColumn("_inputs", vector_to_array(F.col("features")))
        .withColumns(
            {name: F.col("_inputs")[feature_indices[name]] for name in forest.features}
        )
        .withColumn("_score", forest.score())
        .withColumn("prediction", score_to_prediction(F.col("_score")))
    )


def _fit_node_tables(
    rows: DataFrame,
    key: str,
    inputs: Column,
    count: int,
    settings_group: Sequence[ForestSettings],
) -> list[pd.DataFrame]:
    """Fit one node table per entry in `settings_group`. Entries must differ only in depth."""
    base_settings = settings_group[0]
    depths = [settings.max_depth for settings in settings_group]
    row_hash = F.xxhash64(F.lit(base_settings.seed), key)
    training_df = rows.select(
        row_hash.alias("lot"), inputs.alias("inputs"), F.col("label").cast("int")
    )
    nodes_by_depth = grow_trees(
        training_df,
        count,
        trees=base_settings.trees,
        depths=depths,
        max_bins=base_settings.max_bins,
        seed=base_settings.seed,
    )
    return [nodes_by_depth[depth] for depth in depths]


def _fit_on_encoded(
    encoded_df: DataFrame, row_count: int, settings: ForestSettings
) -> RandomForestClassificationModel:
    [nodes] = _fit_node_tables(
        encoded_df, "row_id", vector_to_array(F.col("features")), row_count, [settings]
    )
    num_features = len(encoded_df.select("features").first().features)
    model_dir = create_scratch_folder(encoded_df.sparkSession) / "forest"
    write_forest(nodes, num_features, _tree_params(settings), model_dir)
    return RandomForestClassificationModel.load(str(model_dir))


def _classifier(settings: ForestSettings) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=settings.trees, cacheNodeIds=True, **_tree_params(settings)
    )


def _tree_params(settings: ForestSettings) -> dict[str, int]:
    return {
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "seed": settings.seed,
    }


def _prepare_labelled_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the labelled rows with a `label` column added, and their count."""
    labelled_df = rows.where(is_labelled())
    row_count = labelled_df.count()
    if not row_count:
        raise EmptyTrainingSetError(f"no row has one of the targets {CLASSES}")
    label = F.col("target").cast("double").alias("label", metadata=_TWO_CLASSES)
    return labelled_df.select("*", label), row_count


def _repartition_deterministically(rows: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by `key` so that Spark ML training is reproducible.

    Each tree's bootstrap sample depends on partitioning and row order. Deriving both from the key
    alone means the same rows give the same forest on any cluster, even after executor loss.
    """
    return rows.repartition(_SPARK_ML_PARTITIONS, key).sortWithinPartitions(key)


def _rank_importances(
    features: Sequence[str], importances: np.ndarray
) -> dict[str, float]:
    pairs = zip(features, importances.tolist(), strict=True)
    return dict(sorted(pairs, key=lambda pair: (-pair[1], pair[0])))


def _feature_array(features: Sequence[str]) -> Column:
    values = ", ".join(
        f"coalesce(double({quoted(feature)}), 0D)" for feature in features
    )
    return F.expr(f"array({values})")


def _feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(_feature_array(features))
