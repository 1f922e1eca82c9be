"""Read and write node tables in the Spark ML random forest format."""

import json
import time
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwood.storage.location import Location
from ledgerwood.storage.tables import create_small_dataframe

_NODES_PER_FILE = 100_000
_NODE_DATA_EXPR = """named_struct(
    'id', node_no,
    'prediction', double(count_1 > count_0),
    'impurity', zeroifnull(try_divide(2D * count_0 * count_1, pow(count_0 + count_1, 2))),
    'impurityStats', array(double(count_0), double(count_1)),
    'rawCount', count_0 + count_1,
    'gain', if(left_no < 0, -1D, gain),
    'leftChild', left_no,
    'rightChild', right_no,
    'split', named_struct(
        'featureIndex', feature_no,
        'leftCategoriesOrThreshold', if(left_no < 0, array(), array(threshold)),
        'numCategories', -1)) AS nodeData"""
# The subset of Spark ML's saved tree schema needed for scoring.
_SAVED_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, impurityStats: array<double>, leftChild: int, rightChild: int,
    split: struct<
        featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def write_forest(
    nodes: pd.DataFrame, feature_count: int, params: dict, path: Location
) -> None:
    """Save the nodes returned by `grow_trees`. `params` uses Spark ML parameter names."""
    spark = path.spark
    num_trees = nodes["tree_no"].nunique()

    def build_metadata(model_type: str, extra_params: dict) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
                "timestamp": time.time_ns() // 1_000_000,
                "sparkVersion": spark.version,
                "uid": f"{model_type}Classifier_grown",
                "paramMap": {"impurity": "gini"} | params | extra_params,
                "defaultParamMap": {},
                "numFeatures": feature_count,
                "numClasses": 2,
                "numTrees": num_trees,
            }
        )

    nodes_df = spark.createDataFrame(pa.Table.from_pandas(nodes, preserve_index=False))
    output_df = nodes_df.repartition(len(nodes) // _NODES_PER_FILE + 1, "tree_no")
    output_df.selectExpr("tree_no AS treeID", _NODE_DATA_EXPR).write.parquet(
        str(path / "data")
    )
    tree_metadata = {"metadata": build_metadata("DecisionTree", {}), "weights": 1.0}
    create_small_dataframe(
        spark,
        "treeID int, metadata string, weights double",
        [{"treeID": tree_id} | tree_metadata for tree_id in range(num_trees)],
    ).coalesce(1).write.parquet(str(path / "treesMetadata"))
    forest_metadata = build_metadata("RandomForest", {"numTrees": num_trees})
    (path / "metadata" / "part-00000").write_bytes(forest_metadata.encode())


def read_nodes(path: Location, features: Sequence[str]) -> DataFrame:
    """Read a saved forest as a node table. Features must be numeric or one-hot encoded."""
    nodes_df = path.spark.read.schema(_SAVED_NODE_SCHEMA).parquet(str(path / "data"))
    positive_fraction = (
        "try_divide(impurityStats[1], impurityStats[0] + impurityStats[1])"
    )
    threshold = "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)"
    # Spark ML may route a one-hot value of 1 left, whereas a threshold split routes it right.
    is_flipped = f"split.numCategories = 2 AND {threshold} = 1"
    return nodes_df.select(
        "treeID", "nodeData.*", F.lit(list(features)).alias("names")
    ).selectExpr(
        "treeID AS tree_no",
        "id AS node_no",
        f"if({is_flipped}, rightChild, leftChild) AS left_no",
        f"if({is_flipped}, leftChild, rightChild) AS right_no",
        "coalesce(get(names, split.featureIndex), '') AS feature",
        f"if({is_flipped}, 0D, {threshold}) AS threshold",
        f"zeroifnull({positive_fraction}) AS share_1",
    )
