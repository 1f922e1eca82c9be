"""Score a stored forest as a column expression. The model is broadcast, so scoring never shuffles.

Spark ML can only score models that it saved itself. This module scores any forest provided as a
node table, regardless of which library trained it.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwood.errors import IncompleteModelError, SizeLimitExceededError
from ledgerwood.functions.names import quoted
from ledgerwood.functions.outcomes import score_to_prediction

# Each node takes 40 bytes in the broadcast.
MAX_FOREST_NODES = 5_000_000

NODE_COLUMNS = (
    "tree_no",
    "node_no",
    "left_no",
    "right_no",
    "feature",
    "threshold",
    "share_1",
)


@dataclass(frozen=True)
class Forest:
    """A forest's split features and its node arrays, broadcast once to each executor."""

    features: tuple[str, ...]
    arrays: Broadcast

    @classmethod
    def of_nodes(cls, nodes: DataFrame) -> "Forest":
        """Load one forest from its node table. Node 0 is a tree's root, and -1 means no child."""
        table = (
            nodes.select(*NODE_COLUMNS)
            .limit(MAX_FOREST_NODES + 1)
            .toArrow()
            .to_pandas()
        )
        return cls.of_table(nodes.sparkSession, table)

    @classmethod
    def of_table(cls, spark: SparkSession, table: pd.DataFrame) -> "Forest":
        """Load one forest from a pandas node table, in the same format as for `of_nodes`."""
        if len(table) > MAX_FOREST_NODES:
            raise SizeLimitExceededError(
                f"a forest may have {MAX_FOREST_NODES} nodes at most"
            )
        if table.empty:
            raise IncompleteModelError("the model has no stored trees")
        features, arrays = _flatten_trees(table)
        return cls(features, spark.sparkContext.broadcast(arrays))

    def score(self, only: Column | None = None) -> Column:
        """Return the class '1' probability averaged over all trees, treating null features as 0.

        If `only` is given, rows for which it isn't true are skipped and get a null score.
        """
        arrays = self.arrays

        # Nested functions are pickled by value, so executors don't need this package installed.
        @F.arrow_udf("double")
        def forest_score(row_mask: pa.Array, *columns: pa.Array) -> pa.Array:
            trees, feature_indices, thresholds, children, probabilities = arrays.value
            is_selected = row_mask.fill_null(False).to_numpy(zero_copy_only=False)
            row_indices = np.flatnonzero(is_selected)
            values = np.array(
                [column.fill_null(0) for column in columns], np.float64
            ).ravel()
            offsets = feature_indices * len(row_mask)
            scores = np.zeros(len(row_mask))
            total = np.zeros(len(row_indices))
            for root, depth in trees:
                node = root
                # All indices are in range, and 'wrap' costs half as much as bounds checking.
                for _ in range(depth):
                    value = values.take(
                        offsets.take(node, mode="wrap") + row_indices, mode="wrap"
                    )
                    goes_left = value <= thresholds.take(node, mode="wrap")
                    node = children.take(2 * node + goes_left, mode="wrap")
                total += probabilities.take(node, mode="wrap")
            scores[row_indices] = total / len(trees)
            return pa.array(scores, mask=~is_selected)

        return forest_score(
            F.lit(True) if only is None else only, *map(quoted, self.features)
        )

    def prediction(self, only: Column | None = None) -> Column:
        """Return the predicted class, 0.0 or 1.0, derived from `score`."""
        return score_to_prediction(self.score(only))

    def release(self) -> None:
        """Unpersist the broadcast arrays on the executors."""
        self.arrays.unpersist()


def _flatten_trees(nodes: pd.DataFrame) -> tuple[tuple[str, ...], tuple]:
    """Return the split features and the nodes of all trees as flat arrays linked by index."""
    nodes = nodes.drop_duplicates(["tree_no", "node_no"]).sort_values(
        ["tree_no", "node_no"]
    )
    node_index = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])
    is_leaf = (nodes["left_no"] < 0).to_numpy()
    child_indices = [
        node_index.get_indexer(
            pd.MultiIndex.from_frame(nodes[["tree_no", child_column]])
        )
        for child_column in ("right_no", "left_no")
    ]
    # Leaves point to themselves, so every row can iterate for the full depth of the tree.
    children = np.where(is_leaf, np.arange(len(nodes)), child_indices).T
    feature_indices, features = pd.factorize(nodes["feature"].mask(is_leaf))
    roots = np.flatnonzero(nodes["node_no"] == 0)
    return tuple(features), (
        [(root, _depth(root, children, is_leaf)) for root in roots],
        np.maximum(feature_indices, 0),
        nodes["threshold"].to_numpy(),
        children.ravel(),
        nodes["share_1"].to_numpy(),
    )


def _depth(root: int, children: np.ndarray, is_leaf: np.ndarray) -> int:
    depth, level = 0, np.array([root])
    while (level := level[~is_leaf[level]]).size:
        depth, level = depth + 1, children[level].ravel()
    return depth
