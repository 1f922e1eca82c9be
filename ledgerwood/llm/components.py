"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwood.llm.execution import Batches, Columns, map_batches, stored
from ledgerwood.operators.skew import salted_join
from ledgerwood.session import HOT_KEY_ROWS

EDGE_SCHEMA = "node long, other long"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node in `edges_df` (node, other) to the smallest node in its component.

    The smallest node itself has no output row. Each iteration contracts bounded chunks of edges
    into star graphs, redirects every edge to its target's target (pointer jumping), and
    repartitions by node. It converges when each node has one target and no target has an outgoing
    edge.
    """
    chunk_size = HOT_KEY_ROWS.of(edges_df.sparkSession)
    if edges_df.count() <= chunk_size:
        return stored(
            map_batches(edges_df.coalesce(1), _contract, EDGE_SCHEMA, chunk_size)
        )
    while True:
        partitioned_df = (
            edges_df.repartition("node")
            .distinct()
            .sortWithinPartitions("node", "other")
        )
        stars_df = stored(
            map_batches(partitioned_df, _contract, EDGE_SCHEMA, chunk_size)
        )
        targets_df = stored(
            stars_df.groupBy("node").agg(
                F.min("other").alias("low"), F.max("other").alias("high")
            )
        )
        next_hop_df = targets_df.select(
            F.col("node").alias("other"), F.col("low").alias("further")
        )
        joined_df = stored(salted_join(stars_df, next_hop_df, "left", "other"))
        if (
            targets_df.filter("low < high").isEmpty()
            and joined_df.filter("further IS NOT NULL").isEmpty()
        ):
            return targets_df.select("node", F.col("low").alias("other"))
        edges_df = joined_df.select(
            "node", F.coalesce("further", "other").alias("other")
        )


def with_component(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add the `component` of each row's node, given the result of `connected_components`."""
    joined_df = df.join(roots_df, "node", "left")
    return joined_df.withColumn("component", F.coalesce("other", "node")).drop("other")


def compute_star_edges(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    node_ids, endpoints = np.unique(np.append(sources, targets), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(node_ids))
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    is_non_root = node_ids != node_ids[parent]
    return node_ids[is_non_root], node_ids[parent][is_non_root]


def _contract(batches: Batches, portion: int) -> Iterator[Columns]:
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            (buffer, [batch["node"].to_numpy(), batch["other"].to_numpy()])
        )
        while buffer.shape[1] > portion:
            # Overlap chunks by one edge so the targets of a node that spans chunks stay connected.
            yield dict(
                zip(
                    ("node", "other"),
                    compute_star_edges(*buffer[:, : portion + 1]),
                    strict=True,
                )
            )
            buffer = buffer[:, portion:]
    yield dict(zip(("node", "other"), compute_star_edges(*buffer), strict=True))
