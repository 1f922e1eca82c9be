"""Find near-duplicate embeddings with an exact epsilon grid order join.

Unit vectors with a cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other,
and projection never increases that distance. Vectors are sorted by their cell in an epsilon-wide
grid over the leading principal components. Two intervals of this sequence are joined by splitting
them recursively and pruning pairs whose bounding boxes are more than epsilon apart. Spark prunes
down to the block level, and each task continues within a pair of blocks. Tasks return neighbour
counts and star edges rather than the full edge list.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwood.llm import arrays
from ledgerwood.llm.components import (
    connected_components,
    compute_star_edges,
    with_component,
)
from ledgerwood.llm.execution import Batches, Columns, map_batches, stored
from ledgerwood.operators.running import with_row_number
from ledgerwood.operators.skew import salted_join

_BRANCHING_FACTOR = 16
_LEAF_SIZE = 256
# Prevents rounding error in the projection from pruning a pair that is exactly at the threshold.
_TOLERANCE = 1e-7


class _Block(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    points: np.ndarray


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    grid_dimensions: int = 12,
    block_size: int = 2048,
) -> DataFrame:
    """Match rows (vec_id, embedding) with equal `within` and cosine similarity >= `threshold`.

    For each input row, the result has vec_id, n_links (number of other rows it matches directly),
    component_id (the smallest id in its connected component) and `kept`. `grid_dimensions` and
    `block_size` do not affect the result.

    A row has no matches if its `within` value is null, or its vector is null, empty, zero or has a
    null or non-finite element. Vectors of different lengths never match. Duplicate rows count as
    separate vectors that match each other, and a null id is treated as the largest. Other columns
    are ignored, and empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine")
    keyed_df = stored(_with_dedup_keys(vectors_df, within))
    nodes_df = stored(
        keyed_df.filter("key IS NOT NULL")
        .groupBy("key", "group")
        .agg(
            F.first("vector").alias("vector"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    epsilon = math.sqrt(2 - 2 * threshold) + _TOLERANCE
    axes = _compute_principal_axes(nodes_df, grid_dimensions)
    blocks_df = stored(_build_grid_blocks(nodes_df, axes, epsilon, block_size))
    pairs_df = _find_candidate_block_pairs(
        blocks_df.drop("members"), axes.shape[1], epsilon
    )
    for side in ("left", "right"):
        members_df = blocks_df.select("group", "block", "members").toDF(
            "group", side, f"{side}_members"
        )
        pairs_df = pairs_df.join(members_df, ["group", side])
    schema = "node long, other long, links long"
    partitioned_df = pairs_df.repartition("group", "left", "right")
    matches_df = stored(
        map_batches(partitioned_df, _join_blocks, schema, threshold, epsilon)
    )

    roots_df = connected_components(matches_df.select("node", "other").dropna())
    degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = stored(
        with_component(nodes_df.drop("vector"), roots_df).join(
            degrees_df, "node", "left"
        )
    )
    min_ids_df = stored(
        components_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    per_key_df = salted_join(components_df, min_ids_df, "inner", "component").select(
        "key", n_links.alias("n_links"), "component_id"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(
        keyed_df.select("vec_id", "key"), per_key_df, "left", "key"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _with_dedup_keys(vectors_df: DataFrame, within: str | None) -> DataFrame:
    """Add the `group` each row is compared within and a `key` shared by exact duplicates."""
    vector = F.col("embedding").cast("array<double>")
    label = F.col(within).cast("string") if within else F.lit("")
    group = F.concat(F.size(vector), F.lit(":"), label)
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    key = F.when(
        is_valid, F.sha2(F.concat(group, F.lit(":"), vector.cast("string")), 256)
    )
    return vectors_df.select(
        "vec_id", group.alias("group"), key.alias("key"), vector.alias("vector")
    )


def _compute_principal_axes(nodes_df: DataFrame, n_axes: int) -> np.ndarray:
    """Return the leading eigenvectors of the unit vectors' covariance matrix, as columns.

    The axes have the most common vector length. Truncating or padding a vector to that length is
    just another projection, so it cannot increase distances.
    """
    width = nodes_df.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    partial_sums_df = map_batches(
        nodes_df.select("vector"), _moments, "cell int, value double", width
    )
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    moments /= max(moments[-1, -1], 1)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :n_axes]


def _moments(batches: Batches, width: int) -> Iterator[Columns]:
    moments = np.zeros((width + 1, width + 1))
    for batch in batches:
        augmented = np.column_stack(
            (_normalize_vectors(batch["vector"], width), np.ones(len(batch)))
        )
        moments += augmented.T @ augmented
    yield {"cell": np.arange(moments.size), "value": moments.ravel()}


def _normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    row_idx = arrays.lengths_to_segment_ids(lengths)
    col_idx = arrays.concat_ranges(0, lengths)
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    values = vectors.flatten().to_numpy()
    values = values / np.maximum.reduceat(abs(values), starts)[row_idx]
    values /= np.sqrt(np.add.reduceat(values**2, starts))[row_idx]
    unit_vectors = np.zeros((len(vectors), width))
    in_bounds = col_idx < width
    unit_vectors[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return unit_vectors


def _project(batches: Batches, axes: np.ndarray) -> Iterator[Columns]:
    for batch in batches:
        points = _normalize_vectors(batch["vector"], len(axes)) @ axes
        yield {name: batch[name] for name in batch.column_names} | {
            "point": list(points)
        }


def _build_grid_blocks(
    nodes_df: DataFrame, axes: np.ndarray, reach: float, block_size: int
) -> DataFrame:
    """Sort each group's vectors in grid order and split into numbered blocks with bounding boxes."""
    schema = "group string, node long, copies long, vector array<double>, point array<double>"
    points_df = map_batches(
        nodes_df.select("group", "node", "copies", "vector"), _project, schema, axes
    )
    grid_df = points_df.withColumn(
        "cells", F.transform("point", lambda x: F.floor(x / reach))
    )
    members = F.sort_array(
        F.collect_list(F.struct("position", "node", "copies", "vector", "point"))
    )
    return (
        with_row_number(grid_df, ["cells", "node"], "position", per=["group"])
        .groupBy("group", F.floor((F.col("position") - 1) / block_size).alias("block"))
        .agg(
            members.alias("members"),
            *_bounding_box_aggs("point", "point", axes.shape[1]),
        )
    )


def _bounding_box_aggs(low_col: str, high_col: str, dimensions: int) -> list[Column]:
    return [
        F.array(*(agg_fn(F.col(column)[axis]) for axis in range(dimensions))).alias(
            name
        )
        for agg_fn, column, name in ((F.min, low_col, "low"), (F.max, high_col, "high"))
    ]


def _find_candidate_block_pairs(
    boxes_df: DataFrame, dimensions: int, reach: float
) -> DataFrame:
    """Find block pairs (group, left, right) that may match by recursively refining parent pairs."""
    if boxes_df.filter("block > 0").isEmpty():
        return boxes_df.select(
            "group", F.col("block").alias("left"), F.col("block").alias("right")
        )
    parent = F.floor(F.col("block") / _BRANCHING_FACTOR)
    parents_df = boxes_df.groupBy("group", parent.alias("block")).agg(
        *_bounding_box_aggs("low", "high", dimensions)
    )
    pairs_df = _find_candidate_block_pairs(stored(parents_df), dimensions, reach)
    for side in ("left", "right"):
        child = F.struct("block", "low", "high").alias(f"{side}_child")
        pairs_df = pairs_df.join(
            boxes_df.select("group", parent.alias(side), child), ["group", side]
        )
    left = F.col("left_child")
    right = F.col("right_child")
    gaps = (
        F.greatest(
            left.low[axis] - right.high[axis],
            right.low[axis] - left.high[axis],
            F.lit(0),
        )
        for axis in range(dimensions)
    )
    candidates_df = pairs_df.filter(
        (left.block <= right.block) & (sum(gap**2 for gap in gaps) <= reach**2)
    )
    return stored(
        candidates_df.select(
            "group", left.block.alias("left"), right.block.alias("right")
        )
    )


def _join_blocks(batches: Batches, threshold: float, reach: float) -> Iterator[Columns]:
    for batch in batches:
        for row_idx in range(len(batch)):
            left = _block(batch["left_members"][row_idx].values)
            is_self_join = batch["left"][row_idx] == batch["right"][row_idx]
            right = (
                left if is_self_join else _block(batch["right_members"][row_idx].values)
            )
            yield from _join_block_pair(left, right, threshold, reach)


def _block(members: pa.StructArray) -> _Block:
    _, nodes, copies, vectors, points = members.flatten()
    vectors, points = (
        column.flatten().to_numpy().reshape(len(nodes), -1)
        for column in (vectors, points)
    )
    # Scale by a power of two to avoid overflow when squaring, without changing cosine similarity.
    vectors = np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])
    return _Block(nodes.to_numpy(), copies.to_numpy(), vectors, points)


def _join_block_pair(
    left: _Block, right: _Block, threshold: float, reach: float
) -> Iterator[Columns]:
    left_degrees, right_degrees = (
        np.zeros(len(side.nodes), np.int64) for side in (left, right)
    )
    star_edges = [np.zeros((2, 0), np.int64)]
    for left_slice, right_slice in find_candidate_intervals(
        left.points, right.points, reach
    ):
        left_vectors = left.vectors[left_slice]
        right_vectors = right.vectors[right_slice]
        norm_products = np.outer(
            np.linalg.norm(left_vectors, axis=1), np.linalg.norm(right_vectors, axis=1)
        )
        is_match = left_vectors @ right_vectors.T / norm_products >= threshold
        if left is right:
            is_match = np.triu(is_match, left_slice.start - right_slice.start + 1)
        if is_match.any():
            left_degrees[left_slice] += is_match @ right.copies[right_slice]
            right_degrees[right_slice] += left.copies[left_slice] @ is_match
            row_idx, col_idx = np.nonzero(is_match)
            star_edges.append(
                compute_star_edges(
                    left.nodes[left_slice][row_idx], right.nodes[right_slice][col_idx]
                )
            )
    nodes, roots = compute_star_edges(*np.hstack(star_edges))
    yield {"node": nodes, "other": roots, "links": np.zeros_like(nodes)}
    for block, degrees in ((left, left_degrees), (right, right_degrees)):
        matched_idx = np.flatnonzero(degrees)
        yield {
            "node": block.nodes[matched_idx],
            "other": pa.nulls(len(matched_idx)),
            "links": degrees[matched_idx],
        }


def find_candidate_intervals(
    left: np.ndarray, right: np.ndarray, reach: float, leaf: int = _LEAF_SIZE
) -> Iterator[tuple[slice, slice]]:
    """Yield pairs of slices of at most `leaf` points that cover all point pairs within `reach`.

    In a self-join, each such pair of points is covered at least once.
    """
    stack = [(0, len(left), 0, len(right))]
    while stack:
        left_start, left_end, right_start, right_end = stack.pop()
        left_points = left[left_start:left_end]
        right_points = right[right_start:right_end]
        gap = np.maximum(
            left_points.min(0) - right_points.max(0),
            right_points.min(0) - left_points.max(0),
        ).clip(0)
        if gap @ gap > reach**2 or (left is right and left_start >= right_end):
            continue
        if max(len(left_points), len(right_points)) <= leaf:
            yield slice(left_start, left_end), slice(right_start, right_end)
        elif len(left_points) >= len(right_points):
            middle = (left_start + left_end) // 2
            stack.append((left_start, middle, right_start, right_end))
            stack.append((middle, left_end, right_start, right_end))
        else:
            middle = (right_start + right_end) // 2
            stack.append((left_start, left_end, right_start, middle))
            stack.append((left_start, left_end, middle, right_end))
