"""Distributed random forest training on millions of rows, using level-wise class histograms.

Rows are binned and cached once, in shards of bounded size at about one byte per value. For each
level, tasks compute class counts by node, feature and bin. The counts are shuffled by tree and
summed, and only the best splits are collected. Each tree has its own bootstrap sample of all rows.
"""

import sys
import uuid
from collections.abc import Collection, Iterator
from itertools import groupby
from math import ceil, gcd, sqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwood.storage.scratch import cached

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
Sample = Iterator[tuple[np.ndarray, np.ndarray]]

_VALUES_PER_SHARD = 32_000_000
# A chunk of this size stays in the CPU cache while its rows are routed through a tree.
_ROWS_PER_STEP = 16_000
_ROWS_FOR_BORDERS = 10_000
# Near the root, testing whole columns at every node is cheaper than looking up each row's node.
_LEVELS_BY_COLUMN = 4
# Poisson(1) quantile table that maps a random 16-bit integer to a row's bootstrap weight.
_TIMES_DRAWN = np.searchsorted(
    np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.int32)
# The right child is stored at `left + 1`. A leaf is its own left child, and no bin exceeds its cut.
_NODE = np.dtype(
    [("feature", "i4"), ("cut", "i4"), ("left", "i4"), ("is_open", "?")]
    + [("gain", "f8"), ("counts", "i8", 2)]
)
_NO_CUT = (1 << 30) - 1
_SPLITS = "tree_no long, feature array<long>, cut array<long>, gain array<double>, sides array<long>"


class _ShardData(NamedTuple):
    """A shard's encoded feature columns, its labels, and a per-row bitmask of binary features."""

    columns: np.ndarray
    labels: np.ndarray
    flags: np.ndarray


def grow_trees(
    training_df: DataFrame,
    row_count: int,
    *,
    trees: int,
    depths: Collection[int],
    max_bins: int,
    seed: int,
) -> dict[int, pd.DataFrame]:
    """Fit a random forest and return its node table for each requested depth.

    Training rows need `inputs`, a `label` of 0 or 1, and a random key `lot`.

    Follows Spark ML's classifier: Gini impurity, sqrt(feature count) candidates per node, and
    merging of sibling leaves that predict the same class. The result depends only on the data and
    the seed, because `lot` fixes each row's position and all sums are over integers. A shallow tree
    is therefore a truncation of any deeper one, so only the deepest is trained.
    """
    if trees < 1 or min(depths) < 0 or max_bins < 2:
        raise ValueError(
            "a forest needs a tree, two bins and a depth that isn't negative"
        )
    thresholds = _compute_split_thresholds(training_df, row_count, max_bins)
    bins = np.array([len(feature_thresholds) + 1 for feature_thresholds in thresholds])
    features_per_node = len(bins) if trees == 1 else ceil(sqrt(len(bins)))
    shard_count = ceil(row_count * len(bins) / _VALUES_PER_SHARD)
    forest = [np.array([(0, _NO_CUT, 0, True, 0, (0, 0))], _NODE) for _ in range(trees)]
    # If there are too few shards to use all cores, replicate them and divide the trees among copies.
    cores = training_df.sparkSession.sparkContext.defaultParallelism
    copies = min(trees, cores // gcd(cores, shard_count), ceil(2 * cores / shard_count))
    with cached(_shards(training_df, thresholds, shard_count, copies)) as shards:
        for depth in range(max(*depths, 1)):
            growing = {
                tree_no: tree
                for tree_no, tree in enumerate(forest)
                if tree["is_open"].any()
            }
            if not growing:
                break
            splits = _level(
                shards,
                shard_count,
                copies,
                growing,
                bins,
                features_per_node,
                seed % (1 << 64),
            )
            for row in splits.itertuples():
                forest[row.tree_no] = _expand_tree(
                    forest[row.tree_no], row, depth < max(depths)
                )

    def build_forest_table(depth: int) -> pd.DataFrame:
        pruned_trees = (_prune_tree(_truncate_tree(tree, depth)) for tree in forest)
        tables = (
            _node_table(tree_no, tree, thresholds)
            for tree_no, tree in enumerate(pruned_trees)
        )
        return pd.concat(tables, ignore_index=True)

    return {depth: build_forest_table(depth) for depth in depths}


def _compute_split_thresholds(
    training_df: DataFrame, row_count: int, max_bins: int
) -> list[np.ndarray]:
    """Compute each feature's thresholds from quantiles of a fixed-size sample, as Spark ML does."""
    sample_size = max(max_bins**2, _ROWS_FOR_BORDERS)
    sampled_df = training_df.where(F.pmod("lot", F.lit(row_count)) < sample_size)
    sort_key = F.xxhash64("lot", "inputs")
    sample = sampled_df.orderBy(sort_key).limit(2 * sample_size).toArrow()
    # Rows with the same `lot` are included or excluded together, so the sample may be too small.
    if 2 * len(sample) < min(sample_size, row_count):
        sample = training_df.orderBy(sort_key).limit(sample_size).toArrow()
    thresholds = []
    for column in _to_matrix(sample["inputs"].combine_chunks()).T:
        values, counts = np.unique(column, return_counts=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > max_bins:
            ranks = np.arange(1, max_bins) * len(column) / max_bins
            midpoints = np.unique(
                midpoints.take(counts.cumsum().searchsorted(ranks), mode="clip")
            )
        thresholds.append(midpoints)
    return thresholds


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    values = list_array.flatten().to_numpy().reshape(len(list_array), -1)
    if not np.isfinite(values).all():
        raise ValueError("a forest can't be fitted on values that are NaN or infinite")
    return values


def _shards(
    training_df: DataFrame, thresholds: list[np.ndarray], count: int, copies: int
) -> DataFrame:
    """Pack the data into one row per `shard` and `copy`, encoding values as `2 * bin + label`."""
    code_dtype = np.min_scalar_type(2 * max(map(len, thresholds)) + 1)

    def encode_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            columns = _to_matrix(batch["inputs"]).T
            binned = np.column_stack(list(map(np.searchsorted, thresholds, columns)))
            codes = (2 * binned + batch["label"].to_numpy()[:, None]).astype(
                code_dtype, order="C"
            )
            rows = pa.array(
                codes.view(f"V{codes[0].nbytes}").ravel().tolist(), pa.binary()
            )
            yield pa.record_batch({"lot": batch["lot"], "codes": rows})

    def pack_shard(key: tuple, rows: pa.Table) -> pa.Table:
        sorted_codes = rows.sort_by([("lot", "ascending"), ("codes", "ascending")])[
            "codes"
        ]
        return pa.table(
            {"shard": [key[0].as_py()], "codes": [b"".join(sorted_codes.to_numpy())]}
        )

    return (
        training_df.mapInArrow(encode_batches, "lot long, codes binary")
        .withColumn("shard", F.pmod("lot", F.lit(count)).cast("int"))
        .repartitionById(count, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, "shard long, codes binary")
        .withColumn("copy", F.explode(F.lit(list(range(copies)))))
        .repartitionById(count * copies, F.expr(f"int(shard * {copies} + copy)"))
        # Without a unique ID, fits on the same data would share a cache that the first to finish drops.
        .withColumn("fit", F.lit(uuid.uuid4().hex))
    )


def _level(
    shards: DataFrame,
    shard_count: int,
    copies: int,
    growing: dict[int, np.ndarray],
    bins: np.ndarray,
    tried: int,
    seed: int,
) -> pd.DataFrame:
    """Find every open node's best split in one pass over the shards. Returns one row per tree."""
    sc = shards.sparkSession.sparkContext
    broadcast_trees = sc.broadcast(
        {tree_no: _to_task_payload(tree) for tree_no, tree in growing.items()}
    )
    partition_count = min(len(growing), max(sc.defaultParallelism, shard_count))
    code_dtype = np.min_scalar_type(2 * bins.max() - 1)

    def sample_features(tree_no: int) -> np.ndarray:
        is_open = broadcast_trees.value[tree_no]["is_open"]
        random_keys = np.random.default_rng([seed, 0, tree_no, len(is_open)]).random(
            (is_open.sum(), len(bins))
        )
        return random_keys.argsort(axis=1)[:, :tried]

    def build_histograms(batches: Batches) -> Batches:
        for shard, codes, copy_no in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            rows = _unpack_shard(
                np.frombuffer(codes.as_buffer(), code_dtype).reshape(-1, len(bins)),
                bins,
            )
            for tree_no in list(broadcast_trees.value)[copy_no.as_py() :: copies]:
                sample = _draw_bootstrap_sample(
                    seed, tree_no, shard.as_py(), len(rows.labels)
                )
                counts = _class_counts(
                    rows,
                    sample,
                    broadcast_trees.value[tree_no],
                    sample_features(tree_no),
                    bins,
                )
                downcast = counts.astype(np.min_scalar_type(counts.max()))
                yield pa.record_batch(
                    {
                        "tree_no": [tree_no],
                        "kind": [downcast.dtype.str],
                        "counts": [downcast.tobytes()],
                    }
                )

    def select_splits(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for tree_no, partials in groupby(rows, lambda row: row[0].as_py()):
            counts = (
                np.frombuffer(partial.as_buffer(), dtype.as_py())
                for _, dtype, partial in partials
            )
            features = sample_features(tree_no)
            total_counts = _fill_unset_flag_counts(
                sum(counts, np.int64(0)), broadcast_trees.value[tree_no], features, bins
            )
            best_splits = _find_best_splits(total_counts, features, bins)
            yield pa.record_batch(
                {"tree_no": [tree_no]}
                | {name: [best_splits[name]] for name in best_splits}
            )

    try:
        return (
            shards.drop("fit")
            .mapInArrow(build_histograms, "tree_no long, kind string, counts binary")
            .repartitionById(partition_count, F.expr("int(tree_no)"))
            .sortWithinPartitions("tree_no")
            .mapInArrow(select_splits, _SPLITS)
            .toArrow()
            .to_pandas()
        )
    finally:
        broadcast_trees.destroy()


def _to_task_payload(tree: np.ndarray) -> dict:
    """Extract the tree fields that tasks need. `totals` holds the class counts of the open nodes."""
    fields = {name: tree[name] for name in ("feature", "cut", "left", "is_open")}
    return fields | {"totals": tree["counts"][tree["is_open"]]}


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]` at half the cost, for flat indices known to be in bounds."""
    return values.take(indices, mode="wrap")


def _assign_flag_bits(bins: np.ndarray) -> np.ndarray:
    """Assign a flag bit to each of the first 64 binary features. All other features get 0."""
    binary_features = np.flatnonzero(bins == 2)[:64]
    bits = np.zeros(len(bins), np.uint32 if len(binary_features) <= 32 else np.uint64)
    bits[binary_features] = 1 << np.arange(len(binary_features), dtype=bits.dtype)
    return bits


def _unpack_shard(codes: np.ndarray, bins: np.ndarray) -> _ShardData:
    columns = np.empty(codes.shape[::-1], codes.dtype)
    bits = _assign_flag_bits(bins)
    for start in range(0, len(codes), _ROWS_PER_STEP):
        columns[:, start : start + _ROWS_PER_STEP] = codes[
            start : start + _ROWS_PER_STEP
        ].T
    flags = np.zeros(len(codes), bits.dtype)
    for feature in np.flatnonzero(bits):
        flags |= (columns[feature] > 1) * bits[feature]
    return _ShardData(columns, np.uint8(columns[0] & 1), flags)


def _draw_bootstrap_sample(seed: int, tree_no: int, shard: int, rows: int) -> Sample:
    """Yield a tree's bootstrap sample of a shard as chunks of (row indices, weights)."""
    bit_generator = np.random.PCG64([seed, 1, tree_no, shard])
    for start in range(0, rows, _ROWS_PER_STEP):
        random_values = bit_generator.random_raw(_ROWS_PER_STEP // 4).view(np.uint16)[
            : rows - start
        ]
        weights = _take_unchecked(_TIMES_DRAWN, random_values)
        sampled_indices = np.flatnonzero(weights > 0)
        yield start + sampled_indices, _take_unchecked(weights, sampled_indices)


def _route_to_nodes(
    columns: np.ndarray, sample: Sample, tree: dict
) -> Iterator[tuple[np.ndarray, ...]]:
    """Route each sample chunk through the tree, yielding (row indices, weights, node IDs)."""
    left = np.intp(tree["left"])
    max_left_code = np.minimum(
        2 * np.int64(tree["cut"]) + 1, np.iinfo(columns.dtype).max
    )
    max_left_code = max_left_code.astype(columns.dtype)
    column_offsets = np.intp(tree["feature"]) * columns.shape[1]
    depth, level = 0, np.array([0])
    while (level := left[level[left[level] != level]]).size:
        depth = depth + 1
        level = np.concatenate([level, level + 1])

    initial_nodes = np.empty(columns.shape[1], np.uint8)
    initial_nodes[:] = _descend_tree(columns, tree, 0, _LEVELS_BY_COLUMN)
    for row_indices, weights in sample:
        node_ids = np.intp(_take_unchecked(initial_nodes, row_indices))
        for _ in range(depth - _LEVELS_BY_COLUMN):
            goes_right = _take_unchecked(
                columns, _take_unchecked(column_offsets, node_ids) + row_indices
            ) > _take_unchecked(max_left_code, node_ids)
            node_ids = _take_unchecked(left, node_ids)
            node_ids += goes_right
        yield row_indices, weights, node_ids


def _descend_tree(
    columns: np.ndarray, tree: dict, node: int, levels: int
) -> np.ndarray:
    """Return the node each row reaches after descending up to `levels` levels from `node`."""
    left = tree["left"][node]
    if not levels or left == node:
        return np.uint8(node)
    left_nodes, right_nodes = (
        _descend_tree(columns, tree, child, levels - 1) for child in (left, left + 1)
    )
    goes_right = columns[tree["feature"][node]] > 2 * int(tree["cut"][node]) + 1
    node_ids = goes_right.view(np.uint8)
    node_ids *= left_nodes ^ right_nodes
    node_ids ^= left_nodes
    return node_ids


def _class_counts(
    rows: _ShardData,
    sample: Sample,
    tree: dict,
    candidates: np.ndarray,
    bins: np.ndarray,
) -> np.ndarray:
    """Return a flat histogram of sample weights by open node, candidate feature, bin and class.

    Below the root, flags are counted only where they are set, which is rare in one-hot columns.
    `_fill_unset_flag_counts` adds the remaining counts.
    """
    sizes = 2 * bins[candidates]
    bits = _assign_flag_bits(bins)[candidates]
    offsets = sizes.cumsum().reshape(sizes.shape) - sizes
    open_nodes = np.flatnonzero(tree["is_open"])
    node_count = len(tree["left"])
    is_flag = (bits > 0) & (node_count > 1)
    flag_masks = np.zeros(node_count, bits.dtype)
    flag_masks[open_nodes] = np.bitwise_or.reduce(bits * is_flag, axis=1)
    flag_count = int(bits.max()).bit_length() + 1
    flag_hist = np.zeros((node_count, flag_count, 2), np.int32)
    # Non-flag candidates are counted in passes: pass i handles the i-th such candidate of each node.
    node_idx, candidate_idx = np.nonzero(~is_flag)
    pass_idx = (~is_flag).cumsum(axis=1)[node_idx, candidate_idx] - 1
    hist_offsets, column_offsets = np.full(
        (2, pass_idx.max(initial=0) + 1, node_count), -1
    )
    hist_offsets[pass_idx, open_nodes[node_idx]] = offsets[node_idx, candidate_idx]
    column_offsets[pass_idx, open_nodes[node_idx]] = candidates[
        node_idx, candidate_idx
    ] * len(rows.labels)
    passes = list(zip(hist_offsets >= 0, hist_offsets, column_offsets, strict=True))

    counts = np.zeros(sizes.sum(), flag_hist.dtype)
    for row_indices, weights, node_ids in _route_to_nodes(rows.columns, sample, tree):
        # `add.at` takes its fast path only if the weights and counts share the same dtype object.
        weights = weights.view(counts.dtype)
        flags = _take_unchecked(rows.flags, row_indices) & _take_unchecked(
            flag_masks, node_ids
        )
        base_offsets = node_ids * (2 * flag_count) + _take_unchecked(
            rows.labels, row_indices
        )
        _accumulate_flag_counts(flag_hist.ravel(), base_offsets, flags, weights)
        for has_candidate, hist_offset, column_offset in passes:
            if not (is_active := _take_unchecked(has_candidate, node_ids)).all():
                active = is_active.nonzero()[0]
                row_indices = _take_unchecked(row_indices, active)
                weights = _take_unchecked(weights, active)
                node_ids = _take_unchecked(node_ids, active)
            codes = _take_unchecked(
                rows.columns, _take_unchecked(column_offset, node_ids) + row_indices
            )
            np.add.at(counts, _take_unchecked(hist_offset, node_ids) + codes, weights)
    node_idx, candidate_idx = np.nonzero(is_flag)
    flag_no = np.bitwise_count(bits[node_idx, candidate_idx] - 1) + 1
    counts.reshape(-1, 2)[offsets[node_idx, candidate_idx] // 2 + 1] = flag_hist[
        open_nodes[node_idx], flag_no
    ]
    return counts


def _accumulate_flag_counts(
    counts: np.ndarray, base_offsets: np.ndarray, flags: np.ndarray, weights: np.ndarray
) -> None:
    """Add each row's weight to `counts[base_offset + 2 * n]` for every set flag n (1-based)."""
    while (active := (flags != 0).nonzero()[0]).size:
        base_offsets = _take_unchecked(base_offsets, active)
        flags = _take_unchecked(flags, active)
        weights = _take_unchecked(weights, active)
        flags_minus_one = flags - 1
        np.add.at(
            counts,
            base_offsets + 2 * np.bitwise_count(flags ^ flags_minus_one),
            weights,
        )
        flags &= flags_minus_one


def _fill_unset_flag_counts(
    counts: np.ndarray, tree: dict, candidates: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Add each candidate's uncounted weight to its first bin, given counts summed over all shards."""
    if len(tree["left"]) == 1:
        return counts
    sizes = bins[candidates].ravel()
    by_bin = counts.reshape(-1, 2)
    offsets = sizes.cumsum() - sizes
    totals = tree["totals"].repeat(candidates.shape[1], axis=0)
    by_bin[offsets] += totals - np.add.reduceat(by_bin, offsets)
    return by_bin.ravel()


def _find_best_splits(
    counts: np.ndarray, candidates: np.ndarray, bins: np.ndarray
) -> dict:
    """Return each open node's highest-gain split, with its children's class counts in `sides`."""
    sizes = bins[candidates].ravel()
    offsets = sizes.cumsum() - sizes
    by_class = counts.reshape(-1, 2).T.copy()
    cumulative = by_class.cumsum(axis=1)
    preceding = cumulative[:, offsets] - by_class[:, offsets]
    left = cumulative - preceding.repeat(sizes, axis=1)
    right = cumulative[:, offsets + sizes - 1].repeat(sizes, axis=1) - cumulative
    left_total = left.sum(axis=0, dtype=float)
    right_total = right.sum(axis=0, dtype=float)
    # In this form the impurity decrease is exactly 0 if both sides have the same class distribution.
    determinant = np.float64(left[0]) * right[1] - np.float64(left[1]) * right[0]
    gain = (
        2
        * determinant**2
        / np.maximum(left_total * right_total * (left_total + right_total) ** 2, 1)
    )

    node_offsets = offsets[:: candidates.shape[1]]
    max_gain = np.maximum.reduceat(gain, node_offsets).repeat(
        bins[candidates].sum(axis=1)
    )
    max_gain_indices = np.flatnonzero(gain == max_gain)
    best_idx = max_gain_indices[np.searchsorted(max_gain_indices, node_offsets)]
    candidate_idx = np.searchsorted(offsets, best_idx, side="right") - 1
    return {
        "feature": candidates.ravel()[candidate_idx],
        "cut": best_idx - offsets[candidate_idx],
        "gain": gain[best_idx],
        "sides": np.concatenate([left[:, best_idx], right[:, best_idx]]).T.ravel(),
    }


def _expand_tree(tree: np.ndarray, best_splits: tuple, may_split: bool) -> np.ndarray:
    """Return the tree with children added for each open node whose best split has positive gain."""
    child_counts = best_splits.sides.reshape(-1, 2, 2)
    should_split = (best_splits.gain > 0) & may_split
    parents = np.flatnonzero(tree["is_open"])[should_split]
    tree["counts"][tree["is_open"]] = child_counts.sum(axis=1)
    tree["is_open"] = False
    for name in ("feature", "cut", "gain"):
        tree[name][parents] = getattr(best_splits, name)[should_split]
    children = np.zeros(2 * len(parents), _NODE)
    children["left"], children["cut"] = len(tree) + np.arange(len(children)), _NO_CUT
    children["counts"] = child_counts[should_split].reshape(-1, 2)
    children["is_open"] = children["counts"].all(axis=1)
    tree["left"][parents] = children["left"][::2]
    return np.concatenate([tree, children])


def _truncate_tree(tree: np.ndarray, depth: int) -> np.ndarray:
    """Return a copy of the tree truncated to the given depth."""
    node_count = 1
    for _ in range(depth):
        node_count = 1 + 2 * np.count_nonzero(tree["cut"][:node_count] != _NO_CUT)
    truncated = tree[:node_count].copy()
    leaves = np.flatnonzero(truncated["left"] >= node_count)
    truncated["left"][leaves], truncated["cut"][leaves] = leaves, _NO_CUT
    return truncated


def _prune_tree(tree: np.ndarray) -> np.ndarray:
    """Repeatedly merge sibling leaves that predict the same class."""
    predicted = tree["counts"].argmax(axis=1)
    keep_mask = np.ones(len(tree), bool)
    while True:
        is_leaf = tree["cut"] == _NO_CUT
        parents = np.flatnonzero(~is_leaf)
        left = tree["left"][parents]
        can_merge = (
            is_leaf[left] & is_leaf[left + 1] & (predicted[left] == predicted[left + 1])
        )
        if not can_merge.any():
            tree["left"] = (keep_mask.cumsum() - 1)[tree["left"]]
            return tree[keep_mask]
        tree["cut"][parents[can_merge]] = _NO_CUT
        keep_mask[left[can_merge]] = keep_mask[left[can_merge] + 1] = False


def _node_table(
    tree_no: int, tree: np.ndarray, thresholds: list[np.ndarray]
) -> pd.DataFrame:
    is_split = tree["cut"] != _NO_CUT
    threshold_indices = (
        np.cumsum([0, *map(len, thresholds)])[tree["feature"]] + tree["cut"]
    )
    node_thresholds = np.zeros(len(tree))
    node_thresholds[is_split] = np.concatenate(thresholds)[threshold_indices[is_split]]
    return pd.DataFrame(
        {
            "tree_no": np.int32(tree_no),
            "node_no": np.arange(len(tree), dtype=np.int32),
            "left_no": np.where(is_split, tree["left"], -1),
            "right_no": np.where(is_split, tree["left"] + 1, -1),
            "feature_no": np.where(is_split, tree["feature"], -1),
            "threshold": node_thresholds,
            "gain": tree["gain"] * is_split,
            "count_0": tree["counts"][:, 0],
            "count_1": tree["counts"][:, 1],
        }
    )
