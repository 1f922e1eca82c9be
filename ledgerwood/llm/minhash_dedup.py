"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each distinct shingle set gets a left and a right list of half keys. Every (left, right) pair is
the key for one hash table, so 2 x 20 half keys of 3 minhashes emulate 400 tables of 6, using 120
minhashes instead of 2,400. Sets that share a key are candidate pairs.

Buckets are never expanded into all pairs. In each iteration, a node selects a few candidates from
other components, pruned by an exact similarity bound. These are verified against the full shingle
sets and the components are merged. The candidate limit grows until no candidates are truncated.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwood.llm import arrays
from ledgerwood.llm.components import EDGE_SCHEMA, connected_components, with_component
from ledgerwood.llm.documents import (
    deduplicate_by_key,
    document_key_columns,
    sanitize_text,
    with_join_keys,
)
from ledgerwood.llm.execution import (
    Batches,
    Columns,
    map_batches,
    stored,
    stored_briefly,
)
from ledgerwood.llm.shingles import PARITY_WORDS, ShingleSets
from ledgerwood.operators.skew import salted_join
from ledgerwood.storage.tables import create_small_dataframe

_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, "
    "set_key binary, halves array<long>, parity binary"
)
_DOCUMENT_KEYS = ("doc_id", "text_hash")
_CHUNK_BYTES = 1 << 19
_PAIRS_PER_BATCH = 1 << 13
_FIRST_PARTNERS, _PARTNER_GROWTH = 2, 16
_TILES_PER_POOL = 4


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: `halves` half keys per side, each of `minhashes` minhashes."""

    halves: int = 20
    minhashes: int = 3

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets share no table key (0.00004 at 0.75 by default)."""
        return 1 - (1 - (1 - similarity**self.minhashes) ** self.halves) ** 2


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    banding: Banding = Banding(),
    tile_size: int = 1024,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row with doc_id, text_hash, n_shingles, component_id (the smallest id
    in the connected component) and `kept`, which flags one document per cluster. A lower threshold
    needs a wider `banding`. `tile_size` limits how much of a bucket each task processes and does
    not affect the result.

    A text with fewer than `shingle_words` words is a single shingle. Null texts and texts without
    words never match. Null ids sort last, and ties on id are broken by the lower text hash. Rows
    with the same id and text are treated as one document and get the same result. Other columns
    are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(*document_key_columns(), sanitize_text().alias("text"))
    set_key = F.when(F.col("n_shingles") > 0, F.hex("set_key"))
    sketches = stored(
        map_batches(texts, _sketch, _SKETCH_SCHEMA, shingle_words, banding).withColumn(
            "set_key", set_key
        )
    )
    id_order = (F.asc_nulls_last("doc_id"), "text_hash")
    distinct_sets = deduplicate_by_key(
        sketches.filter("n_shingles > 0"), ["set_key"], *id_order
    )
    nodes = stored(distinct_sets.withColumn("node", F.monotonically_increasing_id()))

    memberships = _find_shared_buckets(nodes, banding, _TILES_PER_POOL * tile_size)
    candidate_nodes = nodes.join(memberships.select("node").distinct(), "node").select(
        "node", *_DOCUMENT_KEYS
    )
    with stored_briefly(
        _build_shingle_sets(docs, candidate_nodes, shingle_words)
    ) as shingle_sets:
        roots = _cluster_candidates(
            memberships, nodes, shingle_sets, min_similarity, tile_size
        )

    is_representative = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (
        F.col("text_hash") == F.col("keeper.text_hash")
    )
    doc_keys = sketches.select("doc_id", "text_hash", "n_shingles", "set_key")
    return salted_join(
        doc_keys, _select_representatives(nodes, roots), "left", "set_key"
    ).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.coalesce("keeper.doc_id", "doc_id").alias("component_id"),
        (F.col("keeper").isNull() | is_representative).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per cluster found by `find_near_duplicates`, preserving all columns."""
    representatives = (
        find_near_duplicates(docs, **options)
        .filter("kept")
        .select("doc_id", "text_hash")
        .distinct()
    )
    docs, representatives, join_keys = with_join_keys(docs, representatives)
    return (
        deduplicate_by_key(docs, join_keys)
        .join(representatives, join_keys, "left_semi")
        .drop(*join_keys)
    )


def _sketch(
    batches: Batches, shingle_words: int, banding: Banding
) -> Iterator[Columns]:
    for batch in arrays.split_batches(batches, "text", _CHUNK_BYTES):
        shingle_sets = ShingleSets.of(batch["text"], shingle_words)
        row_offsets = np.arange(len(batch) + 1)
        half_keys = shingle_sets.half_keys(2 * banding.halves, banding.minhashes).view(
            np.int64
        )
        yield {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_shingles": np.diff(shingle_sets.bounds),
            "set_key": arrays.to_binary_array(
                shingle_sets.fingerprints().ravel(), 2 * row_offsets
            ),
            "halves": pa.LargeListArray.from_arrays(
                half_keys.shape[1] * row_offsets, half_keys.ravel()
            ),
            "parity": arrays.to_binary_array(
                shingle_sets.parities().ravel(), PARITY_WORDS * row_offsets
            ),
        }


def _find_shared_buckets(
    nodes: DataFrame, banding: Banding, max_pool_size: int
) -> DataFrame:
    """Return (bucket, node) rows for table keys shared by multiple shingle sets.

    A half key unique to one set cannot be part of a shared key, so it is dropped before pairing.
    Near-duplicates collide in most tables, so buckets with the same left half key are pooled to
    avoid comparing the same nodes once per right half key. Pooling is skipped when more than
    `max_pool_size` sets share the left half key.
    """
    half_keys = nodes.select("node", F.posexplode("halves").alias("slot", "half"))
    shared_halves = stored(half_keys.groupBy("half").count().filter("count > 1"))
    is_left = F.col("slot") < banding.halves
    halves_by_node = stored(
        salted_join(half_keys, shared_halves, "inner", "half")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(is_left, F.struct("half", "count"))).alias("lefts"),
            F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
        )
    )
    table_key = F.xxhash64("left.half", "right")
    bucket = F.when(F.col("left.count") <= max_pool_size, F.col("left.half")).otherwise(
        table_key
    )
    node_keys = (
        halves_by_node.withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .select(table_key.alias("key"), bucket.alias("bucket"), "node")
    )
    shared_keys = stored(
        node_keys.groupBy("key").count().filter("count > 1").select("key")
    )
    return stored(
        salted_join(node_keys, shared_keys, "inner", "key").drop("key").distinct()
    )


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    docs, nodes, join_keys = with_join_keys(docs.select("doc_id", "text"), nodes)
    texts = (
        deduplicate_by_key(docs, join_keys)
        .join(nodes, join_keys)
        .select("node", sanitize_text().alias("text"))
    )
    return map_batches(texts, _shingle, "node long, members binary", shingle_words)


def _shingle(batches: Batches, shingle_words: int) -> Iterator[Columns]:
    for batch in arrays.split_batches(batches, "text", _CHUNK_BYTES):
        shingle_sets = ShingleSets.of(batch["text"], shingle_words)
        yield {"node": batch["node"], "members": arrays.to_binary_array(*shingle_sets)}


def _cluster_candidates(
    memberships: DataFrame,
    nodes: DataFrame,
    shingle_sets: DataFrame,
    least: Fraction,
    tile_size: int,
) -> DataFrame:
    """Return the connected components of all matching candidate pairs as node-to-root edges."""
    roots = create_small_dataframe(memberships.sparkSession, EDGE_SCHEMA)
    max_candidates = _FIRST_PARTNERS
    labelled = memberships.withColumn("component", F.col("node"))
    while True:
        buckets = stored(_find_unresolved_buckets(labelled, tile_size))
        tiles = _tile_buckets(
            salted_join(labelled, buckets, "inner", "bucket"), nodes, max_candidates
        )
        rank = F.row_number().over(Window.partitionBy("node").orderBy("other"))
        candidates = stored(
            map_batches(tiles, _propose, EDGE_SCHEMA, least, max_candidates + 1)
            .distinct()
            .withColumn("rank", rank)
            .filter(F.col("rank") <= max_candidates + 1)
        )
        edges = stored(
            _verify_candidates(
                candidates.filter(F.col("rank") <= max_candidates), shingle_sets, least
            )
        )
        roots = connected_components(roots.unionByName(edges))
        all_tiles_scanned = buckets.filter(F.col("columns") > max_candidates).isEmpty()
        if (
            all_tiles_scanned
            and candidates.filter(F.col("rank") > max_candidates).isEmpty()
        ):
            return roots
        labelled = stored(with_component(memberships, roots))
        max_candidates *= _PARTNER_GROWTH


def _find_unresolved_buckets(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Find buckets with multiple components. Nodes in the largest (`host`) need not probe."""
    bucket_size = F.sum("count")
    largest_component_size = F.max("count")
    return (
        memberships.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", "count").alias("host"),
            F.ceil((bucket_size - largest_component_size) / tile_size).alias("rows"),
            F.ceil(bucket_size / tile_size).alias("columns"),
        )
        .filter("rows > 0")
    )


def _tile_buckets(
    memberships: DataFrame, nodes: DataFrame, max_candidates: int
) -> DataFrame:
    """Partition buckets into tile grids, hashing probe nodes to rows and all nodes to columns.

    Each iteration generates at most `max_candidates` columns, so a very large bucket of
    near-duplicates is merged into one component before its full grid is materialised.
    """
    node_row, node_column = (
        F.pmod(F.xxhash64("node"), dimension) for dimension in ("rows", "columns")
    )
    is_probe = F.col("component") != F.col("host")

    def build_tile(row: Column, column: Column) -> Column:
        return F.struct(
            F.xxhash64("bucket", row, column).alias("tile"),
            (is_probe & (row == node_row)).alias("asks"),
            (column == node_column).alias("answers"),
        )

    def build_tile_array(
        wanted: Column, length: Column, tile_at: Callable[[Column], Column]
    ) -> Column:
        tiles = F.transform(F.sequence(F.lit(0).cast("long"), length - 1), tile_at)
        return F.when(wanted, tiles).otherwise(F.array())

    probe_tiles = build_tile_array(
        is_probe,
        F.least("columns", F.lit(max_candidates)),
        lambda i: build_tile(node_row, i),
    )
    target_tiles = build_tile_array(
        node_column < max_candidates,
        F.col("rows"),
        lambda i: build_tile(i, node_column),
    )
    target_only_tiles = F.filter(target_tiles, lambda tile: ~tile["asks"])
    return (
        memberships.join(nodes.select("node", "n_shingles", "parity"), "node")
        .select(
            "node",
            "component",
            "n_shingles",
            "parity",
            F.inline(F.concat(probe_tiles, target_only_tiles)),
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )


def _propose(batches: Batches, least: Fraction, wanted: int) -> Iterator[Columns]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        tile_ids = buffer["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        yield from _generate_tile_candidates(buffer[:last_tile_start], least, wanted)
        buffer = buffer[last_tile_start:]
    if buffer is not None:
        yield from _generate_tile_candidates(buffer, least, wanted)


def _generate_tile_candidates(
    tiles: pa.RecordBatch, least: Fraction, wanted: int
) -> Iterator[Columns]:
    """Yield up to `wanted` candidates per probe node, scanning its tile in increasing strides."""
    columns = ("tile", "node", "component", "n_shingles", "asks", "answers")
    tile_ids, node_ids, component_ids, sizes, is_probe, is_target = (
        np.asarray(tiles[name]) for name in columns
    )
    parity = (
        arrays.to_byte_buffer(tiles["parity"])[0]
        .view(np.uint64)
        .reshape(-1, PARITY_WORDS)
    )
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(is_target)
    starts, ends = (
        np.searchsorted(tile_ids[targets], tile_ids, side) for side in ("left", "right")
    )
    match_counts = np.zeros(len(tile_ids), np.int64)
    offset = 0
    while len(probes):
        stride = wanted + 1 + offset
        pair_counts = np.clip(ends[probes] - starts[probes] - offset, 0, stride)
        for chunk in arrays.slice_by_budget(pair_counts, _PAIRS_PER_BATCH):
            left = np.repeat(probes[chunk], pair_counts[chunk])
            right = targets[
                arrays.concat_ranges(starts[probes[chunk]] + offset, pair_counts[chunk])
            ]
            mask = _meets_jaccard_threshold(
                sizes[left] + sizes[right], abs(sizes[left] - sizes[right]), least
            )
            mask &= component_ids[left] != component_ids[right]
            left, right = left[mask], right[mask]
            hamming_distance = np.bitwise_count(parity[left] ^ parity[right]).sum(
                axis=1, dtype=np.int64
            )
            mask = _meets_jaccard_threshold(
                sizes[left] + sizes[right], hamming_distance, least
            )
            left, right = left[mask], right[mask]
            within_limit = (
                match_counts[left] + np.arange(len(left)) - np.searchsorted(left, left)
                < wanted
            )
            np.add.at(match_counts, left, 1)
            if within_limit.any():
                yield {
                    "node": node_ids[left[within_limit]],
                    "other": node_ids[right[within_limit]],
                }
        offset += stride
        probes = probes[
            (match_counts[probes] < wanted) & (starts[probes] + offset < ends[probes])
        ]


def _meets_jaccard_threshold(
    total_sizes: np.ndarray, diff_sizes: np.ndarray, least: Fraction
) -> np.ndarray:
    """Check Jaccard similarity >= `least` from summed set sizes and symmetric difference sizes."""
    return (total_sizes - diff_sizes) * least.denominator >= (
        total_sizes + diff_sizes
    ) * least.numerator


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, least: Fraction
) -> DataFrame:
    pairs = stored(
        candidates.select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        ).distinct()
    )
    with_other_set = salted_join(
        pairs, shingle_sets.toDF("other", "others"), "inner", "other"
    )
    with_both_sets = with_other_set.join(shingle_sets, "node")
    return map_batches(with_both_sets, _confirm, EDGE_SCHEMA, least)


def _confirm(batches: Batches, least: Fraction) -> Iterator[Columns]:
    for batch in batches:
        total_sizes, overlap = np.zeros((2, len(batch)), np.int64)
        for row, pair in enumerate(zip(batch["members"], batch["others"], strict=True)):
            left, right = (np.frombuffer(side.as_buffer(), np.uint64) for side in pair)
            total_sizes[row] = len(left) + len(right)
            overlap[row] = len(np.intersect1d(left, right, assume_unique=True))
        edges = batch.select(["node", "other"]).filter(
            _meets_jaccard_threshold(total_sizes, total_sizes - 2 * overlap, least)
        )
        yield {"node": edges["node"], "other": edges["other"]}


def _select_representatives(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each set_key to the representative document of its component."""
    members = stored(
        with_component(nodes.select("node", "set_key", "doc_id", "text_hash"), roots)
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    representatives = stored(
        members.groupBy("component").agg(F.min(sort_key).alias("keeper"))
    )
    return salted_join(members, representatives, "inner", "component").select(
        "set_key", "keeper"
    )
