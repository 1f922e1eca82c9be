"""Exact substring deduplication with suffix arrays, keeping the first occurrence in the corpus.

A window is a substring of `min_bytes` bytes, and its anchor (minimizer) is the minimum hash of its
byte n-grams. Equal windows have equal anchors, so anchors identify the candidates to compare.
Matches are always verified byte for byte.

1. Count anchors across the corpus. Text whose anchors occur only once can't be a duplicate.
2. Shard the remaining text. Each shard's suffix and longest common prefix (LCP) arrays identify its
   local duplicates. First occurrences are emitted as sorted runs, one per anchor and position.
3. Merge each anchor's runs across shards by binary search, earliest first. To handle skew, the
   windows of a hot anchor are hash-partitioned across several tasks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwood.llm import arrays
from ledgerwood.llm.documents import (
    deduplicate_by_key,
    id_order,
    document_key_columns,
    merge_spans,
)
from ledgerwood.llm.execution import (
    Batches,
    Columns,
    map_batches,
    stored,
    stored_briefly,
)
from ledgerwood.llm.suffix_array import (
    MAX_BYTES,
    compute_lcp_array,
    merge_runs,
    stable_argsort,
    suffix_array,
)
from ledgerwood.operators.skew import salted_join

_DOCUMENT = ["id_order", "text_hash"]
_WINDOWS = "id_order long, text_hash long, start int, windows int"
_RUN = f"{_WINDOWS}, anchor long, part int, text binary, sorted binary"
# A window's offset within its segment must fit in one byte.
_MAX_STRETCH = 256
_HASHED_AT_ONCE = 1 << 17
_MERGED_AT_ONCE = 1 << 15


class _Segments(NamedTuple):
    """Segments of consecutive windows that share an anchor, in corpus order."""

    id_order: np.ndarray
    text_hash: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    parts: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 1 << 19,
    runs_per_task: int = 2048,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also starts earlier.

    Earlier means a smaller doc_id, or a smaller offset in the same document. Matches never cross
    documents, may overlap, and are evaluated on the original input. Each input row yields doc_id,
    text_hash, n_bytes, `spans` (the maximal half-open UTF-8 byte ranges removed) and `kept` (the
    remaining bytes). A removal may split a character, so `kept` is binary. `shard_bytes` and
    `runs_per_task` limit per-task memory and don't affect the result.

    Null text is treated as empty. Null ids sort last, and texts sharing an id are ordered by hash.
    Rows with the same id and text count as one document and get the same result. Other columns are
    ignored, and empty input produces empty output.
    """
    if not 8 <= min_bytes <= MAX_BYTES - _MAX_STRETCH or shard_bytes > MAX_BYTES:
        raise ValueError(
            f"need at least 8 bytes in a match and at most {MAX_BYTES} in a shard"
        )
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    keyed_docs = docs.select(
        *document_key_columns(), id_order().alias("id_order"), text_bytes.alias("text")
    )
    texts = keyed_docs.drop("doc_id").filter(F.length("text") >= min_bytes)

    candidates = (
        deduplicate_by_key(texts, _DOCUMENT)
        .join(_find_candidate_segments(texts, min_bytes, runs_per_task), _DOCUMENT)
        .withColumn("text", _extract_segment_bytes(min_bytes))
    )
    with stored_briefly(candidates) as materialized_candidates:
        sorted_candidates = materialized_candidates.sortWithinPartitions(*_DOCUMENT)
        runs = (
            map_batches(sorted_candidates, _search_shards, _RUN, min_bytes, shard_bytes)
            .repartition("anchor", "part")
            .sortWithinPartitions("anchor", "part", *_DOCUMENT, "start")
        )
        duplicates = map_batches(runs, _merge_shards, _WINDOWS, min_bytes)
        duplicate_spans = duplicates.withColumn(
            "end", F.col("start") + F.col("windows") + (min_bytes - 1)
        )
        removed_spans = stored(
            merge_spans(duplicate_spans, _DOCUMENT)
            .groupBy(*_DOCUMENT)
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
        )
    return keyed_docs.join(removed_spans, _DOCUMENT, "left").select(
        "doc_id",
        "text_hash",
        F.length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.when(F.col("spans").isNull(), F.col("text"))
        .otherwise(_extract_retained_bytes())
        .alias("kept"),
    )


def _extract_retained_bytes() -> Column:
    starts = F.concat(F.array(F.lit(0)), "spans.end")
    ends = F.concat("spans.start", F.array(F.length("text")))
    return _concat_byte_ranges(starts, ends)


def _extract_segment_bytes(length: int) -> Column:
    """Concatenate the segments' bytes. Adjacent segments share their overlapping bytes."""
    starts = F.col("stretches.start")
    ends = F.transform("stretches", lambda segment: segment.start + segment.windows)
    # Each substring call copies the whole text, so extract adjacent segments as a single range.
    merged_starts, merged_ends = (
        F.sort_array(F.array_except(*pair)) for pair in ((starts, ends), (ends, starts))
    )
    return _concat_byte_ranges(
        merged_starts, F.transform(merged_ends, lambda end: end + length - 1)
    )


def _concat_byte_ranges(starts: Column, ends: Column) -> Column:
    substrings = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring("text", start + 1, end - start).cast("string"),
    )
    return F.concat_ws("", substrings).cast("binary")


def _find_candidate_segments(
    texts: DataFrame, length: int, runs_per_task: int
) -> DataFrame:
    """Return each document's segments with a repeated anchor, and each anchor's partition count."""
    schema = f"{_WINDOWS}, anchor long, sightings int"
    with stored_briefly(map_batches(texts, _find_anchors, schema, length)) as anchors:
        repeated_anchors = stored(
            anchors.groupBy("anchor")
            .agg(F.sum("sightings").alias("sightings"))
            .filter("sightings > 1")
            .select(
                "anchor",
                F.ceil(F.col("sightings") / runs_per_task).cast("int").alias("parts"),
            )
        )
        segment = F.struct("start", "windows", "anchor", "parts")
        return stored(
            salted_join(anchors.drop("sightings"), repeated_anchors, "inner", "anchor")
            .repartition(*_DOCUMENT)
            .groupBy(*_DOCUMENT)
            .agg(F.sort_array(F.collect_set(segment)).alias("stretches"))
        )


def _find_anchors(batches: Batches, length: int) -> Iterator[Columns]:
    for batch in arrays.split_batches(batches, "text", _HASHED_AT_ONCE):
        data, offsets = arrays.to_byte_buffer(batch["text"])
        anchors, starts_with_anchor = _compute_window_anchors(data, length)
        ends = offsets[1:] - length + 1
        is_boundary = np.append(arrays.is_run_start(anchors), True)
        is_boundary[offsets[:-1]] = is_boundary[ends] = True
        boundaries = np.flatnonzero(is_boundary)
        doc_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        # If a window starts with its anchor and the next window shares it, the anchor occurs twice.
        occurrences = np.ones(len(doc_idx), np.int32)
        occurrences[
            np.searchsorted(
                boundaries,
                np.flatnonzero(starts_with_anchor & ~is_boundary[1:]),
                "right",
            )
            - 1
        ] = 2
        n_chunks = -(-np.diff(boundaries) // _MAX_STRETCH) * (
            boundaries[:-1] < ends[doc_idx]
        )
        segment_ids = arrays.lengths_to_segment_ids(n_chunks)
        starts = boundaries[segment_ids] + _MAX_STRETCH * arrays.concat_ranges(
            0, n_chunks
        )
        doc_idx = doc_idx[segment_ids]
        yield {
            "id_order": batch["id_order"].take(doc_idx),
            "text_hash": batch["text_hash"].take(doc_idx),
            "start": starts - offsets[doc_idx],
            "windows": np.minimum(boundaries[segment_ids + 1] - starts, _MAX_STRETCH),
            "anchor": anchors[starts],
            "sightings": occurrences[segment_ids],
        }


def _compute_window_anchors(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether the window starts with it."""
    hashes = arrays.splitmix64(arrays.sliding_uint64(data)[:-8])
    width = 8
    while 6 * width <= length:
        hashes = (
            hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + width) + hashes[width:]
        )
        width *= 2
    hashes = hashes.view(np.int64)
    rolling_min = hashes
    while (remaining := len(rolling_min) - (len(data) - length + 1)) > 0:
        step = min(remaining, len(hashes) - len(rolling_min) + 1)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
    return rolling_min, rolling_min == hashes[: len(rolling_min)]


def _search_shards(
    batches: Batches, length: int, shard_bytes: int
) -> Iterator[Columns]:
    for batch in batches:
        doc_idx = arrays.lengths_to_segment_ids(
            pc.list_value_length(batch["stretches"]).to_numpy()
        )
        segments = _Segments(
            *(batch[name].to_numpy()[doc_idx] for name in _DOCUMENT),
            *(field.to_numpy() for field in batch["stretches"].flatten().flatten()),
        )
        is_adjacent = segments.start[1:] == (segments.start + segments.windows)[:-1]
        is_continued = np.append(is_adjacent & (doc_idx[1:] == doc_idx[:-1]), False)
        sizes = segments.windows + (length - 1) * ~is_continued
        data = arrays.to_byte_buffer(batch["text"])[0]
        offsets = arrays.lengths_to_offsets(sizes)
        for shard_slice in arrays.slice_by_budget(sizes, shard_bytes - length):
            shard = _Segments(*(column[shard_slice] for column in segments))
            starts = offsets[shard_slice]
            text = data[starts[0] : starts[-1] + shard.windows[-1] + length - 1]
            yield from _search_shard(text, starts - starts[0], shard, length)


def _search_shard(
    text: np.ndarray, segment_starts: np.ndarray, segments: _Segments, length: int
) -> Iterator[Columns]:
    """Yield a shard's local duplicates as rows with null text, followed by its sorted runs."""
    segment_by_pos = np.full(len(text), -1, np.int32)
    segment_by_pos[arrays.concat_ranges(segment_starts, segments.windows)] = (
        arrays.lengths_to_segment_ids(segments.windows)
    )
    first_positions = _find_first_occurrences(
        text, segment_by_pos, segments.anchor, length
    )

    is_duplicate = segment_by_pos >= 0
    is_duplicate[first_positions] = False
    starts, n_windows, _ = arrays.find_word_spans(
        is_duplicate, np.array([0, len(text)])
    )
    segment_ids = segment_by_pos[starts]
    yield {
        "id_order": segments.id_order[segment_ids],
        "text_hash": segments.text_hash[segment_ids],
        "start": segments.start[segment_ids] + starts - segment_starts[segment_ids],
        "windows": n_windows,
        "anchor": segments.id_order[segment_ids] ^ segments.text_hash[segment_ids],
        "part": starts,
        "text": pa.nulls(len(starts)),
        "sorted": pa.nulls(len(starts)),
    }

    segment_ids = segment_by_pos[first_positions].astype(np.int64)
    partition_ids = np.zeros(len(first_positions), np.int64)
    skewed_idx = np.flatnonzero(segments.parts[segment_ids] > 1)
    for chunk in np.array_split(skewed_idx, len(skewed_idx) // _MERGED_AT_ONCE + 1):
        hashes = arrays.hash_segments(
            text, first_positions[chunk], np.full(len(chunk), length)
        )
        partition_ids[chunk] = (
            hashes.view(np.int64) % segments.parts[segment_ids[chunk]]
        )
    order = stable_argsort(segment_ids, partition_ids)
    first_positions, segment_ids, partition_ids = (
        first_positions[order],
        segment_ids[order],
        partition_ids[order],
    )
    window_offsets = (first_positions - segment_starts[segment_ids]).astype(np.uint8)
    run_starts = np.flatnonzero(arrays.is_run_start(segment_ids, partition_ids))
    segment_ids = segment_ids[run_starts]
    text_bytes = text.tobytes()
    segment_ends = segment_starts + segments.windows + length - 1
    texts = [
        text_bytes[start:end]
        for start, end in zip(
            segment_starts.tolist(), segment_ends.tolist(), strict=True
        )
    ]
    yield {name: column[segment_ids] for name, column in segments._asdict().items()} | {
        "part": partition_ids[run_starts],
        "text": pa.array(texts, pa.large_binary()).take(segment_ids),
        "sorted": arrays.to_binary_array(
            window_offsets, np.append(run_starts, len(window_offsets))
        ),
    }


def _find_first_occurrences(
    text: np.ndarray, segment_by_pos: np.ndarray, anchors: np.ndarray, length: int
) -> np.ndarray:
    """Return the first position of each distinct window in a shard, sorted by window bytes."""
    suffixes = suffix_array(text, length)
    segment_ids = segment_by_pos.take(suffixes)
    ranks = np.flatnonzero(segment_ids >= 0)
    is_group_start = arrays.is_run_start(anchors.take(segment_ids.take(ranks)))
    # Adjacent windows can only match if their anchors do. Verify with the minimum LCP between them.
    candidates = np.flatnonzero(~is_group_start)
    gaps = ranks[candidates] - ranks[candidates - 1]
    lcp = compute_lcp_array(
        text, suffixes, length, arrays.concat_ranges(ranks[candidates - 1] + 1, gaps)
    )
    is_group_start[candidates] = (
        np.minimum.reduceat(lcp, arrays.lengths_to_offsets(gaps)[:-1]) < length
    )
    return np.minimum.reduceat(suffixes.take(ranks), np.flatnonzero(is_group_start))


def _merge_shards(batches: Batches, length: int) -> Iterator[Columns]:
    """Pass through shard-local duplicates and merge sorted runs to find cross-shard duplicates."""
    last_group, merged = None, None
    for batch in batches:
        local_duplicates = batch.filter(batch["text"].is_null())
        yield {name: local_duplicates[name] for name in local_duplicates.column_names}
        if len(local_duplicates) == len(batch):
            continue
        duplicate_runs, runs_to_merge = _split_duplicate_runs(batch.drop_null())
        yield {name: duplicate_runs[name] for name in duplicate_runs.column_names}
        for runs in arrays.split_batches([runs_to_merge], "sorted", _MERGED_AT_ONCE):
            data, text_offsets = arrays.to_byte_buffer(runs["text"])
            window_offsets, run_offsets = arrays.to_byte_buffer(runs["sorted"])
            run_ids = arrays.lengths_to_segment_ids(np.diff(run_offsets))
            strings = sliding_window_view(data, length)[
                text_offsets[run_ids] + window_offsets
            ]
            anchors = runs["anchor"].to_numpy()
            partition_ids = runs["part"].to_numpy()
            is_group_start = arrays.is_run_start(anchors, partition_ids)
            merge_run_ids = run_ids
            if (anchors[0], partition_ids[0]) == last_group:
                strings = np.concatenate((merged, strings))
                merge_run_ids = np.append(np.zeros(len(merged), np.int64), run_ids + 1)
                is_group_start = np.append([True, False], is_group_start[1:])
            seen_earlier, merged = merge_runs(strings, merge_run_ids, is_group_start)
            last_group = (anchors[-1], partition_ids[-1])

            is_duplicate = np.zeros(len(data), bool)
            is_duplicate[text_offsets[run_ids] + window_offsets] = seen_earlier[
                -len(run_ids) :
            ]
            starts, n_windows, spans_per_run = arrays.find_word_spans(
                is_duplicate, text_offsets
            )
            run_ids = arrays.lengths_to_segment_ids(spans_per_run)
            yield {name: runs[name].take(run_ids) for name in _DOCUMENT} | {
                "start": runs["start"].to_numpy()[run_ids]
                + starts
                - text_offsets[run_ids],
                "windows": n_windows,
            }


def _split_duplicate_runs(
    runs: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split runs into exact duplicates of an earlier run in their group, and runs left to merge.

    An exact duplicate adds no new windows. If only one run remains in a group, it skips the merge
    unless the group could extend into the previous or next batch.
    """
    group_ids = np.cumsum(
        arrays.is_run_start(runs["anchor"].to_numpy(), runs["part"].to_numpy())
    )
    text_ids = runs["text"].dictionary_encode().indices.to_numpy()
    is_first = np.zeros(len(runs), bool)
    is_first[np.unique(group_ids << 32 | text_ids, return_index=True)[1]] = True
    needs_merge = np.bincount(group_ids[is_first]) > 1
    needs_merge[group_ids[[0, -1]]] = True
    return runs.filter(~is_first), runs.filter(is_first & needs_merge[group_ids])
