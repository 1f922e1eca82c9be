"""Suffix arrays, longest common prefix (LCP) arrays and sorted-run merging for a shard of bytes."""

import numpy as np

from ledgerwood.llm import arrays

# Two ranks and a position are packed into one 64-bit sort key.
_INDEX_BITS = 21
MAX_BYTES = (1 << _INDEX_BITS) - 1
_LANE_LENGTH = 64
_MIN_LANES = 2048


def suffix_array(text: np.ndarray, max_depth: int = MAX_BYTES) -> np.ndarray:
    """Build the suffix array of `text` using Larsson-Sadakane prefix doubling.

    Suffixes that share their first `depth` bytes form a group. Sorting a group by the rank of the
    suffix `depth` bytes ahead doubles the depth. Singleton groups are skipped in later rounds.
    Suffixes that share their first `max_depth` bytes are adjacent, in unspecified order.
    """
    size = len(text)
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    # Compact the alphabet to the bytes present so that more symbols fit in the initial key.
    alphabet = np.cumsum(np.bincount(text, minlength=256) > 0, dtype=np.uint16)
    symbol_bits = max(int(alphabet[-1]).bit_length(), 1)
    depth = 2 * _INDEX_BITS // symbol_bits
    symbols = np.append(alphabet.take(text), np.zeros(depth, np.uint16))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + size]
    suffixes = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = starts = np.arange(size)
    while len(slots):
        keys <<= _INDEX_BITS
        keys |= starts
        keys.sort()
        suffixes[slots] = starts = keys & MAX_BYTES
        if depth >= max_depth:
            break
        keys >>= _INDEX_BITS
        is_group_start = arrays.is_run_start(keys)
        ranks[starts] = active_ranks = np.maximum.accumulate(
            (slots.astype(np.int32) + 1) * is_group_start
        )
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots, starts, active_ranks = (
            arr.take(unsorted, mode="clip") for arr in (slots, starts, active_ranks)
        )
        keys = np.left_shift(active_ranks, _INDEX_BITS, dtype=np.int64)
        keys |= ranks[min(depth, size) :].take(starts, mode="clip")
        depth *= 2
    return suffixes


def compute_lcp_array(
    text: np.ndarray,
    suffixes: np.ndarray,
    max_depth: int,
    ranks: np.ndarray | None = None,
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffixes`, capped at `max_depth`.

    As in Kasai's algorithm, suffixes are visited in text order, and each comparison resumes from
    the previous LCP minus the distance advanced. The work is vectorized across lanes of the text.
    If `ranks` is given, only those entries of the suffix array are visited. The array only needs
    to be sorted on the first `max_depth` bytes.
    """
    size = len(text)
    ranks = np.arange(size) if ranks is None else ranks
    text_order = stable_argsort(suffixes[ranks])
    starts = suffixes[ranks[text_order]]
    predecessors = np.append(size, suffixes)[ranks[text_order]]
    gaps = np.diff(starts, prepend=0)
    alignment_changed = gaps != np.diff(predecessors, prepend=0)
    words = arrays.sliding_uint64(text)
    lcp = np.zeros(len(ranks), np.int64)
    lane_length = min(_LANE_LENGTH, max(len(ranks) // _MIN_LANES, 2))
    lane_lcp = np.zeros(len(ranks) // lane_length + 1, np.int64)
    for step in range(lane_length):
        current = starts[step::lane_length].copy()
        previous = predecessors[step::lane_length].copy()
        max_lcp = np.minimum(max_depth, size - np.maximum(current, previous))
        lane_lcp = lane_lcp[: len(current)]
        # Ties at max_depth are unordered, so their LCP carries over only at the same alignment.
        lane_lcp[(lane_lcp == max_depth) & alignment_changed[step::lane_length]] = 0
        lane_lcp = np.clip(lane_lcp - gaps[step::lane_length], 0, max_lcp)
        active = np.flatnonzero(lane_lcp < max_lcp)
        while len(active):
            match_lengths = lane_lcp[active]
            diff_bits = (
                words[current[active] + match_lengths]
                ^ words[previous[active] + match_lengths]
            )
            equal_bytes = np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
            lane_lcp[active] = match_lengths = np.minimum(
                match_lengths + equal_bytes, max_lcp[active]
            )
            active = active[(equal_bytes == 8) & (match_lengths < max_lcp[active])]
        lcp[text_order[step::lane_length]] = lane_lcp
    return lcp


def stable_argsort(primary: np.ndarray, secondary: np.ndarray | int = 0) -> np.ndarray:
    """Return the indices that stably sort a shard's items by two non-negative integer keys."""
    if (
        max(len(primary), np.max(primary, initial=0), np.max(secondary, initial=0))
        > MAX_BYTES
    ):
        return np.lexsort(np.broadcast_arrays(secondary, primary))
    # Sorting packed keys is several times faster than an argsort.
    keys = (primary << _INDEX_BITS | secondary) << _INDEX_BITS | np.arange(len(primary))
    keys.sort()
    return keys & MAX_BYTES


def merge_runs(
    strings: np.ndarray, run: np.ndarray, opens_group: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each group's runs pairwise, inserting the later run's strings by binary search.

    `strings` has one row of bytes per string, sorted and distinct within each `run`. Return a mask
    of the strings found in an earlier run of their group, and the last group as one sorted run.
    """
    group_starts = np.flatnonzero(opens_group)
    group_ids = np.cumsum(opens_group) - 1
    first_run = group_starts[group_ids]
    runs_in_group = np.diff(group_starts, append=len(group_ids))[group_ids]
    is_duplicate = np.zeros(len(strings), bool)
    row_idx = np.arange(len(strings))
    # Prefix each string with its run pair's id so that one search covers all pairs.
    keys = np.empty((len(strings), 4 + strings.shape[1]), np.uint8)
    keys[:, 4:] = strings
    for level in range(int(runs_in_group.max() - 1).bit_length()):
        base_run = first_run[run[row_idx]]
        pair_ids, is_later = np.divmod((run[row_idx] - base_run) >> level, 2)
        keys[:, :4] = (base_run + pair_ids).astype(">u4").view(np.uint8).reshape(-1, 4)
        packed_keys = keys.view(f"S{keys.shape[1]}").ravel()
        earlier = np.flatnonzero(is_later == 0)
        later = np.flatnonzero(is_later)
        earlier_keys = packed_keys[earlier]
        later_keys = packed_keys[later]
        insert_idx = np.searchsorted(earlier_keys, later_keys)
        found = earlier_keys.take(insert_idx, mode="clip") == later_keys
        is_duplicate[row_idx[later[found]]] = True
        merged = np.insert(earlier, insert_idx[~found], later[~found])
        is_active = (runs_in_group > 2 << level) | (group_ids == group_ids[-1])
        merged = merged[is_active[run[row_idx[merged]]]]
        keys, row_idx = keys[merged], row_idx[merged]
    return is_duplicate, keys[group_ids[run[row_idx]] == group_ids[-1], 4:]
