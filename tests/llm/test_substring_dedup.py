import os
import random
import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwood.llm import arrays, substring_dedup
from ledgerwood.llm.substring_dedup import remove_duplicate_substrings
from ledgerwood.llm.suffix_array import compute_lcp_array, merge_runs, suffix_array
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.support import sort_rows, collect_sorted

BYTE_ALPHABET = st.sampled_from(b"\x00a\xff")


def brute_force(docs, min_length):
    seen, results = set(), {}
    for doc in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        data = (doc[1] or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        deduped = bytes(
            byte for byte, is_removed in zip(data, mask, strict=True) if not is_removed
        )
        results[doc] = (
            doc[0],
            len(data),
            [match.span() for match in re.finditer(b"x+", mask)],
            deduped,
        )
    return sort_rows(results[doc] for doc in docs)


def assert_equals_brute_force(spark, docs, min_length, **limits):
    result_df = remove_duplicate_substrings(
        documents(spark, docs), min_length, **limits
    )
    assert collect_sorted(
        result_df, "doc_id", "n_bytes", "spans", "kept"
    ) == brute_force(docs, min_length)


@settings(deadline=None)
@given(
    st.lists(BYTE_ALPHABET, max_size=60).map(bytes),
    st.integers(1, 8),
    st.integers(1, 100),
)
def test_suffix_and_lcp_arrays_match_naive_sort(chunk, repeats, limit):
    data = chunk * repeats
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text)
    suffixes = [data[start:] for start in order]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    lcps = [
        os.path.commonprefix(pair)
        for pair in zip([b"", *suffixes], suffixes, strict=False)
    ]
    assert compute_lcp_array(text, order, limit).tolist() == [
        len(lcp[:limit]) for lcp in lcps
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.booleans(), st.sets(st.tuples(BYTE_ALPHABET, BYTE_ALPHABET), min_size=1)
        )
    )
)
def test_merge_runs_flags_duplicates_of_earlier_runs_in_same_group(runs):
    runs = [(True, {(0, 0)}), *runs]
    expected, seen = [], set()
    for starts_group, strings in runs:
        seen = set() if starts_group else seen
        expected += [string in seen for string in sorted(strings)]
        seen |= strings
    is_duplicate, last_group = merge_runs(
        np.array(
            [string for _, strings in runs for string in sorted(strings)], np.uint8
        ),
        arrays.lengths_to_segment_ids([len(strings) for _, strings in runs]),
        np.array([starts_group for starts_group, _ in runs]),
    )
    assert is_duplicate.tolist() == expected
    assert list(map(tuple, last_group)) == sorted(seen)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(BYTE_ALPHABET, max_size=40).map(bytes), min_size=3, max_size=3),
    st.lists(st.integers(0, 2), max_size=12),
    st.integers(1, 45),
    st.integers(1, 3),
)
def test_depth_limited_suffix_array_gives_lcp_at_selected_ranks(
    chunks, indices, limit, stride
):
    data = b"".join(chunks[index] for index in indices)
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text, limit)
    prefixes = [data[start : start + limit] for start in order]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *prefixes], prefixes, strict=False)
    ]
    ranks = np.arange(0, len(data), stride)
    assert (
        compute_lcp_array(text, order, limit, ranks).tolist() == lcp_lengths[::stride]
    )


def test_identical_runs_are_flagged_as_duplicates_without_merging(monkeypatch):
    monkeypatch.setattr(substring_dedup, "merge_runs", Mock(wraps=merge_runs))
    base_run = {
        "text_hash": 0,
        "start": 0,
        "windows": 3,
        "anchor": 1,
        "part": 0,
        "sorted": b"\0\1\2",
    }
    texts = [b"abcdefghij"] * 50 + [b"bcdefghijk"]
    rows = [
        base_run | {"id_order": doc_id, "text": text}
        for doc_id, text in enumerate(texts)
    ]
    batches = substring_dedup._merge_shards([pa.RecordBatch.from_pylist(rows)], 8)
    duplicates = [row for batch in batches for row in pa.table(batch).to_pylist()]
    assert [(row["id_order"], row["start"], row["windows"]) for row in duplicates] == [
        *((doc_id, 0, 3) for doc_id in range(1, 50)),
        (50, 0, 2),
    ]
    assert [
        len(call.args[0]) for call in substring_dedup.merge_runs.call_args_list
    ] == [6]


def test_removes_duplicates_of_at_least_100_bytes_and_keeps_first_occurrence(spark):
    passage = random_text(1, 60)
    letters = "".join(random.Random(0).choices("abcdefgh", k=300))
    docs = [
        (7, f"{random_text(2, 30)} {passage} {random_text(3, 30)} {passage}"),
        (3, passage),
        (3, passage),
        (None, passage + " and a tail"),
        (10, letters),
        (11, f"<{letters[:99]}>{letters[150:250]}|"),
        (12, letters[:60]),
        (13, letters[60:120]),
        (14, "z" * 5000),
        (15, "é" + letters[::-1]),
        (16, "ũ" + letters[::-1]),
        (17, f"{random_text(4, 90_000)} {passage} {random_text(4, 90_000)}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert_equals_brute_force(spark, docs, 100)


def test_matches_brute_force_with_small_shards_and_split_anchors(spark, as_if_huge):
    rng = random.Random(1)
    docs = [(doc_id, "".join(rng.choices("ab", k=600))) for doc_id in range(300)]
    docs += [
        (doc_id, f"{random_text(doc_id, 3)} a line that all have")
        for doc_id in range(300, 450)
    ]
    assert_equals_brute_force(spark, docs, 20, shard_bytes=2000, runs_per_task=500)
