import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerwood.llm.components import connected_components
from ledgerwood.llm.minhash_dedup import Banding, find_near_duplicates
from ledgerwood.llm.shingles import ShingleSets
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    reference_connected_components,
    table,
)
from tests.support import sort_rows, collect_sorted


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force(docs):
    sets = {doc_id: shingles(text) for doc_id, text in docs}
    edges = [
        (left, right)
        for left, right in combinations(sets, 2)
        if sets[left]
        and 4 * len(sets[left] & sets[right]) >= 3 * len(sets[left] | sets[right])
    ]
    roots = reference_connected_components(sets, edges)
    return [
        (doc_id, len(sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in docs
    ]


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_components_match_brute_force_with_chains_ties_and_large_buckets(spark):
    words = random_text(1, 200).split()
    docs = [
        *(
            (20 - step, " ".join(words[10 * step : 10 * step + 100]))
            for step in range(8)
        ),
        (30, random_text(2, 44)),
        (31, random_text(2, 34)),
        (32, random_text(3, 44)),
        (33, random_text(3, 33)),
        (40, "Three little WORDS"),
        (41, "three\tlittle\nwords"),
        (42, "É"),
        (43, "é"),
        (50, random_text(4, 60_000)),
        (51, apply_random_edits(random_text(4, 60_000), 500, 0)),
        (52, apply_random_edits(random_text(4, 60_000), 2500, 1)),
        *(
            (100 + i, apply_random_edits(random_text(5, 120), 1 + i % 5, i))
            for i in range(90)
        ),
        *(
            (300 + i, f"{random_text(6, 60)} {random_text(100 + i, 15)}")
            for i in range(40)
        ),
    ]
    unambiguous_docs = [doc for doc in EDGE_CASE_DOCUMENTS if doc[0] not in (None, 905)]
    expected = (
        brute_force(docs + unambiguous_docs)
        + [(None, 1, None, True)]
        + [(905, 2, 905, True)] * 2
    )
    result_df = find_near_duplicates(
        documents(spark, docs + EDGE_CASE_DOCUMENTS), tile_size=8
    )
    assert collect_sorted(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == sort_rows(expected)


def test_half_key_collision_rate_follows_jaccard_similarity():
    texts = [
        random_text(seed, num_words) for seed in range(500) for num_words in (44, 34)
    ]
    half_keys = ShingleSets.of(pa.array(texts), 5).half_keys(40, 3)
    collisions = half_keys[0::2] == half_keys[1::2]
    assert collisions.mean() == pytest.approx(0.75**3, abs=0.015)
    assert collisions.sum(axis=1).var() == pytest.approx(
        40 * 0.75**3 * (1 - 0.75**3), rel=0.25
    )
    assert Banding().miss_chance(0.75) < 1e-4


def test_parity_hamming_distance_is_lower_bound_on_symmetric_difference():
    texts = [
        random_text(0, 2000),
        *(
            apply_random_edits(random_text(0, 2000), num_edits, num_edits)
            for num_edits in range(0, 400, 9)
        ),
    ]
    parity = ShingleSets.of(pa.array(texts), 5).parities()
    lower_bounds = np.bitwise_count(parity ^ parity[0]).sum(axis=1)
    assert all(
        lower_bounds <= [len(shingles(text) ^ shingles(texts[0])) for text in texts]
    )


def test_connected_components_when_graph_exceeds_single_task_limit(spark, as_if_huge):
    nodes = random.Random(0).sample(range(1000), 150)
    edges = [
        *zip(nodes[:60], nodes[1:61], strict=True),
        *((1000, node) for node in nodes[70:140]),
    ]
    edges += [(nodes[141], nodes[142])] * 30 + [(nodes[143], nodes[143])]
    edges_df = table(spark, "one long, other long", edges).selectExpr(
        "one AS node", "other"
    )
    roots = reference_connected_components([*nodes, 1000], edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert collect_sorted(connected_components(edges_df)) == sort_rows(expected)
