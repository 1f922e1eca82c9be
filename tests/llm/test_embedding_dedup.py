import math
from collections import Counter
from itertools import combinations

import numpy as np

from ledgerwood.llm.embedding_dedup import (
    find_candidate_intervals,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import reference_connected_components, table
from tests.support import sort_rows, collect_sorted


def vectors(spark, rows):
    return table(spark, "vec_id long, embedding array<double>, label int", rows)


def test_degrees_and_components_match_brute_force_across_blocks(spark):
    rng = np.random.default_rng(0)
    points = [*rng.normal(size=(300, 4)), *(1 + rng.normal(0, 0.02, (150, 4)))]
    points += points[:20]
    rows = [(1000 - i, point.tolist(), i % 2) for i, point in enumerate(points)]
    edges = [
        (left[0], right[0])
        for left, right in combinations(rows, 2)
        if left[2] == right[2]
        and math.sumprod(left[1], right[1])
        >= 0.98 * math.hypot(*left[1]) * math.hypot(*right[1])
    ]
    degree = Counter(vec_id for edge in edges for vec_id in edge)
    roots = reference_connected_components((row[0] for row in rows), edges)
    result_df = find_near_duplicate_vectors(
        vectors(spark, rows), grid_dimensions=3, block_size=10
    )
    expected = [
        (vec_id, degree[vec_id], root, vec_id == root) for vec_id, root in roots.items()
    ]
    assert collect_sorted(result_df) == sort_rows(expected)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(12, [1.0, 1.0], None), (13, [1.0, 1.0], None), (14, [1.0, 1.0, 0.0], 1)]
    unmatched = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(20, [1e300, 1e300], 1), (21, [1e-300, 1e-300], 1), (None, [2.0, 2.0], 1)]
    rows += [(22, [1.0, 1.0], 1)] * 2
    matched = [(vec_id, 4, 20, vec_id == 20) for vec_id in (20, 21, 22, 22, None)]
    assert collect_sorted(
        find_near_duplicate_vectors(vectors(spark, rows))
    ) == sort_rows(unmatched + matched)


def test_prunes_distant_intervals_without_missing_close_pairs():
    points = np.random.default_rng(0).uniform(0, 10, (1000, 2))
    points = points[np.lexsort(np.floor(points / 0.5).T[::-1])]
    pair_counts = np.zeros((len(points), len(points)), int)
    for left, right in find_candidate_intervals(points, points, 0.5, leaf=16):
        pair_counts[left, right] += 1
    is_close = np.triu(np.linalg.norm(points[:, None] - points, axis=2) <= 0.5)
    assert (pair_counts[is_close] == 1).all() and pair_counts.mean() < 0.1
