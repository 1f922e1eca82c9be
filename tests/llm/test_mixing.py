import random
from collections import Counter

import numpy as np
import pytest

from ledgerwood.llm.mixing import mix, pivotal_sample, plan_mix
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
)
from tests.support import collect_sorted

SOURCE_COUNTS = {"B": 10, "a": 300, "é": 60, None: 30}
SOURCES = [source for source, count in SOURCE_COUNTS.items() for _ in range(count)]
DOCS = [
    (doc_id, random_text(doc_id, 5 + doc_id % 2 * 10), source)
    for doc_id, source in enumerate(SOURCES)
]


def test_pivotal_sampling_preserves_sum_and_expected_values():
    capacities = [10, 1, 4, 7, 3]
    masses = [3.0, 0.9, 2.0, 7.0, 0.3]
    rng = random.Random(0)
    samples = np.array(
        [
            pivotal_sample(masses, capacities, [rng.random() for _ in masses])
            for _ in range(20_000)
        ]
    )
    assert samples.sum(axis=1) == pytest.approx(sum(masses))
    assert ((samples > 0) & (samples < capacities)).sum(axis=1).max() == 1
    assert samples.mean(axis=0) == pytest.approx(masses, abs=0.06)


def test_sources_meet_redistributed_targets_with_deep_sampling_tree(spark):
    plan_df = plan_mix(documents(spark, DOCS), (5, 2, 1), fan_in=8)
    rows = plan_df.collect()
    # "B" and null would each get 5/13 of the 4,000 words, but are capped at 3x their source size.
    targets = {"B": 300, "a": 2800 * 2 / 3, "é": 2800 / 3, None: 900}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 15 / 2
        assert all(
            abs(row.copies - target / row.source_size) < 1 for row in source_rows
        )
    reordered_plan_df = plan_mix(
        documents(spark, DOCS[::-1]).repartition(5), (5, 2, 1), fan_in=8
    )
    assert collect_sorted(reordered_plan_df) == collect_sorted(plan_df)


def test_mix_upsamples_edge_case_rows_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_DOCUMENTS, (1, random_text(1, 50_000)), (2, "unwanted", "other")],
    )
    mixed_df = mix(docs_df, {None: 1}, share=5, max_copies=2)
    assert mixed_df.columns == docs_df.columns
    rows = mixed_df.collect()
    assert Counter(row.doc_id for row in rows) == {
        1: 2,
        903: 2,
        None: 2,
        904: 4,
        905: 4,
    }
    assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {"extra"}


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        plan_mix(documents(spark, []), (1, -1))
