import re

import pytest

from ledgerwood.llm import decontamination
from ledgerwood.llm.decontamination import BROADCAST_BYTES, WORD, detect_contamination
from ledgerwood.session import overridden
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_text, table
from tests.support import sort_rows, collect_sorted

BENCHMARK_WORDS = random_text(1, 30).split()
BENCHMARK_ITEMS = [
    (2, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS[5:20])),
    (3, "Short, ITEM!"),
    (3, "Short, ITEM!"),
    (4, "Élan"),
    (5, "la " * 12),
    (6, "one two three four five six"),
    (None, "an item without any id"),
    (7, None),
    (8, "?!"),
]
DOCS = [
    (
        1,
        f"{random_text(2, 8)} {'; '.join(BENCHMARK_WORDS[3:17])} {random_text(3, 8)} {' '.join(BENCHMARK_WORDS[20:])}",
    ),
    (2, " ".join(BENCHMARK_WORDS[:9] + ["changed"] + BENCHMARK_WORDS[10:19])),
    (3, " ".join(reversed(BENCHMARK_WORDS))),
    (4, "short item"),
    (5, "élan is not Élan, but SHORT-item is short_item"),
    (6, "la " * 9),
    (7, "la " * 25),
    (8, "three four five six one two three four five"),
    (9, "here is an item without any id"),
    (10, f"{random_text(4, 50_000)} one two three four five six"),
    *((100 + i, " ".join(BENCHMARK_WORDS)) for i in range(40)),
    *EDGE_CASE_DOCUMENTS,
]


def benchmark(spark, rows):
    return table(spark, "item_id long, text string", rows)


def tokenize_words(text):
    return re.findall(WORD, (text or "").encode().lower().decode())


def brute_force(doc_id, text):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = tokenize_words(item_text)
        size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions |= set(range(i, i + size))
                item_ids |= {item_id} - {None}
    return doc_id, len(words), len(hit_positions), sorted(item_ids)


def assert_equals_brute_force(spark, docs):
    report_df = detect_contamination(
        documents(spark, docs), benchmark(spark, BENCHMARK_ITEMS)
    )
    expected = sort_rows(brute_force(*doc) for doc in docs)
    assert (
        collect_sorted(report_df, "doc_id", "n_words", "n_hit", "item_ids") == expected
    )


def test_matches_brute_force_without_python_udfs(spark, monkeypatch):
    plans = []
    original_stored = decontamination.stored

    def capture_plan_and_store(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stored(df)

    monkeypatch.setattr(decontamination, "stored", capture_plan_and_store)
    assert_equals_brute_force(spark, DOCS)
    assert plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_matches_brute_force_when_benchmark_exceeds_broadcast_threshold(
    spark, as_if_huge
):
    with overridden(spark, {BROADCAST_BYTES.key: "0"}):
        assert_equals_brute_force(spark, DOCS)


def test_lower_containment_threshold_matches_window_with_changed_word(spark):
    docs_df = documents(
        spark, [(1, "x a b c d e f g h CHANGED j y"), (2, "a b c d x x x x x x")]
    )
    benchmark_df = benchmark(spark, [(1, "a b c d e f g h i j")])
    report_df = detect_contamination(
        docs_df, benchmark_df, shingle_words=2, containment=0.7
    )
    assert collect_sorted(report_df, "doc_id", "spans") == [(1, [(1, 11)]), (2, [])]


def test_empty_benchmark_produces_no_matches(spark):
    report_df = detect_contamination(
        documents(spark, [(1, "two words")]), benchmark(spark, [])
    )
    assert collect_sorted(report_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        (1, 2, 0, [])
    ]


def test_rejects_shingle_larger_than_window(spark):
    with pytest.raises(ValueError):
        detect_contamination(documents(spark, []), benchmark(spark, []), 3, 4)
