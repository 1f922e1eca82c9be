import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerwood.llm import queries, queries_sql
from ledgerwood.llm.personal_data.patterns import KINDS, find_pattern_spans
from ledgerwood.llm.text_encoder import read_tokenizer
from ledgerwood.storage.tables import read_table, table_path
from tests.llm import test_minhash_dedup, test_substring_dedup
from tests.support import assert_matches_sql, sort_rows, collect_sorted

TABLES = ("documents", "benchmark", "labels", "pages", "embeddings", "conversations")


def digest(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, small_data):
    return collect_sorted(read_table(spark, small_data, "documents"), "doc_id", "text")


@pytest.fixture(scope="module")
def no_data(spark, small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        read_table(spark, small_data, name).limit(0).write.parquet(
            table_path(data_dir, name)
        )
    return str(data_dir)


def test_decontamination_matches_reference_sql(spark, medium_data):
    result_df = queries.decontamination(spark, medium_data)
    assert_matches_sql(result_df, medium_data, queries_sql.DECONTAMINATION)


def test_chat_checksums_match_reference_sql(spark, medium_data):
    result_df = queries.chat_checksums(read_table(spark, medium_data, "conversations"))
    assert_matches_sql(
        result_df.drop("formatted_chars"), medium_data, queries_sql.CHAT_CHECKSUMS
    )


def test_token_checksums_match_tokenizer_output(spark, small_data, docs):
    tokenizer = read_tokenizer()
    expected = []
    start = 0
    for doc_id, text in sorted(docs):
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted(queries.token_shards(spark, small_data)) == sort_rows(
        expected
    )


def test_substring_dedup_digests_match_brute_force(spark, small_data, docs):
    assert collect_sorted(queries.substring_dedup(spark, small_data)) == [
        (doc_id, size, size - len(deduped), len(spans), digest(deduped))
        for doc_id, size, spans, deduped in test_substring_dedup.brute_force(docs, 100)
    ]


def test_near_duplicate_groups_match_brute_force(spark, small_data, docs):
    expected = test_minhash_dedup.brute_force(docs)
    assert collect_sorted(queries.minhash_dedup(spark, small_data)) == sort_rows(
        expected
    )


def test_personal_data_lists_every_pattern_match(spark, small_data, docs):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, small_data).collect()
    }
    for doc_id, text in docs:
        spans, row = [
            ":".join(map(str, span)) for span in find_pattern_spans(text)
        ], rows_by_id[doc_id]
        assert row.base_sha256 == digest(",".join(spans).encode())
        assert set(spans) <= set(row.spans.split(","))
        assert all(row[f"n_{kind}"] == "".join(spans).count(kind) for kind in KINDS)


def test_source_mix_approximately_preserves_total_word_count(spark, medium_data):
    total, sampled = (
        queries.source_mix(spark, medium_data)
        .agg(F.sum("size"), F.sum("taken"))
        .first()
    )
    assert sampled == pytest.approx(total, rel=0.02)


def test_toxicity_is_accurate_on_holdout_without_label_leakage(
    spark, medium_data, tmp_path
):
    scores_df = queries.toxicity(spark, medium_data)
    labels_df = read_table(spark, medium_data, "labels").join(scores_df, "doc_id")
    held_out = labels_df.filter("held_out").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out)
    assert np.mean([row.predicted == row.toxic for row in held_out]) > 0.95

    flipped_df = labels_df.selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_df.write.parquet(table_path(tmp_path, "labels"))
    shuffled_df = read_table(spark, medium_data, "documents").repartition(3)
    shuffled_df.write.parquet(table_path(tmp_path, "documents"))
    assert collect_sorted(queries.toxicity(spark, str(tmp_path))) == collect_sorted(
        scores_df
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.substring_dedup,
        queries.url_filter,
        queries.personal_data,
        queries.embedding_dedup,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, no_data, query):
    assert query(spark, no_data).collect() == []


def test_chat_checksums_returns_no_rows_for_empty_table(spark, no_data):
    assert (
        queries.chat_checksums(read_table(spark, no_data, "conversations")).collect()
        == []
    )
