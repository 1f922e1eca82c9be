import pytest
from pyspark.ml.feature import StringIndexer

from ledgerwood.errors import SizeLimitExceededError
from ledgerwood.operators.encoding import (
    MAX_ONE_HOT_LABELS,
    OneHotEncoding,
    encode_declared,
    index_labels,
    with_sparse_vectors,
)
from ledgerwood.operators.impute import impute, impute_and_count
from ledgerwood.operators.vocabulary import fit_vocabulary
from ledgerwood.plans.raw_files import save_vocabulary
from ledgerwood.schema import NUMBER_COLUMNS, ONE_HOT_COLUMNS
from ledgerwood.storage.tables import create_small_dataframe
from tests.builders import DELIVERY_SCHEMA
from tests.support import collect_sorted


def make_regions_df(spark, *labels, **values):
    rows = [{"row_id": n, "region": label, **values} for n, label in enumerate(labels)]
    return create_small_dataframe(spark, DELIVERY_SCHEMA, rows)


def test_imputation_fills_only_nulls_and_is_idempotent(spark):
    imputed_df = impute_and_count(make_regions_df(spark, "", age=0, target="N/A"))
    assert collect_sorted(
        imputed_df, "region", "gender", "credit_score", "filled_count"
    ) == [("", "N/A", 0, 9)]
    assert impute_and_count(imputed_df).first().filled_count == 0


def test_id_and_target_can_be_excluded_from_imputation(spark):
    df = impute(make_regions_df(spark, "North"), NUMBER_COLUMNS)
    assert collect_sorted(df, "customer_id", "target", "age") == [(None, None, 0)]


def test_label_order_matches_string_indexer(spark):
    df = make_regions_df(spark, "b", "b", "a", "a", "B", None, None, None, "c c")
    vocabulary_df = (
        fit_vocabulary(df).filter("column_name = 'region'").orderBy("label_index")
    )
    labels, names = zip(
        *vocabulary_df.select("label", "one_hot_name").collect(), strict=True
    )
    assert list(labels) == StringIndexer(inputCol="region").fit(impute(df)).labels
    assert names == ("region_n/a", "region_a", "region_b", "region_b", None)


def test_one_hot_encoding_merges_colliding_names_and_drops_last_label(spark):
    df = impute(make_regions_df(spark, "North East", "North_East", "a.b`c", "rarest"))
    encoding = OneHotEncoding.fit(df)
    assert encoding.names == ["region_north_east", "region_a.b`c"]
    encoded_rows = sorted(encoding.apply(df).collect())
    assert [tuple(row)[-2:] for row in encoded_rows] == [(1, 0), (1, 0), (0, 1), (0, 0)]


def test_one_hot_encoding_rejects_high_cardinality_column(spark):
    df = make_regions_df(spark, *(f"id-{n}" for n in range(MAX_ONE_HOT_LABELS)))
    with pytest.raises(SizeLimitExceededError):
        OneHotEncoding.fit(df)


def test_declared_encoding_matches_labels_exactly(spark):
    encoded_df = encode_declared(
        make_regions_df(spark, "West", "west", " West", "South", None)
    )
    active_columns = [
        [name for name in ONE_HOT_COLUMNS if row[name]]
        for row in sorted(encoded_df.collect())
    ]
    assert active_columns == [["region_west"], [], [], [], []]


def test_saved_vocabulary_encodes_new_rows_without_refitting(spark, tmp_path):
    save_vocabulary(
        make_regions_df(spark, "North", "North", "East"), tmp_path / "vocabulary"
    )
    vocabulary_df = spark.read.parquet(str(tmp_path / "vocabulary"))
    new_df = make_regions_df(spark, "East", "Mars", "Mars", age=30)

    indexes = collect_sorted(
        index_labels(new_df, vocabulary_df), "row_id", "region_index", "unseen_count"
    )
    assert indexes == [(0, 1, 0), (1, 2, 1), (2, 2, 1)]
    vectors = collect_sorted(
        with_sparse_vectors(new_df, vocabulary_df),
        "row_id",
        "vector_size",
        "positions",
        "entries",
    )
    assert vectors[0] == (0, 11, [0, 5, 7, 8, 9, 10], [30.0, 1.0, 1.0, 1.0, 1.0, 1.0])
    assert vectors[1][2] == [0, 5, 8, 9, 10]
