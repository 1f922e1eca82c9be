"""Vocabulary and categorical encoding queries for raw deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwood.operators.encoding import (
    encode_declared,
    index_labels,
    with_sparse_vectors,
)
from ledgerwood.operators.vocabulary import encoder_drift, find_name_collisions
from ledgerwood.plans.raw_files import save_vocabulary
from ledgerwood.queries.defaults import FIRST_UNSEEN_DELIVERY
from ledgerwood.schema import CATEGORICAL_COLUMNS, STATE_COLUMNS
from ledgerwood.storage.scratch import create_scratch_folder
from ledgerwood.storage.tables import read_table


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the vocabulary: each column's labels by frequency, with one-hot names."""
    raw_df = read_table(spark, data_dir, "customer_rows")
    return save_vocabulary(raw_df, create_scratch_folder(spark) / "vocabulary")


def label_index_with_unknown(
    spark: SparkSession, data_dir: str, fit_before: date = FIRST_UNSEEN_DELIVERY
) -> DataFrame:
    """Index all rows using a vocabulary fitted on deliveries before `fit_before`.

    Unseen labels do not shift the existing indices.
    """
    raw_df = read_table(spark, data_dir, "customer_rows")
    fit_df = raw_df.filter(F.col("delivery_date") < fit_before)
    vocabulary = save_vocabulary(fit_df, create_scratch_folder(spark) / "vocabulary")
    return index_labels(raw_df, vocabulary).select(
        "row_id", *(f"{column}_index" for column in CATEGORICAL_COLUMNS), "unseen_count"
    )


def one_hot_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each raw row as a sparse vector, using a saved and reloaded vocabulary."""
    raw_df = read_table(spark, data_dir, "customer_rows")
    vocabulary = save_vocabulary(raw_df, create_scratch_folder(spark) / "vocabulary")
    return with_sparse_vectors(raw_df, vocabulary).select(
        "row_id", "vector_size", "positions", "entries"
    )


def encode_declared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode raw rows into exactly the feature group's columns to prevent schema drift."""
    raw_df = read_table(spark, data_dir, "customer_rows")
    return encode_declared(raw_df).select("row_id", "customer_id", *STATE_COLUMNS)


def one_hot_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct labels that map to the same one-hot column name."""
    return find_name_collisions(read_table(spark, data_dir, "customer_rows"))


def encoder_drift_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List columns that refitting on each delivery would add to or drop from the feature group."""
    return encoder_drift(read_table(spark, data_dir, "customer_rows"), "delivery_date")
