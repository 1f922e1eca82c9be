"""Queries that parse, validate and profile raw customer files, ID files and deliveries."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerwood.operators.impute import impute_and_count
from ledgerwood.operators.profile import class_balance, column_profile
from ledgerwood.operators.raw_lines import check_headers, parse_lines
from ledgerwood.operators.sketches import approx_numeric_quantiles
from ledgerwood.plans.raw_files import explore_files, write_accepted_and_quarantine
from ledgerwood.queries.inputs import customer_files, id_files
from ledgerwood.schema import RAW_COLUMNS
from ledgerwood.sources.csv_files import IdTable
from ledgerwood.storage.scratch import create_scratch_folder
from ledgerwood.storage.tables import read_table


def customer_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse customer data lines into typed columns by position. Unparseable values become null."""
    return parse_lines(read_table(spark, data_dir, "customer_csv_lines"))


def customer_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return malformed lines that a permissive read would zero-fill or truncate."""
    scratch_dir = create_scratch_folder(spark)
    lines_df = read_table(spark, data_dir, "customer_csv_lines")
    _, quarantine_df = write_accepted_and_quarantine(
        lines_df, scratch_dir / "accepted", scratch_dir / "quarantine"
    )
    return quarantine_df


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header against the column order required for positional parsing."""
    return check_headers(read_table(spark, data_dir, "customer_csv_lines"))


def id_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID files through an external table defined over their folder."""
    table = IdTable(
        spark, f"inference_ids_{uuid.uuid4().hex}", id_files(spark, data_dir)
    )
    return table.read().select("file_name", "customer_id")


def data_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the customer files by class, employment status and candidate one-hot column."""
    return explore_files(spark, customer_files(spark, data_dir))


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the deliveries as the feature job does, counting imputed values per row."""
    customers_df = read_table(spark, data_dir, "customer_rows")
    return impute_and_count(customers_df.select("row_id", *RAW_COLUMNS))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and numeric range of each raw column per delivery."""
    return column_profile(read_table(spark, data_dir, "customer_rows"), "delivery_date")


def class_balance_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivery's class distribution to detect imbalance and unexpected labels."""
    return class_balance(read_table(spark, data_dir, "customer_rows"), "delivery_date")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each numeric column per delivery to detect drift and outliers."""
    return approx_numeric_quantiles(
        read_table(spark, data_dir, "customer_rows"), "delivery_date"
    )
