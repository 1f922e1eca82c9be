"""Helpers that prepare the tables in a data directory as job inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerwood.plans.flows import Stores
from ledgerwood.schema import ID_FILE_COLUMNS, RAW_COLUMNS
from ledgerwood.sources.csv_files import restore_as_one_file, restore_files
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.sources.registry import ModelRegistry
from ledgerwood.storage.location import Location
from ledgerwood.storage.scratch import create_scratch_folder
from ledgerwood.storage.tables import read_table, stream_table, table_path


def feature_log(spark: SparkSession, data_dir: str) -> FeatureLog:
    """Open the feature log, whether it is partitioned by hour or is a flat export."""
    return FeatureLog.existing(spark, table_path(data_dir, "feature_log"))


def log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature log with the declared schema."""
    return feature_log(spark, data_dir).read()


def table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's files as a streaming DataFrame."""
    return stream_table(spark, table_path(data_dir, table_name))


def customer_files(spark: SparkSession, data_dir: str) -> Location:
    """Restore the archived customer files to a new landing folder."""
    return _write_landing_folder(
        read_table(spark, data_dir, "customer_csv_lines"), RAW_COLUMNS
    )


def customer_archive(spark: SparkSession, data_dir: str) -> Location:
    """Restore the customer lines, in archive order, to a single file in a new landing folder."""
    landing_dir = create_scratch_folder(spark)
    restore_as_one_file(
        read_table(spark, data_dir, "customer_csv_lines"), landing_dir, RAW_COLUMNS
    )
    return landing_dir


def id_files(spark: SparkSession, data_dir: str) -> Location:
    """Restore the archived ID files to a new landing folder."""
    return _write_landing_folder(
        read_table(spark, data_dir, "id_csv_lines"), ID_FILE_COLUMNS
    )


def serving_stores(spark: SparkSession, data_dir: str) -> Stores:
    """Return stores for jobs that only read the log and registry, using scratch output paths."""
    scratch_dir = create_scratch_folder(spark)
    return Stores(
        feature_log(spark, data_dir).root,
        data_dir,
        scratch_dir / "runs",
        scratch_dir / "outputs",
    )


def writable_stores(spark: SparkSession, data_dir: str) -> Stores:
    """Create stores in a scratch folder, seeded from the existing feature log and registry."""
    scratch_dir = create_scratch_folder(spark)
    stores = Stores(
        scratch_dir / "log",
        scratch_dir / "registry",
        scratch_dir / "runs",
        scratch_dir / "outputs",
    )
    feature_log(spark, data_dir).branch(stores.feature_log)
    ModelRegistry(spark, data_dir).copy_to(stores.registry)
    return stores


def _write_landing_folder(lines_df: DataFrame, columns: Sequence[str]) -> Location:
    landing_dir = create_scratch_folder(lines_df.sparkSession)
    restore_files(lines_df, landing_dir, columns)
    return landing_dir
