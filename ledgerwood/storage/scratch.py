"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerwood.errors import LedgerwoodError
from ledgerwood.storage.location import Location


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session can do without."""
    context = spark.sparkContext
    if (
        shared_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return shared_dir
    if not context.master.startswith("local"):
        raise LedgerwoodError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create a scratch directory on shared storage that is deleted when the application exits."""
    return Location(spark, get_shared_folder(spark)).until_exit("ledgerwood")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch directory and read it back.

    This truncates the lineage and gives Spark accurate size statistics, so that joins
    broadcast the result only if it is small.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on exit so long-running streams don't accumulate files."""
    spark = rows.sparkSession
    with Location(spark, get_shared_folder(spark)).temporary() as scratch_dir:
        yield _write_and_read_back(rows, scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block, such as one writing to multiple sinks."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, scratch_dir: Location) -> DataFrame:
    path = str(scratch_dir / "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
