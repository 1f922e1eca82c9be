"""Read and write plain Parquet tables."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ledgerwood.functions.names import normalize_column_name
from ledgerwood.storage.location import Location, Path

_BYTES_PER_BATCH = 64 << 30


def table_path(data_dir: Path, name: str) -> str:
    """Return the path of NAME.parquet in `data_dir`, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: Path, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return read_dataset(spark, table_path(data_dir, name))


def read_dataset(spark: SparkSession, path: Path) -> DataFrame:
    """Read a Parquet file or directory, normalizing column names (Customer_ID to customer_id)."""
    df = spark.read.parquet(Location(spark, path).require_finished().uri)
    normalized_names = [normalize_column_name(name) for name in df.columns]
    return df if normalized_names == df.columns else df.toDF(*normalized_names)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader with a bounded micro-batch size.

    Files are processed regardless of modification time. By default Spark skips files more than
    a week older than the newest one, which can drop files restored from an archive.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=_BYTES_PER_BATCH, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, path: Path, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or a directory of incoming files as a stream."""
    table = Location(spark, path)
    reader = create_file_stream_reader(spark).schema(
        schema or read_dataset(spark, table).schema
    )
    # File streams require a directory or glob, so wrap a single file name in a glob pattern.
    source = table if table.is_folder() else table.parent / f"{{{table.name}}}"
    return reader.parquet(source.uri)


def create_small_dataframe(
    spark: SparkSession,
    schema: StructType | str,
    rows: Sequence[Mapping[str, Any]] = (),
) -> DataFrame:
    """Create a small or empty DataFrame that can be read without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_clustered_by(df: DataFrame, columns: Sequence[str]) -> bool:
    """Return whether a write partitioned by `columns` can skip the shuffle.

    True if the current partitioning uses at least half the cores and output partitions are not
    fragmented across many more tasks than they need. Requires one scan of the columns.
    """
    num_files, num_tasks, num_output_partitions = (
        df.select(
            F.spark_partition_id().alias("task"), F.xxhash64(*columns).alias("folder")
        )
        .distinct()
        .agg(
            F.count("*"),
            F.zeroifnull(F.max("task") + 1),
            F.approx_count_distinct("folder"),
        )
        .first()
    )
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return 2 * num_tasks >= num_cores and num_files <= 2 * (
        num_tasks + num_output_partitions
    )


def publish(df: DataFrame, path: Path, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a dataset atomically and read it back.

    Replaces a dataset left by a previous attempt. Any other non-empty directory is rejected.
    """
    target = Location(df.sparkSession, path)
    if (
        not (target / "_SUCCESS").exists()
        and target.names()
        and not target.is_unfinished()
    ):
        raise FileExistsError(f"{target} is taken, and not by a finished dataset")
    with target.parent.temporary() as staging_dir:
        df.write.partitionBy(*partition_by).parquet(staging_dir.uri)
        replace_with_backup(target, staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(target.uri)


def replace_with_backup(target: Location, source_dir: Location) -> None:
    """Move a fully written directory to `target`, backing up any existing output.

    The backup goes to the sibling `_superseded` directory, which readers ignore, so neither a
    failed attempt nor a mistyped path causes data loss.
    """
    if target.exists():
        target.set_aside()
    target.take_in(source_dir)
