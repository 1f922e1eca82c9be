"""Read and restore customer files and id files in landing directories.

A landing directory contains plain CSV files, files restored from a line table by `restore_files`,
or both. Each row carries its source file's name (`file_name`), the file's arrival time
(`landed_millis`) and the part of the file it was read from (`file_part`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgerwood.functions.csv_text import CSV_OPTIONS, is_data_line, build_string_schema
from ledgerwood.functions.event_time import (
    datetime_to_epoch_millis,
    epoch_millis,
    from_epoch_millis,
)
from ledgerwood.operators.raw_lines import with_typed_numbers
from ledgerwood.operators.running import SUM, with_running_aggregate
from ledgerwood.schema import ID_FILE_COLUMNS, LANDING_ORDER, RAW_COLUMNS
from ledgerwood.storage.location import Location, Path
from ledgerwood.storage.tables import create_file_stream_reader

# Line breaks are the only characters a line can't contain. Using them as the separator, quote and
# comment characters makes the CSV writer add a header to every file and write lines verbatim.
_VERBATIM_CSV_OPTIONS = {
    "header": "true",
    "sep": "\r",
    "quote": "\n",
    "comment": "\n",
    "escapeQuotes": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_LINES_PER_PART = 100_000
# File names too long for a directory name are hashed; a lookup table stores the originals.
_SUBFOLDER_EXPR = """if(octet_length(file_name) <= 48, url_encode(file_name), '~' || sha2(file_name, 0))
    AS file"""
_LONG_NAMES_DIR = "_long_names"
# Spark reports file names URI-encoded, so a plus sign must not be decoded as a space.
_URL_DECODE_TEMPLATE = "url_decode(replace({}, '+', '%2B'))"
_FILE_NAME_EXPR = f"{_URL_DECODE_TEMPLATE.format('_metadata.file_name')} AS file_name"
# Extracts a partition value from a restored file's path, counting segments from the end.
_RESTORED_PATH_EXPR = """if(startswith(substring_index(_metadata.file_path, '/', -3), 'landed_millis='),
    substring_index(
        substring_index(substring_index(_metadata.file_path, '/', -{}), '/', 1), '=', -1),
    NULL)"""
_FILE_PART_EXPR = """struct(
    length(_metadata.file_path), _metadata.file_path, _metadata.file_block_start) AS file_part"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, landing_dir: Path) -> DataFrame:
    """Read text files into a line table for checks that need the raw lines.

    Lines are numbered per input split, so a large file never has to go through a single task.
    """
    landed_at = from_epoch_millis(F.unix_millis("_metadata.file_modification_time"))
    lines = spark.read.text(str(landing_dir), recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        "_metadata.file_path",
        F.expr(_FILE_NAME_EXPR),
        "_metadata.file_block_start",
        landed_at.alias("landed_at"),
        F.col("value").alias("line_text"),
    )
    numbered_df = with_running_aggregate(
        lines,
        SUM,
        {"line_no": F.lit(1)},
        keys=["file_path"],
        order=["line_id"],
        block=F.col("file_block_start"),
    )
    return numbered_df.selectExpr(
        "line_id", "file_name", "int(line_no)", "landed_at", "line_text"
    )


def restore_files(lines: DataFrame, landing_dir: Path, columns: Sequence[str]) -> None:
    """Restore the files archived in a line table to a landing directory for reprocessing.

    Output is partitioned by file name and arrival time. Large files are written in parallel as
    multiple parts, each starting with a header of the given columns.
    """
    landing = Location(lines.sparkSession, landing_dir)
    partition_cols = ("file", "landed_millis", "piece")
    parts_df = lines.filter(is_data_line()).select(
        F.expr(_SUBFOLDER_EXPR),
        epoch_millis(F.col("landed_at")).alias("landed_millis"),
        F.expr(f"lpad(line_no DIV {_LINES_PER_PART}, 5, '0') AS piece"),
        "line_no",
        _raw_line_column(columns),
    )
    sorted_df = (
        parts_df.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
    )
    sorted_df.write.options(**_VERBATIM_CSV_OPTIONS).partitionBy(*partition_cols).csv(
        landing.uri, mode="append"
    )
    if landing.holds("file=~*"):
        long_names = lines.selectExpr(_SUBFOLDER_EXPR, "file_name AS long_name").filter(
            "file LIKE '~%'"
        )
        long_names.distinct().write.parquet(
            str(landing / _LONG_NAMES_DIR), mode="append"
        )


def restore_as_one_file(
    lines: DataFrame, landing_dir: Path, columns: Sequence[str]
) -> None:
    """Restore all data lines of a line table as a single landing file, ordered by `line_id`."""
    landed_millis = datetime_to_epoch_millis()
    target_dir = (
        Location(lines.sparkSession, landing_dir)
        / f"file=archive/landed_millis={landed_millis}/piece=0"
    )
    sorted_df = (
        lines.filter(is_data_line())
        .orderBy("line_id")
        .select(_raw_line_column(columns))
    )
    sorted_df.write.options(**_VERBATIM_CSV_OPTIONS).csv(target_dir.uri)


def read_customer_files(spark: SparkSession, landing_dir: Path) -> DataFrame:
    """Read the raw columns of each data line by position. Unparseable numbers become null."""
    return with_typed_numbers(
        _scan_csv_files(spark.read, Location(spark, landing_dir), RAW_COLUMNS)
    )


def stream_customer_files(spark: SparkSession, landing_dir: Path) -> DataFrame:
    """Streaming version of `read_customer_files` that processes each file once, on arrival."""
    return with_typed_numbers(
        _scan_csv_files(
            create_file_stream_reader(spark), Location(spark, landing_dir), RAW_COLUMNS
        )
    )


def read_id_files(spark: SparkSession, landing_dir: Path) -> DataFrame:
    """Read `customer_id` from the first field of each data line. Empty fields become null."""
    return _scan_csv_files(spark.read, Location(spark, landing_dir), ID_FILE_COLUMNS)


def stream_id_files(spark: SparkSession, landing_dir: Path) -> DataFrame:
    """Streaming version of `read_id_files` that processes each file once, on arrival."""
    return _scan_csv_files(
        create_file_stream_reader(spark), Location(spark, landing_dir), ID_FILE_COLUMNS
    )


class IdTable:
    """A directory of id files, registered as a temporary view for SQL queries."""

    def __init__(self, spark: SparkSession, name: str, landing_dir: Path):
        self.spark = spark
        self.name = name
        read_id_files(spark, landing_dir).drop("file_part").createOrReplaceTempView(
            name
        )

    def read(self) -> DataFrame:
        """Refresh the view and read the files currently in the directory."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)


def _raw_line_column(columns: Sequence[str]) -> Column:
    # Quote lines of only tabs or control characters, which the CSV reader would treat as blank.
    text = F.regexp_replace("line_text", r"\A([\x00-\x20]+)\z", '"$1"')
    return text.alias(",".join(columns))


def _scan_csv_files(
    reader: DataFrameReader | DataStreamReader,
    landing_dir: Location,
    columns: Sequence[str],
) -> DataFrame:
    """Read a directory recursively in a single scan, identifying restored files by their paths."""
    reader = reader.options(header="true", recursiveFileLookup="true", **CSV_OPTIONS)
    raw_df = reader.schema(build_string_schema(columns)).csv(landing_dir.uri)
    landed_millis_exprs = f"bigint({_RESTORED_PATH_EXPR.format(3)}), unix_millis(_metadata.file_modification_time)"
    df = raw_df.selectExpr(
        *columns,
        _FILE_NAME_EXPR,
        f"coalesce({landed_millis_exprs}) AS landed_millis",
        _FILE_PART_EXPR,
        # Decode twice: the name is escaped as a partition value and again as part of a URI.
        f"{_URL_DECODE_TEMPLATE.format(_URL_DECODE_TEMPLATE.format(_RESTORED_PATH_EXPR.format(4)))} AS file",
    )
    name_candidates = [
        F.expr(f"if(file = '{_HIVE_DEFAULT_PARTITION}', '', url_decode(file))"),
        F.col("file_name"),
    ]
    if landing_dir.is_folder() and (landing_dir / _LONG_NAMES_DIR).exists():
        long_names = landing_dir.spark.read.parquet(
            f"{landing_dir / _LONG_NAMES_DIR}/*.parquet"
        ).distinct()
        # Broadcast the lookup: it has at most one name per file, and a shuffle would reorder lines.
        df = df.join(F.broadcast(long_names), "file", "left")
        name_candidates.insert(0, F.col("long_name"))
    return df.withColumn("file_name", F.coalesce(*name_candidates)).select(
        *columns, *LANDING_ORDER
    )
