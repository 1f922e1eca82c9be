"""The offline feature store: an append-only Parquet log partitioned by year/month/day/hour."""

import hashlib
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from itertools import chain
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerwood.functions.event_time import (
    partition_path_from_columns,
    derive_partition_values,
)
from ledgerwood.functions.names import quoted
from ledgerwood.operators.records import RECEIPT_SCHEMA, receipt
from ledgerwood.schema import FOLDER_COLUMNS, LOG_SCHEMA
from ledgerwood.session import limit_sort_partition_size, overridden
from ledgerwood.sources.append_table import AppendTable, Manifest, write_id_filter
from ledgerwood.storage.location import Location, Path
from ledgerwood.storage.tables import (
    estimate_size_bytes,
    is_clustered_by,
    create_small_dataframe,
    stream_table,
)

_PARTITION_KEYS = ("year", "month", "day", "hour")
_COLUMN_TO_PARTITION_KEY = dict(zip(FOLDER_COLUMNS, _PARTITION_KEYS, strict=True))
_PARTITION_KEY_TO_COLUMN = dict(zip(_PARTITION_KEYS, FOLDER_COLUMNS, strict=True))

# Above this many hours, partition pruning saves little, so the whole log is read.
_MAX_SELECTED_HOURS = 20_000
_TIME_AGGREGATES = {
    "first_created_time": "min(created_time)",
    "last_created_time": "max(created_time)",
    "last_write_time": "max(write_time)",
}
_REMOVAL_RECEIPTS_DIR = "_removed/receipts"


class LogPosition(NamedTuple):
    """A log checkpoint: the committed write ids and a digest of all other contents."""

    writes: list[str]
    rest: str


class FeatureLog:
    """A log of feature records, with partition values exposed as `folder_year` to `folder_hour`.

    A flat Parquet export that stores those values as data columns can also be read as a log.
    """

    def __init__(self, spark: SparkSession, path: Path):
        self.spark = spark
        self._table = AppendTable(spark, path, _PARTITION_KEYS, _TIME_AGGREGATES)
        self.root = self._table.root
        self._base_link = self.root / "_base.json"

    @classmethod
    def existing(cls, spark: SparkSession, path: Path) -> "FeatureLog":
        """Open a log, raising if it is missing so a mistyped path isn't read as an empty log."""
        log = cls(spark, path)
        if not log.root.require_finished().exists():
            raise FileNotFoundError(f"there is no feature log at {path}")
        return log

    def is_foldered(self) -> bool:
        """Return whether the log has hourly partitions, unlike an empty log or a flat export."""
        return self.root.holds("year=*")

    def is_export(self) -> bool:
        """Return whether the log is a flat export, which allows reads and branches but no appends."""
        if not self.root.is_folder():
            return self.root.exists()
        return self.root.holds("[!_.]*") and not self.is_foldered()

    def read(
        self, schema: StructType = LOG_SCHEMA, skip: Collection[str] = ()
    ) -> DataFrame:
        """Read all committed appends except the writes in `skip`, whose files are not opened.

        Columns missing from an append are null, and columns outside the schema are dropped.
        Partition values keep their leading zeros. Externally written rows without a `record_id`
        get one derived from their file and row index. For a large log, this also adjusts the
        session to keep partitions small enough to sort; see `limit_sort_partition_size`.
        """
        if self.is_foldered():
            own_df = self._read_folders(schema, [self.root.uri], skip)
        else:
            own_df = self._table.read(
                _with_string_partition_fields(schema, FOLDER_COLUMNS)
            )
        df = self._with_base(own_df, lambda base: base.read(schema))
        limit_sort_partition_size(self.spark, estimate_size_bytes(df))
        return df

    def stream(self) -> DataFrame:
        """Streaming version of `read` that also picks up files from later appends."""
        limit_sort_partition_size(
            self.spark, estimate_size_bytes(self.read()), growing=True
        )
        if self.is_export():
            return stream_table(self.spark, self.root, LOG_SCHEMA)
        own_df = _rename_partition_columns(
            stream_table(
                self.spark,
                self.root,
                _with_string_partition_fields(LOG_SCHEMA, _PARTITION_KEYS),
            )
        )
        return self._with_base(own_df, FeatureLog.stream)

    def finished_writes(self) -> set[str]:
        """Return the committed write ids, which an incremental job can skip on its next run."""
        return self._table.finished_writes()

    def position(self) -> LogPosition:
        """Return the current position for use with `appended_since`. Call this before reading."""
        base = self._base()
        external_state = repr(
            (self._table.other_files(), base and base.position())
        ).encode()
        return LogPosition(
            sorted(self.finished_writes()), hashlib.sha256(external_state).hexdigest()
        )

    def appended_since(self, start: LogPosition, end: LogPosition) -> DataFrame | None:
        """Read the rows appended between two positions without opening any other files.

        Return None if the log changed in some other way, such as a purge or an external write,
        and must be read in full.
        """
        if start.rest != end.rest or not set(start.writes) <= set(end.writes):
            return None
        new_write_ids = set(end.writes) - set(start.writes)
        if not (new_write_ids and self.is_foldered()):
            return create_small_dataframe(self.spark, LOG_SCHEMA)
        df = self.spark.read.schema(
            _with_string_partition_fields(LOG_SCHEMA, _PARTITION_KEYS)
        ).parquet(self.root.uri)
        return _rename_partition_columns(df.filter(write_id_filter(new_write_ids)))

    @contextmanager
    def everything(self) -> Iterator[DataFrame]:
        """Yield the full log for a rewrite, including interrupted appends and undeclared columns.

        Column names are case-sensitive in this context, since 'Süd' and 'SÜd' have distinct columns.
        """
        self.resume_all()
        with overridden(self.spark, {"spark.sql.caseSensitive": "true"}):
            df = self.read(self._full_schema())
            for name in df.columns:
                if name != name.lower() and name.lower() in LOG_SCHEMA.names:
                    df = df.withColumn(
                        name.lower(), F.coalesce(quoted(name), name.lower())
                    )
                    df = df.drop(name)
            yield df

    def read_until(self, cutoff: str) -> DataFrame:
        """Read a superset of the rows created up to `cutoff`, regardless of their partition.

        Appends whose manifests show only later event times are skipped without being opened.
        """
        later_write_ids = [
            write_id
            for write_id, batches in self._table.manifests().items()
            if all((batch["first_created_time"] or "") > cutoff for batch in batches)
        ]
        return self.read(skip=later_write_ids)

    def read_through(self, cutoff: str) -> DataFrame:
        """Read the hourly partitions up to and including the cutoff's, pruning later ones.

        Use this only if every row is stored in the partition that matches its event time.
        """
        return self.read().filter(
            partition_path_from_columns() <= "/".join(derive_partition_values(cutoff))
        )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read at least the hourly partitions that the rows of `df` belong to, using its schema.

        Only the relevant days are listed, so the cost doesn't grow with the age of the log.
        """
        if self._base() or not self.is_foldered():
            return self.read(df.schema)
        hours = (
            df.select(*FOLDER_COLUMNS).dropna().distinct().take(_MAX_SELECTED_HOURS + 1)
        )
        if len(hours) > _MAX_SELECTED_HOURS:
            return self.read(df.schema)
        day_dirs = (
            self.root / day
            for day in sorted({_partition_path(*hour[:3]) for hour in hours})
        )
        paths = [day_dir.uri for day_dir in day_dirs if day_dir.exists()]
        if not paths:
            return create_small_dataframe(self.spark, df.schema)
        target_partitions = F.split(
            F.lit(",".join("/".join(hour) for hour in hours)), ","
        )
        return self._read_folders(df.schema, paths).filter(
            F.array_contains(target_partitions, partition_path_from_columns())
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df` against the log, including records removed by a purge or compaction."""
        seen_df = self.read_beside(df).select(*receipt())
        if (removed_df := self._removed()) is not None:
            min_time, max_time = df.agg(
                F.min("created_time"), F.max("created_time")
            ).first()
            seen_df = seen_df.unionByName(
                removed_df.filter(F.col("created_time").between(min_time, max_time))
            )
        digest = receipt()[-1]
        return (
            df.select("*", digest).join(seen_df, "digest", "left_anti").drop("digest")
        )

    def last_write_time(self) -> int | None:
        """Return the latest write time in the log, or None if it is empty.

        Only files whose write times are not recorded in a manifest are scanned.
        """
        manifest_times = {
            write_id: [batch["last_write_time"] for batch in batches]
            for write_id, batches in self._table.manifests().items()
            if all("last_write_time" in batch for batch in batches)
        }
        times = chain(
            self.read(skip=manifest_times).agg(F.max("write_time")).first(),
            *manifest_times.values(),
        )
        return max((time for time in times if time is not None), default=None)

    def append(
        self,
        df: DataFrame,
        batch_id: str,
        metadata: Mapping[str, Any] | None = None,
        *,
        regroup: bool = True,
    ) -> Manifest:
        """Append rows that include the partition columns, unless the batch already exists.

        Rows are first rebalanced by partition to avoid small files; adaptive execution splits
        oversized partitions. Disable `regroup` if each task writes to only a few partitions.
        """
        return self._writable().append(
            _prepare_partitioned_write(df, regroup=regroup), batch_id, metadata
        )

    def append_to_hour(
        self,
        df: DataFrame,
        created_time: str,
        batch_id: str,
        metadata: Mapping[str, Any] | None = None,
    ) -> Manifest:
        """Like `append`, for rows that share one event time. Avoids shuffling and sorting."""
        partition_path = _partition_path(*derive_partition_values(created_time))
        return self._writable().append(
            df.drop(*FOLDER_COLUMNS), batch_id, metadata, into=partition_path
        )

    def append_batches(self, df: DataFrame) -> list[Manifest]:
        """Append the batches identified by the `batch_id` column, skipping existing ones."""
        return self._writable().append_batches(
            _prepare_partitioned_write(df, regroup=False)
        )

    def resume(self, batch_id: str) -> Manifest | None:
        """Commit staged writes and return the batch's manifest, or None if it was never staged."""
        return self._table.resume(batch_id)

    def resume_all(self) -> None:
        """Commit every write that is staged but not yet committed."""
        self._table.resume_all()

    def rewrite(
        self,
        df: DataFrame,
        path: Path,
        removed_df: DataFrame | None = None,
        *,
        shuffled: bool = False,
    ) -> "FeatureLog":
        """Write `df` to `path` as a replacement log, leaving this log unchanged.

        The new log stores a receipt (a digest without customer data) of each record in `removed_df`
        so that a replay can't reinsert it. Rows are rebalanced unless already clustered by
        partition, as rows read from a log are. Set `shuffled` to rebalance without checking.
        """
        regroup = shuffled or not is_clustered_by(df, FOLDER_COLUMNS)
        with Location(self.spark, path).drafted() as staging_dir:
            self._table.write_successor(
                _prepare_partitioned_write(df, regroup=regroup), staging_dir
            )
            for receipts in (
                self._removed(),
                removed_df and removed_df.select(*receipt()),
            ):
                if receipts is not None:
                    receipts.write.parquet(
                        str(staging_dir / _REMOVAL_RECEIPTS_DIR), mode="append"
                    )
        return FeatureLog(self.spark, path)

    def branch(self, path: Path) -> "FeatureLog":
        """Create a zero-copy branch of this log in a new directory.

        Appends to the branch don't affect this log, so it can be used to test a job.
        """
        branch = FeatureLog(self.spark, path)
        if branch.root.exists():
            raise FileExistsError(branch.root.uri)
        branch._base_link.write_json({"path": self.root.absolute().uri})
        return branch

    def _full_schema(self) -> StructType:
        """Return the declared schema followed by any extra stored columns. Reads all footers."""
        fields = {field.name: field for field in LOG_SCHEMA}
        stored_fields = (
            list(self._table.read().schema)
            if self.is_foldered() or self.is_export()
            else []
        )
        if base := self._base():
            stored_fields += base._full_schema()
        for field in stored_fields:
            if field.name not in _PARTITION_KEYS:
                fields.setdefault(field.name, field)
        return StructType(list(fields.values()))

    def _removed(self) -> DataFrame | None:
        if self.root.is_folder() and (self.root / _REMOVAL_RECEIPTS_DIR).exists():
            return self.spark.read.schema(RECEIPT_SCHEMA).parquet(
                str(self.root / _REMOVAL_RECEIPTS_DIR)
            )
        return (base := self._base()) and base._removed()

    def _base(self) -> "FeatureLog | None":
        if not (self.root.is_folder() and self._base_link.exists()):
            return None
        return FeatureLog.existing(self.spark, self._base_link.read_json()["path"])

    def _with_base(
        self, own_df: DataFrame, read_base: Callable[["FeatureLog"], DataFrame]
    ) -> DataFrame:
        base = self._base()
        return own_df if base is None else read_base(base).unionByName(own_df)

    def _writable(self) -> AppendTable:
        if self.is_export():
            raise ValueError(
                f"{self.root} is a flat export: refile or branch it before appending"
            )
        return self._table

    def _read_folders(
        self, schema: StructType, paths: list[str], skip: Collection[str] = ()
    ) -> DataFrame:
        reader = self.spark.read.schema(
            _with_string_partition_fields(schema, _PARTITION_KEYS)
        )
        reader = reader.option("basePath", self.root.uri)
        return _rename_partition_columns(
            self._table.scan(lambda: reader.parquet(*paths), skip)
        )


def _partition_path(*values: str) -> str:
    return "/".join(
        f"{key}={value}" for key, value in zip(_PARTITION_KEYS, values, strict=False)
    )


def _rename_partition_columns(df: DataFrame) -> DataFrame:
    if "record_id" in df.columns:
        fallback_id_expr = (
            "xxhash64(_metadata.file_name, _metadata.row_index, year, month, day, hour)"
        )
        df = df.withColumn(
            "record_id", F.expr(f"coalesce(record_id, {fallback_id_expr})")
        )
    return df.withColumnsRenamed(_PARTITION_KEY_TO_COLUMN)


def _with_string_partition_fields(
    schema: StructType, partition_cols: tuple[str, ...]
) -> StructType:
    """Return the schema with its partition fields last, as strings named by `partition_cols`."""
    data_fields = [
        field for field in schema if field.name not in _PARTITION_KEYS + FOLDER_COLUMNS
    ]
    return StructType(
        data_fields + [StructField(name, StringType()) for name in partition_cols]
    )


def _prepare_partitioned_write(df: DataFrame, *, regroup: bool) -> DataFrame:
    renamed_df = df.withColumnsRenamed(_COLUMN_TO_PARTITION_KEY)
    return renamed_df.hint("rebalance", *_PARTITION_KEYS) if regroup else renamed_df
