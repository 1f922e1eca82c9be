"""A Parquet table with atomic, exactly-once appends keyed by batch id."""

import threading
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, chain
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwood.storage.location import Location, Path, folder_name
from ledgerwood.storage.tables import is_clustered_by, create_small_dataframe

BATCHES_PER_WRITE = 10_000
_FILE_CALLS_AT_ONCE = 16
_STAGED, _DONE = ".staged", ".done"

Manifest = dict[str, Any]


class AppendTable:
    """An append-only, single-writer table that any Parquet reader can read.

    Each write is staged in a hidden directory, with its id as the prefix of every file name. An
    `ID.staged` marker records that staging is complete, the files are moved into the table, and an
    `ID.done` marker commits the write. Between the two markers, `read` excludes these files and any
    later writer completes the commit, so rows are never appended twice and existing files are never
    modified. Only single-file writes need to be atomic; atomic renames are not required. Threads
    that share this instance may append concurrently.

    `summary` maps names to SQL aggregates that are recorded in each batch's manifest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Path,
        partition_by: Sequence[str] = (),
        summary: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.partition_by = tuple(partition_by)
        self._summary = {"row_count": "count(*)", **(summary or {})}
        self._writes = self.root / "_writes"
        self._moving = threading.Lock()

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all rows using the given schema, or the merged schema of all batches by default."""
        if schema is None:
            return self.scan(
                lambda: self.spark.read.parquet(self.root.uri, mergeSchema=True)
            )
        if not self.root.exists():
            return create_small_dataframe(self.spark, schema)
        return self.scan(lambda: self.spark.read.schema(schema).parquet(self.root.uri))

    def scan(
        self, read_files: Callable[[], DataFrame], skip: Collection[str] = ()
    ) -> DataFrame:
        """Scan the table's files, excluding uncommitted writes and the write ids in `skip`."""
        # A write is visible only if it was committed before the files were listed.
        committed_ids = self.finished_writes()
        rows = read_files()
        excluded_ids = self._marked(_STAGED) - committed_ids | set(skip)
        if not excluded_ids:
            return rows
        return rows.filter(~write_id_filter(excluded_ids))

    def finished_writes(self) -> set[str]:
        """Return the ids of committed writes."""
        return self._marked(_DONE)

    def other_files(self) -> int:
        """Hash the paths, sizes and modification times of files not written by an append."""
        if not self.root.exists():
            return 0
        files = self.spark.read.format("binaryFile").load(
            self.root.uri, recursiveFileLookup=True
        )
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return (
            files.filter(~write_id_filter(self._marked(_STAGED))).agg(digest).first()[0]
            or 0
        )

    def manifests(self) -> dict[str, list[Manifest]]:
        """Return the batch manifests of each committed write, keyed by write id."""
        write_ids = sorted(self.finished_writes())
        with ThreadPoolExecutor(_FILE_CALLS_AT_ONCE) as pool:
            return dict(
                zip(write_ids, pool.map(self._batches_of, write_ids), strict=True)
            )

    def resume(self, batch_id: str) -> Manifest | None:
        """Commit staged writes and return the batch's manifest, or None if it was never staged."""
        self.resume_all()
        return self._manifest(batch_id)

    def resume_all(self) -> None:
        """Commit every write that is staged but not yet committed."""
        with self._moving:
            for write_id in sorted(self._marked(_STAGED) - self.finished_writes()):
                self._move_in(write_id)

    def append(
        self,
        rows: DataFrame,
        batch_id: str,
        metadata: Mapping[str, Any] | None = None,
        *,
        into: str | None = None,
    ) -> Manifest:
        """Complete any interrupted commits, then append the batch unless it already exists.

        `into` is the target partition directory for rows that all belong to one partition and omit
        the partition columns. The returned manifest contains `batch_id`, `row_count`, the summary
        and the metadata of the attempt that was committed.
        """
        if manifest := self.resume(batch_id):
            return manifest
        write_id, writer = _create_writer(rows)
        staging_dir = self._writes / write_id
        if into is None:
            writer.partitionBy(*self.partition_by).parquet(staging_dir.uri)
        else:
            writer.parquet(str(staging_dir / into))
        staged_df = self.spark.read.schema(rows.schema).parquet(
            staging_dir.uri, recursiveFileLookup=True
        )
        summary = staged_df.agg(*self._aggregates()).first().asDict()
        self._stage(write_id, [{**(metadata or {}), "batch_id": batch_id, **summary}])
        return self._manifest(batch_id)

    def append_batches(self, rows: DataFrame) -> list[Manifest]:
        """Append the batches identified by the `batch_id` column, combining many per write."""
        self.resume_all()
        summaries = rows.groupBy("batch_id").agg(*self._aggregates())
        manifests = []
        for chunk in batched(summaries.toLocalIterator(), BATCHES_PER_WRITE):
            existing = {row.batch_id: self._manifest(row.batch_id) for row in chunk}
            if new_manifests := [
                row.asDict() for row in chunk if not existing[row.batch_id]
            ]:
                self._write_together(rows, new_manifests)
            manifests += [*filter(None, existing.values()), *new_manifests]
        return sorted(manifests, key=lambda manifest: manifest["batch_id"])

    def write_successor(self, rows: DataFrame, target_dir: Location) -> None:
        """Write rows to a new table, copying the batch manifests so appends stay idempotent."""
        rows.write.partitionBy(*self.partition_by).parquet(target_dir.uri)
        source = self.root / "_appends"
        target = target_dir / "_appends"
        with ThreadPoolExecutor(_FILE_CALLS_AT_ONCE) as pool:
            list(
                pool.map(
                    lambda batch: (source / batch).copy_to(target / batch),
                    source.names(),
                )
            )

    def _aggregates(self) -> list:
        return [
            F.expr(aggregate).alias(name) for name, aggregate in self._summary.items()
        ]

    def _marked(self, suffix: str) -> set[str]:
        names = self._writes.names() if self.root.is_folder() else ()
        return {name.removesuffix(suffix) for name in names if name.endswith(suffix)}

    def _batches_of(self, write_id: str) -> list[Manifest]:
        return (self._writes / f"{write_id}{_STAGED}").read_json()

    def _manifest_file(self, batch_id: str) -> Location:
        return self.root / "_appends" / folder_name(batch_id) / "_manifest.json"

    def _manifest(self, batch_id: str) -> Manifest | None:
        file = self._manifest_file(batch_id)
        return file.read_json() if file.exists() else None

    def _write_together(self, rows: DataFrame, manifests: list[Manifest]) -> None:
        batches_df = rows.filter(
            F.col("batch_id").isin([manifest["batch_id"] for manifest in manifests])
        )
        if self.partition_by and not is_clustered_by(batches_df, self.partition_by):
            batches_df = batches_df.hint("rebalance", *self.partition_by)
        write_id, writer = _create_writer(batches_df.drop("batch_id"))
        writer.partitionBy(*self.partition_by).parquet(str(self._writes / write_id))
        self._stage(write_id, manifests)

    def _stage(self, write_id: str, manifests: list[Manifest]) -> None:
        (self._writes / f"{write_id}{_STAGED}").write_json(manifests)
        self.resume_all()

    def _move_in(self, write_id: str) -> None:
        manifests = self._batches_of(write_id)
        # Skip empty files in a partitioned table; an unpartitioned table needs one for its schema.
        if (
            any(manifest["row_count"] for manifest in manifests)
            or not self.partition_by
        ):
            _merge_folders(self._writes / write_id, self.root)
        for manifest in manifests:
            if not (file := self._manifest_file(manifest["batch_id"])).exists():
                file.write_json(manifest)
        (self._writes / f"{write_id}{_DONE}").write_bytes(b"")


def write_id_filter(write_ids: Collection[str]) -> Column:
    """Build a predicate for rows from the given writes. Spark applies it before opening files."""
    return F.substring_index("_metadata.file_name", "-", 1).isin(sorted(write_ids))


def _create_writer(rows: DataFrame) -> tuple[str, DataFrameWriter]:
    write_id = uuid.uuid4().hex
    return write_id, rows.write.option("mapreduce.output.basename", write_id)


def _merge_folders(source: Location, target: Location) -> None:
    """Merge `source` into `target` concurrently, moving whole subdirectories where possible."""

    def move(path: str) -> list[str]:
        if not (target / path).exists():
            (source / path).move_to(target / path)
        elif (target / path).is_folder():
            return [f"{path}/{name}" for name in (source / path).names()]
        return []

    paths = source.names()
    with ThreadPoolExecutor(_FILE_CALLS_AT_ONCE) as pool:
        while paths:
            map_fn = pool.map if len(paths) > _FILE_CALLS_AT_ONCE else map
            paths = list(chain.from_iterable(map_fn(move, paths)))
