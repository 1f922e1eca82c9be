"""A merge-on-read table with one row per key, updated in atomic steps."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerwood.operators.key_filter import KeyFilter
from ledgerwood.operators.snapshot import greatest_per_key
from ledgerwood.session import limit_sort_partition_size
from ledgerwood.storage.location import Location, Path
from ledgerwood.storage.tables import estimate_size_bytes

StepMetadata = dict[str, Any]
MetadataFn = Callable[[DataFrame], StepMetadata]

_FULL = "full"
_CHANGES = "changes"
# Maximum number of steps merged on read, regardless of their size.
_MAX_STEPS = 500


class KeyedTable:
    """A single-writer table that keeps the latest row per key according to the `order` columns.

    Upserts are therefore idempotent and order-independent. Each step is a numbered directory that
    is committed by writing its `_step.json`. An upsert writes only its own rows, which reads merge
    with the latest full snapshot. The table is compacted into a new snapshot once at least
    `compact_after` upserts total half the snapshot's size, keeping the rewrite cost proportional
    to the volume of changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Path,
        key: Sequence[str],
        order: Sequence[str],
        compact_after: int = 24,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.key = tuple(key)
        self.order = tuple(order)
        self.compact_after = compact_after

    def exists(self) -> bool:
        """Return whether any step has been committed."""
        return bool(self._steps())

    def read(self) -> DataFrame:
        """Read the current state of the table. Later steps don't affect the returned DataFrame.

        While the upserts are small, only potentially affected keys are shuffled for the merge.
        """
        live_steps = self._live_steps()
        if not live_steps:
            raise FileNotFoundError(f"nothing was written to {self.root} yet")
        schema = StructType.fromJson(
            (live_steps[-1] / "_step.json").read_json()["schema"]
        )
        base_df = self.spark.read.schema(schema).parquet(live_steps[0].uri)
        if len(live_steps) == 1:
            return base_df
        changes_df = self.spark.read.schema(schema).parquet(*map(str, live_steps[1:]))
        limit_sort_partition_size(
            self.spark, estimate_size_bytes(base_df) + estimate_size_bytes(changes_df)
        )
        if _has_large_changes(live_steps):
            return greatest_per_key(base_df.union(changes_df), self.key, self.order)
        changed_keys = KeyFilter(changes_df, self.key)
        merged_df = greatest_per_key(
            changed_keys.maybe_in(base_df).union(changes_df), self.key, self.order
        )
        return changed_keys.surely_not_in(base_df).union(merged_df)

    def upsert(self, df: DataFrame) -> None:
        """Deduplicate `df` by key and merge it into the table."""
        self.apply_changes(greatest_per_key(df, self.key, self.order))

    def apply_changes(
        self, df: DataFrame, metadata_fn: MetadataFn | None = None
    ) -> None:
        """Merge `df`, which must have unique keys, into the table.

        `metadata_fn` is called with the written rows, and its result is committed in the same step.
        """
        self._write_step(df, _CHANGES, metadata_fn)
        live_steps = self._live_steps()
        if len(live_steps) > _MAX_STEPS or (
            len(live_steps) > self.compact_after and _has_large_changes(live_steps)
        ):
            self.replace(self.read())

    def replace(self, df: DataFrame, metadata_fn: MetadataFn | None = None) -> None:
        """Overwrite the table. `df` must have unique keys and may be derived from the table."""
        self._write_step(df, _FULL, metadata_fn)

    def last_step(self) -> int:
        """Return the latest step number, which increases monotonically, or 0 if there is none."""
        return max((_parse_step_number(step.name) for step in self._steps()), default=0)

    def notes(self) -> list[StepMetadata]:
        """Return all non-empty step metadata, oldest first."""
        step_metadata = (
            (step / "_step.json").read_json()["notes"] for step in self._steps()
        )
        return [metadata for metadata in step_metadata if metadata]

    def last_notes(self) -> StepMetadata:
        """Return the latest non-empty step metadata, or an empty dict if there is none."""
        step_metadata = (
            (step / "_step.json").read_json()["notes"]
            for step in reversed(self._steps())
        )
        return next(filter(None, step_metadata), {})

    def superseded(self) -> list[str]:
        """List directories whose Parquet files new readers no longer need, for retention cleanup."""
        steps = self._steps()
        return [step.uri for step in steps[: _last_full_step_index(steps)]]

    def _steps(self) -> list[Location]:
        return [self.root / name for name in self.root.folders_with("_step.json")]

    def _live_steps(self) -> list[Location]:
        steps = self._steps()
        return steps[_last_full_step_index(steps) :]

    def _write_step(
        self, df: DataFrame, kind: str, metadata_fn: MetadataFn | None
    ) -> None:
        # An interrupted step leaves its directory behind, and its number is not reused.
        step_number = 1 + max(map(_parse_step_number, self.root.names()), default=0)
        step = self.root / f"{step_number:010d}-{kind}"
        df.write.parquet(step.uri)
        metadata = metadata_fn and metadata_fn(
            self.spark.read.schema(df.schema).parquet(step.uri)
        )
        (step / "_step.json").write_json(
            {"schema": df.schema.jsonValue(), "notes": metadata}
        )


def _parse_step_number(step_name: str) -> int:
    return int(step_name.partition("-")[0])


def _last_full_step_index(steps: Sequence[Location]) -> int:
    return max(
        (index for index, step in enumerate(steps) if step.name.endswith(_FULL)),
        default=0,
    )


def _has_large_changes(live_steps: Sequence[Location]) -> bool:
    base_size, *change_sizes = (step.size() for step in live_steps)
    return 2 * sum(change_sizes) >= base_size
