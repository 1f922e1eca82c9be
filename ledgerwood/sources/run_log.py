"""Run log recording the metadata, inputs and status of each step in each run."""

import hashlib
import logging
import os.path
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerwood.functions.entries import ENTRIES_TYPE
from ledgerwood.lifecycle import DEFAULT_RUN_ID, Status
from ledgerwood.storage.location import (
    Location,
    Path,
    folder_name,
    java_array_to_strings,
)
from ledgerwood.storage.tables import create_small_dataframe

EVENT_SCHEMA = (
    "event_id bigint, run_id string, asset string, status string, event_time timestamp_ntz, "
    f"reason string, metadata {ENTRIES_TYPE}, "
    "upstream array<struct<asset: string, run_id: string>>"
)

Metadata = dict[str, Any]
# A step name in the same run, or a (step, run_id) pair for another run.
Upstream = str | tuple[str, str]

logger = logging.getLogger(__name__)


def new_run_id() -> str:
    """Generate a unique run ID."""
    return str(uuid.uuid4())


def read_run_events(spark: SparkSession, run_log: Path) -> DataFrame:
    """Read the events of all runs in the schema expected by the run and lineage reports."""
    if not Location(spark, run_log).exists():
        return create_small_dataframe(spark, EVENT_SCHEMA)
    return (
        spark.read.schema(EVENT_SCHEMA)
        .option("recursiveFileLookup", True)
        .json(str(run_log))
    )


def get_input_metadata(*dfs: DataFrame) -> Metadata:
    """Return input paths and a `data_version` that changes when files are added or removed."""
    file_lists = (
        sorted(java_array_to_strings(df.sparkSession, df._jdf.inputFiles()))
        for df in dfs
    )
    files = [paths for paths in file_lists if paths]
    input_paths = (
        paths[0] if len(paths) == 1 else os.path.commonprefix(paths).rpartition("/")[0]
        for paths in files
    )
    version = hashlib.sha256(repr(files).encode()).hexdigest()[:16]
    return (
        {"input_files": ",".join(input_paths), "data_version": version} if files else {}
    )


class Run:
    """Event log for a single run. Each event is a separate file, so runs never conflict."""

    def __init__(self, spark: SparkSession, run_log: Path, run_id: str | None = None):
        self.id = DEFAULT_RUN_ID if run_id is None else run_id
        self._spark = spark
        self._events = self.folder_in(run_log)
        self._served = Location(spark, run_log) / "_served"

    def folder_in(self, root: Path) -> Location:
        """Return this run's directory under `root`, escaping the ID to prevent path traversal."""
        return Location(self._spark, root) / folder_name(self.id)

    def result(self, step: str) -> Metadata | None:
        """Return the metadata from the step's latest success in this run, or None."""
        success_files = [
            name
            for name in self._events.names()
            if name.endswith(_event_file_suffix(step, Status.SUCCEEDED))
        ]
        if not success_files:
            return None
        event = (self._events / success_files[-1]).read_json()
        return {entry["entry_key"]: entry["entry_value"] for entry in event["metadata"]}

    def last_to_serve(self, step: str, location: Path) -> list[Upstream]:
        """Return `[(step, run_id)]` for the last run in which `step` wrote `location`, or `[]`."""
        lineage_dir = self._notes_on(step, location)
        return [
            (step, (lineage_dir / name).read_json())
            for name in lineage_dir.names()[-1:]
        ]

    @contextmanager
    def step(
        self, step: str, upstream: Sequence[Upstream] = (), serves: Sequence[Path] = ()
    ) -> Iterator[Metadata]:
        """Log a step's start and end events, yielding a metadata dict for the caller to populate.

        `serves` lists output locations. Later steps that read them can find this step as upstream.
        """
        metadata: Metadata = {"job_id": self._spark.sparkContext.applicationId}
        self._record(step, Status.RUNNING)
        try:
            yield metadata
        except KeyboardInterrupt:
            self._record(step, Status.CANCELLED, reason="interrupted")
            raise
        except Exception as error:
            self._record(step, Status.FAILED, reason=f"{type(error).__name__}: {error}")
            raise
        for location in serves:
            (self._notes_on(step, location) / f"{time.time_ns()}.json").write_json(
                self.id
            )
        sources = [
            (source, self.id) if isinstance(source, str) else source
            for source in upstream
        ]
        self._record(
            step,
            Status.SUCCEEDED,
            metadata=[
                {"entry_key": key, "entry_value": value}
                for key, value in metadata.items()
            ],
            upstream=[{"asset": asset, "run_id": run_id} for asset, run_id in sources],
        )

    def record_input(
        self, step: str, location: Path, df: DataFrame, count: int | None = None
    ) -> None:
        """Record a raw input once per run so that lineage can be traced back to it."""
        if self.result(step) is None:
            with self.step(step) as metadata:
                row_count = df.count() if count is None else count
                metadata.update(
                    get_input_metadata(df), raw_data=str(location), row_count=row_count
                )

    def _notes_on(self, step: str, location: Path) -> Location:
        uri = Location(self._spark, location).absolute().uri
        return (
            self._served / folder_name(step) / hashlib.sha256(uri.encode()).hexdigest()
        )

    def _record(self, step: str, status: Status, **fields: Any) -> None:
        event_id = time.time_ns()
        event = {
            "event_id": event_id,
            "run_id": self.id,
            "asset": step,
            "status": status,
            "event_time": datetime.now(UTC).replace(tzinfo=None).isoformat(),
            **fields,
        }
        (self._events / f"{event_id}{_event_file_suffix(step, status)}").write_json(
            event
        )
        logger.info("run %s: %s %s", self.id, step, status)


def _event_file_suffix(step: str, status: Status) -> str:
    return f".{folder_name(step)}.{status}.json"
