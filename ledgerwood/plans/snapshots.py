"""Build and store training snapshots from the feature log."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerwood.functions.entries import get_entry_value
from ledgerwood.functions.event_time import truncate_to_month
from ledgerwood.lifecycle import Step
from ledgerwood.operators.key_filter import KeyFilter
from ledgerwood.operators.runs import get_latest_successes
from ledgerwood.operators.snapshot import merge_changes, snapshot, snapshots_at
from ledgerwood.operators.split import SEED, with_split
from ledgerwood.schema import FOLDER_COLUMNS, RECORD_KEY, UNLOAD_COLUMNS, WRITE_ORDER
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.sources.keyed_table import KeyedTable, StepMetadata
from ledgerwood.sources.run_log import Metadata, Run, Upstream, get_input_metadata
from ledgerwood.storage.location import Location, Path, folder_name
from ledgerwood.storage.scratch import materialize, materialized
from ledgerwood.storage.tables import publish, replace_with_backup


def unload_snapshot(
    log: FeatureLog,
    output_root: Path,
    run: Run,
    cutoff: str | None = None,
    written_by: int | None = None,
    upstream: Upstream = Step.FEATURES,
    *,
    trust_folders: bool = False,
) -> Metadata:
    """Write a snapshot to the run's folder, which becomes visible only once complete.

    Appends entirely after the cutoff are skipped. `trust_folders` instead prunes all hourly
    partitions after the cutoff, which is correct only if every row is in the right partition.
    """
    folder = run.folder_in(output_root)
    with run.step(Step.SNAPSHOT, [upstream], serves=[folder, log.root]) as metadata:
        read_to_cutoff = log.read_through if trust_folders else log.read_until
        records = log.read() if cutoff is None else read_to_cutoff(cutoff)
        snapshot_df = snapshot(records, cutoff, written_by).select(
            *UNLOAD_COLUMNS,
            F.lit(cutoff).cast("string").alias("cutoff"),
            F.lit(run.id).alias("run_id"),
        )
        metadata.update(
            get_input_metadata(records),
            feature_log=log.root.uri,
            output_path=folder.uri,
            created_time=cutoff,
            write_time=written_by,
            row_count=publish(snapshot_df, folder).count(),
        )
    return metadata


def unload_training_set(
    events: DataFrame,
    log_path: Path,
    output_root: Path,
    run_log: Path,
    run_id: str | None = None,
    *,
    trust_folders: bool = False,
) -> Metadata | None:
    """Run the snapshot job: export the log as of the latest successful feature run.

    `run_id` defaults to the id reported by that run. Returns None if `events` has no successful
    feature run or the latest one has no cutoff.
    """
    spark = events.sparkSession
    feature_run = (
        get_latest_successes(events, Step.FEATURES)
        .select(
            "run_id",
            get_entry_value("metadata", "run_id").alias("reported_id"),
            get_entry_value("metadata", "created_time").alias("cutoff"),
        )
        .first()
    )
    if feature_run is None or feature_run.cutoff is None:
        return None
    return unload_snapshot(
        FeatureLog.existing(spark, log_path),
        output_root,
        Run(spark, run_log, run_id or feature_run.reported_id),
        feature_run.cutoff,
        upstream=(Step.FEATURES, feature_run.run_id),
        trust_folders=trust_folders,
    )


def backfill_snapshots(
    log: DataFrame, cutoffs: Sequence[str], output_root: Path
) -> DataFrame:
    """Overwrite one partition per cutoff and read them back. Other partitions are unchanged."""
    spark = log.sparkSession
    root = Location(spark, output_root)
    cutoffs = sorted(set(cutoffs))
    snapshots_df = snapshots_at(log, cutoffs)
    indexed_df = snapshots_df.withColumn(
        "cutoff", F.array_position(F.lit(cutoffs), F.col("cutoff"))
    )
    with root.temporary() as staging:
        indexed_df.write.partitionBy("cutoff").parquet(staging.uri)
        for index, cutoff in enumerate(cutoffs, start=1):
            # An empty snapshot has no folder yet, but must still overwrite any existing partition.
            replace_with_backup(
                root / f"cutoff={folder_name(cutoff)}",
                (staging / f"cutoff={index}").create(),
            )
    written_df = spark.read.schema(snapshots_df.schema).parquet(root.uri)
    return written_df.filter(F.col("cutoff").isin(cutoffs)).select(
        *snapshots_df.columns
    )


def write_split(records: DataFrame, output_root: Path, seed: int = SEED) -> DataFrame:
    """Write a snapshot as `split=train` and `split=test` partitions, and read both back."""
    with materialized(records) as df:
        return publish(with_split(df, seed=seed), output_root, partition_by=["split"])


def snapshot_table(spark: SparkSession, path: Path) -> KeyedTable:
    """Return the table of each customer's latest record, including tombstones.

    It is maintained by `merge_months`. `was_live` indicates whether a record replaced a live one.
    """
    return KeyedTable(spark, path, key=["customer_id"], order=WRITE_ORDER)


def merge_new_appends(log: FeatureLog, table_path: Path) -> list[StepMetadata]:
    """Run `merge_months` incrementally on a stored log, skipping previously merged appends."""
    checkpoints = Location(log.spark, table_path) / "_merged_writes"
    merged_writes = {
        write
        for name in checkpoints.names()[-1:]
        for write in (checkpoints / name).read_json()
    }
    committed_writes = log.finished_writes()
    history = merge_months(log.read(skip=merged_writes), table_path)
    if committed_writes - merged_writes:
        (checkpoints / f"{time.time_ns()}.json").write_json(sorted(committed_writes))
    return history


def merge_months(log: DataFrame, table_path: Path) -> list[StepMetadata]:
    """Merge new or changed event months into the snapshot table, oldest first.

    Returns the full merge history, with each merge's inserted, updated and deleted counts and the
    resulting number of live customers. The counts are committed atomically with the changes, along
    with a fingerprint of the month's record keys that is used for change detection.
    """
    table = snapshot_table(log.sparkSession, table_path)
    history = table.notes()
    merged_months = {
        (metadata["event_month"], metadata.pop("fingerprint", None))
        for metadata in history
    }
    fingerprint = F.sum(F.xxhash64(*RECORD_KEY).cast("decimal(38)")).cast("string")
    monthly_stats = log.groupBy(
        truncate_to_month("created_time").alias("event_month")
    ).agg(F.count("*").alias("log_rows"), fingerprint.alias("fingerprint"))
    for month in (
        materialize(monthly_stats.dropna()).orderBy("event_month").toLocalIterator()
    ):
        if (month.event_month, month.fingerprint) not in merged_months:
            previous_live_count = history[-1]["live_customers"] if history else 0
            history.append(_merge_month(log, month, previous_live_count, table))
    return history


def _merge_month(
    log: DataFrame, month: Row, previous_live_count: int, table: KeyedTable
) -> StepMetadata:
    report = {"event_month": month.event_month, "log_rows": month.log_rows}

    def summarise_changes(changes: DataFrame) -> StepMetadata:
        counts = changes.selectExpr(
            "count_if(NOT was_live AND NOT is_deleted) AS inserted",
            "count_if(was_live AND NOT is_deleted) AS updated",
            "count_if(was_live AND is_deleted) AS deleted",
        ).first()
        live_count = previous_live_count + counts.inserted - counts.deleted
        report.update(counts.asDict(), live_customers=live_count)
        return report | {"fingerprint": month.fingerprint}

    # The prefix predicate is pushed down to Parquet, which skips files from other months.
    has_prefix = F.col("created_time").startswith(month.event_month)
    in_month = has_prefix & (truncate_to_month("created_time") == month.event_month)
    records = log.filter(in_month).drop(*FOLDER_COLUMNS)
    existing_df = (
        KeyFilter(records).maybe_in(table.read())
        if table.exists()
        else records.limit(0)
    )
    table.apply_changes(merge_changes(records, existing_df), summarise_changes)
    return report
