"""CLI commands, one per job. Parameters become options, and the return value is the job report."""

import pickle
from collections.abc import Callable
from dataclasses import asdict
from itertools import product
from typing import Any

from ledgerwood.errors import LedgerwoodError
from ledgerwood.functions.event_time import datetime_to_epoch_millis
from ledgerwood.lifecycle import CHAMPION_URI, MODEL_NAME, Status
from ledgerwood.operators.encoding import DECLARED_ENCODING
from ledgerwood.operators.forest import DEFAULT_SETTINGS, ForestSettings
from ledgerwood.operators.lineage import raw_input_impact, run_report
from ledgerwood.operators.snapshot import snapshot as current_records
from ledgerwood.plans import feedback, upkeep
from ledgerwood.plans.features import (
    backfill_deliveries,
    get_run_encoding,
    engineer_features,
)
from ledgerwood.plans.flows import Stores, run_inference_flow, run_training_flow
from ledgerwood.plans.inference import (
    enrich_id_files,
    refresh_predictions,
    score_folder,
)
from ledgerwood.plans.ingest import bulk_load, ingest_records
from ledgerwood.plans.promotion import promote_challenger, promote_runs, roll_back
from ledgerwood.plans.raw_files import explore_files, validate_raw_files
from ledgerwood.plans.snapshots import (
    backfill_snapshots,
    merge_new_appends,
    unload_training_set,
)
from ledgerwood.plans.training import train_model, tune_model
from ledgerwood.queries.catalog import all_queries
from ledgerwood.schema import ID_FILE_COLUMNS, RAW_COLUMNS
from ledgerwood.sources.csv_files import (
    read_customer_files,
    read_id_files,
    restore_files,
)
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.sources.prediction_log import PredictionLog, read_predictions
from ledgerwood.sources.registry import ModelRegistry
from ledgerwood.sources.run_log import Run, new_run_id, read_run_events
from ledgerwood.sources.saved_model import read_metrics, read_receipts
from ledgerwood.storage.location import Location
from ledgerwood.storage.tables import publish, read_dataset, stream_table
from ledgerwood.streaming.inference import score_new_files, score_request_stream
from ledgerwood.streaming.ingest import (
    ingest_files,
    ingest_record_stream,
    maintain_online_table,
)
from ledgerwood.streaming.monitors import MONITORS
from ledgerwood.streaming.retraining import retrain_on_new_files

COMMANDS: list[Callable[..., Any]] = []


def _register_command(function: Callable[..., Any]) -> Callable[..., Any]:
    COMMANDS.append(function)
    return function


@_register_command
def explore(spark, raw):
    """Profile raw customer files: count classes, statuses and candidate one-hot columns."""
    explore_files(spark, raw).orderBy("section", "item").show(1000, truncate=60)


@_register_command
def check_files(spark, raw, output):
    """Validate the headers of raw customer files and split their lines into valid and suspect."""
    return validate_raw_files(spark, raw, output)


@_register_command
def restore(spark, rows, output, id_files=False):
    """Restore files archived in a line table to a landing directory for reprocessing."""
    restore_files(
        read_dataset(spark, rows), output, ID_FILE_COLUMNS if id_files else RAW_COLUMNS
    )


@_register_command
def features(spark, raw, log, run_log, run_id=None, run_time=None, encoding="refit"):
    """Impute and encode raw customer files, and append them to the feature log."""
    if encoding == "refit":
        fitted_encoding = None
    elif encoding == "declared":
        fitted_encoding = DECLARED_ENCODING
    else:
        fitted_encoding = get_run_encoding(FeatureLog(spark, log), encoding)
    run = Run(spark, run_log, run_id or new_run_id())
    return engineer_features(spark, raw, log, run, run_time, fitted_encoding)


@_register_command
def backfill(spark, rows, log):
    """Backfill historical deliveries that are missing from the feature log."""
    return backfill_deliveries(read_dataset(spark, rows), log)


@_register_command
def load(spark, rows, log, run_id=None, run_time=None):
    """Bulk load encoded rows into the feature log without validation."""
    return bulk_load(read_dataset(spark, rows), log, run_id or new_run_id(), run_time)


@_register_command
def ingest(spark, rows, failed, log=None, online=None, run_id=None):
    """Validate staged records and write them to the offline store, the online store or both."""
    records_df = read_dataset(spark, rows)
    return ingest_records(
        records_df, run_id or new_run_id(), failed, log_path=log, online_path=online
    )


@_register_command
def snapshot(spark, log, output, run_log, run_id=None, trust_folders=False):
    """Export the training set as of the last successful feature run."""
    events_df = read_run_events(spark, run_log)
    report = unload_training_set(
        events_df, log, output, run_log, run_id, trust_folders=trust_folders
    )
    if report is None:
        raise LedgerwoodError(f"{run_log} holds no successful feature run")
    return report


@_register_command
def past_snapshots(spark, log, cutoffs, output):
    """Write point-in-time training sets for multiple cutoffs in one scan of the feature log."""
    return {
        "row_count": backfill_snapshots(
            _read_feature_log(spark, log), cutoffs, output
        ).count()
    }


@_register_command
def merge(spark, log, output):
    """Incrementally merge new feature log appends into a snapshot table."""
    return merge_new_appends(FeatureLog.existing(spark, log), output)


@_register_command
def train(
    spark,
    rows,
    model_folder,
    run_log,
    run_id=None,
    trees=DEFAULT_SETTINGS.trees,
    max_depth=DEFAULT_SETTINGS.max_depth,
    max_bins=DEFAULT_SETTINGS.max_bins,
):
    """Fit and evaluate a random forest on a snapshot, and save it with its metrics and receipt."""
    run = Run(spark, run_log, run_id or new_run_id())
    return train_model(
        spark, rows, model_folder, run, ForestSettings(trees, max_depth, max_bins)
    )


@_register_command
def tune(
    spark,
    rows,
    model_folder,
    run_log,
    depths,
    bins,
    run_id=None,
    trees=DEFAULT_SETTINGS.trees,
):
    """Train like `train`, selecting max depth and max bins by grid search on a validation set."""
    param_grid = [ForestSettings(trees, *params) for params in product(depths, bins)]
    run = Run(spark, run_log, run_id or new_run_id())
    return tune_model(spark, rows, model_folder, run, param_grid)


@_register_command
def register(spark, model_file, inputs, registry, model_name=MODEL_NAME):
    """Register a pickled Python model that has a predict method.

    Unpickling can execute arbitrary code, so only use trusted files.
    """
    model = pickle.loads(Location(spark, model_file).read_bytes())
    version = ModelRegistry(spark, registry).register_python_model(
        model_name, model, dict(inputs)
    )
    return {"address": version.address}


@_register_command
def promote(spark, models, registry, run_log, run_id=None, model_name=MODEL_NAME):
    """Register trained models above the accuracy threshold and promote the last one to champion."""
    receipts_df = read_receipts(spark, models)
    metrics_df = read_metrics(spark, models)
    run = Run(spark, run_log, run_id or new_run_id())
    return promote_runs(
        ModelRegistry(spark, registry), receipts_df, metrics_df, run, model_name
    )


@_register_command
def challenge(spark, log, registry, run_log, model_name=MODEL_NAME):
    """Promote the challenger if it outperforms the champion on the current snapshot."""
    snapshot_df = current_records(_read_feature_log(spark, log))
    run = Run(spark, run_log, new_run_id())
    return promote_challenger(
        ModelRegistry(spark, registry), snapshot_df, run, model_name
    )


@_register_command
def rollback(spark, predictions, registry, run_log, model_name=MODEL_NAME, force=False):
    """Roll back to an earlier version if the champion fails the accuracy check in production."""
    predictions_df = read_predictions(spark, predictions)
    run = Run(spark, run_log, new_run_id())
    return roll_back(
        ModelRegistry(spark, registry), predictions_df, run, model_name, force=force
    )


@_register_command
def set_alias(spark, registry, alias, version, model_name=MODEL_NAME):
    """Assign an alias to a registered model version."""
    return {
        alias: ModelRegistry(spark, registry)
        .set_alias(model_name, alias, version)
        .address
    }


@_register_command
def enrich(spark, ids, log, output, run_log, run_id=None):
    """Export the current features for the requested ids."""
    return enrich_id_files(
        spark, ids, log, output, Run(spark, run_log, run_id or new_run_id())
    )


@_register_command
def score(spark, registry, address, rows, output, run_log, run_id=None):
    """Score enriched rows with a registered model."""
    return score_folder(
        spark, registry, address, rows, output, Run(spark, run_log, run_id)
    )


@_register_command
def log_predictions(
    spark,
    rows,
    log,
    registry,
    predictions,
    run_log,
    address=CHAMPION_URI,
    run_time=None,
):
    """Score each request batch as a separate run and write the results to a prediction log."""
    return feedback.log_predictions(
        read_dataset(spark, rows),
        _read_feature_log(spark, log),
        ModelRegistry(spark, registry),
        PredictionLog(spark, predictions),
        Run(spark, run_log, new_run_id()),
        address,
        run_time,
    )


@_register_command
def attach_outcomes(spark, rows, predictions, run_log):
    """Attach ground-truth targets from later deliveries to unlabelled rows in a prediction log."""
    prediction_log = PredictionLog(spark, predictions)
    run = Run(spark, run_log, new_run_id())
    return feedback.attach_outcomes(read_dataset(spark, rows), prediction_log, run)


@_register_command
def rescore(spark, log, predictions, registry, output, address=CHAMPION_URI):
    """Refresh the current predictions table, rescoring only the customers that have changed."""
    history_df = read_predictions(spark, predictions)
    model_registry = ModelRegistry(spark, registry)
    refreshed_df = refresh_predictions(
        FeatureLog.existing(spark, log), history_df, model_registry, address, output
    )
    return dict(refreshed_df.groupBy("action").count().collect())


@_register_command
def training_flow(
    spark,
    raw,
    log,
    registry,
    run_log,
    output,
    run_id=None,
    trees=DEFAULT_SETTINGS.trees,
    max_depth=DEFAULT_SETTINGS.max_depth,
    max_bins=DEFAULT_SETTINGS.max_bins,
):
    """Execute the features, snapshot, train and promote steps in a single run."""
    result = run_training_flow(
        read_customer_files(spark, raw),
        raw,
        Stores(log, registry, run_log, output),
        run_id or new_run_id(),
        ForestSettings(trees, max_depth, max_bins),
    )
    return asdict(result)


@_register_command
def inference_flow(
    spark, ids, log, registry, run_log, output, run_id=None, address=CHAMPION_URI
):
    """Execute the enrich and score steps in a single run."""
    ids_df = read_id_files(spark, ids)
    stores = Stores(log, registry, run_log, output)
    return run_inference_flow(ids_df, ids, stores, run_id or new_run_id(), address)


@_register_command
def delete(spark, rows, log):
    """Append tombstones for the customer_id values in a Parquet table."""
    return upkeep.delete_customers(
        FeatureLog.existing(spark, log), read_dataset(spark, rows)
    )


@_register_command
def compact(spark, log, horizon, output):
    """Rewrite the log, dropping duplicates and records superseded before the retention horizon."""
    upkeep.compact_log(
        FeatureLog.existing(spark, log), datetime_to_epoch_millis(horizon), output
    )


@_register_command
def purge(spark, log, output):
    """Rewrite the log, dropping all rows for deleted customers."""
    return {
        "purged_customers": upkeep.purge_log(
            FeatureLog.existing(spark, log), output
        ).count()
    }


@_register_command
def refile(spark, log, output):
    """Rewrite the log, repartitioning rows by UTC event time."""
    upkeep.repartition_log_by_event_time(FeatureLog.existing(spark, log), output)


@_register_command
def publish_log(spark, log, output):
    """Copy appends that are missing from the destination log. Safe for object stores."""
    return {"appends": len(upkeep.publish_log(FeatureLog.existing(spark, log), output))}


@_register_command
def stream_features(spark, raw, log, run_log, checkpoint, every=None):
    """Append raw customer files to the feature log as they land."""
    ingest_files(spark, raw, log, run_log, checkpoint, every).awaitTermination()


@_register_command
def stream_records(spark, rows, log, failed, checkpoint, every=None):
    """Stream staged records into the feature log, appending each exactly once."""
    records_df = stream_table(spark, rows)
    ingest_record_stream(records_df, log, failed, checkpoint, every).awaitTermination()


@_register_command
def stream_online(spark, log, online, checkpoint, every=None):
    """Keep the online table of latest values in sync with the feature log."""
    records_df = FeatureLog.existing(spark, log).stream()
    maintain_online_table(records_df, online, checkpoint, every).awaitTermination()


@_register_command
def stream_scores(spark, rows, online, registry, output, checkpoint, every=None):
    """Score requests as they arrive, using the champion version at scoring time."""
    requests_df = stream_table(spark, rows)
    score_request_stream(
        requests_df, online, registry, output, checkpoint, every
    ).awaitTermination()


@_register_command
def stream_training(
    spark,
    raw,
    log,
    registry,
    run_log,
    output,
    checkpoint,
    every=None,
    trees=DEFAULT_SETTINGS.trees,
    max_depth=DEFAULT_SETTINGS.max_depth,
    max_bins=DEFAULT_SETTINGS.max_bins,
):
    """Run the training flow whenever raw customer files land."""
    stores = Stores(log, registry, run_log, output)
    settings = ForestSettings(trees, max_depth, max_bins)
    retrain_on_new_files(
        spark, raw, stores, checkpoint, every, settings
    ).awaitTermination()


@_register_command
def stream_inference(
    spark, ids, log, registry, run_log, output, checkpoint, every=None
):
    """Run the inference flow whenever id files land."""
    stores = Stores(log, registry, run_log, output)
    score_new_files(spark, ids, stores, checkpoint, every).awaitTermination()


@_register_command
def monitor(spark, kind, rows, output, checkpoint, every=None):
    """Maintain running counts of incoming raw rows, staged records or predictions."""
    stream_monitor = MONITORS[kind](spark, output)
    prediction_log = PredictionLog(spark, rows)
    stream_df = (
        prediction_log.stream()
        if prediction_log.exists()
        else stream_table(spark, rows)
    )
    stream_monitor.start(stream_df, checkpoint, every).awaitTermination()
    stream_monitor.read().show()


@_register_command
def runs(spark, run_log, output=None):
    """Report each step's status, row count and lineage, and each raw input's downstream impact."""
    events_df = read_run_events(spark, run_log)
    steps_df = run_report(events_df)
    reports = {
        "steps": steps_df.orderBy(
            steps_df.status == Status.SUCCEEDED, "run_id", "ancestor_count"
        ),
        "impact": raw_input_impact(events_df).orderBy("raw_data"),
    }
    for name, report_df in reports.items():
        if output:
            publish(report_df, Location(spark, output) / name)
        else:
            report_df.show(1000, truncate=200)


@_register_command
def query(spark, name, data, output=None):
    """Run a query on a data directory, and write the result as Parquet or show its first rows."""
    result_df = all_queries()[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _read_feature_log(spark, log):
    return FeatureLog.existing(spark, log).read()
