"""Batch inference: enrich lists of ids with features, score them and store the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwood.lifecycle import Step
from ledgerwood.operators.enrich import MATCHED, enrich, enrich_with_status
from ledgerwood.operators.monitoring import get_latest_predictions
from ledgerwood.operators.registry import check_signature
from ledgerwood.operators.scoring import (
    find_stale_records,
    find_stale_records_incremental,
    rescore_changes,
)
from ledgerwood.operators.snapshot import get_latest_records
from ledgerwood.schema import UNLOAD_COLUMNS, WRITE_ORDER
from ledgerwood.session import small_splits
from ledgerwood.sources.csv_files import read_id_files
from ledgerwood.sources.feature_log import FeatureLog, LogPosition
from ledgerwood.sources.keyed_table import KeyedTable
from ledgerwood.sources.log_index import LogIndex
from ledgerwood.sources.registry import ModelRegistry, ModelVersion
from ledgerwood.sources.run_log import Metadata, Run, Upstream, get_input_metadata
from ledgerwood.storage.location import Location, Path
from ledgerwood.storage.scratch import materialized
from ledgerwood.storage.tables import publish, read_dataset


def enrich_id_files(
    spark: SparkSession, id_folder: Path, log_path: Path, output_root: Path, run: Run
) -> Metadata:
    """Run the enrichment job: write the current record of each listed id to the run's folder."""
    return enrich_ids(
        read_id_files(spark, id_folder), id_folder, log_path, output_root, run
    )


def enrich_ids(
    ids: DataFrame,
    id_folder: Path,
    log_path: Path,
    output_root: Path,
    run: Run,
    index: LogIndex | None = None,
) -> Metadata:
    """Enrich ids that were already read from `id_folder`. See `enrich_id_files`.

    For jobs that run often, pass an `index` to avoid scanning the log each time.
    """
    spark = ids.sparkSession
    output_folder = run.folder_in(output_root)
    if output_folder.absolute().uri.startswith(
        Location(spark, id_folder).absolute().uri + "/"
    ):
        raise ValueError(
            "enriched rows must not go below the id folder, where they'd pass for ids"
        )
    run.record_input(Step.RAW_IDS, id_folder, ids)
    upstream = [Step.RAW_IDS, *run.last_to_serve(Step.SNAPSHOT, log_path)]
    with run.step(Step.ENRICHMENT, upstream, serves=[output_folder]) as metadata:
        log = FeatureLog.existing(spark, log_path)
        records = index.records_for(ids, log) if index else log.read()
        enriched_df = enrich(ids.select("customer_id"), records).select(*UNLOAD_COLUMNS)
        metadata.update(
            get_input_metadata(ids, records),
            input_path=str(id_folder),
            feature_log=str(log_path),
            output_path=output_folder.uri,
            row_count=publish(enriched_df, output_folder).count(),
        )
    return metadata


def enrich_requests(
    requests: DataFrame,
    log: DataFrame,
    output_root: Path,
    unmatched_root: Path,
    run: Run,
) -> Metadata:
    """Write all enriched requests with their status, and copy unmatched ones to their own table."""
    output_folder = run.folder_in(output_root)
    unmatched_folder = run.folder_in(unmatched_root)
    with run.step(Step.ENRICHMENT, serves=[output_folder]) as metadata:
        output_df = publish(enrich_with_status(requests, log), output_folder)
        unmatched_df = output_df.filter(F.col("status") != MATCHED).select(
            *requests.columns, "status"
        )
        metadata.update(
            get_input_metadata(requests, log),
            output_path=output_folder.uri,
            row_count=output_df.count(),
            unmatched_path=unmatched_folder.uri,
            unmatched_count=publish(unmatched_df, unmatched_folder).count(),
        )
    return metadata


def score_folder(
    spark: SparkSession,
    registry_path: Path,
    model_uri: str,
    input_folder: Path,
    output_root: Path,
    run: Run,
) -> Metadata:
    """Run the scoring job: write each input row's `customer_id` and `prediction` to the run folder.

    The model can be a forest or any registered Python model. The input schema is validated against
    its signature first. Predictions from an earlier attempt of the same run are overwritten once
    the new ones are complete.
    """
    output_folder = run.folder_in(output_root)
    registry = ModelRegistry(spark, registry_path)
    upstream = run.last_to_serve(Step.ENRICHMENT, input_folder)
    with run.step(Step.SCORING, upstream) as metadata:
        model = registry.resolve(model_uri)
        upstream += get_model_upstream(model, registry, run)
        input_df = read_dataset(spark, input_folder)
        check_signature(model.signature, input_df.schema)
        prediction = registry.predictor(model).prediction().alias("prediction")
        with small_splits(spark):
            output_df = publish(
                input_df.select("customer_id", prediction), output_folder
            )
        metadata.update(
            get_input_metadata(input_df),
            model_uri=model.address,
            model_name=model.name,
            model_version=model.version,
            input_path=str(input_folder),
            output_path=output_folder.uri,
            row_count=output_df.count(),
        )
    return metadata


def get_model_upstream(
    model: ModelVersion, registry: ModelRegistry, run: Run
) -> list[Upstream]:
    """Return the promotion step that registered a version, or else the registry's latest one."""
    if model.registered_by is not None:
        return [(Step.PROMOTION, model.registered_by)]
    return run.last_to_serve(Step.PROMOTION, registry.root)


def refresh_predictions(
    log: FeatureLog,
    prediction_log: DataFrame,
    registry: ModelRegistry,
    model_uri: str,
    table_path: Path,
) -> DataFrame:
    """Refresh the table of current predictions and return it.

    A new table is initialized from the model's past predictions. Customers updated since their
    prediction, or last scored by another model, are rescored, and deleted customers are dropped.
    Only these changes are written. The log is read incrementally as long as the model is unchanged
    and the log has only been appended to.
    """
    model = registry.resolve(model_uri)
    table = KeyedTable(log.spark, table_path, key=["customer_id"], order=["refresh_no"])
    if not table.exists():
        null_exprs = (f"bigint(NULL) AS {column}" for column in WRITE_ORDER)
        initial_df = get_latest_predictions(prediction_log, model.model_id)
        table.replace(
            initial_df.selectExpr(
                "*", *null_exprs, "'kept' AS action", "0 AS refresh_no"
            )
        )

    checkpoint = table.last_notes()
    position = log.position()
    appended_df = None
    if checkpoint.get("model_id") == model.model_id:
        appended_df = log.appended_since(LogPosition(*checkpoint["position"]), position)
    if appended_df is None:
        stale_df = find_stale_records(
            get_latest_records(log.read()), table.read(), model.model_id
        )
    else:
        stale_df = find_stale_records_incremental(
            appended_df, table.read(), model.model_id
        )

    refresh_no = table.last_step() + 1
    audit_exprs = (f"{model.model_id}L AS model_id", f"{refresh_no} AS refresh_no")
    with materialized(stale_df) as changes_df:
        rescored_df = rescore_changes(changes_df, registry.predictor(model)).selectExpr(
            "*", *audit_exprs
        )
        table.apply_changes(
            rescored_df, lambda _: {"model_id": model.model_id, "position": position}
        )
    action = F.when(F.col("refresh_no") == refresh_no, F.col("action")).otherwise(
        "kept"
    )
    return table.read().filter("action != 'dropped'").withColumn("action", action)
