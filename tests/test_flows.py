"""End-to-end tests for the training and inference flows, including restarts after each step."""

import pytest

from ledgerwood.errors import ModelNotFoundError
from ledgerwood.lifecycle import MODEL_NAME, Step
from ledgerwood.operators.lineage import find_ancestors
from ledgerwood.operators.runs import step_states
from ledgerwood.plans import snapshots
from ledgerwood.plans.flows import (
    TrainingOutcome,
    run_inference_flow,
    run_training_flow,
)
from ledgerwood.queries import training
from ledgerwood.queries.shared_sql import CURRENT, CUSTOMER_LINES
from ledgerwood.sources.csv_files import read_customer_files, read_id_files
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.sources.registry import ModelRegistry
from ledgerwood.sources.run_log import read_run_events
from ledgerwood.sources.saved_model import SavedModel
from tests.builders import (
    HEADER,
    SMALL_FOREST,
    customer_line,
    learnable_lines,
    record,
    create_feature_log,
    create_stump_registry,
    version,
    write_lines,
)
from tests.support import collect_sorted, query_duckdb, stopped_at


def run_training_on_lines(spark, stores, input_dir, lines) -> TrainingOutcome:
    write_lines(input_dir / "customers.csv", HEADER, *lines)
    raw_df = read_customer_files(spark, input_dir)
    return run_training_flow(raw_df, input_dir, stores, "training", SMALL_FOREST)


def run_inference_on_ids(spark, stores, input_dir, *ids) -> list[tuple]:
    write_lines(input_dir / "ids.csv", "Customer_ID", *ids)
    result = run_inference_flow(
        read_id_files(spark, input_dir), input_dir, stores, "inference"
    )
    return collect_sorted(spark.read.parquet(result["output_path"]))


def test_flows_complete_after_interruption_at_each_training_step(
    spark, stores, tmp_path
):
    lines = learnable_lines(100)
    for patch_target, attr_name in [
        (FeatureLog, "append_to_hour"),
        (snapshots, "publish"),
        (SavedModel, "metrics"),
        (ModelRegistry, "revise"),
    ]:
        with stopped_at(patch_target, attr_name, after=True):
            run_training_on_lines(spark, stores, tmp_path / "raw", lines)
    outcome = run_training_on_lines(spark, stores, tmp_path / "raw", lines)

    assert outcome == TrainingOutcome(100, 100, 100, 20, 1.0, True, 1)
    assert FeatureLog(spark, stores.feature_log).read().count() == 100
    assert ModelRegistry(spark, stores.registry).versions().count() == 1
    predictions = run_inference_on_ids(
        spark, stores, tmp_path / "ids", "c1", "c2", "c2", "stranger"
    )
    assert predictions == [("c1", 1.0), ("c2", 0.0), ("c2", 0.0)]

    events_df = read_run_events(spark, stores.run_log)
    assert max(row.attempts for row in step_states(events_df).collect()) == 2
    ancestors_df = find_ancestors(events_df).filter(f"asset = '{Step.SCORING}'")
    assert {("training", Step.RAW_CUSTOMERS), ("inference", Step.RAW_IDS)} <= set(
        collect_sorted(ancestors_df, "ancestor_run_id", "ancestor_asset")
    )


def test_low_accuracy_model_does_not_replace_champion(spark, stores, tmp_path):
    create_stump_registry(spark, stores.registry, version(4, "champion"))
    unlearnable_lines = [customer_line(f"c{n}", target=str(n % 2)) for n in range(50)]
    outcome = run_training_on_lines(spark, stores, tmp_path / "raw", unlearnable_lines)
    assert (outcome.accuracy, outcome.promoted, outcome.champion_version) == (
        0.5,
        False,
        4,
    )


def test_new_rows_supersede_existing_rows_despite_clock_skew(spark, stores, tmp_path):
    create_feature_log(
        spark, stores.feature_log, record(1, "a", 4_000_000_000_000, target="1")
    )
    outcome = run_training_on_lines(
        spark, stores, tmp_path / "raw", [customer_line("a", target="")]
    )
    assert outcome == TrainingOutcome(1, 1, 0, 0, None, False, None)


def test_inference_fails_without_champion_and_resumes_once_alias_is_set(
    spark, stores, tmp_path
):
    create_feature_log(spark, stores.feature_log, record(1, "a", 1, spending_score=30))
    registry = create_stump_registry(spark, stores.registry, version(1))
    with pytest.raises(ModelNotFoundError, match="champion"):
        run_inference_on_ids(spark, stores, tmp_path / "ids", "a")

    registry.set_alias(MODEL_NAME, "champion", 1)
    assert run_inference_on_ids(spark, stores, tmp_path / "ids", "a") == [("a", 1.0)]
    states_df = step_states(read_run_events(spark, stores.run_log))
    attempts = dict(collect_sorted(states_df, "asset", "attempts"))
    assert attempts == {Step.RAW_IDS: 1, Step.ENRICHMENT: 1, Step.SCORING: 2}


def test_training_flow_matches_duckdb_counts_and_promotes_on_sample_data(
    spark, medium_data
):
    expected_sql = f"""
        WITH landed AS (
            SELECT coalesce(customer_id, 'N/A') AS customer_id, target, line_id
            FROM {CUSTOMER_LINES}),
        newest AS (
            FROM (FROM landed UNION ALL SELECT customer_id, target, -1 FROM {CURRENT})
            QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_id DESC) = 1)
        SELECT (SELECT count(*) FROM landed), count(*), count(*) FILTER (target IN ('0', '1'))
        FROM newest"""
    outcome = training.continuous_training_flow(spark, medium_data).first()
    assert [outcome[:3]] == query_duckdb(medium_data, expected_sql)
    assert abs(outcome.test_rows - outcome.labelled_rows / 5) < 2
    assert outcome.accuracy > 0.75 and outcome.promoted
