import json
from datetime import datetime

import pytest

from ledgerwood.errors import ModelNotFoundError
from ledgerwood.lifecycle import CHAMPION_URI, MODEL_NAME
from ledgerwood.operators.experiments import parse_receipts
from ledgerwood.plans.promotion import promote_challenger, promote_runs, roll_back
from ledgerwood.sources.registry import ModelRegistry
from ledgerwood.sources.run_log import Run
from ledgerwood.sources.saved_model import METRIC_SCHEMA
from tests.builders import (
    RECEIPT_SCHEMA,
    make_log_df,
    record,
    create_stump_registry,
    table,
    version,
)
from tests.support import collect_sorted, stopped_at


@pytest.fixture
def run(spark, tmp_path):
    return Run(spark, tmp_path / "runs", "r")


def make_receipts_df(spark, *bodies):
    rows = ((n, datetime(2025, 1, 1, n), body) for n, body in enumerate(bodies))
    return table(spark, RECEIPT_SCHEMA, rows)


def make_finished_runs(spark, **accuracies):
    """Return receipt and metric DataFrames for training runs that finished in the given order."""
    receipts_df = make_receipts_df(
        spark, *(json.dumps({"run_id": run_id}) for run_id in accuracies)
    )
    metric_rows = (
        (n, run_id, "accuracy", accuracy, datetime(2025, 1, 1))
        for n, (run_id, accuracy) in enumerate(accuracies.items())
    )
    return receipts_df, table(spark, METRIC_SCHEMA, metric_rows)


def test_receipt_must_be_single_complete_json_object(spark):
    # Every body except the first is intentionally invalid.
    valid = '{\n "run_id": "a\\u00e9", "more": {"run_id": "inner"}\n}'
    bodies = [
        valid,
        valid[:-1],
        valid + "x",
        f"{valid},{valid}",
        f"[{valid}]",
        "",
        "{'a': 1}",
    ]
    receipts_df = parse_receipts(make_receipts_df(spark, *bodies))
    actual = collect_sorted(receipts_df, "receipt_id", "is_valid", "run_id")
    assert actual == [
        (0, True, "aé"),
        *((n, False, None) for n in range(1, len(bodies))),
    ]


def test_runs_above_threshold_are_registered_once_and_latest_is_champion(
    spark, tmp_path, run
):
    versions = version(3, "champion", "audited"), version(
        9, "champion", model_name="Other"
    )
    registry = create_stump_registry(spark, tmp_path / "registry", *versions)
    runs = make_finished_runs(spark, z=0.76, at_gate=0.75, nan=float("nan"), a=0.9)
    with stopped_at(ModelRegistry, "revise", after=True):
        promote_runs(registry, *runs, run)
    result = promote_runs(registry, *runs, run)

    assert (result["registered_count"], result["champion_version"]) == (2, 5)
    assert collect_sorted(
        registry.versions(), "model_version", "training_run_id", "aliases"
    ) == [
        (3, "training-3", ["audited"]),
        (4, "z", []),
        (5, "a", ["champion"]),
        (9, "training-9", ["champion"]),
    ]
    tags = registry.versions().filter("model_version = 5").first().tags
    assert dict(tags) == {"run_id": "a", "experiment": "sk-classification"}


def test_champion_is_unchanged_when_no_run_exceeds_threshold(spark, tmp_path, run):
    registry = create_stump_registry(
        spark, tmp_path / "registry", version(1, "champion")
    )
    result = promote_runs(registry, *make_finished_runs(spark, weak=0.6), run)
    assert (result["model_version"], result["champion_version"]) == (None, 1)


def test_resolves_model_by_version_alias_or_training_run(spark, tmp_path):
    registry = create_stump_registry(
        spark, tmp_path, version(1), version(2, "champion")
    )
    for uri in (f"models:/{MODEL_NAME}/02", CHAMPION_URI, "runs:/training-2/model"):
        assert registry.resolve(uri).version == 2
    for uri in (f"models:/{MODEL_NAME}/3", CHAMPION_URI.upper(), "champion"):
        assert registry.find(uri) is None
    with pytest.raises(ModelNotFoundError):
        registry.set_alias(MODEL_NAME, "champion", 3)


@pytest.mark.parametrize(("target", "winner"), [("0", 2), ("1", 1), ("N/A", 1)])
def test_challenger_is_promoted_only_if_it_beats_champion(
    spark, tmp_path, run, target, winner
):
    registry = create_stump_registry(
        spark, tmp_path, version(1, "champion"), version(2, "challenger")
    )
    log_df = make_log_df(spark, record(1, "a", 1, spending_score=40, target=target))
    assert promote_challenger(registry, log_df, run)["champion_version"] == winner
    assert registry.resolve(CHAMPION_URI).version == winner


@pytest.mark.parametrize(
    ("champion_says", "force", "expected"),
    [(0.0, False, 1), (1.0, False, 3), (None, False, 3), (1.0, True, 1)],
)
def test_failing_champion_rolls_back_to_last_good_version(
    spark, tmp_path, run, champion_says, force, expected
):
    versions = version(1), version(2), version(3, "champion"), version(4)
    registry = create_stump_registry(spark, tmp_path, *versions)
    rows = [(1, 1.0, "1"), (2, 0.0, "1"), (3, champion_says, "1"), (4, 1.0, "1")]
    predictions_df = table(
        spark, "model_id bigint, prediction double, target string", rows
    )
    roll_back(registry, predictions_df, run, force=force)
    assert registry.resolve(CHAMPION_URI).version == expected


def test_rolled_back_version_is_not_promoted_again(spark, tmp_path, run):
    registry = create_stump_registry(
        spark, tmp_path, version(1, "champion"), version(2, "challenger")
    )
    log_df = make_log_df(spark, record(1, "a", 1, spending_score=40, target="0"))
    assert promote_challenger(registry, log_df, run)["champion_version"] == 2
    rows = [(1, 1.0, "1"), (2, 0.0, "1")]
    roll_back(
        registry,
        table(spark, "model_id long, prediction double, target string", rows),
        run,
    )
    with pytest.raises(ModelNotFoundError, match="challenger"):
        promote_challenger(registry, log_df, run)
    assert registry.resolve(CHAMPION_URI).version == 1
