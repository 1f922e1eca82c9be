from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerwood.errors import (
    IncompleteModelError,
    ModelNotFoundError,
    SchemaMismatchError,
    SizeLimitExceededError,
)
from ledgerwood.lifecycle import CHAMPION_URI, MODEL_NAME
from ledgerwood.operators import trees
from ledgerwood.operators.evaluation import compute_threshold_curve
from ledgerwood.operators.scoring import batch_prediction
from ledgerwood.operators.trees import Forest
from ledgerwood.plans.inference import refresh_predictions, score_folder
from ledgerwood.queries.scoring import batch_inference_job
from ledgerwood.sources.registry import NODE_SCHEMA, VERSION_SCHEMA, ModelRegistry
from ledgerwood.sources.run_log import Run
from ledgerwood.storage.tables import create_small_dataframe
from tests.builders import (
    PREDICTION_SCHEMA,
    STAGED_SCHEMA,
    make_log_df,
    node,
    record,
    create_feature_log,
    create_stump_registry,
    table,
    tombstone,
    version,
    write_parquet,
)
from tests.support import read_data_files, collect_sorted, corrupt_files


def random_tree(rng: Random, tree_no: int, node_no: int = 0) -> list[dict]:
    """Generate a tree of up to 12 levels. Tree 0 is complete; later trees tend to be sparser."""
    if node_no >= 2**11 - 1 or rng.random() < tree_no / 25:
        return [node(tree_no, node_no, rng.random())]
    left, right = 2 * node_no + 1, 2 * node_no + 2
    split = (left, right, rng.choice(["a", "b.c", "d"]), float(rng.randrange(-3, 4)))
    descendants = random_tree(rng, tree_no, left) + random_tree(rng, tree_no, right)
    return [node(tree_no, node_no, rng.random(), split), *descendants]


def reference_forest_score(nodes: list[dict], row: dict) -> float:
    nodes_by_key = {(n["tree_no"], n["node_no"]): n for n in nodes}
    probabilities = []
    for tree_no in sorted({n["tree_no"] for n in nodes}):
        current = nodes_by_key[tree_no, 0]
        while current["left_no"] != -1:
            branch = (
                "left_no"
                if (row[current["feature"]] or 0) <= current["threshold"]
                else "right_no"
            )
            current = nodes_by_key[tree_no, current[branch]]
        probabilities.append(current["share_1"])
    return sum(probabilities) / len(probabilities)


@pytest.fixture
def score(spark, tmp_path):
    """Return a scoring job runner. The default model (v2) predicts 1 if spending_score > 50."""
    create_stump_registry(spark, tmp_path / "registry", version(2))

    def run_job(schema, rows, run_id=None, model_uri=f"models:/{MODEL_NAME}/2"):
        write_parquet(tmp_path / "input.parquet", schema, rows)
        paths = tmp_path / "input.parquet", tmp_path / "out"
        run = Run(spark, tmp_path / "runs", run_id)
        result = score_folder(spark, tmp_path / "registry", model_uri, *paths, run)
        return collect_sorted(spark.read.parquet(result["output_path"]))

    return run_job


def test_forest_scores_match_reference_implementation(spark):
    rng = Random(3)
    nodes = [n for tree_no in range(12) for n in random_tree(rng, tree_no)]
    rng.shuffle(nodes)
    values = [None, -(2**31), 2**31 - 1, *range(-3, 4)]
    inputs = [
        (*rng.choices(values, k=3), should_score)
        for should_score in [True, False, None] * 100
    ]
    df = table(spark, "a int, `b.c` int, d int, is_wanted boolean", inputs)

    forest = Forest.of_nodes(
        create_small_dataframe(spark, NODE_SCHEMA, nodes + nodes[:5])
    )
    score_columns = {
        "score": forest.score(),
        "if_wanted": forest.score(only=F.col("is_wanted")),
    }
    for row in df.withColumns(score_columns).collect():
        assert row.score == pytest.approx(
            reference_forest_score(nodes, row.asDict()), abs=1e-12
        )
        assert row.if_wanted == (row.score if row.is_wanted else None)


def test_tied_score_predicts_zero(spark):
    forest = Forest.of_nodes(
        create_small_dataframe(spark, NODE_SCHEMA, [node(0, 0, 0.25), node(1, 0, 0.75)])
    )
    assert collect_sorted(
        spark.range(1).select(forest.score(), forest.prediction())
    ) == [(0.5, 0.0)]


def test_rejects_forest_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(trees, "MAX_FOREST_NODES", 1)
    with pytest.raises(SizeLimitExceededError):
        Forest.of_nodes(
            create_small_dataframe(
                spark, NODE_SCHEMA, [node(0, 0, 0.0), node(1, 0, 1.0)]
            )
        )


def test_batch_prediction_passes_features_by_name(spark):
    df = table(spark, "a int, `b.c` int", [(1, 2), (None, 3)])
    prediction = batch_prediction(
        lambda batch: 10 * batch["a"] + batch["b.c"], ["b.c", "a"]
    )
    assert sorted(collect_sorted(df.select(prediction))) == [(3.0,), (12.0,)]


def test_job_scores_all_rows_and_resolves_columns_by_name(score, tmp_path):
    high_spender = {"Customer_ID": "a", "Spending_score": 51, "Target": "0"}
    predictions = score(
        "Target string, Spending_score int, Customer_ID string",
        [high_spender, high_spender, {}],
    )
    assert predictions == [("a", 1.0), ("a", 1.0), (None, 0.0)]
    assert (tmp_path / "out" / "default_run").exists()


def test_rerun_overwrites_only_its_own_predictions(score, tmp_path):
    schema = "customer_id string, spending_score int"
    score(schema, [{"customer_id": "a"}], "first")
    score(schema, [{"customer_id": "b"}], "second")
    first_run_files = read_data_files(tmp_path / "out" / "first")
    assert score(schema, [{"customer_id": "c"}], "second") == [("c", 0.0)]
    assert read_data_files(tmp_path / "out" / "first") == first_run_files


@pytest.mark.parametrize("columns", ["age int", "spending_score double"])
def test_rejects_input_not_matching_model_signature(score, tmp_path, columns):
    with pytest.raises(SchemaMismatchError, match="spending_score"):
        score(f"customer_id string, {columns}", [{}])
    assert not (tmp_path / "out").exists()


def test_unresolved_model_uri_fails_job(score):
    with pytest.raises(ModelNotFoundError):
        score("customer_id string, spending_score int", [{}], model_uri=CHAMPION_URI)


def test_rescores_only_changed_customers_until_champion_changes(spark, tmp_path):
    registry = create_stump_registry(
        spark, tmp_path / "registry", version(1, "champion"), version(2)
    )

    def refresh(*records):
        history_df = create_small_dataframe(spark, PREDICTION_SCHEMA)
        log = create_feature_log(spark, tmp_path / f"log of {len(records)}", *records)
        current_df = refresh_predictions(
            log, history_df, registry, CHAMPION_URI, tmp_path / "current"
        )
        return collect_sorted(current_df, "customer_id", "action", "prediction")

    initial_records = [
        record(n, customer_id, 1, spending_score=30)
        for n, customer_id in enumerate("abc")
    ]
    updated_records = [
        *initial_records,
        record(3, "b", 2, spending_score=10),
        tombstone(4, "c", 2),
    ]
    assert refresh(*initial_records) == [
        (customer_id, "scored", 1.0) for customer_id in "abc"
    ]
    assert refresh(*updated_records) == [("a", "kept", 1.0), ("b", "scored", 0.0)]
    last_commit_df = spark.read.parquet(str(max((tmp_path / "current").glob("0*"))))
    assert collect_sorted(last_commit_df, "customer_id") == [("b",), ("c",)]
    registry.set_alias(MODEL_NAME, "champion", 2)
    assert refresh(*updated_records) == [("a", "scored", 0.0), ("b", "scored", 0.0)]


def test_rescoring_reads_only_new_appends_and_ignores_stale_records(spark, tmp_path):
    registry = create_stump_registry(
        spark, tmp_path / "registry", version(1, "champion")
    )
    initial_records = [
        record(n, customer_id, 5, spending_score=30)
        for n, customer_id in enumerate("abc")
    ]
    log = create_feature_log(
        spark, tmp_path / "log", *initial_records, tombstone(3, "gone", 5)
    )

    def refresh():
        history_df = create_small_dataframe(spark, PREDICTION_SCHEMA)
        current_df = refresh_predictions(
            log, history_df, registry, CHAMPION_URI, tmp_path / "current"
        )
        return collect_sorted(current_df, "customer_id", "action", "prediction")

    refresh()
    corrupt_files(tmp_path / "log")
    stale_records = record(4, "a", 4), record(5, "gone", 4)
    new_records = record(1, "b", 6), tombstone(6, "c", 6), record(7, "d", 1)
    log.append(make_log_df(spark, *stale_records, *new_records), "second")
    assert refresh() == [("a", "kept", 1.0), ("b", "scored", 0.0), ("d", "scored", 0.0)]
    corrupt_files(tmp_path / "log")
    assert refresh() == [("a", "kept", 1.0), ("b", "kept", 0.0), ("d", "kept", 0.0)]


def test_job_supports_python_models_without_changing_aliases(spark, score, tmp_path):
    class ParityModel:
        def predict(self, batch):
            return batch["age"] % 2

    registry = ModelRegistry(spark.newSession(), tmp_path / "registry")
    versions_before = registry.versions().collect()
    model = registry.register_python_model(MODEL_NAME, ParityModel(), {"age": "bigint"})
    assert (
        model.version == 3
        and registry.versions().filter("model_id = 2").collect() == versions_before
    )
    rows = [{"customer_id": "odd", "age": 2**60 + 1}, {}]
    predictions = score("age long, customer_id string", rows, model_uri=model.address)
    assert predictions == [("odd", 1.0), (None, 0.0)]
    with pytest.raises(SchemaMismatchError, match="age is int"):
        score("age int, customer_id string", [{}], model_uri=model.address)


@pytest.mark.parametrize("folder", [None, "missing"])
def test_registered_model_with_missing_artifacts_raises(spark, tmp_path, folder):
    model_version = version(5, artifact_uri=folder and str(tmp_path / folder))
    write_parquet(tmp_path / "model_versions.parquet", VERSION_SCHEMA, [model_version])
    write_parquet(tmp_path / "staged_features.parquet", STAGED_SCHEMA, [{}])
    with pytest.raises(IncompleteModelError):
        batch_inference_job(spark, str(tmp_path))


def test_thresholds_are_exclusive_and_auc_counts_ties_as_half(spark):
    scores = [("1", 0.9), ("1", 0.29), ("0", 0.29), ("0", 0.0), ("N/A", 1.0)]
    curve_df = compute_threshold_curve(
        table(spark, "target string, score double", scores)
    )
    metrics_by_threshold = {row[0]: row[1:] for row in curve_df.collect()}
    assert metrics_by_threshold.keys() == set(range(101))
    assert (
        metrics_by_threshold[0] == metrics_by_threshold[28] == (2, 1, 2 / 3, 1.0, 0.875)
    )
    assert (
        metrics_by_threshold[29] == metrics_by_threshold[89] == (1, 0, 1.0, 0.5, 0.875)
    )
    assert (
        metrics_by_threshold[90] == metrics_by_threshold[100] == (0, 0, 0.0, 0.0, 0.875)
    )
