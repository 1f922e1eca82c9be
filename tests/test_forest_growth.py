"""Test the large-dataset forest trainer against Spark ML trees and held-out data."""

from dataclasses import replace
from functools import partial
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ledgerwood.operators import forest, forest_growth
from ledgerwood.operators.evaluation import compute_accuracy
from ledgerwood.operators.forest import FittedForest, ForestSettings, fit_forest
from ledgerwood.plans import flows, training, validation
from ledgerwood.queries import runs
from ledgerwood.schema import CATEGORICAL_COLUMNS, NUMBER_COLUMNS
from ledgerwood.sources.csv_files import read_customer_files
from ledgerwood.sources.run_log import Run
from ledgerwood.sources.saved_model import SavedModel
from ledgerwood.streaming.retraining import (
    retrain_on_new_files,
    read_retraining_history,
)
from tests.builders import HEADER, at, customer_line, make_log_df, write_lines
from tests.support import assert_same_rows, get_executed_plan, collect_sorted
from tests.test_training import NOISE_RECORDS

INPUTS = ("age", "spending_score", "gender_male", "credit_score")
FEW_TREES = ForestSettings(trees=5, max_depth=3)
DEEP_TREES = ForestSettings(trees=25, max_depth=8)
LINES = [customer_line(f"c{n}", n) for n in range(100)]


@pytest.fixture
def as_if_many(monkeypatch):
    monkeypatch.setattr(forest, "_MAX_SPARK_ML_ROWS", 0)
    monkeypatch.setattr(RandomForestClassifier, "fit", None)


def customers(spark, num_rows: int):
    """Generate customers labelled by age and spending score, with every 11th label flipped."""
    df = spark.range(num_rows, numPartitions=2).selectExpr(
        "id",
        "string(id) AS customer_id",
        "pmod(hash(id, 1), 20) AS age",
        "nullif(pmod(hash(id, 2), 30), 0) AS spending_score",
        "pmod(hash(id, 3), 2) AS gender_male",
        "700 AS credit_score",
    )
    is_positive = "(age + 3 * zeroifnull(spending_score) > 50) != (id % 11 = 0)"
    return df.withColumn("target", F.expr(f"string(int({is_positive}))")).drop("id")


def test_large_dataset_bypasses_spark_ml_and_trains_on_all_rows(spark, monkeypatch):
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    monkeypatch.setattr(forest_growth, "_VALUES_PER_SHARD", 250_000)
    df = customers(spark, 120_000)
    fitted = fit_forest(df, INPUTS, FEW_TREES)
    sample_sizes = fitted.nodes.query("node_no == 0").eval("count_0 + count_1")
    assert sample_sizes.nunique() == 5 and sample_sizes.between(118_500, 121_500).all()
    assert compute_accuracy(fitted.predict(df)) > 0.8
    assert fit_forest(df.repartition(3, F.rand(1)), INPUTS, FEW_TREES).nodes.equals(
        fitted.nodes
    )


def test_deterministic_tree_matches_spark_ml_before_and_after_reload(
    spark, monkeypatch, tmp_path
):
    df = customers(spark, 3000)
    settings = replace(FEW_TREES, trees=1, max_depth=4)
    classifier = forest._classifier(settings).setBootstrap(False)
    monkeypatch.setattr(forest, "_classifier", lambda _: classifier)
    expected = fit_forest(df, INPUTS, settings)
    monkeypatch.setattr(forest, "_MAX_SPARK_ML_ROWS", 0)
    monkeypatch.setattr(
        forest_growth, "_TIMES_DRAWN", forest_growth._TIMES_DRAWN * 0 + 1
    )
    fitted = fit_forest(df, INPUTS, settings)
    saved = SavedModel(spark, tmp_path)
    saved.save(fitted)
    loaded = FittedForest(saved.spark_model(), INPUTS, df, 3000)

    trees = [
        result.model.toDebugString.splitlines()[1:] for result in (loaded, expected)
    ]
    assert trees[0] == trees[1] and expected.model.totalNumNodes > 7
    for actual in (fitted, loaded):
        assert actual.importances() == pytest.approx(expected.importances(), abs=1e-12)
        assert collect_sorted(actual.predict(df)) == collect_sorted(
            expected.predict(df)
        )


@pytest.mark.usefixtures("as_if_many")
def test_single_class_with_null_ids_produces_single_leaf_trees(spark):
    constant_columns = {"customer_id": F.lit(None).cast("string"), "target": F.lit("1")}
    df = customers(spark, 50).withColumns(constant_columns)
    fitted = fit_forest(df, INPUTS, FEW_TREES)
    assert (
        set(fitted.importances().values()) == {0}
        and compute_accuracy(fitted.predict(df)) == 1
    )


@pytest.mark.usefixtures("as_if_many")
def test_only_final_model_is_trained_on_test_rows(spark, tmp_path):
    row = validation.fit_final_model(
        make_log_df(spark, *NOISE_RECORDS), tmp_path / "model", DEEP_TREES
    ).first()
    assert row.accuracy_all > 0.9 and row.accuracy_train < 0.65


@pytest.mark.usefixtures("as_if_many")
def test_cross_validation_does_not_leak_held_out_folds(spark):
    rows = validation.cross_validate(
        make_log_df(spark, *NOISE_RECORDS), 2, DEEP_TREES
    ).collect()
    assert (
        len(rows) == len(NOISE_RECORDS)
        and max(row.fold_accuracy for row in rows) < 0.65
    )


@pytest.mark.usefixtures("as_if_many")
def test_stream_retrains_on_new_files(spark, stores, tmp_path):
    raw_path = write_lines(tmp_path / "raw" / "a.csv", HEADER, *LINES)
    retrain_on_new_files(
        spark, raw_path, stores, tmp_path / "at", None, FEW_TREES
    ).awaitTermination()
    assert collect_sorted(read_retraining_history(spark, stores), "labelled_rows") == [
        (100,)
    ]


@pytest.mark.usefixtures("as_if_many")
def test_tuning_saves_best_model(spark, tmp_path):
    customers(spark, 3000).write.parquet(str(tmp_path / "rows"))
    grid = [ForestSettings(9, 0), ForestSettings(9, 4, 128)]
    run = Run(spark, tmp_path / "r", "r")
    result = training.tune_model(
        spark, tmp_path / "rows", tmp_path / "model", run, grid
    )
    assert result["max_depth"] == 4 and result["accuracy"] > 0.8


@pytest.mark.usefixtures("as_if_many")
def test_importances_rank_most_predictive_feature_first(spark):
    importances = fit_forest(
        customers(spark, 3000), INPUTS, ForestSettings(20, 3)
    ).importances()
    assert (
        list(importances)[:2] == ["spending_score", "age"]
        and importances["credit_score"] == 0
    )
    assert sum(importances.values()) == pytest.approx(1)


@pytest.mark.usefixtures("as_if_many")
def test_out_of_time_validation_does_not_leak_future_records(spark):
    assert (
        validation.validate_out_of_time(
            make_log_df(spark, *NOISE_RECORDS), at(0), DEEP_TREES
        )
        .first()
        .accuracy
        < 0.65
    )


@pytest.mark.usefixtures("as_if_many")
def test_reloaded_raw_model_scores_unseen_categories(spark, tmp_path):
    categorical_exprs = (
        f"string(gender_male) AS {column}" for column in CATEGORICAL_COLUMNS
    )
    numeric_exprs = (
        "bigint(customer_id) AS row_id",
        "0 AS annual_income",
        "0 AS num_of_children",
    )
    raw_df = customers(spark, 2000).selectExpr("*", *categorical_exprs, *numeric_exprs)
    forest.fit_raw_model(raw_df, replace(FEW_TREES, trees=1)).save(
        str(tmp_path / "model")
    )
    model = PipelineModel.load(str(tmp_path / "model"))
    unseen_df = raw_df.withColumn("region", F.lit("?"))
    assert (
        forest.score_raw_rows(model, unseen_df).filter("predicted = target").count()
        > 1600
    )


@pytest.mark.parametrize(
    ("limits", "in_batches"),
    [({}, True), ({"_MAX_SPARK_ML_ROWS": 0}, True), ({"_MAX_DENSE_INPUTS": 5}, False)],
)
def test_raw_row_batch_scoring_matches_spark_ml(spark, monkeypatch, limits, in_batches):
    for name, value in limits.items():
        monkeypatch.setattr(forest, name, value)
    categorical_exprs = (
        f"string(pmod(hash(id, '{name}'), 3)) AS {name}" for name in CATEGORICAL_COLUMNS
    )
    numeric_exprs = (
        f"nullif(pmod(hash(id, '{name}'), 9), 0) AS {name}" for name in NUMBER_COLUMNS
    )
    target = F.expr(
        "string(int((region != '1' AND gender != '2') != (row_id % 7 = 0)))"
    )
    raw_df = spark.range(600).selectExpr(
        "id AS row_id", *categorical_exprs, *numeric_exprs
    )
    model = forest.fit_raw_model(raw_df.withColumn("target", target), FEW_TREES)
    unseen_df = raw_df.replace("2", "unseen", "region").replace("0", None, "gender")

    scored_df = forest.score_raw_rows(model, unseen_df)
    score = vector_to_array(F.col("probability"))[1]
    expected_df = model.transform(unseen_df).select(
        *unseen_df.columns, score, "predicted"
    )
    assert_same_rows(scored_df.collect(), expected_df.collect())
    assert ("ArrowEvalPython" in get_executed_plan(scored_df)) == in_batches


@pytest.mark.usefixtures("as_if_many")
def test_training_job_saves_and_evaluates_model(spark, tmp_path):
    customers(spark, 3000).write.parquet(str(tmp_path / "rows"))
    run = Run(spark, tmp_path / "runs", "r")
    settings = ForestSettings(20, 3)
    result = training.train_model(
        spark, tmp_path / "rows", tmp_path / "model", run, settings
    )
    assert result["labelled_rows"] == 3000 and result["accuracy"] > 0.8
    assert SavedModel(spark, tmp_path / "model").spark_model().getNumTrees == 20


@pytest.mark.usefixtures("as_if_many")
def test_separate_jobs_succeed_with_large_dataset_trainer(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(
        runs, "train_model", partial(training.train_model, settings=FEW_TREES)
    )
    assert set(collect_sorted(runs.run_report_job(spark, small_data), "status")) == {
        ("SUCCEEDED",)
    }


@pytest.mark.usefixtures("as_if_many")
def test_training_flow_promotes_model(spark, stores, tmp_path):
    raw_path = write_lines(tmp_path / "raw" / "a.csv", HEADER, *LINES)
    settings = ForestSettings(1, 2)
    result = flows.run_training_flow(
        read_customer_files(spark, raw_path), raw_path, stores, "r", settings
    )
    assert result.promoted and result.champion_version == 1


@pytest.mark.parametrize(
    "bins", [[2] * 9, [32, 1, 6] + [2] * 32, [200, 3] + [2] * 70, [128] * 4]
)
def test_sparse_flag_counts_match_dense_counts(bins):
    bins, rng = np.array(bins), np.random.default_rng(0)
    codes = 2 * rng.integers(bins, size=(20_000, len(bins))) + rng.integers(
        [[2]] * 20_000
    )
    shard = forest_growth._unpack_shard(
        codes.astype(np.min_scalar_type(codes.max())), bins
    )
    sample = list(forest_growth._draw_bootstrap_sample(1, 0, 0, len(codes)))
    row_ids, weights = map(np.concatenate, zip(*sample, strict=True))
    tree = np.array(
        [(0, forest_growth._NO_CUT, 0, True, 0, (0, 0))], forest_growth._NODE
    )
    node_ids = np.zeros_like(row_ids)
    for _ in range(8):
        payload, open_nodes = forest_growth._to_task_payload(tree), np.flatnonzero(
            tree["is_open"]
        )
        feature_subsets = rng.random((len(open_nodes), len(bins))).argsort(axis=1)[
            :, :4
        ]
        expected = [
            np.bincount(
                codes[row_ids[node_ids == node], feature],
                weights[node_ids == node],
                2 * bins[feature],
            )
            for node, features in zip(open_nodes, feature_subsets, strict=True)
            for feature in features
        ]
        counts = np.int64(
            forest_growth._class_counts(shard, sample, payload, feature_subsets, bins)
        )
        counts = forest_growth._fill_unset_flag_counts(
            counts, payload, feature_subsets, bins
        )
        assert counts.tolist() == np.concatenate(expected).tolist()
        splits = SimpleNamespace(
            **forest_growth._find_best_splits(counts, feature_subsets, bins)
        )
        tree = forest_growth._expand_tree(tree, splits, True)
        node_ids = tree["left"][node_ids] + (
            codes[row_ids, tree["feature"][node_ids]] // 2 > tree["cut"][node_ids]
        )


def test_large_dataset_allows_five_concurrent_fits(spark):
    assert (
        forest.max_concurrent_fits(
            spark, 400_000 * spark.sparkContext.defaultParallelism
        )
        >= 5
    )


@pytest.mark.usefixtures("as_if_many")
def test_fit_forests_shares_passes_across_depths_and_matches_separate_fits(
    spark, monkeypatch
):
    df = customers(spark, 3000)
    grid = [
        ForestSettings(3, *params)
        for params in [(2, 32), (1, 4), (4, 32), (0, 32), (2, 32)]
    ]
    expected_nodes = {
        settings: fit_forest(df, INPUTS, settings).nodes for settings in set(grid)
    }
    monkeypatch.setattr(forest_growth, "_level", Mock(wraps=forest_growth._level))
    fitted_forests = forest.fit_forests(df, INPUTS, grid)
    assert forest_growth._level.call_count == 4 + 1
    assert [fitted.settings for fitted in fitted_forests] == grid
    assert all(
        fitted.nodes.equals(expected_nodes[fitted.settings])
        for fitted in fitted_forests
    )
