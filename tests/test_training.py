"""Tests for data splits and random forests. With no SQL reference, they check exact counts and held-out accuracy."""

import json
from collections import Counter
from datetime import date
from random import Random
from statistics import mean

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from ledgerwood.errors import EmptyTrainingSetError
from ledgerwood.operators.evaluation import build_classification_report
from ledgerwood.operators.experiments import RECEIPT_FIELDS
from ledgerwood.operators.forest import ForestSettings, fit_forest
from ledgerwood.operators.split import with_fold, with_split
from ledgerwood.plans.promotion import promote_runs
from ledgerwood.plans.training import train_model, tune_model
from ledgerwood.plans.validation import (
    cross_validate,
    fit_final_model,
    validate_out_of_time,
)
from ledgerwood.queries import training
from ledgerwood.schema import FEATURES, LOG_SCHEMA
from ledgerwood.session import overridden
from ledgerwood.sources.registry import ModelRegistry
from ledgerwood.sources.run_log import Run
from ledgerwood.sources.saved_model import SavedModel, read_metrics, read_receipts
from tests.builders import (
    DELIVERY_SCHEMA,
    SMALL_FOREST,
    at,
    make_log_df,
    record,
    table,
    tombstone,
    write_parquet,
)
from tests.support import assert_same_rows, collect_sorted, stopped_at


def make_customer_values(n: int) -> dict:
    """Return features and a target derived from the spending score, flipping every twentieth customer's label."""
    spending_score = n * 37 % 100
    is_positive = (spending_score > 50) != (n % 20 == 0)
    return {
        "spending_score": spending_score,
        "age": n % 7 or None,
        "target": str(int(is_positive)),
    }


LABELLED_RECORDS = [
    record(n, f"c{n}", 2, at(0, month=3 + n % 3), **make_customer_values(n))
    for n in range(303)
]
EXCLUDED_RECORDS = [
    record(1000, "c1", 1, spending_score=99, target="1"),
    record(1001, "unlabelled", 1, target="N/A"),
    record(1002, "no target", 1),
    record(1003, "gone", 1, target="1"),
    tombstone(1004, "gone", 2),
]
# Random labels expose data leakage: a deep forest memorises its training rows but scores at chance on unseen rows.
NOISE_RECORDS = [
    record(
        n,
        f"c{n}",
        1,
        at(0, month=1 + n % 2),
        target=Random(-n).choice("01"),
        **dict(
            zip(
                FEATURES,
                Random(n + 1000).choices(range(30), k=len(FEATURES)),
                strict=True,
            )
        ),
    )
    for n in range(500)
]
DEEP_FOREST = ForestSettings(trees=15, max_depth=12)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("training")
    records = LABELLED_RECORDS + LABELLED_RECORDS[:9] + EXCLUDED_RECORDS
    write_parquet(data_dir / "feature_log.parquet", LOG_SCHEMA, records)
    return str(data_dir)


def compute_accuracy(rows, prediction_col: str = "prediction") -> float:
    return mean(row[prediction_col] == float(row.target) for row in rows)


def test_split_is_exactly_stratified_and_independent_of_partitioning(spark):
    log_df = make_log_df(spark, *LABELLED_RECORDS, record(1, "no target", 1))
    split_rows = collect_sorted(with_split(log_df), "customer_id", "target", "split")
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_df = with_split(log_df.repartition(5, F.rand(1)))
        assert (
            collect_sorted(repartitioned_df, "customer_id", "target", "split")
            == split_rows
        )

    class_counts = Counter(target for _, target, _ in split_rows)
    test_counts = Counter(target for _, target, split in split_rows if split == "test")
    assert set(class_counts) == {"0", "1", "N/A"}
    assert all(
        abs(test_counts[target] - count / 5) < 1
        for target, count in class_counts.items()
    )


def test_split_is_not_ordered_by_id_or_time(spark, medium_data):
    rows = (
        training.stratified_split(spark, medium_data).orderBy("customer_id").collect()
    )
    for target in ("0", "1"):
        rows_in_class = [row for row in rows if row.target == target]
        is_test = [row.split == "test" for row in rows_in_class]
        assert {row.class_rows for row in rows_in_class} == {len(rows_in_class)}
        assert 0.35 < sum(is_test[: len(rows_in_class) // 2]) / sum(is_test) < 0.65


def test_fold_sizes_per_class_differ_by_at_most_one_row(spark):
    row_counts = Counter(
        collect_sorted(
            with_fold(make_log_df(spark, *LABELLED_RECORDS)), "target", "fold"
        )
    )
    for target in ("0", "1"):
        fold_sizes = [row_counts[target, fold] for fold in range(1, 6)]
        assert max(fold_sizes) - min(fold_sizes) <= 1
    assert sum(row_counts.values()) == len(LABELLED_RECORDS)


def test_fit_forest_is_independent_of_partitioning(spark):
    log_df = make_log_df(spark, *LABELLED_RECORDS)
    baseline_forest = fit_forest(log_df, settings=SMALL_FOREST)
    repartitioned_forest = fit_forest(
        log_df.repartition(3, F.rand(1)), settings=SMALL_FOREST
    )
    assert baseline_forest.importances() == pytest.approx(
        repartitioned_forest.importances(), abs=1e-12
    )


def test_fit_forest_accepts_single_class_but_raises_without_labelled_rows(
    spark, tmp_path
):
    log_df = make_log_df(spark, record(1, "a", 1, target="0"))
    saved_model = SavedModel(spark, tmp_path)
    saved_model.save(fit_forest(log_df, settings=SMALL_FOREST))
    assert collect_sorted(log_df.select(saved_model.forest().prediction())) == [(0.0,)]
    with pytest.raises(EmptyTrainingSetError):
        fit_forest(make_log_df(spark, record(1, "a", 1, target="N/A")))


def test_classification_report_has_zeros_for_classes_without_predictions_or_support(
    spark,
):
    predictions_df = table(
        spark, "target string, prediction double", [("1", 1.0), ("N/A", 0.0)] * 2
    )
    assert_same_rows(
        build_classification_report(predictions_df).collect(),
        [
            ("class", "0", 0.0, 0.0, 0.0, 0),
            ("class", "1", 1.0, 1.0, 1.0, 2),
            ("class", "N/A", 0.0, 0.0, 0.0, 2),
            ("macro avg", "", 1 / 3, 1 / 3, 1 / 3, 4),
            ("weighted avg", "", 0.5, 0.5, 0.5, 4),
        ],
    )


def test_model_is_saved_atomically_and_loads_in_new_session(spark, tmp_path):
    write_parquet(tmp_path / "snapshot.parquet", LOG_SCHEMA, LABELLED_RECORDS)

    def train(run_id: str) -> dict:
        run = Run(spark, tmp_path / "runs", run_id)
        return train_model(
            spark, tmp_path / "snapshot.parquet", tmp_path / "m", run, SMALL_FOREST
        )

    with stopped_at(SavedModel, "log_metrics"):
        train("r")
    assert not (tmp_path / "m").exists()
    training_result = train("r")
    assert train("r") == training_result
    with pytest.raises(FileExistsError):
        train("another run")

    saved_model = SavedModel(spark.newSession(), tmp_path / "m")
    assert [entry["feature"] for entry in saved_model.signature()] == list(FEATURES)
    assert list(
        json.loads((tmp_path / "m" / "input_example.json").read_text())
    ) == list(FEATURES)
    assert all(
        isinstance(saved_model.receipt.read_json()[field], str)
        for field in RECEIPT_FIELDS
    )
    report_rows = ("0", "1", "macro avg", "weighted avg")
    metrics = ("precision", "recall", "f1-score")
    metric_names = {f"{row}_{metric}" for row in report_rows for metric in metrics}
    assert saved_model.metrics().keys() == {"accuracy", *metric_names}

    spark_model = saved_model.spark_model()
    scored_df = make_log_df(saved_model.spark, *LABELLED_RECORDS[:20]).select(
        saved_model.forest().score(), *FEATURES
    )
    for score, *features in scored_df.fillna(0).collect():
        assert score == pytest.approx(
            spark_model.predictProbability(Vectors.dense(features))[1]
        )


def test_training_job_logs_test_set_accuracy(spark, data):
    rows = training.train_model_job(spark, data).collect()
    test_rows = [row for row in rows if row.split == "test"]
    assert sorted((row.customer_id, row.target) for row in rows) == sorted(
        (row["customer_id"], row["target"]) for row in LABELLED_RECORDS
    )
    assert {row.test_accuracy for row in rows} == {compute_accuracy(test_rows)}
    assert compute_accuracy(test_rows) > 0.85


def test_default_forest_exceeds_accuracy_threshold_on_sample_data(spark, medium_data):
    assert training.train_model_job(spark, medium_data).first().test_accuracy > 0.75


def test_final_and_train_only_models_are_evaluated_on_same_test_set(spark, data):
    rows = training.fit_on_all_rows(spark, data).collect()
    test_rows = [row for row in rows if row.split == "test"]
    assert len(rows) == len(LABELLED_RECORDS)
    assert rows[0].accuracy_all == pytest.approx(
        compute_accuracy(test_rows, "prediction_all")
    )
    assert rows[0].accuracy_train == pytest.approx(
        compute_accuracy(test_rows, "prediction_train")
    )
    assert rows[0].accuracy_all >= rows[0].accuracy_train > 0.85


def test_cross_validation_predicts_every_customer_once(spark, data):
    rows = training.forest_cross_validation(spark, data).collect()
    assert len(rows) == len({row.customer_id for row in rows}) == len(LABELLED_RECORDS)
    for fold in range(1, 6):
        fold_rows = [row for row in rows if row.fold == fold]
        assert fold_rows[0].fold_accuracy == pytest.approx(compute_accuracy(fold_rows))
    assert compute_accuracy(rows) > 0.85


def test_feature_importance_ranks_predictive_feature_first(spark, data):
    rows = training.forest_feature_importance(spark, data).orderBy("place").collect()
    constant_features = sorted(set(FEATURES) - {"spending_score", "age"})
    assert [row.feature for row in rows] == [
        "spending_score",
        "age",
        *constant_features,
    ]
    assert rows[0].importance + rows[1].importance == pytest.approx(1)
    assert rows[0].training_rows == len(LABELLED_RECORDS)


def test_out_of_time_evaluation_scores_only_records_after_cutoff(spark, data):
    rows = training.out_of_time_evaluation(spark, data, cutoff=at(0, month=3)).collect()
    assert {row.record_id for row in rows} == {
        n for n in range(len(LABELLED_RECORDS)) if n % 3
    }
    assert [row.customer_id for row in rows if row.was_trained_on] == ["c1"]
    assert rows[0].accuracy == pytest.approx(compute_accuracy(rows))
    assert rows[0].accuracy > 0.85


def test_raw_row_model_handles_unseen_categories(spark, tmp_path):
    daily_regions = [
        (date(2025, 7, 7), [None, "", "a.b"]),
        (date(2025, 7, 8), ["Mars", "", None]),
    ]
    deliveries = [
        {
            "row_id": 1000 * day.day + n,
            "delivery_date": day,
            "region": regions[n % 3],
            **make_customer_values(n),
        }
        for day, regions in daily_regions
        for n in range(200)
    ]
    write_parquet(tmp_path / "customer_rows.parquet", DELIVERY_SCHEMA, deliveries)
    rows = training.train_and_score_raw_rows(spark, str(tmp_path)).collect()
    assert sorted(row.row_id for row in rows) == list(range(8000, 8200))
    assert all(row.predicted == str(int(row.score > 0.5)) for row in rows)
    assert mean(row.predicted == row.target for row in rows) > 0.85


@pytest.mark.parametrize(
    "query",
    [
        training.train_model_job,
        training.fit_on_all_rows,
        training.forest_cross_validation,
        training.out_of_time_evaluation,
        training.forest_tuning_job,
    ],
)
def test_returns_no_predictions_without_labelled_rows(spark, tmp_path, query):
    write_parquet(tmp_path / "feature_log.parquet", LOG_SCHEMA, EXCLUDED_RECORDS[1:])
    assert query(spark, str(tmp_path)).isEmpty()


def test_only_final_model_is_trained_on_test_rows(spark, tmp_path):
    row = fit_final_model(
        make_log_df(spark, *NOISE_RECORDS), tmp_path / "model", DEEP_FOREST
    ).first()
    assert row.accuracy_all > 0.9 and row.accuracy_train < 0.65


def test_cross_validation_excludes_held_out_fold_from_training(spark):
    rows = cross_validate(make_log_df(spark, *NOISE_RECORDS), 3, DEEP_FOREST).collect()
    assert max(row.fold_accuracy for row in rows) < 0.65


def test_out_of_time_validation_excludes_records_after_cutoff_from_training(spark):
    assert (
        validate_out_of_time(make_log_df(spark, *NOISE_RECORDS), at(0), DEEP_FOREST)
        .first()
        .accuracy
        < 0.65
    )


def test_training_and_tuning_fit_only_on_train_split(spark, tmp_path):
    write_parquet(tmp_path / "snapshot", LOG_SCHEMA, NOISE_RECORDS)
    run = Run(spark, tmp_path / "runs", "r")
    train_model(spark, tmp_path / "snapshot", tmp_path / "plain", run, DEEP_FOREST)
    tune_model(spark, tmp_path / "snapshot", tmp_path / "tuned", run, [DEEP_FOREST])
    for model_name in ("plain", "tuned"):
        rows = SavedModel(spark, tmp_path / model_name).read_predictions().collect()
        for split in {row.split for row in rows}:
            accuracy = compute_accuracy([row for row in rows if row.split == split])
            assert accuracy > 0.9 if split == "train" else accuracy < 0.65


def test_tuning_breaks_ties_by_lowest_complexity_and_saves_promotable_model(
    spark, tmp_path
):
    # Only the middle age value is positive, so a single tree split cannot separate the classes.
    rows = [(f"c{n}", n % 3, str(int(n % 3 == 1))) for n in range(300)]
    snapshot_path = str(tmp_path / "snapshot")
    models_dir = tmp_path / "models"
    table(spark, "customer_id string, age int, target string", rows).write.parquet(
        snapshot_path
    )
    candidates = [
        ForestSettings(1, depth, bins) for depth in (4, 2, 1) for bins in (16, 8)
    ]
    run = Run(spark, tmp_path / "runs", "r")
    tuning_result = tune_model(spark, snapshot_path, models_dir / "m", run, candidates)

    is_perfect = [
        trial["validation_accuracy"] == 1 for trial in tuning_result["candidates"]
    ]
    assert is_perfect == [True] * 4 + [False] * 2
    assert (
        tuning_result["max_depth"],
        tuning_result["max_bins"],
        tuning_result["accuracy"],
    ) == (2, 8, 1.0)
    assert (tuning_result["validation_rows"], tuning_result["test_rows"]) == (60, 60)
    run_metadata = read_receipts(spark, models_dir), read_metrics(spark, models_dir)
    registry = ModelRegistry(spark, tmp_path / "registry")
    assert promote_runs(registry, *run_metadata, run)["model_version"] == 1


def test_cross_validation_does_not_recompute_input(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    log_df = make_log_df(spark, *NOISE_RECORDS)
    predictions_df = cross_validate(
        log_df.mapInArrow(count_rows, log_df.schema), 2, ForestSettings(1, 1)
    )
    assert predictions_df.count() == len(NOISE_RECORDS) and row_counter.value == len(
        NOISE_RECORDS
    )
