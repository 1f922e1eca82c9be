"""Test reports on a small synthetic dataset against hand-computed expected values."""

import json
from datetime import date, datetime

import pytest

from ledgerwood.lifecycle import MODEL_NAME, Step
from ledgerwood.queries.catalog import all_queries
from ledgerwood.schema import FEATURES, LOG_SCHEMA
from ledgerwood.sources.run_log import EVENT_SCHEMA
from ledgerwood.sources.saved_model import METRIC_SCHEMA
from tests.builders import (
    DELIVERY_SCHEMA,
    PREDICTION_SCHEMA,
    RECEIPT_SCHEMA,
    REQUEST_SCHEMA,
    STAGED_SCHEMA,
    at,
    record,
    staged,
    create_stump_registry,
    tombstone,
    version,
    write_parquet,
)
from tests.support import assert_same_rows

DAY_MILLIS = 86_400_000
MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)
ZERO_FEATURES = dict.fromkeys(FEATURES, 0)


def hour(hour_of_day: int) -> datetime:
    return datetime(2025, 7, 1, hour_of_day)


def rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def event(
    event_id: int,
    run_id: str,
    asset: str,
    *upstream: tuple,
    status="SUCCEEDED",
    **metadata,
):
    return {
        "event_id": event_id,
        "run_id": run_id,
        "asset": asset,
        "status": status,
        "event_time": hour(event_id),
        "metadata": rows_to_dicts("entry_key entry_value", *metadata.items()),
        "upstream": rows_to_dicts("run_id asset", *upstream),
    }


RAW_ROWS = rows_to_dicts(
    "row_id delivery_date customer_id age region target",
    (1, MAY, "a", 20, "North", "1"),
    (2, MAY, "a", 20, "North", "1"),
    (3, MAY, None, 50, "north", "1"),
    (4, MAY, "b", None, "zone", None),
    (5, JUNE, "c", None, "Far East", "1.0"),
    (6, JUNE, "c", None, "North", "1"),
)
# The current records are 3 for "a" (a late-arriving write) and 5 for "b". "c" is deleted.
LOG = [
    record(1, "a", 0, at(0, month=1), **ZERO_FEATURES | {"age": 10}, target="0"),
    record(2, "a", 0, at(0, month=6), **ZERO_FEATURES | {"age": 11}, target="0"),
    *[
        record(
            3,
            "a",
            3 * DAY_MILLIS,
            at(0, 1, 5),
            **ZERO_FEATURES | {"age": 30, "region_east": None},
            target="1",
        )
    ]
    * 2,
    *(
        record(
            n,
            "b",
            DAY_MILLIS // 2,
            **ZERO_FEATURES | {"gender_male": 1, "spending_score": 80},
            target="1",
        )
        for n in (4, 5)
    ),
    record(6, "c", 0, **ZERO_FEATURES | {"age": 20}, target="0"),
    tombstone(7, "c", 3 * DAY_MILLIS, at(0, month=5)),
]
REQUEST_ROWS = rows_to_dicts(
    "list_name customer_id",
    *(("x", customer_id) for customer_id in ("a", "a", "b", "c", "stranger", None)),
    ("y", "a"),
)
STAGED_ROWS = [staged(1, "b", age=7), staged(2, "c"), staged(3, "a", gender_female=1)]
PREDICTION_ROWS = rows_to_dicts(
    "run_id model_id scored_at customer_id prediction target",
    *[("late", 1, hour(2), "b", 1.0, "1")] * 3,
    ("late", 1, hour(2), "b", 0.0, "1"),
    ("late", 1, hour(2), "a", 0.0, None),
    ("late", 1, hour(2), "new", 1.0, "N/A"),
    ("soon", 9, hour(1), "b", 0.0, "0"),
    ("soon", 9, hour(1), "a", 1.0, None),
    ("soon", 9, hour(1), "c", None, "1"),
)
METRICS = rows_to_dicts(
    "metric_id training_run_id metric metric_value logged_at",
    (1, "training-1", "accuracy", 0.8, hour(2)),
    (2, "training-1", "accuracy", 0.1, hour(1)),
    (3, "tie", "accuracy", 0.8, hour(1)),
    (4, "at gate", "accuracy", 0.75, hour(1)),
    (5, "broken", "accuracy", float("nan"), hour(1)),
    (6, "broken", "macro avg_f1-score", 0.5, hour(1)),
)
RECEIPT_ROWS = rows_to_dicts(
    "receipt_id written_at body",
    (1, hour(2), json.dumps({"run_id": "training-1", "artifact_uri": "store/new"})),
    (2, hour(1), json.dumps({"run_id": "training-1", "artifact_uri": "store/old"})),
)
EVENTS = [
    event(1, "t", Step.RAW_CUSTOMERS, raw_data="landing"),
    event(2, "t", Step.TRAINING, ("t", Step.RAW_CUSTOMERS)),
    event(
        3,
        "late",
        Step.SCORING,
        ("t", Step.TRAINING),
        model_uri=f"models:/{MODEL_NAME}@champion",
    ),
    event(
        4,
        "late",
        Step.SCORING,
        ("t", Step.TRAINING),
        model_uri="runs:/training-2/model",
    ),
    event(
        5,
        "soon",
        Step.SCORING,
        ("u", Step.TRAINING),
        model_uri=f"models:/{MODEL_NAME}/7",
    ),
    event(6, "soon", Step.SCORING, ("t", Step.TRAINING), status="FAILED"),
    event(7, "idle", Step.SCORING, raw_data="unused"),
]

# Query name -> (row filter, columns to select, expected rows).
CASES = {
    "raw_column_profile": (
        "column_name = 'age' OR column_name = 'region' AND row_count = 4",
        "*",
        [
            (MAY, "age", 4, 1, 2, 20, 50, 30.0),
            (MAY, "region", 4, 0, 3, None, None, None),
            (JUNE, "age", 2, 2, 0, None, None, None),
        ],
    ),
    "class_balance_by_delivery": (
        "true",
        "*",
        [
            (MAY, "1", 3, 1, 0.75),
            (MAY, "N/A", 1, 1, 0.25),
            (JUNE, "1", 1, 1, 0.5),
            (JUNE, "1.0", 1, 1, 0.5),
        ],
    ),
    "one_hot_name_collisions": (
        "true",
        "*",
        [
            ("region", "North", "region_north", 3, 2),
            ("region", "north", "region_north", 1, 2),
        ],
    ),
    "encoder_drift_by_delivery": (
        "status = 'undeclared' OR one_hot_name IN ('region_north', 'gender_male')",
        "*",
        [
            (MAY, "gender_male", "missing", 0),
            (JUNE, "gender_male", "missing", 0),
            (JUNE, "region_far_east", "undeclared", 1),
            (JUNE, "region_north", "missing", 1),
        ],
    ),
    "drifted_log_read": (
        "true",
        "row_id region_north region_east",
        [
            (1, 1, None),
            (2, 1, None),
            (3, 1, None),
            (4, 0, None),
            (5, None, None),
            (6, None, None),
        ],
    ),
    "feature_definition_check": (
        "feature_role != 'feature' OR feature_name IN ('age', 'gender_female', 'record_id')",
        "*",
        [
            ("customer_id", "String", "record_identifier", True, 3, 0),
            ("created_time", "String", "event_time", True, 3, 0),
            ("age", "Integral", "feature", True, 1, 2),
            ("gender_female", "Integral", "feature", False, 1, 2),
        ],
    ),
    "online_table_upsert": (
        "true",
        "customer_id origin record_id age",
        [("a", "log", 3, 30), ("b", "staged", 1, 7), ("c", "staged", 2, None)],
    ),
    "training_set_profile": (
        "feature IN ('age', 'region_east')",
        "*",
        [("1", "age", 2, 0, 1, 15.0, 15.0), ("1", "region_east", 2, 1, 1, 0.0, 0.0)],
    ),
    "enrich_distinct_ids": (
        "true",
        "customer_id request_count list_count record_id",
        [("a", 3, 2, 3), ("b", 1, 1, 5)],
    ),
    "enrichment_coverage_by_list": (
        "true",
        "*",
        [("x", 6, 4, 1, 1, 1, 3, 2, 0.5), ("y", 1, 1, 0, 0, 0, 1, 1, 1.0)],
    ),
    "write_time_ties": (
        "true",
        "*",
        [("a", 0, 2, 2, 2, False), ("b", DAY_MILLIS // 2, 2, 1, 5, True)],
    ),
    "late_write_overrides": (
        "true",
        "*",
        [("a", 3, at(0, 1, 5), 2, at(0, 1, 6), False, True)],
    ),
    "append_summary": (
        "true",
        "*",
        [
            (0, 3, 3, 0, 2, 2, 0, ""),
            (DAY_MILLIS // 2, 2, 2, 0, 1, 1, 1, ""),
            (3 * DAY_MILLIS, 3, 2, 1, 2, 0, 1, "region_east"),
        ],
    ),
    "feature_freshness": ("true", "*", [(0, 1, 3, 0.5), (2, 1, 1, 1.0)]),
    "top_scored_customers": (
        "true",
        "*",
        [("x", 1, "b", 1.0), ("x", 2, "a", 0.0), ("y", 1, "a", 0.0)],
    ),
    "confusion_counts": (
        "true",
        "*",
        [
            ("late", "1", "1", 3, 0.75),
            ("late", "1", "0", 1, 0.25),
            ("late", "N/A", "1", 1, 1.0),
            ("soon", "0", "0", 1, 1.0),
        ],
    ),
    "accuracy_by_segment": (
        "true",
        "*",
        [
            (1, "gender_male", 4, 0.75, 0.75, False),
            (9, "gender_male", 1, 1.0, 0.0, True),
        ],
    ),
    # Training ages are 0, 10 and 20; serving ages are 0 (once) and 30 (three times).
    "training_serving_drift": (
        "feature IN ('age', 'region_east')",
        "*",
        [("age", 10.0, 22.5, 0.75), ("region_east", 0.0, 0.0, 0.0)],
    ),
    "prediction_changes": (
        "true",
        "*",
        [("soon", 2, 2, 0, 0, 0), ("late", 3, 1, 0, 1, 1)],
    ),
    "experiment_leaderboard": (
        "true",
        "*",
        [
            ("training-1", 0.8, None, None, 1, True, True),
            ("tie", 0.8, None, None, 1, True, False),
            ("at gate", 0.75, None, None, 3, False, False),
            ("broken", None, 0.5, None, None, False, False),
        ],
    ),
    "model_signature_check": (
        "status != 'unexpected' OR feature = 'age'",
        "*",
        [
            (1, "spending_score", "ok", 3, True),
            (1, "age", "unexpected", 2, True),
            (2, "age", "wrong_type", 2, False),
            (2, "height", "missing", None, False),
        ],
    ),
    "resolve_model_uris": (
        "true",
        "event_id uri_kind model_version",
        [(3, "alias", 1), (4, "run", 2), (5, "version", None), (7, "invalid", None)],
    ),
    "prediction_provenance": (
        "true",
        "*",
        [
            ("late", 1, 6, MODEL_NAME, 1, "training-1", 0.8, "store/new"),
            ("soon", 9, 3, None, None, None, None, None),
        ],
    ),
    "asset_lineage_edges": (
        "true",
        "*",
        [
            (str(Step.TRAINING), str(Step.RAW_CUSTOMERS), 1, 0, 1, hour(2)),
            (str(Step.SCORING), str(Step.TRAINING), 2, 2, 2, hour(5)),
        ],
    ),
    "raw_data_impact": ("true", "*", [("landing", 2, 1, 1, 6), ("unused", 0, 0, 0, 0)]),
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("by_hand")
    for name, schema, rows in [
        ("customer_rows", DELIVERY_SCHEMA, RAW_ROWS),
        ("feature_log", LOG_SCHEMA, LOG),
        ("inference_requests", REQUEST_SCHEMA, REQUEST_ROWS),
        ("staged_features", STAGED_SCHEMA, STAGED_ROWS),
        ("prediction_log", PREDICTION_SCHEMA, PREDICTION_ROWS),
        ("run_metrics", METRIC_SCHEMA, METRICS),
        ("training_receipts", RECEIPT_SCHEMA, RECEIPT_ROWS),
        ("run_events", EVENT_SCHEMA, EVENTS),
    ]:
        write_parquet(data_dir / f"{name}.parquet", schema, rows)
    drifted_signature = rows_to_dicts(
        "feature data_type", ("age", "double"), ("height", "int")
    )
    create_stump_registry(
        spark, data_dir, version(1, "champion"), version(2, signature=drifted_signature)
    )
    return str(data_dir)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_computed_values(spark, data, name):
    condition, columns, expected = CASES[name]
    result_df = (
        all_queries()[name](spark, data).filter(condition).select(*columns.split())
    )
    assert_same_rows(result_df.collect(), expected)
