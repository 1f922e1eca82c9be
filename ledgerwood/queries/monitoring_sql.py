"""DuckDB SQL equivalents of the queries in `monitoring`."""

from ledgerwood.queries.shared_sql import (
    APRIL_SNAPSHOT,
    CURRENT,
    FEATURE_LIST,
    EVALUATED_PREDICTIONS,
)
from ledgerwood.schema import FEATURES, ONE_HOT_COLUMNS

_LABEL_PREDICTION_PAIRS = """(SELECT *, prediction::INT::VARCHAR AS predicted
    FROM prediction_log WHERE target IS NOT NULL AND prediction IN (0, 1))"""


def _classification_report_sql(group_key: str) -> str:
    return f"""
    WITH pairs AS {_LABEL_PREDICTION_PAIRS},
    labels AS (
        SELECT {group_key}, target AS label FROM pairs UNION SELECT {group_key}, predicted FROM pairs),
    counts AS (
        SELECT {group_key}, label, count(*) FILTER (target = label) AS support,
            count(*) FILTER (predicted = label) AS chosen,
            count(*) FILTER (target = label AND predicted = label) AS hits
        FROM labels JOIN pairs USING ({group_key}) GROUP BY ALL),
    classes AS (
        SELECT {group_key}, 'class' AS row_kind, label,
            if(hits = 0, 0, hits / chosen) AS precision_score,
            if(hits = 0, 0, hits / support) AS recall_score,
            if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score, support
        FROM counts)
    SELECT * FROM classes
    UNION ALL SELECT {group_key}, 'macro avg', '', avg(precision_score), avg(recall_score),
        avg(f1_score), sum(support)::BIGINT FROM classes GROUP BY {group_key}
    UNION ALL SELECT {group_key}, 'weighted avg', '', weighted_avg(precision_score, support),
        weighted_avg(recall_score, support), weighted_avg(f1_score, support), sum(support)::BIGINT
        FROM classes GROUP BY {group_key}"""


CONFUSION_COUNTS = f"""
    SELECT run_id, target, predicted, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY run_id, target) AS target_share
    FROM {_LABEL_PREDICTION_PAIRS} GROUP BY run_id, target, predicted"""

CLASSIFICATION_REPORT = _classification_report_sql("run_id")

EVALUATION_METRICS_LONG = f"""
    SELECT model_id,
        if(row_kind = 'class', label, row_kind) || unnest(['_precision', '_recall', '_f1-score'])
            AS metric,
        unnest([precision_score, recall_score, f1_score]) AS metric_value
    FROM ({_classification_report_sql("model_id")})
    UNION ALL SELECT model_id, 'accuracy', avg((target = predicted)::INT)
    FROM {_LABEL_PREDICTION_PAIRS} GROUP BY model_id"""

ACCURACY_BY_SEGMENT = f"""
    WITH members AS (
        SELECT customer_id, unnest({list(ONE_HOT_COLUMNS)}) AS segment,
            unnest([{", ".join(ONE_HOT_COLUMNS)}]) AS flag
        FROM {CURRENT})
    SELECT model_id, segment, count(*) AS row_count, avg(is_right::INT) AS accuracy,
        avg(prediction) AS positive_share, accuracy > 0.75 AS passes_gate
    FROM {EVALUATED_PREDICTIONS} JOIN members USING (customer_id) WHERE flag = 1 GROUP BY model_id, segment"""

PREDICTION_CHANGES = """
    WITH used AS (
        SELECT *, min(scored_at) OVER (PARTITION BY run_id) AS started_at
        FROM prediction_log WHERE prediction IN (0, 1)),
    steps AS (
        SELECT run_id, max(prediction) AS now,
            lag(max(prediction)) OVER (PARTITION BY customer_id ORDER BY started_at, run_id) AS was
        FROM used GROUP BY run_id, started_at, customer_id)
    SELECT run_id, count(*) AS customer_count, count(*) FILTER (was IS NULL) AS first_time,
        count(*) FILTER (was = now) AS unchanged, count(*) FILTER (was < now) AS to_positive,
        count(*) FILTER (was > now) AS to_negative
    FROM steps GROUP BY run_id"""

TRAINING_SERVING_DRIFT = f"""
    WITH sides AS (
        SELECT true AS is_training, {FEATURE_LIST} FROM {APRIL_SNAPSHOT}
        UNION ALL
        SELECT false, {FEATURE_LIST} FROM inference_requests JOIN {CURRENT} USING (customer_id)),
    cells AS (
        SELECT is_training, unnest({list(FEATURES)}) AS feature,
            coalesce(unnest([{FEATURE_LIST}]), 0) AS amount
        FROM sides),
    gaps AS (
        SELECT *, abs(
            count(*) FILTER (is_training) OVER below
                / nullif(count(*) FILTER (is_training) OVER whole, 0)
            - count(*) FILTER (NOT is_training) OVER below
                / nullif(count(*) FILTER (NOT is_training) OVER whole, 0)) AS gap
        FROM cells
        WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY amount))
    SELECT feature, avg(amount) FILTER (is_training) AS training_mean,
        avg(amount) FILTER (NOT is_training) AS serving_mean, max(gap) AS max_gap
    FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN gaps USING (feature)
    GROUP BY feature"""
