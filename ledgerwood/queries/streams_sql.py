"""DuckDB SQL equivalents of the final outputs of the queries in `streams`."""

from ledgerwood.queries.scoring_sql import CONTINUOUS_INFERENCE_FLOW
from ledgerwood.queries.shared_sql import (
    CHAMPION,
    CHECKED_RECORDS,
    CURRENT,
    CUSTOMER_LINES,
    ENCODED_LIST,
    EVENT_FOLDER,
    EVENT_TIMESTAMP,
    LATEST_RECORDS,
    RECORD_LIST,
    format_event_time,
    forest_scores_sql,
)
from ledgerwood.schema import DECLARED_LABELS

STREAM_CSV_FEATURE_INGEST = f"""
    SELECT file_name, {ENCODED_LIST}, {format_event_time("landed_at")} AS created_time,
        strftime(landed_at, '%Y/%m/%d/%H') AS folder
    FROM {CUSTOMER_LINES}"""

STREAM_RECORD_INGEST = f"""
    SELECT customer_id, {RECORD_LIST}, {EVENT_FOLDER} AS folder
    FROM {CHECKED_RECORDS} WHERE outcome = 'stored'"""

STREAM_ONLINE_TABLE = (
    f"SELECT customer_id, is_deleted, {RECORD_LIST} FROM {LATEST_RECORDS}"
)

STREAM_INFERENCE = f"""
    SELECT request_id, customer_id, if(record_id IS NULL, 'no_features', 'scored') AS status,
        record_id, prediction
    FROM inference_requests LEFT JOIN {CURRENT} USING (customer_id)
    LEFT JOIN {forest_scores_sql(CURRENT, CHAMPION)} USING (record_id)
    WHERE EXISTS {CHAMPION}"""

STREAM_INFERENCE_ON_NEW_FILES = (
    f"SELECT customer_id, prediction FROM ({CONTINUOUS_INFERENCE_FLOW})"
)

STREAM_LABEL_WATCH = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, coalesce({column}, 'N/A') AS label, count(*) AS row_count,
        min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery,
        list_contains({list(labels)}, label) AS is_declared
    FROM customer_rows GROUP BY 2"""
    for column, labels in DECLARED_LABELS.items()
)

STREAM_HOURLY_INGEST_COUNTS = f"""
    SELECT date_trunc('hour', moment) AS event_hour, count(DISTINCT record_id) AS record_count,
        count(DISTINCT customer_id) AS customer_count,
        count(DISTINCT record_id) FILTER (received_at > moment + INTERVAL 1 HOUR) AS late_records
    FROM (SELECT *, {EVENT_TIMESTAMP} AS moment FROM staged_features)
    WHERE moment IS NOT NULL GROUP BY 1"""

STREAM_LIVE_ACCURACY = """
    SELECT model_id, scored_at::DATE AS scored_day, count(*) AS row_count,
        count(hit) AS judged_rows, avg(hit) AS accuracy,
        coalesce(accuracy <= 0.75, false) AS misses_gate
    FROM (
        SELECT *, CASE WHEN target IN ('0', '1') AND prediction IN (0, 1)
            THEN ((target = '1') = (prediction = 1))::INT END AS hit
        FROM prediction_log)
    GROUP BY 1, 2"""
