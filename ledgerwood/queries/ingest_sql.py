"""DuckDB SQL equivalents of the queries in `ingest`."""

from ledgerwood.queries.shared_sql import (
    CHECKED_RECORDS,
    CUSTOMER_LINES,
    ENCODED_LIST,
    EVENT_TIMESTAMP,
    IMPUTED_LIST,
    RECORD_LIST,
    format_event_time,
    label_joins,
    to_epoch_millis,
    vocabulary_of,
)
from ledgerwood.schema import (
    CATEGORICAL_COLUMNS,
    FEATURES,
    NUMBER_COLUMNS,
    ONE_HOT_COLUMNS,
)

_RUN_MILLIS = "epoch_ms(TIMESTAMP '2025-07-15 06:30:00.250')"
_AUDIT = f"{_RUN_MILLIS} AS api_invocation_time, {_RUN_MILLIS} AS write_time, false AS is_deleted"

_ACTIVE_ONE_HOT_COLUMNS = ", ".join(
    f"CASE WHEN of_{column}.is_kept THEN of_{column}.name END AS {column}_column"
    for column in CATEGORICAL_COLUMNS
)
FEATURE_ENGINEERING_JOB = f"""
    WITH raw AS (SELECT {IMPUTED_LIST} FROM {CUSTOMER_LINES}), vocabulary AS {vocabulary_of("raw")}
    SELECT customer_id, {", ".join(NUMBER_COLUMNS)}, {_ACTIVE_ONE_HOT_COLUMNS}, target,
        '2025-07-15T06:30:00.250Z' AS created_time, {_AUDIT}, '2025/07/15/06' AS folder
    FROM raw {label_joins()}"""

_ROW_LABELS = ", ".join(
    f"('{column}', coalesce({column}, 'N/A'))" for column in CATEGORICAL_COLUMNS
)
_DRIFTED_COLUMNS = ", ".join(
    f"max(is_own::INT) FILTER (name = '{name}') AS {name}" for name in ONE_HOT_COLUMNS
)
DRIFTED_LOG_READ = f"""
    WITH kept AS (SELECT * FROM {vocabulary_of("customer_rows", "delivery_date,")} WHERE is_kept)
    SELECT row_id, delivery_date, {_DRIFTED_COLUMNS}
    FROM (
        SELECT row_id, delivery_date, name, (column_name, label) IN ({_ROW_LABELS}) AS is_own
        FROM customer_rows LEFT JOIN kept USING (delivery_date))
    GROUP BY row_id, delivery_date"""

BACKFILL_DELIVERIES_ONCE = f"""
    SELECT row_id, {ENCODED_LIST}, {format_event_time("delivery_date::TIMESTAMP")} AS created_time,
        epoch_ms(delivery_date::TIMESTAMP) AS write_time,
        strftime(delivery_date, '%Y/%m/%d/00') AS folder
    FROM customer_rows"""

LOAD_FEATURE_STORE_JOB = f"""
    SELECT * EXCLUDE (received_at, moment), {_AUDIT},
        strftime(moment, '%Y') AS folder_year, strftime(moment, '%m') AS folder_month,
        strftime(moment, '%d') AS folder_day, strftime(moment, '%H') AS folder_hour
    FROM (SELECT *, {EVENT_TIMESTAMP} AS moment FROM staged_features)"""

FEATURE_GROUP_INGEST_JOB = f"""
    SELECT record_id, customer_id, created_time, outcome,
        CASE WHEN outcome = 'stored' THEN write_time END AS write_time,
        outcome = 'stored' AND row_number() OVER (
            PARTITION BY outcome, customer_id ORDER BY write_time DESC, record_id DESC) = 1
            AS is_online
    FROM {CHECKED_RECORDS}"""

ONLINE_TABLE_UPSERT = f"""
    SELECT customer_id, origin, {RECORD_LIST}
    FROM (
        SELECT *, 'log' AS origin FROM feature_log
        UNION ALL BY NAME
        SELECT *, 'staged' AS origin, false AS is_deleted FROM {CHECKED_RECORDS}
        WHERE outcome = 'stored')
    QUALIFY NOT is_deleted AND row_number() OVER (
        PARTITION BY customer_id
        ORDER BY write_time DESC, origin = 'staged' DESC, record_id DESC) = 1"""

_STAGED_DEFINITIONS = [
    ("customer_id", "String", "record_identifier", True),
    ("created_time", "String", "event_time", True),
    ("target", "String", "feature", True),
    ("gender_female", "Integral", "feature", False),
    ("region_south", "Integral", "feature", False),
    *((feature, "Integral", "feature", True) for feature in FEATURES),
]
FEATURE_DEFINITION_CHECK = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature_name, '{feature_type}' AS feature_type, '{role}' AS feature_role,
        {is_declared} AS is_declared, count({name}) AS filled_rows,
        count(*) - count({name}) AS null_rows
    FROM staged_features"""
    for name, feature_type, role, is_declared in _STAGED_DEFINITIONS
)

NORMALISE_EVENT_TIMES = f"""
    SELECT record_id, moment IS NOT NULL AS is_valid, {format_event_time("moment")} AS iso_millis,
        strftime(moment, '%Y-%m-%dT%H:%M:%S.%f') || 'Z' AS iso_micros,
        {to_epoch_millis("moment")} AS epoch_millis, strftime(moment, '%Y/%m/%d/%H') AS folder
    FROM (SELECT DISTINCT record_id, {EVENT_TIMESTAMP} AS moment FROM staged_features)"""
