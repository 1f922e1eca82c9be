"""DuckDB SQL equivalents of the queries in `snapshots`."""

from ledgerwood.queries.shared_sql import (
    APRIL_SNAPSHOT,
    CURRENT,
    FOLDER_LIST,
    RECORD_LIST,
    STATE_LIST,
    entry,
    snapshot_where,
)
from ledgerwood.schema import FEATURES, STATE_COLUMNS

TRAINING_SNAPSHOT_JOB = f"""
    WITH run AS (
        SELECT {entry("created_time")} AS cutoff, coalesce({entry("run_id")}, 'default_run') AS id
        FROM run_events WHERE status = 'SUCCEEDED' AND asset = 'feature_engineer_data'
        ORDER BY event_time DESC, event_id DESC LIMIT 1)
    SELECT customer_id, {RECORD_LIST}, api_invocation_time,
        (SELECT cutoff FROM run) AS cutoff, (SELECT id FROM run) AS run_id
    FROM {snapshot_where("created_time <= (SELECT cutoff FROM run)")}"""

CURRENT_SNAPSHOT = f"""
    SELECT customer_id, {RECORD_LIST}, api_invocation_time, {FOLDER_LIST} FROM {CURRENT}"""

SNAPSHOT_FROM_TRUSTED_FOLDERS = (
    f"SELECT customer_id, {RECORD_LIST} FROM {APRIL_SNAPSHOT}"
)

_AS_OF_PREDICATE = (
    "created_time <= '2025-04-01T00:00:00.000Z' AND write_time <= 1745107200000"
)
SNAPSHOT_AS_KNOWN_THEN = (
    f"SELECT customer_id, {RECORD_LIST} FROM {snapshot_where(_AS_OF_PREDICATE)}"
)

MONTHLY_SNAPSHOT_BACKFILL = " UNION ALL ".join(
    f"""SELECT {cutoff} AS cutoff, customer_id, {RECORD_LIST}
    FROM {snapshot_where(f"created_time <= {cutoff}")}"""
    for cutoff in (f"'2025-0{month}-01T00:00:00.000Z'" for month in range(2, 8))
)

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN earlier.{column} IS DISTINCT FROM later.{column} THEN '{column}' END"
    for column in STATE_COLUMNS
)
SNAPSHOT_CHANGES = f"""
    SELECT customer_id,
        CASE WHEN earlier.record_id IS NULL THEN 'added' WHEN later.record_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
        earlier.record_id AS old_record_id, later.record_id AS new_record_id,
        CASE WHEN change_kind = 'changed' THEN array_to_string(list_sort([{_CHANGED_COLUMNS}]), ',') END
            AS changed_columns
    FROM {APRIL_SNAPSHOT} earlier
    FULL JOIN {snapshot_where("created_time <= '2025-06-01T00:00:00.000Z'")} later
        USING (customer_id)
    WHERE change_kind <> 'changed' OR changed_columns <> ''"""

INCREMENTAL_SNAPSHOT_MERGE = """
    WITH months AS (SELECT DISTINCT created_time[1:7] AS event_month FROM feature_log),
    states AS (
        SELECT event_month, customer_id, CASE WHEN NOT is_deleted THEN record_id END AS live
        FROM months JOIN feature_log ON created_time[1:7] <= event_month
        QUALIFY row_number() OVER (
            PARTITION BY event_month, customer_id ORDER BY write_time DESC, record_id DESC) = 1),
    steps AS (
        SELECT *, lag(live) OVER (PARTITION BY customer_id ORDER BY event_month) AS was FROM states)
    SELECT event_month,
        count(*) FILTER (was IS NULL AND live IS NOT NULL) AS inserted,
        count(*) FILTER (was <> live) AS updated,
        count(*) FILTER (was IS NOT NULL AND live IS NULL) AS deleted,
        count(live) AS live_customers
    FROM steps GROUP BY event_month"""

_LAST_VALUES = ", ".join(
    f"arg_max({column}, place) FILTER ({column} IS NOT NULL) AS {column}"
    for column in STATE_COLUMNS
)
LATEST_VALUE_PER_FEATURE = f"""
    SELECT customer_id, {_LAST_VALUES}, count(*) AS record_count, max(write_time) AS write_time
    FROM (
        SELECT *, -row_number() OVER newer AS place FROM (SELECT DISTINCT * FROM feature_log)
        WINDOW newer AS (PARTITION BY customer_id ORDER BY write_time DESC, record_id DESC)
        QUALIFY NOT bool_or(is_deleted) OVER newer)
    GROUP BY customer_id"""

FEATURE_HISTORY_INTERVALS = f"""
    WITH kept AS (
        SELECT *, row({STATE_LIST}) AS state FROM feature_log
        QUALIFY row_number() OVER (
            PARTITION BY customer_id, write_time ORDER BY record_id DESC) = 1),
    marked AS (
        SELECT *, lead(write_time) OVER history AS next_time,
            is_deleted OR lag(is_deleted, 1, true) OVER history
                OR state IS DISTINCT FROM lag(state) OVER history AS breaks
        FROM kept WINDOW history AS (PARTITION BY customer_id ORDER BY write_time)),
    numbered AS (
        SELECT *, sum(breaks::INT) OVER (PARTITION BY customer_id ORDER BY write_time) AS stretch
        FROM marked),
    stretches AS (
        SELECT customer_id, stretch, count(*) AS write_count,
            last(next_time ORDER BY write_time) AS valid_to
        FROM numbered GROUP BY ALL)
    SELECT customer_id, write_time AS valid_from, valid_to, record_id, write_count, {STATE_LIST}
    FROM numbered JOIN stretches USING (customer_id, stretch) WHERE breaks AND NOT is_deleted"""

TRAINING_SET_PROFILE = f"WITH records AS {CURRENT} " + " UNION ALL ".join(
    f"""SELECT coalesce(target, 'N/A') AS target, '{feature}' AS feature,
        count(*) AS customer_count, count(*) - count({feature}) AS null_count,
        count(*) FILTER ({feature} = 0) AS zero_count,
        avg({feature}) AS mean_value, stddev_pop({feature}) AS std_value
    FROM records GROUP BY 1""" for feature in FEATURES
)
