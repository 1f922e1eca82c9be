"""DuckDB SQL equivalents of the queries in `log_health`."""

from ledgerwood.queries.shared_sql import (
    CURRENT,
    EVENT_FOLDER,
    FOLDER_LIST,
    LATEST_RECORDS,
    RECORD_LIST,
    STATE_LIST,
    snapshot_where,
)
from ledgerwood.schema import FEATURES

LOG_COMPACTION = f"""
    SELECT customer_id, {RECORD_LIST}, api_invocation_time, is_deleted, {FOLDER_LIST}
    FROM (
        SELECT * FROM feature_log WHERE write_time >= 1746057600000
        UNION SELECT * FROM {snapshot_where("write_time < 1746057600000")})"""

TOMBSTONE_APPEND = f"""
    WITH live AS (
        SELECT customer_id,
            coalesce(customer_id IN (SELECT customer_id FROM inference_requests), false)
                AS is_listed
        FROM {CURRENT})
    SELECT customer_id, count(*) + (is_listed IS TRUE)::INT AS row_count,
        CASE WHEN is_listed THEN (SELECT max(write_time) + 1 FROM feature_log)
            ELSE max(write_time) END AS last_write_time,
        is_listed IS TRUE AS deleted_now, is_listed IS FALSE AS is_live
    FROM feature_log LEFT JOIN live USING (customer_id) GROUP BY customer_id, is_listed"""

PURGE_DELETED_CUSTOMERS = f"""
    SELECT customer_id, max(write_time) AS deleted_at, count(*) AS rows_removed,
        count(DISTINCT ({FOLDER_LIST})) AS folders_touched
    FROM feature_log WHERE customer_id IN (SELECT customer_id FROM {LATEST_RECORDS} WHERE is_deleted)
    GROUP BY customer_id"""

MISFILED_FOLDER_REPAIR = f"""
    SELECT concat_ws('/', {FOLDER_LIST}) AS old_folder, {EVENT_FOLDER} AS new_folder,
        count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
        old_folder <> new_folder AS is_moved
    FROM feature_log GROUP BY 1, 2"""

WRITE_TIME_TIES = f"""
    SELECT customer_id, write_time, count(DISTINCT record_id) AS record_count,
        count(DISTINCT ({STATE_LIST}, is_deleted)) AS variant_count,
        max(record_id) AS winner_record_id,
        write_time = max(write_time) OVER (PARTITION BY customer_id) AS is_newest
    FROM feature_log GROUP BY customer_id, write_time QUALIFY record_count > 1"""

LATE_WRITE_OVERRIDES = f"""
    WITH by_event AS (
        SELECT * FROM feature_log QUALIFY row_number() OVER (
            PARTITION BY customer_id
            ORDER BY created_time DESC, write_time DESC, record_id DESC) = 1)
    SELECT customer_id,
        written.record_id AS written_record_id, written.created_time AS written_created_time,
        by_event.record_id AS event_record_id, by_event.created_time AS event_created_time,
        written.is_deleted <> by_event.is_deleted AS changes_presence,
        written.target IS DISTINCT FROM by_event.target AS changes_target
    FROM {LATEST_RECORDS} written JOIN by_event USING (customer_id)
    WHERE written.created_time < by_event.created_time"""

_ABSENT = ", ".join(
    f"CASE WHEN count({name}) = 0 THEN '{name}' END" for name in sorted(FEATURES)
)
APPEND_SUMMARY = f"""
    WITH sizes AS (
        SELECT write_time, count(*) AS row_count, count(DISTINCT record_id) AS record_count,
            count(DISTINCT record_id) FILTER (is_deleted) AS tombstones,
            count(DISTINCT customer_id) AS customer_count
        FROM feature_log GROUP BY write_time),
    firsts AS (SELECT min(write_time) AS write_time FROM feature_log GROUP BY customer_id),
    gaps AS (
        SELECT write_time, concat_ws(',', {_ABSENT}) AS absent
        FROM feature_log WHERE NOT is_deleted GROUP BY write_time)
    SELECT sizes.*,
        (SELECT count(*) FROM firsts WHERE write_time = sizes.write_time) AS new_customers,
        (SELECT count(*) FROM {CURRENT} WHERE write_time = sizes.write_time) AS still_current,
        coalesce(absent, '') AS missing_features
    FROM sizes LEFT JOIN gaps USING (write_time)"""

FEATURE_FRESHNESS = f"""
    SELECT *, sum(customer_count) OVER (ORDER BY age_days) / sum(customer_count) OVER ()
        AS cumulative_share
    FROM (
        SELECT ((SELECT max(write_time) FROM feature_log) - write_time) // 86400000 AS age_days,
            count(DISTINCT customer_id) AS customer_count, count(request_id) AS request_count
        FROM {CURRENT} LEFT JOIN inference_requests USING (customer_id) GROUP BY 1)"""

PUBLISH_FEATURE_LOG_JOB = f"""
    SELECT write_time, count(*) AS row_count, count(DISTINCT ({FOLDER_LIST})) AS folder_count,
        min(created_time) AS first_created_time, max(created_time) AS last_created_time
    FROM feature_log GROUP BY write_time"""
