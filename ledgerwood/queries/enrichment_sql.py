"""DuckDB SQL reference queries for `enrichment`."""

from ledgerwood.queries.shared_sql import (
    CURRENT,
    FEATURE_LIST,
    ID_LINES,
    RECORD_LIST,
    format_event_time,
)

ENRICH_INFERENCE_JOB = f"""
    SELECT customer_id, {RECORD_LIST}, api_invocation_time
    FROM {ID_LINES} JOIN {CURRENT} USING (customer_id)"""

_LOOKED_UP = f"""(
    SELECT *, CASE WHEN customer_id IS NULL THEN 'no_id'
        WHEN customer_id NOT IN (SELECT customer_id FROM feature_log) THEN 'unknown'
        WHEN record_id IS NULL THEN 'deleted' ELSE 'matched' END AS status
    FROM inference_requests LEFT JOIN {CURRENT} USING (customer_id))"""

ENRICH_WITH_MATCH_STATUS = f"""
    SELECT request_id, customer_id, status, {RECORD_LIST} FROM {_LOOKED_UP}"""

POINT_IN_TIME_ENRICH = f"""
    WITH winners AS (
        SELECT request_id, record_id
        FROM inference_requests JOIN feature_log USING (customer_id)
        WHERE created_time <= {format_event_time("requested_at")}
        QUALIFY NOT is_deleted AND row_number() OVER (
            PARTITION BY request_id ORDER BY write_time DESC, record_id DESC) = 1)
    SELECT request_id, customer_id, record_id IS NOT NULL AS is_matched, {RECORD_LIST}
    FROM inference_requests LEFT JOIN winners USING (request_id)
    LEFT JOIN (SELECT DISTINCT {RECORD_LIST} FROM feature_log) USING (record_id)"""

ENRICH_DISTINCT_IDS = f"""
    SELECT customer_id, count(*) AS request_count, count(DISTINCT list_name) AS list_count,
        {RECORD_LIST}
    FROM inference_requests JOIN {CURRENT} USING (customer_id) GROUP BY ALL"""

ENRICHMENT_COVERAGE_BY_LIST = f"""
    SELECT list_name, count(*) AS requests, count(DISTINCT customer_id) AS distinct_ids,
        count(*) FILTER (status = 'no_id') AS no_id,
        count(*) FILTER (status = 'unknown') AS unknown_ids,
        count(*) FILTER (status = 'deleted') AS deleted_ids,
        count(*) FILTER (status = 'matched') AS matched_ids,
        count(*) FILTER (status = 'matched' AND list_count([{FEATURE_LIST}]) < 34) AS incomplete,
        matched_ids / requests AS match_share
    FROM {_LOOKED_UP} GROUP BY list_name"""
