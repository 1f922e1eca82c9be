"""DuckDB SQL equivalents of the queries in `runs`."""

from ledgerwood.queries.shared_sql import entry

LATEST_MATERIALIZATIONS = f"""
    SELECT asset, event_id, run_id, event_time, {entry("output_path")} AS output_path,
        {entry("raw_data")} AS raw_data, {entry("created_time")} AS created_time,
        count(DISTINCT run_id) OVER (PARTITION BY asset) AS run_count
    FROM run_events WHERE status = 'SUCCEEDED'
    QUALIFY row_number() OVER (PARTITION BY asset ORDER BY event_time DESC, event_id DESC) = 1"""

RUN_STEP_STATUS = """
    SELECT run_id, asset, status,
        count(*) FILTER (status = 'RUNNING') OVER step AS attempts,
        count(*) FILTER (status = 'FAILED') OVER step AS failures,
        (epoch_us(max(event_time) OVER step) - epoch_us(min(event_time) OVER step)) // 1000000
            AS elapsed_seconds,
        CASE WHEN status IN ('FAILED', 'CANCELLED') THEN coalesce(reason, 'Unknown error') END
            AS reason
    FROM run_events WINDOW step AS (PARTITION BY run_id, asset)
    QUALIFY row_number() OVER (PARTITION BY run_id, asset ORDER BY
        event_time DESC, status IN ('SUCCEEDED', 'FAILED', 'CANCELLED') DESC, event_id DESC) = 1"""

_LINKS = """(
    SELECT run_id, asset, source.run_id AS up_run, source.asset AS up_asset,
        max(event_time) AS event_time
    FROM (SELECT *, unnest(upstream) AS source FROM run_events WHERE status = 'SUCCEEDED')
    WHERE source.run_id IS NOT NULL AND source.asset IS NOT NULL GROUP BY ALL)"""

ASSET_LINEAGE_EDGES = f"""
    SELECT asset, up_asset AS upstream_asset, count(*) AS link_count,
        count(*) FILTER (run_id <> up_run) AS cross_run_links,
        count(DISTINCT up_run) AS upstream_runs, max(event_time) AS last_used
    FROM {_LINKS} GROUP BY ALL"""

LINEAGE_CLOSURE = f"""
    WITH RECURSIVE links AS {_LINKS},
    reached (run_id, asset, ancestor_run_id, ancestor_asset, distance)
        USING KEY (run_id, asset, ancestor_run_id, ancestor_asset) AS (
        SELECT run_id, asset, up_run, up_asset, 1 FROM links
        UNION ALL
        SELECT DISTINCT near.run_id, near.asset, up_run, up_asset, near.distance + 1
        FROM reached near
        JOIN links ON links.run_id = near.ancestor_run_id AND links.asset = near.ancestor_asset
        ANTI JOIN recurring.reached seen
            ON seen.run_id = near.run_id AND seen.asset = near.asset
            AND seen.ancestor_run_id = up_run AND seen.ancestor_asset = up_asset)
    SELECT * FROM reached WHERE run_id <> ancestor_run_id OR asset <> ancestor_asset"""

RAW_DATA_IMPACT = f"""
    WITH RECURSIVE links AS {_LINKS},
    sources AS (
        SELECT {entry("raw_data")} AS raw_data, run_id AS up_run, asset AS up_asset
        FROM run_events WHERE status = 'SUCCEEDED' AND raw_data IS NOT NULL),
    affected AS (
        SELECT DISTINCT raw_data, run_id, asset FROM sources JOIN links USING (up_run, up_asset)
        UNION
        SELECT raw_data, links.run_id, links.asset
        FROM affected JOIN links ON up_run = affected.run_id AND up_asset = affected.asset)
    SELECT raw_data, count(asset) AS affected_results,
        count(*) FILTER (asset = 'create_training_job') AS trained_models,
        count(*) FILTER (asset = 'perform_inference') AS scoring_runs,
        coalesce(sum(scored) FILTER (asset = 'perform_inference'), 0)::BIGINT AS prediction_rows
    FROM (SELECT DISTINCT raw_data FROM sources) LEFT JOIN affected USING (raw_data)
    LEFT JOIN (SELECT run_id, count(*) AS scored FROM prediction_log GROUP BY ALL) USING (run_id)
    GROUP BY raw_data"""
