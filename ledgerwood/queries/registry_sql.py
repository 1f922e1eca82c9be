"""DuckDB SQL equivalents of the queries in `registry`."""

from ledgerwood.queries.scoring_sql import CHAMPION_CHALLENGER_COMPARISON
from ledgerwood.queries.shared_sql import (
    CHALLENGER,
    CHAMPION,
    EVALUATED_PREDICTIONS,
    entry,
    last_metric,
)
from ledgerwood.schema import FEATURES

_RECEIPTS = """(
    SELECT receipt_id, written_at, receipt IS NOT NULL AS is_valid,
        receipt ->> 'run_name' AS run_name, receipt ->> 'run_id' AS run_id,
        receipt ->> 'experiment_name' AS experiment_name,
        receipt ->> 'artifact_uri' AS artifact_uri, receipt ->> 'sm_job_name' AS sm_job_name
    FROM (
        SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS receipt
        FROM training_receipts))"""

TRAINING_RECEIPT_TABLE = f"""
    SELECT * EXCLUDE (written_at, parts), nullif(parts.host, '') AS artifact_bucket,
        CASE WHEN parts.host <> '' THEN ltrim(parts.path, '/') END AS artifact_path
    FROM (
        SELECT *, regexp_extract(
            artifact_uri, '(?s)^[A-Za-z][A-Za-z0-9+.-]*://([^/]+)(/.*)$', ['host', 'path']) AS parts
        FROM {_RECEIPTS})"""

REGISTER_AND_PROMOTE_JOB = f"""
    WITH passing AS (
        SELECT run_id, row_number() OVER (ORDER BY min(written_at), run_id) AS turn
        FROM {_RECEIPTS} JOIN {last_metric("accuracy")} ON run_id = training_run_id
        WHERE value > 0.75 AND run_id NOT IN (SELECT training_run_id FROM model_versions)
        GROUP BY run_id)
    SELECT model_name, model_version, training_run_id, false AS is_new,
        list_contains(aliases, 'champion')
            AND (model_name <> 'CustomerClassificationModel' OR NOT EXISTS (FROM passing))
            AS is_champion
    FROM model_versions
    UNION ALL
    SELECT 'CustomerClassificationModel',
        turn + (SELECT coalesce(max(model_version), 0) FROM model_versions
            WHERE model_name = 'CustomerClassificationModel'),
        run_id, true, turn = (SELECT max(turn) FROM passing)
    FROM passing"""

EXPERIMENT_LEADERBOARD = f"""
    SELECT training_run_id, plain.value AS accuracy, macro.value AS macro_f1,
        weighted.value AS weighted_f1,
        CASE WHEN accuracy IS NOT NULL THEN rank() OVER (ORDER BY plain.value DESC NULLS LAST) END
            AS accuracy_rank,
        coalesce(accuracy > 0.75, false) AS passes_gate,
        training_run_id IN (SELECT training_run_id FROM model_versions) AS is_registered
    FROM (SELECT DISTINCT training_run_id FROM run_metrics)
    LEFT JOIN {last_metric("accuracy")} plain USING (training_run_id)
    LEFT JOIN {last_metric("macro avg_f1-score")} macro USING (training_run_id)
    LEFT JOIN {last_metric("weighted avg_f1-score")} weighted USING (training_run_id)"""

ROLLBACK_CANDIDATES = f"""
    WITH judged AS (
        SELECT model_name, model_version, count(is_right) AS judged_rows,
            avg(is_right::INT) AS live_accuracy,
            coalesce(live_accuracy > 0.75, false) AS passes_gate,
            list_contains(aliases, 'champion') AS is_champion
        FROM model_versions LEFT JOIN {EVALUATED_PREDICTIONS} USING (model_id)
        GROUP BY model_name, model_version, aliases),
    targets AS (
        SELECT model_name, max(good.model_version) AS target_version
        FROM judged good JOIN judged ruling USING (model_name)
        WHERE good.passes_gate AND ruling.is_champion AND good.model_version < ruling.model_version
        GROUP BY model_name)
    SELECT judged.*, model_version IS NOT DISTINCT FROM target_version AS is_rollback_target
    FROM judged LEFT JOIN targets USING (model_name)"""

ROLLBACK_JOB = f"""
    WITH judged AS (
        SELECT * FROM ({ROLLBACK_CANDIDATES}) WHERE model_name = 'CustomerClassificationModel')
    SELECT model_name, ruling.model_version AS previous_version,
        CASE WHEN ruling.live_accuracy <= 0.75 AND fallback.passes_gate
            THEN fallback.model_version ELSE ruling.model_version END AS champion_version,
        ruling.live_accuracy AS previous_accuracy, fallback.live_accuracy AS fallback_accuracy
    FROM (FROM judged WHERE is_champion) ruling
    LEFT JOIN (FROM judged WHERE is_rollback_target) fallback USING (model_name)"""

CHALLENGER_PROMOTION_JOB = f"""
    SELECT model_name, model_version AS previous_version,
        if(promote, challenger_version, model_version) AS champion_version,
        champion_accuracy AS previous_accuracy, challenger_accuracy
    FROM {CHAMPION} LEFT JOIN ({CHAMPION_CHALLENGER_COMPARISON}) compared
        ON compared.champion_version = model_version
    WHERE EXISTS {CHALLENGER}"""

_INPUTS = ", ".join(
    f"{{'feature': '{name}', 'null_rows': count(*) - count({name})}}"
    for name in (*FEATURES, "gender_female", "region_south")
)
MODEL_SIGNATURE_CHECK = f"""
    WITH inputs AS (
        SELECT model_id, unnest((SELECT [{_INPUTS}] FROM staged_features), recursive := true)
        FROM model_versions),
    expected AS (
        SELECT model_id, true AS is_expected, unnest(signature, recursive := true)
        FROM model_versions),
    compared AS (
        SELECT model_id, feature,
            CASE WHEN null_rows IS NULL THEN 'missing' WHEN is_expected IS NULL THEN 'unexpected'
                WHEN data_type = 'int' THEN 'ok' ELSE 'wrong_type' END AS status,
            null_rows
        FROM inputs FULL JOIN expected USING (model_id, feature) WHERE feature IS NOT NULL)
    SELECT *, bool_and(status IN ('ok', 'unexpected')) OVER (PARTITION BY model_id) AS can_score
    FROM compared"""

RESOLVE_MODEL_URIS = f"""
    WITH addresses AS (
        SELECT event_id, run_id, {entry("model_uri")} AS model_uri,
            CASE WHEN regexp_full_match(model_uri, 'models:/[^/@]+/[0-9]+') THEN 'version'
                WHEN regexp_full_match(model_uri, 'models:/[^/@]+@[^/@]+') THEN 'alias'
                WHEN regexp_full_match(model_uri, 'runs:/[^/@]+/model') THEN 'run'
                ELSE 'invalid' END AS uri_kind,
            regexp_split_to_array(model_uri, '[/@]') AS parts
        FROM run_events WHERE status = 'SUCCEEDED' AND asset = 'perform_inference')
    SELECT event_id, run_id, model_uri, uri_kind, model_id, model_name, model_version
    FROM addresses LEFT JOIN model_versions ON CASE uri_kind
        WHEN 'version' THEN model_name = parts[2] AND model_version = try_cast(parts[3] AS BIGINT)
        WHEN 'alias' THEN model_name = parts[2] AND list_contains(aliases, parts[3])
        WHEN 'run' THEN training_run_id = parts[2] END
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY model_id) = 1"""

PREDICTION_PROVENANCE = f"""
    WITH last_receipts AS (
        SELECT run_id AS training_run_id, artifact_uri FROM {_RECEIPTS}
        QUALIFY row_number() OVER (
            PARTITION BY run_id ORDER BY written_at DESC, receipt_id DESC) = 1)
    SELECT run_id, model_id, row_count, model_name, model_version, training_run_id,
        value AS logged_accuracy, artifact_uri
    FROM (SELECT run_id, model_id, count(*) AS row_count FROM prediction_log GROUP BY ALL)
    LEFT JOIN model_versions USING (model_id)
    LEFT JOIN {last_metric("accuracy")} USING (training_run_id)
    LEFT JOIN last_receipts USING (training_run_id)"""
