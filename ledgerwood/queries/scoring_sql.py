"""DuckDB SQL equivalents of the queries in `scoring`."""

from ledgerwood.queries.shared_sql import (
    CHALLENGER,
    CHAMPION,
    CURRENT,
    ID_LINES,
    model_where,
    forest_scores_sql,
)

_SCORED = f"(SELECT * FROM {CURRENT} JOIN {forest_scores_sql(CURRENT, CHAMPION)} USING (record_id))"

BATCH_INFERENCE_JOB = f"""
    SELECT customer_id, prediction FROM staged_features
    JOIN {forest_scores_sql("staged_features", model_where("model_version = 5"))} USING (record_id)"""

CONTINUOUS_INFERENCE_FLOW = f"""
    SELECT customer_id, (SELECT model_version FROM {CHAMPION}) AS model_version, prediction
    FROM {ID_LINES} JOIN {_SCORED} USING (customer_id)"""

INCREMENTAL_RESCORE_MERGE = f"""
    WITH previous AS (
        SELECT customer_id, scored_at, prediction AS earlier FROM prediction_log
        WHERE prediction IN (0, 1) AND model_id IN (SELECT model_id FROM {CHAMPION})
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY scored_at DESC, prediction DESC) = 1)
    SELECT customer_id, record_id,
        CASE WHEN epoch_us(scored_at) >= write_time * 1000 THEN 'kept' ELSE 'scored' END AS action,
        CASE WHEN action = 'kept' THEN earlier ELSE prediction END AS prediction
    FROM {_SCORED} LEFT JOIN previous USING (customer_id)"""

TOP_SCORED_CUSTOMERS = f"""
    SELECT list_name,
        (row_number() OVER (PARTITION BY list_name ORDER BY score DESC, customer_id))::INT AS place,
        customer_id, score
    FROM (SELECT DISTINCT list_name, customer_id FROM inference_requests)
    JOIN {_SCORED} USING (customer_id) QUALIFY place <= 100"""

CHAMPION_CHALLENGER_COMPARISON = f"""
    WITH verdicts AS (
        SELECT (ruling.prediction = 1) = (target = '1') AS champion,
            (rival.prediction = 1) = (target = '1') AS challenger
        FROM {_SCORED} ruling JOIN {forest_scores_sql(CURRENT, CHALLENGER)} rival USING (record_id)
        WHERE target IN ('0', '1'))
    SELECT (SELECT model_version FROM {CHAMPION}) AS champion_version,
        (SELECT model_version FROM {CHALLENGER}) AS challenger_version,
        count(*) AS customer_count,
        count(*) FILTER (champion AND challenger) AS both_right,
        count(*) FILTER (champion AND NOT challenger) AS only_champion_right,
        count(*) FILTER (challenger AND NOT champion) AS only_challenger_right,
        avg(champion::INT) AS champion_accuracy, avg(challenger::INT) AS challenger_accuracy,
        challenger_accuracy > greatest(0.75, champion_accuracy) AS promote
    FROM verdicts HAVING count(*) > 0"""

FOREIGN_MODEL_SCORING_JOB = f"""
    SELECT customer_id,
        (SELECT coalesce(max(model_version), 0) + 1 FROM {model_where("true")}) AS model_version,
        (2000::HUGEINT * coalesce(spending_score, 0) + coalesce(annual_income, 0)
            + 250::HUGEINT * coalesce(credit_score, 0)
            - 4000::HUGEINT * coalesce(num_of_children, 0)
            - 13000::HUGEINT * coalesce(employment_status_unemployed, 0)
            > 320000)::DOUBLE AS prediction
    FROM staged_features"""

SCORING_FEEDBACK_JOB = f"""
    WITH outcomes AS (
        SELECT customer_id, target AS outcome FROM customer_rows
        WHERE delivery_date > '2025-07-02' AND target IN ('0', '1')
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivery_date, row_id) = 1)
    SELECT list_name AS run_id, (SELECT model_id FROM {CHAMPION}) AS model_id,
        TIMESTAMP '2025-07-02 06:30:00' AS scored_at, customer_id, prediction, outcome AS target
    FROM inference_requests JOIN {_SCORED} USING (customer_id)
    LEFT JOIN outcomes USING (customer_id)"""

SCORE_THRESHOLD_CURVE = f"""
    WITH labelled AS MATERIALIZED (SELECT target, score FROM {_SCORED} WHERE target IN ('0', '1'))
    SELECT step::INT AS threshold_percent,
        count(*) FILTER (target = '1' AND score > step / 100) AS true_positives,
        count(*) FILTER (target = '0' AND score > step / 100) AS false_positives,
        true_positives / greatest(true_positives + false_positives, 1) AS precision_score,
        true_positives / greatest(count(*) FILTER (target = '1'), 1) AS recall_score,
        (SELECT avg((sign(one.score - zero.score) + 1) / 2) FROM labelled one, labelled zero
            WHERE one.target = '1' AND zero.target = '0') AS roc_auc
    FROM range(101) steps(step), labelled GROUP BY step"""
