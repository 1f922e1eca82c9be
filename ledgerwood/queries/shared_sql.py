"""Shared DuckDB SQL fragments: column lists, expressions and subqueries."""

from ledgerwood.schema import (
    CATEGORICAL_COLUMNS,
    DECLARED_LABELS,
    FEATURES,
    NUMBER_COLUMNS,
    RAW_COLUMNS,
)

FEATURE_LIST = ", ".join(FEATURES)
STATE_LIST = f"{FEATURE_LIST}, target"
RECORD_LIST = f"record_id, {STATE_LIST}, created_time, write_time"
FOLDER_LIST = "folder_year, folder_month, folder_day, folder_hour"
RAW_LIST = ", ".join(RAW_COLUMNS)

IMPUTED_LIST = ", ".join(
    f"coalesce({column}, {0 if column in NUMBER_COLUMNS else repr('N/A')}) AS {column}"
    for column in RAW_COLUMNS
)
ENCODED_LIST = ", ".join(
    [
        "coalesce(customer_id, 'N/A') AS customer_id",
        *(f"coalesce({column}, 0) AS {column}" for column in NUMBER_COLUMNS),
        *(
            f"({column} IS NOT DISTINCT FROM '{label}')::INT AS {column}_{label.lower()}"
            for column, labels in DECLARED_LABELS.items()
            for label in labels
        ),
        "coalesce(target, 'N/A') AS target",
    ]
)

EVENT_FOLDER = "concat_ws('/', created_time[1:4], created_time[6:7], created_time[9:10], created_time[12:13])"
EVENT_TIMESTAMP = r"""CASE WHEN created_time NOT LIKE '0000%' AND regexp_full_match(
        created_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3}|\.\d{6})?Z')
    THEN try_cast(rtrim(created_time, 'Z') AS TIMESTAMP) END"""
ONE_HOT_NAME = """translate(column_name || '_' || label,
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz_')"""

# Parse `line_text` into a list of CSV fields. Empty fields become null.
CSV_FIELDS = r"""list_transform(
    regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
    lambda field: nullif(
        CASE WHEN field LIKE '"%"' THEN regexp_replace(field[2:-2], '\\(.)', '\1', 'g')
        ELSE field END, ''))"""
IS_DATA_LINE = "line_no <> 1 AND replace(line_text, ' ', '') <> ''"


def to_epoch_millis(timestamp: str) -> str:
    """Return SQL that converts a timestamp to epoch milliseconds."""
    return f"epoch_ms(date_trunc('millisecond', {timestamp}))"


def format_event_time(timestamp: str) -> str:
    """Return SQL that formats a timestamp as an ISO 8601 string with millisecond precision."""
    return f"(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%g') || 'Z')"


def parse_number(field: str) -> str:
    """Return SQL that parses a CSV field as an integer, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS INT) END"


def entry(key: str) -> str:
    """Return SQL that extracts the value of the first metadata entry matching `key`."""
    return (
        f"list_filter(metadata, lambda entry: entry.entry_key = '{key}')[1].entry_value"
    )


def latest_records_where(condition: str) -> str:
    """Return a subquery for each customer's latest log record among those matching `condition`."""
    return f"""(SELECT * FROM feature_log WHERE {condition}
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY write_time DESC, record_id DESC) = 1)"""


def snapshot_where(condition: str) -> str:
    """Return the `latest_records_where` subquery with tombstones filtered out."""
    return f"(SELECT * FROM {latest_records_where(condition)} WHERE NOT is_deleted)"


def vocabulary_of(relation: str, group_prefix: str = "") -> str:
    """Return a subquery that ranks each categorical column's labels by frequency.

    `group_prefix` is either empty or a grouping column name followed by a comma.
    """
    labels_sql = " UNION ALL ".join(
        f"SELECT {group_prefix} '{column}' AS column_name, coalesce({column}, 'N/A') AS label FROM {relation}"
        for column in CATEGORICAL_COLUMNS
    )
    return f"""(
        SELECT *, label_index < max(label_index) OVER (PARTITION BY {group_prefix} column_name) AS is_kept
        FROM (
            SELECT {group_prefix} column_name, label, count(*) AS row_count, {ONE_HOT_NAME} AS name,
                (row_number() OVER (
                    PARTITION BY {group_prefix} column_name ORDER BY count(*) DESC, label) - 1)::INT
                    AS label_index
            FROM ({labels_sql}) GROUP BY {group_prefix} column_name, label))"""


def label_joins() -> str:
    """Return a left join from `raw` to `vocabulary` per categorical column, aliased `of_COLUMN`."""
    return " ".join(
        f"""LEFT JOIN vocabulary of_{column}
            ON of_{column}.column_name = '{column}' AND of_{column}.label = raw.{column}"""
        for column in CATEGORICAL_COLUMNS
    )


def model_where(condition: str) -> str:
    """Return a subquery for the customer classifier versions matching `condition`."""
    return f"""(SELECT * FROM model_versions
        WHERE model_name = 'CustomerClassificationModel' AND {condition})"""


def forest_scores_sql(relation: str, model: str) -> str:
    """Return a subquery that scores records by traversing every tree in `model`.

    The output columns are `record_id`, `score` and `prediction`.
    """
    feature_index = f"list_position({list(FEATURES)}, node.feature)"
    return f"""(
        WITH RECURSIVE
        nodes AS (SELECT * FROM forest_nodes WHERE model_id IN (SELECT model_id FROM {model})),
        inputs AS (SELECT DISTINCT record_id, [{FEATURE_LIST}] AS cells FROM {relation}),
        walk AS (
            SELECT record_id, unnest((SELECT list(DISTINCT tree_no) FROM nodes)) AS tree_no,
                0 AS node_no
            FROM inputs
            UNION ALL
            SELECT record_id, tree_no,
                CASE WHEN coalesce(cells[{feature_index}], 0) <= threshold THEN left_no ELSE right_no END
            FROM walk JOIN nodes node USING (tree_no, node_no) JOIN inputs USING (record_id)
            WHERE left_no <> -1)
        SELECT record_id, sum(share_1) / count(*) AS score, (score > 0.5)::DOUBLE AS prediction
        FROM walk JOIN nodes USING (tree_no, node_no) WHERE left_no = -1 GROUP BY record_id)"""


def last_metric(metric: str) -> str:
    """Return a subquery for each training run's latest `value` of `metric`, with NaN as null."""
    # Detect NaN by its string form, because DuckDB's isnan misses it in this query over Parquet.
    return f"""(SELECT training_run_id,
            CASE WHEN metric_value::VARCHAR NOT LIKE '%nan' THEN metric_value END AS value
        FROM run_metrics WHERE metric = '{metric}'
        QUALIFY row_number() OVER (
            PARTITION BY training_run_id ORDER BY logged_at DESC, metric_id DESC) = 1)"""


LATEST_RECORDS = latest_records_where("true")
CURRENT = snapshot_where("true")
APRIL_SNAPSHOT = snapshot_where("created_time <= '2025-04-01T00:00:00.000Z'")
CHAMPION = model_where("list_contains(aliases, 'champion')")
CHALLENGER = model_where("list_contains(aliases, 'challenger')")

_TYPED_FIELDS = ", ".join(
    f"{parse_number(f'fields[{index}]') if column in NUMBER_COLUMNS else f'fields[{index}]'} AS {column}"
    for index, column in enumerate(RAW_COLUMNS, start=1)
)
CUSTOMER_LINES = f"""(SELECT *, {_TYPED_FIELDS}
    FROM (SELECT *, {CSV_FIELDS} AS fields FROM customer_csv_lines WHERE {IS_DATA_LINE}))"""
ID_LINES = f"""(SELECT file_name, {CSV_FIELDS}[1] AS customer_id
    FROM id_csv_lines WHERE {IS_DATA_LINE})"""

CHECKED_RECORDS = f"""(SELECT DISTINCT *, {to_epoch_millis("received_at")} AS write_time,
    CASE WHEN replace(coalesce(customer_id, ''), ' ', '') = '' THEN 'missing_id'
        WHEN {EVENT_TIMESTAMP} IS NULL THEN 'bad_event_time'
        WHEN gender_female IS NOT NULL OR region_south IS NOT NULL THEN 'undeclared_feature'
        ELSE 'stored' END AS outcome
    FROM staged_features)"""
EVALUATED_PREDICTIONS = """(SELECT *, (target = '1') = (prediction = 1) AS is_right
    FROM prediction_log WHERE target IN ('0', '1') AND prediction IN (0, 1))"""
