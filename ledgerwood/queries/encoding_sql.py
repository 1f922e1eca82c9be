"""DuckDB SQL reference queries for `encoding`."""

from ledgerwood.queries.shared_sql import (
    ENCODED_LIST,
    IMPUTED_LIST,
    label_joins,
    vocabulary_of,
)
from ledgerwood.schema import CATEGORICAL_COLUMNS, NUMBER_COLUMNS, ONE_HOT_COLUMNS

_VOCABULARY = vocabulary_of("customer_rows")

CATEGORY_VOCABULARY = f"""
    SELECT column_name, label, row_count, label_index, is_kept,
        CASE WHEN is_kept THEN name END AS one_hot_name
    FROM {_VOCABULARY}"""

_INDEXES = ", ".join(
    f"""coalesce(of_{column}.label_index,
        (SELECT count(*) FROM vocabulary WHERE column_name = '{column}'))::INT AS {column}_index"""
    for column in CATEGORICAL_COLUMNS
)
_UNSEEN = " + ".join(
    f"(of_{column}.label IS NULL)::INT" for column in CATEGORICAL_COLUMNS
)
LABEL_INDEX_WITH_UNKNOWN = f"""
    WITH earlier AS (SELECT * FROM customer_rows WHERE delivery_date < DATE '2025-07-08'),
    vocabulary AS {vocabulary_of("earlier")}
    SELECT row_id, {_INDEXES}, {_UNSEEN} AS unseen_count
    FROM (SELECT row_id, {IMPUTED_LIST} FROM customer_rows) raw {label_joins()}"""

_LABEL_POSITIONS = ", ".join(
    f"""5 + of_{column}.label_index + (SELECT count(*) FROM vocabulary
        WHERE list_position({list(CATEGORICAL_COLUMNS)}, column_name) <= {column_index})"""
    for column_index, column in enumerate(CATEGORICAL_COLUMNS)
)
ONE_HOT_VECTORS = f"""
    WITH vocabulary AS {_VOCABULARY},
    cells AS (
        SELECT row_id, [0, 1, 2, 3, 4, {_LABEL_POSITIONS}]::INT[] AS places,
            [{", ".join(NUMBER_COLUMNS)}, 1, 1, 1, 1, 1]::DOUBLE[] AS amounts
        FROM (SELECT row_id, {IMPUTED_LIST} FROM customer_rows) raw {label_joins()})
    SELECT row_id, (SELECT 5 + count(*) FROM vocabulary)::INT AS vector_size,
        list_filter(places, lambda place, i: amounts[i] <> 0) AS positions,
        list_filter(amounts, lambda amount: amount <> 0) AS entries
    FROM cells"""

ENCODE_DECLARED_FEATURES = f"SELECT row_id, {ENCODED_LIST} FROM customer_rows"

ONE_HOT_NAME_COLLISIONS = f"""
    SELECT column_name, label, name AS one_hot_name, row_count,
        (count(*) OVER (PARTITION BY column_name, name))::INT AS labels_sharing
    FROM {_VOCABULARY} QUALIFY labels_sharing > 1"""

ENCODER_DRIFT_BY_DELIVERY = f"""
    WITH vocabulary AS {vocabulary_of("customer_rows", "delivery_date,")},
    produced AS (SELECT delivery_date, name FROM vocabulary WHERE is_kept),
    declared AS (SELECT delivery_date, unnest({list(ONE_HOT_COLUMNS)}) AS name FROM vocabulary),
    drift AS (
        SELECT *, 'undeclared' AS status FROM (FROM produced EXCEPT FROM declared)
        UNION ALL SELECT *, 'missing' FROM (FROM declared EXCEPT FROM produced))
    SELECT delivery_date, name AS one_hot_name, status,
        coalesce(sum(row_count), 0)::BIGINT AS row_count
    FROM drift LEFT JOIN vocabulary USING (delivery_date, name) GROUP BY ALL"""
