"""DuckDB SQL equivalents of the queries in `raw_data`."""

from ledgerwood.queries.shared_sql import (
    CSV_FIELDS,
    CUSTOMER_LINES,
    ID_LINES,
    IMPUTED_LIST,
    IS_DATA_LINE,
    RAW_LIST,
    vocabulary_of,
)
from ledgerwood.schema import NUMBER_COLUMNS, RAW_COLUMNS

CUSTOMER_CSV_TYPED = f"SELECT line_id, file_name, {RAW_LIST} FROM {CUSTOMER_LINES}"

_BAD_COLUMNS = ", ".join(
    f"CASE WHEN fields[{RAW_COLUMNS.index(column) + 1}] IS NOT NULL AND {column} IS NULL "
    f"THEN '{column}' END"
    for column in NUMBER_COLUMNS
)
CUSTOMER_CSV_QUARANTINE = f"""
    SELECT line_id, file_name, line_no, len(fields)::INT AS field_count,
        CASE WHEN len(fields) < 12 THEN 'too_few_fields'
            WHEN len(fields) > 12 THEN 'too_many_fields'
            ELSE 'bad_number' END AS reason,
        concat_ws(',', {_BAD_COLUMNS}) AS bad_columns, line_text
    FROM {CUSTOMER_LINES} WHERE field_count <> 12 OR bad_columns <> ''"""

CSV_HEADER_CHECK = f"""
    WITH files AS (
        SELECT file_name, count(*) FILTER ({IS_DATA_LINE}) AS data_lines,
            translate(arg_min(line_text, line_id) FILTER (line_no = 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_text
        FROM customer_csv_lines GROUP BY file_name),
    headers AS (SELECT *, {CSV_FIELDS} AS fields, {list(RAW_COLUMNS)} AS expected FROM files)
    SELECT file_name,
        CASE WHEN fields = expected THEN 'ok' WHEN fields[1:12] = expected THEN 'extra_columns'
            WHEN list_sort(fields) = list_sort(expected) THEN 'reordered'
            ELSE 'unrecognised' END AS status,
        list_filter(range(1, 13), lambda i: fields[i] IS DISTINCT FROM expected[i])[1]::INT
            AS first_mismatch,
        data_lines
    FROM headers"""

ID_CSV_TABLE = f"SELECT * FROM {ID_LINES}"

DATA_EXPLORATION_JOB = f"""
    WITH raw AS {CUSTOMER_LINES}, vocabulary AS {vocabulary_of("raw")}
    SELECT 'rows' AS section, 'all' AS item, count(*) AS row_count FROM raw
    UNION ALL SELECT 'target', '0', count(*) FROM raw WHERE target = '0'
    UNION ALL SELECT 'target', '1', count(*) FROM raw WHERE target = '1'
    UNION ALL SELECT column_name, label, row_count FROM vocabulary
        WHERE column_name = 'employment_status'
    UNION ALL SELECT 'one_hot', name, sum(row_count)::BIGINT FROM vocabulary
        WHERE is_kept GROUP BY name"""

IMPUTE_MISSING_VALUES = f"""
    SELECT row_id, {IMPUTED_LIST},
        {" + ".join(f"(raw.{column} IS NULL)::INT" for column in RAW_COLUMNS)} AS filled_count
    FROM customer_rows raw"""

RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT delivery_date, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
    FROM (
        SELECT *, {column if column in NUMBER_COLUMNS else "NULL::INT"} AS number
        FROM customer_rows)
    GROUP BY delivery_date""" for column in RAW_COLUMNS
)

CLASS_BALANCE_BY_DELIVERY = """
    SELECT delivery_date, coalesce(target, 'N/A') AS target, count(*) AS row_count,
        count(DISTINCT customer_id) AS customer_count,
        count(*) / sum(count(*)) OVER (PARTITION BY delivery_date) AS row_share
    FROM customer_rows GROUP BY 1, 2"""
