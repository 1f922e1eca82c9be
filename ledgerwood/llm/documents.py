"""Shared helpers and conventions for document tables with `doc_id` and `text` columns.

Ids may be null or duplicated, so results use the composite key (`doc_id`, `text_hash`).
Operators read only the columns they need, and filters pass all other columns through unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAX_DOC_ID = 2**63 - 1


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_key_columns() -> list[Column]:
    """Return the document key columns, `doc_id` and `text_hash`."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        text_hash().alias("text_hash"),
    ]


def text_hash() -> Column:
    """Hash the text to distinguish documents that share an id."""
    return F.xxhash64(F.col("text").cast("string"))


def id_order() -> Column:
    """Return `doc_id` as a non-null numeric sort key that orders null ids last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep one row per key. Each task deduplicates before the shuffle, which avoids hot keys."""
    rank_col = unique_column_name(df, "place")
    window_spec = Window.partitionBy(*keys).orderBy(*(order_by or keys))
    return (
        df.withColumn(rank_col, F.row_number().over(window_spec))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def with_join_keys(
    docs_df: DataFrame, result_df: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add join keys to documents and an operator's result, and return both with the key names."""
    keys = [unique_column_name(docs_df, name) for name in ("id_key", "text_key")]
    keyed_docs_df = docs_df.withColumns({keys[0]: id_order(), keys[1]: text_hash()})
    keyed_result_df = result_df.withColumns(
        {keys[0]: id_order(), keys[1]: F.col("text_hash")}
    )
    return keyed_docs_df, keyed_result_df.drop("doc_id", "text_hash"), keys


def merge_spans(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent half-open ranges [`start`, `end`) within each document."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    return (
        spans_df.withColumn("opens", is_new_span.cast("int"))
        .withColumn("span", F.sum("opens").over(window_spec))
        .groupBy(*keys, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )
