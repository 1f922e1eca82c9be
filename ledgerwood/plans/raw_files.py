"""Validate and profile raw customer data before ingesting it into the feature store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwood.functions.outcomes import is_labelled
from ledgerwood.operators.encoding import OneHotEncoding
from ledgerwood.operators.impute import impute
from ledgerwood.operators.raw_lines import (
    QUARANTINE_COLUMNS,
    TYPED_COLUMNS,
    check_headers,
    validate_lines,
)
from ledgerwood.operators.vocabulary import fit_vocabulary, unpivot_labels
from ledgerwood.schema import CATEGORICAL_COLUMNS, CLASSES, RAW_COLUMNS
from ledgerwood.sources.csv_files import read_customer_files, read_lines
from ledgerwood.storage.location import Location, Path
from ledgerwood.storage.scratch import materialized
from ledgerwood.storage.tables import publish, create_small_dataframe

_FINDINGS_SCHEMA = "section string, item string, row_count bigint"


def write_accepted_and_quarantine(
    lines: DataFrame, accepted_path: Path, quarantine_path: Path
) -> tuple[DataFrame, DataFrame]:
    """Write valid lines as typed rows, quarantine invalid lines, and return both tables.

    Lines are parsed once, and the raw text is retained only for invalid lines.
    """
    is_valid = F.col("reason").isNull()
    validated_df = validate_lines(lines).withColumn(
        "line_text", F.when(~is_valid, F.col("line_text"))
    )
    with materialized(validated_df) as df:
        return (
            publish(df.filter(is_valid).select(*TYPED_COLUMNS), accepted_path),
            publish(df.filter(~is_valid).select(*QUARANTINE_COLUMNS), quarantine_path),
        )


def validate_raw_files(
    spark: SparkSession, raw_folder: Path, output_root: Path
) -> dict[str, int]:
    """Write the `headers`, `accepted` and `quarantine` tables and return validation counts."""
    root = Location(spark, output_root)
    with materialized(read_lines(spark, raw_folder)) as lines:
        headers_df = publish(check_headers(lines), root / "headers")
        accepted_df, quarantine_df = write_accepted_and_quarantine(
            lines, root / "accepted", root / "quarantine"
        )
    return {
        "bad_headers": headers_df.filter("status != 'ok'").count(),
        "accepted_lines": accepted_df.count(),
        "quarantined_lines": quarantine_df.count(),
    }


def save_vocabulary(raw_df: DataFrame, path: Path) -> DataFrame:
    """Fit a vocabulary on raw rows, save it and return the saved table.

    The encoders need no other state, so later runs can encode consistently without refitting.
    """
    return publish(fit_vocabulary(raw_df), path)


def explore_files(
    spark: SparkSession, raw_folder: Path, preview_rows: int = 5
) -> DataFrame:
    """Count raw rows in total and by class, employment status and prospective one-hot column.

    Counts are computed in a single pass. Also prints sample rows before and after encoding.
    """
    raw_df = read_customer_files(spark, raw_folder).select(*RAW_COLUMNS)
    counts = fit_vocabulary(
        raw_df.withColumn("target", F.when(is_labelled(), F.col("target"))),
        columns=[*CATEGORICAL_COLUMNS, "target"],
    )
    if preview_rows:
        # Encode only the sample's labels, so the preview stays narrow regardless of cardinality.
        sample_df = create_small_dataframe(
            spark, raw_df.schema, [row.asDict() for row in raw_df.take(preview_rows)]
        )
        sample_vocabulary = counts.join(
            unpivot_labels(sample_df), ["column_name", "label"], "left_semi"
        )
        sample_df.show(preview_rows)
        OneHotEncoding.of_vocabulary(sample_vocabulary).apply(impute(sample_df)).show(
            preview_rows
        )

    is_target = F.col("column_name") == "target"
    section_exprs = {
        "rows": F.when(is_target, "all"),
        "target": F.when(is_target & F.col("label").isin(*CLASSES), F.col("label")),
        "employment_status": F.when(
            F.col("column_name") == "employment_status", F.col("label")
        ),
        "one_hot": F.when(~is_target, F.col("one_hot_name")),
    }
    required_items = [("rows", "all"), *(("target", label) for label in CLASSES)]
    zero_counts = [
        dict(section=section, item=item, row_count=0)
        for section, item in required_items
    ]
    return (
        counts.withColumns(section_exprs)
        .unpivot("row_count", list(section_exprs), "section", "item")
        .filter(F.col("item").isNotNull())
        .unionByName(create_small_dataframe(spark, _FINDINGS_SCHEMA, zero_counts))
        .groupBy("section", "item")
        .agg(F.sum("row_count").alias("row_count"))
    )
