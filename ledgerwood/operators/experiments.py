"""Summarize training runs from their receipts and logged metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwood.functions.addresses import split_artifact_uri
from ledgerwood.functions.barrier import with_pushdown_barrier
from ledgerwood.functions.outcomes import passes_gate
from ledgerwood.operators.running import with_row_number
from ledgerwood.operators.skew import salted_join_on
from ledgerwood.storage.scratch import materialize

# Fields of the JSON receipt written by a training job.
RECEIPT_FIELDS = (
    "run_name",
    "run_id",
    "experiment_name",
    "artifact_uri",
    "sm_job_name",
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_receipts(receipts: DataFrame) -> DataFrame:
    """Replace `body` with `is_valid`, the receipt fields and the optional `signature` as JSON text.

    A body is valid if it is exactly one complete JSON object. Otherwise all fields are null.
    """
    # Spark's parser stops after the first value and ignores trailing text. To detect it, parse the
    # body as the first element of an array whose second must be a sentinel holding the body's MD5.
    fields = (*RECEIPT_FIELDS, "signature")
    item_schema = ", ".join(f"{field}: string" for field in (*fields, "seal"))
    wrapped_json = F.expr(
        """concat('{"items": [', body, ', {"seal": "', md5(body), '"}]}')"""
    )
    parsed = F.from_json(
        wrapped_json,
        f"items array<struct<{item_schema}>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = """parsed.unreadable IS NULL AND size(parsed.items) = 2
        AND get(parsed.items, 0) IS NOT NULL AND get(parsed.items, 1).seal <=> md5(body)"""
    return (
        receipts.withColumn("parsed", with_pushdown_barrier(parsed))
        .withColumn("is_valid", F.expr(is_valid))
        .selectExpr(
            *(column for column in receipts.columns if column != "body"),
            "is_valid",
            *(
                f"if(is_valid, get(parsed.items, 0).{field}, NULL) AS {field}"
                for field in fields
            ),
        )
    )


def build_receipt_table(receipts: DataFrame) -> DataFrame:
    """Return one typed row per receipt, with the artifact URI split into bucket and path."""
    bucket, path = split_artifact_uri(F.col("artifact_uri"))
    return parse_receipts(receipts).select(
        "receipt_id",
        "is_valid",
        *RECEIPT_FIELDS,
        bucket.alias("artifact_bucket"),
        path.alias("artifact_path"),
    )


def get_finished_runs(receipts: DataFrame) -> DataFrame:
    """Return the time of each run's first valid receipt and the fields of its latest one."""
    run_fields = ("run_name", "artifact_uri", "signature")
    return (
        parse_receipts(receipts)
        .filter(F.col("run_id").isNotNull())
        .groupBy(F.col("run_id").alias("training_run_id"))
        .agg(
            F.min("written_at").alias("finished_at"),
            F.max(F.struct("written_at", "receipt_id", *run_fields)).alias("last"),
        )
        .select(
            "training_run_id", "finished_at", *(f"last.{field}" for field in run_fields)
        )
    )


def get_final_metrics(
    metrics: DataFrame, metric_by_column: Mapping[str, str]
) -> DataFrame:
    """Pivot each run's latest value of the given metrics into columns, converting NaN to null."""
    metric_entry = F.struct("logged_at", "metric_id", "metric_value")
    latest_values = {
        column: F.max(F.when(F.col("metric") == metric, metric_entry))["metric_value"]
        for column, metric in metric_by_column.items()
    }
    return metrics.groupBy("training_run_id").agg(
        *(
            F.when(~F.isnan(value), value).alias(column)
            for column, value in latest_values.items()
        )
    )


def build_leaderboard(metrics: DataFrame, versions: DataFrame) -> DataFrame:
    """Rank all training runs by accuracy, with their quality gate and registration status."""
    metric_by_column = {
        "accuracy": "accuracy",
        "macro_f1": "macro avg_f1-score",
        "weighted_f1": "weighted avg_f1-score",
    }
    sort_order = [F.desc_nulls_last("accuracy"), "training_run_id"]
    runs = with_row_number(
        get_final_metrics(metrics, metric_by_column), sort_order, "position"
    )
    ranks = materialize(
        runs.groupBy("accuracy").agg(F.min("position").alias("accuracy_rank"))
    )
    registered_runs = versions.select(
        "training_run_id", F.lit(True).alias("is_registered")
    ).distinct()
    return (
        salted_join_on(runs.drop("position"), ranks.dropna(), "left", ["accuracy"])
        .join(registered_runs, "training_run_id", "left")
        .select(
            "training_run_id",
            *metric_by_column,
            "accuracy_rank",
            passes_gate(F.col("accuracy")).alias("passes_gate"),
            F.col("is_registered").isNotNull().alias("is_registered"),
        )
    )
