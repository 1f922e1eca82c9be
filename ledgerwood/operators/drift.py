"""Measure feature drift between training and serving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwood.operators.enrich import prefilter_log
from ledgerwood.operators.running import SUM, with_running_aggregate
from ledgerwood.operators.snapshot import snapshot
from ledgerwood.schema import FEATURES
from ledgerwood.storage.scratch import materialize
from ledgerwood.storage.tables import create_small_dataframe

_HISTOGRAM_SCHEMA = "feature string, value int, training bigint, serving bigint"


def get_serving_records(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return each requested customer's current record, with their request count as `weight`."""
    request_counts = requests.groupBy("customer_id").agg(F.count("*").alias("weight"))
    return snapshot(prefilter_log(log, requests)).join(request_counts, "customer_id")


def compute_feature_drift(
    training_df: DataFrame, serving_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute both means and the exact Kolmogorov-Smirnov distance for each integer feature.

    Nulls are treated as 0, and serving rows are weighted by `weight`. The CDFs are accumulated from
    value counts in blocks of 65,536 values, so no single task has to process an entire feature.
    """
    combined_df = training_df.selectExpr(
        *features, "1L AS training", "0L AS serving"
    ).union(serving_df.selectExpr(*features, "0L", "weight"))
    # Zero-count rows keep every feature in the result when both inputs are empty.
    placeholder_rows = [
        dict(feature=feature, value=0, training=0, serving=0) for feature in features
    ]
    histogram = materialize(
        combined_df.fillna(0)
        .unpivot(["training", "serving"], list(features), "feature", "value")
        .unionByName(
            create_small_dataframe(
                training_df.sparkSession, _HISTOGRAM_SCHEMA, placeholder_rows
            ).coalesce(1)
        )
        .groupBy("feature", "value")
        .agg(F.sum("training").alias("training"), F.sum("serving").alias("serving"))
    )
    training_total, serving_total = (
        F.lit(total)
        for total in histogram.filter(F.col("feature") == features[0])
        .agg(F.sum("training"), F.sum("serving"))
        .first()
    )
    cumulative_counts = with_running_aggregate(
        histogram,
        SUM,
        {"training_so_far": F.col("training"), "serving_so_far": F.col("serving")},
        keys=["feature"],
        order=["value"],
        block=F.shiftright("value", 16),
    )
    value = F.col("value").cast("double")
    cdf_diff = F.try_divide("training_so_far", training_total) - F.try_divide(
        "serving_so_far", serving_total
    )
    return cumulative_counts.groupBy("feature").agg(
        F.try_divide(F.sum(value * F.col("training")), training_total).alias(
            "training_mean"
        ),
        F.try_divide(F.sum(value * F.col("serving")), serving_total).alias(
            "serving_mean"
        ),
        F.max(F.abs(cdf_diff)).alias("max_gap"),
    )
