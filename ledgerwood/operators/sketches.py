"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwood.functions.event_time import truncate_to_month
from ledgerwood.schema import NUMBER_COLUMNS

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
_QUANTILE_ACCURACY = 10_000
# Pre-merge per-partition sketches into this many groups to avoid merging them all in one task.
_MERGE_GROUPS = 256
# Quantile summaries can't be merged in two stages, so cap the number of tasks that produce them.
_MAX_SUMMARIES = 4096


def approx_monthly_customers(log: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts by event month."""
    monthly_sketches = (
        log.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy(truncate_to_month("created_time").alias("event_month"), "merge_group")
        .agg(
            F.count("*").alias("row_count"),
            # Hash the ids because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_BITS).alias("sketch"),
        )
        .groupBy("event_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("event_month"))
    return monthly_sketches.select(
        "event_month",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("month_customers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("customers_so_far"),
    )


def approx_numeric_quantiles(
    df: DataFrame, group_col: str, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles per numeric column and group, with a rank error of at most 0.01%."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.count(column).alias("value_count"),
            F.percentile_approx(column, probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for column in NUMBER_COLUMNS
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        df.coalesce(_MAX_SUMMARIES)
        .groupBy(group_col)
        .agg(F.array(*summaries).alias("summaries"))
        .select(group_col, F.inline("summaries"))
        .select("*", F.explode(by_percentile).alias("percentile", "estimate"))
        .select(group_col, "column_name", "percentile", "value_count", "estimate")
    )


def find_heavy_hitters(log: DataFrame, support: float = 0.002) -> DataFrame:
    """Return all ids with a row fraction of at least `support`, and none below `support / 2`."""
    # A sketch tracking k items has an error below 3.5 / k of the row count, here `support / 6`.
    max_items = ceil(21 / support)
    merged_sketch = f"approx_top_k_combine(sketch, {max_items})"
    return (
        log.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"approx_top_k_accumulate(customer_id, {max_items}) AS sketch"),
        )
        # Merging zero sketches fails, so group by a constant: an empty log then yields no groups.
        .groupBy(F.lit(True))
        .agg(
            F.sum("row_count").alias("total_rows"),
            F.expr(
                f"approx_top_k_estimate({merged_sketch}, {ceil(2 / support)}) AS leaders"
            ),
        )
        .select(
            F.inline("leaders").alias("customer_id", "estimated_rows"), "total_rows"
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * 0.75 * support)
    )
