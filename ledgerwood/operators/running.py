"""Running aggregates and row numbers over groups too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwood.session import HOT_KEY_ROWS
from ledgerwood.storage.scratch import materialize


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate function and a null-safe function that merges two partial results."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)
MAX = MergeableAggregate(F.max, F.greatest)


def with_running_aggregate(
    df: DataFrame,
    agg: MergeableAggregate,
    values: Mapping[str, Column],
    *,
    keys: Sequence[str],
    order: Sequence[str | Column],
    block: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add a per-group running aggregate column for each entry in `values`.

    A plain window would process a whole group in one task. Instead, each group is split by
    `block`: windows run within each block and are merged with the totals of preceding blocks.
    `block` must be non-decreasing along `order`. Keys and block must not be null.
    """
    blocked_df = df.withColumn("_block", block)
    prior_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = (agg.aggregate(value).alias(name) for name, value in values.items())
    prefixes = (
        agg.aggregate(name).over(prior_blocks).alias(f"_before_{name}")
        for name in values
    )
    prefix_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(*totals)
        .select(*keys, "_block", *prefixes)
    )
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    return blocked_df.join(prefix_df, [*keys, "_block"]).select(
        *df.columns,
        *(
            agg.merge(
                F.col(f"_before_{name}"), agg.aggregate(value).over(window)
            ).alias(name)
            for name, value in values.items()
        ),
    )


def with_row_number(
    df: DataFrame,
    order: Sequence[str | Column],
    output_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number following a total order, globally or within each `per` group.

    The input is materialized and counted first. If it is too large for one task, it is
    range-partitioned into balanced blocks before numbering.
    """
    materialized_df = materialize(df)
    if materialized_df.count() <= HOT_KEY_ROWS.of(df.sparkSession):
        row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
        return materialized_df.coalesce(1).withColumn(
            output_col, row_number.cast("bigint")
        )
    partitioned_df = materialize(
        materialized_df.repartitionByRange(*per, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    numbered_df = with_running_aggregate(
        partitioned_df,
        SUM,
        {output_col: F.lit(1)},
        keys=per,
        order=order,
        block=F.col("_range"),
    )
    return numbered_df.drop("_range")
