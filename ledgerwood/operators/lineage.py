"""Data lineage queries. A result is one step of one run, and links point to its upstream inputs."""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwood.functions.entries import get_entry_value
from ledgerwood.lifecycle import Step
from ledgerwood.operators.runs import step_states, filter_success_events
from ledgerwood.operators.skew import salted_join_on
from ledgerwood.operators.snapshot import greatest_per_key
from ledgerwood.storage.scratch import materialize

_RESULT = ["run_id", "asset"]
_ANCESTOR = ["ancestor_run_id", "ancestor_asset"]
_VIA = ["via_run_id", "via_asset"]
_IS_OTHER_RESULT = "run_id != ancestor_run_id OR asset != ancestor_asset"

# Maximum lineage depth of one training run plus one scoring run. Longer chains that span many runs
# are traversed by path doubling.
_MAX_SINGLE_HOP_STEPS = 8


def extract_lineage_links(events: DataFrame) -> DataFrame:
    """Return one link per complete upstream entry of each success event, with the event time."""
    return (
        filter_success_events(events)
        .select(*_RESULT, "event_time", F.explode("upstream").alias("source"))
        .selectExpr(
            *_RESULT,
            "source.run_id AS ancestor_run_id",
            "source.asset AS ancestor_asset",
            "event_time",
        )
        .dropna(subset=_ANCESTOR)
    )


def asset_edges(events: DataFrame) -> DataFrame:
    """Return the dependency edges between assets, with total and cross-run link counts."""
    return (
        extract_lineage_links(events)
        .groupBy(*_RESULT, *_ANCESTOR)
        .agg(F.max("event_time").alias("event_time"))
        .groupBy("asset", F.col("ancestor_asset").alias("upstream_asset"))
        .agg(
            F.count("*").alias("link_count"),
            F.count_if(F.col("run_id") != F.col("ancestor_run_id")).alias(
                "cross_run_links"
            ),
            F.count_distinct("ancestor_run_id").alias("upstream_runs"),
            F.max("event_time").alias("last_used"),
        )
    )


def find_ancestors(events: DataFrame) -> DataFrame:
    """Return each result's transitive ancestors, excluding itself, with the shortest distance."""
    *_, closure = _iter_paths_by_doubling(_distinct_links(events))
    return closure


def run_report(events: DataFrame) -> DataFrame:
    """Report the status, row count, upstream inputs and ancestor count of each step of each run."""
    latest_successes = greatest_per_key(
        filter_success_events(events), _RESULT, ["event_time", "event_id"]
    )
    upstream_names = F.transform(
        "upstream", lambda entry: F.concat(entry.run_id, F.lit("/"), entry.asset)
    )
    upstream = F.concat_ws(",", F.sort_array(F.array_distinct(upstream_names))).alias(
        "upstream"
    )
    ancestor_counts = (
        find_ancestors(events)
        .groupBy(*_RESULT)
        .agg(F.count("*").alias("ancestor_count"))
    )
    return (
        step_states(events)
        .join(
            latest_successes.select(
                *_RESULT, _row_count().alias("row_count"), upstream
            ),
            _RESULT,
            "left",
        )
        .join(ancestor_counts, _RESULT, "left")
        .fillna({"upstream": "", "ancestor_count": 0})
        .select(
            "asset",
            "run_id",
            "status",
            "row_count",
            "upstream",
            "ancestor_count",
            "reason",
        )
    )


def raw_input_impact(
    events: DataFrame, predictions: DataFrame | None = None
) -> DataFrame:
    """Count the results, models, scoring runs and predictions downstream of each raw input.

    If `predictions` is omitted, use the row counts recorded by the scoring steps.
    """
    sources = materialize(
        filter_success_events(events)
        .select(get_entry_value("metadata", "raw_data").alias("raw_data"), *_RESULT)
        .dropna()
        .distinct()
    )
    if predictions is None:
        scoring_by_result = filter_success_events(events, Step.SCORING).groupBy(
            *_RESULT
        )
        prediction_counts = scoring_by_result.agg(
            F.max_by(_row_count(), "event_id").alias("prediction_rows")
        )
    else:
        prediction_counts = predictions.groupBy("run_id").agg(
            F.lit(Step.SCORING).alias("asset"), F.count("*").alias("prediction_rows")
        )
    impact = (
        _propagate_downstream(sources, _distinct_links(events))
        .join(prediction_counts, _RESULT, "left")
        .groupBy("raw_data")
        .agg(
            F.count("*").alias("affected_results"),
            F.count_if(F.col("asset") == Step.TRAINING).alias("trained_models"),
            F.count_if(F.col("asset") == Step.SCORING).alias("scoring_runs"),
            F.sum("prediction_rows").alias("prediction_rows"),
        )
    )
    return (
        sources.select("raw_data").distinct().join(impact, "raw_data", "left").fillna(0)
    )


def _row_count() -> Column:
    return get_entry_value("metadata", "row_count").try_cast("bigint")


def _distinct_links(events: DataFrame) -> DataFrame:
    return materialize(
        extract_lineage_links(events).select(*_RESULT, *_ANCESTOR).distinct()
    )


def _iter_paths_by_doubling(links: DataFrame) -> Iterator[DataFrame]:
    """Yield the pairs at most 1, 2, 4, ... hops apart, ending with the full transitive closure.

    Any shortest path longer than the current maximum distance has a prefix of exactly that length,
    so only those prefixes are extended. Each iteration is materialized to keep query plans small.
    """
    paths = new_paths = links.filter(_IS_OTHER_RESULT).withColumn("distance", F.lit(1))
    max_distance = 1
    while True:
        yield paths
        prefixes = new_paths.filter(F.col("distance") == max_distance).select(
            *_RESULT, *_ANCESTOR
        )
        if prefixes.isEmpty():
            return
        suffixes = paths.toDF(*_VIA, *_ANCESTOR, "distance")
        new_paths = materialize(
            salted_join_on(prefixes.toDF(*_RESULT, *_VIA), suffixes, "inner", _VIA)
            .filter(_IS_OTHER_RESULT)
            .groupBy(*_RESULT, *_ANCESTOR)
            .agg((F.min("distance") + max_distance).alias("distance"))
            .join(paths, _RESULT + _ANCESTOR, "left_anti")
        )
        paths = paths.unionByName(new_paths)
        max_distance *= 2


def _propagate_downstream(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Propagate each source's `raw_data` downstream, keeping only (raw input, result) pairs."""
    doubling_iter = _iter_paths_by_doubling(links)
    paths = links
    frontier = sources
    visited = sources.limit(0)
    for step in count():
        if step >= _MAX_SINGLE_HOP_STEPS:
            paths = next(doubling_iter, paths)
        frontier = materialize(
            salted_join_on(
                paths, frontier.toDF("raw_data", *_ANCESTOR), "inner", _ANCESTOR
            )
            .select("raw_data", *_RESULT)
            .distinct()
            .join(visited, ["raw_data", *_RESULT], "left_anti")
        )
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
