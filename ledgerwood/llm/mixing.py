"""Resample sources to target mixture weights using pivotal sampling (dependent rounding).

A source's target gives each of its documents the same expected number of copies, e.g. 1.4. The
fractional parts are rounded in pairs: mass is randomly transferred between two documents until one
fraction reaches 0 or 1. This preserves each document's expected value and the pair's word count.
Each group leaves at most one fractional remainder, and remainders are combined by tree reduction,
so a source of any size is rounded in small tasks and misses its target by at most half a document.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwood.llm.documents import (
    document_key_columns,
    sanitize_text,
    unique_column_name,
    with_join_keys,
)
from ledgerwood.llm.execution import stored
from ledgerwood.operators.running import with_row_number
from ledgerwood.operators.skew import salted_join
from ledgerwood.storage.shipping import ship_library
from ledgerwood.storage.tables import create_small_dataframe

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    `weights` is either a mapping from source to weight (0 if absent) or a sequence cycled over the
    sources in code point order. The word budget, `share` of the total word count, is allocated by
    weight. Each source is capped at `max_copies` times its own word count, and any excess is
    redistributed to the other sources by weight.

    Returns one row per distinct (doc_id, text, source) with doc_id, text_hash, source, size (in
    words), `repeats` (input row count), source_size, target and `copies` (per input row). Duplicate
    rows are rounded as one document. The plan is deterministic for the same rows and seed.

    A null source is treated as a separate source and sorts last. Null or empty texts have size 0
    and are never sampled. Null and duplicate ids are allowed, other columns are ignored, and empty
    input produces empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or share < 0
        or max_copies < 1
        or fan_in < 2
    ):
        raise ValueError(
            "need weights and a share >= 0, max_copies >= 1 and fan_in >= 2"
        )
    word_count = (
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = docs.select(
        *document_key_columns(), "source", _source_key().alias("source_key"), word_count
    )
    distinct_docs = stored(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("repeats"))
    )
    targets = stored(_compute_source_targets(distinct_docs, weights, share, max_copies))

    sampling_rate = F.least(F.col("target") / F.col("source_size"), F.lit(max_copies))
    expected_copies = F.when(F.col("size") > 0, sampling_rate).otherwise(0)
    total_words = F.col("size") * F.col("repeats")
    allocations = salted_join(
        distinct_docs, targets, "inner", "source_key"
    ).withColumns(
        {
            "whole": F.floor(expected_copies),
            "words": total_words,
            "mass": (expected_copies - F.floor(expected_copies)) * total_words,
            "lot": F.xxhash64(F.lit(seed), "source_key", "doc_id", "text_hash"),
        }
    )
    max_source_docs = targets.agg(F.max("units")).first()[0] or 0
    extra_copy = (F.col("mass") > F.col("words") / 2).cast("int")
    return _round_hierarchically(allocations, max_source_docs, fan_in).select(
        *("doc_id", "text_hash", "source", "size", "repeats", "source_size", "target"),
        (F.col("whole") + extra_copy).cast("int").alias("copies"),
    )


def mix(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Resample rows using the copy counts from `plan_mix`, preserving all columns."""
    source_key_col = unique_column_name(docs, "source_key")
    copies_col = unique_column_name(docs, "copies")
    sampled = plan_mix(docs, weights, **options).filter("copies > 0")
    sampled = sampled.select(
        "doc_id",
        "text_hash",
        _source_key().alias(source_key_col),
        F.col("copies").alias(copies_col),
    )
    docs, sampled, join_keys = with_join_keys(
        docs.withColumn(source_key_col, _source_key()), sampled
    )
    return (
        docs.join(sampled, [*join_keys, source_key_col])
        .withColumn(copies_col, F.explode(F.sequence(F.lit(1), copies_col)))
        .drop(*join_keys, source_key_col, copies_col)
    )


def pivotal_sample(
    masses: Sequence[float], capacities: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one mass to 0 or its capacity, preserving the sum and expectations."""
    masses, pivot = list(masses), None
    for current, draw in enumerate(draws):
        if not 0 < masses[current] < capacities[current]:
            continue
        if pivot is not None:
            total = masses[pivot] + masses[current]
            upper = min(capacities[pivot], total)
            lower = max(0, total - capacities[current])
            pivot_gains = draw * (upper - lower) < masses[pivot] - lower
            receiver, donor = (pivot, current) if pivot_gains else (current, pivot)
            masses[receiver] = min(capacities[receiver], total)
            masses[donor] = total - masses[receiver]
        pair = (current,) if pivot is None else (pivot, current)
        pivot = next((i for i in pair if 0 < masses[i] < capacities[i]), None)
    return masses


def _source_key() -> Column:
    """Return a non-null string key for the source that sorts by code point with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-"))


def _compute_source_targets(
    distinct_docs: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Compute word targets by water-filling, redistributing excess to uncapped sources."""
    source_sizes = distinct_docs.groupBy("source_key").agg(
        F.sum(F.col("size") * F.col("repeats")).alias("source_size"),
        F.count("*").alias("units"),
    )
    sources = stored(_with_weights(source_sizes, weights))
    word_cap = F.col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= word_cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, word_cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))).cast(
                "double"
            ),
        ).first()
        if (
            not uncapped_weight
            or (updated := (share * total_words - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            break
        words_per_weight = updated
    target = F.least(F.col("weight") * words_per_weight, word_cap).alias("target")
    return sources.select("source_key", "source_size", "units", target)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [
            {"source": source, "weight": weight} for source, weight in weights.items()
        ]
        weight_lookup = create_small_dataframe(
            sources.sparkSession, "source string, weight double", rows
        )
        weight_lookup = weight_lookup.select(
            _source_key().alias("source_key"), "weight"
        )
        return sources.join(weight_lookup, "source_key", "left").fillna(0.0, "weight")
    weight_array = F.lit([float(weight) for weight in weights])
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return with_row_number(sources, ["source_key"], "position").withColumn(
        "weight", weight_array[weight_index]
    )


def _round_hierarchically(
    allocations: DataFrame, max_source_docs: int, fan_in: int
) -> DataFrame:
    """Round in groups of about `fan_in`, repeating on remainders until each source is one group."""
    ship_library(allocations.sparkSession)
    is_fractional = (F.col("mass") > 0) & (F.col("mass") < F.col("words"))
    resolved = []
    for level in count(1):
        num_groups = F.ceil(F.col("units") / float(fan_in**level))
        bucketed = allocations.withColumn("lot", F.xxhash64("lot"))
        bucketed = bucketed.withColumn("group", F.pmod("lot", num_groups))
        grouped = bucketed.groupBy("source_key", "group")
        rounded = stored(grouped.applyInArrow(_round_group, bucketed.schema))
        if fan_in**level >= max_source_docs:
            return reduce(DataFrame.unionByName, resolved, rounded)
        resolved.append(rounded.filter(~is_fractional))
        allocations = rounded.filter(is_fractional)


def _round_group(group: pa.Table) -> pa.Table:
    # Process long documents first so the fractional remainder tends to belong to a short one.
    group = group.sort_by([("words", "descending"), ("lot", "ascending")])
    draws = np.random.default_rng(group["lot"][0].as_py() % 2**64).random(len(group))
    masses = pivotal_sample(
        group["mass"].to_pylist(), group["words"].to_pylist(), draws.tolist()
    )
    mass_index = group.schema.get_field_index("mass")
    return group.set_column(mass_index, "mass", pa.array(masses, pa.float64()))
