"""Model registry operations: versioning, aliases, URI resolution and signature validation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwood.errors import SchemaMismatchError
from ledgerwood.functions.addresses import (
    classify_model_uri,
    normalize_model_uri,
    build_model_uris,
)
from ledgerwood.functions.entries import build_entries
from ledgerwood.functions.outcomes import passes_gate
from ledgerwood.lifecycle import ACCURACY_THRESHOLD, EXPERIMENT
from ledgerwood.operators.experiments import get_final_metrics, get_finished_runs
from ledgerwood.operators.profile import null_counts
from ledgerwood.operators.running import with_row_number
from ledgerwood.schema import feature_types

SIGNATURE_TYPE = "array<struct<feature: string, data_type: string>>"


def select_eligible_runs(
    receipts: DataFrame,
    metrics: DataFrame,
    versions: DataFrame,
    threshold: float = ACCURACY_THRESHOLD,
) -> DataFrame:
    """Return finished, unregistered runs that pass the accuracy gate, numbered from 1 in `turn`."""
    accuracy = get_final_metrics(
        metrics.filter("metric = 'accuracy'"), {"accuracy": "accuracy"}
    )
    eligible_runs = (
        get_finished_runs(receipts)
        .join(
            accuracy.filter(passes_gate(F.col("accuracy"), threshold)),
            "training_run_id",
            "left_semi",
        )
        .join(versions, "training_run_id", "left_anti")
    )
    return with_row_number(eligible_runs, ["finished_at", "training_run_id"], "turn")


def as_versions(
    eligible_runs: DataFrame,
    model_name: str,
    last_id: int,
    last_version: int,
    registered_at: Column,
) -> DataFrame:
    """Build registry rows for eligible runs, numbered after `last_id` and `last_version`."""
    tags = build_entries(
        {"run_id": F.col("training_run_id"), "experiment": F.lit(EXPERIMENT)}
    )
    return eligible_runs.select(
        (F.col("turn") + last_id).alias("model_id"),
        F.lit(model_name).alias("model_name"),
        (F.col("turn") + last_version).alias("model_version"),
        "training_run_id",
        registered_at.alias("registered_at"),
        F.array().cast("array<string>").alias("aliases"),
        tags.alias("tags"),
        F.coalesce(F.from_json("signature", SIGNATURE_TYPE), F.array()).alias(
            "signature"
        ),
        "artifact_uri",
    )


def with_alias(
    versions: DataFrame, model_name: str, alias: str, version: int | None
) -> DataFrame:
    """Reassign a model's alias to `version`, or remove the alias if `version` is None."""
    other_aliases = F.array_remove("aliases", alias)
    return versions.withColumn(
        "aliases",
        F.when(F.col("model_name") != model_name, F.col("aliases"))
        .when(F.col("model_version") == version, F.array_append(other_aliases, alias))
        .otherwise(other_aliases),
    )


def build_alias_intervals(alias_history: DataFrame, versions: DataFrame) -> DataFrame:
    """Build a validity interval for each assignment of an alias to a version.

    The highest `move_id` breaks timestamp ties, and reassignments to the same version are ignored.
    `held_until` is null for the current assignment. `is_registered` is true if the version still
    exists.
    """
    alias_key = ["model_name", "alias"]
    alias_window = Window.partitionBy(*alias_key).orderBy("held_from")
    is_change = ~F.col("model_version").eqNullSafe(
        F.lag("model_version").over(alias_window)
    )
    registered = versions.select(
        "model_name", "model_version", F.lit(True).alias("is_registered")
    )
    return (
        alias_history.groupBy(*alias_key, F.col("moved_at").alias("held_from"))
        .agg(F.max_by("model_version", "move_id").alias("model_version"))
        .withColumn("is_change", is_change)
        .filter("is_change")
        .withColumn("held_until", F.lead("held_from").over(alias_window))
        .filter("model_version IS NOT NULL")
        .join(registered, ["model_name", "model_version"], "left")
        .fillna(False, "is_registered")
        .select(*alias_key, "model_version", "held_from", "held_until", "is_registered")
    )


def resolve_model_versions(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Classify each `model_uri` and add the version it currently resolves to, or nulls if none."""
    model = F.struct("model_id", "model_name", "model_version")
    uri_lookup = (
        versions.select(
            F.explode(build_model_uris()).alias("address"), model.alias("model")
        )
        .groupBy("address")
        .agg(F.min("model").alias("model"))
    )
    return (
        df.withColumn("address", normalize_model_uri(F.col("model_uri")))
        .join(uri_lookup, "address", "left")
        .select(
            *df.columns,
            classify_model_uri(F.col("model_uri")).alias("uri_kind"),
            "model.*",
        )
    )


def check_signature(signature: Mapping[str, str | None], schema: StructType) -> None:
    """Raise `SchemaMismatchError` if a model input is missing or differs from its training type."""
    actual = {field.name: field.dataType.simpleString() for field in schema}
    errors = [f"{feature} is missing" for feature in signature if feature not in actual]
    errors += [
        f"{feature} is {actual[feature]}, not {expected}"
        for feature, expected in signature.items()
        if expected and actual.get(feature, expected) != expected
    ]
    if errors:
        raise SchemaMismatchError(
            "the input doesn't fit the model's signature: " + "; ".join(errors)
        )


def signature_report(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Compare the input schema with each model's signature, one row per model and feature."""
    inputs = feature_types(df.schema)
    _, nulls = null_counts(df, list(inputs))
    names = F.lit(list(inputs)).cast("array<string>")
    type_map = F.map_from_arrays(
        names, F.lit(list(inputs.values())).cast("array<string>")
    )
    null_count_map = F.map_from_arrays(
        names, F.lit(list(nulls.values())).cast("array<bigint>")
    )

    feature = F.col("feature")
    status = (
        F.when(type_map[feature].isNull(), "missing")
        .when(~F.map_contains_key("expected", feature), "unexpected")
        .when(F.col("expected")[feature] == type_map[feature], "ok")
        .otherwise("wrong_type")
    )
    entries = F.filter("signature", lambda entry: entry["feature"].isNotNull())
    can_score = F.forall(
        entries,
        lambda entry: (type_map[entry["feature"]] == entry["data_type"]).eqNullSafe(
            True
        ),
    )
    return (
        versions.select(
            "model_id",
            F.map_from_entries(entries).alias("expected"),
            can_score.alias("can_score"),
        )
        .withColumn("feature", F.explode(F.array_union(F.map_keys("expected"), names)))
        .select(
            "model_id",
            "feature",
            status.alias("status"),
            null_count_map[feature].alias("null_rows"),
            "can_score",
        )
    )
