"""Promote models that meet the accuracy threshold to champion, and roll back those that fail it."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerwood.errors import ModelNotFoundError
from ledgerwood.functions.event_time import datetime_to_epoch_millis, from_epoch_millis
from ledgerwood.lifecycle import (
    ACCURACY_THRESHOLD,
    CHALLENGER,
    CHAMPION,
    MODEL_NAME,
    Step,
)
from ledgerwood.operators.experiments import get_finished_runs
from ledgerwood.operators.monitoring import evaluate_versions
from ledgerwood.operators.registry import select_eligible_runs, as_versions, with_alias
from ledgerwood.operators.scoring import compare_models
from ledgerwood.sources.registry import ModelRegistry
from ledgerwood.sources.run_log import Metadata, Run, Upstream, get_input_metadata


def promote_runs(
    registry: ModelRegistry,
    receipts: DataFrame,
    metrics: DataFrame,
    run: Run,
    model_name: str = MODEL_NAME,
    accuracy_threshold: float = ACCURACY_THRESHOLD,
) -> Metadata:
    """Run the promotion job: register finished training runs that meet the accuracy threshold.

    They become new versions in order of completion, and the last one becomes champion.
    Runs that miss the threshold or are already registered are skipped.
    """
    upstream: list[Upstream] = []
    with run.step(Step.PROMOTION, upstream, serves=[registry.root]) as metadata:
        versions_df = registry.versions()
        eligible_df = select_eligible_runs(
            receipts, metrics, versions_df, accuracy_threshold
        )
        if new_count := eligible_df.count():
            old_state = _get_registry_state(versions_df, model_name, run)
            now = from_epoch_millis(F.lit(datetime_to_epoch_millis()))
            new_versions_df = as_versions(
                eligible_df, model_name, old_state.last_id, old_state.last_version, now
            )
            all_versions_df = versions_df.unionByName(
                new_versions_df.withColumn("registered_by", F.lit(run.id))
            )
            latest_version = old_state.last_version + new_count
            registry.revise(
                with_alias(all_versions_df, model_name, CHAMPION, latest_version)
            )
        new_state = _get_registry_state(registry.versions(), model_name, run)
        upstream += _get_upstream_training_runs(receipts, registry.versions(), run)
        metadata.update(
            get_input_metadata(receipts, metrics),
            output_path=registry.root.uri,
            model_name=model_name,
            model_version=new_state.registered_version,
            registered_count=new_state.registered_count,
            champion_version=new_state.champion_version,
        )
    return metadata


def promote_challenger(
    registry: ModelRegistry, records: DataFrame, run: Run, model_name: str = MODEL_NAME
) -> Metadata:
    """Promote the challenger if it meets the accuracy threshold and outperforms the champion.

    Both are scored on the same labelled records, so differing test sets can't affect the result.
    Promotion removes the challenger alias, so the version isn't promoted again after a rollback.
    """
    with run.step(Step.CHALLENGE) as metadata:
        champion = registry.resolve(f"models:/{model_name}@{CHAMPION}")
        challenger = registry.resolve(f"models:/{model_name}@{CHALLENGER}")
        models = registry.predictor(champion), registry.predictor(challenger)
        comparison = compare_models(records, *models).first()
        should_promote = comparison is not None and comparison.promote
        if should_promote:
            versions_df = with_alias(
                registry.versions(), model_name, CHAMPION, challenger.version
            )
            registry.revise(with_alias(versions_df, model_name, CHALLENGER, None))
        metadata.update(
            model_name=model_name,
            previous_version=champion.version,
            champion_version=(challenger if should_promote else champion).version,
            previous_accuracy=comparison and comparison.champion_accuracy,
            challenger_accuracy=comparison and comparison.challenger_accuracy,
        )
    return metadata


def roll_back(
    registry: ModelRegistry,
    predictions: DataFrame,
    run: Run,
    model_name: str = MODEL_NAME,
    *,
    force: bool = False,
) -> Metadata:
    """Move the champion alias to the latest earlier version whose live accuracy meets the threshold.

    Unless `force` is set, this happens only if the champion has labelled predictions and misses
    the threshold.
    """
    with run.step(Step.ROLLBACK) as metadata:
        versions_df = registry.versions().filter(F.col("model_name") == model_name)
        candidates_df = evaluate_versions(predictions, versions_df).filter(
            "is_champion OR is_rollback_target"
        )
        rows_by_role = {row.is_champion: row for row in candidates_df.take(2)}
        champion = rows_by_role.get(True)
        fallback = rows_by_role.get(False)
        if champion is None:
            raise ModelNotFoundError(f"{model_name} has no {CHAMPION}")
        is_below_threshold = champion.judged_rows > 0 and not champion.passes_gate
        should_roll_back = fallback is not None and (force or is_below_threshold)
        if should_roll_back:
            registry.set_alias(model_name, CHAMPION, fallback.model_version)
        metadata.update(
            model_name=model_name,
            previous_version=champion.model_version,
            champion_version=(fallback if should_roll_back else champion).model_version,
            previous_accuracy=champion.live_accuracy,
            fallback_accuracy=fallback and fallback.live_accuracy,
        )
    return metadata


def _get_upstream_training_runs(
    receipts: DataFrame, versions_df: DataFrame, run: Run
) -> list[Upstream]:
    """Return the training run of each version this run registered, or else the last to finish."""
    finished_df = get_finished_runs(receipts).dropna(subset="run_name")
    registered_df = versions_df.filter(F.col("registered_by") == run.id)
    run_rows = (
        finished_df.join(registered_df, "training_run_id", "left_semi")
        .select("run_name")
        .collect()
    )
    run_rows = run_rows or finished_df.orderBy(F.desc("finished_at")).select(
        "run_name"
    ).take(1)
    return sorted({(Step.TRAINING, row.run_name) for row in run_rows})


def _get_registry_state(versions_df: DataFrame, model_name: str, run: Run) -> Row:
    version = F.when(F.col("model_name") == model_name, F.col("model_version"))
    version_from_run = F.when(F.col("registered_by") == run.id, version)
    return versions_df.agg(
        F.zeroifnull(F.max("model_id")).alias("last_id"),
        F.zeroifnull(F.max(version)).alias("last_version"),
        F.max(version_from_run).alias("registered_version"),
        F.count(version_from_run).alias("registered_count"),
        F.max(F.when(F.array_contains("aliases", CHAMPION), version)).alias(
            "champion_version"
        ),
    ).first()
