"""Batch inference for requests and snapshots. Each customer is scored only once."""

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwood.functions.names import quoted
from ledgerwood.functions.outcomes import is_labelled, is_right, passes_gate
from ledgerwood.operators.enrich import (
    filter_to_requested,
    prefilter_log,
    get_requested_records,
)
from ledgerwood.operators.key_filter import KeyFilter
from ledgerwood.operators.skew import salted_join
from ledgerwood.operators.snapshot import get_latest_records, write_order_key
from ledgerwood.operators.trees import Forest
from ledgerwood.schema import WRITE_ORDER


class Predictor(Protocol):
    """Common interface for loaded models."""

    def prediction(self) -> Column: ...

    def release(self) -> None: ...


def batch_prediction(
    predict: Callable[[pd.DataFrame], Sequence[float]], features: Sequence[str]
) -> Column:
    """Return a prediction column that calls `predict` on named feature batches in a pandas UDF."""
    names = list(features)

    @F.pandas_udf("double")
    def model_prediction(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(
            np.asarray(predict(batch.set_axis(names, axis=1)), dtype=np.float64)
        )

    return model_prediction(F.struct(*(F.zeroifnull(quoted(name)) for name in names)))


def score_requests(
    requests: DataFrame, records: DataFrame, model: Predictor
) -> DataFrame:
    """Add a `status` to every request, and a prediction if the customer has a feature record.

    Each customer is scored once, even if they appear in multiple requests.
    """
    scored_df = filter_to_requested(prefilter_log(records, requests), requests).select(
        "customer_id",
        F.lit("scored").alias("status"),
        "record_id",
        model.prediction().alias("prediction"),
    )
    return (
        salted_join(requests, scored_df, "left")
        .select(*requests.columns, "status", "record_id", "prediction")
        .fillna({"status": "no_features"})
    )


def top_customers(
    requests: DataFrame, log: DataFrame, forest: Forest, top_n: int
) -> DataFrame:
    """Return the `top_n` customers by score in each id list, scoring each customer only once."""
    list_members = requests.select("list_name", "customer_id").distinct()
    scores = get_requested_records(log, requests).select(
        "customer_id", forest.score().alias("score")
    )
    window = Window.partitionBy("list_name").orderBy(F.desc("score"), "customer_id")
    return (
        salted_join(list_members, scores, "inner")
        .select(
            "list_name",
            F.row_number().over(window).alias("place"),
            "customer_id",
            "score",
        )
        .where(F.col("place") <= top_n)
    )


def compare_models(
    records: DataFrame, champion: Predictor, challenger: Predictor
) -> DataFrame:
    """Return a one-row comparison of two models on labelled records; empty if none are labelled."""
    champion_correct = is_right("champion")
    challenger_correct = is_right("challenger")
    return (
        records.where(is_labelled())
        .select(
            "target",
            champion.prediction().alias("champion"),
            challenger.prediction().alias("challenger"),
        )
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if(champion_correct & challenger_correct).alias("both_right"),
            F.count_if(champion_correct & ~challenger_correct).alias(
                "only_champion_right"
            ),
            F.count_if(~champion_correct & challenger_correct).alias(
                "only_challenger_right"
            ),
            F.avg(champion_correct.cast("int")).alias("champion_accuracy"),
            F.avg(challenger_correct.cast("int")).alias("challenger_accuracy"),
        )
        .where("customer_count > 0")
        .withColumn(
            "promote",
            passes_gate(F.col("challenger_accuracy"))
            & (F.col("only_challenger_right") > F.col("only_champion_right")),
        )
    )


def find_stale_records(
    latest_df: DataFrame, stored_df: DataFrame, model_id: int
) -> DataFrame:
    """Return the latest records whose stored prediction rows are stale, with an `action`.

    The action is 'dropped' for a deleted customer, 'kept' if `scored_millis` shows that this model
    predicted at or after the write time, and 'scored' otherwise. The predictions table should
    track the write order of every latest record, including tombstones, so that
    `find_stale_records_incremental` can detect late-arriving records.
    """
    previous_df = stored_df.select("customer_id", F.struct("*").alias("before"))
    is_current = f"before.model_id = {model_id} AND before.scored_millis >= write_time"
    action = (
        F.when(F.coalesce("is_deleted", F.lit(True)), "dropped")
        .when(F.expr(f"{is_current} AND before.prediction IS NOT NULL"), "kept")
        .otherwise("scored")
    )
    is_stale = """action = 'scored' OR (action = 'dropped' AND before.prediction IS NOT NULL)
        OR NOT (before.write_time <=> write_time AND before.record_id <=> record_id)"""
    return (
        latest_df.join(previous_df, "customer_id", "full")
        .withColumn("action", action)
        .where(is_stale)
    )


def find_stale_records_incremental(
    appended_df: DataFrame, stored_df: DataFrame, model_id: int
) -> DataFrame:
    """Run `find_stale_records` on appended records, assuming the table was current before them."""
    candidates = KeyFilter(appended_df).maybe_in(stored_df)
    is_newer = write_order_key() > F.struct(
        *(f"before.{column}" for column in WRITE_ORDER)
    )
    return find_stale_records(
        get_latest_records(appended_df), candidates, model_id
    ).where(is_newer)


def rescore_changes(changes: DataFrame, model: Predictor) -> DataFrame:
    """Build updated rows from `find_stale_records` output, scoring only the rows that need it."""
    needs_scoring = F.col("action") == "scored"
    reused_prediction = F.when(F.col("action") == "kept", F.col("before.prediction"))
    scored_millis = F.greatest("before.scored_millis", "write_time").alias(
        "scored_millis"
    )
    return (
        changes.where(needs_scoring)
        .withColumn("prediction", model.prediction())
        .unionByName(
            changes.where(~needs_scoring).withColumn("prediction", reused_prediction)
        )
        .select("customer_id", *WRITE_ORDER, "action", "prediction", scored_millis)
    )
