"""Scalability tests for scan pruning, shuffle counts and data skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerwood.operators import key_filter
from ledgerwood.operators.enrich import get_requested_records
from ledgerwood.operators.key_filter import KeyFilter
from ledgerwood.operators.log_upkeep import exclude_customers
from ledgerwood.operators.running import with_row_number
from ledgerwood.operators.skew import HotKeys, salted_join
from ledgerwood.operators.snapshot import snapshot
from ledgerwood.operators.split import with_split
from ledgerwood.plans.snapshots import write_split
from ledgerwood.queries import encoding, raw_data, snapshots
from ledgerwood.queries.inputs import log_rows
from ledgerwood.session import HOT_KEY_ROWS, KEY_FILTER_WORDS, overridden
from ledgerwood.sources.online_table import OnlineTable
from ledgerwood.storage.tables import read_table
from tests.support import get_executed_plan

SHUFFLE = "Exchange hashpartitioning"


def customers(spark, num_rows: int, hot_key_expr: str = "string(id)"):
    """Generate customers with `hot_key_expr` as every third row's ID and unique IDs elsewhere."""
    id_expr = f"if(id % 3 = 0, {hot_key_expr}, string(id)) AS customer_id"
    return spark.range(num_rows, numPartitions=16).selectExpr("id", id_expr)


def largest_task_share(df) -> float:
    partition_sizes = [len(partition) for partition in df.rdd.glom().collect()]
    return max(partition_sizes) / sum(partition_sizes)


def test_snapshot_pushes_down_cutoffs_and_reduces_before_single_shuffle(
    spark, small_data
):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(snapshots.snapshot_as_known_then(spark, small_data))
    assert plan.count(SHUFFLE) == 1
    assert re.search(rf"{SHUFFLE}.*WindowGroupLimit.*Partial", plan, re.DOTALL)
    assert (
        "LessThanOrEqual(created_time," in plan
        and "LessThanOrEqual(write_time," in plan
    )


def test_snapshot_sorts_by_numeric_key_before_customer_id(spark, small_data):
    plan = get_executed_plan(snapshot(log_rows(spark, small_data)))
    sorts = re.findall(r"Sort \[(.*)", plan)
    assert sorts and all(
        re.match(r"\w+#\d+L ASC NULLS FIRST, customer_id#", keys) for keys in sorts
    )


def test_snapshot_prunes_unused_columns(spark, small_data):
    plan = get_executed_plan(snapshot(log_rows(spark, small_data)).select("age"))
    assert "age#" in plan and "credit_score#" not in plan


@pytest.mark.parametrize(
    "query", [encoding.encode_declared_features, raw_data.customer_csv_typed]
)
def test_parsing_and_encoding_avoid_python_udfs_and_shuffles(spark, small_data, query):
    plan = get_executed_plan(query(spark, small_data))
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.usefixtures("as_if_huge")
def test_lookup_filters_and_reduces_log_before_shuffle(spark, small_data):
    requests_df = read_table(spark, small_data, "inference_requests")
    plan = get_executed_plan(
        get_requested_records(log_rows(spark, small_data), requests_df)
    )
    pre_shuffle_plan = plan[: plan.index("feature_log")].rpartition(SHUFFLE)[2]
    assert re.search(
        "(?s)WindowGroupLimit.*Partial.*BroadcastHashJoin.*LeftSemi", pre_shuffle_plan
    )


@pytest.mark.parametrize(
    ("words", "most_strangers"), [(1 << 20, 2), (1000, 500), (1, 45_000)]
)
def test_key_filter_has_no_false_negatives_at_any_size(spark, words, most_strangers):
    df = customers(spark, 50_000)
    with overridden(spark, {KEY_FILTER_WORDS.key: str(words)}):
        id_filter = KeyFilter(df.filter("id < 5000"))
    true_positives, positives = (
        id_filter.maybe_in(df).selectExpr("count_if(id < 5000)", "count(*)").first()
    )
    assert true_positives == 5000 and positives - true_positives <= most_strangers
    assert id_filter.surely_not_in(df).count() == 50_000 - positives


def test_hot_key_is_detected_from_sample(spark):
    with overridden(spark, {HOT_KEY_ROWS.key: "10000"}):
        hot_keys = HotKeys.of(customers(spark, 300_000, "'shared'"))
    assert hot_keys.slices.keys() == {"shared"} and 9 <= hot_keys.slices["shared"] <= 12


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("shared", ["'shared'", "NULL"])
@pytest.mark.parametrize("columns", [["id", "customer_id"], ["customer_id"]])
def test_salted_join_spreads_hot_key_across_partitions(spark, shared, columns):
    skewed_df = customers(spark, 6000, shared).select(*columns)
    lookup_df = (
        skewed_df.select("customer_id", F.lit(1).alias("found")).dropna().distinct()
    )
    assert largest_task_share(skewed_df.join(lookup_df, "customer_id", "left")) > 1 / 3
    assert largest_task_share(salted_join(skewed_df, lookup_df, "left")) < 1 / 4


@pytest.mark.usefixtures("as_if_huge")
def test_single_class_split_is_distributed_across_tasks(spark):
    df = customers(spark, 6000).withColumn("target", F.lit("1"))
    assert largest_task_share(with_split(df)) < 1 / 5


@pytest.mark.usefixtures("as_if_huge")
def test_row_numbering_of_large_group_is_exact_and_distributed(spark):
    df = spark.range(3000).selectExpr("id", "id < 10 AS is_small")
    with overridden(spark, {"spark.sql.shuffle.partitions": "24"}):
        numbered_df = with_row_number(df, [F.desc("id")], "place", per=["is_small"])
        assert largest_task_share(numbered_df) < 1 / 4
        assert numbered_df.filter("place = if(is_small, 10, 3000) - id").count() == 3000


def test_saturated_key_filter_is_skipped(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "_WORTH_COUNTING", 0)
    df = customers(spark, 5000)
    with overridden(spark, {KEY_FILTER_WORDS.key: "10"}):
        assert "Join" in get_executed_plan(KeyFilter(df.filter("id < 50")).maybe_in(df))
        assert "Join" not in get_executed_plan(KeyFilter(df).maybe_in(df))
        assert KeyFilter(df).surely_not_in(df).isEmpty()


def test_split_computes_snapshot_once_without_shuffling_it(spark, tmp_path):
    udf_calls = spark.sparkContext.accumulator(0)
    target = F.udf(lambda row_id: udf_calls.add(1) or str(row_id % 2))("id")
    split_df = write_split(
        customers(spark, 500).withColumn("target", target), tmp_path / "split"
    )
    assert udf_calls.value == 500 and split_df.filter("split = 'test'").count() == 100
    assert SHUFFLE not in get_executed_plan(with_split(split_df.drop("split")))


def test_purge_does_not_shuffle_retained_rows(spark):
    log_df = customers(spark, 3000, "'shared'").withColumn(
        "task", F.spark_partition_id()
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        retained_df = exclude_customers(log_df, customers(spark, 3).filter("id > 0"))
        retained_rows = retained_df.withColumn("now", F.spark_partition_id()).collect()
    assert len(retained_rows) == 2998 and all(
        row.task == row.now for row in retained_rows
    )


def test_small_online_table_lookup_pushes_down_id_filter(spark, small_data, tmp_path):
    online_table = OnlineTable(spark, tmp_path)
    online_table.upsert(log_rows(spark, small_data))
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "In(customer_id, [0,1,2])" in get_executed_plan(
            online_table.live_for(customers(spark, 3))
        )
