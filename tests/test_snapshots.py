import pytest

from ledgerwood.operators.history import latest_values, state_intervals
from ledgerwood.operators.snapshot import changes_between, snapshot, snapshots_at
from ledgerwood.plans.snapshots import backfill_snapshots, merge_months, snapshot_table
from ledgerwood.sources.keyed_table import KeyedTable
from tests.builders import at, make_log_df, record, tombstone
from tests.support import collect_sorted, stopped_at

HOUR_MILLIS = 3_600_000


@pytest.fixture(scope="module")
def log(spark):
    return make_log_df(
        spark,
        record(1, "deleted", 1, at(8), age=1),
        tombstone(2, "deleted", 2, at(12)),
        tombstone(3, "returned", 1, at(8)),
        record(4, "returned", 2, at(12), age=2),
        record(5, "late", 5, at(10), age=3),
        record(6, "late", 6, at(9), age=4),
        record(8, "tied", 3, at(8), age=5),
        record(7, "tied", 3, at(8), age=6),
        record(7, "tied", 3, at(8), age=6),
    )


@pytest.fixture(scope="module")
def months(spark):
    return make_log_df(
        spark,
        record(1, "a", 1, at(0, month=1)),
        record(2, "b", 1, at(0, month=1)),
        tombstone(3, "c", 9, at(0, month=1)),
        record(4, "a", 2, at(0, month=2)),
        tombstone(5, "b", 2, at(0, month=2)),
        record(6, "c", 2, at(0, month=2)),
    )


def record_ids_by_customer(df) -> dict[str, int]:
    return dict(collect_sorted(df, "customer_id", "record_id"))


def test_snapshot_keeps_latest_write_and_applies_tombstones(log):
    assert record_ids_by_customer(snapshot(log)) == {
        "returned": 4,
        "late": 6,
        "tied": 8,
    }


def test_cutoff_is_inclusive_and_ignores_later_tombstones(log):
    assert record_ids_by_customer(snapshot(log, at(9))) == {
        "deleted": 1,
        "late": 6,
        "tied": 8,
    }


def test_point_in_time_snapshot_ignores_later_backfills(log):
    assert record_ids_by_customer(snapshot(log, at(11), written_by=5)) == {
        "deleted": 1,
        "late": 5,
        "tied": 8,
    }


def test_multi_cutoff_snapshots_match_individual_snapshots(log):
    cutoffs = [at(12), at(7), at(8), at(9), at(10)]
    expected = {
        (cutoff, *pair)
        for cutoff in cutoffs
        for pair in record_ids_by_customer(snapshot(log, cutoff)).items()
    }
    actual = collect_sorted(
        snapshots_at(log, cutoffs), "cutoff", "customer_id", "record_id"
    )
    assert actual == sorted(expected)


def test_backfill_overwrites_only_requested_cutoffs(log, tmp_path):
    backfill_snapshots(log, [at(8), at(12)], tmp_path)
    assert backfill_snapshots(log.limit(0), [at(12)], tmp_path).isEmpty()
    assert record_ids_by_customer(log.sparkSession.read.parquet(str(tmp_path))) == {
        "deleted": 1,
        "tied": 8,
    }


def test_diff_lists_changed_columns_and_skips_noop_updates(spark):
    log_df = make_log_df(
        spark,
        record(1, "changed", 1, at(1), age=30, target="0"),
        record(2, "changed", 2, at(2), target="1"),
        record(3, "same", 1, at(1), age=30),
        record(4, "same", 2, at(2), age=30),
        record(5, "removed", 1, at(1)),
        tombstone(6, "removed", 2, at(2)),
        record(7, "added", 2, at(2)),
    )
    assert collect_sorted(changes_between(log_df, at(1), at(2))) == [
        ("added", "added", None, 7, None),
        ("changed", "changed", 1, 2, "age,target"),
        ("removed", "removed", 5, None, None),
    ]


def test_interrupted_merge_resumes_and_matches_current_snapshot(
    spark, months, tmp_path
):
    with stopped_at(KeyedTable, "apply_changes", call=2):
        merge_months(months, tmp_path)
    report = merge_months(months, tmp_path)
    assert [tuple(metrics.values()) for metrics in report] == [
        ("2025-01", 3, 2, 0, 0, 2),
        ("2025-02", 3, 0, 1, 1, 1),
    ]
    assert merge_months(months, tmp_path) == report
    stored_df = snapshot_table(spark, tmp_path).read()
    assert record_ids_by_customer(
        stored_df.filter("NOT is_deleted")
    ) == record_ids_by_customer(snapshot(months))


def test_remerges_month_with_late_data_and_counts_only_new_changes(
    spark, months, tmp_path
):
    merge_months(months, tmp_path)
    updated_df = months.union(make_log_df(spark, record(7, "late", 10, at(0, month=1))))
    assert tuple(merge_months(updated_df, tmp_path)[-1].values()) == (
        "2025-01",
        4,
        1,
        0,
        0,
        2,
    )
    assert record_ids_by_customer(snapshot_table(spark, tmp_path).read()) == {
        "a": 4,
        "b": 5,
        "c": 3,
        "late": 7,
    }


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("copies", [2, 50], ids=["ordinary", "hot"])
def test_latest_values_forward_fill_nulls_but_not_across_tombstones(spark, copies):
    log_df = make_log_df(
        spark,
        record(1, "a", 1, credit_score=500),
        tombstone(2, "a", 2),
        record(3, "a", 3, age=30, target="1"),
        *[record(4, "a", 4, target="N/A")] * copies,
        record(5, "gone", 1, age=40),
        *[tombstone(6, "gone", 1)] * copies,
    )
    values = collect_sorted(
        latest_values(log_df), "credit_score", "age", "target", "record_count"
    )
    assert values == [(None, 30, "N/A", 2)]


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_intervals_are_merged_across_hours(spark):
    step_ms = HOUR_MILLIS // 4
    ages = [1] * 10 + [2, 3, 3] + [None] * 5 + [3] * 12
    history = [
        (
            tombstone(n, "hot", n * step_ms)
            if age is None
            else record(n, "hot", n * step_ms, age=age)
        )
        for n, age in enumerate(ages)
    ]
    intervals_df = state_intervals(make_log_df(spark, *history))
    assert sorted(
        collect_sorted(intervals_df, "valid_from", "valid_to", "write_count", "age")
    ) == [
        (0, 10 * step_ms, 10, 1),
        (10 * step_ms, 11 * step_ms, 1, 2),
        (11 * step_ms, 13 * step_ms, 2, 3),
        (18 * step_ms, None, 12, 3),
    ]
