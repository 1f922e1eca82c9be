from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerwood.functions.event_time import (
    datetime_to_epoch_millis,
    format_epoch_millis,
    derive_partition_values,
)
from ledgerwood.operators.records import with_normalised_event_times
from tests.builders import table

_MILLIS = st.integers(0, datetime_to_epoch_millis(datetime(9999, 1, 1)))


def collect_normalised_times(spark, *timestamps):
    df = table(spark, "record_id bigint, created_time string", enumerate(timestamps))
    return [tuple(row)[1:] for row in sorted(with_normalised_event_times(df).collect())]


@pytest.mark.usefixtures("in_new_york")
def test_event_time_in_session_timezone_dst_gap_is_not_shifted(spark):
    assert collect_normalised_times(spark, "2025-03-09T02:30:00Z") == [
        (
            True,
            "2025-03-09T02:30:00.000Z",
            "2025-03-09T02:30:00.000000Z",
            1741487400000,
            "2025/03/09/02",
        )
    ]


def test_fractional_seconds_are_floored_to_millis(spark):
    year_end, pre_epoch = collect_normalised_times(
        spark, "2025-12-31T23:59:59.999999Z", "1969-12-31T23:59:59.999500Z"
    )
    assert year_end[1] == "2025-12-31T23:59:59.999Z"
    assert pre_epoch[3] == -1


def test_unsupported_formats_and_out_of_range_times_are_invalid(spark):
    timestamps = [
        None,
        "2025-02-29T00:00:00Z",
        "2025-07-01T24:00:00Z",
        "2025-07-01T08:15:60Z",
        "2025-07-01T08:15:00.5Z",
        "2025-07-01T08:15:00+00:00",
        "2025-07-01t08:15:00z",
        " 2025-07-01T08:15:00Z",
        "2025-07-01T08:15:00Z\n",
    ]
    assert collect_normalised_times(spark, *timestamps) == [
        (False, None, None, None, None)
    ] * len(timestamps)


def test_naive_datetime_is_treated_as_utc():
    naive_time = datetime(2025, 7, 1, 12)
    berlin_time = datetime(2025, 7, 1, 14, tzinfo=timezone(timedelta(hours=2)))
    assert (
        datetime_to_epoch_millis(naive_time)
        == datetime_to_epoch_millis(naive_time.replace(tzinfo=UTC))
        == datetime_to_epoch_millis(berlin_time)
    )
    assert derive_partition_values(
        format_epoch_millis(datetime_to_epoch_millis(berlin_time))
    ) == ["2025", "07", "01", "12"]


@given(_MILLIS, _MILLIS)
def test_event_time_strings_sort_chronologically(first, second):
    assert (format_epoch_millis(first) < format_epoch_millis(second)) == (
        first < second
    )
