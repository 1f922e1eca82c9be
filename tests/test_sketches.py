"""Compare sketch estimates with exact results on inputs that exceed sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest

from ledgerwood.queries.log_health import (
    approx_distinct_customers,
    approx_frequent_customers,
)
from ledgerwood.queries.raw_data import approx_feature_quantiles
from tests.builders import DELIVERY_SCHEMA, at, write_parquet

SKETCH_LOG_SCHEMA = "customer_id string, created_time string"


@pytest.fixture(scope="module")
def records() -> list[dict]:
    rng = Random(2)
    frequent_id_counts = {
        "shared": 30_000,
        "": 400,
        "N/A": 200,
        "n/a": 150,
        "just below": 89,
    }
    ids = [
        *Counter(frequent_id_counts).elements(),
        *(f"c{rng.randrange(10**5)}" for _ in range(60_000)),
    ]
    rng.shuffle(ids)
    rows = [
        {"customer_id": customer_id, "created_time": at(0, 1, rng.randint(2, 4))}
        for customer_id in ids
    ]
    return [*rows, {"customer_id": "", "created_time": at(0)}]


@pytest.fixture(scope="module")
def data(spark, records, tmp_path_factory) -> str:
    log_dir = tmp_path_factory.mktemp("sketches") / "feature_log.parquet"
    for part in range(2):
        write_parquet(log_dir / f"{part}.parquet", SKETCH_LOG_SCHEMA, records[part::2])
    return str(log_dir.parent)


def test_distinct_customer_estimates_are_within_five_percent(spark, data, records):
    ids_by_month = defaultdict(list)
    for row in records:
        ids_by_month[row["created_time"][:7]].append(row["customer_id"])
    estimates = sorted(approx_distinct_customers(spark, data).collect())
    cumulative_ids = set()
    for estimate, (month, ids) in zip(
        estimates, sorted(ids_by_month.items()), strict=True
    ):
        cumulative_ids.update(ids)
        assert (estimate.event_month, estimate.row_count) == (month, len(ids))
        assert estimate.month_customers == pytest.approx(len(set(ids)), rel=0.05)
        assert estimate.customers_so_far == pytest.approx(len(cumulative_ids), rel=0.05)


def test_reports_all_frequent_ids_and_excludes_rare_ids(spark, data, records):
    exact_counts = Counter(row["customer_id"] for row in records)
    total_rows = len(records)
    estimates = approx_frequent_customers(spark, data).collect()
    assert {"shared", "", "N/A"} <= {row.customer_id for row in estimates}
    for row in estimates:
        assert (
            row.total_rows == total_rows
            and exact_counts[row.customer_id] >= 0.001 * total_rows
        )
        assert (
            abs(row.estimated_rows - exact_counts[row.customer_id])
            <= 0.0005 * total_rows
        )


@pytest.mark.parametrize(
    "query", [approx_distinct_customers, approx_frequent_customers]
)
def test_empty_log_returns_no_estimates(spark, tmp_path, query):
    write_parquet(tmp_path / "feature_log.parquet", SKETCH_LOG_SCHEMA, [])
    assert query(spark, str(tmp_path)).collect() == []


def test_quantiles_are_input_values_within_rank_tolerance(spark, tmp_path):
    rng = Random(4)
    incomes_by_date = {
        date(2025, 7, 1): [int(rng.lognormvariate(10, 1)) for _ in range(60_000)]
        + [2**31 - 1],
        date(2025, 7, 2): [-5],
    }
    rows = [
        {"delivery_date": day, "annual_income": income}
        for day, values in incomes_by_date.items()
        for income in [*values, None]
    ]
    write_parquet(tmp_path / "customer_rows.parquet", DELIVERY_SCHEMA, rows)

    estimates = approx_feature_quantiles(spark, str(tmp_path)).collect()
    assert len(estimates) == 10 and {row.column_name for row in estimates} == {
        "annual_income"
    }
    for row in estimates:
        values = sorted(incomes_by_date[row.delivery_date])
        min_rank = bisect_left(values, row.estimate) + 1
        max_rank = bisect_right(values, row.estimate)
        tolerance = 0.001 * len(values) + 1
        assert row.value_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row.percentile / 100
            <= max_rank + tolerance
        )
