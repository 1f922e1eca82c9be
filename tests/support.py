"""Test helpers for comparing results, inspecting query plans and files, and injecting failures."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame

from ledgerwood.session import HOT_KEY_ROWS, KEY_FILTER_WORDS
from ledgerwood.storage.location import Location

# Force large-scale code paths on small tables: hot keys, saturated key filters and shuffle joins.
LARGE_SCALE_CONFIG = {
    HOT_KEY_ROWS.key: "20",
    KEY_FILTER_WORDS.key: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NEW_YORK_TZ_CONFIG = {"spark.sql.session.timeZone": "America/New_York"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def query_duckdb(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as tuples, sorted by a null-safe key that ignores floating-point noise."""

    def sort_key(row: tuple) -> tuple:
        return tuple(
            f"{value:.9g}" if isinstance(value, float) else repr(value) for value in row
        )

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, and sort the result with `sort_rows`."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that the rows are equal as multisets, with a 1e-10 relative tolerance for doubles."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.execute(sql)
        assert df.columns == [column[0] for column in expected.description]
        actual = zip(
            *(column.to_pylist() for column in df.toArrow().columns), strict=True
        )
        assert_same_rows(actual, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def read_data_files(directory: str | Path) -> dict[str, bytes]:
    """Return the contents of the Parquet files visible to readers, keyed by relative path."""
    paths = {
        str(path.relative_to(directory)): path
        for path in Path(directory).rglob("*.parquet")
    }
    return {
        name: path.read_bytes()
        for name, path in paths.items()
        if "/_" not in f"/{name}"
    }


def corrupt_files(table_dir: Path) -> None:
    """Zero out a table's data files so that reads fail, preserving file sizes and timestamps."""
    for name in read_data_files(table_dir):
        original_stat = (table_dir / name).stat()
        (table_dir / name).write_bytes(bytes(original_stat.st_size))
        os.utime(
            table_dir / name, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
        )


@contextmanager
def stopped_at(
    owner: object, name: str, call: int = 1, *, after: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after a function's nth call and expect the block to raise."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with patch.object(owner, name, fail_on_nth_call), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def on_object_store(stop_after: int) -> Iterator[None]:
    """Simulate non-atomic directory moves; expect the block to raise after `stop_after` files."""
    original_move_to = Location.move_to
    move_counter = count()

    def move_file_by_file(source: Location, target: Location) -> None:
        if source.is_folder():
            path = Path(source.uri.removeprefix("file:"))
            for name in sorted(child.name for child in path.glob("[!.]*")):
                move_file_by_file(source / name, target / name)
            path.rmdir()
        elif next(move_counter) < stop_after:
            original_move_to(source, target)
        else:
            raise RuntimeError("stopped on purpose")

    with patch.object(Location, "move_to", move_file_by_file):
        with pytest.raises(RuntimeError, match="stopped on purpose"):
            yield


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
