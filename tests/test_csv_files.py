"""Tests for reading landed CSV files. The malformed lines are synthetic test data."""

from datetime import datetime

from ledgerwood.operators.raw_lines import check_headers, parse_lines
from ledgerwood.plans.raw_files import explore_files, write_accepted_and_quarantine
from ledgerwood.schema import RAW_COLUMNS
from ledgerwood.session import overridden
from ledgerwood.sources.csv_files import (
    IdTable,
    read_customer_files,
    read_lines,
    restore_files,
)
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.streaming.ingest import ingest_files
from tests.builders import HEADER, LINE_SCHEMA, customer_line, table, write_lines
from tests.support import collect_sorted

EDGE_CASE_LINES = [
    customer_line("sound"),
    '"quoted, \\"and\\" \\\\escaped",+42,"",007, 37,North,Single,41.5,Employed,2147483648,3,1',
    "short,30",
    customer_line("long") + ",",
    "   ",
    HEADER,
]


def test_fields_are_parsed_by_position_and_invalid_values_become_null(spark, tmp_path):
    input_dir = write_lines(tmp_path / "a b+c.csv", "any,header", *EDGE_CASE_LINES)
    df = read_customer_files(spark, input_dir)
    assert collect_sorted(
        df, "customer_id", "age", "gender", "annual_income", "credit_score"
    ) == [
        ("customer_id", None, "gender", None, None),
        ("long", 40, "Male", 52000, 700),
        ('quoted, "and" \\escaped', 42, None, 7, None),
        ("short", 30, None, None, None),
        ("sound", 40, "Male", 52000, 700),
    ]
    assert df.first().file_name == "a b+c.csv"


def test_line_table_and_restored_files_match_original_files(spark, tmp_path):
    input_dir = write_lines(tmp_path / "landed" / "a b+c.csv", HEADER, *EDGE_CASE_LINES)
    lines_df = read_lines(spark, input_dir)
    restore_files(lines_df, tmp_path / "restored", RAW_COLUMNS)

    columns = ("file_name", *RAW_COLUMNS)
    expected = collect_sorted(read_customer_files(spark, input_dir), *columns)
    assert collect_sorted(parse_lines(lines_df), *columns) == expected
    assert (
        collect_sorted(read_customer_files(spark, tmp_path / "restored"), *columns)
        == expected
    )


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        write_lines(tmp_path / name, *(str(number) for number in range(1, 301)))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        lines = read_lines(spark, tmp_path).collect()
    assert len({line.line_id for line in lines}) == 600
    assert all(line.line_no == int(line.line_text) for line in lines)


def test_every_data_line_is_accepted_or_quarantined(spark, tmp_path):
    lines_df = read_lines(
        spark, write_lines(tmp_path / "in" / "a.csv", HEADER, *EDGE_CASE_LINES)
    )
    accepted_df, quarantine_df = write_accepted_and_quarantine(
        lines_df, tmp_path / "accepted", tmp_path / "quarantine"
    )
    assert collect_sorted(accepted_df, "customer_id") == [("sound",)]
    assert collect_sorted(
        quarantine_df, "line_no", "field_count", "reason", "bad_columns"
    ) == [
        (3, 12, "bad_number", "spending_score,num_of_children,credit_score"),
        (4, 2, "too_few_fields", ""),
        (5, 13, "too_many_fields", ""),
        (
            7,
            12,
            "bad_number",
            "age,annual_income,spending_score,num_of_children,credit_score",
        ),
    ]


def test_headers_are_validated_against_declared_column_order(spark, tmp_path):
    headers = {
        "ok": HEADER.upper(),
        "extra_columns": f"{HEADER},note",
        "reordered": HEADER.replace("age,gender", "gender,age"),
        "unrecognised": HEADER.replace(",target", ""),
    }
    for status, header in headers.items():
        write_lines(tmp_path / status, header, customer_line("a"), "")
    assert collect_sorted(check_headers(read_lines(spark, tmp_path))) == [
        ("extra_columns", "extra_columns", None, 1),
        ("ok", "ok", None, 1),
        ("reordered", "reordered", 2, 1),
        ("unrecognised", "unrecognised", 12, 1),
    ]


def test_id_table_picks_up_new_files(spark, tmp_path):
    id_table = IdTable(
        spark, "listed_ids", write_lines(tmp_path / "a.csv", "id", "a,more", '""', "")
    )
    assert collect_sorted(id_table.read(), "customer_id") == [("a",), (None,)]
    write_lines(tmp_path / "b.csv", "skipped", '"b,1"')
    assert collect_sorted(id_table.read(), "customer_id") == [("a",), ("b,1",), (None,)]


def test_exploration_counts_and_shows_rows_before_and_after_encoding(
    spark, tmp_path, capsys
):
    lines = [
        customer_line("a"),
        customer_line("b"),
        customer_line("c", region="East", target=""),
    ]
    profile_df = explore_files(spark, write_lines(tmp_path / "a.csv", HEADER, *lines))
    assert collect_sorted(profile_df) == [
        ("employment_status", "Employed", 3),
        ("one_hot", "region_north", 2),
        ("rows", "all", 3),
        ("target", "0", 0),
        ("target", "1", 2),
    ]
    stdout = capsys.readouterr().out
    assert stdout.index("|region|") < stdout.index("|region_north|")


def test_exploration_counts_labels_of_high_cardinality_column(spark, tmp_path):
    lines = (customer_line("a", region=f"r{n}") for n in range(20_000))
    profile_df = explore_files(spark, write_lines(tmp_path / "a.csv", HEADER, *lines))
    assert profile_df.filter("section = 'one_hot'").count() == 19_999


def test_all_readers_handle_mixed_plain_and_restored_files(spark, tmp_path):
    names = ["", "a b+c%2F*é/=.csv", "long" * 30]
    lines = [
        (n, name, 2, datetime(2025, 7, 1), customer_line("a"))
        for n, name in enumerate(names)
    ]
    landing_dir = tmp_path / "landing"
    log = FeatureLog(spark, tmp_path / "log")
    restore_files(table(spark, LINE_SCHEMA, lines), landing_dir, RAW_COLUMNS)
    id_table = IdTable(spark, "mixed_ids", landing_dir)
    write_lines(landing_dir / "plain.csv", HEADER, customer_line("b"))
    ingest_files(
        spark, landing_dir, log.root, tmp_path / "runs", tmp_path / "state"
    ).awaitTermination()

    for df in (
        id_table.read(),
        read_customer_files(spark, landing_dir),
        spark.read.parquet(log.root.uri),
    ):
        assert sorted(row.file_name for row in df.collect()) == [*names, "plain.csv"]
