from datetime import datetime
from random import Random

import pytest

from ledgerwood.operators.lineage import find_ancestors, run_report
from ledgerwood.operators.runs import latest_results, step_states
from ledgerwood.sources.run_log import (
    EVENT_SCHEMA,
    Run,
    get_input_metadata,
    read_run_events,
)
from ledgerwood.storage.tables import create_small_dataframe
from tests.builders import make_log_df, record, create_feature_log
from tests.support import assert_same_rows, collect_sorted


def distances_from(start: int, graph: dict[int, list[int]]) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in graph.get(node, []):
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def test_reports_reflect_logged_run_events(spark, tmp_path):
    run = Run(spark, tmp_path, "../r")
    with pytest.raises(ValueError), run.step("retried"):
        raise ValueError("first attempt")
    assert run.result("retried") is None
    with run.step("retried") as metadata:
        metadata.update(output_path="somewhere", row_count=3)
    with pytest.raises(KeyboardInterrupt), run.step("interrupted"):
        raise KeyboardInterrupt
    with pytest.raises(OSError), run.step("failed"):
        raise OSError("disk full")

    assert run.result("retried") == metadata
    assert metadata["job_id"] == spark.sparkContext.applicationId
    events_df = read_run_events(spark, tmp_path)
    assert collect_sorted(
        step_states(events_df), "asset", "status", "attempts", "failures", "reason"
    ) == [
        ("failed", "FAILED", 1, 1, "OSError: disk full"),
        ("interrupted", "CANCELLED", 1, 0, "interrupted"),
        ("retried", "SUCCEEDED", 2, 1, None),
    ]
    assert collect_sorted(latest_results(events_df), "run_id", "output_path") == [
        ("../r", "somewhere")
    ]
    with run.step("unfinished"):
        report_df = run_report(read_run_events(spark, tmp_path))
        assert collect_sorted(report_df, "status", "row_count", "reason") == [
            ("CANCELLED", None, "interrupted"),
            ("FAILED", None, "OSError: disk full"),
            ("RUNNING", None, None),
            ("SUCCEEDED", 3, None),
        ]


def test_data_version_changes_only_when_input_files_change(spark, tmp_path):
    log = create_feature_log(spark, tmp_path, record(1, "a", 1))
    before = get_input_metadata(log.read())
    assert (
        before == get_input_metadata(log.read())
        and str(tmp_path) in before["input_files"]
    )
    log.append(make_log_df(spark, record(2, "b", 2)), "second")
    assert get_input_metadata(log.read())["data_version"] != before["data_version"]


def test_find_ancestors_matches_bfs_on_deep_cyclic_graph(spark):
    rng = Random(5)
    graph = {
        n: [n + 1] + ([rng.randrange(n + 3)] if n % 4 == 0 else []) for n in range(40)
    }
    events = [
        {
            "run_id": str(node),
            "asset": "step",
            "status": "SUCCEEDED",
            "event_time": datetime(2025, 1, 1),
            "upstream": [
                {"asset": "step", "run_id": str(parent)} for parent in parents
            ],
        }
        for node, parents in graph.items()
    ]
    ancestors_df = find_ancestors(
        create_small_dataframe(spark, EVENT_SCHEMA, events * 2)
    )
    assert_same_rows(
        ancestors_df.select("run_id", "ancestor_run_id", "distance").collect(),
        [
            (str(start), str(end), distance)
            for start in graph
            for end, distance in distances_from(start, graph).items()
            if end != start
        ],
    )
