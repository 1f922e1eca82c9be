import json
import pickle
from datetime import date, datetime

import pytest

from ledgerwood.cli import main
from ledgerwood.lifecycle import CHAMPION_URI
from ledgerwood.operators.python_models import Scorecard
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.streaming.monitors import AccuracyMonitor
from tests.builders import (
    DELIVERY_SCHEMA,
    HEADER,
    LINE_SCHEMA,
    PREDICTION_SCHEMA,
    REQUEST_SCHEMA,
    SMALL_FOREST,
    STAGED_SCHEMA,
    customer_line,
    learnable_lines,
    record,
    staged,
    create_feature_log,
    create_stump_registry,
    version,
    write_lines,
    write_parquet,
)
from tests.support import collect_sorted


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a CLI runner that expands @/ to tmp_path and returns the parsed JSON output."""

    def run_command(line: str):
        assert main([arg.replace("@/", f"{tmp_path}/") for arg in line.split()]) == 0
        return json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.mark.parametrize(
    "line", ["", "features --raw r --log l", "score --registry r --rows i"]
)
def test_missing_argument_exits_with_usage_error(line, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(line.split())
    assert exc_info.value.code == 2 and "required" in capsys.readouterr().err


@pytest.mark.parametrize(
    "line",
    ["refile --log {0}/none --output {0}/new", "load --rows {0}/none --log {0}/log"],
)
def test_missing_path_is_reported_in_one_line(spark, tmp_path, capsys, line):
    assert main(line.format(tmp_path).split()) == 1
    assert f"{tmp_path}/none" in capsys.readouterr().err.splitlines()[-1]


def test_chained_commands_record_lineage_across_runs(spark, tmp_path, command):
    write_lines(tmp_path / "raw" / "a.csv", HEADER, *learnable_lines(50), "short,1")
    write_lines(tmp_path / "ids" / "a.csv", "Customer_ID", "c1", "c2", "stranger")
    run_args = "--run-log @/runs --run-id r"

    assert (
        command("check-files --raw @/raw --output @/checked")["quarantined_lines"] == 1
    )
    command(f"features --raw @/raw --log @/log --encoding declared {run_args}1")
    command(f"snapshot --log @/log --output @/sets --trust-folders {run_args}2")
    trained = command(
        f"train --rows @/sets/r2 --model-folder @/models/m --max-bins 64 {run_args}3"
    )
    assert trained["max_bins"] == 64
    assert (
        command(f"promote --models @/models --registry @/registry {run_args}4")[
            "model_version"
        ]
        == 1
    )
    command(f"enrich --ids @/ids --log @/log --output @/enriched {run_args}5")
    scored = command(
        f"score --registry @/registry --address {CHAMPION_URI} --rows @/enriched/r5 "
        f"--output @/predictions {run_args}6"
    )
    assert collect_sorted(spark.read.parquet(scored["output_path"])) == [
        ("c1", 1.0),
        ("c2", 0.0),
    ]

    command("runs --run-log @/runs --output @/report")
    steps_df = spark.read.parquet(str(tmp_path / "report" / "steps"))
    assert collect_sorted(
        steps_df, "run_id", "row_count", "upstream", "ancestor_count"
    ) == [
        ("r1", 51, "", 0),
        ("r1", 51, "r1/training_data", 1),
        ("r2", 51, "r1/feature_engineer_data", 2),
        ("r3", 51, "r2/load_training_data", 3),
        ("r4", None, "r3/create_training_job", 4),
        ("r5", 2, "r2/load_training_data,r5/inference_data", 4),
        ("r5", 3, "", 0),
        ("r6", 2, "r4/check_and_register_model,r5/enrich_inference_data", 7),
    ]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "report" / "impact"))) == [
        (f"{tmp_path}/ids", 2, 0, 1, 2),
        (f"{tmp_path}/raw", 6, 1, 1, 2),
    ]


def test_python_model_with_low_production_accuracy_is_rolled_back(
    spark, tmp_path, command
):
    create_stump_registry(spark, tmp_path / "registry", version(1, "champion"))
    create_feature_log(
        spark, tmp_path / "log", record(1, "a", 1, spending_score=40, target="0")
    )
    (tmp_path / "model").write_bytes(
        pickle.dumps(Scorecard({"spending_score": 1}, cutoff=99))
    )
    assert command(
        "register --model-file @/model --inputs spending_score --registry @/registry"
    )
    store_args = "--predictions @/predictions --run-log @/runs"
    for model_version in (1, 2, 2):
        requests = [{"list_name": f"list-{model_version}", "customer_id": "a"}] * 2
        write_parquet(tmp_path / "asked.parquet", REQUEST_SCHEMA, requests)
        command(
            f"set-alias --registry @/registry --alias champion --version {model_version}"
        )
        scoring_args = "--rows @/asked.parquet --log @/log --registry @/registry --run-time 2025-07-02"
        assert command(f"log-predictions {scoring_args} {store_args}")["row_count"] == 2
    assert (
        command(f"rollback --registry @/registry {store_args}")["champion_version"] == 2
    )

    outcomes = [
        {
            "row_id": -day,
            "delivery_date": date(2025, 7, day),
            "customer_id": "a",
            "target": target,
        }
        for day, target in [(2, "0"), (3, "N/A"), (4, "1"), (5, "0")]
    ]
    write_parquet(tmp_path / "outcomes.parquet", DELIVERY_SCHEMA, outcomes)
    attach_cmd = f"attach-outcomes --rows @/outcomes.parquet {store_args}"
    assert [command(attach_cmd)["row_count"], command(attach_cmd)["row_count"]] == [
        4,
        0,
    ]
    assert (
        command(f"rollback --registry @/registry {store_args}")["champion_version"] == 1
    )
    line = "monitor --kind accuracy --rows {0}/predictions --output {0}/days --checkpoint {0}/state"
    assert main(line.format(tmp_path).split()) == 0
    daily_accuracy_df = AccuracyMonitor(spark, tmp_path / "days").read()
    assert collect_sorted(daily_accuracy_df, "model_id", "judged_rows", "accuracy") == [
        (1, 2, 1.0),
        (2, 2, 0.0),
    ]


def test_ingest_maintenance_and_streaming_scoring_end_to_end(spark, tmp_path, command):
    records = [staged(1, "a", spending_score=30), staged(2, "b"), staged(3, None)]
    write_parquet(tmp_path / "staged.parquet", STAGED_SCHEMA, records)
    write_parquet(tmp_path / "erase.parquet", REQUEST_SCHEMA, [{"customer_id": "b"}])
    write_parquet(
        tmp_path / "asked.parquet",
        REQUEST_SCHEMA,
        [{"customer_id": customer_id} for customer_id in "ab"],
    )
    create_stump_registry(spark, tmp_path / "registry", version(1))

    counts = command("ingest --rows @/staged.parquet --log @/log --failed @/failed")
    assert counts == {"stored_rows": 2, "failed_rows": 1}
    assert command("delete --rows @/erase.parquet --log @/log")["row_count"] == 1
    assert command("purge --log @/log --output @/purged") == {"purged_customers": 1}
    command("compact --log @/purged --horizon 2026-01-01 --output @/compact")
    assert FeatureLog(spark, tmp_path / "compact").read().count() == 1

    command("set-alias --registry @/registry --alias champion --version 1")
    command(
        "stream-online --log @/compact --online @/online --checkpoint @/online-state"
    )
    command(
        "stream-scores --rows @/asked.parquet --online @/online --registry @/registry "
        "--output @/scores --checkpoint @/score-state"
    )
    scores_df = spark.read.parquet(str(tmp_path / "scores"))
    assert collect_sorted(scores_df, "customer_id", "prediction") == [
        ("a", 1.0),
        ("b", None),
    ]


def test_backfilled_deliveries_produce_snapshots_and_current_predictions(
    spark, tmp_path, command
):
    deliveries = [
        {
            "row_id": month,
            "delivery_date": date(2025, month, 1),
            "customer_id": f"c{month}",
        }
        for month in (1, 2)
    ]
    write_parquet(tmp_path / "deliveries.parquet", DELIVERY_SCHEMA, deliveries)
    write_parquet(tmp_path / "past.parquet", PREDICTION_SCHEMA, [])
    create_stump_registry(spark, tmp_path / "registry", version(1, "champion"))

    assert len(command("backfill --rows @/deliveries.parquet --log @/log")) == 2
    snapshot_report = command(
        "past-snapshots --log @/log --cutoffs 2025-01-01 2025-02-01 --output @/sets"
    )
    assert snapshot_report == {"row_count": 3}
    assert command("merge --log @/log --output @/current")[-1]["live_customers"] == 2
    rescore_cmd = "rescore --log @/log --predictions @/past.parquet --registry @/registry --output @/p"
    assert [command(rescore_cmd), command(rescore_cmd)] == [{"scored": 2}, {"kept": 2}]


def test_batch_and_streaming_flows_process_restored_files(spark, tmp_path, command):
    for name, texts in {"raw": learnable_lines(50), "ids": ["c1", "c2"]}.items():
        file_metadata = {"file_name": "a.csv", "landed_at": datetime(2025, 7, 1)}
        lines = [
            {**file_metadata, "line_no": n, "line_text": text}
            for n, text in enumerate(texts, 2)
        ]
        write_parquet(tmp_path / f"{name}.parquet", LINE_SCHEMA, lines)
    command("restore --rows @/raw.parquet --output @/raw")
    command("restore --rows @/ids.parquet --output @/ids --id-files")
    registry_args = "--registry @/registry --run-log @/runs"
    store_args = f"--log @/log {registry_args} --output @/out"

    command(
        f"stream-training --raw @/raw {store_args} --checkpoint @/training-state --max-depth 4"
    )
    trained = command(
        f"training-flow --raw @/raw {store_args} --trees {SMALL_FOREST.trees}"
    )
    assert (trained["snapshot_rows"], trained["champion_version"]) == (50, 2)
    command(f"stream-inference --ids @/ids {store_args} --checkpoint @/inference-state")
    assert command(f"inference-flow --ids @/ids {store_args}")["model_version"] == 2
    predictions_df = spark.read.parquet(
        str(tmp_path / "out" / "predictions"), recursiveFileLookup=True
    )
    assert collect_sorted(predictions_df) == [
        ("c1", 1.0),
        ("c1", 1.0),
        ("c2", 0.0),
        ("c2", 0.0),
    ]

    outcomes = [
        {"model_id": model_id, "prediction": model_id - 1.0, "target": "0"}
        for model_id in (1, 2)
    ]
    write_parquet(tmp_path / "outcomes.parquet", PREDICTION_SCHEMA, outcomes)
    assert (
        command(f"rollback --predictions @/outcomes.parquet {registry_args}")[
            "champion_version"
        ]
        == 1
    )
    command("set-alias --registry @/registry --alias challenger --version 2")
    assert command(f"challenge --log @/log {registry_args}")["champion_version"] == 1


def test_query_reads_bulk_loaded_and_streamed_records(spark, tmp_path, command):
    write_parquet(tmp_path / "bulk.parquet", STAGED_SCHEMA, [staged(1, "loaded")])
    write_parquet(
        tmp_path / "staged" / "1.parquet", STAGED_SCHEMA, [staged(2, "streamed")]
    )
    write_lines(tmp_path / "raw" / "a.csv", HEADER, customer_line("landed"))
    log_args = "--log @/tables/feature_log.parquet"

    command(f"load --rows @/bulk.parquet {log_args}")
    command(
        f"stream-records --rows @/staged {log_args} --failed @/failed --checkpoint @/record-state"
    )
    command(
        f"stream-features --raw @/raw {log_args} --run-log @/runs --checkpoint @/file-state"
    )
    command("query --name current_snapshot --data @/tables --output @/current")
    customer_ids = collect_sorted(
        spark.read.parquet(str(tmp_path / "current")), "customer_id"
    )
    assert customer_ids == [("landed",), ("loaded",), ("streamed",)]


def test_monitor_prints_counts_after_processing_available_data(spark, tmp_path, capsys):
    row = {"delivery_date": date(2025, 7, 1), "region": "Mars"}
    write_parquet(tmp_path / "in" / "1.parquet", DELIVERY_SCHEMA, [row])
    line = (
        "monitor --kind labels --rows {0}/in --output {0}/counts --checkpoint {0}/state"
    )
    assert main(line.format(tmp_path).split()) == 0
    assert "Mars" in capsys.readouterr().out
