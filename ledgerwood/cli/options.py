"""Shared CLI option definitions. Each option has the same meaning in every command."""

from datetime import datetime
from typing import Any

from ledgerwood.functions.event_time import (
    datetime_to_epoch_millis,
    format_epoch_millis,
)
from ledgerwood.queries.catalog import all_queries
from ledgerwood.streaming.monitors import MONITORS


def event_time(text: str) -> str:
    """Normalize an ISO date or timestamp to the canonical format for event time comparisons."""
    return format_epoch_millis(datetime_to_epoch_millis(datetime.fromisoformat(text)))


def typed_name(text: str) -> tuple[str, str]:
    """Parse NAME:TYPE into a (name, type) pair. The type defaults to int."""
    name, _, data_type = text.partition(":")
    return name, data_type or "int"


OPTIONS: dict[str, dict[str, Any]] = {
    "raw": {"help": "raw customer CSV file, or folder of such files"},
    "ids": {"help": "folder of CSV files with the ids to score"},
    "rows": {"help": "Parquet file or folder of input rows"},
    "log": {"help": "folder of the offline feature log"},
    "online": {"help": "folder of the latest-value table"},
    "failed": {"help": "folder of the table of failed records"},
    "registry": {"help": "folder of the model registry"},
    "model_folder": {"help": "folder to save the model in"},
    "models": {"help": "folder at or below which the model folders lie"},
    "predictions": {
        "help": "prediction log, or Parquet table with model_id and the known target"
    },
    "output": {"help": "folder to write to"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "data": {"help": "folder with the input tables as NAME.parquet"},
    "run_log": {"help": "folder of the run log"},
    "run_id": {"help": "id of the run; give the same one again to resume it"},
    "run_time": {
        "help": "ISO time of the run (default: now)",
        "type": datetime.fromisoformat,
    },
    "horizon": {
        "help": "ISO time from which all records are kept",
        "type": datetime.fromisoformat,
    },
    "cutoffs": {"help": "ISO times of the snapshots", "type": event_time, "nargs": "+"},
    "encoding": {
        "help": "'refit', 'declared', or the id of a run whose encoding to use again"
    },
    "address": {"help": "models:/NAME/NUMBER, models:/NAME@ALIAS or runs:/ID/model"},
    "model_name": {"help": "name of the registered model"},
    "alias": {"help": "alias to move, such as champion or challenger"},
    "version": {"help": "version number of the model", "type": int},
    "trees": {"help": "number of trees", "type": int},
    "max_depth": {"help": "greatest depth of a tree", "type": int},
    "max_bins": {
        "help": "most value ranges of a feature to choose a split from",
        "type": int,
    },
    "depths": {"help": "greatest depths to try", "type": int, "nargs": "+"},
    "bins": {"help": "numbers of value ranges to try", "type": int, "nargs": "+"},
    "model_file": {"help": "pickle file of a Python model"},
    "inputs": {
        "help": "the model's inputs as NAME:TYPE",
        "type": typed_name,
        "nargs": "+",
    },
    "every": {
        "help": "keep running at this interval, like '1 minute' (default: catch up once)"
    },
    "trust_folders": {
        "help": "skip the hour folders after the cutoff",
        "action": "store_true",
    },
    "force": {
        "help": "roll back even if the champion passes the gate",
        "action": "store_true",
    },
    "id_files": {"help": "the lines are those of id files", "action": "store_true"},
    "kind": {"help": "what to count", "choices": list(MONITORS)},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(all_queries()),
        "metavar": "NAME",
    },
}
