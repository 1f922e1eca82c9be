"""Builders for small test inputs. All customers, runs and addresses are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwood.functions.event_time import derive_partition_values
from ledgerwood.lifecycle import MODEL_NAME
from ledgerwood.operators.forest import ForestSettings
from ledgerwood.schema import (
    FEATURES,
    FOLDER_COLUMNS,
    LOG_SCHEMA,
    NUMBER_COLUMNS,
    RAW_COLUMNS,
)
from ledgerwood.sources.feature_log import FeatureLog
from ledgerwood.sources.registry import NODE_SCHEMA, VERSION_SCHEMA, ModelRegistry
from ledgerwood.storage.tables import create_small_dataframe

HEADER = ",".join(RAW_COLUMNS)
# For testing the job logic around the model. Accuracy tests use the default forest settings.
SMALL_FOREST = ForestSettings(trees=20, max_depth=3)

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, landed_at timestamp_ntz, line_text string"
DELIVERY_SCHEMA = "row_id bigint, delivery_date date, " + ", ".join(
    f"{column} {'int' if column in NUMBER_COLUMNS else 'string'}"
    for column in RAW_COLUMNS
)
STAGED_SCHEMA = (
    "record_id bigint, received_at timestamp_ntz, customer_id string, "
    + "".join(
        f"{column} int, " for column in (*FEATURES, "gender_female", "region_south")
    )
    + "target string, created_time string"
)
REQUEST_SCHEMA = "request_id bigint, list_name string, customer_id string, requested_at timestamp_ntz"
PREDICTION_SCHEMA = (
    "run_id string, model_id bigint, scored_at timestamp_ntz, customer_id string, "
    "prediction double, target string"
)
RECEIPT_SCHEMA = "receipt_id bigint, written_at timestamp_ntz, body string"


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows whose values are in schema order."""
    columns = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, schema, [dict(zip(columns, row, strict=True)) for row in rows]
    )


def write_parquet(path: Path, schema: StructType | str, rows: Sequence[dict]) -> None:
    """Write a single Parquet file, filling missing columns with nulls."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_lines(path: Path, *lines: str) -> Path:
    """Write a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path.parent


def customer_line(
    customer: str, spending_score: int = 50, region: str = "North", target: str = "1"
) -> str:
    """Build a valid CSV line for a raw customer file."""
    return f"{customer},40,Male,52000,{spending_score},{region},Single,1,Employed,700,3,{target}"


def learnable_lines(count: int, prefix: str = "c") -> list[str]:
    """Build customer CSV lines with target 1 for high spending scores and 0 for low ones."""
    return [
        customer_line(
            f"{prefix}{n}", 80 + n % 7 if n % 2 else 10 + n % 7, target=str(n % 2)
        )
        for n in range(count)
    ]


def at(hour: int, day: int = 1, month: int = 1) -> str:
    """Return an ISO 8601 event timestamp in 2025."""
    return f"2025-{month:02d}-{day:02d}T{hour:02d}:00:00.000Z"


def record(
    record_id: int | None,
    customer: str,
    written_at: int,
    event_time: str = "",
    **values,
) -> dict:
    """Build a non-deleted log record with partition values derived from its event time."""
    event_time = event_time or at(0)
    return {
        "record_id": record_id,
        "customer_id": customer,
        "created_time": event_time,
        "api_invocation_time": written_at,
        "write_time": written_at,
        "is_deleted": False,
        **dict(zip(FOLDER_COLUMNS, derive_partition_values(event_time), strict=True)),
        **values,
    }


def tombstone(
    record_id: int, customer: str, written_at: int, event_time: str = ""
) -> dict:
    """Build a log record that marks a customer as deleted."""
    return record(record_id, customer, written_at, event_time, is_deleted=True)


def make_log_df(spark: SparkSession, *records: dict) -> DataFrame:
    """Create a DataFrame of records with the feature log schema."""
    return create_small_dataframe(spark, LOG_SCHEMA, records)


def create_feature_log(spark: SparkSession, path: Path, *records: dict) -> FeatureLog:
    """Create an hour-partitioned feature log with the records in a single append named 'first'."""
    log = FeatureLog(spark, path)
    log.append(make_log_df(spark, *records), "first")
    return log


def staged(
    record_id: int, customer: str | None, delay_minutes: int = 0, **values
) -> dict:
    """Build a valid staged record created at 08:00 and received `delay_minutes` later."""
    return {
        "record_id": record_id,
        "received_at": datetime(
            2025, 7, 1, 8 + delay_minutes // 60, delay_minutes % 60
        ),
        "customer_id": customer,
        "created_time": "2025-07-01T08:00:00Z",
        **values,
    }


def node(
    tree_no: int, node_no: int, positive_rate: float, split: tuple = (-1, -1, "", 0.0)
) -> dict:
    """Build a forest node. `split` is (left child, right child, feature, threshold)."""
    fields = dict(
        zip(("left_no", "right_no", "feature", "threshold"), split, strict=True)
    )
    return {"tree_no": tree_no, "node_no": node_no, "share_1": positive_rate, **fields}


def version(version_no: int, *aliases: str, **values) -> dict:
    """Build a registry row for a model version whose only feature is the spending score."""
    return {
        "model_id": version_no,
        "model_name": MODEL_NAME,
        "model_version": version_no,
        "training_run_id": f"training-{version_no}",
        "registered_at": datetime(2025, 1, version_no),
        "aliases": list(aliases),
        "tags": [],
        "signature": [{"feature": "spending_score", "data_type": "int"}],
        **values,
    }


def create_stump_registry(
    spark: SparkSession, path: Path, *versions: dict
) -> ModelRegistry:
    """Create a registry of decision stumps where model n predicts 1 iff spending score > 25 * n."""
    nodes = [
        {"model_id": model["model_id"], **fields}
        for model in versions
        for fields in (
            node(0, 0, 0.5, (1, 2, "spending_score", 25.0 * model["model_id"])),
            node(0, 1, 0.0),
            node(0, 2, 1.0),
        )
    ]
    write_parquet(path / "model_versions.parquet", VERSION_SCHEMA, versions)
    write_parquet(path / "forest_nodes.parquet", NODE_SCHEMA, nodes)
    return ModelRegistry(spark, path)
