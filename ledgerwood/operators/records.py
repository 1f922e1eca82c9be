"""Prepare encoded records for the feature store: validation, event times and audit columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from ledgerwood.errors import SchemaMismatchError
from ledgerwood.functions.csv_text import is_blank
from ledgerwood.functions.event_time import (
    epoch_millis,
    format_event_time,
    partition_path_from_event_time,
    derive_partition_columns,
    from_epoch_millis,
    parse_event_time,
)
from ledgerwood.functions.names import quoted
from ledgerwood.operators.profile import null_counts
from ledgerwood.operators.snapshot import first_per_key
from ledgerwood.schema import (
    ENVELOPE_COLUMNS,
    FEATURE_DEFINITIONS,
    FEATURE_ROLES,
    LANDING_ORDER,
    LOG_SCHEMA,
)
from ledgerwood.storage.tables import create_small_dataframe

RECEIPT_SCHEMA = "created_time string, digest binary"

# `monotonically_increasing_id` stores the row number within a partition in the lower 33 bits.
_ROWS_PER_TASK = 1 << 33
_FEATURE_TYPES = {
    StringType: "String",
    IntegralType: "Integral",
    FractionalType: "Fractional",
}
_DEFINITION_REPORT_SCHEMA = (
    "feature_name string, feature_type string, feature_role string, is_declared boolean, "
    "filled_rows bigint, null_rows bigint"
)


def feature_definitions(schema: StructType) -> dict[str, str | None]:
    """Map each non-envelope column to its feature store type, or None if unsupported."""
    feature_fields = (field for field in schema if field.name not in ENVELOPE_COLUMNS)
    return {field.name: _feature_type(field.dataType) for field in feature_fields}


def check_definitions(schema: StructType) -> None:
    """Raise `SchemaMismatchError` if a required column is missing or a feature type is wrong."""
    errors = [
        f"{name} is missing"
        for name in (*ENVELOPE_COLUMNS, *FEATURE_ROLES)
        if name not in schema.names
    ]
    errors += [
        f"{name} is {schema[name].dataType.simpleString()}, not {FEATURE_DEFINITIONS[name]}"
        for name, actual in feature_definitions(schema).items()
        if FEATURE_DEFINITIONS.get(name, actual) != actual
    ]
    if errors:
        raise SchemaMismatchError(
            "the records don't fit the feature group: " + "; ".join(errors)
        )


def definition_report(records: DataFrame) -> DataFrame:
    """Report each feature's type, role, null counts and whether it matches its declaration."""
    definitions = feature_definitions(records.schema)
    row_count, nulls = null_counts(records, list(definitions))
    report = [
        {
            "feature_name": name,
            "feature_type": feature_type,
            "feature_role": FEATURE_ROLES.get(name, "feature"),
            "is_declared": (name, feature_type) in FEATURE_DEFINITIONS.items(),
            "filled_rows": row_count - nulls[name],
            "null_rows": nulls[name],
        }
        for name, feature_type in definitions.items()
    ]
    return create_small_dataframe(
        records.sparkSession, _DEFINITION_REPORT_SCHEMA, report
    )


def deduplicate_staged_records(records: DataFrame) -> DataFrame:
    """Deduplicate staged records by `record_id`, keeping the earliest received."""
    return first_per_key(records, ["record_id"], [F.asc("received_at")])


def with_failure_reason(records: DataFrame) -> DataFrame:
    """Add each staged record's first validation failure as `reason`, or null if it is valid."""
    check_definitions(records.schema)
    has_undeclared_feature = F.lit(False)
    for name in feature_definitions(records.schema):
        if name not in FEATURE_DEFINITIONS:
            has_undeclared_feature |= F.col(quoted(name)).isNotNull()
    return records.withColumn(
        "reason",
        F.when(F.col("customer_id").isNull() | is_blank("customer_id"), "missing_id")
        .when(parse_event_time("created_time").isNull(), "bad_event_time")
        .when(has_undeclared_feature, "undeclared_feature"),
    )


def accepted_log_rows(records: DataFrame) -> DataFrame:
    """Convert records with no failure reason to log rows, using `received_at` as the write time."""
    df = as_log_rows(
        records.filter(F.col("reason").isNull()), epoch_millis(F.col("received_at"))
    )
    return in_log_schema(df)


def in_log_schema(df: DataFrame) -> DataFrame:
    """Select and cast columns to match `LOG_SCHEMA`, filling missing columns with null."""
    input_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in input_cols else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in LOG_SCHEMA
        )
    )


def with_declared_types(df: DataFrame) -> DataFrame:
    """Cast any log columns to their declared types. Raise `SchemaMismatchError` on a lossy cast."""
    casts = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in LOG_SCHEMA
        if field.name in df.columns and df.schema[field.name].dataType != field.dataType
    }
    if not casts:
        return df
    checks = (
        F.bool_or(
            ~cast.try_cast(df.schema[name].dataType).eqNullSafe(F.col(name))
        ).alias(name)
        for name, cast in casts.items()
    )
    if invalid_cols := [
        name for name, lossy in df.agg(*checks).first().asDict().items() if lossy
    ]:
        raise SchemaMismatchError(
            f"some values don't fit the declared type of {', '.join(invalid_cols)}"
        )
    return df.withColumns(casts)


def receipt() -> list[Column]:
    """Return the deduplication key: the event time and a digest of the ids and event time.

    Staged record ids are assigned by the sender, so a record is a duplicate only if `record_id`,
    `customer_id` and `created_time` all match.
    """
    key_json = F.to_json(F.struct("record_id", "customer_id", "created_time"))
    return [F.col("created_time"), F.unhex(F.sha2(key_json, 256)).alias("digest")]


def as_log_rows(
    df: DataFrame, write_time: Column, *, deleted: bool = False
) -> DataFrame:
    """Add audit and partition columns. Requires a valid `created_time` in every row."""
    audit_cols = {
        "api_invocation_time": write_time.cast("bigint"),
        "write_time": write_time.cast("bigint"),
        "is_deleted": F.lit(deleted),
    }
    return df.withColumns(audit_cols | derive_partition_columns("created_time"))


def as_unchecked_log_rows(df: DataFrame, write_time: Column) -> DataFrame:
    """Apply `as_log_rows`, setting partition columns to null where the event time is invalid."""
    is_valid = parse_event_time("created_time").isNotNull()
    return (
        as_log_rows(df, write_time)
        .withColumn("_event_time", F.when(is_valid, F.col("created_time")))
        .withColumns(derive_partition_columns("_event_time"))
        .drop("_event_time")
    )


def as_new_records(
    df: DataFrame, millis: Column, *, deleted: bool = False
) -> DataFrame:
    """Build log rows with event time and write time set to the given epoch milliseconds.

    When a customer's rows share a timestamp, the higher `line_id` is the newer. Rows read from
    files are ordered by landing time, file name, then position in the file.
    """
    if "line_id" not in df.columns and "file_part" in df.columns:
        df = _with_line_id(df)
    record_id = (
        F.col("line_id") if "line_id" in df.columns else F.monotonically_increasing_id()
    )
    records = df.withColumns(
        {
            "record_id": record_id,
            "created_time": format_event_time(from_epoch_millis(millis)),
        }
    )
    return as_log_rows(records, millis, deleted=deleted).drop("line_id")


def with_normalised_event_times(records: DataFrame) -> DataFrame:
    """Normalise event times to fixed-width formats whose lexicographic order is chronological."""
    event_ts = F.col("moment")
    return (
        records.select("record_id", "created_time")
        .distinct()
        .withColumn("moment", parse_event_time("created_time"))
        .select(
            "record_id",
            event_ts.isNotNull().alias("is_valid"),
            format_event_time(event_ts).alias("iso_millis"),
            format_event_time(event_ts, digits=6).alias("iso_micros"),
            epoch_millis(event_ts).alias("epoch_millis"),
            F.when(
                event_ts.isNotNull(), partition_path_from_event_time("created_time")
            ).alias("folder"),
        )
    )


def _with_line_id(df: DataFrame) -> DataFrame:
    """Add a `line_id` that doesn't depend on the order in which Spark scans the files.

    There is only one file part per input split, few enough to rank globally and broadcast.
    """
    rank = F.row_number().over(Window.orderBy(*LANDING_ORDER)).cast("bigint")
    splits = (
        df.select(*LANDING_ORDER).distinct().select("file_part", rank.alias("part_no"))
    )
    return (
        df.withColumn("line_id", F.monotonically_increasing_id() % _ROWS_PER_TASK)
        .join(F.broadcast(splits), "file_part")
        .withColumn("line_id", F.col("part_no") * _ROWS_PER_TASK + F.col("line_id"))
        .drop("file_part", "part_no")
    )


def _feature_type(data_type: DataType) -> str | None:
    names = (
        name
        for base_type, name in _FEATURE_TYPES.items()
        if isinstance(data_type, base_type)
    )
    return next(names, None)
