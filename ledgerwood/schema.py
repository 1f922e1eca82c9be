"""Schema of the customer feature group: raw columns, declared features and feature log layout."""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerwood.functions.names import one_hot_name

# The columns of a raw customer file, in file order.
RAW_COLUMNS = (
    "customer_id",
    "age",
    "gender",
    "annual_income",
    "spending_score",
    "region",
    "marital_status",
    "num_of_children",
    "employment_status",
    "credit_score",
    "online_shopping_frequency",
    "target",
)
NUMBER_COLUMNS = (
    "age",
    "annual_income",
    "spending_score",
    "num_of_children",
    "credit_score",
)
ID_FILE_COLUMNS = ("customer_id",)
# Source file metadata. Sorting by these columns puts rows in arrival order.
LANDING_ORDER = ("landed_millis", "file_name", "file_part")

# The labels that have a one-hot column in the feature group. Other labels encode as all zeros.
DECLARED_LABELS = {
    "gender": ("Male",),
    "region": ("North", "East", "West"),
    "marital_status": ("Widowed", "Single", "Married"),
    "employment_status": ("Unemployed", "Student", "Employed"),
    "online_shopping_frequency": tuple(
        str(frequency) for frequency in range(20) if frequency != 8
    ),
}
CATEGORICAL_COLUMNS = tuple(DECLARED_LABELS)
ONE_HOT_COLUMNS = tuple(
    one_hot_name(column, label)
    for column, labels in DECLARED_LABELS.items()
    for label in labels
)
FEATURES = NUMBER_COLUMNS + ONE_HOT_COLUMNS

MISSING_TEXT = "N/A"
CLASSES = ("0", "1")

# Customer state. Records that match on these columns represent the same state.
STATE_COLUMNS = (*FEATURES, "target")
# Columns returned by a customer lookup.
RECORD_COLUMNS = ("record_id", *STATE_COLUMNS, "created_time", "write_time")
# Columns of an unloaded training or scoring set.
UNLOAD_COLUMNS = ("customer_id", *RECORD_COLUMNS, "api_invocation_time")

# Sort key that orders a customer's records from oldest to newest.
WRITE_ORDER = ("write_time", "record_id")
# Deduplication key. A record_id only needs to be unique within its append.
RECORD_KEY = ("customer_id", *WRITE_ORDER)

AUDIT_COLUMNS = ("api_invocation_time", "write_time", "is_deleted")
FOLDER_COLUMNS = ("folder_year", "folder_month", "folder_day", "folder_hour")
# Delivery metadata of a staged record, separate from its payload.
ENVELOPE_COLUMNS = ("record_id", "received_at")

# The feature definitions that incoming records are validated against.
FEATURE_DEFINITIONS = {
    "customer_id": "String",
    **dict.fromkeys(FEATURES, "Integral"),
    "target": "String",
    "created_time": "String",
}
FEATURE_ROLES = {"customer_id": "record_identifier", "created_time": "event_time"}

NON_FEATURE_COLUMNS = frozenset(
    (
        "customer_id",
        "target",
        "created_time",
        "cutoff",
        "run_id",
        "row_num",
        "split",
        "origin",
    )
    + ("year", "month", "day", "hour")
    + AUDIT_COLUMNS
    + FOLDER_COLUMNS
    + ENVELOPE_COLUMNS
)

LOG_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("customer_id", StringType()),
        *(StructField(feature, IntegerType()) for feature in FEATURES),
        StructField("target", StringType()),
        StructField("created_time", StringType()),
        StructField("api_invocation_time", LongType()),
        StructField("write_time", LongType()),
        StructField("is_deleted", BooleanType()),
        *(StructField(column, StringType()) for column in FOLDER_COLUMNS),
    ]
)


def feature_types(schema: StructType) -> dict[str, str]:
    """Map each feature column to its type, excluding id, target and metadata columns."""
    return {
        field.name: field.dataType.simpleString()
        for field in schema
        if field.name.lower() not in NON_FEATURE_COLUMNS
    }
