"""Column expressions for parsing and building model and artifact URIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_VERSION_URI_PATTERN = r"\A(models:/[^/@]+/)([0-9]+)\z"
_ALIAS_URI_PATTERN = r"\Amodels:/[^/@]+@[^/@]+\z"
_RUN_URI_PATTERN = r"\Aruns:/[^/@]+/model\z"
_ARTIFACT_URI_PATTERN = r"(?s)\A[A-Za-z][A-Za-z0-9+.-]*://([^/]+)/+(.*)\z"


def classify_model_uri(uri: Column) -> Column:
    """Classify a model URI as 'version', 'alias', 'run' or 'invalid'."""
    return (
        F.when(uri.rlike(_VERSION_URI_PATTERN), "version")
        .when(uri.rlike(_ALIAS_URI_PATTERN), "alias")
        .when(uri.rlike(_RUN_URI_PATTERN), "run")
        .otherwise("invalid")
    )


def normalize_model_uri(uri: Column) -> Column:
    """Normalize a model URI to the format used by `build_model_uris`; null if invalid."""
    version = (
        F.regexp_extract(uri, _VERSION_URI_PATTERN, 2).try_cast("bigint").cast("string")
    )
    return F.when(
        uri.rlike(_VERSION_URI_PATTERN),
        F.concat(F.regexp_extract(uri, _VERSION_URI_PATTERN, 1), version),
    ).when(uri.rlike(_ALIAS_URI_PATTERN) | uri.rlike(_RUN_URI_PATTERN), uri)


def build_model_uris() -> Column:
    """Build an array of all URIs for a registry row: version, training run and each alias."""
    return F.expr("""concat(
            array(
                concat('models:/', model_name, '/', string(model_version)),
                concat('runs:/', training_run_id, '/model')),
            transform(aliases, alias -> concat('models:/', model_name, '@', alias)))""")


def split_artifact_uri(uri: Column) -> tuple[Column, Column]:
    """Split scheme://host/path into host and path without leading slashes; nulls if invalid."""
    is_valid = uri.rlike(_ARTIFACT_URI_PATTERN)
    return (
        F.when(is_valid, F.regexp_extract(uri, _ARTIFACT_URI_PATTERN, 1)),
        F.when(is_valid, F.regexp_extract(uri, _ARTIFACT_URI_PATTERN, 2)),
    )
