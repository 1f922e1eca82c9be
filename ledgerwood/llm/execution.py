"""How the operators store intermediate tables and run numpy over Arrow batches."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwood.session import overridden
from ledgerwood.storage.scratch import materialize, materialized
from ledgerwood.storage.shipping import ship_library

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

# Once a table is written, the shuffles that led to it are never read again.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them back, so that they outlive any executor."""
    with overridden(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """`stored` for a large table that is needed only inside a block."""
    with ExitStack() as stack:
        with overridden(rows.sparkSession, _MATERIALIZE_CONF):
            table = stack.enter_context(materialized(rows))
        yield table


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library, and keep Arrow batches small unless the session sets their size."""
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def map_batches(
    rows: DataFrame,
    work: Callable[..., Iterator[Columns]],
    schema: str,
    *arguments: Any
) -> DataFrame:
    """Run `work(batches, *arguments)` on each partition. It yields the columns of `schema`."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for columns in work((batch for batch in batches if len(batch)), *arguments):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    run.__name__ = work.__name__.lstrip("_")
    return rows.mapInArrow(run, schema)
