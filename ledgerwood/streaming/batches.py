"""Write streaming micro-batches with `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerwood.storage.location import Location, Path


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    checkpoint: Path,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each micro-batch and its ID.

    Batch IDs are unique across streams and stable when a batch is replayed after a restart.
    With a `trigger_interval`, such as '1 minute', the query keeps running. Otherwise it processes
    all available data and stops.
    """
    stream_metadata = Location(stream.sparkSession, checkpoint) / "metadata"

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_handler(
            batch_df, f"{stream_metadata.read_json()['id']}-{batch_number:08d}"
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", str(checkpoint))
        .trigger(**trigger)
        .start()
    )
