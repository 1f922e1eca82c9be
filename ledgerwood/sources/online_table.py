"""Online feature store holding the latest record for each customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwood.schema import RECORD_COLUMNS
from ledgerwood.sources.keyed_table import KeyedTable
from ledgerwood.storage.location import Path

# Record origins. Ties on write time go to the origin that sorts last.
FROM_LOG = "log"
FROM_STAGING = "staged"
# Maximum number of IDs to push down as a Parquet filter.
_MAX_PUSHDOWN_IDS = 1000


class OnlineTable:
    """Table of the latest record per customer.

    Tombstones are retained so that an older, late-arriving record cannot restore a deleted
    customer.
    """

    def __init__(self, spark: SparkSession, path: Path):
        self._table = KeyedTable(
            spark,
            path,
            key=["customer_id"],
            order=["write_time", "origin", "record_id"],
        )

    def upsert(self, records: DataFrame, origin: str = FROM_LOG) -> None:
        """Upsert log records atomically and idempotently."""
        self._table.upsert(
            records.select(
                "customer_id",
                F.lit(origin).alias("origin"),
                "is_deleted",
                *RECORD_COLUMNS
            )
        )

    def read(self) -> DataFrame:
        """Return one row per customer, including tombstones."""
        return self._table.read()

    def live(self) -> DataFrame:
        """Return one row per customer, excluding deleted customers."""
        return self.read().filter(~F.col("is_deleted")).drop("is_deleted")

    def live_for(self, requests: DataFrame) -> DataFrame:
        """Return non-deleted rows for the requested customers. May include other customers."""
        return prefilter_by_requested_ids(requests, self.live())


def prefilter_by_requested_ids(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Filter records to the requested customers, or return them all if there are too many IDs.

    When files are sorted by customer, predicate pushdown reads only the matching pages.
    """
    ids = requests.select("customer_id").dropna().take(_MAX_PUSHDOWN_IDS + 1)
    if len(ids) > _MAX_PUSHDOWN_IDS:
        return records
    return records.filter(F.col("customer_id").isin([row.customer_id for row in ids]))
