"""An index of each customer's latest log record, so lookups can avoid a full log scan."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwood.operators.snapshot import get_latest_records
from ledgerwood.schema import FOLDER_COLUMNS, WRITE_ORDER
from ledgerwood.sources.feature_log import FeatureLog, LogPosition
from ledgerwood.sources.keyed_table import KeyedTable
from ledgerwood.sources.online_table import prefilter_by_requested_ids
from ledgerwood.storage.location import Path


class LogIndex:
    """A table updated incrementally from a log's new appends. Tombstones are retained."""

    def __init__(self, spark: SparkSession, path: Path):
        self._table = KeyedTable(spark, path, key=["customer_id"], order=WRITE_ORDER)

    def records_for(self, requests: DataFrame, log: FeatureLog) -> DataFrame:
        """Refresh the index and return a superset of the requested customers' latest records."""
        self.catch_up(log)
        return prefilter_by_requested_ids(requests, self._table.read())

    def catch_up(self, log: FeatureLog) -> None:
        """Apply new appends, or rebuild the index if the log changed in any other way."""
        checkpoint = self._table.last_notes()
        position = log.position()
        if checkpoint == position._asdict():
            return
        appended_df = (
            log.appended_since(LogPosition(**checkpoint), position)
            if checkpoint
            else None
        )
        if appended_df is None:
            self._table.replace(
                _get_latest_records(log.read()), lambda _: position._asdict()
            )
        else:
            self._table.apply_changes(
                _get_latest_records(appended_df), lambda _: position._asdict()
            )


def _get_latest_records(records: DataFrame) -> DataFrame:
    return get_latest_records(records.drop(*FOLDER_COLUMNS))
