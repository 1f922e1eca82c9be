"""Spark session setup and configuration. Jobs can also run in a caller-provided session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression is slow for tables this wide.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Log rows are about 25x larger in memory than on disk, so sorting a default split would spill.
_SMALL_SPLIT_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
}
_DEFAULT_CONFIG = {"spark.sql.session.timeZone": "UTC", **_SMALL_SPLIT_CONFIG}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class TuningSetting:
    """An integer setting that tunes how work is distributed without affecting results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: a key or group with more rows than this is split across several tasks.
HOT_KEY_ROWS = TuningSetting("spark.ledgerwood.hotKeyRows", 100_000)
# Maximum size of a broadcast key filter in 64-bit words. A filter uses at most one word per key
# and stays effective at up to ten keys per word.
KEY_FILTER_WORDS = TuningSetting("spark.ledgerwood.keyFilterWords", 1 << 22)
# Maximum on-disk bytes sorted per task: about a million log rows.
SORT_BYTES = TuningSetting("spark.ledgerwood.sortBytes", 16 << 20)


def build_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _filter_unset_settings(spark, _DEFAULT_CONFIG).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_splits(spark: SparkSession) -> AbstractContextManager:
    """Temporarily use small input splits for compute-heavy work, unless sizes are already set."""
    return overridden(spark, _filter_unset_settings(spark, _SMALL_SPLIT_CONFIG))


def limit_sort_partition_size(
    spark: SparkSession, stored_bytes: int, *, growing: bool = False
) -> None:
    """Limit input and shuffle partitions to `SORT_BYTES` of stored data each.

    Spark sizes tasks at execution time, so the lower split size and higher shuffle partition count
    persist in the session. Stricter settings are preserved, and small tables trigger no change.
    """
    max_bytes = SORT_BYTES.of(spark)
    if stored_bytes <= max_bytes and not growing:
        return
    settings = {}
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > max_bytes:
        settings = _filter_unset_settings(spark, _SMALL_SPLIT_CONFIG) | {
            "spark.sql.files.maxPartitionBytes": max_bytes
        }
    if (num_partitions := ceil(stored_bytes / max_bytes)) > int(
        spark.conf.get(_SHUFFLE_PARTITIONS)
    ):
        settings[_SHUFFLE_PARTITIONS] = num_partitions
    for key, value in settings.items():
        spark.conf.set(key, value)


def run_concurrently[Result](
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap each action separately so it gets its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
