"""Hot key detection and salted joins for skewed keys, such as a shared account."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwood.functions.names import quoted
from ledgerwood.session import HOT_KEY_ROWS
from ledgerwood.storage.tables import estimate_size_bytes

# Only the most frequent keys are salted. Any key beyond this limit has under 0.1% of the rows and
# is processed normally.
_MAX_HOT_KEYS = 1000
_MAX_SLICES = 4096
# Expected number of sampled rows for a key exactly at the hot key threshold.
_HOT_KEY_SAMPLE_HITS = 200


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key column and the number of salt buckets each one needs."""

    key: str
    slices: dict[str, int]

    @classmethod
    def of(cls, df: DataFrame, key: str = "customer_id") -> "HotKeys":
        """Detect hot keys by sampling the key column.

        The estimate affects only the execution strategy for a key, never the result. The scan is
        skipped if the table's size in bytes is below the hot key row threshold.
        """
        threshold = HOT_KEY_ROWS.of(df.sparkSession)
        if estimate_size_bytes(df) < threshold:
            return cls(key, {})
        sample_rate = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
        top_keys = (
            df.select(key)
            .dropna()
            .sample(sample_rate, seed=0)
            .groupBy(key)
            .agg((F.count("*") / (sample_rate * threshold)).alias("load"))
            .filter("load > 1")
            .orderBy(F.desc("load"))
            .take(_MAX_HOT_KEYS)
        )
        return cls(
            key, {value: min(ceil(load), _MAX_SLICES) for value, load in top_keys}
        )

    def __bool__(self) -> bool:
        return bool(self.slices)

    def holds_row(self) -> Column:
        """Return a predicate that matches rows with a hot key. It is false for null keys."""
        return F.col(self.key).isNotNull() & F.col(self.key).isin(list(self.slices))


def salted_join(
    df: DataFrame, lookup: DataFrame, how: str, key: str = "customer_id"
) -> DataFrame:
    """Perform a salted 'inner' or 'left' join with a lookup table that has few rows per key.

    Hot keys are salted with a hash of the row's values and source partition id. This also spreads
    identical rows and is deterministic across task retries. Null keys count as empty strings
    during hot key detection. They never match, so they can take any salt.
    """
    hot_keys = HotKeys.of(df.fillna("", key), key)
    if not hot_keys:
        return df.join(lookup, key, how)
    bucket_counts = F.map_from_arrays(
        F.lit([*hot_keys.slices]), F.lit([*hot_keys.slices.values()])
    )
    num_buckets = F.when(hot_keys.holds_row(), bucket_counts[F.col(key)]).otherwise(1)
    hash_cols = (
        quoted(name)
        for name, dtype in df.dtypes
        if not re.search("map<|variant", dtype)
    )
    row_hash = F.hash(F.spark_partition_id(), *hash_cols)
    salt = F.when(F.col(key).isNull(), row_hash).otherwise(
        F.pmod(row_hash, num_buckets)
    )
    salted_df = df.withColumn("_slice", salt)
    replicated_df = lookup.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, "_slice"], how).drop("_slice")


def salted_join_on(
    df: DataFrame, lookup: DataFrame, how: str, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe `salted_join` on multiple key columns of any type."""
    join_key = F.to_json(F.array(*(F.col(column).cast("string") for column in keys)))
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return salted_join(df.withColumn("_key", join_key), keyed_lookup, how, "_key").drop(
        "_key"
    )
