"""Bloom filtering that drops rows with non-matching keys at the scan, before any sort or shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwood.session import KEY_FILTER_WORDS
from ledgerwood.storage.tables import estimate_size_bytes

# Each key sets four bits in its word. Shifts use only the lowest six bits of the shift amount.
_MARKS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {offset})))" for offset in (40, 46, 52, 58)
)
# At this many keys per word, the false positive rate is about 70%.
_USELESS_LOAD = 40
# Skip counting keys below this size in bytes, since the filter is cheap to build anyway.
_WORTH_COUNTING = 64 << 20


class KeyFilter:
    """A blocked Bloom filter over a DataFrame's keys, stored as a table of 64-bit words.

    It has at most `KEY_FILTER_WORDS` rows of two integers, regardless of key count or length, so it
    can always be broadcast. The false positive rate grows with the number of keys, and the filter
    is skipped when nearly every row would pass.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str] = ("customer_id",)):
        self._key = tuple(key)
        word_count = KEY_FILTER_WORDS.of(rows.sparkSession)
        self._is_full = _exceeds_key_count(
            rows.select(*self._key), _USELESS_LOAD * word_count
        )
        self._word = f"pmod(_hash, {word_count})"
        self._words = (
            self._hashed(rows)
            .groupBy(F.expr(f"{self._word} AS _word"))
            .agg(F.expr(f"bit_or({_MARKS}) AS _bits"))
        )

    def maybe_in(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return df if self._is_full else self._probe(df, "left_semi")

    def surely_not_in(self, df: DataFrame) -> DataFrame:
        """Return the rows that `maybe_in` excludes."""
        return df.limit(0) if self._is_full else self._probe(df, "left_anti")

    def _hashed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_hash", F.xxhash64(*self._key))

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = F.expr(f"_word = {self._word} AND (_bits | {_MARKS}) = _bits")
        return (
            self._hashed(df)
            .join(F.broadcast(self._words), join_condition, how)
            .drop("_hash")
        )


def _exceeds_key_count(keys: DataFrame, threshold: int) -> bool:
    if estimate_size_bytes(keys) < _WORTH_COUNTING:
        return False
    return keys.agg(F.approx_count_distinct(F.xxhash64("*"))).first()[0] > threshold
