"""Stratified splits and folds that have exact sizes and are deterministic across clusters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwood.functions.names import quoted
from ledgerwood.operators.impute import impute
from ledgerwood.operators.running import SUM, with_running_aggregate
from ledgerwood.operators.skew import salted_join
from ledgerwood.storage.tables import create_small_dataframe

SEED = 42
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Each class is ranked in 2^12 blocks of the hash range, which can run as separate tasks.
_BLOCK_BITS = 12
_MAX_BROADCAST_CLASSES = 1000


def with_split(df: DataFrame, test_percent: int = 20, seed: int = SEED) -> DataFrame:
    """Add `split`: 'test' for `test_percent` of each class, rounded down, and 'train' otherwise.

    The test rows are those with the lowest seeded hashes. Finding each class's cutoff takes two
    scans of id and target, so pass a materialized DataFrame. The full records are not shuffled.
    """
    if not 0 <= test_percent <= 100:
        raise ValueError("test_percent must lie between 0 and 100")
    hashed_df = _with_seeded_hash(df, seed)
    cutoffs_df = _find_test_cutoffs(hashed_df, test_percent)
    if (
        len(cutoff_rows := cutoffs_df.take(_MAX_BROADCAST_CLASSES + 1))
        <= _MAX_BROADCAST_CLASSES
    ):
        lookup_df = create_small_dataframe(
            df.sparkSession,
            cutoffs_df.schema,
            [row.asDict(True) for row in cutoff_rows],
        )
        joined_df = hashed_df.join(F.broadcast(lookup_df), "target", "left")
    else:
        joined_df = salted_join(hashed_df, cutoffs_df, "left", "target")
    split = F.when(_hash_sort_key() <= F.col("_last_test"), TEST).otherwise(TRAIN)
    return joined_df.select(*map(quoted, df.columns), split.alias("split"))


def with_fold(df: DataFrame, num_folds: int = 5, seed: int = SEED) -> DataFrame:
    """Add a 1-based `fold` column. Within a class, fold sizes differ by at most one row."""
    fold = ((F.col("_draw") - 1) % num_folds + 1).cast("int")
    return _with_class_rank(df, seed).withColumn("fold", fold).drop("_draw")


def _with_seeded_hash(df: DataFrame, seed: int) -> DataFrame:
    return impute(df, ["target"]).withColumn(
        "_lot", F.xxhash64(F.lit(seed), "customer_id")
    )


def _hash_sort_key() -> Column:
    return F.struct("_lot", "customer_id")


def _block() -> Column:
    return F.shiftright("_lot", 64 - _BLOCK_BITS)


def _find_test_cutoffs(hashed_df: DataFrame, test_percent: int) -> DataFrame:
    """Find each class's last test key, using block counts to rank only the block containing it."""
    keys_df = hashed_df.select(
        "target", _block().alias("block"), _hash_sort_key().alias("_last_test")
    )
    class_window = Window.partitionBy("target")
    scaled_test_size = F.sum("count").over(class_window) * test_percent
    preceding_count = F.sum("count").over(class_window.orderBy("block")) - F.col(
        "count"
    )
    cutoff_blocks_df = (
        keys_df.groupBy("target", "block")
        .count()
        .withColumn("rest", F.floor(scaled_test_size / 100) - preceding_count)
        .filter("rest BETWEEN 1 AND count")
    )
    row_number = F.row_number().over(
        Window.partitionBy("target", "block").orderBy("_last_test")
    )
    ranked_df = keys_df.join(cutoff_blocks_df, ["target", "block"]).withColumn(
        "place", row_number
    )
    return ranked_df.filter("place = rest").select("target", "_last_test")


def _with_class_rank(df: DataFrame, seed: int) -> DataFrame:
    """Rank the customers within each class by a seeded hash of their ids, starting at 1."""
    ranked_df = with_running_aggregate(
        _with_seeded_hash(df, seed),
        SUM,
        {"_draw": F.lit(1)},
        keys=["target"],
        order=["_lot", "customer_id"],
        block=_block(),
    )
    return ranked_df.drop("_lot")
