"""Detect benchmark contamination with a prefix-filtered set join, using only DataFrame functions.

Each window of a benchmark item is a set of shingles with their offsets. A document span matches a
window if enough shingles appear at the same offsets. Any match must include one of the window's
rarest shingles (its prefix), so only those are used as join keys. This avoids a join explosion on
phrases that are common to many items and documents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwood.functions.names import ascii_lower
from ledgerwood.llm.documents import (
    document_key_columns,
    merge_spans,
    sanitize_text,
    with_join_keys,
)
from ledgerwood.llm.execution import stored
from ledgerwood.operators.skew import salted_join
from ledgerwood.session import TuningSetting

# A word is a run of digits, a-z and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Memory limit for broadcasting the benchmark shingles. Above it, a shuffle join is used.
BROADCAST_BYTES = TuningSetting("spark.ledgerwood.llm.broadcastBytes", 64 << 20)
_BYTES_PER_ENTRY = 64


def detect_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
    containment: float = 1.0,
) -> DataFrame:
    """Report which windows of `benchmark_df` (item_id, text) occur in each input row.

    A window is `window_words` consecutive words of an item, or all words of a shorter item, with
    ASCII letters lowercased. It matches when at least a `containment` fraction of its shingles
    appear at the expected offsets; 1.0 requires a word-for-word match. The result has doc_id,
    text_hash, n_words, n_hit (number of words covered by matches), `spans` (those words as
    zero-based, half-open ranges) and sorted `item_ids`.

    Null or empty text has no words, so such an item has no windows. Duplicate rows and ids each get
    their own output row. An item with a null id counts towards hits but is omitted from `item_ids`.
    Other columns are ignored, and an empty benchmark produces no hits.
    """
    if not (0 < shingle_words <= window_words and 0 < containment <= 1):
        raise ValueError(
            "a shingle must fit a window, and containment must lie in (0, 1]"
        )
    item_windows_df = stored(_build_benchmark_windows(benchmark_df, window_words))
    windows_df = stored(
        _build_shingle_sets(item_windows_df, shingle_words, containment)
    )
    postings_df = stored(_build_postings(docs_df, windows_df))
    matches_df = stored(
        _find_occurrences(
            postings_df.filter("shingle IS NOT NULL"), windows_df, window_words
        )
    )

    hit_spans_df = (
        merge_spans(matches_df, ["row"])
        .groupBy("row")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )
    hit_items_df = (
        salted_join(
            matches_df.select("row", "window").distinct(),
            item_windows_df,
            "inner",
            "window",
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        postings_df.filter("opens_row")
        .join(hit_spans_df, "row", "left")
        .join(hit_items_df, "row", "left")
        .select(
            "doc_id",
            "text_hash",
            F.col("n_words").cast("long"),
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Drop the rows flagged by `detect_contamination`, preserving all input columns."""
    report_df = detect_contamination(docs_df, benchmark_df, **options)
    contaminated_df = stored(
        report_df.filter("n_hit > 0").select("doc_id", "text_hash").distinct()
    )
    docs_df, contaminated_df, join_keys = with_join_keys(docs_df, contaminated_df)
    return docs_df.join(contaminated_df, join_keys, "left_anti").drop(*join_keys)


def _words() -> Column:
    return F.regexp_extract_all(ascii_lower(sanitize_text()), F.lit(WORD), 0)


def _ngram_at(place: Column, length: Column | int) -> Column:
    return F.concat_ws(" ", F.slice("words", place + 1, length))


def _ngram_positions(length: Column | int) -> Column:
    """Return the n-gram start positions. A text shorter than `length` still gets position 0."""
    return F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))


def _build_benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    return (
        benchmark_df.select("item_id", _words().alias("words"))
        .withColumn("place", F.explode(_ngram_positions(window_words)))
        .select("item_id", _ngram_at(F.col("place"), window_words).alias("window"))
        .filter("window != ''")
        .distinct()
    )


def _build_shingle_sets(
    item_windows_df: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Return each distinct window with its ordered shingles and the number required for a match."""
    width = F.least(F.size("words"), F.lit(shingle_words))
    min_overlap = F.greatest(
        F.ceil(F.round(F.size("shingles") * containment, 9)), F.lit(1)
    )
    return (
        item_windows_df.select("window")
        .distinct()
        .withColumn("words", F.split("window", " "))
        .select(
            "window",
            F.size("words").alias("length"),
            width.alias("width"),
            F.transform(
                _ngram_positions(width), lambda place: _ngram_at(place, width)
            ).alias("shingles"),
        )
        .withColumn("needed", min_overlap)
    )


def _build_postings(docs_df: DataFrame, windows: DataFrame) -> DataFrame:
    """Find all benchmark shingle positions in one corpus scan, keeping a marker row per document."""
    shingles_df = stored(
        windows.select(F.explode("shingles").alias("shingle"), "width").distinct()
    )
    size_expr = F.sum(F.octet_length("shingle") + _BYTES_PER_ENTRY)
    widths, estimated_bytes = shingles_df.agg(
        F.collect_set("width"), F.zeroifnull(size_expr)
    ).first()
    widths = sorted(widths) or [1]
    ngrams_df = (
        docs_df.select(
            F.monotonically_increasing_id().alias("row"),
            *document_key_columns(),
            _words().alias("words")
        )
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("place", F.explode(_ngram_positions(F.col("width"))))
        .select(
            "row",
            "doc_id",
            "text_hash",
            "place",
            F.size("words").alias("n_words"),
            ((F.col("place") == 0) & (F.col("width") == widths[0])).alias("opens_row"),
            _ngram_at(F.col("place"), F.col("width")).alias("phrase"),
        )
    )
    lookup_df = shingles_df.select("shingle", F.col("shingle").alias("phrase"))
    if estimated_bytes <= BROADCAST_BYTES.of(docs_df.sparkSession):
        joined_df = ngrams_df.join(F.broadcast(lookup_df), "phrase", "left")
    else:
        joined_df = salted_join(ngrams_df, lookup_df, "left", "phrase")
    return joined_df.filter("opens_row OR shingle IS NOT NULL").drop("phrase")


def _select_prefix_shingles(windows: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Select enough of each window's rarest shingles in the corpus that any match includes one."""
    frequencies_df = stored(postings_df.groupBy("shingle").count())
    window_spec = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    exploded_df = windows.select(
        "*", F.posexplode("shingles").alias("offset", "shingle")
    )
    return (
        exploded_df.join(frequencies_df, "shingle", "left")
        .withColumn("rank", F.row_number().over(window_spec))
        .filter(F.col("rank") <= F.size("shingles") - F.col("needed") + 1)
        .filter("count > 0")
        .select("shingle", "offset", "window", "length", "shingles", "needed")
    )


def _find_occurrences(
    postings_df: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Join on prefix shingles, filter by length and position, and verify each candidate's overlap."""
    window_spec = (
        Window.partitionBy("row")
        .orderBy("place")
        .rangeBetween(-window_words, window_words)
    )
    nearby_shingles = (
        F.collect_list(F.struct("place", "shingle")).over(window_spec).alias("nearby")
    )
    probes_df = stored(
        postings_df.select("row", "n_words", "place", "shingle", nearby_shingles)
    )
    start = F.col("place") - F.col("offset")
    expected_shingles = F.transform(
        "shingles",
        lambda shingle, offset: F.struct(
            (start + offset).alias("place"), shingle.alias("shingle")
        ),
    )
    is_long_enough = (F.col("n_words") >= F.col("length")) & (
        F.size("nearby") >= F.col("needed")
    )
    is_in_bounds = start.between(0, F.col("n_words") - F.col("length"))
    has_min_overlap = F.size(F.array_intersect(expected_shingles, "nearby")) >= F.col(
        "needed"
    )
    return (
        salted_join(
            probes_df,
            stored(_select_prefix_shingles(windows, postings_df)),
            "inner",
            "shingle",
        )
        .filter(is_long_enough & is_in_bounds & has_min_overlap)
        .select(
            "row",
            "window",
            start.alias("start"),
            (start + F.col("length")).alias("end"),
        )
    )
