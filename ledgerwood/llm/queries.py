"""Queries that run the operators on a data directory's tables, one summary row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwood.llm import url_filter as urls
from ledgerwood.llm.chat_trees import build_trees, read_conversations
from ledgerwood.llm.decontamination import detect_contamination
from ledgerwood.llm.embedding_dedup import find_near_duplicate_vectors
from ledgerwood.llm.execution import stored
from ledgerwood.llm.minhash_dedup import find_near_duplicates
from ledgerwood.llm.mixing import plan_mix
from ledgerwood.llm.personal_data import find_personal_data, fit_span_model
from ledgerwood.llm.personal_data.patterns import KINDS
from ledgerwood.llm.substring_dedup import remove_duplicate_substrings
from ledgerwood.llm.token_store import TokenStore
from ledgerwood.llm.toxicity import fit_from_labels, score_toxicity
from ledgerwood.storage.location import Path
from ledgerwood.storage.scratch import create_scratch_folder
from ledgerwood.storage.tables import read_table

# Weights assigned round-robin to the sources, sorted by code point.
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, overlap with benchmark 10-grams, and matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", item_ids), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, read them back and return per-document checksums."""
    return token_checksums(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate an earlier 100-byte substring; hash the rest."""
    result = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return result.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled size, in words."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    exploded = plan.withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return exploded.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout's labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, fit_from_labels(docs, training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and allow/block decision.

    Word frequencies come from the page text. The URLs are unlabelled, so those containing a
    blocklisted word are used as the blocked class.
    """
    pages = read_table(spark, data_dir, "pages")
    word_counts = urls.count_words(pages.select(urls.strip_html().alias("text")))
    tokenized_urls = urls.tokenize_urls(pages, word_counts)
    model = urls.fit_naive_bayes(tokenized_urls, urls.has_word())
    return urls.classify_urls(tokenized_urls, model, URL_RULES).withColumn(
        "tokens", F.concat_ws(" ", "tokens")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's pattern matches, and list all PII spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", formatted)

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = read_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at a 0.98 cosine threshold, cluster and keep flag."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and keep flag, using five-word shingles."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels. The rest are held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_holdout())


def token_checksums(docs: DataFrame, output_dir: Path | None = None) -> DataFrame:
    """Write documents to a token store (a scratch folder by default) and return their checksums."""
    store = TokenStore.write(
        docs, output_dir or create_scratch_folder(docs.sparkSession) / "tokens"
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def chat_checksums(turns: DataFrame) -> DataFrame:
    """Round-trip conversations through prefix trees in a scratch folder and checksum each one."""
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    return read_conversations(stored(build_trees(turns))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _is_holdout() -> Column:
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return fold.eqNullSafe(0)
