"""Corpus pipeline: toxicity filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `labels` and
`benchmark` tables, and processes all rows of `docs`. Every stage except the last preserves its
input columns, regardless of their names. Null text is treated as empty, null ids and sources are
allowed, and empty input produces empty output.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from ledgerwood.llm.decontamination import drop_contaminated
from ledgerwood.llm.execution import stored
from ledgerwood.llm.minhash_dedup import drop_near_duplicates
from ledgerwood.llm.mixing import mix
from ledgerwood.llm.queries import SOURCE_WEIGHTS, token_checksums, training_labels
from ledgerwood.llm.toxicity import drop_toxic, fit_from_labels
from ledgerwood.session import build_session
from ledgerwood.storage.location import Path
from ledgerwood.storage.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents and drop toxic ones. No-op without labels."""
    return drop_toxic(docs, fit_from_labels(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Identical rows are reduced to one. Documents with no words are retained.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights, dropping empty documents."""
    return mix(docs, SOURCE_WEIGHTS)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: Path | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token shards; return their locations and checksums.

    Without `token_folder`, shards go to a temporary directory that lasts until the application ends.
    """
    return token_checksums(docs, token_folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
    ("token_shards", write_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, token_folder: Path | None = None
) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_kwargs = {"token_folder": token_folder} if stage is write_tokens else {}
        docs = stored(stage(spark, docs, sf_dir, **stage_kwargs))
    return docs


def main() -> None:
    """Run the pipeline from the command line and print document and token counts as JSON."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token shards"
    )
    args = parser.parse_args()
    checksums_df = run(build_session("corpus pipeline"), args.data, args.output)
    totals_df = checksums_df.selectExpr(
        "count(*) AS documents", "zeroifnull(sum(n_tokens)) AS tokens"
    )
    print(json.dumps(totals_df.first().asDict()))


if __name__ == "__main__":
    main()
