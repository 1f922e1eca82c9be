"""Store a tokenized corpus as Parquet shards of compressed wavelet matrices.

Each shard is a single-row Parquet file containing the matrix and its documents' IDs and lengths.
Spark commits the files, so failed or retried tasks leave no partial or duplicate shards. `index`
is written last and records the starting token position of each partition's shards.
"""

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwood.llm import arrays, wavelet
from ledgerwood.llm.documents import document_key_columns, sanitize_text
from ledgerwood.llm.execution import Batches, Columns, map_batches
from ledgerwood.llm.text_encoder import read_tokenizer, worker_encoder
from ledgerwood.storage.location import Location, Path

_SHARD_SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, matrix binary"
_CHUNK_BYTES = 2 << 20


class TokenStore:
    """Sharded storage for a corpus's token IDs, sorted by doc_id. Positions are zero-based."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = Location(spark, folder)

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: Path,
        tokenizer_file: str | os.PathLike | None = None,
        end_id: int = 0,
        shard_tokens: int = 1 << 21,
    ) -> "TokenStore":
        """Tokenize each text in full, append `end_id`, and write the shards to a new folder.

        A shard is flushed once it reaches `shard_tokens` tokens; documents never span shards. Null
        or empty text encodes to just `end_id`. All rows are written, including duplicates. Rows
        with the same doc_id are ordered by text hash, and null IDs sort last. Other columns are
        ignored, and empty input produces an empty store.
        """
        store = cls(docs.sparkSession, folder)
        definition = store.spark.sparkContext.broadcast(
            read_tokenizer(tokenizer_file).to_str()
        )
        sort_keys = (F.asc_nulls_last("doc_id"), "text_hash")
        sorted_docs = (
            docs.select(*document_key_columns(), "text")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(
                F.spark_partition_id().alias("part"),
                "doc_id",
                sanitize_text().alias("text"),
            )
        )
        shards = map_batches(
            sorted_docs, _build_shards, _SHARD_SCHEMA, definition, end_id, shard_tokens
        )
        writer = shards.write.options(maxRecordsPerFile=1, compression="none")
        writer.parquet((store.folder / "shards").uri)

        # The global window sees only one row per partition, regardless of the document count.
        partition_sizes = (
            store._files().groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
        partition_sizes.select("part", start.alias("part_start")).write.parquet(
            (store.folder / "index").uri
        )
        return store

    def documents(self) -> DataFrame:
        """Return doc_id, start, n_tokens and `ids` (little-endian uint32) for each document."""
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(self._shards(), _read_documents, schema)

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return `token` and `occurrences` for each given token ID, using only rank queries."""
        schema = "token long, occurrences long"
        shard_counts = map_batches(
            self._shards(), _count_tokens, schema, sorted(set(tokens))
        )
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def locate(self, token: int) -> DataFrame:
        """Return the position, doc_id and in-document `offset` of each occurrence of a token."""
        schema = "position long, doc_id long, offset long"
        return map_batches(self._shards(), _locate_token, schema, token)

    def read(self, start: int, end: int) -> DataFrame:
        """Return `position` and `token` for [start, end), decompressing only the needed blocks."""
        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        schema = "position long, token long"
        return map_batches(
            self._shards().filter(overlaps), _read_range, schema, start, end
        )

    def _files(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(
            (self.folder / "shards").uri
        )

    def _shards(self) -> DataFrame:
        index = self.spark.read.parquet((self.folder / "index").uri)
        indexed_shards = self._files().join(F.broadcast(index), "part")
        return indexed_shards.withColumn("start", F.col("part_start") + F.col("offset"))


def _encode_batches(
    batches: Batches, definition: Broadcast
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    with worker_encoder(definition.value) as encoder:
        for batch in batches:
            yield batch, *encoder.encode(batch["text"])


def _build_shards(
    batches: Batches, definition: Broadcast, end_id: int, shard_tokens: int
) -> Iterator[Columns]:
    sub_batches = arrays.split_batches(batches, "text", min(_CHUNK_BYTES, shard_tokens))
    chunks = _encode_batches(sub_batches, definition)
    offset = 0
    while True:
        doc_ids = []
        token_ids = []
        lengths = []
        n_tokens = 0
        for chunk, chunk_token_ids, doc_offsets in chunks:
            doc_ids += chunk["doc_id"].to_pylist()
            token_ids.append(np.insert(chunk_token_ids, doc_offsets[1:], end_id))
            lengths.append(np.diff(doc_offsets) + 1)
            if (n_tokens := n_tokens + len(token_ids[-1])) >= shard_tokens:
                break
        if not n_tokens:
            return
        yield {
            "part": chunk["part"][:1],
            "offset": [offset],
            "n_tokens": [n_tokens],
            "doc_ids": [doc_ids],
            "lengths": [np.concatenate(lengths)],
            "matrix": [wavelet.pack(np.concatenate(token_ids))],
        }
        offset += n_tokens


def _deserialize_shards(
    batches: Batches,
) -> Iterator[tuple[int, pa.Array, np.ndarray, wavelet.WaveletMatrix]]:
    """Yield each shard's start position, document IDs, document offsets and wavelet matrix."""
    for batch in batches:
        columns = (batch[name] for name in ("start", "doc_ids", "lengths", "matrix"))
        for start, doc_ids, lengths, matrix in zip(*columns, strict=True):
            doc_offsets = arrays.lengths_to_offsets(lengths.values.to_numpy())
            yield start.as_py(), doc_ids.values, doc_offsets, wavelet.WaveletMatrix(
                matrix.as_py()
            )


def _read_documents(batches: Batches) -> Iterator[Columns]:
    for start, doc_ids, doc_offsets, matrix in _deserialize_shards(batches):
        yield {
            "doc_id": doc_ids,
            "start": start + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids": arrays.to_binary_array(matrix.decode(), doc_offsets),
        }


def _count_tokens(batches: Batches, tokens: Sequence[int]) -> Iterator[Columns]:
    for *_, matrix in _deserialize_shards(batches):
        yield {
            "token": tokens,
            "occurrences": [matrix.count(token) for token in tokens],
        }


def _locate_token(batches: Batches, token: int) -> Iterator[Columns]:
    for start, doc_ids, doc_offsets, matrix in _deserialize_shards(batches):
        positions = matrix.locate(token)
        doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
        token_offsets = positions - doc_offsets[doc_indices]
        yield {
            "position": start + positions,
            "doc_id": doc_ids.take(doc_indices),
            "offset": token_offsets,
        }


def _read_range(batches: Batches, first: int, end: int) -> Iterator[Columns]:
    for start, _, _, matrix in _deserialize_shards(batches):
        positions = np.arange(max(first - start, 0), min(end - start, len(matrix)))
        yield {"position": start + positions, "token": matrix.access(positions)}
