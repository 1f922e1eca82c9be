import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ledgerwood.llm.text_encoder import TextEncoder, read_tokenizer
from ledgerwood.llm.token_store import TokenStore
from ledgerwood.llm.wavelet import WaveletMatrix, pack
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.support import sort_rows, collect_sorted

DOCS = [
    *((doc_id, random_text(doc_id, 60)) for doc_id in range(40, 0, -1)),
    (50, random_text(0, 40_000)),
]
DOCS += EDGE_CASE_DOCUMENTS
TEXT_FRAGMENTS = (
    " ",
    "\n",
    "\t",
    "\r",
    "\u00a0",
    "\u2003",
    "\x1c",
    "a",
    "it",
    "'s",
    "é",
    "7",
    ".",
    "😀",
)
TEXTS = (
    st.lists(st.sampled_from((*TEXT_FRAGMENTS, "<|endoftext|>", "<"))).map("".join)
    | st.text()
)


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer()


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TextEncoder(tokenizer.to_str())


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "store"
    return TokenStore.write(documents(spark, DOCS), store_dir, shard_tokens=1000)


@pytest.fixture(scope="module")
def read_back(store):
    return sorted(store.documents().collect(), key=lambda row: row.start)


def assert_matches_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == expected


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, max_size=5))
@example(texts=["\n\n", "a"])
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert_matches_tokenizer(encoder, tokenizer, texts)


@pytest.mark.parametrize("remembered_words", [1, 900])
def test_word_cache_eviction_does_not_change_token_ids(tokenizer, remembered_words):
    encoder = TextEncoder(tokenizer.to_str(), remembered_words)
    for seed in range(12):
        assert_matches_tokenizer(encoder, tokenizer, [random_text(seed, 300)])


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer = read_tokenizer(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    assert_matches_tokenizer(
        TextEncoder(tokenizer.to_str()), tokenizer, ["Two  Words", "", "é 😀"]
    )


@pytest.mark.parametrize("length", [0, 1, 1000, 65_536, 200_001])
@pytest.mark.parametrize("vocabulary", [1, 300, 70_000])
def test_wavelet_matrix_queries_match_uncompressed_array(length, vocabulary):
    ids = np.random.default_rng(length).zipf(1.2, length) % vocabulary
    matrix = WaveletMatrix(pack(ids))
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(length)[::-97]), ids[::-97])
    for token in (-1, 0, 1, 299, vocabulary - 1, 1 << 20):
        assert np.array_equal(matrix.locate(token), np.flatnonzero(ids == token))
        assert matrix.count(token, length // 2) == np.sum(ids[: length // 2] == token)


def test_skewed_ids_compress_to_under_one_byte_per_token():
    ids = np.random.default_rng(0).zipf(1.5, 100_000) % 50_000
    assert len(pack(ids)) < len(ids)


def test_documents_round_trip_in_id_order(store, read_back, tokenizer):
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
        for doc_id, text in DOCS
    ]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in read_back]
    assert sort_rows(actual) == sort_rows(expected)
    assert [doc_id for doc_id, _ in actual] == [
        *sorted(doc[0] for doc in DOCS if doc[0]),
        None,
    ]
    end_offsets = np.cumsum([len(ids) for _, ids in actual]).tolist()
    assert [row.start + row.n_tokens for row in read_back] == end_offsets
    assert len(list(Path(store.folder.uri, "shards").glob("*.parquet"))) > 5


def test_counts_locates_and_reads_tokens_across_shards(store, read_back):
    ids = np.frombuffer(b"".join(row.ids for row in read_back), "<u4")
    most_common_id = int(np.bincount(ids).argmax())
    counts = dict(store.count([0, most_common_id, 50_000]).collect())
    assert counts == {
        0: len(DOCS),
        most_common_id: np.sum(ids == most_common_id),
        50_000: 0,
    }
    eos_positions = [
        (row.start + row.n_tokens - 1, row.doc_id, row.n_tokens - 1)
        for row in read_back
    ]
    assert collect_sorted(store.locate(0)) == sort_rows(eos_positions)
    assert [token for _, token in sorted(store.read(1500, 7000).collect())] == list(
        ids[1500:7000]
    )
