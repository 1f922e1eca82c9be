"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import json
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerwood.errors import LedgerwoodError
from ledgerwood.llm import arrays

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_BYTES_PER_ENTRY = 20
_WORDS_PER_CALL = 200
_IDLE_TIMEOUT_SECONDS = 3
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def read_tokenizer(path: str | os.PathLike | None = None) -> Tokenizer:
    """Load a tokenizer file, defaulting to the byte-level tokenizer in TOKENIZER_DIR."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise LedgerwoodError("name a tokenizer file, or set TOKENIZER_DIR")
        path = Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _BinaryBuffer:
    """A fixed-capacity list of binary values, stored as data and offsets. Entry 0 is empty."""

    def __init__(self, capacity: int):
        self.count = 1
        self._data = np.empty(capacity * _BYTES_PER_ENTRY, np.uint8)
        self._bounds = np.zeros(capacity + 2, np.int32)

    def has_room_for(self, values: pa.Array) -> bool:
        end = self._bounds[self.count] + arrays.to_byte_buffer(values)[1][-1]
        return self.count + len(values) < len(self._bounds) and end <= len(self._data)

    def add(self, values: pa.Array) -> None:
        data, offsets = arrays.to_byte_buffer(values)
        start = self._bounds[self.count]
        self._data[start : start + len(data)] = data
        self._bounds[self.count : self.count + len(offsets)] = start + offsets
        self.count += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        return arrays.to_binary_array(self._data, self._bounds[: self.count + 1]).take(
            indices
        )


class _WordCache:
    """A direct-mapped cache from words to token ids. Each word hashes to a single slot."""

    def __init__(self, capacity: int):
        self._slots = np.zeros(4 * capacity, np.int32)
        self._words = _BinaryBuffer(capacity)
        self._ids = _BinaryBuffer(capacity)

    def get(self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        data, offsets = arrays.to_byte_buffer(words)
        slots = arrays.hash_segments(data, offsets[:-1], np.diff(offsets)) % len(
            self._slots
        )
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(entries), words)
        new_words = words.filter(is_miss)
        new_ids = encode(new_words)
        ids = pc.replace_with_mask(self._ids.take(entries), is_miss, new_ids)
        if self._words.has_room_for(new_words) and self._ids.has_room_for(new_ids):
            self._slots[slots[np.asarray(is_miss)]] = self._words.count + np.arange(
                len(new_words)
            )
            self._words.add(new_words)
            self._ids.add(new_ids)
        else:
            # Frequent words tend to be cached early, so evict the newest half of the entries.
            self._words.count = self._ids.count = (self._words.count + 1) // 2
            self._slots[self._slots >= self._words.count] = 0
        return ids


class TextEncoder:
    """A caching encoder that matches the tokenizer's full-text output, adding no special tokens.

    A plain byte-level tokenizer always starts a token at a space or newline that precedes a word,
    and at a comma or period that follows a letter. Texts are split at these boundaries so that
    repeated words can be served from the cache.
    """

    def __init__(self, definition: str, cache_capacity: int = 1_500_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self._known = _WordCache(cache_capacity)
        self._cuts_at_words = _is_plain_byte_level(json.loads(definition))
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[list(_UNICODE_SPACE_LEAD_BYTES)] = False
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._opens_word[token.content.encode()[0]] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning a flat array of token ids and per-text offsets."""
        if not self._cuts_at_words:
            return self._encode_whole(texts.to_pylist())
        data, offsets = arrays.to_byte_buffer(texts)
        is_boundary = self._word_starts(data)
        # A text's final whitespace never starts a word, regardless of how the next text begins.
        is_boundary[offsets - 1] = False
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(",")) | (data[1:] == ord("."))
        )
        is_boundary[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._known.get(words.dictionary, self._encode_new).take(
            words.indices
        )
        ids, id_offsets = arrays.to_byte_buffer(encoded)
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        whitespace_idx = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_start = np.zeros(len(data) + 1, bool)
        is_start[whitespace_idx] = self._opens_word[data[whitespace_idx + 1]]
        return is_start

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(
            [np.zeros(0, np.uint32), *ids]
        ), arrays.lengths_to_offsets(list(map(len, ids)))

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Batch-encode words, concatenating them where whitespace guarantees a token boundary."""
        data, offsets = arrays.to_byte_buffer(words)
        joined = data.tobytes()
        can_concat = self._word_starts(data)[offsets]
        can_concat[:-1] &= np.diff(offsets) > 1
        can_concat[::_WORDS_PER_CALL] = False
        chunks = [
            joined[start:end].decode() for start, end in pairwise(offsets[~can_concat])
        ]
        ids, _ = self._encode_whole(chunks)
        id_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return arrays.to_binary_array(ids, id_offsets)


_IDLE_ENCODERS: dict[str, tuple[TextEncoder, Timer]] = {}


@contextmanager
def worker_encoder(definition: str) -> Iterator[TextEncoder]:
    """Yield a single-threaded encoder, cached on the Python worker until an idle timeout."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder, eviction_timer = _IDLE_ENCODERS.pop(definition, None) or (
        TextEncoder(definition),
        None,
    )
    if eviction_timer:
        eviction_timer.cancel()
    yield encoder
    eviction_timer = Timer(
        _IDLE_TIMEOUT_SECONDS, _IDLE_ENCODERS.pop, (definition, None)
    )
    eviction_timer.daemon = True
    _IDLE_ENCODERS[definition] = encoder, eviction_timer
    eviction_timer.start()


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    context_sensitive_flags = ("lstrip", "rstrip", "single_word")
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            any(token[flag] for flag in context_sensitive_flags)
            or set(" \n,.") & set(token["content"])
            for token in definition["added_tokens"]
        )
    )
