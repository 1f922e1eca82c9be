"""Word shingle sets for a batch of texts, and sketches that approximate them."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerwood.llm import arrays

PARITY_WORDS = 32
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


class ShingleSets(NamedTuple):
    """Each text's distinct shingles as sorted 64-bit hashes, in a flat array with offsets."""

    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Shingle texts, lowercasing A-Z and splitting on ASCII whitespace.

        A non-empty text with fewer than `width` words produces one shingle.
        """
        data, text_offsets = arrays.to_byte_buffer(texts)
        starts, lengths, n_words = arrays.find_word_spans(
            _IS_WORD_BYTE[data], text_offsets
        )
        # Zero-pad each text so that a short text still fills one shingle.
        padded_offsets = arrays.lengths_to_offsets(n_words + width)
        word_hashes = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes[arrays.concat_ranges(padded_offsets[:-1], n_words)] = (
            arrays.hash_segments(_LOWERCASE_TABLE[data], starts, lengths)
        )
        multipliers = arrays.splitmix64(np.arange(width, dtype=np.uint64)) | np.uint64(
            1
        )
        window_hashes = sum(
            multiplier * word_hashes[i : i - width]
            for i, multiplier in enumerate(multipliers)
        )
        n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
        members = arrays.splitmix64(
            window_hashes[arrays.concat_ranges(padded_offsets[:-1], n_shingles)]
        )
        offsets = arrays.lengths_to_offsets(n_shingles)
        for shingle_set in np.split(members, offsets[1:-1]):
            shingle_set.sort()
        is_first = arrays.is_run_start(
            members, arrays.lengths_to_segment_ids(n_shingles)
        )
        return cls(members[is_first], arrays.lengths_to_offsets(is_first)[offsets])

    def fingerprints(self) -> np.ndarray:
        """Return a fingerprint of two uint64 values per set, for detecting identical sets."""
        sums = [
            self._fold(np.add, self.members),
            self._fold(np.add, arrays.splitmix64(self.members)),
        ]
        return np.stack(sums, axis=1)

    def half_keys(self, n_keys: int, n_minhashes: int) -> np.ndarray:
        """Return `n_keys` keys per set, each hashed from its own independent MinHash values."""
        low = self.members.astype(np.uint32)
        high = (self.members >> np.uint64(32)).astype(np.uint32)
        seeds = arrays.splitmix64(np.arange(2 * n_keys * n_minhashes, dtype=np.uint64))
        multipliers = (seeds.astype(np.uint32) | np.uint32(1)).reshape(
            n_minhashes, n_keys, 2
        )
        keys = seeds[:n_keys, None]
        for row in multipliers:
            minhashes = [self._fold(np.minimum, low * a + high * b) for a, b in row]
            keys = arrays.splitmix64(keys + np.array(minhashes, np.uint64))
        return np.ascontiguousarray(keys.T)

    def parities(self) -> np.ndarray:
        """Return a bitmap per set, marking the hash buckets with an odd number of members.

        Shared members cancel out, so the Hamming distance between two bitmaps is a lower bound on
        the size of the sets' symmetric difference.
        """
        n_sets = len(self.bounds) - 1
        n_buckets = 64 * PARITY_WORDS
        buckets = (self.members % np.uint64(n_buckets)).astype(np.int64)
        parity = np.zeros(n_sets * n_buckets, np.uint8)
        np.bitwise_xor.at(
            parity,
            arrays.lengths_to_segment_ids(np.diff(self.bounds)) * n_buckets + buckets,
            np.uint8(1),
        )
        return np.packbits(parity).view(np.uint64).reshape(n_sets, PARITY_WORDS)

    def _fold(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        is_nonempty = self.bounds[1:] > self.bounds[:-1]
        reduced = np.zeros(len(is_nonempty), values.dtype)
        reduced[is_nonempty] = ufunc.reduceat(values, self.bounds[:-1][is_nonempty])
        return reduced
