"""A wavelet matrix over token IDs, stored as block-compressed bit planes.

Plane 0 holds the most significant bit of every ID. After each plane, the IDs are stably partitioned
by that bit, zeros first. Access and count traverse the planes top-down with rank queries; locate
then traverses them bottom-up with select queries. Only the visited blocks are decompressed.

Layout (little-endian): magic bytes, plane count (uint32), ID count (uint64), the popcount of each
block in each plane (uint32), the compressed size of each block (uint32), then the blocks.
"""

import struct
from collections.abc import Iterator

import numpy as np
import zstandard

from ledgerwood.llm import arrays

_MAGIC = b"LWM1"
_HEADER = struct.Struct("<4sIQ")
_BLOCK_BITS = 1 << 16


def pack(ids: np.ndarray) -> bytes:
    """Serialize a sequence of unsigned IDs as a compressed wavelet matrix."""
    max_id = int(ids.max(initial=1))
    ids = ids.astype(np.min_scalar_type(max_id))
    compressor = zstandard.ZstdCompressor(level=1)
    popcounts = []
    blocks = []
    for shift in reversed(range(max_id.bit_length())):
        bits = (ids & (1 << shift)) != 0
        for start in range(0, len(ids) + 1, _BLOCK_BITS):
            block = bits[start : start + _BLOCK_BITS]
            popcounts.append(np.count_nonzero(block))
            blocks.append(compressor.compress(np.packbits(block).tobytes()))
        ids = np.concatenate((ids.compress(~bits), ids.compress(bits)))
    directory = np.array([*popcounts, *map(len, blocks)], "<u4").tobytes()
    return b"".join(
        [_HEADER.pack(_MAGIC, max_id.bit_length(), len(ids)), directory, *blocks]
    )


class WaveletMatrix:
    """A read-only query interface to the token IDs serialized by `pack`."""

    def __init__(self, packed: bytes):
        magic, self._planes, self._length = _HEADER.unpack_from(packed)
        if magic != _MAGIC:
            raise ValueError("these bytes are not a wavelet matrix")
        self._blocks = self._length // _BLOCK_BITS + 1
        directory = np.frombuffer(
            packed, "<u4", 2 * self._planes * self._blocks, _HEADER.size
        )
        popcounts, sizes = directory.reshape(2, self._planes, self._blocks)
        self._ones_before = np.stack(
            [arrays.lengths_to_offsets(plane) for plane in popcounts]
        )
        self._zeros = self._length - self._ones_before[:, -1]
        self._bounds = (
            _HEADER.size + directory.nbytes + arrays.lengths_to_offsets(sizes.ravel())
        )
        self._packed = packed
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return self._length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token IDs at the given positions."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self._length)).any():
            raise IndexError("a position lies outside the sequence")
        ids = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            ranks, next_ranks = np.split(
                self._rank(plane, np.append(positions, positions + 1)), 2
            )
            ids = 2 * ids + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
        return ids

    def count(self, token: int, end: int | None = None) -> int:
        """Count a token's occurrences before position `end`, or in the full sequence by default."""
        low, high = self._descend(token, self._length if end is None else end)
        return int(high - low)

    def locate(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        positions = np.arange(*self._descend(token, self._length))
        for plane in reversed(range(self._planes)):
            bit = self._bit(token, plane)
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def decode(self) -> np.ndarray:
        """Decode all token IDs by inverting each stable partition, starting at the last plane."""
        ids = np.zeros(self._length, np.min_scalar_type((1 << self._planes) - 1))
        for shift, plane in enumerate(reversed(range(self._planes))):
            bits = np.concatenate(
                [self._block(plane, block) for block in range(self._blocks)]
            )
            zeros, ones = np.split(ids, [self._zeros[plane]])
            ids = np.empty_like(ids)
            ids[np.flatnonzero(~bits)] = zeros
            ids[np.flatnonzero(bits)] = ones | (1 << shift)
        return ids.astype("<u4")

    def _bit(self, token: int, plane: int) -> int:
        return token >> (self._planes - 1 - plane) & 1

    def _descend(self, token: int, end: int) -> np.ndarray:
        """Return the leaf-level range containing a token's occurrences before `end`."""
        is_in_range = 0 <= token < 1 << self._planes
        span = np.array([0, min(max(end, 0), self._length) if is_in_range else 0])
        for plane in range(self._planes):
            ranks = self._rank(plane, span)
            span = (
                self._zeros[plane] + ranks if self._bit(token, plane) else span - ranks
            )
        return span

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        ranks = self._ones_before[plane, blocks]
        for bits, block_mask in self._visit(plane, blocks):
            ranks[block_mask] += arrays.lengths_to_offsets(bits)[
                bit_offsets[block_mask]
            ]
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        ones_before = self._ones_before[plane, :-1]
        block_start_ranks = (
            ones_before if bit else np.arange(self._blocks) * _BLOCK_BITS - ones_before
        )
        blocks = np.searchsorted(block_start_ranks, ranks, "right") - 1
        positions = blocks * _BLOCK_BITS
        local_ranks = ranks - block_start_ranks[blocks]
        for bits, block_mask in self._visit(plane, blocks):
            positions[block_mask] += np.flatnonzero(bits == bit)[
                local_ranks[block_mask]
            ]
        return positions

    def _visit(
        self, plane: int, blocks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block in np.unique(blocks):
            yield self._block(plane, block), blocks == block

    def _block(self, plane: int, block: int) -> np.ndarray:
        start, end = self._bounds[plane * self._blocks + block :][:2]
        packed = np.frombuffer(
            self._decompressor.decompress(self._packed[start:end]), np.uint8
        )
        return np.unpackbits(packed)[: self._length - block * _BLOCK_BITS].view(bool)
