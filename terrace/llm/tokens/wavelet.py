"""The wavelet matrix (Claude et al., 2015) of one shard's token ids."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from terrace.llm.common.arrays import prefix_sums

# The rank directory has one count for each block of bits.
_BLOCK_WORDS, _BLOCK_BITS = 8, 512

# NumPy uses 64-bit indices for counting and selection, so process ids in chunks to limit memory use.
_CHUNK_SIZE = 2**16


@dataclass(frozen=True)
class BitPlane:
    """A rank/select bit vector of ``length`` bits, stored in blocks of 64-bit words with at least one padding bit."""

    blocks: np.ndarray
    length: int

    @classmethod
    def pack(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        padded = np.pad(packed, (0, _plane_bytes(len(bits)) - len(packed)))
        return cls(padded.view("<u8").reshape(-1, _BLOCK_WORDS), len(bits))

    def unpack(self) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return prefix_sums(np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64))

    @property
    def zeros(self) -> int:
        return self.length - int(self._ones_before[-1])

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks.reshape(-1)[positions // 64]
            >> (positions % 64).astype(np.uint64)
            & 1
        ).astype(bool)

    def rank(self, bit: bool | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block = positions // _BLOCK_BITS
        bits_used = np.clip(
            (positions % _BLOCK_BITS)[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        masks = np.where(
            bits_used == 64, ~np.uint64(0), (np.uint64(1) << bits_used % 64) - 1
        )
        ones = self._ones_before[block] + np.bitwise_count(
            self.blocks[block] & masks
        ).sum(axis=1, dtype=np.int64)
        return np.where(bit, ones, positions - ones)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        positions = (
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit: bool | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, where this plane's zeros are ordered before its ones."""
        return self.rank(bit, positions) + self.zeros * bit


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of token ids, stored as one plane per code bit, most significant bit first.

    An id's code is its index in ``alphabet``, which is sorted by descending frequency. This minimizes
    the number of planes and makes the first ones sparse, so they compress well. Access, rank and
    select each take one step per plane.
    """

    alphabet: np.ndarray
    planes: tuple[BitPlane, ...]
    length: int

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        vocab_size = int(ids.max(initial=0)) + 1
        counts = sum(
            np.bincount(ids[chunk], minlength=vocab_size)
            for chunk in _chunk_slices(len(ids))
        )
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for shift in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            bits = (codes & (1 << shift)) != 0
            planes.append(BitPlane.pack(bits))
            if shift:
                codes = np.concatenate(
                    [
                        codes[chunk].take(indices)
                        for chunk, indices in _stable_partition_indices(bits)
                    ]
                )
        return cls(alphabet.astype("<u4"), tuple(planes), len(ids))

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> WaveletMatrix:
        length, alphabet_size = np.frombuffer(data, "<u8", 2).tolist()
        alphabet_offset = len(data) - 4 * alphabet_size
        words = np.frombuffer(data[16:alphabet_offset], "<u8").reshape(
            -1, _plane_bytes(length) // 64, _BLOCK_WORDS
        )
        return cls(
            np.frombuffer(data[alphabet_offset:], "<u4"),
            tuple(BitPlane(w, length) for w in words),
            length,
        )

    def to_bytes(self) -> bytes:
        """Serialize the length and alphabet size (uint64), the planes and the alphabet (uint32), all little-endian."""
        header = np.array([self.length, len(self.alphabet)], "<u8")
        return b"".join(
            [header, *(plane.blocks for plane in self.planes), self.alphabet]
        )

    def decode(self) -> np.ndarray:
        """Decode all token ids. This is much faster than calling ``access`` on every position."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            codes[plane.zeros :] |= 1 << shift
            remaining, codes = codes, np.empty_like(codes)
            for chunk, indices in _stable_partition_indices(plane.unpack()):
                codes[chunk][indices], remaining = (
                    remaining[: len(indices)],
                    remaining[len(indices) :],
                )
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            codes = 2 * codes + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        if token not in self.alphabet:
            return np.zeros(len(positions), np.int64)
        bounds = self._descend(token, np.append(0, positions))
        return bounds[1:] - bounds[0]

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        if token not in self.alphabet:
            return np.zeros(0, np.int64)
        positions = np.arange(*self._descend(token, np.array([0, self.length])))
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def _descend(self, token: int, positions: np.ndarray) -> np.ndarray:
        for plane, bit in self._path(token):
            positions = plane.descend(bit, positions)
        return positions

    def _path(self, token: int) -> list[tuple[BitPlane, bool]]:
        code = int(np.argmax(self.alphabet == token))
        return [
            (plane, bool(code >> (len(self.planes) - 1 - level) & 1))
            for level, plane in enumerate(self.planes)
        ]


def _chunk_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, start + _CHUNK_SIZE)
        for start in range(0, length or 1, _CHUNK_SIZE)
    )


def _stable_partition_indices(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (chunk slice, indices within the chunk) pairs in the next plane's order: zeros first, then ones."""
    for mask in (~bits, bits):
        for chunk in _chunk_slices(len(bits)):
            yield chunk, np.flatnonzero(mask[chunk])


def _plane_bytes(length: int) -> int:
    return (length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
