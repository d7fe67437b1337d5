"""Cache the token ids of text pieces, with vectorized lookups of thousands of pieces at a time."""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from terrace.llm.common.arrays import RaggedArray, prefix_sums

# A key is a piece's zero-padded bytes, with its length in the last byte. Pieces that do not fit are not cached.
_KEY_BYTES = 24
_KEY_MASKS = (255 * np.tri(_KEY_BYTES, k=-1, dtype=np.uint8)).view("<u8")

# Odd hash multipliers, one for each of a key's three 64-bit words.
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_MAX_PROBES = 16

# Batching keeps the intermediate arrays small, even if a single text is huge.
_PIECES_PER_BATCH = 32_768


class PieceCache:
    """An open-addressing hash table that caches ``encode``, which maps a batch of byte pieces to token ids.

    The cache uses 64 bytes per slot and is cleared when full.
    """

    def __init__(self, encode: Callable[[RaggedArray], RaggedArray], slot_bits: int):
        self._encode, self._slot_bits = encode, slot_bits
        self._forget()

    def ids_of(self, pieces: RaggedArray, text_offsets: np.ndarray) -> RaggedArray:
        """Return each text's token ids, given the bytes of all pieces and the index of each text's first piece."""
        ids = [np.zeros(0, np.uint32)]
        counts = [np.zeros(0, np.int64)]
        for start in range(0, len(pieces), _PIECES_PER_BATCH):
            offsets = pieces.offsets[start : start + _PIECES_PER_BATCH + 1]
            encoded = self._look_up(
                RaggedArray(
                    pieces.values[offsets[0] : offsets[-1]], offsets - offsets[0]
                )
            )
            ids.append(encoded.values)
            counts.append(encoded.lengths)
        return RaggedArray(
            np.concatenate(ids), prefix_sums(np.concatenate(counts))[text_offsets]
        )

    def _look_up(self, pieces: RaggedArray) -> RaggedArray:
        if self._entries > 0.7 * len(self._slots) or len(self._ids) > 6 * len(
            self._slots
        ):
            self._forget()
        entries, misses = self._find_or_claim(pieces)
        if len(misses):
            encoded = self._encode(
                RaggedArray.from_arrow(pieces.to_arrow().take(misses))
            )
            self._offsets.frombytes((len(self._ids) + encoded.offsets[1:]).tobytes())
            self._ids.frombytes(encoded.values.tobytes())
        return RaggedArray(
            np.frombuffer(self._ids, np.uint32), np.frombuffer(self._offsets, np.int64)
        ).take(entries)

    def _forget(self) -> None:
        # A slot holds a key and its entry index into the token id lists. Entry 0 marks an empty slot.
        self._slots = np.zeros((2**self._slot_bits, 4), np.uint64)
        self._ids, self._offsets = array("I"), array("q", [0, 0])

    @property
    def _entries(self) -> int:
        return len(self._offsets) - 1

    def _find_or_claim(self, pieces: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Look up or allocate each piece's entry. Return the entry indices and the cache misses in entry order."""
        is_cacheable = pieces.lengths < _KEY_BYTES
        pending = np.flatnonzero(is_cacheable)
        entries = np.empty(len(pieces), np.int64)
        misses = np.zeros(0, np.int64)
        keys = _build_cache_keys(pieces, pending)
        slot_indices = (keys @ _MULTIPLIERS >> (64 - self._slot_bits)).view(np.int64)
        for probe in range(1, _MAX_PROBES + 1):
            slots = self._slots.take(slot_indices, axis=0)
            empty = np.flatnonzero(slots[:, 3] == 0)
            allocated, first_indices = np.unique(slot_indices[empty], return_index=True)
            self._slots[allocated, :3] = keys[empty[first_indices]]
            self._slots[allocated, 3] = (
                self._entries + len(misses) + np.arange(len(allocated))
            )
            slots[empty], misses = self._slots[slot_indices[empty]], np.append(
                misses, pending[empty[first_indices]]
            )

            entries[pending] = slots[:, 3]
            collisions = np.flatnonzero(
                np.logical_or.reduce(
                    [slots[:, word] != keys[:, word] for word in range(3)]
                )
            )
            pending, keys = pending[collisions], keys.take(collisions, axis=0)
            slot_indices = (slot_indices[collisions] + probe) & (len(self._slots) - 1)
            if not len(pending):
                break

        uncached = np.append(pending, np.flatnonzero(~is_cacheable))
        entries[uncached] = self._entries + len(misses) + np.arange(len(uncached))
        return entries, np.append(misses, uncached)


def _build_cache_keys(pieces: RaggedArray, indices: np.ndarray) -> np.ndarray:
    lengths = pieces.lengths[indices]
    padded = np.append(pieces.values, np.zeros(_KEY_BYTES, np.uint8))
    keys = sliding_window_view(padded, _KEY_BYTES)[pieces.offsets[indices]].view("<u8")
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys
