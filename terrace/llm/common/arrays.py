"""Lists of numbers and their hashes, for the NumPy code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Many lists in one flat array. List ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, prefix_sums(lengths))

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, per_list: np.ndarray) -> np.ndarray:
        """Give every value the entry of its list."""
        return np.repeat(per_list, self.lengths)

    def places(self) -> np.ndarray:
        """Every value's position in its own list."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def lookup(self, table: np.ndarray) -> RaggedArray:
        """Replace every value by that entry of the table."""
        return RaggedArray(table[self.values], self.offsets)

    def where(self, keep: np.ndarray) -> RaggedArray:
        kept = np.flatnonzero(keep)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.offsets))

    def first(self, counts: np.ndarray) -> RaggedArray:
        """The first so many values of each list."""
        return self.where(self.places() < self.spread(counts))

    def distinct(self) -> RaggedArray:
        """Each list sorted and without repeats."""
        ordered = RaggedArray(self.values.copy(), self.offsets)
        for values in ordered:
            values.sort()
        is_new = np.ones(len(self.values) + 1, bool)
        is_new[1:-1] = ordered.values[1:] != ordered.values[:-1]
        is_new[self.offsets] = True
        return ordered.where(is_new[:-1])

    def take(self, numbers: np.ndarray) -> RaggedArray:
        """The lists of those numbers."""
        firsts = self.offsets[numbers]
        lengths = self.offsets[1:][numbers] - firsts
        starts = prefix_sums(lengths)
        sources = np.repeat(firsts - starts[:-1], lengths)
        sources += np.arange(len(sources))
        return RaggedArray(self.values[sources], starts)

    def expand(self, parts: RaggedArray) -> RaggedArray:
        """Replace every value ``v`` by all the values of list ``v`` of ``parts``."""
        taken = parts.take(self.values)
        return RaggedArray(taken.values, taken.offsets[self.offsets])


def prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Zero, followed by the sum up to each count."""
    totals = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=totals[1:])
    return totals


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers one to one, with the finaliser of the SplitMix64 generator."""
    mixed = numbers.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(np.int64)


def find_sorted(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a sorted table has each wanted value, and if so where."""
    if not len(table):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    places = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return table[places] == wanted, places
