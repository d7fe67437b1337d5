"""Filter and verify the candidate pairs of one tile within a task. Links are counted without emitting the pairs."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from terrace.llm.common.arrays import RaggedArray

LINKS_SCHEMA = "doc_id long, root long, links long"


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the number of linked documents and the component ``root`` for each row with a link in this tile.

    Each row represents ``copies`` documents. Rows connected by the tile's links share a root. Links
    within a ``clique`` are already counted and are skipped.
    """
    doc_ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for row, neighbors in _iter_similar_rows(tile, threshold):
        link_counts[row] += copies[neighbors].sum()
        link_counts[neighbors] += copies[row]
        should_merge = np.zeros(len(tile), bool)
        should_merge[roots[neighbors]] = should_merge[roots[row]] = True
        merged_rows = np.flatnonzero(should_merge[roots])
        roots[merged_rows] = merged_rows[doc_ids[merged_rows].argmin()]
    return pa.table(
        {"doc_id": doc_ids, "root": doc_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _iter_similar_rows(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield rows of the low block with their matches in the high block, or among later rows in a single-block tile."""
    sizes, matches, head, block = (
        tile[name].to_numpy() for name in ("size", "matches", "head", "block")
    )
    shingles = RaggedArray.from_arrow(tile["shingles"])
    prefixes = shingles.first(head + matches - 1)
    vocabulary = np.unique(prefixes.values)
    prefix_bits, head_bits, leader_bits = (
        _build_bitsets(sets, vocabulary)
        for sets in (
            prefixes,
            shingles.first(head),
            RaggedArray.from_arrow(tile["led"]),
        )
    )
    shingle_bits = _build_bitsets(shingles, np.unique(shingles.values))

    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    high_rows = np.flatnonzero(block == high)
    cliques = tile["clique"].to_numpy()
    for row in np.flatnonzero(block == low):
        candidates = high_rows[high_rows > row] if low == high else high_rows
        candidates = candidates[cliques[candidates] != cliques[row]]
        candidates = candidates[
            _count_bits(prefix_bits[candidates] & prefix_bits[row])
            >= np.minimum(matches[candidates], matches[row])
        ]
        candidates = candidates[
            _first_bit_is_in(head_bits[candidates] & head_bits[row], leader_bits[row])
        ]
        overlap = _count_bits(shingle_bits[candidates] & shingle_bits[row])
        union = sizes[candidates] + sizes[row] - overlap
        neighbors = candidates[
            threshold.denominator * overlap >= threshold.numerator * union
        ]
        if len(neighbors):
            yield row, neighbors


def _build_bitsets(sets: RaggedArray, vocabulary: np.ndarray) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per entry of the sorted vocabulary."""
    num_words = len(vocabulary) // 64 + 1
    positions = np.searchsorted(vocabulary, sets.values) + sets.spread(
        np.arange(len(sets)) * num_words * 64
    )
    bits = np.zeros(len(sets) * num_words, np.uint64)
    np.add.at(bits, positions // 64, np.uint64(1) << (positions % 64).astype(np.uint64))
    return bits.reshape(len(sets), num_words)


def _count_bits(bitsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitsets).sum(axis=1, dtype=np.int64)


def _first_bit_is_in(bitsets: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Check whether the lowest set bit of each bitset is in ``mask``.

    A pair can appear in several groups. To avoid double counting, only the group of its first shared
    head shingle counts it.
    """
    word_idx = (bitsets != 0).argmax(axis=1)
    word = bitsets[np.arange(len(bitsets)), word_idx]
    return word & (~word + np.uint64(1)) & mask[word_idx] != 0
