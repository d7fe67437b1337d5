"""Train the tagger on labelled spans, and tag texts of any length using overlapping sliding windows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from terrace.llm.common.adam import Adam
from terrace.llm.common.arrays import RaggedArray, prefix_sums
from terrace.llm.common.words import utf8_bytes
from terrace.llm.pii.patterns import KINDS, Span
from terrace.llm.pii.tagger import OUTSIDE_TAG, BiLstmCrf

# Each window predicts tags for its CORE characters, with MARGIN characters of context on each side.
CORE, MARGIN = 320, 32

_WINDOWS_PER_BATCH = 1000
_PADDING = ord("\n")


@dataclass(frozen=True)
class TrainingConfig:
    """Tagger hyperparameters. Each step trains on ``batch`` random windows of ``window`` characters."""

    steps: int = 900
    batch: int = 64
    window: int = 96
    rate: float = 0.03
    seed: int = 0


def train_tagger(
    texts: pa.Array,
    spans: Sequence[Sequence[Span]],
    config: TrainingConfig = TrainingConfig(),
) -> BiLstmCrf:
    """Train a tagger on texts and their labelled spans."""
    symbols, starts = _pack_texts(_encode_symbols(texts), alignment=1, gap=1)
    symbols = np.pad(symbols, (0, config.window), constant_values=_PADDING)
    tags = np.full(len(symbols), OUTSIDE_TAG, np.uint8)
    for start, end, text_spans in zip(starts, starts[1:] - 1, spans):
        for span in text_spans:
            tags[start:end][span.start : span.end] = KINDS.index(span.kind) + 1

    tagger = BiLstmCrf(len(KINDS) + 1, seed=config.seed)
    rng = np.random.default_rng(config.seed)
    optimiser = Adam(tagger.weights, config.rate, config.steps)
    for _ in range(config.steps):
        indices = np.arange(config.window)[:, None] + rng.integers(
            starts[-1], size=config.batch
        )
        _, gradients = tagger.gradients(symbols[indices], tags[indices])
        # Scale to unit norm to guard against the LSTM's occasional exploding gradients.
        norm = (
            np.sqrt(
                sum(
                    np.square(gradient, dtype=np.float64).sum()
                    for gradient in gradients.values()
                )
            )
            + 1e-6
        )
        optimiser.step({name: gradient / norm for name, gradient in gradients.items()})
    return tagger


def tag_texts(tagger: BiLstmCrf, texts: pa.Array) -> Iterator[tuple[int, Span]]:
    """Yield ``(row index, span)`` for every span the tagger predicts.

    Windows are decoded independently. Where they overlap, a character gets its tag from the window whose
    core contains it. Spans are then extracted from the full tag sequence, so a span crossing window
    boundaries is neither split nor duplicated.
    """
    encoded = _encode_symbols(texts)
    symbols, starts = _pack_texts(encoded, alignment=CORE, gap=MARGIN)
    padded = np.pad(symbols, (0, CORE + MARGIN), constant_values=_PADDING)
    windows = sliding_window_view(padded, CORE + 2 * MARGIN)[::CORE]
    tags = np.full(len(padded), OUTSIDE_TAG, np.uint8)
    cores = tags[MARGIN:-MARGIN].reshape(-1, CORE)
    for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        cores[batch] = tagger.decode(np.ascontiguousarray(windows[batch].T))[
            MARGIN:-MARGIN
        ].T

    boundaries = np.flatnonzero(tags[1:] != tags[:-1]) + 1
    lengths = encoded.lengths
    for run_start, run_end in zip(boundaries.tolist(), boundaries[1:].tolist()):
        row = (
            min(int(np.searchsorted(starts, run_end - 1, side="right")), len(texts)) - 1
        )
        span_start = max(run_start - starts[row], 0)
        span_end = min(run_end - starts[row], lengths[row])
        if tags[run_start] != OUTSIDE_TAG and span_start < span_end:
            yield row, Span(KINDS[tags[run_start] - 1], int(span_start), int(span_end))


def _encode_symbols(texts: pa.Array) -> RaggedArray:
    """Encode each code point as one symbol: ASCII maps to itself, and all other code points share one symbol."""
    text_bytes = utf8_bytes(texts)
    leading_bytes = text_bytes.where(text_bytes.values & 0xC0 != 0x80)
    return RaggedArray(np.minimum(leading_bytes.values, 0x80), leading_bytes.offsets)


def _pack_texts(
    texts: RaggedArray, alignment: int, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack texts with at least ``gap`` newlines before each. Return the array and the start offsets plus its end."""
    starts = gap + prefix_sums(-(-(texts.lengths + gap) // alignment) * alignment)
    symbols = np.full(starts[-1], _PADDING, np.uint8)
    for start, text in zip(starts.tolist(), texts):
        symbols[start : start + len(text)] = text
    return symbols, starts
