"""A character-level BiLSTM-CRF tagger (Lample et al., 2016), implemented in NumPy.

Arrays have position as the first axis and window as the last, so each recurrent step is a few
operations on contiguous memory covering hundreds of windows and both directions. Gates and cells use
hard sigmoid and hard tanh activations, which cost a tenth as much as the smooth versions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Vocabulary size: the ASCII characters plus one symbol for all non-ASCII characters.
NUM_SYMBOLS = 129

# The tag for characters outside any span.
OUTSIDE_TAG = 0


@dataclass(frozen=True)
class _ForwardCache:
    """Activations saved by the forward pass, per time step and direction.

    ``inputs`` stacks the embedding, the previous hidden state and a constant 1 for the bias. ``gates`` stacks
    the input, forget and output gates and the candidate. ``scores`` are the emissions summed over both directions.
    """

    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    scores: np.ndarray


class BiLstmCrf:
    """Scores each tag at each position in a batch of symbol windows, and decodes each window's best tag sequence."""

    def __init__(
        self, num_tags: int, embedding: int = 8, hidden: int = 10, seed: int = 0
    ):
        self._embedding, self._hidden = embedding, hidden
        rng = np.random.default_rng(seed)
        recurrence = rng.normal(0, 0.3, (2, 4 * hidden, embedding + hidden + 1))
        recurrence[:, :, -1] = np.repeat([2, 3, 3, 0], hidden)
        initial_weights = {
            "embeddings": rng.normal(0, 0.3, (embedding, NUM_SYMBOLS)),
            "recurrence": recurrence,
            "emission": rng.normal(0, 0.3, (2, num_tags, hidden + 1)),
            "transitions": 2 * np.eye(num_tags) - 2,
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }
        self._slopes = np.repeat(np.float32([0.25, 0.25, 0.25, 1]), hidden)[:, None]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """Return the Viterbi-decoded tags for a symbol array of shape (position, window)."""
        scores = self._run(windows, remember=False).scores
        transitions = self.weights["transitions"]
        # Relative to OUTSIDE_TAG, a window with no spans scores exactly zero and can skip backtracking.
        scores -= scores[:, [OUTSIDE_TAG]]
        transitions = transitions - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
        for position in range(1, len(scores)):
            scores[position] += (
                scores[position - 1][:, None] + transitions[:, :, None]
            ).max(axis=0)

        tags = np.full(windows.shape, OUTSIDE_TAG, np.uint8)
        tagged = np.flatnonzero(scores[-1].max(axis=0) > 0)
        next_transition = 0
        for position in reversed(range(len(scores) if len(tagged) else 0)):
            tags[position, tagged] = best_tags = (
                scores[position][:, tagged] + next_transition
            ).argmax(axis=0)
            next_transition = transitions[:, best_tags]
        return tags

    def gradients(
        self, windows: np.ndarray, tags: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the negative log-likelihood of the tags, summed over windows, and its gradient for each weight."""
        cache = self._run(windows, remember=True)
        loss, d_emissions, d_transitions = _crf_gradients(
            cache.scores, self.weights["transitions"], tags
        )
        d_step_scores = np.stack([d_emissions, d_emissions[::-1]], axis=1)
        d_hidden = self.weights["emission"][:, :, :-1].mT @ d_step_scores
        d_gates = self._unroll_backwards(cache, d_hidden)

        d_embedded = (self.weights["recurrence"] * self._slopes)[
            :, :, : self._embedding
        ].mT @ d_gates
        d_symbols = (
            (d_embedded[:, 0] + d_embedded[::-1, 1])
            .swapaxes(0, 1)
            .reshape(self._embedding, -1)
        )
        return loss, {
            "embeddings": np.stack(
                [np.bincount(windows.ravel(), row, NUM_SYMBOLS) for row in d_symbols]
            ),
            "recurrence": (d_gates @ cache.inputs[:-1].mT).sum(axis=0) * self._slopes,
            "emission": (d_step_scores @ cache.inputs[1:, :, self._embedding :].mT).sum(
                axis=0
            ),
            "transitions": d_transitions,
        }

    def _run(self, windows: np.ndarray, remember: bool) -> _ForwardCache:
        """Run the bidirectional forward pass. Unless ``remember`` is set, reuse step buffers to stay in CPU cache."""
        (seq_len, batch_size), embed_dim, hidden = (
            windows.shape,
            self._embedding,
            self._hidden,
        )
        embeddings = self.weights["embeddings"]
        emission = self.weights["emission"]
        recurrence = self.weights["recurrence"] * self._slopes
        saved_steps = seq_len if remember else 0
        inputs = np.zeros(
            (saved_steps + 1, 2, embed_dim + hidden + 1, batch_size), recurrence.dtype
        )
        gates = np.empty((saved_steps or 1, 2, 4, hidden, batch_size), recurrence.dtype)
        cells = np.zeros((saved_steps + 1, 2, hidden, batch_size), recurrence.dtype)
        scores = np.zeros((seq_len, emission.shape[1], batch_size), recurrence.dtype)
        inputs[:, :, -1] = 1

        for step in range(seq_len):
            idx = step % (saved_steps + 1)
            next_idx = (step + 1) % (saved_steps + 1)
            gate = gates[step % len(gates)]
            for direction, position in enumerate((step, -1 - step)):
                embeddings.take(
                    windows[position],
                    axis=1,
                    out=inputs[idx, direction, :embed_dim],
                    mode="clip",
                )
            np.matmul(
                recurrence, inputs[idx], out=gate.reshape(2, 4 * hidden, batch_size)
            )
            gate[:, :3].clip(0, 1, out=gate[:, :3])
            gate[:, 3].clip(-1, 1, out=gate[:, 3])
            cell = np.multiply(gate[:, 1], cells[idx], out=cells[next_idx])
            cell += gate[:, 0] * gate[:, 3]
            cell.clip(-1, 1, out=cell)
            np.multiply(gate[:, 2], cell, out=inputs[next_idx, :, embed_dim:-1])
            forward, backward = emission @ inputs[next_idx, :, embed_dim:]
            scores[step] += forward
            scores[-1 - step] += backward
        return _ForwardCache(inputs, gates, cells, scores)

    def _unroll_backwards(
        self, cache: _ForwardCache, d_hidden: np.ndarray
    ) -> np.ndarray:
        """Compute the gradients of the gate pre-activations using backpropagation through time."""
        seq_len, _, _, hidden, batch_size = cache.gates.shape
        hidden_weights = (self.weights["recurrence"] * self._slopes)[
            :, :, self._embedding : -1
        ].mT
        input_gate, forget_gate, output_gate, candidate = np.moveaxis(cache.gates, 2, 0)
        d_gates = np.stack(
            [candidate, cache.cells[:-1], cache.cells[1:], input_gate], axis=2
        )
        d_gates *= (np.abs(cache.gates) < 1) & (cache.gates != 0)
        is_unclipped = np.abs(cache.cells[1:]) < 1

        d_hidden_next = d_cell_next = 0
        for step in reversed(range(seq_len)):
            d_output = d_hidden[step] + d_hidden_next
            d_cell = (d_output * output_gate[step] + d_cell_next) * is_unclipped[step]
            d_gates[step] *= np.stack([d_cell, d_cell, d_output, d_cell], axis=1)
            d_hidden_next = hidden_weights @ d_gates[step].reshape(
                2, 4 * hidden, batch_size
            )
            d_cell_next = d_cell * forget_gate[step]
        return d_gates.reshape(seq_len, 2, 4 * hidden, batch_size)


def _crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss and the emission and transition gradients (expected - observed counts) via forward-backward."""
    shifted = (emissions - emissions.max(axis=1, keepdims=True)).astype(np.float64)
    exp_emissions = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scales = np.empty(tags.shape)
    for position in range(len(exp_emissions)):
        if position:
            forward[position] *= exp_transitions.T @ forward[position - 1]
        scales[position] = forward[position].sum(axis=0)
        forward[position] /= scales[position]
    exp_emissions /= scales[:, None]
    for position in reversed(range(1, len(exp_emissions))):
        backward[position - 1] = exp_transitions @ (
            exp_emissions[position] * backward[position]
        )

    observed = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(
        np.float64
    )
    observed_transitions = (observed[:-1] @ observed[1:].mT).sum(axis=0)
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_emissions * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (observed * shifted).sum()
        - (observed_transitions * transitions).sum()
    )
    return (
        float(loss),
        (forward * backward - observed).astype(emissions.dtype),
        expected_transitions - observed_transitions,
    )
