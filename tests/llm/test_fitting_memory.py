import tracemalloc

import pyarrow as pa

from terrace.llm.common import words
from terrace.llm.toxicity.network import NetworkSettings, TextCnn
from tests.llm.corpus import generate_text


def test_chunked_fit_gives_same_scores_with_less_than_half_peak_memory(monkeypatch):
    texts = pa.array([generate_text(seed, 2_000) for seed in range(400)])
    labels = pa.array([0, 1] * 200).to_numpy()

    def fit_and_profile(chunk_bytes):
        monkeypatch.setattr(words, "CHUNK_BYTES", chunk_bytes)
        network = TextCnn(NetworkSettings(epochs=1, least_steps=1))
        tracemalloc.start()
        try:
            network.fit(texts, labels)
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        return network.scores(texts).tolist(), peak_bytes

    (baseline_scores, baseline_peak), (chunked_scores, chunked_peak) = fit_and_profile(
        texts.nbytes
    ), fit_and_profile(texts.nbytes // 10)
    assert chunked_scores == baseline_scores
    assert chunked_peak < baseline_peak / 2
