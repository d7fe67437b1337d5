"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terrace.llm import PiiDetector, weak_examples
from terrace.llm.pii.examples import augment
from terrace.llm.pii.patterns import Span, matches, strict_spans
from terrace.llm.pii.tagger import BiLstmCrf
from terrace.llm.pii.windows import CORE, tag_texts
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal

PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(
        weak_examples(
            documents(spark, [generate_text(seed, 40) for seed in range(300)])
        )
    )


@settings(max_examples=2_000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*"a_@.-+ (é1", "a@b.c", "1.2", "255"]), max_size=25).map(
        "".join
    )
)
def test_linear_search_matches_reference_regexes(text):
    expected = [
        Span(kind, *match.span())
        for kind, pattern in PLAIN_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    assert list(matches(text)) == expected


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("10.0.0.0255", ["ip"]),
        ("10.0.0.256", []),
        ("1.1.1." + "9" * 5_000, []),
        ("4111 1111-1111 1111", ["card"]),
        ("4111111111111112", []),
        ("4111111111111111 0000", []),
        ("+1 (555) 010-0199", ["phone"]),
        ("+1 555 0100", []),
        ("+100.200.30.40@example.com", ["email", "phone", "ip"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_drops_matches_that_fail_validation(text, kinds):
    assert [span.kind for span in strict_spans(text)] == kinds


def test_gradients_match_finite_differences():
    tagger = BiLstmCrf(3, embedding=2, hidden=3)
    rng = np.random.default_rng(0)
    tagger.weights = {
        name: values.astype(np.float64) for name, values in tagger.weights.items()
    }
    windows = rng.integers(4, size=(7, 5))
    tags = rng.integers(3, size=(7, 5))
    loss, gradients = tagger.gradients(windows, tags)
    for name, values in tagger.weights.items():
        delta = 1e-8 * rng.normal(size=values.shape)
        values += delta
        assert tagger.gradients(windows, tags)[0] - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        )
        values -= delta


def test_decode_returns_most_likely_sequence():
    tagger = BiLstmCrf(3, seed=1)
    windows = np.random.default_rng(0).integers(100, size=(4, 6))
    tagger.weights["emission"][:, :, :-1] *= 20
    for window, decoded in zip(windows.T, tagger.decode(windows).T):
        sequences = np.array(list(itertools.product(range(3), repeat=4)))
        losses = [
            tagger.gradients(window[:, None], tags[:, None])[0] for tags in sequences
        ]
        assert list(decoded) == list(sequences[np.argmin(losses)])


def test_tagger_has_high_precision_and_recall_on_held_out_spans(detector):
    rng = random.Random("held out")
    texts, spans = zip(
        *(augment(generate_text(-seed, 40), [], rng) for seed in range(1_000, 1_500))
    )
    expected = {
        (row_index, span)
        for row_index, row_spans in enumerate(spans)
        for span in row_spans
    }
    predicted = set(tag_texts(detector.tagger, pa.array(texts)))
    assert len(predicted & expected) > 0.97 * max(len(predicted), len(expected))


def test_detects_full_span_across_window_boundaries(detector):
    phone = "(555) 010-0199"
    starts = range(CORE - 20, CORE + 5)
    texts = [
        f"{generate_text(1, 100)[: start - 1]} {phone} {generate_text(2, 10)}"
        for start in starts
    ]
    assert detector.search(pa.array(texts))[1] == [
        [Span("phone", start, start + len(phone))] for start in starts
    ]


def test_tagger_supplements_strict_spans_using_code_point_offsets(spark, detector):
    [result] = detector.find(
        documents(spark, ["🙂 kilo@example.com or 555-010-0199 on 2025-01-10"])
    ).collect()
    assert list(map(tuple, result.strict_spans)) == [("email", 2, 18)]
    assert list(map(tuple, result.spans)) == [("email", 2, 18), ("phone", 22, 34)]


def test_redacts_edge_case_rows_and_preserves_clean_rows(spark, detector):
    long_text = generate_text(3, 100_000)
    repeated_chars = "a" * 300_000 + " @"
    clean = [(1, None), (1, ""), (None, long_text), (2, repeated_chars)]
    docs = with_conflicting_columns(
        documents(spark, [*clean, *[(3, f"{long_text} 192.0.2.17")] * 2])
    )
    redacted_df = detector.redact(docs)
    assert redacted_df.columns == docs.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"), [*clean, *[(3, f"{long_text} <ip>")] * 2]
    )


def test_detector_fitted_on_empty_corpus_falls_back_to_patterns(spark):
    pattern_detector = PiiDetector.fit(weak_examples(documents(spark, [])))
    assert pattern_detector.find(documents(spark, [])).isEmpty()
    assert_rows_equal(
        pattern_detector.redact(documents(spark, ["to a@example.com"])).select("text"),
        [("to <email>",)],
    )
