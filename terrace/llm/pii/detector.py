"""Detect and redact PII in a corpus."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when, xxhash64

from terrace.llm.common.cluster import seeded_sample
from terrace.llm.common.documents import sanitize_text
from terrace.llm.common.words import make_text_udf
from terrace.llm.pii.patterns import (
    KINDS,
    Span,
    in_order,
    has_word_boundaries,
    strict_spans,
)
from terrace.llm.pii.tagger import BiLstmCrf
from terrace.llm.pii.windows import TrainingConfig, tag_texts, train_tagger

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# The minimal pattern common to all formats of each kind. A predicted span without it is only a partial match.
_REQUIRED_PATTERNS = {
    "email": re.compile(r"\w ?(@|[(\[]at[)\]]) ?\w", re.IGNORECASE),
    "ip": re.compile(r"\w([.:]\w+){3}"),
    "card": re.compile(r"(\d\D?){12}"),
    "phone": re.compile(r"(\d\D{0,2}){9}"),
}


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII with strict patterns, plus a small tagger (a few kilobytes) for what the patterns miss."""

    tagger: BiLstmCrf | None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        config: TrainingConfig = TrainingConfig(),
        max_examples: int = 20_000,
        max_example_chars: int = 5_000,
    ) -> PiiDetector:
        """Train a detector on rows of ``text`` and ``spans``, such as the output of ``weak_examples``.

        The tagger is trained on the driver, on a seeded sample of up to ``max_examples`` rows no longer than
        ``max_example_chars``. Spans that are incomplete or of unknown kind are ignored. If there are no
        spans to train on, the detector uses only the patterns.
        """

        def is_valid_span(span: Column) -> Column:
            return span.kind.isin(*KINDS) & (span.start >= 0) & (span.start < span.end)

        labelled = examples.select(
            sanitize_text().alias("text"),
            F.filter("spans", is_valid_span).alias("spans"),
        )
        short_examples = labelled.where(length("text") <= max_example_chars)
        sample_hash = xxhash64("text", "spans", lit(config.seed))
        sample = seeded_sample(
            short_examples, short_examples.count(), max_examples, sample_hash
        ).toArrow()
        spans = [
            [Span(**span) for span in row_spans or ()]
            for row_spans in sample["spans"].to_pylist()
        ]
        return cls(
            train_tagger(sample["text"].combine_chunks(), spans, config)
            if any(spans)
            else None
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``strict_spans`` (pattern matches) and ``spans`` (all detections) for each input row.

        The tagger scans every text in full, and its predictions are added unless they overlap a strict span.
        Null texts have no spans, and duplicate rows are processed independently. No shuffle is required.
        """

        def detect_spans(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                list(map(spans_to_arrow, self.search(texts))), ["strict_spans", "spans"]
            )

        detections = make_text_udf(
            detect_spans, f"struct<strict_spans: {SPANS_TYPE}, spans: {SPANS_TYPE}>"
        )(sanitize_text())
        return docs.select("doc_id", detections.alias("found")).select(
            "doc_id", "found.*"
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder such as ``<email>``, keeping all other columns."""

        def replace_spans(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(map(_redact_spans, texts.to_pylist(), self.search(texts)[1])),
                pa.string(),
            )

        redacted = make_text_udf(replace_spans, "string")(sanitize_text())
        return docs.withColumn("text", when(col("text").isNotNull(), redacted))

    def search(self, texts: pa.Array) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return the strict spans and all detected spans for each text in a batch."""
        contents = texts.to_pylist()
        strict = [strict_spans(text) for text in contents]
        spans = list(strict)
        for row, predictions in groupby(
            tag_texts(self.tagger, texts) if self.tagger else (), itemgetter(0)
        ):
            complete_spans = [
                span
                for _, span in predictions
                if _is_complete_match(span, contents[row])
            ]
            spans[row] = in_order(
                strict[row] + _filter_non_overlapping(complete_spans, strict[row])
            )
        return strict, spans


def spans_to_arrow(spans: Sequence[Sequence[Span]]) -> pa.Array:
    """Convert per-row span lists to an Arrow array matching ``SPANS_TYPE``."""
    return pa.array(
        spans,
        pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    )


def _is_complete_match(span: Span, text: str) -> bool:
    return (
        has_word_boundaries(span, text)
        and _REQUIRED_PATTERNS[span.kind].search(text, span.start, span.end) is not None
    )


def _filter_non_overlapping(spans: list[Span], ordered: list[Span]) -> list[Span]:
    """Return the ``spans`` that do not overlap any span in ``ordered``, which must be sorted by start."""
    starts = [span.start for span in ordered]
    max_ends = [0, *accumulate((span.end for span in ordered), max)]
    return [
        span for span in spans if max_ends[bisect_left(starts, span.end)] <= span.start
    ]


def _redact_spans(text: str, ordered: list[Span]) -> str:
    parts, cursor = [], 0
    for span in ordered:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
