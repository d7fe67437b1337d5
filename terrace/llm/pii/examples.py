"""Generate training examples from an unlabelled corpus using pattern-based weak labels and data augmentation.

Corpus passages expose the tagger to real text and the PII in it. Synthetic PII covers formats that the
strict patterns miss, while synthetic dates, versions and amounts serve as negative examples.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, regexp_instr, substr, xxhash64

from terrace.llm.common.cluster import (
    prepare_workers,
    seeded_sample,
    materialize,
    stored_steps,
)
from terrace.llm.common.documents import sanitize_text
from terrace.llm.pii.detector import SPANS_TYPE, spans_to_arrow
from terrace.llm.pii.patterns import (
    Span,
    extract_digits,
    is_valid,
    matches,
    has_word_boundaries,
)

# Templates for synthetic values: # is a digit, * a number up to 255, ? a hexadecimal digit and ~ a word.
PII_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.~@~.org",
        "~_~#@~-~.net",
        "~.##@~.~.de",
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
    ),
    "ip": (
        "*.*.*.*",
        "10.*.#.*",
        "192.168.*.*",
        "????:????:???:????:????:??:????:????",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #######",
        "+###########",
        "(###) ###-####",
        "###-###-####",
    ),
}
NON_PII_TEMPLATES = (
    *(
        "#",
        "##",
        "*",
        "19##",
        "20##",
        "#####",
        "##%",
        "$*.##",
        "*,###",
        "#.#",
        "#.#.",
        "v#.##.#",
        "(20##)",
        "*-*",
    ),
    *(
        "20##-0#-1#",
        "1#.0#.20##",
        "0#/1#/20##",
        "1#:##",
        "1#:##:##",
        "@~",
        "~ @ $*",
        "www.~.com",
        "[~]",
        "~ at ~",
    ),
    *("~.~", "~.txt", "?" * 8, "?" * 32, '"' + "?" * 40 + '"', "\n" * 40),
)

_PASSAGE_CHARS = 200


def weak_examples(
    docs: DataFrame, max_passages: int = 3_000, min_examples: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate weakly labelled rows of ``text`` and ``spans`` for training a detector.

    Uses a seeded sample of up to ``max_passages`` passages containing a digit or an at sign, and up to as
    many without. For a small corpus, passages are reused with new synthetic values each time to reach
    ``min_examples``. An empty corpus yields no examples.
    """

    def label_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = sorted(
            text for batch in batches for text in batch["passage"].to_pylist()
        )
        rng = random.Random(seed)
        repeats = -(-min_examples // max(len(texts), 1))
        examples = [
            augment(text, weak_label_spans(text), rng) for text in texts * repeats
        ]
        augmented = pa.array([text for text, _ in examples], pa.string())
        yield pa.record_batch(
            {
                "text": augmented,
                "spans": spans_to_arrow([spans for _, spans in examples]),
            }
        )

    prepare_workers(docs.sparkSession)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    with_match_pos = texts.withColumn("sign", regexp_instr("text", lit("[0-9@]")))
    passage = substr(
        "text", greatest(col("sign") - _PASSAGE_CHARS // 3, lit(1)), lit(_PASSAGE_CHARS)
    )
    sample_hash = xxhash64("doc_id", "passage", lit(seed))
    with stored_steps(docs.sparkSession, "passages") as checkpoint:
        candidates = checkpoint(
            with_match_pos.select("doc_id", "sign", passage.alias("passage"))
        )
        strata = candidates.where("sign > 0"), candidates.where("sign = 0")
        matched, unmatched = (
            seeded_sample(stratum, stratum.count(), max_passages, sample_hash)
            for stratum in strata
        )
        examples = (
            matched.union(unmatched)
            .repartition(1)
            .mapInArrow(label_passages, f"text string, spans {SPANS_TYPE}")
        )
        return materialize(examples, "pii-examples")


def weak_label_spans(text: str) -> list[Span]:
    """Return valid matches on word boundaries, also accepting card numbers that fail the Luhn check."""

    def is_pii(span: Span) -> bool:
        value = text[span.start : span.end]
        valid_format = (
            12 <= len(extract_digits(value)) <= 19
            if span.kind == "card"
            else is_valid(span.kind, value)
        )
        return valid_format and has_word_boundaries(span, text)

    return list(filter(is_pii, matches(text)))


def augment(text: str, spans: list[Span], rng: random.Random) -> tuple[str, list[Span]]:
    """Insert one synthetic PII value and two non-PII values between the words of a labelled text."""
    words = re.findall(r"[A-Za-z]{2,12}", text) or ["name"]
    for kind in (None, None, rng.choice(list(PII_TEMPLATES))):
        value = generate_synthetic_value(
            rng.choice(PII_TEMPLATES[kind] if kind else NON_PII_TEMPLATES), words, rng
        )
        gaps = (gap.end() for gap in re.finditer(r"(?<!\d)\s(?!\d)", text))
        pos = rng.choice(
            [
                0,
                *(
                    gap
                    for gap in gaps
                    if not any(span.start < gap < span.end for span in spans)
                ),
            ]
        )
        inserted = value + rng.choice((" ", " ", " ", " ", ", ", ". ", "\n", "! "))
        text = text[:pos] + inserted + text[pos:]
        spans = [
            (
                s
                if s.start < pos
                else Span(s.kind, s.start + len(inserted), s.end + len(inserted))
            )
            for s in spans
        ]
        if kind:
            spans.append(Span(kind, pos, pos + len(value)))
    return text, spans


def generate_synthetic_value(
    template: str, words: list[str], rng: random.Random
) -> str:
    """Fill a template's placeholders with random digits and words."""
    placeholders = {
        "#": string.digits,
        "*": range(256),
        "?": "0123456789abcdef",
        "~": words,
    }
    return "".join(
        str(rng.choice(placeholders[char])) if char in placeholders else char
        for char in template
    )
