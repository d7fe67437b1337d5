import math
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from terrace.llm import IMatch, likeness
from terrace.llm.common.words import hash_words
from tests.llm.corpus import (
    VOCABULARY,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, values

TEXTS = [generate_text(seed, 30 + 5 * seed) for seed in range(300)]


@pytest.fixture(scope="module")
def imatch(spark):
    return IMatch.fit(documents(spark, TEXTS), min_idf=1.0, max_idf=5.0)


def compute_similarities(spark, imatch, pairs):
    pairs_df = make_df(spark, "a STRING, b STRING", pairs)
    fingerprints_df = imatch.with_fingerprint(
        imatch.with_fingerprint(pairs_df, "a", "a"), "b", "b"
    )
    return [
        similarity
        for (similarity,) in fingerprints_df.select(
            likeness(col("a"), col("b"))
        ).collect()
    ]


def test_lexicon_matches_terms_within_idf_range(imatch):
    doc_frequencies = Counter(word for text in TEXTS for word in set(text.split()))
    expected = [
        word
        for word, count in doc_frequencies.items()
        if 1 <= math.log(len(TEXTS) / count) <= 5
    ]
    assert values(imatch.lexicon, "term") == sorted(hash_words(pa.array(expected)))


def test_fingerprint_ignores_order_case_punctuation_and_out_of_lexicon_words(
    spark, imatch
):
    text = TEXTS[50]
    variants = [
        text,
        ", ".join(reversed(text.upper().split())),
        f"{text} {text} {VOCABULARY[0]} typoo",
    ]
    assert (
        len(
            set(
                values(
                    imatch.with_fingerprint(documents(spark, variants)), "fingerprint"
                )
            )
        )
        == 1
    )


def test_similarity_decreases_with_fraction_of_changed_words(spark, imatch):
    def compute_mean_similarity(fraction):
        splices = [
            (text, other, int(len(text) * fraction))
            for text, other in zip(TEXTS, TEXTS[1:])
        ]
        similarities = compute_similarities(
            spark,
            imatch,
            [
                (text, f"{other[:offset]} {text[offset:]}")
                for text, other, offset in splices
            ],
        )
        return sum(similarities) / len(similarities)

    slightly_changed, partly_changed, fully_changed = map(
        compute_mean_similarity, (0.02, 0.25, 1)
    )
    assert slightly_changed > 0.8 > partly_changed > 0.3 > 0.1 > fully_changed


def test_distinguishes_texts_without_lexicon_terms(spark, imatch):
    pairs = [
        ("unheard of", "never seen"),
        ("unheard of", "Of, unheard"),
        (None, ""),
        ("?!", ""),
        ("", "word"),
    ]
    assert compute_similarities(spark, imatch, pairs) == [0, 1, 1, 1, 0]


def test_join_and_broadcast_fingerprints_match_on_edge_cases(spark, imatch):
    rows = [
        (1, None),
        (2, ""),
        (None, "unheard of"),
        (3, TEXTS[9]),
        (3, TEXTS[9]),
        (4, generate_text(1, 200_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "fingerprint", lit("stale")
    )
    joined_df = replace(imatch, max_broadcast_terms=0).with_fingerprint(docs)
    broadcast_df = imatch.with_fingerprint(docs)
    assert joined_df.columns == broadcast_df.columns == docs.columns
    assert_rows_equal(joined_df, broadcast_df)


def test_model_fitted_on_empty_corpus_still_computes_fingerprints(spark):
    empty_model = IMatch.fit(documents(spark, []))
    assert empty_model.with_fingerprint(documents(spark, [])).isEmpty()
    assert compute_similarities(spark, empty_model, [("a b", "b a"), ("a", "b")]) == [
        1,
        0,
    ]
