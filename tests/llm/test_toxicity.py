import random

import numpy as np
import pyarrow as pa
import pytest

from terrace.llm import ToxicityClassifier
from terrace.llm.toxicity.classifier import DEFAULT_THRESHOLD, calibrate
from terrace.llm.toxicity.network import NetworkSettings, TextCnn
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, values

# Synthetic insults in two languages, used only for testing.
INSULTS = {"en": ["grobnak", "snarfle", "blurgh"], "de": ["quatz", "knorzig"]}
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
SMALL_NETWORK_SETTINGS = NetworkSettings(buckets=2**17)


def insert_words(text, extra_words, rng):
    words = text.split()
    for word in extra_words:
        words.insert(rng.randrange(len(words) + 1), word)
    return " ".join(words)


def generate_labelled_rows(doc_ids):
    rng = random.Random(doc_ids[0])
    for doc_id in doc_ids:
        lang = rng.choice(list(INSULTS))
        is_toxic = doc_id % 5 == 0
        insults = rng.choices(INSULTS[lang], k=rng.randint(1, 3) * is_toxic)
        yield (
            doc_id,
            insert_words(generate_text(doc_id, 80), insults, rng),
            lang,
        ), is_toxic


@pytest.fixture(scope="module")
def classifier(spark):
    rows, labels = zip(*generate_labelled_rows(range(1_500)))
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 1), (9_999, 1)]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [*enumerate(map(int, labels)), *edge_case_labels]
    )
    return ToxicityClassifier.fit(
        documents(spark, rows),
        labels_df,
        SMALL_NETWORK_SETTINGS,
        max_texts_per_class=400,
    )


def test_classifies_held_out_documents_accurately(spark, classifier):
    rows, labels = zip(*generate_labelled_rows(range(2_000, 3_000)))
    predictions = dict(
        classifier.score(documents(spark, rows)).select("doc_id", "toxic").collect()
    )
    assert (
        np.mean([predictions[row[0]] == label for row, label in zip(rows, labels)])
        > 0.995
    )
    assert classifier.thresholds.keys() == INSULTS.keys()


def test_score_depends_only_on_full_text(spark, classifier):
    long_text = generate_text("long", 100_000)
    clean_rows = [
        (1, None, None),
        (1, "", "xx"),
        (None, "fine", "en"),
        (None, "fine", "en"),
        (2, long_text, "de"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*clean_rows, (2, f"{long_text} GROBNAK!", "en"), (None, "quatz", None)],
        )
    )
    non_toxic_df = classifier.drop_toxic(docs_df)
    assert non_toxic_df.columns == docs_df.columns
    assert_rows_equal(non_toxic_df.select("doc_id", "text", "lang"), clean_rows)
    [(score, threshold)] = (
        classifier.score(docs_df)
        .where("doc_id = 1")
        .select("score", "threshold")
        .distinct()
        .collect()
    )
    assert 0 < score < threshold == DEFAULT_THRESHOLD


def test_wider_conv_filters_learn_toxic_phrase_of_benign_words():
    rng = random.Random(0)
    labels = np.arange(1_600) % 2
    phrases = [["go away"] if label else ["away", "go"] for label in labels]
    texts = pa.array(
        [
            insert_words(generate_text(seed, 12), phrase, rng)
            for seed, phrase in enumerate(phrases)
        ]
    )
    network = TextCnn(NetworkSettings(buckets=2**17, least_steps=600)).fit(
        texts[:1_200], labels[:1_200]
    )
    assert np.mean((network.scores(texts[1_200:]) >= 0.5) == labels[1_200:]) > 0.9


def test_calibrates_threshold_for_each_language_with_enough_labels(spark):
    scores = {
        "loud": (0.604, 0.9),
        "quiet": (0.01, 0.104),
        "plain": (0.1, 0.9),
        None: (0.7, 0.9),
    }
    rows = [
        (lang, label, class_scores[label])
        for lang, class_scores in scores.items()
        for label in (0, 1)
    ] * 10
    scored_df = make_df(
        spark,
        "lang STRING, label INT, score DOUBLE",
        [*rows, ("rare", 1, 0.9), ("rare", 0, 0.8)],
    )
    assert calibrate(scored_df) == {
        "loud": 0.61,
        "quiet": 0.1,
        "plain": DEFAULT_THRESHOLD,
    }


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0), (2, 0)]], ids=["no labels", "only clean labels"]
)
def test_flags_no_documents_when_trained_without_toxic_examples(spark, labels):
    docs_df = documents(spark, ["some text", "other text", "more text", None])
    classifier = ToxicityClassifier.fit(
        docs_df,
        make_df(spark, LABEL_SCHEMA, labels),
        NetworkSettings(buckets=64, least_steps=20),
    )
    assert values(classifier.score(docs_df), "toxic") == [False] * 4
    assert classifier.drop_toxic(documents(spark, [])).isEmpty()
