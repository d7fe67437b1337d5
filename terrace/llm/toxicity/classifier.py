"""Fit the toxicity network on labelled documents, calibrate it by language and apply it to a corpus."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from terrace.llm.common.cluster import release_memory, seeded_sample, stored_steps
from terrace.llm.common.documents import join_on_id_and_hash, text_hash, sanitize_text
from terrace.llm.common.words import make_text_udf
from terrace.llm.toxicity.network import NetworkSettings, TextCnn

DEFAULT_THRESHOLD = 0.3

# One fold of the labelled texts is held out from training to calibrate the thresholds.
_CALIBRATION_FOLDS = 5

# A language needs at least this many holdout texts per class to get its own threshold, tuned in steps of 0.01.
_MIN_CALIBRATION_TEXTS = 10
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fixed-size broadcast network with per-language toxicity thresholds."""

    network: Broadcast
    thresholds: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: NetworkSettings = NetworkSettings(),
        max_texts_per_class: int = 4_000,
        max_bytes_per_class: int = 16_000_000,
    ) -> ToxicityClassifier:
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        The network is trained on the driver, using a seeded sample of each class capped by the two
        ``max_`` parameters. Thresholds are calibrated on the full holdout set.

        Null ids and null labels are ignored. Identical texts are deduplicated and treated as toxic if any
        copy is labelled toxic. With no labelled texts, nothing is classified as toxic.
        """
        doc_labels = labels.where(col("toxic").cast("int").isin(0, 1)).select(
            "doc_id", col("toxic").cast("int")
        )
        doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
        texts = docs.select("doc_id", "text", col("lang").cast("string"))
        text_stats = texts.select(
            "doc_id", text_hash(), octet_length(sanitize_text()).alias("bytes")
        ).distinct()
        agg_exprs = (
            F.min("doc_id").alias("doc_id"),
            F.max("bytes").alias("bytes"),
            F.max("label").alias("label"),
        )
        is_holdout = pmod("text_hash", lit(_CALIBRATION_FOLDS)) == 0

        with stored_steps(docs.sparkSession, "toxicity") as checkpoint:
            labelled = checkpoint(
                text_stats.join(doc_labels, "doc_id")
                .groupBy("text_hash")
                .agg(*agg_exprs)
            )
            train = labelled.where(~is_holdout)
            class_counts = Counter(dict(train.groupBy("label").count().collect()))
            sample = checkpoint(
                _draw_sample(
                    train,
                    class_counts,
                    max_texts_per_class,
                    max_bytes_per_class,
                    settings.seed,
                )
            )
            network = _fit_network(
                join_on_id_and_hash(texts, sample, "inner"), class_counts, settings
            )
            classifier = cls(docs.sparkSession.sparkContext.broadcast(network))
            del network
            release_memory()
            holdout = join_on_id_and_hash(texts, labelled.where(is_holdout), "inner")
            scored = holdout.select(
                "lang", "label", classifier._scorer()(sanitize_text()).alias("score")
            )
            return replace(classifier, thresholds=calibrate(scored))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the full-text ``score``, the language's ``threshold`` and ``toxic`` for each input row.

        The score is between 0 and 1 and depends only on the text; null text is treated as empty. Null or
        uncalibrated languages use ``DEFAULT_THRESHOLD``. No shuffle is required.
        """
        score = self._scorer()(sanitize_text()).alias("score")
        scored = docs.select("doc_id", score, self._threshold().alias("threshold"))
        return scored.withColumn("toxic", col("score") >= col("threshold"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that ``score`` flags as toxic, preserving all columns."""
        return docs.where(self._scorer()(sanitize_text()) < self._threshold())

    def _scorer(self) -> Callable[[Column], Column]:
        network = self.network
        return make_text_udf(
            lambda texts: pa.array(network.value.scores(texts)), "double"
        )

    def _threshold(self) -> Column:
        languages = lit(list(self.thresholds)).cast("array<string>")
        threshold_map = map_from_arrays(
            languages, lit(list(self.thresholds.values())).cast("array<double>")
        )
        return coalesce(
            try_element_at(threshold_map, col("lang").cast("string")),
            lit(DEFAULT_THRESHOLD),
        )


def calibrate(scored: DataFrame) -> dict[str, float]:
    """Return the threshold that maximizes F1 for each language, given rows of ``lang``, ``label`` and ``score``.

    Ties go to the threshold closest to the default. Only score histograms are shuffled.
    """
    step, label = col("step"), col("label")
    binned = scored.where("lang IS NOT NULL").withColumn(
        "bin", floor(col("score") * _THRESHOLD_STEPS)
    )
    histograms = binned.groupBy("lang", "label", "bin").agg(count("*").alias("texts"))
    candidates = histograms.withColumn(
        "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("texts")).otherwise(0))

    is_flagged = col("bin") >= step
    f1 = try_divide(
        2 * count_where(is_flagged & (label == 1)),
        count_where(is_flagged) + count_where(label == 1),
    )
    minority_count = least(count_where(label == 0), count_where(label == 1))
    metrics = candidates.groupBy("lang", "step").agg(
        f1.alias("f1"), minority_count.alias("rarer_class")
    )
    threshold = step / _THRESHOLD_STEPS
    best = max_by(threshold, struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), step))
    return dict(
        metrics.where(col("rarer_class") >= _MIN_CALIBRATION_TEXTS)
        .groupBy("lang")
        .agg(best)
        .collect()
    )


def _draw_sample(
    labelled: DataFrame,
    class_counts: Counter,
    max_texts: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    eligible = labelled.where(col("bytes") <= max_bytes).withColumn(
        "draw", xxhash64("text_hash", lit(seed))
    )
    clean, toxic = (
        seeded_sample(
            eligible.where(col("label") == label),
            class_counts[label],
            max_texts,
            col("draw"),
        )
        for label in (0, 1)
    )
    sample = clean.union(toxic).withColumn(
        "so_far", F.sum("bytes").over(Window.partitionBy("label").orderBy("draw"))
    )
    return sample.where(col("so_far") <= max_bytes)


def _fit_network(
    sample: DataFrame, class_counts: Counter, settings: NetworkSettings
) -> TextCnn:
    table = (
        sample.select("text_hash", "label", sanitize_text().alias("text"))
        .distinct()
        .toArrow()
        .sort_by("text_hash")
    )
    labels = table["label"].to_numpy()
    sample_counts = np.bincount(labels, minlength=2)
    clean_weight, toxic_weight = (
        (class_counts[label] + 1) / (sample_counts[label] + 1) for label in (0, 1)
    )
    return TextCnn(settings).fit(
        table["text"].combine_chunks(), labels, math.log(toxic_weight / clean_weight)
    )
