"""I-Match fingerprints (Chowdhury et al., 2002) with randomized lexicons (Kołcz et al., 2004).

The lexicon contains the terms that are neither common nor rare in the corpus. A text's signature is the hash
of its sorted, distinct lexicon terms, so it is robust to changes in word order, case, punctuation, stop words
and typos. An additional signature is computed for each of several random subsets of the lexicon, and each is
unaffected by changes to terms outside its subset. Subset sizes range from two thirds of the lexicon down to
a tiny fraction, so that for a text of any length some subsets contain only a few of its terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    arrow_udf,
    col,
    collect_list,
    count,
    explode_outer,
    md5,
    reverse,
    size,
    split,
    struct,
    unhex,
    when,
    zip_with,
)

from terrace.functions.sqltext import quote
from terrace.llm.common.arrays import RaggedArray, find_sorted, splitmix64
from terrace.llm.common.cluster import prepare_workers, materialize
from terrace.llm.common.documents import sanitize_text
from terrace.llm.common.words import (
    iter_chunk_slices,
    hash_words,
    split_terms,
    make_text_udf,
)

_LARGEST_SUBSET = 2 / 3
_SMALLEST_SUBSET = 1 / 1500

# Similarity is computed over this many of the smallest subsets in which either text has a term.
_COMPARED_SUBSETS = 12


@dataclass(frozen=True)
class IMatch:
    """An I-Match model: a materialized ``lexicon`` of hashed terms and the settings for its random subsets.

    A lexicon of up to ``max_broadcast_terms`` terms (eight bytes each) is broadcast to the executors. A larger
    one is joined to the texts' terms instead, with identical results.
    """

    lexicon: DataFrame
    subsets: int = 48
    seed: int = 0
    max_broadcast_terms: int = 8_000_000

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        min_idf: float = 2.0,
        max_idf: float = 10.0,
        **settings: int,
    ) -> IMatch:
        """Build the lexicon from terms whose IDF, ln(rows / document frequency), is in [min_idf, max_idf].

        The lexicon size is at most e^max_idf times the average number of distinct terms per text, regardless
        of corpus size. Null texts are treated as empty, and duplicate rows are counted separately.
        """

        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in iter_chunk_slices(batch["text"]):
                    terms = split_terms(batch["text"][chunk])
                    counts = np.bincount(
                        terms.texts.distinct().values, minlength=len(terms.vocabulary)
                    )
                    yield pa.record_batch(
                        {"term": hash_words(terms.vocabulary), "docs": counts}
                    )

        prepare_workers(docs.sparkSession)
        num_docs = docs.count()
        partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
            count_terms, "term long, docs long"
        )
        doc_freqs = partial_counts.groupBy("term").agg(F.sum("docs").alias("docs"))
        lexicon = doc_freqs.where(
            col("docs").between(
                num_docs * math.exp(-max_idf), num_docs * math.exp(-min_idf)
            )
        )
        return cls(materialize(lexicon.select("term"), "lexicon"), **settings)

    def with_fingerprint(
        self, df: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add or replace a fingerprint column of colon-separated hexadecimal signatures.

        The first signature covers the full lexicon. A signature with no terms is an empty string. A text with
        no lexicon terms falls back to all of its terms, since all such texts would otherwise collide.
        Null texts and texts with no terms get only empty signatures.
        """
        num_subsets = self.subsets
        seed = self.seed
        lexicon = self._broadcast_lexicon
        if lexicon is None:
            return self._by_join(df, text_col, output_col)

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            terms = split_terms(texts)
            hashes = hash_words(terms.vocabulary)
            term_ids = terms.texts.distinct()
            in_lexicon, _ = find_sorted(lexicon.value, hashes)
            needs_fallback = term_ids.where(in_lexicon[term_ids.values]).lengths == 0
            selected_ids = term_ids.where(
                in_lexicon[term_ids.values] | term_ids.spread(needs_fallback)
            )
            return sign(selected_ids.lookup(hashes), num_subsets, seed)

        return df.withColumn(
            output_col,
            make_text_udf(compute_fingerprints, "string")(sanitize_text(text_col)),
        )

    @cached_property
    def _broadcast_lexicon(self) -> Broadcast | None:
        if self.lexicon.count() > self.max_broadcast_terms:
            return None
        return self.lexicon.sparkSession.sparkContext.broadcast(
            np.sort(self.lexicon.toArrow()["term"].to_numpy())
        )

    def _by_join(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        num_subsets, seed = self.subsets, self.seed

        def hash_distinct_terms(texts: pa.Array) -> pa.Array:
            terms = split_terms(texts)
            return (
                terms.texts.distinct().lookup(hash_words(terms.vocabulary)).to_arrow()
            )

        def compute_fingerprints(terms: pa.Array) -> pa.Array:
            return sign(RaggedArray.from_arrow(terms), num_subsets, seed)

        digest = unhex(md5(sanitize_text(text_col))).alias("digest")
        terms = make_text_udf(hash_distinct_terms, "array<long>")(
            sanitize_text(text_col)
        ).alias("terms")
        distinct_texts = df.select(digest, terms).dropDuplicates(["digest"])
        postings = distinct_texts.select("digest", explode_outer("terms").alias("term"))
        with_lexicon = postings.join(
            self.lexicon.withColumn("listed", col("term")), "term", "left"
        )
        selected_terms = when(count("listed") > 0, collect_list("listed")).otherwise(
            collect_list("term")
        )
        by_text = with_lexicon.groupBy("digest").agg(selected_terms.alias("terms"))
        fingerprints = by_text.select(
            "digest", arrow_udf(compute_fingerprints, "string")("terms").alias("signed")
        )
        joined = df.select(struct("*").alias("row"), digest).join(
            materialize(fingerprints, "fingerprints"), "digest"
        )
        return joined.select(
            col("row").withField(quote(output_col), col("signed")).alias("row")
        ).select("row.*")


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of matching signatures in the smallest subsets where either text has a term."""
    matches = zip_with(
        split(left, ":"),
        split(right, ":"),
        lambda x, y: when((x != "") | (y != ""), x == y),
    )
    compared = F.slice(reverse(array_compact(matches)), 1, _COMPARED_SUBSETS)
    return when(left == right, 1.0).otherwise(
        size(array_remove(compared, False)) / size(compared)
    )


def sign(terms: RaggedArray, num_subsets: int, seed: int) -> pa.Array:
    """Compute the fingerprint of each list of hashed terms."""
    terms = terms.distinct()
    keys = np.random.default_rng(seed).integers(2**62, size=num_subsets + 1) * 2 + 1
    sample_rates = [1.0, *np.geomspace(_LARGEST_SUBSET, _SMALLEST_SUBSET, num_subsets)]
    signatures = np.empty((len(terms), num_subsets + 1), ">i8")
    for subset_idx, (key, sample_rate) in enumerate(zip(keys, sample_rates)):
        # Multiplying by a random odd number gives each subset a different permutation of the terms.
        sampled = terms.where(
            (terms.values * key).view(np.uint64) <= int(sample_rate * 2**64) - 1
        )
        cumulative_hash = np.append(
            0, np.cumsum(splitmix64(sampled.values + key * (sampled.places() + 1)))
        )
        signatures[:, subset_idx] = np.diff(cumulative_hash[sampled.offsets])
    return pa.array(
        [row.tobytes().hex(":", 8).replace("0" * 16, "") for row in signatures],
        pa.string(),
    )
