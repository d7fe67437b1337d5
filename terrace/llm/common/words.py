"""Vectorized tokenization of Arrow text columns, a few megabytes at a time and without a Python call per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from terrace.llm.common.arrays import RaggedArray
from terrace.llm.common.cluster import prepare_workers

# Bytes of text a task processes at once. This bounds its memory use regardless of Spark's batch size.
CHUNK_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: a ``vocabulary`` of distinct words, and each text as a list of indices into it."""

    vocabulary: pa.Array
    texts: RaggedArray


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices that split a column into chunks of roughly ``min(max_bytes, CHUNK_BYTES)`` bytes."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // min(max_bytes, CHUNK_BYTES))) + 1
    yield from (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )
    # Arrow's pool retains freed memory, and Spark reuses this worker for tasks that need it outside the pool.
    pa.default_memory_pool().release_unused()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column chunk by chunk. Texts must be non-null."""
    prepare_workers(SparkSession.active())

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return arrow_udf(apply_in_chunks, return_type)


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text, using ASCII whitespace as the delimiter."""
    text_bytes = utf8_bytes(texts)
    is_space = (text_bytes.values == 0x20) | (
        (text_bytes.values >= 0x09) & (text_bytes.values <= 0x0D)
    )
    follows_boundary = np.append(True, is_space)
    follows_boundary[text_bytes.offsets] = True
    return pa.array(text_bytes.where(follows_boundary[:-1] & ~is_space).lengths)


def word_count(text: Column) -> Column:
    """Apply ``count_words`` to a Spark column."""
    return make_text_udf(count_words, "long")(text)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, without normalizing the words."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(tokens.flatten())
    codes = RaggedArray.of_lengths(
        encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()
    )
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    return TokenizedTexts(encoded.dictionary, codes.where(is_word[codes.values]))


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric terms. Each distinct word is normalized only once."""
    words = split_words(texts)
    terms = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", " "
        )
    )
    return TokenizedTexts(terms.vocabulary, words.texts.expand(terms.texts))


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    ).view(np.int64)
