"""Tokenize text on the executors using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import hashlib
import os
import threading
from array import array
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, SparkSession

from terrace.llm.common.arrays import RaggedArray, prefix_sums
from terrace.llm.common.cluster import prepare_workers, release_memory
from terrace.llm.common.words import make_text_udf, utf8_bytes
from terrace.llm.tokens.memo import PieceCache

DEFAULT_FILE = "byte_bpe_50k.json"

# An encoder and its cache use about 150 MB, which a worker releases after this idle timeout.
_IDLE_SECONDS = 5

# The overhead of a ``tokenizers`` call exceeds the cost of encoding a word, so batch about this many bytes per call.
_BYTES_PER_CALL = 1024


class SharedTokenizer:
    """A tokenizer definition, read on the driver and broadcast to the executors.

    ``path`` defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``. No special tokens are added, and any
    that appear in the input are encoded as ordinary text. ``version`` changes whenever the file does.
    """

    def __init__(self, spark: SparkSession, path: str | Path | None = None):
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = file.read_text(encoding="utf-8")
        self.version = (
            f"{file.stem}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
        )
        self._definition = spark.sparkContext.broadcast(definition)
        prepare_workers(spark)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text in a chunk."""
        return _ENCODER_CACHE.encode(self._definition.value, texts)

    def count(self, text: Column) -> Column:
        """Return the token count for each row of a non-null text column."""
        return make_text_udf(
            lambda texts: pa.array(self.encode(texts).lengths), "long"
        )(text)


class Encoder:
    """Encodes text in cached pieces, producing the same ids as ``tokenizers`` does for the whole text.

    A byte-level tokenizer never merges across pre-tokenization boundaries, so texts can safely be split
    there. For any other tokenizer, each text is a single piece.
    """

    def __init__(self, definition: str, cache_bits: int = 21):
        # Spark already runs one task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._may_cut = self._token_bytes is not None
        self._memo = PieceCache(
            self._encode_joined if self._may_cut else self._encode_each, cache_bits
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        content = utf8_bytes(texts)
        boundaries = (
            _find_safe_split_points(content)
            if self._may_cut
            else np.unique(content.offsets)
        )
        return self._memo.ids_of(
            RaggedArray(content.values, boundaries),
            np.searchsorted(boundaries, content.offsets),
        )

    def _encode_each(self, texts: RaggedArray) -> RaggedArray:
        content = texts.values.tobytes()
        ids = array("I")
        offsets = [0]
        for start, end in pairwise(texts.offsets.tolist()):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [content[start:end].decode()], add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            offsets.append(len(ids))
        return RaggedArray(np.frombuffer(ids, np.uint32), np.array(offsets, np.int64))

    def _encode_joined(self, pieces: RaggedArray) -> RaggedArray:
        """Encode concatenated pieces, then recover the piece boundaries from the tokens' byte lengths.

        A piece that starts with the whitespace before a word can safely be appended to any other piece.
        """
        starts = pieces.offsets[:-1]
        is_first = ~_is_whitespace_before_word(pieces)[starts] | (
            np.diff(starts // _BYTES_PER_CALL, prepend=-1) > 0
        )
        ids = self._encode_each(
            RaggedArray(pieces.values, pieces.offsets[np.append(is_first, True)])
        ).values
        return RaggedArray(
            ids, np.searchsorted(prefix_sums(self._token_bytes[ids]), pieces.offsets)
        )


class _EncoderCache:
    """Caches a worker's encoders across tasks and frees their memory after an idle timeout."""

    def __init__(self) -> None:
        self._encoders: dict[str, Encoder] = {}
        self._expiry: threading.Timer | None = None

    def encode(self, definition: str, texts: pa.Array) -> RaggedArray:
        if self._expiry:
            self._expiry.cancel()
        encoder = self._encoders[definition] = self._encoders.get(
            definition
        ) or Encoder(definition)
        encoded = encoder.encode(texts)
        self._expiry = threading.Timer(_IDLE_SECONDS, self._release)
        self._expiry.daemon = True
        self._expiry.start()
        return encoded

    def _release(self) -> None:
        self._encoders.clear()
        release_memory()


_ENCODER_CACHE = _EncoderCache()


def _token_bytes(tokenizer: tokenizers.Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    if not (
        isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and isinstance(model, tokenizers.models.BPE)
    ):
        return None
    if (
        tokenizer.normalizer is not None
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
    ):
        return None
    has_all_bytes = None not in map(model.token_to_id, pre_tokenizer.alphabet())
    has_added_words = not all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        model.continuing_subword_prefix
        or model.end_of_word_suffix
        or has_added_words
        or not has_all_bytes
    ):
        return None
    # A byte-level vocabulary represents each byte as one character.
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _find_safe_split_points(content: RaggedArray) -> np.ndarray:
    """Return byte offsets to split at: between texts, before a word's leading whitespace and after its last letter."""
    is_letter = _is_between(content.values | 0x20, 0x61, 0x7A)
    is_boundary = np.append(_is_whitespace_before_word(content), True)
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (content.values[1:] < 0x80)
    is_boundary[content.offsets] = True
    return np.flatnonzero(is_boundary)


def _is_whitespace_before_word(content: RaggedArray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that are followed by non-whitespace in the same text."""
    mask = (content.values == 0x20) | (content.values == 0x0A)
    next_byte = content.values[1:]
    # No whitespace character starts with a UTF-8 lead byte in these ranges.
    mask[:-1] &= (
        _is_between(next_byte, 0x21, 0x7E)
        | _is_between(next_byte, 0xC3, 0xE0)
        | _is_between(next_byte, 0xE4, 0xF4)
    )
    mask[content.offsets[content.offsets > 0] - 1] = False
    return mask


def _is_between(content: np.ndarray, lower: int, upper: int) -> np.ndarray:
    return (content >= lower) & (content <= upper)
