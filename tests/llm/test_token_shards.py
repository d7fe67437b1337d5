from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest

from terrace.llm import TokenShards
from terrace.llm.tokens.wavelet import WaveletMatrix
from terrace.session import temporary_settings
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal

END = 2
ROWS = [
    (-(2**63), "<|endoftext|> #"),
    *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(80)),
    *[(80, "the same again")] * 3,
    (81, None),
    (2**63 - 1, generate_text("long", 50_000)),
    (None, "without an id"),
]


@pytest.mark.parametrize(
    ("length", "symbols"),
    [(0, 1), (1, 1), (511, 2), (512, 256), (513, 257), (9_000, 70_000)],
)
def test_wavelet_matrix_queries_match_plain_array(length, symbols):
    rng = np.random.default_rng(length)
    ids = (3 * rng.permutation(np.resize(rng.permutation(symbols), length))).astype(
        np.uint32
    )
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in [1, *ids[:20].tolist()]:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.rank(token, np.arange(length + 1)).tolist() == [
            0,
            *np.cumsum(ids == token),
        ]


@pytest.fixture(scope="module")
def shards(spark, tokenizer, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "corpus")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        TokenShards.write(
            with_conflicting_columns(documents(spark, ROWS[::-1])),
            path,
            tokenizer,
            END,
            shard_tokens=500,
        )
    return TokenShards(spark, path)


@pytest.fixture(scope="module")
def sequence(encode):
    """Return (token, doc_id, offset within the document) for every token, in corpus order."""
    return [
        (token, doc_id, offset)
        for doc_id, text in ROWS
        for offset, token in enumerate([*encode(text), END])
    ]


def test_documents_round_trip_in_order_across_shards(shards, encode):
    encoded = [[*encode(text), END] for _, text in ROWS]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(ROWS, starts, encoded)
    ]
    assert_rows_equal(shards.documents(), expected)
    files = list(Path(shards.path, "shards").glob("*.parquet"))
    assert len(files) > 12 and max(file.stat().st_size for file in files) < 1.25 * max(
        map(len, encoded)
    )


def test_shards_support_token_lookup_counts_and_occurrences(shards, sequence):
    tokens = [token for token, *_ in sequence]
    positions = [*range(0, len(tokens), 97), len(tokens) - 1]
    query_tokens = [END, tokens[500], 50_000]
    assert_rows_equal(
        shards.tokens_at([-1, *positions, len(tokens)]),
        [(pos, tokens[pos]) for pos in set(positions)],
    )
    assert_rows_equal(
        shards.counts(query_tokens),
        [(token, tokens.count(token)) for token in query_tokens],
    )
    assert_rows_equal(
        shards.occurrences(END),
        [
            (pos, *location)
            for pos, (token, *location) in enumerate(sequence)
            if token == END
        ],
    )


def test_empty_corpus_has_no_documents(spark, tokenizer, tmp_path):
    assert (
        TokenShards.write(documents(spark, []), str(tmp_path / "empty"), tokenizer, END)
        .documents()
        .isEmpty()
    )
