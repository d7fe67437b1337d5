import os
import random
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import length
from tokenizers import ByteLevelBPETokenizer, Tokenizer

from terrace.llm import TokenRollup, word_count
from terrace.llm.tokens.tokenizer import DEFAULT_FILE, Encoder
from terrace.tables.store import Store
from terrace.tables.table import Table
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, with_failing_column, get_table_versions


@pytest.mark.parametrize("memo_bits", [8, 16], ids=["overfull memo", "roomy memo"])
@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_reference_tokenizer(file, memo_bits):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file).read_text()
    rng = random.Random(0)
    encoder = Encoder(tokenizer_json, memo_bits)
    reference = Tokenizer.from_str(tokenizer_json)
    reference.encode_special_tokens = True
    fragments = [
        *"   \n\t\x1c\x85\xa0\u2003\u3000.,!?'é字🙂1\0",
        "word",
        "The",
        "'s",
        "ll",
        "<|endoftext|>",
    ]
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2_000)
        ]
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(["skipped", *texts])[1:])
        ] == expected


def test_uncached_words_are_encoded_in_batches(encode):
    encoder = Encoder(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE).read_text())
    rng = random.Random(0)
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    text = "".join(
        rng.choice([" ", ".\n"]) + "".join(rng.choices("aeéñöst", k=8))
        for _ in range(5_000)
    )
    assert encoder.encode(pa.array([text])).values.tolist() == encode(text)
    assert 0 < tokenizer_spy.encode_batch_fast.call_count < 100


@pytest.mark.parametrize("added", [[], ["a-b", "b a"]], ids=["plain", "added words"])
def test_batched_encoding_preserves_piece_boundaries(added):
    fragments = [*"  \n\n\r\t\xa0ab'sé1-.\0", "ll", "字"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(20_000)]
    # Train on the test texts so that BPE merges any sequence the pre-tokenizer does not split.
    reference = ByteLevelBPETokenizer()
    reference.train_from_iterator(
        texts, vocab_size=3_000, min_frequency=1, show_progress=False
    )
    reference.add_tokens(added)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        ids.tolist() for ids in Encoder(reference.to_str(), 8).encode(pa.array(texts))
    ] == expected


def test_incremental_totals_match_full_recount_after_upserts_and_deletes(
    spark, store, tokenizer, encode
):
    rollup, rng, corpus = (
        TokenRollup(store, {"bpe": tokenizer.count, "words": word_count}),
        random.Random(0),
        {},
    )
    for batch_id in range(3):
        texts = [
            None,
            "",
            " \x0b",
            "a\xa0b",
            generate_text(batch_id, 60_000),
            *(generate_text(rng.random(), 9) for _ in range(20)),
        ]
        upserted_ids, deleted_ids = rng.sample(range(40), len(texts)), rng.sample(
            range(50), 10
        )
        rows = [
            (*doc, rng.choice(["en", None]), rng.choice(["a", "b", None]))
            for doc in zip(upserted_ids, texts)
        ]
        rollup.commit(
            batch_id,
            with_conflicting_columns(documents(spark, rows * 2)),
            documents(spark, [*zip(deleted_ids)] * 2),
        )
        corpus = {
            doc_id: row for doc_id, row in corpus.items() if doc_id not in deleted_ids
        } | {r[0]: r for r in rows}

        doc_counts, token_counts = Counter(), Counter()
        for _, text, lang, source in corpus.values():
            for name, count in (
                ("bpe", len(encode(text))),
                ("words", len((text or "").encode().split())),
            ):
                doc_counts[source, lang, name] += 1
                token_counts[source, lang, name] += count
        assert_rows_equal(
            rollup.totals(),
            [(*group, doc_counts[group], token_counts[group]) for group in doc_counts],
        )


def test_commit_is_idempotent_and_drops_empty_groups(spark, store):
    rollup = TokenRollup(store, {"letters": length})
    rollup.commit(
        1, documents(spark, [(1, "abc", "en", "gone"), (None, "ab"), (None, "ab")])
    )
    rollup.commit(2, deletes=documents(spark, [(1,), (None,)]))
    rollup.commit(3, documents(spark, []))
    versions_before = get_table_versions(store)
    TokenRollup(Store(spark, store.root), {"letters": length}).commit(
        1, documents(spark, ["again"])
    )
    assert get_table_versions(store) == versions_before
    assert_rows_equal(rollup.totals(), [("web", "en", "letters", 2, 4)])


def test_retry_counts_batch_once_on_failure_before_or_after_ledger_write(
    spark, store, monkeypatch
):
    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    rollup = TokenRollup(store, {"letters": length})
    docs_df = documents(spark, ["abc"])
    with pytest.raises((PySparkException, Py4JJavaError), match="task lost"):
        rollup.commit(1, with_failing_column(docs_df, "text"))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Table, "overwrite", raise_interrupt)
        rollup.commit(1, docs_df)
    assert rollup.totals().isEmpty()
    rollup.commit(1, docs_df)
    assert_rows_equal(rollup.totals(), [("web", "en", "letters", 1, 3)])
