"""Fixtures for the tokenizer under test and a reference encoder from the tokenizers library."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from terrace.llm.tokens.tokenizer import DEFAULT_FILE, SharedTokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return SharedTokenizer(spark)


@pytest.fixture(scope="session")
def encode():
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
