"""Tokenizer fixtures, loaded from ``TOKENIZER_DIR``."""

import pytest

from metercast.llm.tokenizer import BYTE_BPE, WORD_BPE, load_tokenizer


@pytest.fixture(scope="session")
def word_bpe():
    return load_tokenizer(WORD_BPE)


@pytest.fixture(scope="session")
def byte_bpe():
    return load_tokenizer(BYTE_BPE)
