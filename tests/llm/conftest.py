"""Shared fixtures for tokenizer file paths."""

import pytest

from orderloom.llm import settings
from orderloom.llm.tokenizer import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return resolve_tokenizer_path(settings.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return resolve_tokenizer_path(settings.WORD_TOKENIZER)
