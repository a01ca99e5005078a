"""Shared tokenizer and dataset fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallybook.llm.bpe import ByteBpe
from tallybook.llm.queries import TOKENIZER_FILE


def _folder(env_var: str) -> Path:
    if env_var not in os.environ:
        pytest.skip(f"{env_var} is not set")
    return Path(os.environ[env_var])


@pytest.fixture(scope="session")
def tokenizer():
    return ByteBpe.load(TOKENIZER_FILE, str(_folder("TOKENIZER_DIR")))


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(str(_folder("TOKENIZER_DIR") / TOKENIZER_FILE))


@pytest.fixture(scope="session")
def corpus_dir():
    return str(_folder("TEST_DATA_DIR") / "sf0.01")
