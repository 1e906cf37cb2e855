"""Shared tokenizer fixtures for the corpus tests."""

import os

import pytest
from sentencepiece import SentencePieceProcessor

from reelsync.llm.queries import PIECE_MODEL


@pytest.fixture(scope="session")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer")
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="session")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)
