import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lexloom.llm.byte_bpe import DEFAULT_TOKENIZER
from lexloom.llm.piece_model import DEFAULT_MODEL
from tests.llm.corpus import tokenizer_path


@pytest.fixture(scope="session")
def piece_library():
    return SentencePieceProcessor(model_file=tokenizer_path(DEFAULT_MODEL))


@pytest.fixture(scope="session")
def byte_library():
    return Tokenizer.from_file(tokenizer_path(DEFAULT_TOKENIZER))
