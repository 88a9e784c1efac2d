import os

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.tokens import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that calls the `tokenizers` library directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"
