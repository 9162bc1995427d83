import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from almanark.llm.tokenizer import DEFAULT_FILE, ByteTokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return ByteTokenizer()


@pytest.fixture(scope="session")
def true_ids():
    """Return a function that encodes a full text to token ids with the reference ``tokenizers`` library."""
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
