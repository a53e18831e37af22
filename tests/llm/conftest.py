"""Reference tokenizer fixture for the encoding tests."""

import pytest
from tokenizers import Tokenizer

from smelthouse.llm.tokenizer import read_definition


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_str(read_definition(None))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
