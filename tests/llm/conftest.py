from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from ledgercheck.llm.tokenizing import default_tokenizer
from tests.llm.samples import make_documents


@pytest.fixture
def documents(spark):
    """Build a documents DataFrame from texts (with IDs from 0) or ``(doc_id, text)`` pairs."""
    return lambda rows: make_documents(spark, rows)


@pytest.fixture(scope="session")
def token_ids():
    """Encode a text directly with the tokenizer and return its token IDs."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
