"""Fixtures for the tokenizer vocabulary and a small synthetic corpus."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from skyledger.llm.tokenizing import DEFAULT_VOCABULARY_FILE, Vocabulary
from tests.llm.corpus import DOCUMENT_COLUMNS, generate_mixed_documents


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(spark, tokenizer_dir):
    return Vocabulary(spark, str(tokenizer_dir / DEFAULT_VOCABULARY_FILE))


@pytest.fixture(scope="session")
def ids_of(tokenizer_dir):
    """Return a function that encodes text to token IDs with the reference tokenizer."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_VOCABULARY_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    table = pa.table(list(zip(*generate_mixed_documents())), names=DOCUMENT_COLUMNS)
    pq.write_table(table, output_dir / "documents.parquet")
    return str(output_dir)
