"""Small tables for the training-text tests."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table from texts or (id, text) pairs."""

    def make(*rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
