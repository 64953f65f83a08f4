"""Shared sample corpus and tokenizer fixtures for the text operator tests."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from firmlake.session import settings


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that query plans match those for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
