import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from firmlake.llm import tokenizer as tokenizer_module
from firmlake.llm.chunked_bpe import Chunks
from firmlake.llm.tokenizer import BatchTokenizer, SharedTokenizer
from tests.llm.corpus import ODD_TEXTS, random_text

FILES = st.sampled_from(["word_bpe_49k.json", "byte_bpe_50k.json"])
FRAGMENTS = st.sampled_from(
    [
        *"   \n\t.,!?'",
        "the",
        "ing",
        "'s",
        "Σ",
        "\u0301",
        "\u00a0",
        "\u2003",
        "7",
        "<|endoftext|>",
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3), max_size=150).map("".join), max_size=4
)


@cache
def batch_tokenizer(name: str) -> BatchTokenizer:
    return BatchTokenizer(Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8"))


def assert_matches_library(
    tokenizer: BatchTokenizer, packed_ids: pa.Array, texts: list
) -> None:
    assert [
        np.frombuffer(ids, tokenizer.id_type).tolist() for ids in packed_ids.to_pylist()
    ] == [
        tokenizer.library.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(FILES, TEXTS)
def test_per_word_encoding_matches_library(name, texts):
    tokenizer = batch_tokenizer(name)
    assert_matches_library(
        tokenizer, tokenizer.encode(pa.array(texts, pa.string())), texts
    )


@settings(deadline=None, max_examples=300)
@given(FILES, TEXTS, st.sampled_from([8, 40, 200]))
def test_chunked_encoding_matches_library(name, texts, chunk_bytes):
    texts = [
        f"{random_text(n, 20)} {text} {text[::-1]}" * 3 for n, text in enumerate(texts)
    ]
    tokenizer = batch_tokenizer(name)
    chunks = Chunks(pa.array(texts, pa.string()), chunk_bytes)
    assert_matches_library(
        tokenizer, chunks.join(tokenizer.encode(chunks.texts), tokenizer), texts
    )


def test_chunk_boundary_repair_reencodes_small_fraction_of_prose(monkeypatch):
    tokenizer = batch_tokenizer("word_bpe_49k.json")
    texts = [random_text(1, 20_000)]
    chunks = Chunks(pa.array(texts), 1024)
    ids = tokenizer.encode(chunks.texts)
    encode = tokenizer.encode
    reencoded = []
    monkeypatch.setattr(
        tokenizer, "encode", lambda batch: reencoded.append(batch) or encode(batch)
    )
    assert_matches_library(tokenizer, chunks.join(ids, tokenizer), texts)
    assert (
        len(ids) > 50 and sum(batch.nbytes for batch in reencoded) < len(texts[0]) / 10
    )


def test_word_cache_eviction_does_not_change_output(monkeypatch):
    monkeypatch.setattr(tokenizer_module, "_REMEMBERED_BYTES", 100)
    tokenizer = batch_tokenizer("word_bpe_49k.json")
    for texts in (ODD_TEXTS, [random_text(1, 500)], ODD_TEXTS[::-1]):
        assert_matches_library(tokenizer, tokenizer.encode(pa.array(texts)), texts)


def test_rejects_tokenizer_that_depends_on_adjacent_words(spark, tmp_path):
    tokenizer = Tokenizer.from_str(
        batch_tokenizer("byte_bpe_50k.json").library.to_str()
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "changed.json"))
    with pytest.raises(ValueError, match="neighboring words"):
        SharedTokenizer(spark, str(tmp_path / "changed.json"))
