import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from firmlake.llm import queries, token_files
from firmlake.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import ODD_TEXTS, make_df, random_text, with_colliding_columns


def expected_token_stream(rows, tokenizer_path, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, start, ids
        start += len(ids)


def test_sample_round_trips_in_order(spark, sample_dir, sample_documents):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    assert sorted(queries.token_files(spark, sample_dir).collect()) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected_token_stream(
            rows, queries.default_tokenizer_path(), 1
        )
    ]


@pytest.mark.parametrize(("length", "end_id"), [(1, 1), (37, 70_000)])
def test_edge_case_rows_round_trip(spark, tmp_path, monkeypatch, length, end_id):
    monkeypatch.setattr(token_files, "_TOKENS_PER_BATCH", 500)
    texts = [*ODD_TEXTS, random_text(1, 30_000), '"" the quote has the id 1']
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (3, "one"),
        (3, "another"),
        (-5, "first"),
    ]
    output_dir = str(tmp_path / "with space")
    tokenizer_path = queries.default_tokenizer_path()
    write_token_files(
        with_colliding_columns(make_df(spark, rows)),
        output_dir,
        tokenizer_path,
        end_id,
        length,
    )
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert actual == list(expected_token_stream(rows, tokenizer_path, end_id))


def test_sequences_support_zero_copy_random_access(
    spark, tmp_path, monkeypatch, tokenizer_path
):
    monkeypatch.setattr(token_files, "_TOKENS_PER_BATCH", 640)
    rows = [(1, random_text(1, 2000))]
    manifest_df = write_token_files(
        make_df(spark, rows), str(tmp_path), tokenizer_path, 1, 64
    )
    (entry,), ((_, _, ids),) = manifest_df.collect(), expected_token_stream(
        rows, tokenizer_path, 1
    )
    with pa.memory_map(str(tmp_path / entry.file)) as source:
        buffer = source.read_buffer()
        sequences = TokenFile(source)
        assert len(sequences) == entry.n_sequences == -(-len(ids) // 64)
        for index in (len(sequences) - 1, 0, 25):
            tokens, mask = sequences[index]
            assert (
                len(tokens) == 64
                and 0 < tokens.ctypes.data - buffer.address < buffer.size
            )
            assert (
                tokens[mask.to_pylist()].tolist() == ids[64 * index : 64 * (index + 1)]
            )


def test_ignores_orphaned_file_from_failed_task_attempt(spark, tmp_path):
    docs_df = make_df(spark, [(1, "kept once")])
    entry = write_token_files(
        docs_df, str(tmp_path), queries.default_tokenizer_path(), 1
    ).first()
    shutil.copy(tmp_path / entry.file, tmp_path / "000000-lost.arrow")
    assert read_token_files(spark, str(tmp_path)).count() == 1
