from collections import Counter
from hashlib import sha256

import pyarrow as pa
from tokenizers import Tokenizer

from firmlake.llm import queries
from firmlake.llm.chunked_bpe import Chunks, decode_documents, encode_documents
from tests.llm.corpus import (
    ODD_TEXTS,
    get_executed_plan,
    make_df,
    random_text,
    with_colliding_columns,
)


def test_passage_chunks_are_independent_of_offset():
    passage = random_text(1, 4000)
    standalone_chunks = Chunks(pa.array([passage]), 256).texts.to_pylist()
    texts = pa.array(["x", f"{random_text(2, 33)} {passage} {random_text(3, 9)}"])
    embedded_chunks = Chunks(texts, 256).texts.to_pylist()
    assert len(standalone_chunks) > 40 and set(standalone_chunks[2:-2]) <= set(
        embedded_chunks
    )


def test_edge_case_round_trip_matches_reference_tokenizer(spark, tokenizer_path):
    long_text = random_text(1, 60_000)
    texts = [
        *ODD_TEXTS,
        long_text,
        long_text[777:],
        "東京" * 9000,
        " " * 3000 + "a",
        "\n".join(ODD_TEXTS[1:]),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (3, "one"),
        (3, "another text"),
        (10, long_text),
    ]
    docs_df = with_colliding_columns(make_df(spark, rows))
    actual = encode_documents(
        docs_df, tokenizer_path, chunk_bytes=300, with_decoded=True
    ).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in actual
    ) == Counter(
        (doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )


def test_reuses_only_chunks_shared_across_documents(spark):
    passage = random_text(1, 3000)
    rows = [(n, f"{random_text(10 + n, 50 * n)} {passage}") for n in range(6)] + [
        (9, random_text(2, 3000))
    ]
    encoded_df = encode_documents(
        make_df(spark, rows), queries.default_tokenizer_path()
    )
    *overlapping_rows, unique_row = sorted(encoded_df.collect())
    assert all(row.n_reused >= 0.7 * row.n_chunks for row in overlapping_rows)
    assert unique_row.n_reused == 0 < unique_row.n_chunks


def test_decoding_skips_invalid_token_ids(spark, tokenizer_path):
    ids_df = make_df(
        spark,
        enumerate([None, [], [320, None, 10**6, -1, 321]]),
        "n int, ids array<int>",
    )
    decoded = [
        row.decoded
        for row in sorted(decode_documents(ids_df, tokenizer_path).collect())
    ]
    assert decoded == ["", "", Tokenizer.from_file(tokenizer_path).decode([320, 321])]


def test_sample_matches_reference_tokenizer_and_shuffles_text_once(
    spark, sample_dir, sample_documents, no_broadcasts
):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    expected = []
    for doc in sample_documents:
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert sorted(row[:4] for row in result_df.collect()) == sorted(expected)
    assert get_executed_plan(result_df).count("MapInArrow _compress") == 1
