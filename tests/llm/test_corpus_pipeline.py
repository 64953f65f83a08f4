import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from firmlake.llm import queries
from firmlake.parallel import parallel_map
from tests.llm.corpus import (
    ODD_TEXTS,
    SCHEMAS,
    replace_random_words,
    make_df,
    random_text,
    with_colliding_columns,
    write_corpus,
)

QUERIES = [
    queries.document_shards,
    queries.nearest_neighbours,
    queries.token_files,
    queries.warc_archive,
    queries.near_duplicates,
    queries.bpe_round_trip,
    queries.document_languages,
    queries.benchmark_contamination,
    queries.repeated_passages,
    queries.url_verdicts,
]


def documents(texts):
    return [
        (doc_id, text, "xx", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = random_text(1, 60)
    benchmark_text = random_text(2, 15)
    original = random_text(3, 300)
    retained_texts = {
        0: original,
        1: f"{random_text(4, 90)} {passage}",
        2: f"{random_text(5, 40)}\n{passage} {random_text(6, 40)}",
    }
    dropped_texts = [
        original,
        replace_random_words(original, 1, 2),
        passage,
        f"{random_text(7, 50)} {benchmark_text}",
        "1 2 3",
        None,
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            *documents([*retained_texts.values(), *dropped_texts]),
            (99, "東京は晴れです", None, None, None),
        ],
        benchmark=[(1, benchmark_text)],
    )
    retained_texts[2] = retained_texts[2].replace(f"{passage} ", "")
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    assert {
        row.doc_id: row.ids for row in corpus_pipeline.run(spark, data_dir).collect()
    } == {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in retained_texts.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_schema(spark, tmp_path, name, stage):
    rows = documents([random_text(1, 80), *ODD_TEXTS])
    docs_df = with_colliding_columns(
        make_df(spark, [*rows, *rows[1:], (None,) * 5], SCHEMAS["documents"])
    )
    result_df = stage(spark, docs_df, write_corpus(tmp_path))
    result_rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and rows[0] in [
        row[:5] for row in result_rows
    ]
    assert all(row.n_chars == len(row.text) for row in result_rows if row.text)


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    jobs = [*QUERIES, corpus_pipeline.run]
    assert parallel_map(spark, lambda job: job(spark, data_dir).collect(), jobs) == [
        []
    ] * len(jobs)
