"""Five-stage pipeline from raw documents to token ids. Each stage consumes the previous output.

A stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory. All stages but the last
return the columns of ``documents``. Every stage accepts null values, duplicate rows and an empty
table; see the operators' docstrings for how these are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from firmlake.llm.chunked_bpe import encode_documents
from firmlake.llm.decontamination import decontaminate
from firmlake.llm.frames import frugal_steps, pack_row
from firmlake.llm.language_id import LETTER, fit_language_model, detect_language
from firmlake.llm.near_dedup import drop_near_duplicates
from firmlake.llm.queries import default_tokenizer_path, table
from firmlake.llm.substring_dedup import remove_repeated_passages
from firmlake.scratch import materialize

# Below this score, phrases matched in a text's best-fitting language average under two bytes.
MIN_LANGUAGE_FIT_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages.

    If no document is labelled, only documents without letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.references:
        return docs.filter(col("text").rlike(LETTER))
    return docs.filter(
        detect_language(spark, model, col("text")).fit >= MIN_LANGUAGE_FIT_SCORE
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% similarity of five-word shingles, keeping the lowest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages and drop documents that become empty as a result."""
    packed_df = docs.select("doc_id", "text", pack_row(docs, "text"))
    cleaned_df = remove_repeated_passages(packed_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return cleaned_df.select(*(row[name].alias(name) for name in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return (doc_id, n_tokens, ids)."""
    encoded_df = encode_documents(docs, default_tokenizer_path())
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet."""
    docs = table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with frugal_steps(spark) as materialize_result:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))
