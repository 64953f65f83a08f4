"""Queries that run each operator on a full table with its production parameters.

The data directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``pages``
(page_id, url, html), ``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text). Large
outputs are reported as digests so that runs are easy to compare. Files are written to a new
directory under ``spark.checkpoint.dir`` unless one is specified.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from firmlake.llm import url_filter, warc
from firmlake.llm.chunked_bpe import encode_documents
from firmlake.llm.decontamination import find_contamination
from firmlake.llm.language_id import fit_language_model, detect_language
from firmlake.llm.minhash import MinHash
from firmlake.llm.multi_index import MultiIndex
from firmlake.llm.near_dedup import find_near_duplicate_groups
from firmlake.llm.sharding import assign_shards, compute_shard
from firmlake.llm.substring_dedup import remove_repeated_passages
from firmlake.llm.token_files import read_token_files, write_token_files
from firmlake.llm.url_filter import ALLOW, BLOCK, Rule
from firmlake.scratch import new_folder_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path of the production tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Shard documents by id, and report each document's assignment if one shard were added.

    ``size`` is the text length in bytes plus eight for the id. Null text is treated as empty.
    """
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    records = table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = compute_shard(col("doc_id"), shards + 1)
    return assign_shards(records, "doc_id", shards).withColumn(
        "grown_shard", shard_after_resize
    )


def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    recall: float = 0.98,
    query_step: int = 100,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is a multiple of ``query_step``."""
    embeddings = table(spark, data_dir, "embeddings")
    index = MultiIndex.build(embeddings)
    queries = embeddings.filter(col("vec_id") % query_step == 0)
    neighbours = index.search(queries, k, index.candidates_for(k, recall))
    return neighbours.toDF("query_id", "rank", "vec_id", "score")


def token_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the corpus as Arrow token files, then read them back and summarise each document."""
    folder = folder or new_folder_path(spark, "tokens")
    docs = table(spark, data_dir, "documents")
    write_token_files(docs, folder, tokenizer_path or default_tokenizer_path(), END_ID)
    return read_token_files(spark, folder, packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def warc_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive the pages as WARC, then read them back through the index and summarise each page."""
    folder = folder or new_folder_path(spark, "warc")
    index = warc.write_warc(table(spark, data_dir, "pages"), folder)
    return warc.read_pages(index, folder).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "original_id AS refers_to",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% four-word shingle similarity, marking each minimum id as kept."""
    return find_near_duplicate_groups(
        table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    docs = table(spark, data_dir, "documents")
    encoded = encode_documents(
        docs, tokenizer_path or default_tokenizer_path(), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_reused",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, data_dir, "documents")
    prediction = detect_language(
        spark, fit_language_model(docs.filter(~held_out)), col("text")
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score", "guess.fit"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or re-parameterised."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, and return word counts and a digest of each cleaned text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    # The pattern skips single spaces, which are by far the most common separator.
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    return remove_repeated_passages(docs, window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to a model trained on rule-matched URLs."""
    pages = table(spark, data_dir, "pages").select("page_id", col("url").cast("string"))
    url = col("url")
    matched_rule = url_filter.match_longest_rule(
        url_filter.extract_host(url), url_filter.extract_path(url), URL_RULES
    )
    model = url_filter.fit_url_model(
        pages.withColumn("blocked", matched_rule.verdict == BLOCK)
    )
    return url_filter.classify_urls(pages, model, URL_RULES).drop("url")
