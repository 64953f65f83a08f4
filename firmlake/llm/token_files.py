"""Arrow files of fixed-length token sequences that can be memory-mapped for training.

Files use the Arrow IPC file format, whose footer allows random access to any record batch.
Each row is one sequence:

- ``input_ids``: a fixed-size list. Documents can span rows, and each ends with the EOS token.
- ``attention_mask``: a fixed-size list that is false for the padding in a file's last row.
- ``doc_ids``, ``doc_ends``: the documents that end in the row, and their exclusive end offsets.

The ``manifest`` Parquet table in the same directory lists the files and their global offsets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from firmlake.llm import files
from firmlake.llm.arrays import rebatch_by_bytes, lists, pack, unpack
from firmlake.llm.frames import select_id_and_text, require_positive, total_bytes
from firmlake.llm.tokenizer import BatchTokenizer, SharedTokenizer
from firmlake.sources.folders import qualify_path

_FILE_STATS_SCHEMA = (
    "part int, file string, n_documents long, n_tokens long, n_sequences long"
)
_TOKENS_PER_BATCH = 1 << 20
# Smaller batches scan the tokenizer's word cache too often; larger ones use too much memory.
_TEXT_BYTES_PER_BATCH = 4 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = 2048,
    text_bytes_per_file: int = 192 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize the documents into a new ``folder`` in ascending id order, and return the manifest.

    Texts are range-partitioned by id in one shuffle, and each task streams its partition to one
    file. Null or empty text produces only ``eos_id``. Duplicate rows are all written, rows with the
    same id are ordered by text, and null ids sort first. Empty input produces no token files.
    """
    require_positive(
        sequence_length=sequence_length, text_bytes_per_file=text_bytes_per_file
    )
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    tokenizer = SharedTokenizer(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH)
        if (first_batch := next(batches, None)) is not None:
            chunks = _encode(chain([first_batch], batches), tokenizer.get(), eos_id)
            yield _write_file(
                folder, _pack_sequences(chunks, sequence_length), sequence_length
            )

    texts = select_id_and_text(docs, id_col, text_col)
    num_partitions = math.ceil(total_bytes(texts, "text") / text_bytes_per_file)
    file_stats = (
        texts.repartitionByRange(
            max(num_partitions, spark.sparkContext.defaultParallelism), "id"
        )
        .sortWithinPartitions("id", "text")
        .mapInArrow(write_partition, _FILE_STATS_SCHEMA)
    )
    # An unpartitioned window is safe here because there is only one row per file.
    preceding_files = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    file_stats.select(
        "*",
        coalesce(F.sum("n_tokens").over(preceding_files), lit(0)).alias("first_token"),
        coalesce(F.sum("n_sequences").over(preceding_files), lit(0)).alias(
            "first_sequence"
        ),
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its name, counts, and global token and sequence offsets."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read the stored documents as doc_id, start (the global token offset) and ids.

    If ``packed`` is true, ids are returned as binary (little-endian int32) instead of an array.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with files.open_file(folder, entry["file"]) as source:
                yield from TokenFile(source).documents(entry["first_token"], packed)

    manifest = read_manifest(spark, folder)
    return manifest.repartitionById(max(manifest.count(), 1), "part").mapInArrow(
        read_partition,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


class TokenFile:
    """Random-access reader for one file's sequences. Zero-copy on a memory-mapped source."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._reader = pa.ipc.open_file(source)
        self._batch_rows = len(self._reader.get_batch(0))

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return last_batch_index * self._batch_rows + len(
            self._reader.get_batch(last_batch_index)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        batch_index, row = divmod(index, self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(
        self, start: int = 0, packed: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of (doc_id, start, ids), given the file's global token offset ``start``."""
        remainder = np.zeros(0, np.int32)
        build_ids_column = pack if packed else lists
        for batch_index in range(self._reader.num_record_batches):
            chunk = _TokenChunk.of_sequences(self._reader.get_batch(batch_index))
            offsets = np.concatenate([[0], len(remainder) + chunk.ends])
            ids = np.concatenate([remainder, chunk.ids.astype(np.int32)])
            complete_doc_tokens, remainder = np.split(ids, offsets[-1:])
            yield pa.record_batch(
                [
                    chunk.doc_ids,
                    start + offsets[:-1],
                    build_ids_column(offsets, complete_doc_tokens),
                ],
                ["doc_id", "start", "ids"],
            )
            start += len(complete_doc_tokens)


@dataclass
class _TokenChunk:
    """A slice of the token stream, with the documents that end in it and their exclusive ends."""

    ids: np.ndarray
    doc_ids: pa.Array
    ends: np.ndarray

    def followed_by(self, other: _TokenChunk) -> _TokenChunk:
        return _TokenChunk(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.ends, len(self.ids) + other.ends]),
        )

    def split(self, length: int) -> tuple[_TokenChunk, _TokenChunk]:
        num_docs = np.searchsorted(self.ends, length, "right")
        return (
            _TokenChunk(
                self.ids[:length], self.doc_ids[:num_docs], self.ends[:num_docs]
            ),
            _TokenChunk(
                self.ids[length:],
                self.doc_ids[num_docs:],
                self.ends[num_docs:] - length,
            ),
        )

    def as_sequences(self, length: int) -> pa.RecordBatch:
        ids = np.pad(self.ids, (0, -len(self.ids) % length))
        mask = np.arange(len(ids)) < len(self.ids)
        doc_offsets = np.searchsorted(
            self.ends, np.arange(0, len(ids) + 1, length), "right"
        )
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    pa.array(mask), length
                ),
                "doc_ids": lists(doc_offsets, self.doc_ids),
                "doc_ends": lists(
                    doc_offsets, ((self.ends - 1) % length + 1).astype(np.int32)
                ),
            }
        )

    @staticmethod
    def of_sequences(batch: pa.RecordBatch) -> _TokenChunk:
        ids, ends = batch["input_ids"], batch["doc_ends"]
        row_starts = ends.value_parent_indices().to_numpy() * ids.type.list_size
        return _TokenChunk(
            ids.flatten().filter(batch["attention_mask"].flatten()).to_numpy(),
            batch["doc_ids"].flatten(),
            row_starts + ends.flatten().to_numpy(),
        )


def _encode(
    batches: Iterable[pa.RecordBatch], tokenizer: BatchTokenizer, eos_id: int
) -> Iterator[_TokenChunk]:
    id_type = np.promote_types(tokenizer.id_type, np.min_scalar_type(eos_id))
    for batch in batches:
        offsets, ids = unpack(tokenizer.encode(batch["text"]), tokenizer.id_type)
        ids = np.insert(ids.astype(id_type, copy=False), offsets[1:], eos_id)
        yield _TokenChunk(ids, batch["id"], offsets[1:] + np.arange(1, len(offsets)))


def _pack_sequences(
    stream: Iterator[_TokenChunk], length: int
) -> Iterator[_TokenChunk]:
    """Rechunk the stream into a fixed number of full sequences per chunk, then the remainder."""
    chunk_size = max(_TOKENS_PER_BATCH // length, 1) * length
    buffer = None
    for chunk in stream:
        buffer = buffer.followed_by(chunk) if buffer else chunk
        while len(buffer.ids) > chunk_size:
            full_chunk, buffer = buffer.split(chunk_size)
            yield full_chunk
    yield buffer


def _write_file(
    folder: str, chunks: Iterator[_TokenChunk], length: int
) -> pa.RecordBatch:
    file_name = files.unique_file_name(".arrow")
    counts = np.zeros(3, np.int64)
    first_chunk = next(chunks)
    schema = first_chunk.as_sequences(length).schema
    with files.create(folder, file_name) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for chunk in chain([first_chunk], chunks):
            sequences = chunk.as_sequences(length)
            writer.write_batch(sequences)
            counts += len(chunk.doc_ids), len(chunk.ids), len(sequences)
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    return pa.record_batch(
        [partition_id, [file_name], *counts[:, None]],
        ["part", "file", "n_documents", "n_tokens", "n_sequences"],
    )
