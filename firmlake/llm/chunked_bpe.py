"""BPE encoding that encodes text shared between documents only once.

Texts are split by content-defined chunking with a rolling hash, so a passage yields the same chunks
regardless of its position. Each chunk that occurs in multiple documents is encoded for one owner
document and reused by the others. Chunk boundaries can fall anywhere, even inside words, so each
one is then repaired: a growing window around it is re-encoded until it is consistent with the token
ids of both chunks. The result is identical to the tokenizer's encoding of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, collect_set, struct, xxhash64

from firmlake.llm.arrays import (
    rebatch_by_bytes,
    byte_lengths,
    extract_binary_slices,
    lists,
    pack,
    slices,
    unpack,
)
from firmlake.llm.frames import typed_column, select_id_and_text, require_positive
from firmlake.llm.tokenizer import BatchTokenizer, SharedTokenizer, find_word_boundaries
from firmlake.llm.words import generate_odd_constants
from firmlake.scratch import materialize

# The rolling hash shifts by one bit per byte, so its 16 bits depend on the last 16 bytes.
_HASHED_BYTES = 16
_COMPRESSED_SCHEMA = "key long not null, id long, size int, compressed binary"
_ENCODED_SCHEMA = "id long, ids array<int>, n_chunks long, n_reused long"


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 1024,
    with_decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, token ``ids``, ``n_chunks`` and shared chunk count (``n_reused``).

    No special tokens are added. ``with_decoded`` appends a ``decoded`` column, equivalent to
    calling ``decode_documents`` afterwards. Null and empty texts produce no tokens. Null and
    duplicate document ids are passed through.

    Texts are shuffled once, compressed. Otherwise only fingerprints and shared ids are shuffled.
    """
    require_positive(chunk_bytes=chunk_bytes)
    encoder = _ChunkEncoder(
        SharedTokenizer(docs.sparkSession, tokenizer_path), chunk_bytes, with_decoded
    )
    texts_df = select_id_and_text(docs, id_col, text_col).withColumn(
        "key", xxhash64("id", "text")
    )
    doc_chunks_df = materialize(
        texts_df.mapInArrow(encoder.list_chunks, "key long, chunk binary")
    )
    owned_chunks_df = (
        doc_chunks_df.groupBy("chunk")
        .agg(F.min("key").alias("key"), F.max("key").alias("last"))
        .filter("key < last")
        .groupBy("key")
        .agg(collect_list("chunk").alias("owned"))
    )
    compressed_df = texts_df.mapInArrow(_compress, _COMPRESSED_SCHEMA)
    owner_docs_df = compressed_df.join(owned_chunks_df, "key")
    shared_ids_df = owner_docs_df.mapInArrow(
        encoder.encode_owned, "chunk binary, ids binary"
    )
    reusable_ids_df = (
        doc_chunks_df.join(shared_ids_df, "chunk")
        .groupBy("key")
        .agg(collect_set(struct("chunk", "ids")).alias("known"))
    )
    schema = _ENCODED_SCHEMA + (", decoded string" if with_decoded else "")
    encoded_df = compressed_df.join(reusable_ids_df, "key", "left").mapInArrow(
        encoder.encode_texts, schema
    )
    return encoded_df.withColumnRenamed("id", id_col)


def decode_documents(
    df: DataFrame, tokenizer_path: str, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text for each row's token ids, including special tokens.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string.
    """
    tokenizer = SharedTokenizer(df.sparkSession, tokenizer_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slices(ids.value_lengths().fill_null(0).to_numpy()):
                yield tokenizer.get().decode(ids[row_slice])

    return df.withColumn(
        "decoded", arrow_udf(decode, "string")(typed_column(ids_col, "array<int>"))
    )


class Chunks:
    """Content-defined chunks of a batch of texts. Each text is chunked independently."""

    def __init__(self, texts: pa.Array, chunk_bytes: int) -> None:
        self.offsets, self.data = unpack(texts)
        self.edges = np.union1d(self.offsets, self._cuts(chunk_bytes))
        self.first = np.searchsorted(self.edges, self.offsets)
        self.texts = pack(self.edges, self.data)
        digests = map(xxhash.xxh3_128_digest, self.texts.to_pylist())
        self.fingerprints = pa.array(digests, pa.binary())

    def join(self, chunk_ids: pa.Array, tokenizer: BatchTokenizer) -> pa.BinaryArray:
        """Merge per-chunk token ids into packed ids for each text, repairing chunk boundaries."""
        offsets, items = unpack(chunk_ids)
        starts = offsets[:-1].copy()
        ends = offsets[1:].copy()
        patches = pa.repeat(b"", len(chunk_ids))
        needs_fallback = np.zeros(len(self.offsets) - 1, bool)
        word_offsets = find_word_boundaries(self.offsets, self.data)
        midpoints = (self.edges[:-1] + self.edges[1:]) // 2
        # A boundary is indexed by the chunk after it. Its repair may span half of either chunk.
        pending = np.setdiff1d(np.arange(len(chunk_ids)), self.first)
        radius = 1
        while len(pending):
            word_idx = np.searchsorted(word_offsets, self.edges[pending])
            left, right = word_offsets.take(
                [word_idx - 1 - radius, word_idx + radius], mode="clip"
            )
            fits = (midpoints[pending - 1] <= left) & (right <= midpoints[pending])
            needs_fallback[np.searchsorted(self.first, pending[~fits], "right") - 1] = (
                True
            )
            pending, left, right, boundary = (
                pending[fits],
                left[fits],
                right[fits],
                self.edges[pending[fits]],
            )
            left_ids, right_ids, window_ids = (
                tokenizer.encode(extract_binary_slices(self.data, *bounds))
                for bounds in [(left, boundary), (boundary, right), (left, right)]
            )
            patch_starts = np.maximum(
                offsets[pending] - byte_lengths(left_ids), offsets[pending - 1]
            )
            patch_ends = np.minimum(
                offsets[pending] + byte_lengths(right_ids), offsets[pending + 1]
            )
            id_width = tokenizer.id_type.itemsize
            matches = (
                _equal(
                    left_ids,
                    extract_binary_slices(items, patch_starts, offsets[pending]),
                )
                & _equal(
                    right_ids,
                    extract_binary_slices(items, offsets[pending], patch_ends),
                )
                & _equal(
                    pc.binary_slice(window_ids, 0, id_width),
                    pc.binary_slice(left_ids, 0, id_width),
                )
                & _equal(
                    _last_bytes(window_ids, id_width), _last_bytes(right_ids, id_width)
                )
            )
            ends[pending[matches] - 1], starts[pending[matches]] = (
                patch_starts[matches],
                patch_ends[matches],
            )
            is_repaired = np.isin(np.arange(len(chunk_ids)), pending[matches])
            patches = pc.replace_with_mask(
                patches, is_repaired, window_ids.filter(matches)
            )
            pending, radius = pending[~matches], 2 * radius

        patched_ids = pc.binary_join_element_wise(
            patches, extract_binary_slices(items, starts, ends), b""
        )
        offsets, items = unpack(patched_ids)
        fallback_ids = tokenizer.encode(
            pack(self.offsets, self.data).filter(needs_fallback)
        )
        return pc.replace_with_mask(
            pack(offsets[self.first], items), needs_fallback, fallback_ids
        )

    def _cuts(self, chunk_bytes: int) -> np.ndarray:
        """Find gear hash cut points that respect UTF-8 boundaries and the minimum chunk size."""
        hashes = (generate_odd_constants(256, "gear") >> 48).astype(np.uint16)[
            self.data
        ]
        for span in (1, 2, 4, _HASHED_BYTES // 2):
            hashes[span:] += hashes[:-span] << span
        cuts = np.flatnonzero(hashes[:-1] <= 0xFFFF // chunk_bytes) + 1
        min_bytes = max(chunk_bytes // 8, _HASHED_BYTES)
        end_idx = np.searchsorted(self.offsets, cuts, "right")
        in_bounds = (self.offsets[end_idx - 1] + min_bytes <= cuts) & (
            cuts <= self.offsets[end_idx] - min_bytes
        )
        cuts = cuts[in_bounds & (self.data[cuts] & 0xC0 != 0x80)]
        return cuts[np.diff(cuts, prepend=0) >= min_bytes]


@dataclass(frozen=True)
class _ChunkEncoder:
    """The three ``mapInArrow`` passes: fingerprint chunks, encode shared chunks, encode texts."""

    tokenizer: SharedTokenizer
    chunk_bytes: int
    with_decoded: bool

    def list_chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            chunks = Chunks(batch["text"], self.chunk_bytes)
            keys = np.repeat(batch["key"].to_numpy(), np.diff(chunks.first))
            yield pa.record_batch({"key": keys, "chunk": chunks.fingerprints})

    def encode_owned(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, chunks, tokenizer in self._opened(batches):
            owned_fingerprints = batch["owned"].flatten().cast(pa.binary()).unique()
            indices = pc.index_in(
                owned_fingerprints, value_set=chunks.fingerprints
            ).drop_null()
            ids = tokenizer.encode(chunks.texts.take(indices))
            yield pa.record_batch(
                {"chunk": chunks.fingerprints.take(indices), "ids": ids}
            )

    def encode_texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, chunks, tokenizer in self._opened(batches):
            shared_fingerprints, shared_ids = batch["known"].flatten().flatten()
            indices = pc.index_in(chunks.fingerprints, value_set=shared_fingerprints)
            ids = shared_ids.take(indices).cast(pa.binary())
            cumulative_reused = np.cumsum([0, *ids.is_valid().to_pylist()])[
                chunks.first
            ]
            unshared_ids = tokenizer.encode(chunks.texts.filter(ids.is_null()))
            ids = chunks.join(
                pc.replace_with_mask(ids, ids.is_null(), unshared_ids), tokenizer
            )
            offsets, items = unpack(ids, tokenizer.id_type)
            columns = {
                "id": batch["id"],
                "ids": lists(offsets, items.astype(np.int32)),
                "n_chunks": np.diff(chunks.first),
                "n_reused": np.diff(cumulative_reused),
            }
            if self.with_decoded:
                columns["decoded"] = tokenizer.decode(columns["ids"])
            yield pa.record_batch(columns)

    def _opened(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Chunks, BatchTokenizer]]:
        codec = pa.Codec("zstd")
        for batch in batches:
            for row_slice in slices(batch["size"].to_numpy()):
                sub_batch = batch[row_slice]
                payloads = zip(
                    sub_batch["compressed"].to_pylist(), sub_batch["size"].to_pylist()
                )
                texts = [
                    codec.decompress(data, size, asbytes=True)
                    for data, size in payloads
                ]
                chunks = Chunks(pa.array(texts, pa.binary()), self.chunk_bytes)
                yield sub_batch, chunks, self.tokenizer.get()


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress with zstd, as Spark's default shuffle codec lacks the entropy coding prose needs."""
    codec = pa.Codec("zstd")
    for batch in rebatch_by_bytes(batches, "text"):
        texts = batch["text"].cast(pa.binary()).fill_null(b"")
        compressed = [codec.compress(text, asbytes=True) for text in texts.to_pylist()]
        yield pa.record_batch(
            [batch["key"], batch["id"], pc.binary_length(texts), compressed],
            ["key", "id", "size", "compressed"],
        )


def _equal(left: pa.Array, right: pa.Array) -> np.ndarray:
    return pc.equal(left, right).to_numpy(zero_copy_only=False)


def _last_bytes(values: pa.Array, num_bytes: int) -> pa.BinaryArray:
    offsets, items = unpack(values)
    return extract_binary_slices(
        items, np.maximum(offsets[1:] - num_bytes, offsets[:-1]), offsets[1:]
    )
