"""Substring deduplication, with a count-min sketch as a prefilter for exact matching.

Most word windows in a corpus are unique, and a count-min sketch (Cormode and Muthukrishnan, 2005)
filters them out at four bytes per window. It never underestimates, so no duplicate is missed.

1. Shuffle the documents once into *blocks* of bounded size, and sketch each block's windows.
2. Partition the sketch into *shards* by window hash. The shard count scales with the corpus, so
   the sketch is never collected or broadcast and its accuracy is independent of corpus size. Each
   shard merges the block sketches and returns each block's windows with an estimated count above 1.
3. Group only those candidates by full fingerprint, first per block and then per shard, so a
   passage that appears in every document is sent to its shard only once per block.
4. In each block, remove the words covered by windows that are not the first in their group.

Windows are considered equal if they hash to the same shard and match on 96 additional bits. The
probability of a false match anywhere in 100 TB is below one in a billion.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from firmlake.functions.paths import quoted
from firmlake.llm.arrays import lists, lengths_to_offsets, pack, concat_ranges, unpack
from firmlake.llm.frames import typed_column, require_positive, total_bytes
from firmlake.llm.words import Words, generate_odd_constants, window_hashes
from firmlake.operators.skew import get_shuffle_partitions

ADDED_COLUMNS = ("n_words", "n_removed", "removed_spans")

_CLEANED_SCHEMA = (
    "text string, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>"
)
_KEYS_SCHEMA = "block int, shard int, keys binary"
_CANDIDATES_SCHEMA = "block int, shard int, fingerprints binary, ids binary, words binary, repeats binary"
_FINGERPRINT_DTYPE = np.dtype([("rest", "<u8"), ("key", "<u4")])
_BLOCKS_PER_SHARD = 3
_MAX_ID = 2**63 - 1


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 4 << 20,
    sketch_width: int = 1 << 23,
    sketch_depth: int = 3,
) -> DataFrame:
    """Remove every word covered by a repeat of an earlier run of ``window`` consecutive words.

    Occurrences are ordered by document id, then by position, and are matched on the original input.
    Every row is returned with its cleaned text plus ``n_words``, ``n_removed`` and
    ``removed_spans`` (zero-based word positions, end exclusive), which replace any existing columns
    with those names. Words are removed with their trailing whitespace; all other text is unchanged.

    Null text stays null and has no words. Null ids sort last, and rows with the same id are ordered
    by text, so only the first copy of a duplicate row keeps its windows. The sketch dimensions
    (per shard) and ``block_bytes`` affect performance only.
    """
    require_positive(
        window=window,
        block_bytes=block_bytes,
        sketch_width=sketch_width,
        sketch_depth=sketch_depth,
    )
    input_cols = docs.drop(*ADDED_COLUMNS).columns
    passthrough_cols = [name for name in input_cols if name != text_col]
    text = typed_column(text_col, "string")
    fallback_id = lit(_MAX_ID) - shiftrightunsigned(xxhash64(text), 24)
    packed_docs = docs.select(
        coalesce(typed_column(id_col, "long"), fallback_id).alias("id"),
        text.alias("text"),
        struct(*map(quoted, passthrough_cols)).alias("others"),
    )
    min_blocks = math.ceil(total_bytes(packed_docs, "text") / block_bytes)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(min_blocks, parallelism)
    num_shards = max(min_blocks // _BLOCKS_PER_SHARD, parallelism)
    finder = _DuplicateWindowFinder(
        window, num_shards, CountMinSketch(sketch_width, sketch_depth)
    )
    packed_docs = packed_docs.withColumn(
        "block", pmod(xxhash64("id"), lit(num_blocks)).cast("int")
    )
    schema = StructType(
        [packed_docs.schema["others"], *StructType.fromDDL(_CLEANED_SCHEMA)]
    )

    def partition_and_group(df: DataFrame, key: str) -> GroupedData:
        num_partitions = min(
            num_blocks if key == "block" else num_shards, get_shuffle_partitions(docs)
        )
        return df.repartitionById(num_partitions, key).groupBy(key)

    # Wrap bound methods in lambdas because Spark would count ``self`` as an argument.
    def apply_per_group(
        key: str, func: Callable, df: DataFrame, output_schema: str
    ) -> DataFrame:
        return partition_and_group(df, key).applyInArrow(
            lambda group: func(group), output_schema
        )

    def cogroup_with_docs(
        func: Callable, messages: DataFrame, output_schema: StructType | str
    ) -> DataFrame:
        groups = partition_and_group(
            packed_docs.toDF(*packed_docs.columns), "block"
        ).cogroup(partition_and_group(messages, "block"))
        return groups.applyInArrow(
            lambda block_docs, block_messages: func(block_docs, block_messages),
            output_schema,
        )

    sketches = apply_per_group("block", finder.sketch, packed_docs, _KEYS_SCHEMA)
    candidate_keys = apply_per_group("shard", finder.estimate, sketches, _KEYS_SCHEMA)
    candidates = cogroup_with_docs(finder.suspects, candidate_keys, _CANDIDATES_SCHEMA)
    duplicates = apply_per_group(
        "shard", finder.later_windows, candidates, "block int, words binary"
    )
    restored_cols = [
        col("text" if name == text_col else quoted("others", name)).alias(name)
        for name in input_cols
    ]
    return cogroup_with_docs(finder.remove, duplicates, schema).select(
        *restored_cols, *ADDED_COLUMNS
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch of 32-bit keys.

    Each partition updates few counters, so its sketch is shuffled in sparse form as a list of keys.
    A key is listed at most twice, since it only matters whether its count exceeds one.
    """

    width: int
    depth: int

    @staticmethod
    def sparse(keys: np.ndarray) -> np.ndarray:
        """Build a partition's sparse sketch: its sorted keys, capped at two occurrences each."""
        keys = np.sort(keys)
        return np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])

    def estimates(self, sketches: np.ndarray) -> np.ndarray:
        """Merge concatenated sparse sketches and estimate the count of each entry."""
        min_counts = np.full(len(sketches), np.iinfo(np.uint32).max, np.uint32)
        for multiplier in generate_odd_constants(self.depth, "count-min"):
            buckets = _hashes_to_buckets(sketches * multiplier, self.width).view(
                np.int64
            )
            counters = np.zeros(self.width, np.uint32)
            np.add.at(counters, buckets, np.uint32(1))
            np.minimum(min_counts, counters[buckets], out=min_counts)
        return min_counts


@dataclass(frozen=True)
class _DuplicateWindowFinder:
    """Per-block and per-shard deduplication stages. A window's *address* is its shard and key.

    Stages exchange one row per (block, shard) pair, with the windows packed into binary columns. A
    window is identified by the index of its first word within the block.
    """

    window: int
    shards: int
    count_min: CountMinSketch

    def sketch(self, docs: pa.Table) -> pa.Table:
        words = Words(docs["text"])
        addresses = self._addresses(words.hashes()[0], words.window_starts(self.window))
        addresses = self.count_min.sparse(addresses)
        shard_ids, offsets = _find_shard_offsets(addresses)
        return _build_shard_messages(
            docs, shard_ids, keys=pack(offsets, addresses.astype(np.uint32))
        )

    def estimate(self, sketches: pa.Table) -> pa.Table:
        offsets, keys = unpack(sketches["keys"], np.uint32)
        is_candidate = self.count_min.estimates(keys) > 1
        candidate_keys = pack(
            lengths_to_offsets(is_candidate)[offsets], keys[is_candidate]
        )
        return sketches.drop_columns("keys").append_column("keys", candidate_keys)

    def suspects(self, docs: pa.Table, candidate_keys: pa.Table) -> pa.Table:
        docs = _sort_documents(docs)
        words = Words(docs["text"])
        hashes = words.hashes()
        starts = words.window_starts(self.window)
        addresses = self._addresses(hashes[0], starts)
        offsets, keys = unpack(candidate_keys["keys"], np.uint32)
        shard_ids = np.repeat(
            candidate_keys["shard"].to_numpy(), np.diff(offsets)
        ).astype(np.uint64)
        is_candidate = pc.is_in(addresses, pa.array(shard_ids << 32 | keys)).to_numpy(
            zero_copy_only=False
        )
        addresses = addresses[is_candidate]
        starts = starts[is_candidate].astype(np.uint32)
        secondary_hashes = window_hashes(hashes[1], self.window)[starts]

        first_indices, duplicate_indices = _split_first_and_duplicate_indices(
            secondary_hashes, addresses
        )
        # Preserve block order within each shard so that ids and word indices compress well.
        first_indices = first_indices[
            np.lexsort([first_indices, addresses[first_indices] >> 32])
        ]
        shard_ids, offsets = _find_shard_offsets(addresses[first_indices])
        doc_ids = docs["id"].to_numpy()[
            np.searchsorted(words.first, starts[first_indices], "right") - 1
        ]
        fingerprints = np.rec.fromarrays(
            [secondary_hashes[first_indices], addresses[first_indices]],
            _FINGERPRINT_DTYPE,
        )
        return _build_shard_messages(
            docs,
            shard_ids,
            fingerprints=pack(offsets, fingerprints),
            ids=pack(offsets, doc_ids),
            words=pack(offsets, starts[first_indices]),
            # Confirmed duplicates only pass through, so distribute them evenly instead of by hash.
            repeats=pack(
                np.linspace(0, len(duplicate_indices), len(offsets), dtype=int),
                starts[duplicate_indices],
            ),
        )

    def later_windows(self, candidates: pa.Table) -> pa.Table:
        offsets, fingerprints = unpack(candidates["fingerprints"], _FINGERPRINT_DTYPE)
        _, doc_ids = unpack(candidates["ids"], np.int64)
        _, window_starts = unpack(candidates["words"], np.uint32)
        id_order = np.argsort(doc_ids, kind="stable")
        _, duplicate_ranks = _split_first_and_duplicate_indices(
            fingerprints["rest"][id_order], fingerprints["key"][id_order]
        )
        duplicate_indices = np.sort(id_order[duplicate_ranks])
        duplicate_starts = pack(
            np.searchsorted(duplicate_indices, offsets),
            window_starts[duplicate_indices],
        )
        return pa.concat_tables(
            pa.table({"block": candidates["block"], "words": starts})
            for starts in (duplicate_starts, candidates["repeats"].cast(pa.binary()))
        )

    def remove(self, docs: pa.Table, duplicates: pa.Table) -> pa.Table:
        docs = _sort_documents(docs)
        words = Words(docs["text"])
        starts = np.sort(unpack(duplicates["words"], np.uint32)[1]).astype(np.int64)
        doc_indices = np.searchsorted(words.first, starts, "right") - 1
        is_span_start = (np.diff(starts, prepend=0) > self.window) | (
            np.diff(doc_indices, prepend=-1) > 0
        )
        ends = starts[np.roll(is_span_start, -1)] + self.window
        starts = starts[is_span_start]
        doc_indices = doc_indices[is_span_start]
        span_offsets = np.searchsorted(doc_indices, np.arange(len(docs) + 1))

        next_word_offsets = np.append(words.starts, len(words.data))[ends]
        span_bytes = (
            np.minimum(next_word_offsets, words.offsets[doc_indices + 1])
            - words.starts[starts]
        )
        data = np.delete(words.data, concat_ranges(words.starts[starts], span_bytes))
        texts = pack(
            words.offsets - lengths_to_offsets(span_bytes)[span_offsets], data
        ).view(pa.string())
        bounds = [starts - words.first[doc_indices], ends - words.first[doc_indices]]
        return pa.table(
            {
                "others": docs["others"],
                "text": pc.if_else(docs["text"].is_valid(), texts, None),
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
                "removed_spans": lists(
                    span_offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
                ),
            }
        )

    def _addresses(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = window_hashes(word_hashes, self.window)[starts]
        return _hashes_to_buckets(hashes, self.shards) << 32 | hashes & 0xFFFFFFFF


def _hashes_to_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map 64-bit hashes to ``[0, num_buckets)`` using their upper 32 bits."""
    return (hashes >> 32) * np.uint64(num_buckets) >> 32


def _sort_documents(docs: pa.Table) -> pa.Table:
    """Sort a block by id and text so that every stage agrees on which occurrence is first."""
    return docs.sort_by([("id", "ascending"), ("text", "ascending")])


def _find_shard_offsets(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids and their offsets. ``addresses`` must be sorted by shard."""
    shard_ids = (addresses >> 32).astype(np.int32)
    run_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return shard_ids[run_starts], np.append(run_starts, len(shard_ids))


def _build_shard_messages(
    docs: pa.Table, shard_ids: np.ndarray, **columns: pa.Array
) -> pa.Table:
    return pa.table(
        {"block": pa.repeat(docs["block"][0], len(shard_ids)), "shard": shard_ids}
        | columns
    )


def _split_first_and_duplicate_indices(
    *key_parts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of first occurrences and of duplicates for a composite key."""
    order = np.lexsort(key_parts)
    matches_previous = np.all(
        [part[order[1:]] == part[order[:-1]] for part in key_parts], axis=0
    )
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[1:][matches_previous]] = True
    return np.flatnonzero(~is_duplicate), np.flatnonzero(is_duplicate)
