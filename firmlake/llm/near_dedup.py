"""Near-duplicate clustering with b-bit MinHash, verified on full shingle sets.

Every pair of documents that shares an LSH bucket is either compared or known to be connected
already. No step materializes all such pairs, and no task holds more than two blocks, regardless
of bucket skew:

1. Deduplicate documents with identical shingle sets, keeping the minimum id as representative.
2. Assign each document that shares a bucket to a *primary* block based on its *anchor*, the
   lowest-id document that it frequently collides with, and resolve links within each block. Large
   anchor groups are split into several blocks. The anchor and the group's lowest-id members are
   replicated to all of those blocks to connect them.
3. Search buckets that still contain several clusters in tiles, using signatures only. The largest
   cluster in a bucket is never compared with itself.
4. Verify cross-block candidate pairs, with one task per pair of blocks.

Joins on buckets and digests use materialized tables, so adaptive execution can split skewed keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from firmlake.llm.arrays import (
    matrix_to_lists,
    lists_to_matrix,
    rebatch_by_bytes,
    byte_lengths,
)
from firmlake.llm.frames import (
    typed_column,
    frugal_steps,
    select_id_and_text,
    require_positive,
    pack_row,
)
from firmlake.llm.minhash import MinHash
from firmlake.operators.components import connected_components
from firmlake.scratch import materialize

BLOCK_DOCUMENTS = 1024

# Long texts are weighted as several documents, which also bounds a block's size in bytes.
_BYTES_PER_DOCUMENT = 8192
_FREQUENCY_THRESHOLD = 3
_NUM_HUBS = 8
_TILES_PER_BLOCK = 4
_SKETCH_SCHEMA = (
    "id long, text_hash long, n_shingles long, digest binary, weight long, "
    "buckets array<long>, signature array<long>"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return one row per id with n_shingles, component_id (the component's minimum id) and kept.

    Null and blank texts have no shingles and form singleton groups. Rows that share an id are
    deduplicated to the one with the most shingles, and rows with a null id are dropped.
    ``block_documents`` affects performance only.
    """
    groups = _cluster_documents(
        select_id_and_text(docs, id_col, text_col), minhash, block_documents
    )
    is_representative = (col("id") == col("component_id")).alias("kept")
    return groups.select(
        col("id").alias(id_col), "n_shingles", "component_id", is_representative
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, plus all rows with a null id."""
    groups = _cluster_documents(
        select_id_and_text(docs, id_col, text_col), minhash, BLOCK_DOCUMENTS
    )
    doc_id = typed_column(id_col, "long")
    packed_docs = docs.select(
        pack_row(docs), doc_id, xxhash64(typed_column(text_col, "string"))
    )
    return (
        packed_docs.toDF("row", "id", "text_hash")
        .join(groups.filter("id = component_id"), ["id", "text_hash"], "left_semi")
        .dropDuplicates(["id", "text_hash"])
        .select("row.*")
        .union(docs.filter(doc_id.isNull()))
    )


def _cluster_documents(
    texts: DataFrame, minhash: MinHash, block_documents: int
) -> DataFrame:
    require_positive(block_documents=block_documents, **vars(minhash))
    texts = texts.filter("id IS NOT NULL").withColumn("text_hash", xxhash64("text"))
    with frugal_steps(texts.sparkSession) as persist_result:
        sketches = materialize(_compute_sketches(texts, minhash))
        distinct_sketches = materialize(
            _first_by(sketches.filter("n_shingles > 0"), "digest", col("id"))
        )
        bucket_members = materialize(_find_shared_buckets(distinct_sketches))
        assignments = _assign_to_blocks(
            distinct_sketches, bucket_members, block_documents
        ).join(texts, ["id", "text_hash"])
        unlinked = assignments.withColumns(
            {"label": col("id"), "settled_with": col("id")}
        )
        intra_block_links = materialize(_link_within_blocks(unlinked, minhash))

        primary_docs = intra_block_links.filter("resident").withColumn(
            "settled_with", col("block")
        )
        tile_documents = max(block_documents // _TILES_PER_BLOCK, 1)
        candidates = _find_cross_block_candidates(
            _build_unresolved_tiles(bucket_members, primary_docs, tile_documents),
            minhash,
        )
        cross_block_links = _link_within_blocks(
            primary_docs.drop("block").join(candidates, "id"), minhash
        )

        edges = intra_block_links.select("id", "label").union(
            cross_block_links.select("id", "label")
        )
        components = distinct_sketches.join(
            connected_components(edges).toDF("id", "least"), "id", "left"
        )
        components = components.select("digest", coalesce("least", "id").alias("least"))
        return persist_result(
            sketches.join(components, "digest", "left").select(
                "id",
                "text_hash",
                "n_shingles",
                coalesce("least", "id").alias("component_id"),
            )
        )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            shingle_sets = minhash.shingle_sets(batch["text"])
            buckets, signatures = minhash.sketch(shingle_sets)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": list(map(len, shingle_sets)),
                    "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                    "weight": byte_lengths(batch["text"]).astype(int)
                    // _BYTES_PER_DOCUMENT
                    + 1,
                    "buckets": matrix_to_lists(buckets),
                    "signature": matrix_to_lists(signatures),
                }
            )

    most_shingles_first = struct(-col("n_shingles"), "text_hash")
    return _first_by(
        texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA), "id", most_shingles_first
    )


def _first_by(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    return (
        df.groupBy(key).agg(min_by(struct("*"), order_by).alias("row")).select("row.*")
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return (bucket, id, leader) for multi-document buckets, where leader is the minimum id."""
    entries = sketches.select("id", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    return entries.join(
        materialize(buckets.filter("leader < last").drop("last")), "bucket"
    )


def _assign_to_blocks(
    sketches: DataFrame, bucket_members: DataFrame, block_documents: int
) -> DataFrame:
    """Assign sketches to blocks. ``resident`` is true for primary rows and false for replicas."""
    is_infrequent = col("count") < _FREQUENCY_THRESHOLD
    doc_anchors = materialize(
        bucket_members.repartition("id")
        .groupBy("id", "leader")
        .count()
        .groupBy("id")
        .agg(F.min(struct(is_infrequent, "leader")).leader.alias("anchor"))
        .join(sketches.select("id", "weight"), "id")
    )
    num_blocks = ceil(F.sum("weight") / block_documents).alias("blocks")
    anchor_groups = materialize(doc_anchors.groupBy("anchor").agg(num_blocks))
    primary_docs = doc_anchors.join(anchor_groups, "anchor").select(
        "id", xxhash64("anchor", pmod(xxhash64("id"), "blocks")), lit(True)
    )
    hubs = (
        doc_anchors.withColumn(
            "rank", row_number().over(Window.partitionBy("anchor").orderBy("id"))
        )
        .filter(col("rank") <= _NUM_HUBS)
        .join(anchor_groups.filter("blocks > 1"), "anchor")
    )
    replicas = (
        hubs.select("id", "anchor", "blocks")
        .union(anchor_groups.select("anchor", "anchor", "blocks"))
        .withColumn("number", explode(sequence(lit(0), col("blocks") - 1)))
        .select("id", xxhash64("anchor", "number"), lit(False))
    )
    return (
        primary_docs.union(replicas)
        .toDF("id", "block", "resident")
        .repartition("id")
        .groupBy("id", "block")
        .agg(F.max("resident").alias("resident"))
        .join(sketches.select("id", "text_hash", "buckets", "signature"), "id")
    )


def _link_within_blocks(assignments: DataFrame, minhash: MinHash) -> DataFrame:
    """Set each row's ``label`` to the minimum reachable through verified links in its block.

    Pairs with the same ``settled_with`` value have already been compared and are skipped.
    """

    def link_block(block: pa.Table) -> pa.Table:
        shingle_sets = minhash.shingle_sets(block["text"])
        buckets = lists_to_matrix(block["buckets"])
        signatures = lists_to_matrix(block["signature"])
        labels = block["label"].to_numpy().copy()
        compared_groups = block["settled_with"].to_numpy()
        for i in range(1, len(block)):
            candidates = np.flatnonzero(
                (labels[:i] != labels[i]) & (compared_groups[:i] != compared_groups[i])
            )
            candidates = candidates[(buckets[candidates] == buckets[i]).any(axis=1)]
            estimates = minhash.estimate(signatures[candidates], signatures[i])
            num_candidates = np.count_nonzero(estimates >= minhash.least_estimate)
            candidates = candidates[np.argsort(-estimates)[:num_candidates]]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if minhash.confirms(shingle_sets[i], shingle_sets[candidate]):
                    min_label, max_label = sorted(labels[[i, candidate]])
                    labels[labels == max_label] = min_label
                    candidates = candidates[labels[candidates] != min_label]
        return block.set_column(
            block.column_names.index("label"), "label", pa.array(labels)
        )

    return assignments.groupBy("block").applyInArrow(
        link_block, assignments.schema.toNullable()
    )


def _build_unresolved_tiles(
    bucket_members: DataFrame, primary_docs: DataFrame, slice_size: int
) -> DataFrame:
    """Build tiles of about ``2 * slice_size`` documents that cover every unresolved pair."""
    labeled_members = bucket_members.select("bucket", "id").join(
        primary_docs.select("id", "label", "block", "signature"), "id"
    )
    block_range_aggs = [F.min("low").alias("low"), F.max("high").alias("high")]
    unresolved_buckets = materialize(
        labeled_members.withColumns({"low": col("block"), "high": col("block")})
        .groupBy("bucket", "label")
        .agg(count("*").alias("size"), *block_range_aggs)
        .groupBy("bucket")
        .agg(
            F.max(struct("size", "label")).alias("main"),
            F.sum("size").alias("size"),
            *block_range_aggs,
        )
        .filter("main.size < size AND low < high")
        .select("bucket", "main", "size")
    )
    # Slices of the largest (main) cluster are numbered last and paired only with non-main slices.
    main_size = when(col("size") > slice_size, col("main.size")).otherwise(0)
    num_other_slices = ceil((col("size") - main_size) / slice_size)
    num_main_slices = ceil(main_size / slice_size)
    in_main = (num_main_slices > 0) & (col("label") == col("main.label"))
    row_hash = xxhash64("id", "bucket")
    slice_id = when(
        in_main, num_other_slices + pmod(row_hash, num_main_slices)
    ).otherwise(pmod(row_hash, num_other_slices))
    paired_slices = sequence(
        lit(0),
        when(in_main, num_other_slices).otherwise(num_other_slices + num_main_slices)
        - 1,
    )
    return (
        labeled_members.join(unresolved_buckets, "bucket")
        .withColumn("partner", explode(paired_slices))
        .groupBy("bucket", least(slice_id, "partner"), greatest(slice_id, "partner"))
        .agg(collect_list(struct("id", "label", "block", "signature")).alias("tile"))
        .select("tile")
    )


def _find_cross_block_candidates(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (id, block) for cross-block candidates, where ``block`` is the block pair's key."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, labels, blocks, signatures = batch["tile"].flatten().flatten()
            ids = ids.to_numpy()
            labels = labels.to_numpy()
            blocks = blocks.to_numpy()
            signatures = lists_to_matrix(signatures)
            candidate_tables = []
            tile_ends = np.cumsum(batch["tile"].value_lengths().to_numpy())
            for tile in np.split(np.arange(len(ids)), tile_ends[:-1]):
                tile_labels = labels[tile]
                tile_blocks = blocks[tile]
                is_unresolved = (tile_labels[:, None] < tile_labels) & (
                    tile_blocks[:, None] != tile_blocks
                )
                pairs = tile[np.argwhere(is_unresolved)]
                estimates = minhash.estimate(
                    signatures[pairs[:, 0]], signatures[pairs[:, 1]]
                )
                pairs = pairs[estimates >= minhash.least_estimate]
                if len(pairs):
                    block_pair_keys = np.repeat(blocks[pairs].sum(axis=1), 2)
                    candidate_tables.append(
                        _group_blocks_by_document(ids[pairs.ravel()], block_pair_keys)
                    )
            if candidate_tables:
                yield from pa.concat_tables(
                    candidate_tables
                ).combine_chunks().to_batches()

    blocks = explode(array_distinct(flatten(collect_set("blocks")))).alias("block")
    return (
        tiles.mapInArrow(find_candidates, "id long, blocks array<long>")
        .groupBy("id")
        .agg(blocks)
    )


def _group_blocks_by_document(ids: np.ndarray, blocks: np.ndarray) -> pa.Table:
    grouped = pa.table({"id": ids, "block": blocks}).group_by("id", use_threads=False)
    return grouped.aggregate([("block", "distinct")]).rename_columns(["id", "blocks"])
