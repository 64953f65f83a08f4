"""Approximate nearest neighbor search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantized separately, and the pair of centroids is its *cell*. A
query uses a heap to probe cells in order of summed distance until they contain enough distinct
vectors, so duplicates cannot end a search early. All entries in the probed cells are then reranked
by exact distance.

Cells are partitioned into *blocks* of bounded size, with skewed cells split across several. Queries
are shuffled to the blocks they probe and streamed against them, so neither side is ever broadcast
or collected.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    count_distinct,
    desc,
    exists,
    forall,
    lit,
    row_number,
    size,
    xxhash64,
)

from firmlake.functions.paths import quoted
from firmlake.llm.arrays import (
    lists_to_matrix,
    lengths_to_offsets,
    pack,
    concat_ranges,
    group_sorted_batches,
)
from firmlake.llm.frames import typed_column, frugal_steps, require_positive
from firmlake.scratch import materialize

MAX_CENTROIDS = 1024

_ENTRIES_PER_CELL = 16
_BLOCKS_PER_CORE = 4
_KMEANS_ITERATIONS = 12
_VECTORS_PER_BATCH = 4096


@dataclass(frozen=True)
class Quantizer:
    """A product quantizer with the same number of centroids for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @staticmethod
    def fit(vectors: np.ndarray, num_centroids: int) -> Quantizer:
        """Run k-means on each half of the vectors, using the first rows as initial centroids.

        ``vectors`` should be in random order. They are deduplicated so that repeated vectors do
        not bias the centroids.
        """
        vectors = vectors[
            np.unique(_duplicate_group_ids(vectors), return_index=True)[1]
        ]
        codebooks = []
        for subvectors in np.hsplit(vectors, [vectors.shape[1] // 2]):
            centroids = subvectors[:num_centroids].copy()
            for _ in range(_KMEANS_ITERATIONS):
                labels = _nearest_centroids(subvectors, centroids)
                sums = np.zeros_like(centroids)
                counts = np.bincount(labels, minlength=len(centroids))
                np.add.at(sums, labels, subvectors)
                np.divide(
                    sums, counts[:, None], out=centroids, where=counts[:, None] > 0
                )
            codebooks.append(centroids)
        return Quantizer(*codebooks)

    @property
    def dimension(self) -> int:
        """The dimension of the full vectors."""
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = np.hsplit(vectors, [self.first.shape[1]])
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending summed distance, using the multi-sequence algorithm."""
        subvectors = np.hsplit(vector, [self.first.shape[1]])
        first, second = (
            sorted(
                zip(
                    np.square(centroids - subvector).sum(axis=1).tolist(),
                    range(len(centroids)),
                )
            )
            for centroids, subvector in zip((self.first, self.second), subvectors)
        )
        heap = [(first[0][0] + second[0][0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield first[i][1] * len(second) + second[j][1]
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (first[i + 1][0] + second[0][0], i + 1, 0))
            if j + 1 < len(second):
                heapq.heappush(heap, (first[i][0] + second[j + 1][0], i, j + 1))


@dataclass(frozen=True)
class CellLayout:
    """Per-cell counts of entries and ``distinct`` vectors, and the mapping of cells to blocks."""

    sizes: np.ndarray
    distinct: np.ndarray
    block_entries: int

    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first block id and the number of blocks for each cell."""
        first_blocks = lengths_to_offsets(self.sizes)[:-1] // self.block_entries
        return first_blocks, np.maximum(self.sizes // self.block_entries, 1)


@dataclass(frozen=True)
class MultiIndex:
    """An index of materialized ``entries`` (id, vector, cell), with its quantizer and layout."""

    entries: DataFrame
    quantizer: Quantizer
    layout: CellLayout

    @staticmethod
    def build(
        df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        training_rows: int = 20_000,
        block_values: int = 1 << 21,
    ) -> MultiIndex:
        """Index all valid rows, fitting the centroids on at most ``training_rows`` of them.

        A row is skipped if its id is null, or if its vector is null, all zeros, not of the most
        common dimension, or has a null or non-finite component. Duplicate ids keep the
        lexicographically smallest vector. Each block holds about ``block_values`` components.
        """
        require_positive(training_rows=training_rows, block_values=block_values)
        with frugal_steps(df.sparkSession) as materialize_result:
            vectors = materialize(_select_valid_vectors(df, id_col, vector_col))
            length_counts = vectors.groupBy(size("vector").alias("length")).count()
            dimension, count = length_counts.orderBy(
                desc("count"), "length"
            ).first() or (1, 0)
            vectors = vectors.filter(size("vector") == dimension)
            sample = _sample(vectors, training_rows).toArrow()["vector"]
            num_centroids = min(
                math.isqrt(count // _ENTRIES_PER_CELL) + 1, MAX_CENTROIDS
            )
            quantizer = Quantizer.fit(
                _to_float64_matrix(sample) if count else np.zeros((1, 1)), num_centroids
            )

            def assign_cells(vectors: pa.Array) -> pa.Array:
                return pa.array(
                    quantizer.cells(_to_float64_matrix(vectors)), pa.int32()
                )

            entries = materialize_result(
                vectors.withColumn("cell", arrow_udf(assign_cells, "int")("vector"))
            )
        cell_stats = entries.groupBy("cell").agg(
            F.count("*"), count_distinct(xxhash64("vector"))
        )
        cells, *counts = (values.to_numpy() for values in cell_stats.toArrow().columns)
        sizes, distinct_counts = np.zeros((2, len(quantizer.first) ** 2), np.int64)
        sizes[cells], distinct_counts[cells] = counts
        min_blocks = _BLOCKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        block_entries = min(block_values // dimension, count // min_blocks) + 1
        return MultiIndex(
            entries, quantizer, CellLayout(sizes, distinct_counts, block_entries)
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        candidates: int | None,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbors among at least ``candidates`` distinct vectors.

        Pass ``candidates=None`` for an exhaustive search. The output columns are query_id, rank
        (1-based), id and distance (Euclidean, in double precision). Ties go to the smaller id, and
        the entry with the query's own id is excluded. Queries that would be invalid for indexing
        produce no rows, and neither does an empty index.
        """
        valid_queries = _select_valid_vectors(queries, id_col, vector_col)
        compatible_queries = valid_queries.filter(
            size("vector") == self.quantizer.dimension
        )
        return self._search(compatible_queries, k, candidates).drop("cell")

    def candidates_for(self, k: int, recall: float, num_queries: int = 200) -> int:
        """Estimate how many distinct vectors a query must scan to reach the target recall@k.

        Samples ``num_queries`` entries as queries, with a brute-force search of the whole index as
        ground truth.
        """
        queries = materialize(_sample(self.entries.select("id", "vector"), num_queries))
        ground_truth = self._search(queries, k, None).groupBy(
            col("query_id").alias("id")
        )
        quantizer, layout = self.quantizer, self.layout

        def compute_scan_depths(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            distinct_counts = layout.distinct.tolist()
            for query in (row for batch in batches for row in batch.to_pylist()):
                remaining_cells = set(query["cells"])
                num_scanned = 0
                scan_depths = []
                cells = quantizer.traverse(np.array(query["vector"]))
                while remaining_cells:
                    if (cell := next(cells)) in remaining_cells:
                        remaining_cells.remove(cell)
                        scan_depths += [num_scanned] * query["cells"].count(cell)
                    num_scanned += distinct_counts[cell]
                yield pa.record_batch({"before": scan_depths})

        queries = queries.join(
            ground_truth.agg(collect_list("cell").alias("cells")), "id"
        )
        scan_depths = (
            queries.mapInArrow(compute_scan_depths, "before long")
            .toArrow()["before"]
            .to_numpy()
        )
        return (
            int(np.quantile(scan_depths, recall, method="higher")) + 1
            if len(scan_depths)
            else 1
        )

    def _search(self, queries: DataFrame, k: int, candidates: int | None) -> DataFrame:
        require_positive(k=k)
        quantizer, layout = self.quantizer, self.layout

        def assign_blocks(cells: pa.Array, salts: pa.Array) -> pa.Array:
            first_blocks, block_counts = (
                per_cell[cells.to_numpy()] for per_cell in layout.blocks()
            )
            return pa.array(first_blocks + salts.to_numpy() % block_counts)

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            min_candidates = None if candidates is None else max(candidates, k + 1)
            return _route_queries(batches, quantizer, layout, min_candidates)

        def rerank_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in group_sorted_batches(batches, "block"):
                yield from _rerank(block, k)

        schema = queries.schema.toNullable().add("block", "long").add("cells", "binary")
        block = arrow_udf(assign_blocks, "long")("cell", xxhash64("id"))
        rank_window = Window.partitionBy("query_id").orderBy("distance", "id")
        return (
            self.entries.withColumn("block", block)
            .unionByName(
                queries.mapInArrow(route_partition, schema), allowMissingColumns=True
            )
            .repartition("block")
            .sortWithinPartitions("block", asc_nulls_last("cell"))
            .mapInArrow(
                rerank_partition, "query_id long, id long, distance double, cell int"
            )
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
            .select("query_id", "rank", "id", "distance", "cell")
        )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_float = df.select(quoted(vector_col)).dtypes[0][1] == "array<float>"
    vector = typed_column(vector_col, "array<float>" if is_float else "array<double>")
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return (
        df.select(typed_column(id_col, "long").alias("id"), vector.alias("vector"))
        .filter(col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _sample(vectors: DataFrame, count: int) -> DataFrame:
    return vectors.orderBy(xxhash64("id", lit(count)), "id").limit(count)


def _to_float64_matrix(vectors: pa.Array) -> np.ndarray:
    return lists_to_matrix(vectors).astype(np.float64)


def _duplicate_group_ids(vectors: np.ndarray) -> np.ndarray:
    """Return a group id per vector, shared by duplicates and numbered by first occurrence."""
    packed = pack(np.arange(len(vectors) + 1) * vectors.shape[1], vectors.ravel())
    return packed.dictionary_encode().indices.to_numpy()


def _top_k_candidates(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the rows that can be among a query's ``k`` nearest neighbors.

    Duplicates tie on distance, so each group needs only its ``k`` smallest ids, plus one more in
    case the query itself is among them.
    """
    group_ids = _duplicate_group_ids(vectors)
    order = np.lexsort([ids, group_ids])
    rank_in_group = np.arange(len(ids)) - group_ids[order].searchsorted(
        group_ids[order]
    )
    return np.sort(order[rank_in_group <= k])


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = np.square(centroids).sum(axis=1)
    batches = np.array_split(points, len(points) // _VECTORS_PER_BATCH + 1)
    return np.concatenate(
        [(squared_norms - 2 * batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _route_queries(
    queries: Iterator[pa.RecordBatch],
    quantizer: Quantizer,
    layout: CellLayout,
    min_candidates: int | None,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target block, listing the cells to probe in that block."""
    distinct_counts, (first_blocks, block_counts) = (
        layout.distinct.tolist(),
        layout.blocks(),
    )

    def iter_nearest_cells(vector: np.ndarray) -> Iterator[int]:
        num_candidates = 0
        for cell in filter(distinct_counts.__getitem__, quantizer.traverse(vector)):
            yield cell
            num_candidates += distinct_counts[cell]
            if num_candidates >= min_candidates:
                return

    for batch in filter(len, queries):
        for row_index, vector in enumerate(_to_float64_matrix(batch["vector"])):
            cells = (
                sorted(iter_nearest_cells(vector))
                if min_candidates
                else np.flatnonzero(layout.sizes)
            )
            cells = np.asarray(cells, np.int32)
            blocks, starts = np.unique(
                concat_ranges(first_blocks[cells], block_counts[cells]),
                return_index=True,
            )
            cells = np.repeat(cells, block_counts[cells])
            probes = batch.take(np.full(len(blocks), row_index)).append_column(
                "block", pa.array(blocks)
            )
            yield probes.append_column(
                "cells", pack(np.append(starts, len(cells)), cells)
            )


def _rerank(block: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest neighbors within a block, by exact distance.

    The block's index entries must precede its queries and be sorted by cell.
    """
    entry_batches, vectors = [], None
    for batch in block:
        queries = batch[len(batch) - batch["cell"].null_count :]
        if vectors is None:
            entry_batches.append(batch[: len(batch) - len(queries)])
            if not len(queries):
                continue
            entries = pa.Table.from_batches(entry_batches)
            if not len(entries):
                return
            ids = entries["id"].to_numpy()
            cells = entries["cell"].to_numpy()
            vectors = _to_float64_matrix(entries["vector"])
            indices = _top_k_candidates(ids, vectors, k)
            ids = ids[indices]
            cells = cells[indices]
            vectors = vectors[indices]
        neighbors = []
        for query_id, query, probe_cells in zip(
            queries["id"].to_pylist(),
            _to_float64_matrix(queries["vector"]),
            queries["cells"].to_pylist(),
        ):
            probe_cells = np.frombuffer(probe_cells, np.int32)
            starts = cells.searchsorted(probe_cells)
            indices = concat_ranges(
                starts, cells.searchsorted(probe_cells, "right") - starts
            )
            indices = indices[ids[indices] != query_id]
            distances = np.sqrt(np.square(vectors[indices] - query).sum(axis=1))
            top_k = np.lexsort([ids[indices], distances])[:k]
            indices = indices[top_k]
            neighbors.append(
                (
                    np.full(len(indices), query_id),
                    ids[indices],
                    distances[top_k],
                    cells[indices],
                )
            )
        columns = list(map(np.concatenate, zip(*neighbors)))
        yield pa.record_batch(columns, ["query_id", "id", "distance", "cell"])
