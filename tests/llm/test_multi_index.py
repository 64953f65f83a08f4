import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from firmlake.llm import queries
from firmlake.llm.multi_index import MultiIndex, Quantizer
from tests.llm.corpus import make_df, with_colliding_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: dict, query_id: int, k: int) -> list[int]:
    candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
    return sorted(
        candidate_ids, key=lambda n: (math.dist(vectors[query_id], vectors[n]), n)
    )[:k]


def collect_neighbours(rows) -> dict[int, list[int]]:
    neighbours = {}
    for query_id, rank, vec_id, _ in sorted(rows):
        neighbours.setdefault(query_id, []).append(vec_id)
        assert rank == len(neighbours[query_id])
    return neighbours


def recall(neighbours: dict, vectors: dict, k: int) -> float:
    return np.mean(
        [
            len({*ids} & {*brute_force_knn(vectors, n, k)}) / k
            for n, ids in neighbours.items()
        ]
    )


def test_traverse_visits_each_cell_once_in_ascending_distance_order():
    vectors = np.random.default_rng(2).normal(size=(300, 7))
    quantizer = Quantizer.fit(vectors, 6)
    cells = list(quantizer.traverse(vectors[0]))
    centroids = [
        np.append(quantizer.first[cell // 6], quantizer.second[cell % 6])
        for cell in cells
    ]
    assert (
        sorted(cells) == list(range(36)) and cells[0] == quantizer.cells(vectors[:1])[0]
    )
    assert np.all(np.diff(np.linalg.norm(centroids - vectors[0], axis=1)) >= -1e-12)


def test_search_on_sample_has_high_recall_and_exact_scores(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    rows = queries.nearest_neighbours(spark, sample_dir).collect()
    neighbours = collect_neighbours(rows)
    assert {n: len(ids) for n, ids in neighbours.items()} == {
        n: 10 for n in vectors if n % 100 == 0
    }
    assert recall(neighbours, vectors, 10) >= 0.9
    for query_id, _, vec_id, score in rows:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )


def test_clustered_vectors_need_few_candidates_and_skewed_cell_is_split(spark):
    rng = np.random.default_rng(3)
    points = 10 * rng.normal(size=(40, 8))[np.arange(3000) % 40] + rng.normal(
        size=(3000, 8)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = make_df(spark, vectors.items(), VECTOR_SCHEMA)
    index = MultiIndex.build(vectors_df)
    num_candidates = index.candidates_for(10, recall=0.95)
    neighbours = collect_neighbours(
        index.search(vectors_df.filter("vec_id % 50 = 0"), 10, num_candidates).collect()
    )
    assert index.layout.sizes.sum() == 3000 and index.layout.blocks()[1].max() > 1
    assert num_candidates < 600 and recall(neighbours, vectors, 10) >= 0.9
    assert neighbours[150] == list(range(0, 30, 3))


def test_duplicate_vectors_do_not_stop_search_early_or_change_results(spark):
    points = np.random.default_rng(4).normal(size=(900, 6))
    points[::3] = points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = make_df(spark, vectors.items(), VECTOR_SCHEMA)
    index = MultiIndex.build(vectors_df)
    assert index.layout.distinct.sum() == 601
    assert len(np.unique(index.quantizer.first, axis=0)) == len(index.quantizer.first)
    neighbours = collect_neighbours(
        index.search(vectors_df.filter("vec_id < 60"), 3, candidates=601).collect()
    )
    assert neighbours == {n: brute_force_knn(vectors, n, 3) for n in range(60)}


def test_search_skips_invalid_vectors_and_returns_all_when_fewer_than_k(spark):
    valid = {
        1: [1.0, 0.0, 0.0],
        2: [0.0, 1.0, 0.0],
        3: [0.0, 0.0, 1.0],
        4: [1.0, 0.0, 0.0],
    }
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [math.nan, 1.0, 0.0],
        [-math.inf] * 3,
        [1.0],
    ]
    rows = [
        *valid.items(),
        *valid.items(),
        *enumerate(invalid, 10),
        (None, [1.0, 1.0, 1.0]),
    ]
    rows = with_colliding_columns(make_df(spark, rows, VECTOR_SCHEMA))
    neighbours = collect_neighbours(
        MultiIndex.build(rows).search(rows, 10, candidates=1).collect()
    )
    assert neighbours == {n: brute_force_knn(valid, n, 10) for n in valid}
