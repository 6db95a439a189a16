import numpy as np
import pytest

from loanloom.llm import jobs
from loanloom.llm.neighbours import (
    HammingBall,
    SubstringTables,
    build_index,
    find_nearest_neighbours,
)
from loanloom.session import create_local_df
from tests.helpers import collect_tuples
from tests.llm.samples import read_table_rows, with_conflicting_columns


def make_vectors_df(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, embedding array<double>")


def compute_recall(result_df, matrix: np.ndarray, every: int, k: int) -> float:
    """Return recall@k against exact cosine search, asserting that scores are correct and sorted."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = collect_tuples(result_df)
    query_ids = range(0, len(matrix), every)
    hits = 0
    assert [row[:2] for row in rows] == [
        (n, rank + 1) for n in query_ids for rank in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        _, _, ids, scores = zip(*rows[i * k : (i + 1) * k])
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(set(ids) & set(np.argsort(-similarities)[:k]))
    return hits / len(rows)


def test_job_achieves_high_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = sorted(
        read_table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    matrix = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(jobs.similar_embeddings(spark, data_dir), matrix, every=50, k=5)
        >= 0.95
    )


def test_high_recall_for_uncentred_clusters_across_shards_and_blocks(spark):
    rng = np.random.default_rng(4)
    matrix = 1 + rng.normal(size=(20, 300))[rng.integers(20, size=1500)]
    matrix += 0.4 * rng.normal(size=matrix.shape)
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df, sample_vectors=400)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = find_nearest_neighbours(
        index, queries_df, 5, shard_rows=400, block_queries=60
    )
    assert (
        index.size == 1500 and compute_recall(result_df, matrix, every=10, k=5) >= 0.95
    )


def test_probing_retrieves_exactly_the_codes_within_each_radius():
    codes = np.random.default_rng(1).integers(64, size=(3000, 4)).astype(np.uint16)
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    retrieved = []
    tables = SubstringTables(codes, substring_bits=6)
    assert len(tables.probe(codes[0], 0, 3)) < len(codes) / 10
    ball = HammingBall(tables, codes[0])
    for radius in [*range(14), 19, 24]:
        retrieved += ball.widen(radius).tolist()
        assert sorted(retrieved) == np.flatnonzero(distances <= radius).tolist()
    assert len(retrieved) == len(codes)


def test_breaks_ties_by_smallest_id_with_many_duplicate_vectors(spark):
    matrix = np.random.default_rng(2).normal(size=(600, 16))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 3"), 3, shard_rows=100
    )
    assert collect_tuples(result_df, "rank", "vec_id") == [(1, 0), (2, 6), (3, 9)]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1e200, 0.0]),
        (2, [0.0, 1e-200]),
        (2, [3.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, start=3),
    ]
    vectors_df = with_conflicting_columns(make_vectors_df(spark, rows))
    result_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id NOT IN (1, 2)"), 5
    )
    assert collect_tuples(result_df) == [(0, 1, 2, 0.6), (0, 2, 1, -1.0)]
