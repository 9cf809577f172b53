"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from millwright.llm.embeddings import IndexConfig, find_near_duplicate_vectors
from tests.comparison import assert_rows_equal, table_to_tuples
from tests.llm.corpus import create_test_df, smallest_linked


def create_embeddings_df(spark, rows):
    return create_test_df(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64())
    )


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_dense_index_cells_give_exact_neighbor_counts_and_groups(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6, 16))[
        rng.integers(6, size=240) // 2
    ] + 0.3 * rng.normal(size=(240, 16))
    vectors = rng.permutation(
        np.concatenate([vectors, vectors[:10], np.repeat(vectors[:1], 100, axis=0)])
    )
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    roots = smallest_linked(len(vectors), zip(*np.nonzero(is_similar)))
    expected = [
        (vec_id, int(is_similar[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]
    index_config = IndexConfig(max_sample_values=16 * 64, block_rows=50)
    assert_rows_equal(
        find_near_duplicate_vectors(
            create_embeddings_df(spark, enumerate(vectors.tolist())), cells=index_config
        ),
        expected,
    )


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng, num_pairs = np.random.default_rng(2), 4000
    vectors = l2_normalize(rng.normal(size=(num_pairs, 64)))
    noise = rng.normal(size=(num_pairs, 64))
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosines = np.where(np.arange(num_pairs) % 2, 0.9 + 1e-9, 0.9 - 1e-9)[:, None]
    all_vectors = np.concatenate(
        [vectors, 3 * (cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    result = sorted(
        table_to_tuples(
            find_near_duplicate_vectors(
                create_embeddings_df(spark, enumerate(all_vectors.tolist()))
            )
        )
    )
    neighbor_counts = np.array([row[1] for row in result])
    assert not neighbor_counts[::2].any() and neighbor_counts.max() == 1
    assert neighbor_counts[1::2].all()


def test_counts_all_neighbors_in_large_near_duplicate_group(spark):
    rng, group_size = np.random.default_rng(3), 3000
    vectors = rng.normal(size=(3 * group_size, 64))
    vectors[:group_size] = vectors[0] + 0.05 * rng.normal(size=(group_size, 64))
    unit_vectors = l2_normalize(vectors)
    neighbor_counts = np.concatenate(
        [
            (chunk @ unit_vectors.T >= 0.9).sum(axis=1) - 1
            for chunk in np.split(unit_vectors, 9)
        ]
    )
    result = sorted(
        table_to_tuples(
            find_near_duplicate_vectors(
                create_embeddings_df(spark, enumerate(vectors.tolist()))
            )
        )
    )
    assert (
        sum(row[1] for row in result)
        == neighbor_counts.sum()
        == group_size * (group_size - 1)
    )
    assert [row[1] for row in result] == neighbor_counts.tolist()
    assert [row[2] for row in result] == [0] * group_size + list(
        range(group_size, len(vectors))
    )


@pytest.mark.parametrize("threshold", [0.99, -0.5])
def test_block_pruning_preserves_all_matches(spark, threshold):
    vectors = np.random.default_rng(4).normal(size=(600, 3))
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= threshold
    roots = smallest_linked(len(vectors), zip(*np.nonzero(is_similar)))
    expected = [
        (vec_id, int(is_similar[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    assert_rows_equal(
        find_near_duplicate_vectors(
            embeddings_df, threshold, IndexConfig(block_rows=20)
        ),
        expected,
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [
        (None, [1.0, 1.0]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
        (24, [0.0, 1.0]),
        (25, [-0.0, 1.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22, 23]
    ]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(create_embeddings_df(spark, rows)),
        [*expected, (24, 1, 24, True), (25, 1, 24, False)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [2.0])]], ids=["no rows", "no vector", "one vector"]
)
def test_handles_fewer_than_two_vectors(spark, rows):
    assert_rows_equal(
        find_near_duplicate_vectors(create_embeddings_df(spark, rows)),
        [(1, 0, 1, True)] * len(rows),
    )
