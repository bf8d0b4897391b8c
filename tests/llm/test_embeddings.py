import math

import numpy as np
import pytest

from tests.llm.corpus import brute_force_components, documents
from wakemap.llm.embeddings import (
    VectorMatchConfig,
    encode,
    estimate_cosine,
    near_duplicate_vectors,
    standard_error,
)

SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.9])
def test_cosine_estimates_are_unbiased_and_match_standard_error(cosine):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, 64))
    _, codes, factors = encode(vectors)
    errors = (
        np.diag(
            estimate_cosine(
                codes, factors, encode(make_vectors_at_cosine(rng, vectors, cosine))[0]
            )
        )
        - cosine
    )
    z_scores = errors / standard_error(factors, 64, cosine)
    assert abs(z_scores.mean()) < 0.08 and z_scores.std() == pytest.approx(1, abs=0.06)


def test_links_match_brute_force_including_cluster_spanning_many_tiles(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(400, 48))
    neighbours = (
        make_vectors_at_cosine(
            rng, base_vectors[:300], rng.uniform(0.86, 0.95, (300, 1))
        )
        * 7
    )
    dense_cluster = make_vectors_at_cosine(
        rng, base_vectors[[-1] * 250], rng.uniform(0.9, 1, (250, 1))
    )
    vectors = np.concatenate(
        [
            base_vectors,
            neighbours,
            dense_cluster,
            dense_cluster[[0] * 20],
            base_vectors[[5] * 3],
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )

    vectors_df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    rows = sorted(
        near_duplicate_vectors(vectors_df, VectorMatchConfig(tile_rows=100)).collect()
    )
    link_counts = np.array([row.n_links for row in rows])
    expected = brute_force_components(range(len(unit_vectors)), np.argwhere(adjacency))
    assert (
        link_counts <= adjacency.sum(axis=1)
    ).all() and link_counts.sum() >= 0.999 * adjacency.sum()
    assert link_counts[:700].sum() >= 0.99 * adjacency[:700].sum()
    assert all(expected[row.component_id] == expected[row.vec_id] for row in rows)
    assert sum(row.component_id != expected[row.vec_id] for row in rows) <= 2
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_result_is_independent_of_pass_count(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(200, 32))
    vectors = np.concatenate(
        [
            base_vectors,
            make_vectors_at_cosine(
                rng, base_vectors, rng.uniform(0.88, 0.93, (200, 1))
            ),
            base_vectors[:9],
        ]
    )
    vectors_df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    single_pass_df, multi_pass_df = (
        near_duplicate_vectors(vectors_df, VectorMatchConfig(tables_per_pass=count))
        for count in (1000, 4)
    )
    assert sorted(single_pass_df.collect()) == sorted(multi_pass_df.collect())


def test_null_elements_are_not_skipped_when_matching_duplicates(spark):
    rows = [
        (0, [1.0, 2.0]),
        (1, [1.0, None, 2.0]),
        (2, [1.0, 2.0]),
        (3, [0.0, 5.0, 1.0]),
        (4, [-0.0, 5.0, 1.0]),
    ]
    actual = sorted(near_duplicate_vectors(documents(spark, rows, SCHEMA)).collect())
    assert [row[:3] for row in actual] == [
        (0, 1, 0),
        (1, 0, 1),
        (2, 1, 0),
        (3, 1, 3),
        (4, 1, 3),
    ]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-300, 2e-300],
        [1.0, 2.0, 0.0],
        [-1.0, -2.0],
        [3.0],
        [4.0],
    ]
    rows = [
        *enumerate(valid_vectors + invalid_vectors),
        (0, [1.0, 2.0]),
        (0, None),
        (None, [1.0, 2.0]),
    ]
    actual = sorted(near_duplicate_vectors(documents(spark, rows, SCHEMA)).collect())
    assert [row[1:3] for row in actual[:7]] == [
        (2, 0),
        (2, 0),
        (2, 0),
        (0, 3),
        (0, 4),
        (1, 5),
        (1, 5),
    ]
    assert [tuple(row) for row in actual[7:]] == [
        (vec_id, 0, vec_id, True) for vec_id in range(7, 21)
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(documents(spark, [], SCHEMA)).collect() == []
