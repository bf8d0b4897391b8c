"""Tests for large clusters of near-duplicate vectors. All vectors are synthetic."""

import numpy as np
import pytest

from tests.llm.corpus import documents
from wakemap.llm import embeddings
from wakemap.llm.embeddings import VectorMatchConfig, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>"
SMALL_TILES = VectorMatchConfig(
    recall=1 - 1e-9, deviations=7.0, tile_rows=64, tables_per_pass=100
)


def collect_components(spark, vectors: np.ndarray) -> list[tuple]:
    df = near_duplicate_vectors(
        documents(spark, list(enumerate(vectors.tolist())), SCHEMA), SMALL_TILES
    )
    return sorted(df.select("vec_id", "n_links", "component_id").collect())


def brute_force_components(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    labels = np.arange(len(vectors))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return list(
        zip(range(len(vectors)), (adjacency.sum(axis=1) - 1).tolist(), labels.tolist())
    )


def test_clusters_with_outliers_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(3)
    noisy_centre, tight_centre = rng.normal(size=(2, 48))
    noisy = noisy_centre + rng.normal(size=(500, 48)) * rng.choice(
        [0.02, 0.02, 0.1, 0.22, 0.35, 0.5], (500, 1)
    )
    tight = tight_centre + rng.normal(size=(150, 48)) * 0.05
    # Along an arc, the triangle inequality is tight for two vectors on opposite sides of a pivot.
    angles = rng.uniform(0, 0.8, 200)
    arc = np.zeros((200, 48))
    arc[:, 0], arc[:, 1] = np.cos(angles), np.sin(angles)
    vectors = rng.permutation(
        np.vstack([noisy, noisy[:40], tight, arc, rng.normal(size=(200, 48))])
    )
    assert collect_components(spark, vectors) == brute_force_components(vectors)


@pytest.mark.parametrize("strangers", [0, 50])
def test_tile_assignments_scale_linearly_for_tight_cluster(
    spark, monkeypatch, strangers
):
    rng = np.random.default_rng(4)
    original_screen = embeddings._screen
    assignments_per_table = []
    cluster = rng.normal(size=48) + rng.normal(size=(3000, 48)) * 1e-4
    vectors = np.vstack([cluster, rng.normal(size=(strangers, 48))])

    def screen_spy(assignments, tables, *args):
        assignments_per_table.append(assignments.count() / tables.count)
        return original_screen(assignments, tables, *args)

    monkeypatch.setattr(embeddings, "_screen", screen_spy)
    assert collect_components(spark, vectors) == brute_force_components(vectors)
    assert assignments_per_table[0] < 1.5 * len(vectors)
