"""Test cover trees and near-duplicate search against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from lakemarts.llm import embeddings, queries
from lakemarts.llm.cover_tree import CoverTree, find_similar_pairs
from lakemarts.llm.embeddings import with_cosine_components
from tests.llm.support import degrees, connected_components, with_conflicting_columns
from tests.support import assert_same_table, make_df, run_sql, collect_sorted_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_clustered_vectors(seed, size, dimensions):
    """Generate clustered unit vectors with similarities on both sides of the threshold."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(6, dimensions))[
        rng.integers(6, size=size)
    ]
    noise_scales = rng.choice([0, 1e-9, 0.05, 0.25, 0.4, 2], (size, 1))
    points = centres + noise_scales * rng.normal(size=(size, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [2, 8, 64])
@pytest.mark.parametrize("min_cosine", [0.0, 0.93, 0.999])
def test_find_similar_pairs_matches_brute_force(dimensions, min_cosine):
    left, right = (
        CoverTree.build(make_clustered_vectors(seed, 700, dimensions))[0]
        for seed in (1, 2)
    )
    for other in (left, right):
        expected = left.points @ other.points.T >= min_cosine
        assert np.array_equal(find_similar_pairs(left, other, min_cosine), expected)


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    points = make_clustered_vectors(1, 300, 4)
    tree, order = CoverTree.build(points)
    assert np.array_equal(tree.points, points[order])
    for index in np.flatnonzero(tree.nodes["radius"] > 1e-3):
        node = tree.nodes[index]
        children = tree.children(tree.nodes[index : index + 1])
        half_scale = 2.0 ** (math.ceil(math.log2(node["radius"])) - 1)
        assert [node["start"], *children["stop"]] == [*children["start"], node["stop"]]
        centres = tree.points[children["start"]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2) + 9 * np.eye(
            len(centres)
        )
        assert children["radius"].max() <= half_scale < distances.min()


@pytest.mark.parametrize("vectors_per_tree", [4096, 16])
def test_links_and_components_match_brute_force(spark, vectors_per_tree):
    points = make_clustered_vectors(3, 300, 6)
    size = 300
    labels = [min(n % 5, 2) for n in range(size)]
    close_pairs = np.argwhere(np.triu(points @ points.T >= 0.93, 1)).tolist()
    pairs = [(a, b) for a, b in close_pairs if labels[a] == labels[b]]
    component_ids = connected_components(size, pairs)
    expected = [
        (n, degree, component_ids[n], component_ids[n] == n)
        for n, degree in enumerate(degrees(size, pairs))
    ]
    rows = [(n, (points[n] * (1 + n % 3)).tolist(), labels[n]) for n in range(size)]
    result_df = with_cosine_components(
        make_df(spark, EMBEDDING_SCHEMA, rows), vectors_per_tree=vectors_per_tree
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == expected


def test_prunes_distant_tree_pairs(spark, monkeypatch):
    original_tree_pairs = embeddings._tree_pairs
    counts = []

    def spy_tree_pairs(trees_df, min_cosine):
        pairs_df = original_tree_pairs(trees_df, min_cosine)
        counts.extend([trees_df.count(), pairs_df.count()])
        return pairs_df

    monkeypatch.setattr(embeddings, "_tree_pairs", spy_tree_pairs)
    circle_rows = [(n, [math.cos(n / 100), math.sin(n / 100)], 1) for n in range(628)]
    result_df = with_cosine_components(
        make_df(spark, EMBEDDING_SCHEMA, circle_rows), 0.9999, vectors_per_tree=16
    )
    assert set(collect_sorted_tuples(result_df, "n_links", "component_id")) == {(2, 0)}
    num_trees, num_pairs = counts
    assert num_pairs < num_trees * (num_trees + 1) / 2 / 2


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(12, [1.0, 1.0], None), (13, [1.0, 1.0], None), (14, [1.0, 1.0, 0.0], 1)]
    isolated = [(n, 0, n, True) for n in range(15)]
    rows += [(20, [1e300, 1e300], 1), (21, [1e-300, 1e-300], 1), (None, [1.0, 1.0], 1)]
    input_df = make_df(spark, EMBEDDING_SCHEMA, [*rows, rows[-2]])
    result_df = with_cosine_components(
        with_conflicting_columns(input_df, "kept", "digest", "vector")
    )
    linked = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == isolated + linked


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            with_cosine_components(make_df(spark, EMBEDDING_SCHEMA, []))
        )
        == []
    )


def test_job_matches_reference_sql(spark, tmp_path):
    rows = [
        (n, point.tolist(), n % 3)
        for n, point in enumerate(make_clustered_vectors(4, 200, 64))
    ]
    input_df = make_df(
        spark, EMBEDDING_SCHEMA.replace("double", "float"), [*rows, (200, None, 1)]
    )
    input_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = run_sql(queries.sql_definition("embedding_components"), tmp_path)
    assert_same_table(queries.embedding_components(spark, str(tmp_path)), expected)
