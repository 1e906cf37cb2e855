"""Test that cover tree invariants hold and that search results remain exact with pruning."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsync.llm.cover_tree import LOWEST, DualTreeSearch, build_tree
from reelsync.llm.vector_search import BlockingConfig, quantise, top_inner_products
from reelsync.session import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns


def _make_clustered_vectors(count, n_dims, spread):
    rng = np.random.default_rng(count)
    centres = rng.integers(-200, 200, (12, n_dims))
    return rng.choice(centres, count) + rng.integers(
        -spread, spread + 1, (count, n_dims)
    )


def _create_vectors_df(spark, rows):
    rows = [
        (vec_id, vector and [x and float(x) for x in vector]) for vec_id, vector in rows
    ]
    return with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id bigint, vector array<double>")
    )


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = build_tree(
        np.arange(500), _make_clustered_vectors(500, 3, 2).astype(float), leaf_size=4
    )
    assert sorted(tree.ids) == list(range(500))
    for node, (start, size) in enumerate(zip(tree.first, tree.size)):
        distances = np.linalg.norm(
            tree.points[start : start + size] - tree.points[start], axis=1
        )
        assert distances.max() == pytest.approx(tree.radius[node])
        children = tree.child[node] + np.arange(tree.n_children[node])
        if len(children):
            assert (tree.first[children[0]], tree.size[children].sum()) == (start, size)
            centres = tree.points[tree.first[children]]
            pairwise_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(centres), 1)
            ]
            assert pairwise_distances.min() >= tree.radius[children].max() - 1e-9
        else:
            assert size <= 4


def test_search_on_clustered_data_is_exact_and_prunes_most_pairs():
    points = _make_clustered_vectors(6000, 8, 15).astype(float)
    ids = np.arange(6000)
    query_tree = build_tree(ids[::20], points[::20], 16)
    search = DualTreeSearch(
        query_tree, build_tree(ids, points, 16), np.full(300, LOWEST), 5
    )
    actual = search.run()
    scores = points[::20] @ points.T
    scores[np.arange(300), ids[::20]] = -np.inf
    top_k_ids = np.argsort(-scores, kind="stable")[:, :5]
    assert set(zip(*actual)) == {
        (20 * q, i, scores[q, i]) for q in range(300) for i in top_k_ids[q]
    }
    assert search.n_scored < 0.4 * scores.size


def test_search_over_many_blocks_matches_brute_force_with_ties(spark, as_on_a_cluster):
    vectors = (
        _make_clustered_vectors(500, 4, 1).tolist()
        + [[90, 90, -90, 90]] * 250
        + [[0] * 4] * 21
    )
    data = dict(
        zip(np.random.default_rng(0).permutation(len(vectors)).tolist(), vectors)
    )
    queries = {vec_id: vector for vec_id, vector in data.items() if vec_id % 7 == 0}
    input_dfs = (
        _create_vectors_df(spark, vectors_by_id.items())
        for vectors_by_id in (queries, data)
    )
    actual = top_inner_products(*input_dfs, 6, BlockingConfig(70, 16, 5, 20)).collect()
    assert sorted(map(tuple, actual)) == brute_force.top_inner_products(
        queries, data, 6
    )


def test_skips_invalid_vectors_and_returns_all_matches_when_fewer_than_k(spark):
    valid_vectors = {
        1: [1, 2],
        2: [-3],
        3: [],
        4: [2**30 + 1, 1, 5],
        5: [2**30 + 3, -1],
    }
    invalid_rows = [
        (6, None),
        (7, [1, None]),
        (8, [math.nan]),
        (9, [math.inf]),
        (10, [0.5]),
        (None, [1]),
    ]
    vectors_df = _create_vectors_df(
        spark, [*valid_vectors.items(), *invalid_rows, (1, [1, 2]), (2, [-4])]
    )
    actual = top_inner_products(vectors_df, vectors_df, 20).collect()
    assert sorted(map(tuple, actual)) == brute_force.top_inner_products(
        valid_vectors, valid_vectors, 20
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = _create_vectors_df(spark, [(1, [1])])
    empty_df = _create_vectors_df(spark, [])
    assert top_inner_products(vectors_df, empty_df, 3).count() == 0
    assert top_inner_products(empty_df, vectors_df, 3).count() == 0


def test_quantise_rounds_components_down(spark):
    vector = F.lit([0.5, -0.001, 0.0157, 1e30, None, math.inf])
    assert spark.range(1).select(quantise(vector, 64)).first()[0] == [
        32,
        -1,
        1,
        6.4e31,
        None,
        math.inf,
    ]
