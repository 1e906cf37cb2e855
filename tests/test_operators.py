"""Tests comparing the generic operators with brute-force results on multi-partition data."""

from collections import defaultdict
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsync.operators import graphs
from reelsync.operators.groups import join_one_to_many, with_group_totals
from reelsync.operators.neighbours import nearest_neighbours
from reelsync.operators.ordering import (
    partition_by_range,
    with_position,
    with_preceding_aggregate,
)
from reelsync.operators.overlaps import find_similar_teams, find_repeat_collaborators
from reelsync.operators.string_joins import edit_distance_join, find_single_edit_edges
from reelsync.session import create_literal_df
from tests import brute_force
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which about half of the rows share one hot key."""
    rng = Random(1)
    keys = ["hot"] * 40 + [f"{letter}{n}" for letter in "az" for n in range(20)]
    rows = [(rng.choice(keys), n, rng.choice([None, *range(9)])) for n in range(1000)]
    rng.shuffle(rows)
    return create_literal_df(spark, rows, "key string, n int, value int")


def _create_memberships_df(spark, teams):
    rows = [(member, team) for team, members in teams.items() for member in members]
    return create_literal_df(spark, rows, "member int, team int")


def test_positions_match_row_number(skewed):
    for group_cols, clause in (([], ""), (["key"], "PARTITION BY key")):
        expected = skewed.selectExpr(
            "*", f"row_number() OVER ({clause} ORDER BY n) AS position"
        )
        assert_same_rows(with_position(skewed, ["n"], group_cols), expected)


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_running_aggregates_match_window_function(skewed, aggregate):
    partitioned = partition_by_range(skewed, ["key"], ["n"])
    assert partitioned.filter("key = 'hot'").select("_range").distinct().count() > 2
    window_spec = (
        "PARTITION BY key ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    assert_same_rows(
        with_preceding_aggregate(
            partitioned, ["key"], "so_far", aggregate, F.col("value")
        ),
        partitioned.selectExpr(
            "*", f"{aggregate.__name__}(value) OVER ({window_spec}) AS so_far"
        ),
    )


def test_group_totals_match_window_function_and_split_hot_key(skewed):
    totals = with_group_totals(skewed, ["key"], "n", F.expr("sum(value) AS total"))
    assert_same_rows(
        totals, skewed.selectExpr("*", "sum(value) OVER (PARTITION BY key) AS total")
    )
    assert (
        totals.filter("key = 'hot'").select(F.spark_partition_id()).distinct().count()
        > 4
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    small_df = create_literal_df(
        spark, [("hot", 1), ("hot", 2), ("a1", 3), ("none", 4)], "key string, m int"
    )
    assert_same_rows(
        join_one_to_many(small_df, skewed, "key", how),
        small_df.join(skewed, "key", how),
    )


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    edges = [
        *pairwise(range(300)),
        *((1000, n) for n in range(1001, 1200)),
        (-1, -2),
        (-2, -1),
    ]
    labels = graphs.connected_components(
        create_literal_df(spark, edges, "a int, b int")
    )
    assert brute_force.partition(
        dict(labels.collect())
    ) == brute_force.connected_components(edges)


def test_shortest_distances_on_cyclic_graph(spark):
    teams = {n: {n, (n + 1) % 15} for n in range(15)} | {20: {0, 1, 30}, 21: {40, 41}}
    source = create_literal_df(spark, [(0,)], "member int")
    actual = graphs.compute_shortest_distances(
        _create_memberships_df(spark, teams), source
    ).collect()
    assert {
        row.member: (row.distance, row.via) for row in actual
    } == brute_force.shortest_paths(teams, 0)
    assert len(actual) == 16


def test_walk_scores_with_split_high_degree_nodes(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_PIECE", 7)
    teams = {n: {0, n} for n in range(1, 40)} | {n: {n, n + 1} for n in range(50, 70)}
    teams |= {100: set(range(20, 51)), 101: {99}}
    scores = graphs.walk_scores(_create_memberships_df(spark, teams)).collect()
    assert {row.member: row.score for row in scores} == pytest.approx(
        brute_force.random_walk_scores(teams), rel=0.01
    )


def test_finds_similar_teams_of_all_sizes(spark):
    rng = Random(2)
    casts = []
    for size in [3, 4, 5, 6, 9, 15, 16, 17, 31, 33, 64, 130]:
        base = rng.sample(range(1, 400), size)
        casts += [set(base), set(base), set(base[: (size + 1) // 2])]
        for _ in range(12):
            shared_members = rng.sample(base, rng.randint(size // 2, size))
            casts.append(
                {*shared_members, *rng.sample(range(400), rng.randint(0, size // 3)), 0}
            )
    teams = dict(enumerate(casts))
    expected = [
        {"a": a, "b": b, "n_shared": len(x & y), "similarity": len(x & y) / len(x | y)}
        for (a, x), (b, y) in combinations(teams.items(), 2)
        if min(len(x), len(y)) >= 3 and 2 * len(x & y) >= len(x | y)
    ]
    assert_same_rows(find_similar_teams(_create_memberships_df(spark, teams)), expected)


def test_repeat_collaborator_counts_include_largest_team(spark):
    rng = Random(3)
    credits = {
        (rng.randrange(25), rng.choice("lr"), rng.randrange(1, 30)) for _ in range(200)
    }
    credits |= {(member, role, 0) for member in range(20) for role in "lr"}
    team_values = {team: None if team % 3 == 1 else float(team) for team in range(30)}
    values_by_pair = defaultdict(list)
    for (a, role_a, team_a), (b, role_b, team_b) in product(credits, credits):
        if (role_a, role_b) == ("l", "r") and team_a == team_b and a != b:
            values_by_pair[a, b].append(team_values[team_a])
    expected = [
        {
            "a": a,
            "b": b,
            "n_teams": len(pair_values),
            "mean_value": brute_force.mean(pair_values),
        }
        for (a, b), pair_values in values_by_pair.items()
        if len(pair_values) >= 2
    ]
    rows = [(*row, team_values[row[2]]) for row in credits]
    memberships = create_literal_df(
        spark, rows, "member int, role string, team int, value double"
    )
    assert_same_rows(find_repeat_collaborators(memberships, "l", "r"), expected)


def _generate_short_words(count, max_length):
    rng = Random(4)
    return sorted(
        {
            "".join(rng.choices("ab🎬я", k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    words = _generate_short_words(200, 8)
    df = create_literal_df(spark, [(word,) for word in words], "word string")
    expected = [
        {"probe": probe, "word": word, "distance": distance}
        for probe, word in product(words, words)
        if (distance := brute_force.edit_distance(probe, word)) <= limit
    ]
    assert_same_rows(
        edit_distance_join(df.toDF("probe"), "probe", df, "word", limit), expected
    )


def test_single_edit_edges_yield_same_components_as_all_pairs(spark):
    words = _generate_short_words(300, 8)
    texts = create_literal_df(
        spark, [(word, word) for word in words], "id string, text string"
    )
    pairs = [
        pair for pair in combinations(words, 2) if brute_force.edit_distance(*pair) == 1
    ]
    assert brute_force.connected_components(
        find_single_edit_edges(texts).collect()
    ) == brute_force.connected_components(pairs)


def _to_sparse_vectors_df(spark, matrix):
    rows = [
        (f"{n:04d}", list(range(len(row))), list(row)) for n, row in enumerate(matrix)
    ]
    return create_literal_df(
        spark, rows, "id string, slots array<int>, weights array<double>"
    )


def test_nearest_neighbours_within_one_bucket_are_exact(spark):
    matrix = np.random.default_rng(5).normal(size=(40, 6))
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = [
        {"id": f"{n:04d}", "neighbour": f"{neighbour:04d}", "rank": rank}
        for n, cosines in enumerate(normalized @ normalized.T)
        for rank, neighbour in enumerate(np.argsort(-cosines)[1:4], 1)
    ]
    actual = nearest_neighbours(_to_sparse_vectors_df(spark, matrix), 6, 3)
    assert_same_rows(actual.drop("similarity"), expected)


def test_finds_close_neighbours_across_many_buckets(spark):
    matrix = np.random.default_rng(5).normal(size=(2001, 10))
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = normalized @ normalized.T - 2 * np.eye(len(normalized))
    actual = nearest_neighbours(
        _to_sparse_vectors_df(spark, matrix), 10, 1, bucket_size=100
    ).collect()
    assert all(abs(row[2] - cosines[int(row[0]), int(row[1])]) < 1e-6 for row in actual)
    similar_rows = [row for row in actual if cosines[int(row.id)].max() >= 0.8]
    assert len(actual) == len(matrix) and len(similar_rows) > 1500
    assert (
        np.mean(
            [
                cosines[int(row.id)].argmax() == int(row.neighbour)
                for row in similar_rows
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize(("count", "bucket_size"), [(600, 50), (9, 1)])
def test_distant_and_tied_neighbours_are_exact_across_buckets(
    spark, count, bucket_size
):
    matrix = np.random.default_rng(5).normal(size=(count, 64))
    matrix[-7:] = matrix[0]
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = [
        {"id": f"{n:04d}", "neighbour": f"{neighbour:04d}", "rank": rank}
        for n, cosines in enumerate(
            (normalized @ normalized.T).round(6) - 3 * np.eye(count)
        )
        for rank, neighbour in enumerate(np.argsort(-cosines, kind="stable")[:5], 1)
    ]
    actual = nearest_neighbours(
        _to_sparse_vectors_df(spark, matrix), 64, 5, bucket_size=bucket_size
    )
    assert_same_rows(actual.drop("similarity"), expected)
