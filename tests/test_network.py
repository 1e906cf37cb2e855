"""Tests comparing the graph jobs with brute-force reference implementations."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reelsync.model import PLACEHOLDER_NAME
from reelsync.plans import network, reports
from tests import brute_force
from tests.support import assert_same_rows, read_rows


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def persons(data_dir):
    rows = read_rows(data_dir, "person")
    return {row["id"] for row in rows if row["full_name"] != PLACEHOLDER_NAME}


@pytest.fixture
def casts(data_dir, persons):
    film_ids = {row["id"] for row in read_rows(data_dir, "film_work")}
    cast_by_film = defaultdict(set)
    for row in read_rows(data_dir, "person_film_work"):
        if row["film_work_id"] in film_ids and row["person_id"] in persons:
            cast_by_film[row["film_work_id"]].add(row["person_id"])
    return cast_by_film


@pytest.fixture
def film_counts(casts):
    return Counter(person for cast in casts.values() for person in cast)


def test_credit_components(spark, data_dir, persons, casts):
    expected = [
        {
            "person_id": person,
            "component_id": min(component),
            "n_persons": len(component),
            "n_films": sum(cast <= component for cast in casts.values()),
        }
        for component in brute_force.connected_components(
            [*casts.values(), *({person} for person in persons)]
        )
        for person in component
    ]
    assert_same_rows(network.credit_components(spark, data_dir), expected)


def test_collaboration_distance(spark, data_dir, persons, casts, film_counts):
    source = min(
        film_counts, key=lambda person: (-film_counts[person], person), default=None
    )
    paths = dict.fromkeys(persons, (None, None)) | brute_force.shortest_paths(
        casts, source
    )
    expected = [
        {
            "person_id": person,
            "distance": paths[person][0],
            "via_film": paths[person][1],
        }
        for person in persons
    ]
    assert_same_rows(network.collaboration_distance(spark, data_dir), expected)


def test_person_prominence(spark, data_dir, casts, film_counts):
    rows = network.person_prominence(spark, data_dir).collect()
    assert {row.person_id: row.n_films for row in rows} == film_counts
    if casts:
        scores = {row.person_id: row.score for row in rows}
        assert scores == pytest.approx(brute_force.random_walk_scores(casts), rel=0.01)
        assert sum(scores.values()) == pytest.approx(1, abs=1e-6)


def test_person_name_clusters(spark, data_dir):
    name_keys = {
        row["id"]: re.sub(r"[ \t\r\n]+", " ", row["full_name"].lower()).strip(" ")
        for row in read_rows(data_dir, "person")
    }
    edges = [
        (a, b)
        for a, b in combinations(name_keys, 2)
        if brute_force.edit_distance(name_keys[a], name_keys[b]) <= 1
    ]
    expected = [
        {"person_id": person, "cluster_id": min(cluster), "cluster_size": len(cluster)}
        for cluster in brute_force.connected_components(edges)
        for person in cluster
    ]
    assert_same_rows(reports.person_name_clusters(spark, data_dir), expected)
