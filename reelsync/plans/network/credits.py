"""Graph analytics on people who are credited on the same films."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.columns import nan_to_null
from reelsync.operators.documents import Catalogue, get_valid_credits, get_valid_persons
from reelsync.operators.graphs import (
    connected_components,
    compute_shortest_distances,
    walk_scores,
)
from reelsync.operators.groups import skew_join, with_group_totals
from reelsync.operators.ordering import assign_surrogate_keys
from reelsync.operators.overlaps import find_similar_teams, find_repeat_collaborators
from reelsync.sources.catalogue import read_catalogue
from reelsync.sources.scratch import materialize


class _CreditGraph(NamedTuple):
    """Person-film edges on surrogate keys, with ``(id, number)`` mappings for persons and films."""

    memberships: DataFrame
    persons: DataFrame
    films: DataFrame


def _build_credit_graph(catalogue: Catalogue) -> _CreditGraph:
    """Build the bipartite graph of valid persons (``member``) and their stored films (``team``).

    The joins that validate a credit's foreign keys also replace them with numeric surrogate keys,
    so later steps do not carry the original ids.
    """
    person_keys = assign_surrogate_keys(get_valid_persons(catalogue))
    film_keys = assign_surrogate_keys(catalogue["film_work"])
    credits = catalogue["person_film_work"]
    credits = skew_join(credits, person_keys.toDF("person_id", "member"), "person_id")
    credits = skew_join(credits, film_keys.toDF("film_work_id", "team"), "film_work_id")
    return _CreditGraph(
        materialize(credits.select("member", "team").distinct()), person_keys, film_keys
    )


def _restore_ids(df: DataFrame, key_mapping: DataFrame, *key_columns: str) -> DataFrame:
    """Replace the surrogate keys in ``key_columns`` with the original ids."""
    output_columns = df.columns
    for column in key_columns:
        joined = skew_join(df, key_mapping.toDF("_id", column), column, "left")
        df = joined.withColumn(column, F.col("_id")).select(*output_columns)
    return df


def credit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of people linked by shared films, to detect isolated groups.

    A component is identified by its lowest person id. A person without credits is a singleton.
    """
    catalogue = read_catalogue(spark, data_dir)
    graph = _build_credit_graph(catalogue)
    # Use each film's lowest person key as its anchor node and link its other people to that node.
    credits = materialize(
        with_group_totals(
            graph.memberships, ["team"], "member", F.expr("min(member) AS anchor")
        ).drop("team")
    )
    components = connected_components(credits.filter("member <> anchor").toDF("a", "b"))
    anchor_film_counts = (
        credits.filter("member = anchor").groupBy(F.expr("member AS node")).count()
    )
    persons = materialize(
        get_valid_persons(catalogue)
        .join(graph.persons.toDF("id", "node"), "id")
        .join(components, "node", "left")
        .join(anchor_film_counts, "node", "left")
        .selectExpr(
            "id AS person_id", "coalesce(component, node) AS component", "count"
        )
    )
    return with_group_totals(
        persons,
        ["component"],
        "person_id",
        F.expr("min(person_id) AS component_id"),
        F.expr("count(*) AS n_persons"),
        F.expr("coalesce(sum(count), 0) AS n_films"),
    ).drop("component", "count")


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's degrees of separation from the person with the most films.

    ``via_film`` is the lowest id among films shared with someone one hop closer. Both ``distance``
    and ``via_film`` are null for unreachable people.
    """
    catalogue = read_catalogue(spark, data_dir)
    memberships, person_keys, film_keys = _build_credit_graph(catalogue)
    source_node = (
        memberships.groupBy("member")
        .count()
        .orderBy(F.desc("count"), "member")
        .limit(1)
    )
    distances = _restore_ids(
        compute_shortest_distances(memberships, source_node), film_keys, "via"
    )
    persons = get_valid_persons(catalogue).selectExpr("id AS member")
    return persons.join(
        _restore_ids(distances, person_keys, "member"), "member", "left"
    ).selectExpr("member AS person_id", "distance", "via AS via_film")


def person_prominence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each credited person by a random walk through shared films; scores sum to 1."""
    graph = _build_credit_graph(read_catalogue(spark, data_dir))
    scores = _restore_ids(walk_scores(graph.memberships), graph.persons, "member")
    return scores.toDF("person_id", "n_films", "score")


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all film pairs whose sets of credited people have a Jaccard similarity of at least 0.5.

    Films with fewer than three people are excluded.
    """
    graph = _build_credit_graph(read_catalogue(spark, data_dir))
    pairs = _restore_ids(find_similar_teams(graph.memberships), graph.films, "a", "b")
    return pairs.toDF("film_a", "film_b", "n_shared", "similarity")


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find director-actor pairs with at least two shared films, and those films' mean rating."""
    catalogue = read_catalogue(spark, data_dir)
    credits = (
        get_valid_credits(catalogue)
        .filter("role IN ('director', 'actor')")
        .selectExpr("person_id AS member", "role", "film_work_id AS team")
        .distinct()
    )
    ratings = (
        catalogue["film_work"].select("id", nan_to_null("rating")).toDF("team", "value")
    )
    pairs = find_repeat_collaborators(
        skew_join(credits, ratings, "team"), "director", "actor"
    )
    return pairs.toDF("director_id", "actor_id", "n_films", "mean_rating")
