"""Deduplication jobs for persons and films that exact key matching misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.text import normalize_match_key
from reelsync.model import PERSON, PERSON_FILM_WORK, TableSchema
from reelsync.operators.documents import get_valid_credits
from reelsync.operators.graphs import connected_components
from reelsync.operators.groups import skew_join, with_group_totals
from reelsync.operators.string_joins import find_single_edit_edges
from reelsync.sources.catalogue import open_store, read_catalogue
from reelsync.sources.inputs import read_input, repartition_if_small
from reelsync.sources.scratch import materialize, resolve_output_folder
from reelsync.sources.table import Table

FILMS_TO_REBUILD = TableSchema(name="films_to_rebuild", columns={"id": "string"})


def _map_to_surviving_ids(persons: DataFrame) -> DataFrame:
    """Return ``(person_id, new_person_id)`` for every person with a duplicated normalized name."""
    normalized = persons.select(
        "id", "created", normalize_match_key("full_name").alias("name_key")
    )
    grouped = with_group_totals(
        normalized,
        ["name_key"],
        "id",
        F.expr("count(*) AS n"),
        F.expr("min_by(id, struct(created IS NULL, created, id)) AS new_person_id"),
    )
    return grouped.filter("n > 1").selectExpr("id AS person_id", "new_person_id")


def _plan_credit_actions(credits: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Return the credits of merged persons with ``new_person_id`` and ``action`` columns added."""
    # Credits with a null role never conflict, so include their id in the deduplication key.
    candidates = skew_join(credits, id_mapping, "person_id").selectExpr(
        "*", "struct(role, if(role IS NULL, id, NULL) AS own) AS slot"
    )
    with_survivor = with_group_totals(
        candidates,
        ["new_person_id", "film_work_id", "slot"],
        "id",
        F.expr("min_by(id, struct(person_id <> new_person_id, id)) AS remaining"),
    )
    return with_survivor.selectExpr(
        *credits.columns,
        "new_person_id",
        """CASE WHEN id <> remaining THEN 'drop'
                WHEN person_id = new_person_id THEN 'keep'
                ELSE 'move' END AS action""",
    )


def merge_duplicate_persons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge persons whose names differ only in case or whitespace into the earliest record.

    Returns the action for each of their credits: ``keep``, ``move``, or ``drop`` if moving would
    duplicate a film and role. ``films_to_rebuild`` is written first, then the credits, then the
    persons, so an interrupted run loses no pending rebuilds and leaves no orphaned credits.
    """
    folder = resolve_output_folder(spark, out_dir)
    persons, credits = open_store(
        spark, folder, data_dir, [PERSON, PERSON_FILM_WORK]
    ).values()
    id_mapping = materialize(_map_to_surviving_ids(persons.read()))
    actions = materialize(_plan_credit_actions(credits.read(), id_mapping))
    affected_films = (
        actions.filter("action <> 'keep'").selectExpr("film_work_id AS id").distinct()
    )
    rebuild_table = Table(spark, folder, FILMS_TO_REBUILD)
    if not id_mapping.isEmpty():
        rebuild_table.insert_absent(affected_films)
        updates = actions.filter("action = 'move'").withColumn(
            "person_id", F.col("new_person_id")
        )
        credits.upsert(updates, deleted=actions.filter("action = 'drop'"))
        persons.delete(
            id_mapping.filter("person_id <> new_person_id").selectExpr(
                "person_id AS id"
            )
        )
    return actions.selectExpr(
        "id AS credit_id",
        "film_work_id",
        "person_id AS old_person_id",
        "new_person_id",
        "action",
    )


def duplicate_film_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each likely duplicate film to the lowest id with the same normalized title and director.

    Films are compared with the minimum id of each title and director group, never pairwise.
    """
    catalogue = read_catalogue(spark, data_dir)
    titles = catalogue["film_work"].select(
        "id", normalize_match_key("title").alias("title_key")
    )
    credits = get_valid_credits(catalogue).filter("role = 'director'")
    film_directors = skew_join(
        credits.selectExpr("film_work_id AS id", "person_id"),
        titles.filter("title_key <> ''"),
        "id",
    )
    with_min_id = with_group_totals(
        materialize(film_directors),
        ["title_key", "person_id"],
        "id",
        F.expr("min(id) AS lowest"),
    )
    return (
        with_min_id.filter("lowest < id")
        .groupBy("id", "title_key")
        .agg(F.expr("min(lowest) AS duplicate_of"))
    )


def person_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster persons whose names are connected by a chain of single-character edits.

    Names are normalized for case and whitespace, then deduplicated before fuzzy matching.
    """
    persons = read_input(spark, data_dir, PERSON).select(
        F.expr("id AS person_id"), normalize_match_key("full_name").alias("text")
    )
    person_nodes = materialize(
        with_group_totals(
            persons, ["text"], "person_id", F.expr("min(person_id) AS node")
        )
    )
    distinct_names = repartition_if_small(
        person_nodes.filter("person_id = node").selectExpr("node AS id", "text")
    )
    components = connected_components(
        materialize(find_single_edit_edges(distinct_names))
    )
    person_components = materialize(
        person_nodes.join(components, "node", "left").selectExpr(
            "person_id", "coalesce(component, node) AS component"
        )
    )
    clusters = with_group_totals(
        person_components,
        ["component"],
        "person_id",
        F.expr("min(person_id) AS cluster_id"),
        F.expr("count(*) AS cluster_size"),
    )
    return clusters.filter("cluster_size > 1").drop("component")
