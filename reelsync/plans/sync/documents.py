"""Build complete search documents or their individual fields."""

from pyspark.sql import DataFrame, SparkSession

from reelsync.model import INDEXED_MOVIES, INDEXES, MOVIES, PERSON, IndexSpec
from reelsync.operators.documents import (
    NAME_FIELDS,
    PEOPLE_FIELDS,
    build_documents,
    aggregate_credits,
    aggregate_genres,
    get_document_genres,
    build_person_structs,
    validate_documents,
    fill_null_lists,
)
from reelsync.operators.groups import join_one_to_many, skew_join
from reelsync.operators.profiling import profile_column_completeness
from reelsync.sources.catalogue import read_catalogue, read_store
from reelsync.sources.inputs import input_path, read_input
from reelsync.sources.scratch import resolve_output_folder
from reelsync.sources.table import Table, publish


def open_index(
    spark: SparkSession, folder: str, index: IndexSpec, seed_dir: str | None = None
) -> Table:
    """Open a document table, seeding a new ``movies`` table from ``seed_dir``'s indexed movies."""
    seed_path = (
        input_path(seed_dir, INDEXED_MOVIES) if seed_dir and index is MOVIES else None
    )
    return Table(spark, folder, index, seed_path)


def open_indexes(
    spark: SparkSession, folder: str, seed_dir: str | None = None
) -> dict[str, Table]:
    """Open the three document tables, keyed by index name."""
    return {index.name: open_index(spark, folder, index, seed_dir) for index in INDEXES}


def create_document_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the three document tables if missing, seeding ``movies`` from the indexed movies.

    Returns each table's columns, their types and the number of documents that populate them.
    """
    return profile_column_completeness(
        read_store(open_indexes(spark, resolve_output_folder(spark, out_dir), data_dir))
    )


def shape_film_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested document per film without writing it; invalid documents raise an error."""
    return validate_documents(
        build_documents(read_catalogue(spark, data_dir), MOVIES), MOVIES
    )


def film_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one nested document per film and overwrite the ``movies`` table with the result.

    Names are deduplicated and sorted by code point; people are sorted by id. ``actors_names`` and
    ``writers_names`` are null when the role has no credits; the other lists default to empty.
    """
    movies_table = open_index(spark, resolve_output_folder(spark, out_dir), MOVIES)
    movies_table.replace(shape_film_documents(spark, data_dir))
    return movies_table.read()


def _join_lists_to_films(films: DataFrame, film_lists: DataFrame) -> DataFrame:
    return fill_null_lists(films.selectExpr("id").join(film_lists, "id", "left"))


def film_genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each film's distinct genre names in document format."""
    catalogue = read_catalogue(spark, data_dir)
    return _join_lists_to_films(catalogue["film_work"], aggregate_genres(catalogue))


def film_names_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each film's director, actor and writer names in document format."""
    catalogue = read_catalogue(spark, data_dir)
    names = aggregate_credits(catalogue).selectExpr("id", *NAME_FIELDS.values())
    return _join_lists_to_films(catalogue["film_work"], names)


def film_people_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each film's actors and writers as ``(id, name)`` structs in document format."""
    catalogue = read_catalogue(spark, data_dir)
    people = aggregate_credits(catalogue).selectExpr("id", *PEOPLE_FIELDS.values())
    return _join_lists_to_films(catalogue["film_work"], people)


def person_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each person to the JSON object nested in film documents."""
    persons = build_person_structs(read_input(spark, data_dir, PERSON))
    return persons.selectExpr("person_id AS id", "to_json(person) AS person")


def empty_list_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed movies, replacing nulls in non-nullable list fields with empty lists."""
    return fill_null_lists(read_input(spark, data_dir, INDEXED_MOVIES))


def _with_credits(
    films: DataFrame, credits: DataFrame, persons: DataFrame
) -> DataFrame:
    person_names = persons.selectExpr("id AS person_id", "full_name")
    enriched_credits = skew_join(credits, person_names, "person_id", "left").selectExpr(
        "film_work_id AS film_id", "id AS credit_id", "person_id", "role", "full_name"
    )
    return join_one_to_many(films, enriched_credits, "film_id", "left")


def film_credits_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each film to its credits in any role and to the credited persons."""
    catalogue = read_catalogue(spark, data_dir)
    films = catalogue["film_work"].selectExpr("id AS film_id", "title")
    return _with_credits(films, catalogue["person_film_work"], catalogue["person"])


def film_genres_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each film to its genres."""
    catalogue = read_catalogue(spark, data_dir)
    films = catalogue["film_work"].selectExpr("id AS film_id", "title")
    genres = get_document_genres(catalogue).withColumnRenamed("film_work_id", "film_id")
    return join_one_to_many(films, genres, "film_id", "left")


def film_credits_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``film_credits``: one denormalised row per credit, and one per film without credits.

    Genres are stored as an array on each row to avoid join fan-out.
    """
    catalogue = read_catalogue(spark, data_dir)
    films = fill_null_lists(
        catalogue["film_work"].join(aggregate_genres(catalogue), "id", "left")
    )
    film_credits = _with_credits(
        films.selectExpr("id AS film_id", "title", "genre"),
        catalogue["person_film_work"],
        catalogue["person"],
    )
    columns = (
        "film_id",
        "title",
        "credit_id",
        "person_id",
        "role",
        "full_name",
        "genre",
    )
    return publish(film_credits.selectExpr(*columns), out_dir, "film_credits")
