"""Denormalise the catalogue into search documents.

Credits and genres are aggregated to one row per film before they are joined, which avoids a
credits-by-genres fan-out. Hot person and genre keys only affect the name lookups, which use skew
joins. Each collected array is limited to the values of a single document.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.columns import to_sql_list
from reelsync.functions.ids import pack_id, unpack_id
from reelsync.model import LINK_TABLES, MOVIES, PLACEHOLDER_NAME, ROLES, IndexSpec
from reelsync.operators.groups import skew_join

Catalogue = Mapping[str, DataFrame]

# Map each role to the document fields that hold its names and its (id, name) structs.
NAME_FIELDS = {
    "director": "director",
    "actor": "actors_names",
    "writer": "writers_names",
}
PEOPLE_FIELDS = {"actor": "actors", "writer": "writers"}

# These fields default to an empty array; actors_names and writers_names stay null.
NEVER_NULL_LISTS = ("genre", "director", "actors", "writers")

_ID_COLUMNS = ("id", "film_work_id", "person_id", "genre_id")


def with_packed_ids(catalogue: Catalogue) -> dict[str, DataFrame]:
    """Pack all ID columns in the catalogue, roughly halving the shuffle size of link tables."""
    return {
        name: df.withColumns(
            {key: pack_id(key) for key in _ID_COLUMNS if key in df.columns}
        )
        for name, df in catalogue.items()
    }


def filter_catalogue_by_films(
    catalogue: Catalogue, film_ids: DataFrame
) -> dict[str, DataFrame]:
    """Filter the catalogue's film and link tables to the films in ``film_ids``."""
    film_keys = film_ids.selectExpr("id AS film_work_id")
    links = {
        spec.name: skew_join(
            catalogue[spec.name], film_keys, "film_work_id", "left_semi"
        )
        for spec in LINK_TABLES
    }
    films = catalogue["film_work"].join(film_ids.selectExpr("id"), "id", "left_semi")
    return {**catalogue, **links, "film_work": films}


def drop_orphan_film_links(links: DataFrame, films: DataFrame) -> DataFrame:
    """Drop links whose ``film_work_id`` has no match in ``films``."""
    return skew_join(
        links, films.selectExpr("id AS film_work_id"), "film_work_id", "left_semi"
    )


def get_valid_persons(catalogue: Catalogue) -> DataFrame:
    """Return all named persons except the placeholder."""
    return catalogue["person"].filter(F.col("full_name") != PLACEHOLDER_NAME)


def get_valid_credits(catalogue: Catalogue) -> DataFrame:
    """Return credits, in any role, that reference an existing, non-placeholder person."""
    person_ids = get_valid_persons(catalogue).selectExpr("id AS person_id")
    return skew_join(
        catalogue["person_film_work"], person_ids, "person_id", "left_semi"
    )


def build_person_structs(persons: DataFrame) -> DataFrame:
    """Return ``person_id`` and ``person``, the ``(id, name)`` struct embedded in documents."""
    named_persons = persons.filter("full_name IS NOT NULL")
    return named_persons.selectExpr(
        "id AS person_id", "struct(id, full_name AS name) AS person"
    )


def get_document_credits(catalogue: Catalogue) -> DataFrame:
    """Return ``(film_work_id, role, person)`` for the credits included in documents."""
    credits = catalogue["person_film_work"].filter(f"role IN ({to_sql_list(ROLES)})")
    joined = skew_join(credits, build_person_structs(catalogue["person"]), "person_id")
    return joined.selectExpr("film_work_id", "role", "person")


def get_document_genres(catalogue: Catalogue) -> DataFrame:
    """Return ``(film_work_id, genre_id, name)`` for links to existing genres."""
    genres = (
        catalogue["genre"]
        .filter("name IS NOT NULL")
        .selectExpr("id AS genre_id", "name")
    )
    links = catalogue["genre_film_work"].filter("film_work_id IS NOT NULL")
    return skew_join(links, genres, "genre_id").selectExpr(
        "film_work_id", "genre_id", "name"
    )


def aggregate_genres(catalogue: Catalogue) -> DataFrame:
    """Return ``id`` and the sorted, distinct ``genre`` names for each film that has genres."""
    per_film = get_document_genres(catalogue).groupBy(F.expr("film_work_id AS id"))
    return per_film.agg(F.expr("sort_array(collect_set(name)) AS genre"))


def aggregate_credits(catalogue: Catalogue) -> DataFrame:
    """Aggregate credits into name and person arrays per film ``id``; empty roles yield null."""
    per_role = (
        get_document_credits(catalogue)
        .groupBy(F.expr("film_work_id AS id"))
        .agg(
            *(
                F.expr(f"collect_set(if(role = '{r}', person, NULL)) AS {r}")
                for r in ROLES
            )
        )
    )
    name_exprs = [
        f"if(size({role}) > 0, sort_array(array_distinct({role}.name)), NULL) AS {field}"
        for role, field in NAME_FIELDS.items()
    ]
    people_exprs = [
        f"if(size({role}) > 0, sort_array({role}), NULL) AS {field}"
        for role, field in PEOPLE_FIELDS.items()
    ]
    return per_role.selectExpr("id", *name_exprs, *people_exprs)


def fill_null_lists(documents: DataFrame) -> DataFrame:
    """Replace nulls with empty arrays in any ``NEVER_NULL_LISTS`` columns that are present."""
    array_columns = [field for field in NEVER_NULL_LISTS if field in documents.columns]
    return documents.withColumns(
        {f: F.expr(f"coalesce({f}, array())") for f in array_columns}
    )


def _unpack_person(person: Column) -> Column:
    return F.struct(unpack_id(person["id"]).alias("id"), person["name"].alias("name"))


def build_documents(catalogue: Catalogue, index: IndexSpec) -> DataFrame:
    """Build one document per source table row, skipping persons and genres with a null name."""
    source_df = catalogue[index.source]
    if index is not MOVIES:
        return source_df.selectExpr(*index.columns).dropna(subset=list(index.required))
    packed = with_packed_ids(catalogue)
    films = packed[index.source].selectExpr(
        "id", "rating AS imdb_rating", "title", "description"
    )
    joined = films.join(aggregate_genres(packed), "id", "left").join(
        aggregate_credits(packed), "id", "left"
    )
    people = {
        f: F.sort_array(F.transform(f, _unpack_person)) for f in PEOPLE_FIELDS.values()
    }
    documents = joined.withColumns({"id": unpack_id(F.col("id")), **people})
    return fill_null_lists(documents).selectExpr(*index.columns)


def validate_documents(documents: DataFrame, index: IndexSpec) -> DataFrame:
    """Add a lazy check that raises when an invalid document is evaluated, aborting the write.

    Required fields, array elements and nested struct fields must not be null.
    """
    checks = {f"{field} is null": f"{field} IS NULL" for field in index.required}
    for field in index.lists:
        paths = [
            "item",
            *(f"item.{subfield}" for subfield in index.nested.get(field, ())),
        ]
        has_null = " OR ".join(f"{path} IS NULL" for path in paths)
        checks[f"{field} has an incomplete element"] = (
            f"exists({field}, item -> {has_null})"
        )
    case_sql = "CASE " + " ".join(
        f"WHEN {check} THEN '{error}'" for error, check in checks.items()
    )
    message_sql = f"format_string('Misshapen {index.name} document %s: %s', id, _fault)"
    return (
        documents.selectExpr("*", f"{case_sql} END AS _fault")
        .withColumn("id", F.expr(f"if(_fault IS NULL, id, raise_error({message_sql}))"))
        .drop("_fault")
    )


def explode_nested_persons(movies: DataFrame) -> DataFrame:
    """Return ``(doc_id, path, element, id, name)`` per nested person; ``element`` is 0-based."""
    stack_args = ", ".join(f"'{field}', {field}" for field in MOVIES.nested)
    return (
        movies.selectExpr(
            "id", f"stack({len(MOVIES.nested)}, {stack_args}) AS (path, people)"
        )
        .selectExpr("id AS doc_id", "path", "posexplode(people) AS (element, person)")
        .selectExpr("doc_id", "path", "element", "person.*")
    )
