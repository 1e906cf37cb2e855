"""Summaries per film, person and genre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.columns import matching_labels, nan_to_null, once, to_sql_list
from reelsync.functions.text import is_blank
from reelsync.model import ROLES
from reelsync.operators.documents import (
    get_document_credits,
    get_document_genres,
    drop_orphan_film_links,
)
from reelsync.operators.groups import skew_join, top_n_per_key
from reelsync.sources.catalogue import read_catalogue
from reelsync.sources.table import publish

_IS_KNOWN_ROLE = f"role IN ({to_sql_list(ROLES)})"


def change_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the film documents a sync would rebuild after an update to each person or genre.

    ``films_altered`` counts the documents that contain the name and so would actually change.
    """
    catalogue = read_catalogue(spark, data_dir)
    films = catalogue["film_work"]

    def count_affected_films(
        table: str, links: DataFrame, in_document_expr: str
    ) -> DataFrame:
        counts = (
            drop_orphan_film_links(links, films)
            .groupBy(F.expr(f"{table}_id AS parent"), "film_work_id")
            .agg(F.expr(f"any({in_document_expr}) AS shown"))
            .groupBy(F.expr("parent AS id"))
            .agg(
                F.expr("count(*) AS films_rebuilt"),
                F.expr("count_if(shown) AS films_altered"),
            )
        )
        entity_counts = (
            catalogue[table].selectExpr("id").join(counts, "id", "left").fillna(0)
        )
        return entity_counts.selectExpr(f"'{table}' AS table_name", "*")

    fanout = count_affected_films(
        "person", catalogue["person_film_work"], _IS_KNOWN_ROLE
    ).union(count_affected_films("genre", catalogue["genre_film_work"], "true"))
    n_films = films.selectExpr("greatest(count(*), 1)").scalar()
    return fanout.withColumn("share", F.col("films_rebuilt") / n_films)


def person_filmographies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, known_for: int = 10
) -> DataFrame:
    """Write ``person_filmographies``: each person's roles, film count and top-rated films."""
    catalogue = read_catalogue(spark, data_dir)
    roles = matching_labels({role: F.col(role) for role in ROLES}).alias("roles")
    films = catalogue["film_work"].selectExpr("id AS film_id", "title", "rating")
    role_flags = (
        catalogue["person_film_work"]
        .filter(_IS_KNOWN_ROLE)
        .groupBy(F.expr("person_id AS id"), F.expr("film_work_id AS film_id"))
        .agg(*(F.expr(f"any(role = '{role}') AS {role}") for role in ROLES))
    )
    person_films = skew_join(role_flags, films, "film_id")
    person_stats = person_films.groupBy("id").agg(
        F.expr("count(*) AS n_films"),
        *(F.expr(f"any({role}) AS {role}") for role in ROLES),
    )
    sort_order = [nan_to_null("rating").desc_nulls_last(), "film_id"]
    top_films = (
        top_n_per_key(person_films, ["id"], sort_order, known_for)
        .withColumn("film", F.struct(F.expr("film_id AS id"), "title", roles))
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(struct(rank, film))).film AS known_for"))
    )
    documents = (
        catalogue["person"]
        .join(person_stats, "id", "left")
        .join(top_films, "id", "left")
        .select(
            "id",
            "full_name",
            roles,
            F.expr("coalesce(n_films, 0) AS n_films"),
            F.expr("coalesce(known_for, array()) AS known_for"),
        )
    )
    return publish(documents, out_dir, "person_filmographies")


def genre_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film counts, mean rating and the number of distinct credited people per genre."""
    catalogue = read_catalogue(spark, data_dir)
    films = catalogue["film_work"].select(
        F.expr("id AS film_work_id"), nan_to_null("rating").alias("rating"), "modified"
    )
    links = (
        catalogue["genre_film_work"]
        .selectExpr("genre_id AS id", "film_work_id")
        .distinct()
    )
    genre_films = links.join(films, "film_work_id")
    film_stats = genre_films.groupBy("id").agg(
        F.expr("count(*) AS n_films"),
        F.expr("count(rating) AS n_rated"),
        F.expr("avg(rating) AS mean_rating"),
        F.expr("max(modified) AS last_modified"),
    )
    persons = catalogue["person"].selectExpr("id AS person_id")
    credits = skew_join(
        catalogue["person_film_work"].drop("id"), persons, "person_id", "left_semi"
    )
    person_counts = (
        skew_join(credits, genre_films, "film_work_id")
        .groupBy("id")
        .agg(F.expr("count(DISTINCT person_id) AS n_persons"))
    )
    return (
        catalogue["genre"]
        .join(film_stats, "id", "left")
        .join(person_counts, "id", "left")
        .fillna(0, ["n_films", "n_rated", "n_persons"])
        .selectExpr(
            "id",
            "name",
            "n_films",
            "n_rated",
            "mean_rating",
            "n_persons",
            "last_modified",
        )
    )


def catalogue_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List films with missing document fields or a null ``modified`` timestamp.

    Without that timestamp, a sync cannot detect updates to the film's own row.
    """
    catalogue = read_catalogue(spark, data_dir)
    link_types = (*ROLES, "genre")
    link_flags = (
        get_document_credits(catalogue)
        .selectExpr("film_work_id AS id", "role AS kind")
        .union(get_document_genres(catalogue).selectExpr("film_work_id", "'genre'"))
        .groupBy("id")
        .agg(
            *(
                F.expr(f"any(kind = '{link_type}') AS has_{link_type}")
                for link_type in link_types
            )
        )
    )
    is_missing = {
        link_type: F.expr(f"has_{link_type} IS NOT TRUE") for link_type in link_types
    }
    is_missing |= {column: is_blank(column) for column in ("title", "description")}
    is_missing |= {column: F.isnull(column) for column in ("rating", "modified")}
    films = catalogue["film_work"].join(link_flags, "id", "left")
    return films.select("id", once(matching_labels(is_missing)).alias("gaps")).filter(
        "size(gaps) > 0"
    )
