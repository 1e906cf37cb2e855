"""Precomputed sort orders for browsing the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.model import FILM_WORK
from reelsync.operators.documents import get_document_genres
from reelsync.operators.groups import top_n_per_key
from reelsync.operators.ordering import with_position
from reelsync.sources.catalogue import read_catalogue
from reelsync.sources.inputs import read_input


def sort_by_raw_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each film a 1-based position, sorted by raw title (code point order), then by id."""
    films = read_input(spark, data_dir, FILM_WORK).selectExpr("id", "title")
    return with_position(films, ["title", "id"])


def top_films_per_genre(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the top-rated films in each genre, breaking ties by title, then by id."""
    catalogue = read_catalogue(spark, data_dir)
    rated_films = (
        catalogue["film_work"]
        .filter("rating IS NOT NULL AND NOT isnan(rating)")
        .selectExpr("id AS film_id", "title", "rating AS imdb_rating")
    )
    film_genres = (
        get_document_genres(catalogue)
        .selectExpr("genre_id", "film_work_id AS film_id")
        .distinct()
    )
    order_by = [F.desc("imdb_rating"), "title", "film_id"]
    top_films = top_n_per_key(
        film_genres.join(rated_films, "film_id"), ["genre_id"], order_by, limit
    )
    return top_films.selectExpr("genre_id", "rank", "film_id", "title", "imdb_rating")
