"""Preview the next sync from the saved watermarks without writing anything."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsync.functions.times import iso_utc
from reelsync.model import FEEDS, GENRES, MOVIES, PERSONS, IndexSpec, get_index_feeds
from reelsync.operators.changes import (
    filter_changed_after,
    map_to_film_ids,
    find_affected_films,
    measure_backlogs,
)
from reelsync.operators.documents import Catalogue, build_documents
from reelsync.operators.groups import union_all
from reelsync.operators.ordering import with_position
from reelsync.plans.sync.cycle import backlog_rows
from reelsync.sources.catalogue import read_catalogue
from reelsync.sources.marks import read_watermarks

PAGE_SIZE = 500


def _read_pending_rows(
    spark: SparkSession, data_dir: str, index: IndexSpec = MOVIES
) -> tuple[Catalogue, dict[str, DataFrame]]:
    """Return the catalogue and the rows not yet synced to ``index``, keyed by table name."""
    catalogue = read_catalogue(spark, data_dir)
    watermarks = read_watermarks(spark, data_dir)
    changes = {
        feed.table: filter_changed_after(catalogue[feed.table], watermarks[feed.name])
        for feed in get_index_feeds(index)
    }
    return catalogue, changes


def changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the films, genres and persons modified strictly after the movies index watermarks."""
    _, changes = _read_pending_rows(spark, data_dir)
    return union_all(
        df.selectExpr(f"'{table}' AS table_name", "id", "modified")
        for table, df in changes.items()
    )


def genre_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre documents that the next sync would write."""
    return build_documents(_read_pending_rows(spark, data_dir, GENRES)[1], GENRES)


def person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the person documents that the next sync would write."""
    return build_documents(_read_pending_rows(spark, data_dir, PERSONS)[1], PERSONS)


def _find_affected_films(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    catalogue, changes = _read_pending_rows(spark, data_dir)
    film_ids = find_affected_films(
        catalogue, {table: changes[table] for table in tables}
    )
    return catalogue["film_work"].join(film_ids.distinct(), "id", "left_semi")


def films_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct films that credit a changed person in any role."""
    return _find_affected_films(spark, data_dir, "person").selectExpr("id", "modified")


def films_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct films linked to a changed genre."""
    return _find_affected_films(spark, data_dir, "genre").selectExpr("id", "modified")


def films_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows of the films that the next sync would rebuild."""
    return _find_affected_films(spark, data_dir, "film_work", "genre", "person")


def order_by_modified(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the films to rebuild, sorted by ``modified`` ascending with nulls last."""
    films = films_by_ids(spark, data_dir).selectExpr("id", "title", "modified")
    return films.orderBy(F.asc_nulls_last("modified"), "id")


def affected_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the films to rebuild, with the triggering tables and earliest pending change time."""
    catalogue, changes = _read_pending_rows(spark, data_dir)
    causes = union_all(
        map_to_film_ids(
            catalogue, table, df.selectExpr("id", "modified", f"'{table}' AS cause")
        )
        for table, df in changes.items()
    )
    causes_by_film = causes.groupBy("id").agg(
        F.expr("any(cause = 'film_work') AS via_film"),
        F.expr("any(cause = 'genre') AS via_genre"),
        F.expr("any(cause = 'person') AS via_person"),
        F.expr("min(modified) AS waiting_since"),
    )
    return causes_by_film.join(catalogue["film_work"].selectExpr("id"), "id")


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's backlog and next watermark, which only advances if rows have changed."""
    catalogue = read_catalogue(spark, data_dir)
    watermarks = read_watermarks(spark, data_dir)
    return backlog_rows(spark, measure_backlogs(catalogue, watermarks, FEEDS))


def mark_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every candidate watermark of the movies index feeds as an ISO 8601 string."""
    timestamp_counts = (
        changed_since(spark, data_dir).groupBy("table_name", "modified").count()
    )
    return timestamp_counts.select(
        "table_name", iso_utc("modified").alias("mark"), F.col("count").alias("n_rows")
    )


def changed_page(
    spark: SparkSession,
    data_dir: str,
    table: str = "film_work",
    page: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of the changed films, genres or persons, oldest first and then by id."""
    changed_rows = _read_pending_rows(spark, data_dir)[1][table].selectExpr(
        "id", "modified"
    )
    return (
        changed_rows.orderBy("modified", "id")
        .offset((page - 1) * page_size)
        .limit(page_size)
    )


def changed_pages(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each table's changed rows in order, for consumers that save a watermark per page.

    ``splits_tie`` flags pages whose watermark equals the timestamp of rows on the next page. A
    consumer resuming from that watermark would skip those rows.
    """
    numbered = with_position(
        changed_since(spark, data_dir), ["modified", "id"], ["table_name"]
    )
    paginated = numbered.selectExpr("*", f"(position - 1) DIV {page_size} + 1 AS page")
    # Copy each page's first row into the previous page's window to detect ties at the boundary.
    is_page_start = f"(position - 1) % {page_size} = 0"
    with_lookahead = paginated.selectExpr(
        "*",
        f"explode(if({is_page_start}, array(page - 1, page), array(page))) AS visited",
    )
    page_window = Window.partitionBy("table_name", "visited")
    page_watermark = F.expr("max(if(visited = page, modified, NULL))").over(page_window)
    next_modified = F.expr("max(if(visited < page, modified, NULL))").over(page_window)
    return (
        with_lookahead.withColumns(
            {
                "page_mark": page_watermark,
                "splits_tie": next_modified.eqNullSafe(page_watermark),
            }
        )
        .filter("visited = page")
        .drop("visited")
    )
