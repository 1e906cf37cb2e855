"""Find rows changed since a watermark and the films they affect."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.times import from_micros
from reelsync.model import LINK_TABLES, Feed
from reelsync.operators.documents import Catalogue
from reelsync.operators.groups import skew_join, union_all
from reelsync.operators.sieve import Sieve

# Maps the person and genre tables to the (link table, foreign key) that joins them to films.
LINK_TO_FILMS = {
    field.parent: (spec.name, field.name)
    for spec in LINK_TABLES
    for field in spec.foreign_keys
    if field.parent != "film_work"
}


def is_changed_after(watermark: datetime | None) -> Column:
    """Build the predicate ``modified > watermark``, or a not-null check without a watermark."""
    return (
        F.col("modified").isNotNull()
        if watermark is None
        else F.col("modified") > watermark
    )


def filter_changed_after(df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return rows with ``modified > watermark``, or any non-null ``modified`` without a watermark.

    The watermark is a literal, so the filter is pushed down to Parquet and JDBC scans.
    """
    return df.filter(is_changed_after(watermark))


@dataclass(frozen=True)
class Backlog:
    """A feed's pending changes: the ``size`` rows modified in ``(old_mark, new_mark]``."""

    feed: Feed
    old_mark: datetime | None
    new_mark: datetime | None
    size: int

    def rows(self, catalogue: Catalogue) -> DataFrame:
        """Return the changed rows. Changes after ``new_mark`` are deferred to the next backlog."""
        changed = filter_changed_after(catalogue[self.feed.table], self.old_mark)
        return changed.filter(F.col("modified") <= F.lit(self.new_mark))


def measure_backlogs(
    catalogue: Catalogue,
    watermarks: Mapping[str, datetime | None],
    feeds: Sequence[Feed],
) -> list[Backlog]:
    """Compute every feed's backlog in a single job that reads only the ``modified`` column."""
    changed = union_all(
        filter_changed_after(catalogue[feed.table], watermarks[feed.name]).selectExpr(
            f"'{feed.name}' AS feed", "modified"
        )
        for feed in feeds
    )
    totals = changed.groupBy("feed").agg(
        F.expr("unix_micros(max(modified))"), F.expr("count(*)")
    )
    stats = {
        name: (from_micros(max_micros), size)
        for name, max_micros, size in totals.collect()
    }
    return [
        Backlog(
            feed,
            watermarks[feed.name],
            *stats.get(feed.name, (watermarks[feed.name], 0)),
        )
        for feed in feeds
    ]


def map_to_film_ids(catalogue: Catalogue, table: str, df: DataFrame) -> DataFrame:
    """Map the ``id`` of distinct film, person or genre rows to the IDs of their related films.

    Returns one row per matching link, in any role. The film may not exist in ``film_work``.
    """
    if table == "film_work":
        return df
    link_table, join_key = LINK_TO_FILMS[table]
    links = catalogue[link_table].filter("film_work_id IS NOT NULL")
    film_links = links.selectExpr("film_work_id AS id", join_key)
    return skew_join(film_links, df.withColumnRenamed("id", join_key), join_key).drop(
        join_key
    )


def find_affected_films(
    catalogue: Catalogue, changes: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the IDs of films affected by ``changes`` (keyed by table), including duplicates."""
    return union_all(
        map_to_film_ids(catalogue, table, df.selectExpr("id"))
        for table, df in changes.items()
    )


def find_films_with_changed_links(
    links: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Return the old and new film IDs referenced by changed links, including duplicates."""
    changed_links = (
        Sieve(latest_changes).candidates(links).join(latest_changes, "id", "left_semi")
    )
    old_film_ids = changed_links.selectExpr("film_work_id AS id")
    new_film_ids = latest_changes.filter("op <> 'delete'").selectExpr(
        "film_work_id AS id"
    )
    return old_film_ids.union(new_film_ids).filter("id IS NOT NULL")
