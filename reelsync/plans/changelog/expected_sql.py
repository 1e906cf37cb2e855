"""DuckDB reference queries that the tests compare with the change log jobs' output."""

from reelsync.model import TABLES
from reelsync.plans.sync.expected_sql import film_documents_sql


def tables_after_changes_sql(condition: str) -> str:
    """Return CTEs that apply the changes matching ``condition`` to the five tables.

    ``winners`` holds the latest matching change per row, and ``new_<table>`` each updated table.
    """
    table_ctes = [f"""new_{spec.name} AS (
            SELECT {", ".join(spec.field_names)} FROM {spec.name}
            WHERE id NOT IN (SELECT row_id FROM winners WHERE table_name = '{spec.name}')
            UNION ALL
            SELECT row_id, {", ".join(spec.value_names)} FROM winners
            WHERE table_name = '{spec.name}' AND op <> 'delete')""" for spec in TABLES]
    return f"""winners AS (
        SELECT * FROM catalogue_changes WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY change_id DESC) = 1),
    {", ".join(table_ctes)}"""


STAMP_ON_UPDATE = f"""
WITH {tables_after_changes_sql("table_name IN ('film_work', 'genre', 'person')")},
stored(table_name, row_id, created) AS (
    SELECT 'film_work', id, created FROM film_work
    UNION ALL SELECT 'genre', id, created FROM genre
    UNION ALL SELECT 'person', id, created FROM person),
first_writes AS (
    SELECT table_name, row_id, arg_min(modified, change_id) AS first_written
    FROM catalogue_changes WHERE op <> 'delete' GROUP BY ALL)
SELECT table_name, row_id AS id, if(s.row_id IS NULL, first_written, created) AS created, modified
FROM winners JOIN first_writes USING (table_name, row_id)
LEFT JOIN stored s USING (table_name, row_id)
WHERE op <> 'delete'
"""

MERGE_FILM_CHANGES = f"""
WITH {tables_after_changes_sql("true")}, stamps AS (FROM ({STAMP_ON_UPDATE}) WHERE table_name = 'film_work')
SELECT id, n.title, n.description, creation_date, n.rating, n.type,
       coalesce(s.created, f.created) AS created, coalesce(s.modified, f.modified) AS modified
FROM new_film_work n LEFT JOIN film_work f USING (id) LEFT JOIN stamps s USING (id)
"""

CASCADE_DELETE = """
WITH direct AS (
    SELECT table_name, row_id AS id FROM catalogue_changes WHERE op = 'delete'
    INTERSECT (SELECT 'film_work', id FROM film_work UNION SELECT 'genre', id FROM genre
               UNION SELECT 'person', id FROM person)),
parents(table_name, id, priority, parent_table, parent_id) AS (
    SELECT 'genre_film_work', id, 1, 'film_work', film_work_id FROM genre_film_work
    UNION ALL SELECT 'genre_film_work', id, 2, 'genre', genre_id FROM genre_film_work
    UNION ALL SELECT 'person_film_work', id, 1, 'film_work', film_work_id FROM person_film_work
    UNION ALL SELECT 'person_film_work', id, 2, 'person', person_id FROM person_film_work)
SELECT *, 'direct' AS cause FROM direct
UNION ALL
SELECT p.table_name, p.id, arg_min(parent_table, priority)
FROM parents p JOIN direct d ON d.table_name = parent_table AND d.id = parent_id GROUP BY ALL
"""

REBUILD_RELINKED_FILMS = f"""
WITH {tables_after_changes_sql("table_name IN ('genre_film_work', 'person_film_work')")},
named(id) AS (
    SELECT film_work_id FROM winners WHERE op <> 'delete'
    UNION SELECT l.film_work_id FROM genre_film_work l
          JOIN winners ON row_id = l.id AND table_name = 'genre_film_work'
    UNION SELECT c.film_work_id FROM person_film_work c
          JOIN winners ON row_id = c.id AND table_name = 'person_film_work')
SELECT * FROM ({film_documents_sql("new_")}) SEMI JOIN named USING (id)
"""

FILM_DOCUMENTS_AS_OF = f"""
WITH {tables_after_changes_sql("committed_at <= TIMESTAMPTZ '2025-01-04 00:00:00+00'")} {film_documents_sql("new_")}
"""

COMPACT_CHANGE_LOG = """
SELECT table_name, row_id, min(change_id) AS first_change, max(change_id) AS last_change,
       count(DISTINCT change_id) AS n_changes,
       CASE WHEN arg_min(op, change_id) = 'insert' AND arg_max(op, change_id) = 'delete' THEN 'none'
            WHEN arg_max(op, change_id) = 'delete' THEN 'delete'
            WHEN arg_min(op, change_id) = 'insert' THEN 'insert'
            ELSE 'update' END AS net_op
FROM catalogue_changes GROUP BY table_name, row_id
"""

FILM_VERSION_HISTORY = """
WITH states AS (
    SELECT id, NULL AS change_id, true AS present, NULL AS committed_at,
           title, description, rating, type
    FROM film_work
    UNION
    SELECT row_id, change_id, op <> 'delete', committed_at, title, description, rating, type
    FROM catalogue_changes WHERE table_name = 'film_work'),
events AS (
    SELECT * FROM states
    QUALIFY NOT present OR (present, title, description, rating, type) IS DISTINCT FROM
        lag((present, title, description, rating, type))
            OVER (PARTITION BY id ORDER BY change_id NULLS FIRST))
SELECT id, (count(*) FILTER (present) OVER w)::INT AS version, title, description, rating, type,
       committed_at AS valid_from, lead(committed_at) OVER w AS valid_to
FROM events WINDOW w AS (PARTITION BY id ORDER BY change_id NULLS FIRST) QUALIFY present
"""

LATE_CHANGE_AUDIT = """
WITH edits AS (
    SELECT DISTINCT * FROM catalogue_changes
    WHERE op IN ('insert', 'update') AND table_name IN ('film_work', 'person', 'genre'))
SELECT change_id, table_name, row_id, modified,
       max(modified) OVER (PARTITION BY table_name ORDER BY epoch_us(committed_at)
                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark,
       epoch_us(mark) - epoch_us(modified) AS behind_micros
FROM edits QUALIFY modified <= mark
"""
