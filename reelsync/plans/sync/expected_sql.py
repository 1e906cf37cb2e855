"""Reference DuckDB queries that the tests compare with the output of the sync jobs."""

from reelsync.plans.migration.expected_sql import ACCEPTED_ROWS_CTES, SOURCE_CTES


def film_documents_sql(prefix: str = "") -> str:
    """Build the film documents query as one flat join of the five tables named with ``prefix``."""

    def build_names_sql(role: str) -> str:
        return f"list_sort(list(DISTINCT p.full_name) FILTER (role = '{role}' AND p.id NOTNULL))"

    def build_people_sql(role: str) -> str:
        person_struct = "{'id': p.id, 'name': p.full_name}"
        return f"list_sort(list(DISTINCT {person_struct}) FILTER (role = '{role}' AND p.id NOTNULL))"

    return f"""
    SELECT f.id, f.rating AS imdb_rating,
           coalesce(list_sort(list(DISTINCT g.name) FILTER (g.name NOTNULL)), []) AS genre,
           f.title, f.description, coalesce({build_names_sql("director")}, []) AS director,
           {build_names_sql("actor")} AS actors_names, {build_names_sql("writer")} AS writers_names,
           coalesce({build_people_sql("actor")}, []) AS actors, coalesce({build_people_sql("writer")}, []) AS writers
    FROM {prefix}film_work f
    LEFT JOIN {prefix}person_film_work c ON c.film_work_id = f.id
    LEFT JOIN {prefix}person p ON p.id = c.person_id AND p.full_name NOTNULL
    LEFT JOIN {prefix}genre_film_work l ON l.film_work_id = f.id
    LEFT JOIN {prefix}genre g ON g.id = l.genre_id
    GROUP BY f.id, f.rating, f.title, f.description"""


def _iso_timestamp_sql(timestamp_expr: str) -> str:
    return f"strftime(make_timestamp(epoch_us({timestamp_expr})), '%Y-%m-%dT%H:%M:%S.%f+00:00')"


_FEEDS_CTES = """
feeds(feed, table_name, index_name) AS (VALUES
    ('film_work_modified', 'film_work', 'movies'), ('genre_modified', 'genre', 'movies'),
    ('person_modified', 'person', 'movies'), ('genres_table', 'genre', 'genres'),
    ('persons_table', 'person', 'persons'))"""

_PENDING_CTES = f"""{_FEEDS_CTES},
marks AS (
    SELECT feed, table_name, index_name, max(high_water) AS old_mark
    FROM feeds LEFT JOIN sync_marks USING (feed) GROUP BY ALL),
stamped AS (
    SELECT 'film_work' AS table_name, id, modified FROM film_work
    UNION ALL SELECT 'genre', id, modified FROM genre
    UNION ALL SELECT 'person', id, modified FROM person),
changed AS (
    SELECT feed, table_name, id, modified FROM marks JOIN stamped USING (table_name)
    WHERE modified > coalesce(old_mark, '-infinity')),
backlogs AS (
    SELECT feed, index_name, count(id) AS changed_rows, old_mark,
           coalesce(max(modified), old_mark) AS new_mark
    FROM marks LEFT JOIN changed USING (feed) GROUP BY feed, index_name, old_mark),
paths(feed, id, film_id) AS (
    SELECT 'film_work_modified', id, id FROM film_work
    UNION ALL SELECT 'genre_modified', genre_id, film_work_id FROM genre_film_work
    UNION ALL SELECT 'person_modified', person_id, film_work_id FROM person_film_work),
causes AS (
    SELECT feed, film_id AS id, modified FROM changed JOIN paths USING (feed, id)
    WHERE film_id IN (SELECT id FROM film_work))"""

FILM_DOCUMENTS = film_documents_sql()
SHAPE_FILM_DOCUMENTS = FILM_DOCUMENTS
FILM_GENRE_NAMES = f"SELECT id, genre FROM ({FILM_DOCUMENTS})"
FILM_NAMES_BY_ROLE = (
    f"SELECT id, director, actors_names, writers_names FROM ({FILM_DOCUMENTS})"
)
FILM_PEOPLE_BY_ROLE = f"SELECT id, actors, writers FROM ({FILM_DOCUMENTS})"
PERSON_JSON = (
    "SELECT id, json_object('id', id, 'name', full_name)::TEXT AS person FROM person"
)

EMPTY_LIST_DEFAULTS = """
SELECT * REPLACE (coalesce(genre, []) AS genre, coalesce(director, []) AS director,
                  coalesce(actors, []) AS actors, coalesce(writers, []) AS writers)
FROM indexed_movies
"""

FILM_CREDITS_JOIN = """
SELECT f.id AS film_id, title, c.id AS credit_id, person_id, role, full_name
FROM film_work f LEFT JOIN person_film_work c ON c.film_work_id = f.id
LEFT JOIN person p ON p.id = c.person_id
"""

FILM_GENRES_JOIN = """
SELECT f.id AS film_id, title, genre_id, name
FROM film_work f
LEFT JOIN (genre_film_work l JOIN genre g ON g.id = l.genre_id) ON l.film_work_id = f.id
"""

FILM_CREDITS_EXPORT = f"""
SELECT c.*, genre FROM ({FILM_CREDITS_JOIN}) c JOIN ({FILM_DOCUMENTS}) d ON d.id = c.film_id
"""

SYNC_FILMS = f"""
WITH {_PENDING_CTES}
SELECT * FROM indexed_movies ANTI JOIN causes USING (id)
UNION ALL SELECT * FROM ({FILM_DOCUMENTS}) SEMI JOIN causes USING (id)
"""

SYNC_GENRES = f"""
WITH {_PENDING_CTES}
SELECT id, name, description, max(g.modified) OVER () AS new_mark
FROM genre g JOIN changed USING (id) WHERE feed = 'genres_table'
"""

SYNC_PERSONS = f"""
WITH {_PENDING_CTES}
SELECT id, full_name, max(p.modified) OVER () AS new_mark
FROM person p JOIN changed USING (id) WHERE feed = 'persons_table'
"""

GENRE_DOCUMENTS = f"SELECT * EXCLUDE (new_mark) FROM ({SYNC_GENRES})"
PERSON_DOCUMENTS = f"SELECT * EXCLUDE (new_mark) FROM ({SYNC_PERSONS})"

SYNC_CYCLE = f"""
WITH {_PENDING_CTES}
SELECT feed, index_name, changed_rows,
       if(index_name = 'movies', (SELECT count(DISTINCT id) FROM causes c WHERE c.feed = b.feed),
          changed_rows) AS documents,
       {_iso_timestamp_sql("old_mark")} AS old_mark, {_iso_timestamp_sql("new_mark")} AS new_mark
FROM backlogs b
"""

SYNC_TO_BULK_FILES = f"""
WITH {_PENDING_CTES}
SELECT 'movies' AS index_name, id AS doc_id FROM causes
UNION SELECT index_name, id FROM changed JOIN feeds USING (feed) WHERE index_name <> 'movies'
"""

RESUME_FROM_MARKS = f"""
WITH {_PENDING_CTES}
SELECT run, feed,
       if((run = 1 AND index_name <> 'persons') OR (run = 2 AND index_name <> 'movies'),
          changed_rows, 0) AS rows_read,
       if(run = 1 AND index_name <> 'movies', old_mark, new_mark) AS mark_after
FROM backlogs, (VALUES (1), (2), (3)) AS runs(run)
"""

CHANGED_SINCE = f"""
WITH {_PENDING_CTES} SELECT table_name, id, modified FROM changed WHERE feed LIKE '%modified'
"""

HIGH_WATER_MARK = f"WITH {_PENDING_CTES} SELECT * FROM backlogs"

MARK_TO_ISO = f"""
SELECT table_name, {_iso_timestamp_sql("modified")} AS mark, count(*) AS n_rows
FROM ({CHANGED_SINCE}) GROUP BY ALL
"""

AFFECTED_FILMS = f"""
WITH {_PENDING_CTES}
SELECT id, bool_or(feed = 'film_work_modified') AS via_film,
       bool_or(feed = 'genre_modified') AS via_genre,
       bool_or(feed = 'person_modified') AS via_person, min(modified) AS waiting_since
FROM causes GROUP BY id
"""

_AFFECTED_ROWS = f"film_work f JOIN ({AFFECTED_FILMS}) USING (id)"
FILMS_BY_PERSON = f"SELECT id, modified FROM {_AFFECTED_ROWS} WHERE via_person"
FILMS_BY_GENRE = f"SELECT id, modified FROM {_AFFECTED_ROWS} WHERE via_genre"
FILMS_BY_IDS = f"SELECT f.* FROM {_AFFECTED_ROWS}"
ORDER_BY_MODIFIED = (
    f"SELECT id, title, modified FROM {_AFFECTED_ROWS} ORDER BY modified, id"
)

CHANGED_PAGE = f"""
SELECT id, modified FROM ({CHANGED_SINCE}) WHERE table_name = 'film_work'
ORDER BY modified, id LIMIT 500
"""

CHANGED_PAGES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY modified, id) AS position
    FROM ({CHANGED_SINCE})),
paged AS (
    SELECT *, (position - 1) // 500 + 1 AS page,
           max(modified) OVER (PARTITION BY table_name, (position - 1) // 500) AS page_mark
    FROM numbered)
SELECT *, EXISTS (FROM paged later WHERE later.table_name = p.table_name AND later.page > p.page
                                     AND later.modified = p.page_mark) AS splits_tie
FROM paged p
"""

SERVICE_FIRST_RUN = f"""
WITH {SOURCE_CTES}, stored AS (SELECT table_name, id, unique_key FROM valid LIMIT 0), {ACCEPTED_ROWS_CTES}
SELECT 'movies' AS index_name, f.id, f.title AS label,
       count(*) FILTER (l.table_name = 'genre_film_work')::INT AS n_genres,
       count(*) FILTER (l.table_name = 'person_film_work' AND l.role = 'actor')::INT AS n_actors,
       count(*) FILTER (l.table_name = 'person_film_work' AND l.role = 'writer')::INT AS n_writers,
       count(*) FILTER (l.table_name = 'person_film_work' AND l.role = 'director')::INT
           AS n_directors
FROM entities f LEFT JOIN links l ON l.film_work_id = f.id
WHERE f.table_name = 'film_work' GROUP BY ALL
UNION ALL
SELECT table_name || 's', id, unique_key, NULL, NULL, NULL, NULL
FROM entities WHERE table_name <> 'film_work'
"""


def _stale_field_sql(field: str, is_list: bool) -> str:
    set_template = (
        "list_sort(list_distinct([to_json([x])::TEXT FOR x IN coalesce({}, [])]))"
    )
    template = set_template if is_list else "{}"
    expected, actual = (template.format(f"{alias}.{field}") for alias in "ei")
    return f"if({expected} IS DISTINCT FROM {actual}, '{field}', NULL)"


_STALE_FIELD_EXPRS = ", ".join(
    [
        _stale_field_sql(field, False)
        for field in ("imdb_rating", "title", "description")
    ]
    + [
        _stale_field_sql(field, True)
        for field in (
            "genre",
            "director",
            "actors_names",
            "writers_names",
            "actors",
            "writers",
        )
    ]
)

INDEX_DRIFT_AUDIT = f"""
SELECT id, CASE WHEN i.id IS NULL THEN 'missing' WHEN e.id IS NULL THEN 'orphan' ELSE 'stale'
           END AS status,
       if(status = 'stale', list_sort(list_distinct([{_STALE_FIELD_EXPRS}])), []) AS stale_fields
FROM ({FILM_DOCUMENTS}) e FULL JOIN indexed_movies i USING (id)
WHERE status <> 'stale' OR len(stale_fields) > 0
"""

REPAIR_INDEX_DRIFT = f"""
WITH drift AS ({INDEX_DRIFT_AUDIT})
SELECT * FROM indexed_movies ANTI JOIN drift USING (id)
UNION ALL SELECT * FROM ({FILM_DOCUMENTS}) SEMI JOIN drift USING (id)
"""

SYNC_WITH_LOOKBACK = f"""
WITH {_FEEDS_CTES},
versions AS (
    SELECT table_name, row_id, change_id, modified,
           committed_at > TIMESTAMPTZ '2025-01-04 00:00:00+00' AS unseen
    FROM catalogue_changes WHERE op IN ('insert', 'update')
    UNION ALL SELECT 'film_work', id, NULL, modified, false FROM film_work
    UNION ALL SELECT 'genre', id, NULL, modified, false FROM genre
    UNION ALL SELECT 'person', id, NULL, modified, false FROM person),
latest AS (
    SELECT *, max(modified) FILTER (NOT unseen) OVER (PARTITION BY table_name) AS old_mark
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY change_id DESC) = 1),
fates AS (
    SELECT *, CASE WHEN modified > coalesce(old_mark, '-infinity') THEN 'new'
                   WHEN epoch_us(old_mark) - epoch_us(modified) < 6 * 3600e6
                        THEN if(unseen, 'recovered', 'reread')
                   WHEN unseen THEN 'missed' END AS fate
    FROM latest)
SELECT feed, old_mark, count(*) FILTER (fate = 'new') AS n_new,
       count(*) FILTER (fate = 'recovered') AS n_recovered,
       count(*) FILTER (fate = 'reread') AS n_reread, count(*) FILTER (fate = 'missed') AS n_missed,
       coalesce(max(modified) FILTER (fate = 'new'), old_mark) AS new_mark
FROM feeds LEFT JOIN fates USING (table_name) GROUP BY feed, old_mark
"""

RESTORE_TABLES_FROM_INDEX = """
WITH listed AS (
    SELECT id AS film_id, 'actor' AS role, unnest(actors) AS one FROM indexed_movies
    UNION ALL SELECT id, 'writer', unnest(writers) FROM indexed_movies),
people AS (
    SELECT film_id, role, one.id AS person_id, one.name AS label FROM listed WHERE one.id NOTNULL),
genres AS (
    SELECT DISTINCT id AS film_id, label FROM indexed_movies, unnest(genre) AS g(label)
    WHERE label NOTNULL),
directors AS (
    SELECT DISTINCT id AS film_id, label, person_id
    FROM (SELECT id, unnest(director) AS label FROM indexed_movies)
    LEFT JOIN (SELECT label, min(person_id) AS person_id FROM people
               GROUP BY label HAVING count(DISTINCT person_id) = 1) USING (label)
    WHERE label NOTNULL)
SELECT 'film_work' AS table_name, id AS film_id, title AS label, description, imdb_rating AS rating
FROM indexed_movies
UNION ALL BY NAME SELECT DISTINCT 'genre' AS table_name, label FROM genres
UNION ALL BY NAME SELECT 'genre_film_work' AS table_name, * FROM genres
UNION ALL BY NAME (
    SELECT 'person' AS table_name, person_id, label FROM people GROUP BY person_id, label
    QUALIFY row_number() OVER (
        PARTITION BY person_id ORDER BY label IS NULL, count(DISTINCT film_id) DESC, label) = 1)
UNION ALL BY NAME
SELECT DISTINCT 'person_film_work' AS table_name, film_id, person_id, role FROM people
UNION ALL BY NAME
SELECT 'person_film_work' AS table_name, film_id, person_id, 'director' AS role FROM directors
WHERE person_id NOTNULL
UNION ALL BY NAME
SELECT 'unresolved_director' AS table_name, film_id, label FROM directors WHERE person_id ISNULL
"""
