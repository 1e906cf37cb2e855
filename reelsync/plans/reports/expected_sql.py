"""Reference DuckDB queries that the tests compare with the report jobs' output."""

from reelsync.plans.sync.expected_sql import FILM_DOCUMENTS


def _match_key_sql(text_expr: str) -> str:
    return rf"trim(regexp_replace(lower({text_expr}), '[ \t\r\n]+', ' ', 'g'), ' ')"


CHANGE_FANOUT = """
WITH reached AS (
    SELECT 'person' AS table_name, p.id, film_work_id,
           role IN ('actor', 'director', 'writer') AS shown
    FROM person p LEFT JOIN person_film_work ON person_id = p.id
    UNION ALL
    SELECT 'genre', g.id, film_work_id, true
    FROM genre g LEFT JOIN genre_film_work ON genre_id = g.id)
SELECT table_name, r.id, count(DISTINCT f.id) AS films_rebuilt,
       count(DISTINCT f.id) FILTER (shown) AS films_altered,
       count(DISTINCT f.id) / (SELECT greatest(count(*), 1) FROM film_work) AS share
FROM reached r LEFT JOIN film_work f ON f.id = film_work_id GROUP BY table_name, r.id
"""

PERSON_FILMOGRAPHIES = """
WITH works AS (
    SELECT person_id, f.id AS film_id, title, nullif(rating, 'NaN') AS rating,
           list_sort(list(DISTINCT role)) AS film_roles
    FROM person_film_work JOIN film_work f ON f.id = film_work_id
    WHERE role IN ('actor', 'director', 'writer') GROUP BY ALL)
SELECT id, full_name, list_sort(list_distinct(flatten(list(film_roles)))) AS roles,
       count(film_id) AS n_films,
       coalesce(list({'id': film_id, 'title': title, 'roles': film_roles}
                     ORDER BY rating DESC NULLS LAST, film_id) FILTER (film_id NOTNULL),
                [])[:10] AS known_for
FROM person LEFT JOIN works ON person_id = id GROUP BY id, full_name
"""

GENRE_SUMMARIES = """
WITH films AS (
    SELECT DISTINCT genre_id, film_work_id, nullif(rating, 'NaN') AS rating, modified
    FROM genre_film_work JOIN film_work f ON f.id = film_work_id),
people AS (
    SELECT genre_id, count(DISTINCT person_id) AS n
    FROM films JOIN person_film_work USING (film_work_id) JOIN person p ON p.id = person_id
    GROUP BY ALL)
SELECT id, name, count(film_work_id) AS n_films, count(rating) AS n_rated,
       avg(rating) AS mean_rating, coalesce(max(n), 0) AS n_persons,
       max(f.modified) AS last_modified
FROM genre LEFT JOIN films f ON f.genre_id = id LEFT JOIN people p ON p.genre_id = id GROUP BY ALL
"""

CATALOGUE_COMPLETENESS = f"""
SELECT id, list_sort(list_distinct([
           if(len(actors) = 0, 'actor', NULL), if(len(director) = 0, 'director', NULL),
           if(len(writers) = 0, 'writer', NULL), if(len(genre) = 0, 'genre', NULL),
           if({_match_key_sql("coalesce(f.description, '')")} = '', 'description', NULL),
           if({_match_key_sql("f.title")} = '', 'title', NULL),
           if(modified IS NULL, 'modified', NULL), if(rating IS NULL, 'rating', NULL)])) AS gaps
FROM film_work f JOIN ({FILM_DOCUMENTS}) USING (id) WHERE len(gaps) > 0
"""

MERGE_DUPLICATE_PERSONS = f"""
WITH grouped AS (
    SELECT id AS person_id,
           first(id) OVER (PARTITION BY {_match_key_sql("full_name")}
                           ORDER BY created NULLS LAST, id) AS survivor
    FROM person QUALIFY count(*) OVER (PARTITION BY {_match_key_sql("full_name")}) > 1)
SELECT id AS credit_id, film_work_id, person_id AS old_person_id, survivor AS new_person_id,
       CASE WHEN role IS NOT NULL AND row_number() OVER (PARTITION BY survivor, film_work_id, role
                                                         ORDER BY person_id <> survivor, id) > 1
                 THEN 'drop'
            WHEN person_id = survivor THEN 'keep' ELSE 'move' END AS action
FROM person_film_work JOIN grouped USING (person_id)
"""

DUPLICATE_FILM_CANDIDATES = f"""
WITH directed AS (
    SELECT f.id, {_match_key_sql("title")} AS title_key, person_id
    FROM film_work f JOIN person_film_work ON film_work_id = f.id JOIN person p ON p.id = person_id
    WHERE role = 'director' AND full_name <> 'Name Unknown')
SELECT film.id, title_key, min(twin.id) AS duplicate_of
FROM directed film JOIN directed twin USING (title_key, person_id)
WHERE twin.id < film.id AND title_key <> '' GROUP BY ALL
"""
