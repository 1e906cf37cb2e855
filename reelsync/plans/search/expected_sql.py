"""Reference DuckDB queries that the tests compare with the search jobs' output."""

from reelsync.plans.text.expected_sql import (
    FILM_TERMS,
    FILM_TOKENS,
    NESTED_PEOPLE,
    terms_cte,
    tokens_cte,
)


def _requests_sql(kind: str) -> str:
    return f"SELECT request_id, query_text AS text FROM search_requests WHERE kind = '{kind}'"


def _query_terms_sql(kind: str) -> str:
    return f"""{terms_cte("asked", _requests_sql(kind))},
    wanted AS (
        SELECT *, count(*) OVER (PARTITION BY request_id) AS n_terms
        FROM (SELECT DISTINCT request_id, term FROM asked))"""


_FILM_GENRES_CTE = """film_genres AS (
    SELECT DISTINCT film_work_id AS id, name AS genre_name
    FROM genre_film_work JOIN genre g ON g.id = genre_id)"""

SEARCH_ALL_TERMS = f"""
WITH {FILM_TERMS}, {_query_terms_sql("words")}, {_FILM_GENRES_CTE}
SELECT request_id, id AS film_id, count(DISTINCT term) FILTER (field = 'title')::INT AS title_terms
FROM wanted JOIN terms USING (term) JOIN search_requests r USING (request_id)
JOIN film_work f USING (id)
WHERE (min_rating IS NULL OR (rating >= min_rating AND NOT isnan(rating)))
  AND (genre_name IS NULL
       OR EXISTS (FROM film_genres g WHERE g.id = f.id AND g.genre_name = r.genre_name))
GROUP BY request_id, id, n_terms HAVING count(DISTINCT term) = n_terms
"""

SEARCH_RANKED = f"""
WITH {FILM_TERMS}, {_query_terms_sql("words")},
fields AS (SELECT field, count(DISTINCT id) AS n, count(*) / n AS mean FROM terms GROUP BY field),
postings AS (
    SELECT id, field, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id, field) AS len,
           count(*) OVER (PARTITION BY field, term) AS df
    FROM terms GROUP BY id, field, term),
scores AS (
    SELECT request_id, id AS film_id,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5))
               * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / mean))) AS score
    FROM wanted JOIN postings USING (term) JOIN fields USING (field) GROUP BY ALL)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, film_id))::INT
           AS rank,
       film_id, score
FROM scores QUALIFY rank <= 10
"""

SEARCH_PHRASE = f"""
WITH {FILM_TERMS}, {_query_terms_sql("phrase")},
phrase AS (SELECT *, pos - min(pos) OVER (PARTITION BY request_id) AS gap FROM asked),
starts AS (
    SELECT request_id, id, field, t.pos FROM phrase JOIN terms t USING (term) WHERE gap = 0),
whole AS (
    SELECT s.request_id, s.id, s.field, s.pos FROM starts s JOIN phrase p USING (request_id)
    LEFT JOIN terms t
      ON t.id = s.id AND t.field = s.field AND t.pos = s.pos + gap AND t.term = p.term
    GROUP BY ALL HAVING count(t.term) = count(*))
SELECT request_id, id AS film_id, field, count(*) AS occurrences, min(pos) AS first_pos
FROM whole GROUP BY ALL
"""

SEARCH_NESTED_PERSON = f"""
WITH {NESTED_PEOPLE}, {_query_terms_sql("person")},
matching AS (
    SELECT request_id, doc_id, path, element, n_terms
    FROM wanted JOIN name_terms USING (term) JOIN search_requests USING (request_id)
    WHERE person_id IS NULL OR person_id = id
    GROUP BY ALL HAVING count(DISTINCT term) = n_terms)
SELECT request_id, doc_id AS film_id, path, count(*) AS n_matches FROM matching GROUP BY ALL
"""

SEARCH_GENRE_FACETS = f"""
WITH {FILM_TERMS}, {_query_terms_sql("words")}, {_FILM_GENRES_CTE},
hits AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS total_hits
    FROM (SELECT DISTINCT request_id, id FROM wanted JOIN terms USING (term)))
SELECT request_id, genre_name, count(*) AS n_films, total_hits
FROM hits JOIN film_genres USING (id) GROUP BY ALL
"""


def edit_distance_sql(left: str, right: str) -> str:
    """Build a SQL expression for the Levenshtein distance in code points.

    DuckDB counts bytes, so each distinct character is first mapped to a unique single byte.
    """
    characters = (
        f"array_to_string(list_distinct(string_split({left} || {right}, '')), '')"
    )
    ascii_chars = "array_to_string([chr(code::INT) FOR code IN range(1, 128)], '')"
    left_ascii, right_ascii = (
        f"translate({text}, {characters}, {ascii_chars})" for text in (left, right)
    )
    return f"levenshtein({left_ascii}, {right_ascii})"


SUGGEST_SPELLINGS = f"""
WITH {FILM_TOKENS}, {tokens_cte("typed", _requests_sql("words"))},
vocabulary AS (SELECT token AS suggestion, count(DISTINCT id) AS n_films FROM tokens GROUP BY ALL),
unknown AS (SELECT DISTINCT request_id, token FROM typed ANTI JOIN tokens USING (token)),
pairs AS MATERIALIZED (
    SELECT *, {edit_distance_sql("token", "suggestion")}::INT AS distance FROM unknown, vocabulary
    WHERE abs(length(token) - length(suggestion)) <= 2)
SELECT request_id, token,
       (row_number() OVER (PARTITION BY request_id, token
                           ORDER BY distance, n_films DESC, suggestion))::INT AS rank,
       suggestion, distance, n_films
FROM pairs WHERE distance <= 2 QUALIFY rank <= 3
"""

COMPLETE_TITLES = """
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id
                           ORDER BY nullif(rating, 'NaN') DESC NULLS LAST, title, id))::INT AS rank,
       id AS film_id, title, count(*) OVER (PARTITION BY request_id) AS n_matches
FROM search_requests JOIN film_work ON starts_with(lower(title), lower(query_text))
WHERE kind = 'prefix' AND query_text <> '' QUALIFY rank <= 10
"""

SORT_BY_RAW_TITLE = """
SELECT id, title, row_number() OVER (ORDER BY title, id) AS position FROM film_work
"""

TOP_FILMS_PER_GENRE = """
WITH rated AS (
    SELECT DISTINCT genre_id, f.id AS film_id, title, rating AS imdb_rating
    FROM genre_film_work JOIN genre g ON g.id = genre_id JOIN film_work f ON f.id = film_work_id
    WHERE NOT isnan(rating))
SELECT genre_id,
       (row_number() OVER (PARTITION BY genre_id
                           ORDER BY imdb_rating DESC, title, film_id))::INT AS rank,
       film_id, title, imdb_rating
FROM rated QUALIFY rank <= 50
"""
