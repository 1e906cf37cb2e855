"""Reference DuckDB queries that the tests compare with the pair-finding jobs' output."""

_CREDITS_CTE = """credits AS (
    SELECT DISTINCT film_work_id AS film, person_id AS person, role, nullif(rating, 'NaN') AS rating
    FROM person_film_work JOIN film_work f ON f.id = film_work_id JOIN person p ON p.id = person_id
    WHERE full_name <> 'Name Unknown')"""

DIRECTOR_ACTOR_PAIRS = f"""
WITH {_CREDITS_CTE}
SELECT d.person AS director_id, a.person AS actor_id, count(*) AS n_films,
       avg(d.rating) AS mean_rating
FROM credits d JOIN credits a USING (film)
WHERE d.role = 'director' AND a.role = 'actor' AND d.person <> a.person
GROUP BY ALL HAVING n_films >= 2
"""

SIMILAR_FILMS = f"""
WITH {_CREDITS_CTE},
casts AS (
    SELECT *, count(*) OVER (PARTITION BY film) AS size
    FROM (SELECT DISTINCT film, person FROM credits) QUALIFY size >= 3)
SELECT a.film AS film_a, b.film AS film_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM casts a JOIN casts b USING (person) WHERE a.film < b.film
GROUP BY a.film, b.film, a.size, b.size HAVING similarity >= 0.5
"""
