"""Reference DuckDB queries that the tests compare with the migration jobs' output."""

from reelsync.model import TABLES


def _normalize_uuid_sql(field: str) -> str:
    stripped = f"replace(trim(regexp_replace(j ->> '{field}', '^urn:uuid:', ''), '{{}}'), '-', '')"
    return f"CASE WHEN regexp_full_match({stripped}, '[0-9a-fA-F]{{32}}') THEN {stripped}::UUID::TEXT END"


SOURCE_CTES = rf"""
declared(table_name, field, required) AS (VALUES
    ('genre', 'id', true), ('genre', 'name', true), ('genre', 'description', false),
    ('person', 'id', true), ('person', 'full_name', true),
    ('film_work', 'id', true), ('film_work', 'title', true), ('film_work', 'type', true),
    ('film_work', 'description', false), ('film_work', 'rating', false),
    ('genre_film_work', 'id', true), ('genre_film_work', 'film_work_id', true),
    ('genre_film_work', 'genre_id', true),
    ('person_film_work', 'id', true), ('person_film_work', 'film_work_id', true),
    ('person_film_work', 'person_id', true), ('person_film_work', 'role', true)),
parsed AS MATERIALIZED (
    SELECT *, table_name IN (SELECT table_name FROM declared) AS known,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL)
           END AS j
    FROM legacy_rows),
typed AS MATERIALIZED (
    SELECT *, {_normalize_uuid_sql("id")} AS id, {_normalize_uuid_sql("film_work_id")} AS film_work_id,
           {_normalize_uuid_sql("genre_id")} AS genre_id, {_normalize_uuid_sql("person_id")} AS person_id,
           j ->> 'name' AS name, j ->> 'full_name' AS full_name, j ->> 'title' AS title,
           j ->> 'description' AS description, j ->> 'type' AS type, j ->> 'role' AS role,
           CASE WHEN regexp_full_match(j ->> 'rating', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN (j ->> 'rating')::DOUBLE END AS rating
    FROM parsed WHERE known AND j IS NOT NULL),
cells AS (
    SELECT row_no, table_name, field, required, rating, j ->> field AS given,
           CASE field WHEN 'id' THEN id WHEN 'film_work_id' THEN film_work_id
                      WHEN 'genre_id' THEN genre_id WHEN 'person_id' THEN person_id END AS canonical
    FROM typed JOIN declared USING (table_name)),
faults AS (
    SELECT row_no, table_name, '*' AS field, if(known, 'bad_payload', 'unknown_table') AS reason
    FROM parsed WHERE NOT known OR j IS NULL
    UNION ALL
    SELECT row_no, table_name, field,
           CASE WHEN given IS NULL THEN if(required, 'missing', NULL)
                WHEN field LIKE '%id' AND canonical IS NULL THEN 'bad_uuid'
                WHEN field = 'rating' AND rating IS NULL THEN 'bad_number'
                WHEN field = 'role' AND given NOT IN ('actor', 'director', 'writer') THEN 'bad_role'
           END AS reason
    FROM cells WHERE reason IS NOT NULL),
valid AS MATERIALIZED (
    SELECT *, CASE table_name WHEN 'genre' THEN name WHEN 'person' THEN full_name
                   WHEN 'genre_film_work' THEN film_work_id || '|' || genre_id
                   WHEN 'person_film_work' THEN film_work_id || '|' || person_id || '|' || role
              END AS unique_key,
           if(json_exists(j, 'rating'), rating, 0.0) AS loaded_rating
    FROM typed ANTI JOIN faults USING (row_no))"""

_STORED_CTE = """
stored(table_name, id, unique_key) AS (
    SELECT 'genre', id, name FROM genre
    UNION ALL SELECT 'person', id, full_name FROM person
    UNION ALL SELECT 'film_work', id, NULL FROM film_work
    UNION ALL SELECT 'genre_film_work', id, film_work_id || '|' || genre_id FROM genre_film_work
    UNION ALL SELECT 'person_film_work', id, film_work_id || '|' || person_id || '|' || role
              FROM person_film_work)"""

# Requires the ``valid`` and ``stored`` CTEs.
ACCEPTED_ROWS_CTES = """
new_ids AS (
    SELECT * FROM valid ANTI JOIN stored USING (table_name, id)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY table_name, id)),
entities AS (
    SELECT * FROM new_ids ANTI JOIN stored USING (table_name, unique_key)
    WHERE table_name IN ('genre', 'person', 'film_work')
    QUALIFY row_no = min(row_no) OVER (PARTITION BY table_name, coalesce(unique_key, id))),
parents AS (
    SELECT table_name || id AS parent FROM entities UNION SELECT table_name || id FROM stored),
orphans AS (
    SELECT row_no FROM new_ids
    WHERE table_name IN ('genre_film_work', 'person_film_work')
      AND ('film_work' || film_work_id NOT IN (FROM parents)
           OR if(table_name = 'genre_film_work', 'genre' || genre_id, 'person' || person_id)
              NOT IN (FROM parents))),
links AS (
    SELECT * FROM new_ids ANTI JOIN orphans USING (row_no)
                          ANTI JOIN stored USING (table_name, unique_key)
    WHERE table_name IN ('genre_film_work', 'person_film_work')
    QUALIFY row_no = min(row_no) OVER (PARTITION BY table_name, unique_key))"""

MIGRATE_CATALOGUE = f"""
WITH {SOURCE_CTES}, {_STORED_CTE}, {ACCEPTED_ROWS_CTES}
SELECT row_no, l.table_name, v.id,
       CASE WHEN v.id IS NULL THEN 'invalid'
            WHEN row_no NOT IN (SELECT row_no FROM new_ids) THEN 'skipped'
            WHEN row_no IN (FROM orphans) THEN 'orphan'
            WHEN row_no IN (SELECT row_no FROM entities UNION SELECT row_no FROM links)
                 THEN 'inserted'
            ELSE 'clash' END AS outcome
FROM legacy_rows l LEFT JOIN valid v USING (row_no)
"""

MIGRATE_FAIL_FAST = f"""
WITH {SOURCE_CTES},
steps(step, table_name) AS (VALUES
    (1, 'genre'), (2, 'person'), (3, 'film_work'), (4, 'genre_film_work'), (5, 'person_film_work')),
counted AS (
    SELECT source_file, table_name, step, count(row_no) AS n_rows, count(bad) AS n_invalid,
           min(bad) AS first_invalid
    FROM (SELECT DISTINCT source_file FROM legacy_rows) CROSS JOIN steps
    LEFT JOIN legacy_rows USING (source_file, table_name)
    LEFT JOIN (SELECT DISTINCT row_no AS bad FROM faults) ON bad = row_no
    GROUP BY ALL)
SELECT * EXCLUDE (step),
       CASE sign(step - min(step) FILTER (n_invalid > 0) OVER (PARTITION BY source_file))
            WHEN 0 THEN 'failed' WHEN 1 THEN 'not_reached' ELSE 'passed' END AS verdict
FROM counted
"""

_SNAPSHOT_TIME = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

INSERT_NEW_FILMS = f"""
WITH {SOURCE_CTES}
SELECT * FROM film_work
UNION ALL
SELECT id, title, description, NULL, loaded_rating, type, {_SNAPSHOT_TIME}, {_SNAPSHOT_TIME}
FROM valid ANTI JOIN film_work USING (id)
WHERE table_name = 'film_work'
QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
"""

VALIDATE_SOURCE_ROWS = f"WITH {SOURCE_CTES} SELECT * FROM faults"

UNIQUE_KEY_CHECK = f"""
WITH {SOURCE_CTES}, {_STORED_CTE},
pooled AS (
    SELECT *, true AS is_stored FROM stored
    UNION ALL SELECT table_name, id, unique_key, false FROM valid)
SELECT table_name, 'primary' AS key_kind, id AS key_value,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS source_rows
FROM pooled GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT table_name, 'unique', unique_key,
       count(*) FILTER (is_stored), count(*) FILTER (NOT is_stored)
FROM pooled WHERE unique_key IS NOT NULL GROUP BY ALL HAVING count(DISTINCT id) > 1
"""

FOREIGN_KEY_CHECK = f"""
WITH {SOURCE_CTES}, {_STORED_CTE},
known AS (
    SELECT table_name || '_id' AS field, id AS canonical FROM stored
    UNION SELECT table_name || '_id', id FROM valid)
SELECT row_no, table_name, field, canonical AS missing_id
FROM cells SEMI JOIN valid USING (row_no) ANTI JOIN known USING (field, canonical)
WHERE ends_with(field, '_id')
"""

SOURCE_SCHEMA_PROFILE = f"""
WITH {SOURCE_CTES},
fields AS (
    SELECT source_file, table_name, unnest(json_keys(j)) AS field FROM typed
    UNION SELECT source_file, table_name, field FROM typed JOIN declared USING (table_name)),
kinds AS (
    SELECT source_file, table_name, field, required IS NOT NULL AS declared,
           json_type(j, '/' || field) AS kind
    FROM fields JOIN typed USING (source_file, table_name)
    LEFT JOIN declared USING (table_name, field))
SELECT source_file, table_name, field, declared,
       count(*) FILTER (kind IS NULL) AS n_absent, count(*) FILTER (kind = 'NULL') AS n_null,
       count(*) FILTER (kind = 'VARCHAR') AS n_text,
       count(*) FILTER (kind NOT IN ('NULL', 'VARCHAR')) AS n_other
FROM kinds GROUP BY ALL
"""

MIGRATION_RECONCILE = f"""
WITH {SOURCE_CTES},
kept(table_name, id, field, kept_value) AS (
    SELECT 'genre', id, 'name', name FROM genre
    UNION ALL SELECT 'genre', id, 'description', description FROM genre
    UNION ALL SELECT 'person', id, 'full_name', full_name FROM person
    UNION ALL SELECT 'film_work', id, 'title', title FROM film_work
    UNION ALL SELECT 'film_work', id, 'description', description FROM film_work
    UNION ALL SELECT 'film_work', id, 'type', type FROM film_work
    UNION ALL SELECT 'film_work', id, 'rating', rating::TEXT FROM film_work),
compared AS (
    SELECT *, if(field = 'rating', rating::TEXT, j ->> field) AS given
    FROM valid JOIN kept USING (table_name, id) WHERE json_exists(j, field))
SELECT row_no, table_name, id, field,
       CASE WHEN given IS NULL THEN 'source_null' WHEN kept_value IS NULL THEN 'stored_null'
            ELSE 'changed' END AS difference
FROM compared WHERE given IS DISTINCT FROM kept_value
"""

CONFORM_TO_SCHEMA = f"""
WITH {SOURCE_CTES}
SELECT row_no, table_name, id, name, description FROM valid WHERE table_name = 'genre'
UNION ALL BY NAME
SELECT row_no, table_name, id, full_name FROM valid WHERE table_name = 'person'
UNION ALL BY NAME
SELECT row_no, table_name, id, title, description, loaded_rating AS rating, type
FROM valid WHERE table_name = 'film_work'
UNION ALL BY NAME
SELECT row_no, table_name, id, film_work_id, genre_id
FROM valid WHERE table_name = 'genre_film_work'
UNION ALL BY NAME
SELECT row_no, table_name, id, film_work_id, person_id, role
FROM valid WHERE table_name = 'person_film_work'
"""

FILL_MISSING_DEFAULTS = f"""
WITH {SOURCE_CTES}
SELECT row_no, id, description, loaded_rating AS rating,
       NOT json_exists(j, 'rating') AS rating_defaulted
FROM valid WHERE table_name = 'film_work'
"""

VALIDATE_REQUIRED = f"""
WITH {SOURCE_CTES}
SELECT row_no, table_name, list(field ORDER BY field) AS missing
FROM faults WHERE reason = 'missing' GROUP BY ALL
"""

VALIDATE_ENUM = f"""
WITH {SOURCE_CTES}
SELECT source_file, role, coalesce(role IN ('actor', 'director', 'writer'), false) AS accepted,
       count(*) AS n_rows
FROM typed WHERE table_name = 'person_film_work' GROUP BY ALL
"""

NORMALIZE_UUID = f"""
WITH {SOURCE_CTES}
SELECT row_no, table_name, field, given, canonical
FROM cells WHERE field LIKE '%id' AND given IS DISTINCT FROM canonical
"""

INSERT_IF_ABSENT = f"""
WITH {SOURCE_CTES}, {_STORED_CTE}
SELECT table_name, id, min(row_no) AS row_no
FROM valid ANTI JOIN stored USING (table_name, id) GROUP BY ALL
"""

STAMP_ON_INSERT = f"""
SELECT row_no, table_name, id,
       if(ends_with(table_name, '_film_work'), NULL, {_SNAPSHOT_TIME}) AS created,
       created AS modified
FROM ({MIGRATE_CATALOGUE}) WHERE outcome = 'inserted'
"""

_CANDIDATE_ROWS = " UNION ALL BY NAME ".join(
    f"""SELECT '{spec.name}' AS table_name, {", ".join(spec.field_names)}, row_no FROM {subquery}"""
    for spec in TABLES
    for subquery in (
        f"(SELECT *, NULL::BIGINT AS row_no FROM {spec.name})",
        f"(SELECT * REPLACE (loaded_rating AS rating) FROM valid WHERE table_name = '{spec.name}')",
    )
)
_IS_FIRST_ROW_TEMPLATE = "row_number() OVER (PARTITION BY table_name, {} ORDER BY row_no NULLS FIRST, id) = 1"
_LINK_KEY = "coalesce(film_work_id || coalesce(genre_id, person_id || role), id)"

LOAD_DATABASE = f"""
WITH {SOURCE_CTES},
firsts AS (FROM ({_CANDIDATE_ROWS}) QUALIFY {_IS_FIRST_ROW_TEMPLATE.format("id")}),
entities AS (
    FROM firsts WHERE table_name IN ('genre', 'person', 'film_work')
    QUALIFY {_IS_FIRST_ROW_TEMPLATE.format("coalesce(name, full_name, id)")}),
parents AS (SELECT table_name || id FROM entities),
links AS (
    FROM firsts WHERE table_name IN ('genre_film_work', 'person_film_work')
      AND (film_work_id IS NULL OR 'film_work' || film_work_id IN (FROM parents))
      AND (genre_id IS NULL OR 'genre' || genre_id IN (FROM parents))
      AND (person_id IS NULL OR 'person' || person_id IN (FROM parents))
    QUALIFY {_IS_FIRST_ROW_TEMPLATE.format(_LINK_KEY)})
SELECT * EXCLUDE (row_no) FROM (FROM entities UNION ALL FROM links)
"""
