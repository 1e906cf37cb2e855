"""DuckDB reference queries that the tests compare with the output of the bulk jobs."""

VALIDATED_ACTIONS = """
mappings(index_name, fields) AS (VALUES
    ('movies', ['id', 'imdb_rating', 'genre', 'title', 'description', 'director', 'actors_names',
                'writers_names', 'actors', 'writers']),
    ('genres', ['id', 'name', 'description']), ('persons', ['id', 'full_name'])),
actions AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS j
    FROM (SELECT DISTINCT * FROM bulk_actions) LEFT JOIN mappings USING (index_name)),
nested AS (
    SELECT action_no, field, unnest(json_extract(j -> field, '$[*]') || [j -> field]) AS item
    FROM actions, unnest(['actors', 'writers']) AS f(field) WHERE index_name = 'movies'),
undeclared AS (
    SELECT action_no, path FROM actions, unnest(json_keys(j)) AS k(path)
    WHERE NOT list_contains(fields, path)
    UNION
    SELECT action_no, field || '.' || part FROM nested, unnest(json_keys(item)) AS k(part)
    WHERE part NOT IN ('id', 'name')),
judged AS (
    SELECT *, CASE WHEN fields IS NULL THEN 'unknown_index' WHEN doc_id IS NULL THEN 'no_id'
                   WHEN j IS NULL THEN 'malformed'
                   WHEN action_no IN (SELECT action_no FROM undeclared) THEN 'undeclared_field'
              END AS refusal
    FROM actions)"""

UPSERT_DOCUMENTS = f"""
WITH {VALIDATED_ACTIONS}
SELECT index_name, doc_id, max(action_no) AS action_no, arg_max(body, action_no) AS body,
       count(*) AS version
FROM judged WHERE refusal IS NULL GROUP BY ALL
"""

LOAD_REPORT = f"""
WITH {VALIDATED_ACTIONS},
outcomes AS (
    SELECT *, min(action_no) OVER (PARTITION BY index_name, doc_id, refusal) AS earliest,
           coalesce(refusal, if(action_no = earliest, 'created', 'updated')) AS outcome
    FROM judged)
SELECT index_name, outcome, count(*) AS actions, count(DISTINCT doc_id) AS documents
FROM outcomes GROUP BY ALL
"""

STRICT_MAPPING_CHECK = f"""
WITH {VALIDATED_ACTIONS}
SELECT action_no, index_name, doc_id, path FROM actions JOIN undeclared USING (action_no)
UNION ALL
SELECT action_no, index_name, doc_id, '$' FROM actions WHERE fields IS NOT NULL AND j IS NULL
"""

FILM_SHAPE_CHECK = f"""
WITH {VALIDATED_ACTIONS},
cells AS (
    SELECT action_no, doc_id, field, j ->> field AS given,
           json_extract(j -> field, '$[*]') AS items
    FROM actions, unnest(fields) AS f(field) WHERE index_name = 'movies' AND j IS NOT NULL)
SELECT action_no, doc_id, field,
       CASE WHEN field IN ('id', 'title', 'genre') AND given IS NULL THEN 'missing'
            WHEN field NOT IN ('id', 'title', 'description', 'imdb_rating')
                 AND len([x FOR x IN items IF coalesce(json_type(x), 'NULL') = 'NULL']) > 0
                 THEN 'null_element'
            WHEN field IN ('actors', 'writers')
                 AND len([x FOR x IN items IF json_type(x) = 'OBJECT'
                          AND ((x ->> 'id') IS NULL OR (x ->> 'name') IS NULL)]) > 0
                 THEN 'incomplete_person'
       END AS reason
FROM cells WHERE reason IS NOT NULL
"""
