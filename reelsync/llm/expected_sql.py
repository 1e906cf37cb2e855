"""DuckDB reference queries for the expected output of some corpus jobs. Input ids must be unique."""

EMBEDDING_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.vector, d.vector)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id
    WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""

# Every five hex digits of the digest encode to four Base32 characters.
ARCHIVE_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           min(page_id) OVER (PARTITION BY payload) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           1 + (('0x' || substr(digest, 1 + i // 4 * 5, 5))::INT >> (15 - i % 4 * 5)) % 32, 1
       ) FOR i IN range(32)], '') AS payload_digest,
       if(original < page_id, 'revisit', 'response') AS record_type,
       if(original < page_id, original, NULL) AS refers_to
FROM payloads
"""

# Keep the first occurrence of each line. Blank lines between two duplicates are also removed.
DEDUPLICATED_LINES = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')),
filled AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines WHERE content <> ''),
judged AS (
    SELECT doc_id, place,
           row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS copied
    FROM filled),
copies AS (
    SELECT doc_id, place,
           if(lead(copied) OVER onward, lead(place) OVER onward, place) AS last_place
    FROM judged WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY copied),
removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(place, last_place)) AS place, true AS gone
    FROM copies),
run_ends AS (
    SELECT doc_id, count(*) AS n_runs FROM copies WHERE last_place = place GROUP BY doc_id),
rewritten AS (
    SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') AS kept
    FROM lines LEFT JOIN removed USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, coalesce(kept, text) AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed, 0) AS n_removed_lines, coalesce(n_runs, 0) AS n_removed_runs
FROM documents LEFT JOIN rewritten USING (doc_id) LEFT JOIN run_ends USING (doc_id)
"""
