"""DuckDB reference queries that the tests use to verify each streaming job's final output."""

from reelsync.plans.bulk.expected_sql import VALIDATED_ACTIONS
from reelsync.plans.changelog.expected_sql import tables_after_changes_sql
from reelsync.plans.migration.expected_sql import SOURCE_CTES
from reelsync.plans.sync.expected_sql import film_documents_sql
from reelsync.plans.text.expected_sql import terms_cte

_OF_ENTITIES = "table_name IN ('film_work', 'person', 'genre')"

CONTINUOUS_SYNC = f"""
WITH {tables_after_changes_sql(f"op IN ('insert', 'update') AND {_OF_ENTITIES}")} {film_documents_sql("new_")}
"""

STREAM_SYNC_WITH_DELETES = (
    f"WITH {tables_after_changes_sql('true')} {film_documents_sql('new_')}"
)

STREAM_TERM_TABLE = f"""
WITH {tables_after_changes_sql("true")}, {terms_cte("terms", "SELECT id, title AS text FROM new_film_work")}
SELECT term, count(DISTINCT id) AS doc_freq, count(*) AS total_freq FROM terms GROUP BY term
"""

STREAM_INSERT_IF_ABSENT = f"""
WITH {SOURCE_CTES},
new_ids AS (
    SELECT id, full_name, row_no FROM valid ANTI JOIN person USING (id)
    WHERE table_name = 'person' QUALIFY row_no = min(row_no) OVER (PARTITION BY id))
SELECT * FROM new_ids ANTI JOIN person USING (full_name)
QUALIFY row_no = min(row_no) OVER (PARTITION BY full_name)
"""

STREAM_BULK_LOAD = f"""
WITH {VALIDATED_ACTIONS},
history AS (
    SELECT *, max(action_no) FILTER (refusal IS NULL)
                  OVER (PARTITION BY index_name, doc_id) AS served_action
    FROM judged WHERE doc_id IS NOT NULL)
SELECT index_name, doc_id, max(action_no) AS failed_action, served_action, count(*) AS n_failures
FROM history WHERE served_action IS NULL OR action_no > served_action GROUP BY ALL
"""

STREAM_CHANGE_RATES = """
SELECT to_timestamp(floor(epoch_us(committed_at) / 3600000000) * 3600) AS hour_start,
       table_name, op, count(DISTINCT change_id) AS n_changes, count(DISTINCT row_id) AS n_rows,
       max(epoch_us(committed_at) - epoch_us(modified)) AS max_lag_micros
FROM catalogue_changes GROUP BY ALL
"""

STREAM_EDIT_BURSTS = f"""
WITH gaps AS (
    SELECT *, epoch_us(committed_at) - epoch_us(lag(committed_at) OVER (
                  PARTITION BY table_name, row_id ORDER BY committed_at)) AS gap
    FROM (SELECT DISTINCT * FROM catalogue_changes WHERE {_OF_ENTITIES})),
bursts AS (
    SELECT *, count(*) FILTER (gap > 30 * 60 * 1000000)
                  OVER (PARTITION BY table_name, row_id ORDER BY committed_at) AS burst
    FROM gaps)
SELECT table_name, row_id, min(committed_at) AS first_commit, max(committed_at) AS last_commit,
       count(*) AS n_changes, max(change_id) AS last_change
FROM bursts GROUP BY table_name, row_id, burst
"""
