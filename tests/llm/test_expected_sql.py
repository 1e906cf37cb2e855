"""Test corpus jobs that can be expressed in SQL against their DuckDB reference queries."""

import duckdb
import pyarrow.parquet as pq
import pytest

from reelsync.llm import expected_sql, queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql", "table"),
    [
        (queries.embedding_neighbours, expected_sql.EMBEDDING_NEIGHBOURS, "embeddings"),
        (queries.archive_pages, expected_sql.ARCHIVE_PAGES, "pages"),
        (queries.deduplicated_lines, expected_sql.DEDUPLICATED_LINES, "documents"),
    ],
    ids=["embedding_neighbours", "archive_pages", "deduplicated_lines"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql, table):
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{sample_dir}/{table}.parquet"))
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(job(spark, sample_dir), expected)
