"""Export documents for bulk indexing in a search engine."""

from pyspark.sql import DataFrame, SparkSession

from reelsync.model import GENRE, GENRES, INDEXED_MOVIES, MOVIES, PERSON, PERSONS
from reelsync.operators.groups import union_all
from reelsync.sources.bulk_files import build_bulk_lines, write_bulk_files
from reelsync.sources.inputs import read_input
from reelsync.sources.scratch import resolve_output_folder
from reelsync.sources.storage import next_numbered_folder


def bulk_action_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the indexed movies, the genres and the persons as newline-delimited bulk files.

    Each export goes to a new numbered folder under ``bulk_export``. Returns the action and source
    lines for each document.
    """
    inputs = ((MOVIES, INDEXED_MOVIES), (GENRES, GENRE), (PERSONS, PERSON))
    lines = union_all(
        build_bulk_lines(read_input(spark, data_dir, schema), index)
        for index, schema in inputs
    )
    write_bulk_files(
        lines,
        next_numbered_folder(
            spark, f"{resolve_output_folder(spark, out_dir)}/bulk_export"
        ),
    )
    return lines
