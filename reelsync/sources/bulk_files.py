"""Newline-delimited JSON (NDJSON) files for bulk loading into a search engine."""

from pyspark.sql import DataFrame

from reelsync.model import IndexSpec
from reelsync.sources.storage import next_numbered_folder


def build_bulk_lines(documents: DataFrame, index: IndexSpec) -> DataFrame:
    """Return ``(index_name, doc_id, action_line, source_line)`` for each document.

    Null fields are included. NaN and infinite values become null, as JSON cannot represent them.
    """
    fields = ", ".join(
        (
            f"if(abs({name}) < double('inf'), {name}, NULL) AS {name}"
            if dtype == "double"
            else name
        )
        for name, dtype in index.columns.items()
    )
    return documents.selectExpr(
        f"'{index.name}' AS index_name",
        "id AS doc_id",
        f"to_json(struct(struct('{index.name}' AS _index, id AS _id) AS index)) AS action_line",
        f"to_json(struct({fields}), map('ignoreNullFields', 'false')) AS source_line",
    )


def write_bulk_files(
    lines: DataFrame, path: str, documents_per_file: int = 50_000
) -> None:
    """Write :func:`build_bulk_lines` output to the new folder ``path``, partitioned by index.

    A document's action and source lines form one record, so they are never split across files.
    """
    records = lines.selectExpr(
        "index_name", "concat(action_line, char(10), source_line) AS value"
    )
    writer = records.write.option("maxRecordsPerFile", documents_per_file)
    writer.partitionBy("index_name").text(path)


class BulkFileSink:
    """Sync sink that writes each upsert to a folder of bulk files instead of an index.

    Consumers should load the numbered folders in order, and only those containing ``_SUCCESS``.
    """

    def __init__(self, folder: str, index: IndexSpec):
        self.folder = folder
        self.index = index
        self.delivered: list[str] = []

    def upsert(self, documents: DataFrame) -> None:
        """Write ``documents`` as bulk files to the next numbered folder."""
        path = next_numbered_folder(documents.sparkSession, self.folder)
        write_bulk_files(build_bulk_lines(documents, self.index), path)
        self.delivered.append(path)
