"""Detect and repair drift between the movies index and the catalogue."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.columns import matching_labels, once
from reelsync.model import INDEXED_MOVIES, MOVIES
from reelsync.operators.documents import (
    Catalogue,
    build_documents,
    filter_catalogue_by_films,
    validate_documents,
)
from reelsync.operators.rebuild import rebuild_films
from reelsync.plans.sync.documents import open_index
from reelsync.session import run_concurrently
from reelsync.sources.catalogue import read_catalogue
from reelsync.sources.inputs import read_input
from reelsync.sources.scratch import materialize, resolve_output_folder
from reelsync.sources.table import publish


def _field_differs(field: str) -> Column:
    """Check if ``field`` differs between ``expected`` and ``found``, comparing lists as sets."""

    def normalize_field(struct_name: str) -> str:
        expr = f"{struct_name}.{field}"
        if field in MOVIES.nested:
            # Convert to JSON: Spark deduplicates strings by hashing but compares structs pairwise.
            expr = f"transform({expr}, item -> to_json(item))"
        if field in MOVIES.lists:
            expr = f"sort_array(array_distinct(coalesce({expr}, array())))"
        return expr

    return F.expr(f"NOT {normalize_field('expected')} <=> {normalize_field('found')}")


def find_drift(catalogue: Catalogue, documents: DataFrame) -> DataFrame:
    """Return ``(id, status, stale_fields)`` for each id where the catalogue and documents differ.

    Expected documents are built only for indexed films; the rest are missing regardless of content.
    """
    expected = build_documents(filter_catalogue_by_films(catalogue, documents), MOVIES)
    stale_fields = matching_labels(
        {field: _field_differs(field) for field in MOVIES.columns}
    )
    mismatched = (
        documents.selectExpr("id", "struct(*) AS found")
        .join(expected.selectExpr("id", "struct(*) AS expected"), "id", "left")
        .withColumn("differing", once(stale_fields))
        .filter("size(differing) > 0")
        .selectExpr(
            "id",
            "if(expected IS NULL, 'orphan', 'stale') AS status",
            "if(expected IS NULL, array(), differing) AS stale_fields",
        )
    )
    missing = catalogue["film_work"].join(documents, "id", "left_anti")
    return mismatched.union(missing.selectExpr("id", "'missing'", "array()"))


def index_drift_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the ``missing``, ``orphan`` and ``stale`` documents of the movies index.

    Lists are compared as sets, and a null list equals an empty one. Writes ``ids_to_rebuild`` and
    ``ids_to_delete``.
    """
    folder = resolve_output_folder(spark, out_dir)
    indexed_movies = read_input(spark, data_dir, INDEXED_MOVIES)
    drift = materialize(find_drift(read_catalogue(spark, data_dir), indexed_movies))
    output_filters = {
        "ids_to_rebuild": "status <> 'orphan'",
        "ids_to_delete": "status = 'orphan'",
    }
    run_concurrently(
        spark,
        [
            partial(publish, drift.filter(condition).selectExpr("id"), folder, name)
            for name, condition in output_filters.items()
        ],
    )
    return drift


def repair_index_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the ``movies`` table with the catalogue and return its contents.

    Missing and stale documents are upserted and orphans deleted in a single write. Documents that
    already match the catalogue are not rewritten.
    """
    catalogue = read_catalogue(spark, data_dir)
    movies_table = open_index(
        spark, resolve_output_folder(spark, out_dir), MOVIES, data_dir
    )
    drift = materialize(find_drift(catalogue, movies_table.read()))
    if not drift.isEmpty():
        rebuilt = rebuild_films(catalogue, drift)
        movies_table.upsert(
            validate_documents(rebuilt, MOVIES),
            deleted=drift.filter("status = 'orphan'"),
        )
    return movies_table.read()
