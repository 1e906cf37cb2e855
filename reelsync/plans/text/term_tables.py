"""Term tables: inverted indexes that map each field and term to the matching documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.columns import to_sql_list
from reelsync.functions.ids import pack_id, unpack_id
from reelsync.model import (
    CATALOGUE_CHANGES,
    FILM_WORK,
    INDEXED_MOVIES,
    INDEXES,
    MOVIES,
    STOP_WORDS,
    TableSchema,
)
from reelsync.operators.analyzer import (
    analyze,
    analyze_scan,
    count_terms,
    get_film_texts,
)
from reelsync.operators.documents import (
    NAME_FIELDS,
    PEOPLE_FIELDS,
    Catalogue,
    get_document_credits,
    get_document_genres,
    drop_orphan_film_links,
    explode_nested_persons,
    with_packed_ids,
)
from reelsync.operators.groups import union_all
from reelsync.operators.mutations import get_latest_changes
from reelsync.plans.text.tokens import (
    analyze_ru_en,
    read_catalogue_texts,
    read_film_terms,
)
from reelsync.session import compute_num_tasks
from reelsync.sources.catalogue import read_catalogue
from reelsync.sources.inputs import read_input
from reelsync.sources.scratch import materialize, resolve_output_folder
from reelsync.sources.table import Table, publish

FILM_TERMS = TableSchema(
    name="film_terms",
    columns={"id": "string", "field": "string", "term": "string", "tf": "bigint"},
    key=("term", "field", "id"),
)
_LOOKUP_KEY = ("term", "index_name", "field", "doc_id")
OCCURRENCES_PER_TASK = 1_000_000


def _sort_postings(postings: DataFrame, sort_key: tuple[str, ...]) -> DataFrame:
    """Range-partition and sort postings so that term lookups can skip files and row groups.

    The sort key ends with the document id, so a very common term is split across multiple files.
    """
    return postings.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)


def _analyze_credited_names(catalogue: Catalogue, stop_words: DataFrame) -> DataFrame:
    """Return the analysed terms of each film's actor, writer and director names."""
    credits = drop_orphan_film_links(
        get_document_credits(catalogue), catalogue["film_work"]
    )
    names = credits.selectExpr(
        "film_work_id AS doc_id", "role", "person.name AS text"
    ).distinct()
    cases = " ".join(
        f"WHEN '{role}' THEN '{field}'" for role, field in NAME_FIELDS.items()
    )
    texts = names.selectExpr(
        f"'{MOVIES.name}' AS index_name",
        "doc_id",
        f"CASE role {cases} END AS field",
        "text",
    )
    return analyze(texts, stop_words)


def _with_nested_names(postings: DataFrame) -> DataFrame:
    """Copy the postings of each name array to its nested field, such as ``actors.name``."""
    cases = " ".join(
        f"WHEN '{NAME_FIELDS[role]}' THEN array(field, '{field}.name')"
        for role, field in PEOPLE_FIELDS.items()
    )
    field_expr = f"explode(CASE field {cases} ELSE array(field) END) AS field"
    return postings.selectExpr("index_name", field_expr, "term", "doc_id", "tf")


def text_term_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``text_terms``, the full-text index over the ten analysed fields of all documents.

    Term occurrences are range-partitioned by the lookup key in a single shuffle, then counted
    within each partition. Fields that contain the same names are analysed and shuffled only once.
    """
    stop_words = read_input(spark, data_dir, STOP_WORDS)
    names = _analyze_credited_names(
        with_packed_ids(read_catalogue(spark, data_dir)), stop_words
    )
    texts = read_catalogue_texts(spark, data_dir).withColumn(
        "doc_id", pack_id("doc_id")
    )
    # Range partitioning samples its input, so materialize first to avoid analysing the text twice.
    occurrences = materialize(
        names.unionByName(analyze_scan(texts, stop_words)).select(*_LOOKUP_KEY)
    )
    num_partitions = compute_num_tasks(spark, occurrences.count(), OCCURRENCES_PER_TASK)
    term_counts = count_terms(
        occurrences.repartitionByRange(num_partitions, *_LOOKUP_KEY)
    )
    postings = _with_nested_names(
        term_counts.withColumn("doc_id", unpack_id(F.col("doc_id")))
    )
    return publish(postings.sortWithinPartitions(*_LOOKUP_KEY), out_dir, "text_terms")


def positional_term_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``film_postings``, a positional index that serves lookups without reanalysing films.

    Also writes ``film_field_lengths``, so that ranking does not have to count all postings.
    """
    # Range partitioning samples its input, so materialize first to avoid analysing the text twice.
    postings = materialize(analyze_ru_en(spark, data_dir))
    field_lengths = postings.groupBy("id", "field").agg(F.expr("count(*) AS length"))
    publish(field_lengths, out_dir, "film_field_lengths")
    return publish(_sort_postings(postings, ("term", "id")), out_dir, "film_postings")


def keyword_term_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``keyword_terms``, the exact-match index over ids, genre names and raw titles."""
    catalogue = read_catalogue(spark, data_dir)
    films = catalogue["film_work"]
    cases = " ".join(
        f"WHEN '{role}' THEN '{field}.id'" for role, field in PEOPLE_FIELDS.items()
    )
    people = (
        get_document_credits(catalogue)
        .filter(f"role IN ({to_sql_list(PEOPLE_FIELDS)})")
        .selectExpr(
            "film_work_id", f"CASE role {cases} END AS field", "person.id AS term"
        )
    )
    genres = get_document_genres(catalogue).selectExpr(
        "film_work_id", "'genre'", "name"
    )
    link_terms = drop_orphan_film_links(people.union(genres), films).distinct()
    posting_dfs = [
        link_terms.selectExpr(f"'{MOVIES.name}'", "field", "term", "film_work_id"),
        films.selectExpr(f"'{MOVIES.name}'", "'title.raw'", "title", "id"),
        *(
            catalogue[i.source].selectExpr(f"'{i.name}'", "'id'", "id", "id")
            for i in INDEXES
        ),
    ]
    postings = union_all(
        df.toDF("index_name", "field", "term", "doc_id") for df in posting_dfs
    )
    return publish(_sort_postings(postings, _LOOKUP_KEY), out_dir, "keyword_terms")


def nested_term_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``nested_terms``, which indexes each actor and writer of a movie as a nested document.

    Postings include the person's array index, so a query can require an id and a name to match
    the same person.
    """
    people = explode_nested_persons(read_input(spark, data_dir, INDEXED_MOVIES))
    element_key = ("doc_id", "path", "element")
    ids = people.filter("id IS NOT NULL").selectExpr(
        *element_key, "'id' AS field", "id AS term"
    )
    names = analyze(
        people.selectExpr(*element_key, "'name' AS field", "name AS text"),
        read_input(spark, data_dir, STOP_WORDS),
    )
    postings = count_terms(ids.unionByName(names, allowMissingColumns=True))
    sorted_postings = _sort_postings(postings, ("term", "path", "field", "doc_id"))
    return publish(sorted_postings, out_dir, "nested_terms")


def refresh_terms(table: Table, changes: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Apply ``changes`` to a ``film_terms`` table, and return the postings that changed.

    Only the new text of changed films is analysed. Their old postings are read from the table.
    """
    latest_changes = get_latest_changes(changes, FILM_WORK)
    old_terms = table.read(matching=latest_changes.selectExpr("id")).withColumnRenamed(
        "tf", "old_tf"
    )
    new_terms = analyze(
        get_film_texts(latest_changes.filter("op <> 'delete'")), stop_words
    )
    tf_changes = materialize(
        old_terms.unionByName(new_terms, allowMissingColumns=True)
        .groupBy("id", "field", "term")
        .agg(
            F.expr("coalesce(sum(old_tf), 0) AS old_tf"), F.expr("count(pos) AS new_tf")
        )
        .filter("old_tf <> new_tf")
    )
    if not tf_changes.isEmpty():
        postings = tf_changes.withColumnRenamed("new_tf", "tf")
        table.upsert(postings.filter("tf > 0"), deleted=postings.filter("tf = 0"))
    return tf_changes


def refresh_term_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the film changelog to ``film_terms``, and return the postings that changed.

    The table is first built from the stored films if it does not exist.
    """
    stop_words = read_input(spark, data_dir, STOP_WORDS)
    table = Table(spark, resolve_output_folder(spark, out_dir), FILM_TERMS)
    if table.is_new():
        postings = count_terms(read_film_terms(spark, data_dir))
        table.replace(_sort_postings(postings, FILM_TERMS.key))
    return refresh_terms(
        table, read_input(spark, data_dir, CATALOGUE_CHANGES), stop_words
    )
