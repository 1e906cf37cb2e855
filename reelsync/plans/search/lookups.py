"""Run saved search requests in batches by joining query terms to film terms.

Film searches accept the persisted ``film_postings`` table as ``postings``. If it is omitted, they
analyse the stored films on the fly.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsync.model import INDEXED_MOVIES, SEARCH_REQUESTS, STOP_WORDS
from reelsync.operators.analyzer import analyze
from reelsync.operators.documents import aggregate_genres, explode_nested_persons
from reelsync.operators.groups import skew_join, top_n_per_key
from reelsync.plans.text.tokens import analyze_ru_en
from reelsync.sources.catalogue import read_catalogue
from reelsync.sources.inputs import read_input
from reelsync.sources.scratch import materialize

# BM25 parameters: k1 controls term frequency saturation and b controls field length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75
_MAX_PUSHDOWN_TERMS = 1_000


def read_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the saved search requests of one kind, renaming the query column to ``text``."""
    requests = read_input(spark, data_dir, SEARCH_REQUESTS).filter(
        F.col("kind") == kind
    )
    return requests.withColumnRenamed("query_text", "text").drop("kind")


def _read_query_terms(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Return one row per request and distinct ``term``, with the request's filters.

    ``offsets`` lists the term's positions relative to the request's first term. ``n_terms`` counts
    the request's distinct terms, and ``n_occurrences`` counts its terms including duplicates.
    """
    requests = read_requests(spark, data_dir, kind).repartition("request_id")
    occurrences = analyze(requests, read_input(spark, data_dir, STOP_WORDS))
    query_terms = occurrences.groupBy(*occurrences.drop("pos", "token").columns).agg(
        F.expr("collect_list(pos) AS offsets")
    )
    request_window = Window.partitionBy("request_id")
    request_stats = {
        "n_terms": F.count("*").over(request_window),
        "n_occurrences": F.expr("sum(size(offsets))").over(request_window),
        "first_pos": F.expr("min(array_min(offsets))").over(request_window),
    }
    offsets = F.expr("transform(offsets, pos -> pos - first_pos)")
    return (
        query_terms.withColumns(request_stats)
        .withColumn("offsets", offsets)
        .drop("first_pos")
    )


def _push_down_term_filter(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Push down a term filter, if there are few terms, so the postings scan skips most files."""
    term_rows = terms.selectExpr("term").distinct().take(_MAX_PUSHDOWN_TERMS + 1)
    if len(term_rows) > _MAX_PUSHDOWN_TERMS:
        return postings
    return postings.filter(F.col("term").isin([row.term for row in term_rows]))


def _find_term_hits(
    spark: SparkSession, data_dir: str, postings: DataFrame | None, kind: str
) -> DataFrame:
    """Return every occurrence of a query term in a film's title or description."""
    terms = _read_query_terms(spark, data_dir, kind)
    occurrences = (
        analyze_ru_en(spark, data_dir)
        if postings is None
        else _push_down_term_filter(postings, terms)
    )
    return skew_join(occurrences, terms, "term")


def search_all_terms(
    spark: SparkSession, data_dir: str, postings: DataFrame | None = None
) -> DataFrame:
    """Find the films that match all terms and filters of each keyword query.

    ``title_terms`` counts the query terms found in the title.
    """
    catalogue = read_catalogue(spark, data_dir)
    group_cols = ["request_id", "id", "n_terms", "genre_name", "min_rating"]
    matches = (
        _find_term_hits(spark, data_dir, postings, "words")
        .groupBy(*group_cols, "term")
        .agg(F.expr("any(field = 'title') AS in_title"))
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS found"),
            F.expr("int(count_if(in_title)) AS title_terms"),
        )
        .filter("found = n_terms")
    )
    return (
        matches.join(catalogue["film_work"].selectExpr("id", "rating"), "id")
        .filter("min_rating IS NULL OR (rating >= min_rating AND NOT isnan(rating))")
        .join(aggregate_genres(catalogue), "id", "left")
        .filter("genre_name IS NULL OR array_contains(genre, genre_name)")
        .selectExpr("request_id", "id AS film_id", "title_terms")
    )


def _compute_bm25_stats(occurrences: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute BM25 statistics from all occurrences, per film field containing any of ``terms``.

    All other terms share one null key, which keeps field lengths exact and the shuffle small.
    """
    distinct_terms = terms.selectExpr("term", "term AS wanted").distinct()
    term_freqs = materialize(
        skew_join(occurrences, distinct_terms, "term", "left")
        .groupBy("id", "field", "wanted")
        .agg(F.expr("count(*) AS tf"))
        .selectExpr(
            "*",
            "sum(tf) OVER (PARTITION BY id, field) AS length",
            "row_number() OVER (PARTITION BY id, field ORDER BY wanted) = 1 AS is_first",
        )
    )
    term_stats = (
        term_freqs.groupBy("field", "wanted")
        .agg(
            F.expr("count(*) AS df"),
            F.expr("count_if(is_first) AS n"),
            F.expr("sum(tf) AS total"),
        )
        .selectExpr(
            "field",
            "wanted",
            "df",
            "sum(n) OVER (PARTITION BY field) AS n",
            "sum(total) OVER (PARTITION BY field) AS total",
        )
    )
    return skew_join(term_freqs, term_stats, ["field", "wanted"]).withColumnRenamed(
        "wanted", "term"
    )


def _read_bm25_stats_from_index(
    postings: DataFrame, lengths: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute BM25 statistics from a persisted index, reading only the postings for ``terms``."""
    matched_postings = skew_join(
        _push_down_term_filter(postings, terms), terms.select("term").distinct(), "term"
    )
    term_freqs = materialize(
        matched_postings.groupBy("id", "field", "term").agg(F.expr("count(*) AS tf"))
    )
    field_stats = lengths.groupBy("field").agg(
        F.expr("count(*) AS n"), F.expr("sum(length) AS total")
    )
    doc_freqs = term_freqs.groupBy("field", "term").agg(F.expr("count(*) AS df"))
    film_stats = term_freqs.join(lengths, ["id", "field"])
    return skew_join(
        film_stats, doc_freqs.join(field_stats, "field"), ["field", "term"]
    )


def search_ranked(
    spark: SparkSession,
    data_dir: str,
    postings: DataFrame | None = None,
    lengths: DataFrame | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the top films for each keyword query, ranked by BM25 over title and description.

    ``lengths`` is the ``film_field_lengths`` table that corresponds to ``postings``. Scores are
    compared at six decimal places so that floating-point summation order cannot break a tie.
    """
    terms = _read_query_terms(spark, data_dir, "words")
    occurrences = analyze_ru_en(spark, data_dir) if postings is None else postings
    if lengths is None:
        bm25_stats = _compute_bm25_stats(occurrences, terms)
    else:
        bm25_stats = _read_bm25_stats_from_index(occurrences, lengths, terms)
    idf = "ln(1 + (n - df + 0.5D) / (df + 0.5D))"
    saturation = f"{BM25_K1}D * (1 - {BM25_B}D + {BM25_B}D * length / (total / n))"
    weight = f"{idf} * ({BM25_K1}D + 1) * tf / (tf + {saturation}) AS weight"
    scores = (
        skew_join(bm25_stats.selectExpr("id", "term", weight), terms, "term")
        .groupBy("request_id", F.expr("id AS film_id"))
        .agg(F.expr("sum(weight) AS score"))
    )
    top_films = top_n_per_key(
        scores, ["request_id"], [F.round("score", 6).desc(), "film_id"], limit
    )
    return top_films.selectExpr("request_id", "rank", "film_id", "score")


def search_phrase(
    spark: SparkSession, data_dir: str, postings: DataFrame | None = None
) -> DataFrame:
    """Match each phrase query against titles and descriptions; position gaps match any word.

    Term hits are grouped by the phrase start position they imply. The phrase matches where all of
    its terms imply the same start, so no self-join is needed regardless of phrase length.
    """
    group_cols = ["request_id", "id", "field"]
    phrase_starts = (
        _find_term_hits(spark, data_dir, postings, "phrase")
        .selectExpr(*group_cols, "n_occurrences", "pos", "explode(offsets) AS offset")
        .groupBy(*group_cols, "n_occurrences", F.expr("pos - offset AS start"))
        .count()
        .filter("count = n_occurrences")
    )
    return (
        phrase_starts.groupBy(*group_cols)
        .agg(F.expr("count(*) AS occurrences"), F.expr("min(start) AS first_pos"))
        .withColumnRenamed("id", "film_id")
    )


def search_nested_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indexed movies where one actor or writer matches all name terms and the id, if given."""
    people = explode_nested_persons(read_input(spark, data_dir, INDEXED_MOVIES))
    name_terms = analyze(
        people.withColumnRenamed("name", "text"),
        read_input(spark, data_dir, STOP_WORDS),
    )
    matches = (
        skew_join(name_terms, _read_query_terms(spark, data_dir, "person"), "term")
        .filter("person_id IS NULL OR person_id = id")
        .groupBy("request_id", "doc_id", "path", "element", "n_terms")
        .agg(F.expr("count(DISTINCT term) AS found"))
        .filter("found = n_terms")
    )
    return matches.groupBy("request_id", F.expr("doc_id AS film_id"), "path").agg(
        F.expr("count(*) AS n_matches")
    )


def search_genre_facets(
    spark: SparkSession, data_dir: str, postings: DataFrame | None = None
) -> DataFrame:
    """Count the films that match any term of each keyword query, per genre and in total."""
    hits = (
        _find_term_hits(spark, data_dir, postings, "words")
        .selectExpr("request_id", "id")
        .distinct()
    )
    # Also count every hit under a null genre to get the total in the same pass.
    facets = (
        hits.join(aggregate_genres(read_catalogue(spark, data_dir)), "id", "left")
        .selectExpr(
            "request_id",
            "explode(array_append(coalesce(genre, array()), NULL)) AS genre_name",
        )
        .groupBy("request_id", "genre_name")
        .agg(F.expr("count(*) AS n_films"))
    )
    total_hits = F.max("n_films").over(Window.partitionBy("request_id"))
    return facets.withColumn("total_hits", total_hits).filter("genre_name IS NOT NULL")
