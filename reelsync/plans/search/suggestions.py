"""Search suggestions: spelling correction and title autocomplete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.columns import nan_to_null
from reelsync.model import FILM_WORK
from reelsync.operators.analyzer import tokenize
from reelsync.operators.groups import top_n_per_key
from reelsync.operators.string_joins import edit_distance_join, prefix_join
from reelsync.plans.search.lookups import read_requests
from reelsync.plans.text.tokens import read_film_tokens
from reelsync.sources.inputs import read_input
from reelsync.sources.scratch import materialize


def suggest_spellings(
    spark: SparkSession, data_dir: str, max_distance: int = 2, limit: int = 3
) -> DataFrame:
    """Suggest corrections for keyword query tokens that are not in the film vocabulary.

    Suggestions are ranked by edit distance, then by descending document frequency.
    """
    vocabulary = materialize(
        read_film_tokens(spark, data_dir)
        .groupBy(F.expr("token AS suggestion"))
        .agg(F.expr("count(DISTINCT id) AS n_films"))
    )
    query_tokens = tokenize(read_requests(spark, data_dir, "words")).selectExpr(
        "request_id", "token"
    )
    candidates = edit_distance_join(
        query_tokens.selectExpr("token").distinct(),
        "token",
        vocabulary,
        "suggestion",
        max_distance,
    )
    top_candidates = top_n_per_key(
        candidates, ["token"], ["distance", F.desc("n_films"), "suggestion"], limit
    )
    # A known token matches itself at distance 0, so no second vocabulary join is needed.
    corrections = top_candidates.selectExpr(
        "*", "min(distance) OVER (PARTITION BY token) AS nearest"
    ).filter("nearest > 0")
    return corrections.join(query_tokens.distinct(), "token").selectExpr(
        "request_id", "token", "rank", "suggestion", "distance", "n_films"
    )


def complete_titles(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top-rated titles that match each prefix query; only case is normalised."""
    prefixes = read_requests(spark, data_dir, "prefix").selectExpr(
        "request_id", "lower(text) AS prefix"
    )
    films = read_input(spark, data_dir, FILM_WORK).selectExpr(
        "id AS film_id", "title", "rating", "lower(title) AS folded"
    )
    matches = prefix_join(films, "folded", prefixes, "prefix")
    order_by = [nan_to_null("rating").desc_nulls_last(), "title", "film_id"]
    match_counts = matches.groupBy("request_id").agg(F.expr("count(*) AS n_matches"))
    return (
        top_n_per_key(matches, ["request_id"], order_by, limit)
        .join(match_counts, "request_id")
        .selectExpr("request_id", "rank", "film_id", "title", "n_matches")
    )
