"""Stemming and vocabulary statistics for catalogue text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.stemming import russian_stem
from reelsync.model import STOP_WORDS
from reelsync.operators.analyzer import drop_stop_words, english_form, tokenize
from reelsync.plans.text.tokens import (
    OWN_TEXT_FIELDS,
    read_catalogue_texts,
    read_film_terms,
    read_film_tokens,
)
from reelsync.session import create_literal_df
from reelsync.sources.inputs import read_input, repartition_if_small
from reelsync.sources.scratch import materialize

# HyperLogLog (HLL) sketches with 2^14 buckets have a standard error of 0.8 percent.
_SKETCH_BITS = 14


def _count_tokens(
    spark: SparkSession, data_dir: str, stop_lang: str | None
) -> DataFrame:
    """Count each film token, excluding the stop words of ``stop_lang`` (all languages if None)."""
    tokens = read_film_tokens(spark, data_dir)
    counts = tokens.groupBy("token").agg(F.expr("count(*) AS occurrences"))
    return drop_stop_words(counts, read_input(spark, data_dir, STOP_WORDS), stop_lang)


def _stem_tokens(
    counts: DataFrame, letter_pattern: str, stemmer: Callable[[Column], Column]
) -> DataFrame:
    token = F.col("token")
    return counts.filter(token.rlike(letter_pattern)).select(
        "token", stemmer(token).alias("stem"), "occurrences"
    )


def stem_english_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct film token with a Latin letter to its English stem."""
    return _stem_tokens(_count_tokens(spark, data_dir, "en"), "[a-z]", english_form)


def stem_russian_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct film token with a Russian letter to its Russian stem."""
    return _stem_tokens(_count_tokens(spark, data_dir, "ru"), "[а-яё]", russian_stem)


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term dictionary, with frequencies and a display form for each field and term.

    ``display_form`` is the term's most frequent unstemmed token. Grouping sets compute the
    per-film and per-token counts in a single pass, so the text is analysed only once.
    """
    occurrences = read_film_terms(spark, data_dir)
    counts = occurrences.groupingSets(
        [("field", "term", "id"), ("field", "term", "token")],
        "field",
        "term",
        "id",
        "token",
    ).agg(F.expr("count(*) AS n"))
    return counts.groupBy("field", "term").agg(
        F.expr("count(id) AS doc_freq"),
        F.expr("sum(n) FILTER (WHERE token IS NOT NULL) AS total_freq"),
        F.expr("count(token) AS n_forms"),
        F.expr(
            "min_by(token, struct(-n, token)) FILTER (WHERE token IS NOT NULL) AS display_form"
        ),
    )


def frequent_tokens(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the tokens that make up at least ``min_share`` of film text after stop word removal.

    Counts are exact; partial aggregation combines frequent tokens in each task before the shuffle.
    """
    counts = materialize(_count_tokens(spark, data_dir, None))
    total = counts.agg(F.sum("occurrences")).scalar()
    return counts.withColumn("total", total).filter(
        f"occurrences >= {min_share} * total"
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and approximate distinct token counts per text field and overall (``all``).

    Only one small HLL sketch per field is shuffled; merging them gives the overall estimate.
    """
    tokens = tokenize(repartition_if_small(read_catalogue_texts(spark, data_dir)))
    sketches = tokens.groupBy("index_name", "field").agg(
        F.expr("count(*) AS n"), F.hll_sketch_agg("token", _SKETCH_BITS).alias("sketch")
    )
    zero_counts = create_literal_df(
        spark,
        [
            (index.name, field, 0)
            for index, _, fields in OWN_TEXT_FIELDS
            for field in fields
        ],
        "index_name string, field string, n bigint",
    )
    return (
        sketches.unionByName(zero_counts, allowMissingColumns=True)
        .selectExpr(
            "explode(array(concat(index_name, '.', field), 'all')) AS field",
            "n",
            "sketch",
        )
        .groupBy("field")
        .agg(
            F.expr("sum(n) AS n_tokens"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_tokens"),
        )
    )
