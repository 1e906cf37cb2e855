"""Jobs for the individual analyzer stages, each returning one row per token occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.text import strip_possessive
from reelsync.functions.word_boundaries import unicode_words, classify_word
from reelsync.model import FILM_WORK, GENRE, GENRES, MOVIES, PERSON, PERSONS, STOP_WORDS
from reelsync.operators.analyzer import (
    FILM_TEXT_FIELDS,
    analyze_scan,
    drop_stop_words,
    unpivot_text_fields,
    get_film_texts,
    tokenize,
)
from reelsync.operators.groups import union_all
from reelsync.sources.inputs import read_input, repartition_if_small

# (index, source table, text fields read directly from that table)
OWN_TEXT_FIELDS = (
    (MOVIES, FILM_WORK, FILM_TEXT_FIELDS),
    (GENRES, GENRE, ("name", "description")),
    (PERSONS, PERSON, ("full_name",)),
)


def read_film_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(id, field, text)`` for the title and description of each stored film."""
    return get_film_texts(read_input(spark, data_dir, FILM_WORK))


def read_film_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(id, field, pos, token)`` for each token in the stored films."""
    return tokenize(repartition_if_small(read_film_texts(spark, data_dir)))


def read_film_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(id, field, pos, token, term)`` for each indexed token in the stored films."""
    return analyze_scan(
        read_film_texts(spark, data_dir), read_input(spark, data_dir, STOP_WORDS)
    )


def read_catalogue_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(index_name, doc_id, field, text)`` for all film, genre and person text fields."""
    return union_all(
        unpivot_text_fields(
            read_input(spark, data_dir, table),
            fields,
            keep=[f"'{index.name}' AS index_name", "id AS doc_id"],
        )
        for index, table, fields in OWN_TEXT_FIELDS
    )


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split film titles and descriptions into lower-case tokens, and flag the stop words."""
    stop_words = read_input(spark, data_dir, STOP_WORDS).selectExpr("word").distinct()
    tokens = read_film_tokens(spark, data_dir)
    return tokens.join(stop_words, F.expr("token = word"), "left").selectExpr(
        *tokens.columns, "word IS NOT NULL AS is_stop"
    )


def tokenize_word_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all catalogue text at Unicode word boundaries, and classify each token.

    Unlike :func:`tokenize_text`, this keeps ``1,000`` and words with combining accents intact,
    preserves emoji, and splits ideographs and hiragana into single characters.
    """
    tokens = tokenize(
        repartition_if_small(read_catalogue_texts(spark, data_dir)), unicode_words
    )
    return tokens.withColumn("kind", classify_word(F.col("token")))


def _read_tokens_without_stop_words(
    spark: SparkSession, data_dir: str, lang: str
) -> DataFrame:
    tokens = read_film_tokens(spark, data_dir)
    return drop_stop_words(tokens, read_input(spark, data_dir, STOP_WORDS), lang)


def drop_english_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return film tokens without English stop words; dropped words leave gaps in ``pos``."""
    return _read_tokens_without_stop_words(spark, data_dir, "en")


def drop_russian_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return film tokens without Russian stop words; dropped words leave gaps in ``pos``."""
    return _read_tokens_without_stop_words(spark, data_dir, "ru")


def strip_possessives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the possessive tokens in film text, each with its ``base`` form."""
    tokens = read_film_tokens(spark, data_dir)
    return tokens.withColumn("base", strip_possessive("token")).filter("base <> token")


def analyze_ru_en(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full English and Russian analyzer on films, keeping positions for phrase queries."""
    return read_film_terms(spark, data_dir).selectExpr("id", "field", "pos", "term")
