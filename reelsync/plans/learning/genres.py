"""Predict a film's genre from its title and description.

The model is naive Bayes over a film's distinct terms, stored as a table of weights. Training is
one aggregation and scoring is one join, so neither the vocabulary nor the model has to fit on one
machine.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.model import STOP_WORDS
from reelsync.operators.analyzer import (
    estimate_analysis_partitions,
    analyze_by_id,
    get_film_texts,
)
from reelsync.operators.documents import get_document_genres
from reelsync.operators.groups import skew_join
from reelsync.operators.ordering import assign_surrogate_keys
from reelsync.plans.learning.holdout import HOLDOUT_CONDITION
from reelsync.sources.catalogue import read_catalogue
from reelsync.sources.inputs import read_input
from reelsync.sources.scratch import materialize, resolve_output_folder
from reelsync.sources.table import publish

# Pseudo-count, in films, that smooths each term's genre distribution towards the priors.
SMOOTHING = 10
# Sentinel term added to every film and mapped to the most frequent genre. No real term is empty.
_FALLBACK_TERM = "''"


def _to_fixed_point_sql(weight_sql: str) -> str:
    """Return SQL that converts a weight to integer millionths, making sums order-independent."""
    return f"bigint(1e6 * {weight_sql})"


def _extract_film_terms(films: DataFrame, stop_words: DataFrame) -> DataFrame:
    return (
        analyze_by_id(get_film_texts(films), stop_words)
        .selectExpr("id", "term")
        .distinct()
    )


def train_genre_model(films: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Train on films with a genre ``labels`` array; return ``(term, genre_id, weight, prior)``."""
    priors = materialize(
        films.selectExpr("explode(labels) AS genre_id")
        .groupBy("genre_id")
        .count()
        .select(
            "genre_id",
            (F.col("count") / films.selectExpr("count(*)").scalar()).alias("share"),
        )
    )
    log_prior_sql = f"{_to_fixed_point_sql('ln(share)')} AS prior"
    weights = (
        _extract_film_terms(films, stop_words)
        .join(films.selectExpr("id", "labels"), "id")
        .selectExpr("term", "explode(labels) AS genre_id")
        .groupBy("term", "genre_id")
        .count()
        .join(priors, "genre_id")
        .selectExpr(
            "term",
            "genre_id",
            f"{_to_fixed_point_sql(f'log1p(count / share / {SMOOTHING})')} AS weight",
            log_prior_sql,
        )
    )
    most_frequent_genre = priors.orderBy(F.desc("share"), "genre_id").limit(1)
    return weights.union(
        most_frequent_genre.selectExpr(_FALLBACK_TERM, "genre_id", "0L", log_prior_sql)
    )


def suggest_genres(
    model: DataFrame, films: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return each film's most likely genre as ``(id, genre_id)``. An empty model yields no rows.

    A term's weights are shuffled as one row and exploded only after repartitioning by film id.
    """
    priors = model.groupBy(F.expr("genre_id AS id")).agg(F.expr("max(prior) AS prior"))
    genres = materialize(
        priors.join(assign_surrogate_keys(priors), "id").toDF(
            "genre_id", "prior", "genre"
        )
    )
    term_weights = (
        model.join(genres.drop("prior"), "genre_id")
        .groupBy("term")
        .agg(F.expr("sort_array(collect_list(struct(genre, weight))) AS entries"))
        .selectExpr("term", "entries.genre AS genre", "entries.weight AS weight")
    )
    terms = _extract_film_terms(films, stop_words).union(
        films.selectExpr("id", _FALLBACK_TERM)
    )
    return (
        skew_join(terms, term_weights, "term")
        .repartition(estimate_analysis_partitions(get_film_texts(films)), "id")
        .selectExpr("id", "inline(arrays_zip(genre, weight))")
        .groupBy("id", "genre")
        .agg(F.expr("sum(weight) AS weight"))
        .join(genres, "genre")
        .groupBy("id")
        .agg(
            F.expr("min_by(genre_id, struct(-(prior + weight), genre_id)) AS genre_id")
        )
    )


def predict_film_genres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a genre for each unlabelled or held-out film.

    Writes ``genre_model``, the input to :func:`suggest_genres`, and ``genre_model_report``, which
    compares holdout accuracy with a baseline that always predicts the most frequent genre.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    catalogue = read_catalogue(spark, data_dir)
    stop_words = read_input(spark, data_dir, STOP_WORDS)
    labels = (
        get_document_genres(catalogue)
        .groupBy(F.expr("film_work_id AS id"))
        .agg(F.expr("collect_set(genre_id) AS labels"))
    )
    split_sql = f"CASE WHEN labels IS NULL THEN 'unlabelled' WHEN {HOLDOUT_CONDITION} THEN 'test' END AS split"
    films = materialize(
        catalogue["film_work"]
        .join(labels, "id", "left")
        .selectExpr("id", "title", "description", "labels", split_sql)
    )
    training_films = films.filter("split IS NULL")
    scoring_films = films.filter("split IS NOT NULL")
    model = publish(
        train_genre_model(training_films, stop_words), output_folder, "genre_model"
    )
    predictions = materialize(
        scoring_films.selectExpr("id", "split", "labels").join(
            suggest_genres(model, scoring_films, stop_words), "id", "left"
        )
    )
    most_frequent_genre = (
        model.filter(f"term = {_FALLBACK_TERM}").selectExpr("max(genre_id)").scalar()
    )
    report = (
        predictions.filter("split = 'test'")
        .withColumn("commonest", most_frequent_genre)
        .selectExpr(
            "count(*) AS n_test",
            "avg(int(array_contains(labels, genre_id))) AS accuracy",
            "avg(int(array_contains(labels, commonest))) AS baseline_accuracy",
        )
    )
    publish(report, output_folder, "genre_model_report")
    return predictions.drop("labels")
