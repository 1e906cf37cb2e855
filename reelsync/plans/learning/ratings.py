"""Predict a film's rating from its type, genres and people.

Each feature (``trait``) is target-encoded: its effect is its films' average deviation from the mean
rating, shrunk towards zero for rare features. A ridge regression then weights each feature kind.
The model is a table of feature effects, so it scales with the catalogue and is applied by a join.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.ids import pack_id, unpack_id
from reelsync.model import ROLES
from reelsync.operators.documents import Catalogue
from reelsync.operators.groups import skew_join
from reelsync.operators.sieve import Sieve
from reelsync.plans.learning.holdout import HOLDOUT_CONDITION
from reelsync.session import create_literal_df
from reelsync.sources.catalogue import read_catalogue
from reelsync.sources.scratch import materialize, resolve_output_folder
from reelsync.sources.table import publish

# Pseudo-count of films at the mean rating, added to each feature to shrink its effect.
SHRINKAGE = 2
_RIDGE_PENALTY = 0.001
_FEATURE_KINDS = ("type", "genre", *ROLES, "person")
_KIND_BITMASKS = {kind: 1 << bit for bit, kind in enumerate(("base", *_FEATURE_KINDS))}
_MODEL_SCHEMA = "kind string, trait string, effect double"


def _has_kind_sql(kind: str) -> str:
    return f"(kinds & {_KIND_BITMASKS[kind]}) > 0"


def extract_film_features(catalogue: Catalogue) -> DataFrame:
    """Return film features as ``(id, trait, kinds)``, possibly with duplicates.

    Every film has a ``base`` feature, the intercept. ``kinds`` is a bitmask of feature kinds, so a
    credit needs only one row to count as both a person feature and a role-specific feature.
    """
    base_and_type = catalogue["film_work"].selectExpr(
        "id",
        f"stack(2, '', {_KIND_BITMASKS['base']}, type, {_KIND_BITMASKS['type']}) AS (trait, kinds)",
    )
    genres = catalogue["genre_film_work"].select(
        "film_work_id", "genre_id", F.lit(_KIND_BITMASKS["genre"])
    )
    role_cases = " ".join(
        f"WHEN '{role}' THEN {_KIND_BITMASKS[role]}" for role in ROLES
    )
    people = catalogue["person_film_work"].selectExpr(
        "film_work_id",
        "person_id",
        f"{_KIND_BITMASKS['person']} + CASE role {role_cases} ELSE 0 END",
    )
    return base_and_type.union(genres).union(people).dropna()


def _pack_id_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {column: pack_id(column) for column in ("id", "trait") if column in df.columns}
    )


def _deduplicate_features(features: DataFrame) -> DataFrame:
    key_columns = [column for column in features.columns if column != "kinds"]
    return features.groupBy(*key_columns).agg(F.expr("bit_or(kinds) AS kinds"))


def train_rating_model(features: DataFrame, ratings: DataFrame) -> DataFrame:
    """Train on ``ratings`` and return ``(kind, trait, effect)``; empty if there are no ratings."""
    spark = features.sparkSession
    (mean_rating,) = ratings.selectExpr("avg(rating)").first()
    if mean_rating is None:
        return create_literal_df(spark, [], _MODEL_SCHEMA)
    residuals = (
        _pack_id_columns(ratings)
        .groupBy("id", F.expr(f"rating - {mean_rating}D AS excess"))
        .count()
    )
    predictors = _pack_id_columns(features.filter(f"kinds <> {_KIND_BITMASKS['base']}"))
    training_features = materialize(
        _deduplicate_features(skew_join(predictors, materialize(residuals), "id"))
    )
    feature_totals = materialize(
        training_features.groupBy("trait").agg(
            *(
                F.expr(
                    f"sum({value}) FILTER (WHERE {_has_kind_sql(kind)}) AS {name}_{kind}"
                )
                for name, value in (("total", "excess * count"), ("n", "count"))
                for kind in _FEATURE_KINDS
            )
        )
    )
    # Leave-one-out encoding avoids target leakage: a new film's rating won't be in its effects.
    leave_one_out_sql = ", ".join(
        f"nvl(avg((total_{kind} - excess) / (n_{kind} - 1 + {SHRINKAGE}))"
        f" FILTER (WHERE {_has_kind_sql(kind)}), 0)"
        for kind in _FEATURE_KINDS
    )
    examples = materialize(
        skew_join(training_features, feature_totals, "trait")
        .groupBy("id", "excess")
        .agg(F.expr(f"array({leave_one_out_sql}) AS effects"))
    )
    regression = LinearRegression(
        labelCol="excess", regParam=_RIDGE_PENALTY, standardization=False
    )
    regression_model = regression.fit(
        examples.withColumn("features", array_to_vector("effects"))
    )
    effects_sql = ", ".join(
        f"'{kind}', {weight}D * total_{kind} / (n_{kind} + {SHRINKAGE})"
        for kind, weight in zip(_FEATURE_KINDS, regression_model.coefficients)
    )
    intercept = create_literal_df(
        spark, [("base", "", mean_rating + regression_model.intercept)], _MODEL_SCHEMA
    )
    return intercept.union(
        feature_totals.selectExpr(
            "trait", f"stack({len(_FEATURE_KINDS)}, {effects_sql}) AS (kind, effect)"
        )
        .filter("effect IS NOT NULL")
        .select("kind", unpack_id(F.col("trait")), "effect")
    )


def predict_ratings(model: DataFrame, features: DataFrame) -> DataFrame:
    """Return ``(id, predicted_rating)``, clipped to [0, 10]. Unseen features have zero effect."""
    effect_columns = (
        F.expr(f"max(effect) FILTER (WHERE kind = '{k}') AS effect_{k}")
        for k in _KIND_BITMASKS
    )
    effects = _pack_id_columns(model).groupBy("trait").agg(*effect_columns)
    prediction_sql = " + ".join(
        f"nvl(avg(nvl(effect_{kind}, 0)) FILTER (WHERE {_has_kind_sql(kind)}), 0)"
        for kind in _KIND_BITMASKS
    )
    is_known_sql = " OR ".join(
        f"({_has_kind_sql(kind)} AND effect_{kind} IS NOT NULL)"
        for kind in _KIND_BITMASKS
    )
    return (
        skew_join(
            _deduplicate_features(_pack_id_columns(features)), effects, "trait", "left"
        )
        .groupBy("id")
        .agg(
            F.expr(f"{prediction_sql} AS estimate"),
            F.expr(f"bool_or({is_known_sql}) AS known"),
        )
        .filter("known")
        .withColumn("id", unpack_id(F.col("id")))
        .selectExpr(
            "id", "round(least(greatest(estimate, 0), 10), 4) AS predicted_rating"
        )
    )


def predict_film_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a rating for each unrated or held-out film. A stored rating of zero means unrated.

    Writes ``rating_model``, the input to :func:`predict_ratings`, and ``rating_model_report``,
    which compares holdout RMSE with a baseline that always predicts the mean.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    catalogue = read_catalogue(spark, data_dir)
    split_sql = f"if(rating > 0 AND rating <= 10, if({HOLDOUT_CONDITION}, 'test', NULL), 'unrated') AS split"
    films = catalogue["film_work"].selectExpr("id", split_sql, "rating")
    training_films = films.filter("split IS NULL")
    scoring_films = films.filter("split IS NOT NULL")
    features = extract_film_features(catalogue)
    model = publish(
        train_rating_model(features, training_films), output_folder, "rating_model"
    )
    scoring_features = skew_join(
        Sieve(scoring_films).candidates(features), scoring_films, "id", "left_semi"
    )
    predictions = materialize(
        scoring_films.join(predict_ratings(model, scoring_features), "id", "left")
    )
    report = (
        predictions.filter("split = 'test'")
        .withColumn("mean", training_films.selectExpr("avg(rating)").scalar())
        .selectExpr(
            "count(*) AS n_test",
            "sqrt(avg(pow(predicted_rating - rating, 2))) AS rmse",
            "sqrt(avg(pow(mean - rating, 2))) AS baseline_rmse",
        )
    )
    publish(report, output_folder, "rating_model_report")
    return predictions.drop("rating")
