"""Tests for the ML jobs: holdout accuracy, data leakage and recovery of synthetic patterns."""

from collections import Counter, defaultdict
from math import dist, sqrt
from random import Random
from statistics import mean

import pytest

from reelsync.model import STOP_WORDS
from reelsync.plans import learning
from reelsync.plans.learning.genres import suggest_genres
from reelsync.plans.learning.ratings import predict_ratings, extract_film_features
from reelsync.sources.catalogue import read_catalogue
from reelsync.sources.inputs import read_input
from tests.support import INPUT_TABLES, assert_same_rows, read_rows, write_dataset


def _is_held_out(film_id):
    return film_id is not None and film_id[-1] in "012"


def _read_input_tables(data_dir):
    return {spec.name: read_rows(data_dir, spec.name) for spec in INPUT_TABLES}


def test_genre_model_beats_baseline_without_leakage(
    spark, sample_dir, tmp_path, out_dir, written
):
    tables = _read_input_tables(sample_dir)
    labels = {film["id"]: set() for film in tables["film_work"]}
    for link in tables["genre_film_work"]:
        if link["film_work_id"] and link["genre_id"]:
            labels[link["film_work_id"]].add(link["genre_id"])
    test_ids = [film for film in labels if labels[film] and _is_held_out(film)]
    train_counts = Counter(
        genre for film in labels if not _is_held_out(film) for genre in labels[film]
    )

    result = learning.predict_film_genres(spark, sample_dir, out_dir)

    predictions = {row.id: row for row in result.collect()}
    splits = {film: "unlabelled" for film in labels if not labels[film]}
    assert {
        film: row.split for film, row in predictions.items()
    } == splits | dict.fromkeys(test_ids, "test")
    assert {row.genre_id for row in predictions.values()} <= set(train_counts)
    accuracy = mean(predictions[film].genre_id in labels[film] for film in test_ids)
    baseline = mean(
        max(train_counts, key=train_counts.get) in labels[film] for film in test_ids
    )
    assert accuracy > baseline + 0.2
    assert written("genre_model_report").first() == pytest.approx(
        (len(test_ids), accuracy, baseline)
    )

    films = read_catalogue(spark, sample_dir)["film_work"].join(
        result, "id", "left_semi"
    )
    rescored = suggest_genres(
        written("genre_model"), films, read_input(spark, sample_dir, STOP_WORDS)
    )
    assert_same_rows(rescored, result.drop("split"))

    for link in tables["genre_film_work"]:
        if link["genre_id"] and _is_held_out(link["film_work_id"]):
            link["genre_id"] = tables["genre"][-1]["id"]
    altered_dir = write_dataset(tmp_path, **tables)
    assert_same_rows(learning.predict_film_genres(spark, altered_dir), result)


def test_rating_model_beats_baseline_without_leakage(
    spark, sample_dir, tmp_path, out_dir, written
):
    tables = _read_input_tables(sample_dir)
    ratings = {
        film["id"]: film["rating"] for film in tables["film_work"] if film["rating"]
    }
    test_ratings = {
        film: rating for film, rating in ratings.items() if _is_held_out(film)
    }
    training_mean = mean(ratings[film] for film in ratings.keys() - test_ratings.keys())

    result = learning.predict_film_ratings(spark, sample_dir, out_dir)

    predictions = dict(result.drop("split").collect())
    assert len(predictions) == len(tables["film_work"]) - len(ratings) + len(
        test_ratings
    )
    assert all(0 <= rating <= 10 for rating in predictions.values())
    rmse, baseline = (
        dist(y_pred, test_ratings.values()) / sqrt(len(test_ratings))
        for y_pred in (
            [predictions[film] for film in test_ratings],
            [training_mean] * len(test_ratings),
        )
    )
    assert rmse < 0.85 * baseline
    assert written("rating_model_report").first() == pytest.approx(
        (len(test_ratings), rmse, baseline)
    )

    features = extract_film_features(read_catalogue(spark, sample_dir)).join(
        result, "id", "left_semi"
    )
    assert_same_rows(
        predict_ratings(written("rating_model"), features), result.drop("split")
    )

    for film in tables["film_work"]:
        if film["id"] in test_ratings:
            film["rating"] = 1.0
    altered_dir = write_dataset(tmp_path, **tables)
    assert_same_rows(learning.predict_film_ratings(spark, altered_dir), result)


@pytest.mark.parametrize(
    ("other_film", "genre", "rating"),
    [("f1", None, None), ("f9", "g", 7.0)],
    ids=["none", "one"],
)
def test_models_handle_zero_or_one_training_film(
    spark, tmp_path, other_film, genre, rating
):
    data_dir = write_dataset(
        tmp_path,
        film_work=[
            {"id": "f0", "title": "", "type": "new", "rating": float("nan")},
            {"id": other_film, "title": "Island", "type": "movie", "rating": 7.0},
        ],
        genre=[{"id": "g", "name": "Drama"}],
        genre_film_work=[{"id": "l", "film_work_id": other_film, "genre_id": "g"}],
    )
    assert ("f0", "unlabelled", genre) in learning.predict_film_genres(
        spark, data_dir
    ).collect()
    assert ("f0", "unrated", rating) in learning.predict_film_ratings(
        spark, data_dir
    ).collect()


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    rng = Random(1)
    vocabularies = {
        name: [f"{name}{n}" for n in range(12)] for name in ("sea", "war", "лес")
    }
    films = [
        {
            "id": f"{name} {n}",
            "description": "Film about " + " ".join(rng.sample(words, 6)),
        }
        for name, words in vocabularies.items()
        for n in range(40)
    ]
    data_dir = write_dataset(tmp_path, film_work=[*films, {"id": "silent 0"}])
    rows = learning.description_topics(spark, data_dir, n_topics=3).collect()

    topics_by_label = defaultdict(set)
    for row in rows:
        topics_by_label[row.id.split()[0]].add(row.topic)
        assert set(row.keywords or []) <= set(vocabularies.get(row.id.split()[0], []))
    assert len(rows) == len(films) + 1 and topics_by_label.pop("silent") == {None}
    assert sorted(map(list, topics_by_label.values())) == [[0], [1], [2]]


def test_topic_model_defaults_handle_imbalanced_topics(spark, tmp_path):
    rng = Random(1)
    sizes = {"sea": 2000, "war": 900, "лес": 100}
    films = [
        {
            "id": f"{name} {n}",
            "description": " ".join(f"{name}{w}" for w in rng.sample(range(12), 6)),
        }
        for name, size in sizes.items()
        for n in range(size)
    ]
    data_dir = write_dataset(
        tmp_path, film_work=[*films, {"id": "lone", "description": "unique"}]
    )
    topics = dict(
        learning.description_topics(spark, data_dir).select("id", "topic").collect()
    )
    assert len(topics) == 3001 and None not in topics.values()
    topic_label_pairs = {(topics[film["id"]], film["id"].split()[0]) for film in films}
    assert len(topic_label_pairs) == len(dict(topic_label_pairs))


def test_finds_rare_synonym_pair_in_noisy_corpus(spark, tmp_path):
    rng = Random(3)
    texts = [
        " ".join(f"w{rng.randrange(3000)}" for _ in range(30)) for _ in range(2000)
    ]
    texts += [
        f"plush velvet {synonym} cushion parlour" for synonym in ("sofa", "couch")
    ] * 2
    films = [{"id": str(n), "description": text} for n, text in enumerate(texts)]
    related = learning.learn_related_terms(
        spark, write_dataset(tmp_path, film_work=films)
    )
    nearest = dict(related.filter("rank = 1").select("term", "related_term").collect())
    assert (nearest["sofa"], nearest["couch"], len(nearest)) == ("couch", "sofa", 3006)


def test_interchangeable_words_are_related(spark, tmp_path):
    rng = Random(2)
    templates = [("old", "ship", "sail", "north"), ("sad", "poet", "write", "verse")]
    films = [
        {
            "id": str(n),
            "description": " ".join(f"{w}{rng.randrange(3)}" for w in templates[n % 2]),
        }
        for n in range(400)
    ]
    data_dir = write_dataset(tmp_path, film_work=films)
    rows = learning.learn_related_terms(spark, data_dir, limit=2).collect()
    assert len(rows) == 2 * 4 * 3 * 2
    assert all(row.term[:-1] == row.related_term[:-1] for row in rows)


@pytest.mark.parametrize(
    "job", [learning.description_topics, learning.learn_related_terms]
)
def test_text_models_handle_small_and_empty_corpora(spark, awkward_dir, empty_dir, job):
    assert job(spark, awkward_dir).count() > 0
    assert job(spark, empty_dir).count() == 0
