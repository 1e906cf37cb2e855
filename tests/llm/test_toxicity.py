"""Test the toxicity model's gradients and its detection of synthetic insults in held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelsync.llm import recurrent
from reelsync.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)
from reelsync.session import create_literal_df
from tests.llm.corpora import documents, generate_text, with_conflicting_columns, words

# Synthetic words used in place of real insults.
INSULTS = ["quorch", "wyxling", "jhuck"]


def _text(seed, insult=None):
    rng = random.Random(seed)
    tokens = words(seed, rng.randint(3, 120))
    if insult:
        tokens.insert(rng.randint(0, len(tokens)), insult)
    return " ".join(tokens)


def _create_labels_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, _text(n, None if n % 5 else INSULTS[n % 3] + words(n, 1)[0][: n % 4]))
        for n in range(500)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (1, None),
        (5, 0),
        (999, 1),
        (None, 1),
        (600, 0),
    ]
    return fit_toxicity(
        documents(spark, [*rows, rows[0], (600, None)]),
        _create_labels_df(spark, labels),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    cache = recurrent.ForwardCache()
    baseline = recurrent.forward(weights, inputs, cache) @ d_logits
    gradients, d_inputs = recurrent.backward(weights, inputs, cache, d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            numerical_gradient = (
                recurrent.forward(weights, inputs) @ d_logits - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_classifies_held_out_texts_and_unseen_spellings(model):
    toxic_texts = [
        _text(n, INSULTS[n % 3].upper() + "ish" * (n % 2)) for n in range(1000, 1200)
    ]
    assert (model.scores(pa.array(toxic_texts)) >= THRESHOLD).mean() >= 0.97
    assert (
        model.scores(pa.array(map(_text, range(2000, 2400)))) >= THRESHOLD
    ).mean() <= 0.01


def test_detects_insult_at_every_position(model):
    tokens = words(7, 61)
    texts = [" ".join([*tokens[:pos], "quorch!", *tokens[pos:]]) for pos in range(62)]
    assert model.scores(pa.array(texts)).min() >= THRESHOLD


def test_edge_case_rows_get_valid_scores(spark, model):
    long_text = " ".join([generate_text(3, 100)] * 5000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, f"{long_text} jhuck"),
        (None, "ba"),
        (None, "ba"),
    ]
    docs_df = documents(spark, rows)
    scored_rows = [
        (row.doc_id, row.score) for row in with_toxicity(docs_df, model).collect()
    ]
    scores = dict(scored_rows)
    assert len(scored_rows) == 7
    assert scores[1] == scores[2] == scores[3] == 0
    assert 0 <= scores[4] < THRESHOLD <= scores[5] <= 1
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [(row.doc_id, row.score) for row in filtered_df.collect()] == [
        (doc_id, "extra") for doc_id, _ in rows if doc_id != 5
    ]


def test_model_trained_on_empty_input_rejects_nothing(spark):
    model = fit_toxicity(
        documents(spark, []), _create_labels_df(spark, []), TrainingConfig(passes=1)
    )
    assert model.scores(pa.array(["quorch", None])).tolist() == [0.5, 0]
    assert with_toxicity(documents(spark, []), model).count() == 0
