"""Toxicity scoring with a bidirectional recurrent network over sliding windows of text.

Each word is represented by a hashed word embedding concatenated with its max-pooled character
n-gram embeddings, so the model generalises to unseen spellings. A text's score is the maximum over
its windows. Labels apply to whole texts, so training selects the window that best explains each
label (multiple-instance learning).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.llm import recurrent
from reelsync.llm.arrays import (
    slice_by_size,
    sliding_uint64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    splitmix64,
)
from reelsync.llm.batches import with_arrow_columns, flatten_bytes, to_utf8_bytes
from reelsync.llm.words import TokenizedTexts, split_words
from reelsync.operators.groups import union_all

THRESHOLD = 0.7

_WINDOW_WORDS, _STRIDE = 16, 12
_MIN_TEXTS = 3
_EMBEDDING_SIZE, _HIDDEN_SIZE = 4, 8
_WINDOW_BATCH_SIZE = 1024
_PADDING = -1
# Squared z-score for the Wilson lower bound.
_WILSON_Z = 4
_EVIDENCE_PASSES, _SUSPECTS_PER_TEXT = 2, 6


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and hyperparameters.

    At most ``examples_per_label`` texts per class are collected to the driver. Texts larger than
    ``example_bytes`` are skipped rather than truncated. These limits do not apply to scoring.
    """

    examples_per_label: int = 2000
    example_bytes: int = 16_384
    passes: int = 5
    steps_per_pass: int = 60
    batch_windows: int = 192
    rate: float = 0.02
    embedding_rate: float = 0.1
    seed: int = 0


class _Windows:
    """Overlapping windows over a batch of texts, with features for each distinct word.

    A word's features are its hash and one character n-gram ending at each byte. An n-gram spans
    eight bytes, clipped at the start of the word. ``slots`` holds the features' vocabulary indices.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts)
        encoded = words.strings().dictionary_encode()
        self.tokens = encoded.indices.to_numpy()
        self.token_offsets = words.offsets
        distinct = TokenizedTexts(
            *flatten_bytes(encoded.dictionary), np.array([0, len(encoded.dictionary)])
        )
        self.gram_offsets = distinct.bounds
        self.n_grams = np.diff(distinct.bounds)
        lookback = np.minimum(concat_ranges(0, self.n_grams), 7)
        ngrams = sliding_uint64(distinct.letters)[np.arange(len(lookback)) - lookback]
        self.features = distinct.hashes(), splitmix64(
            ngrams << (56 - 8 * lookback).view(np.uint64)
        )
        self.slots: list[np.ndarray] = []

        n_words = np.diff(words.offsets)
        last_starts = np.maximum(n_words - _WINDOW_WORDS, 0)
        n_windows = (n_words > 0) * (1 - (-last_starts // _STRIDE))
        self.texts = parent_indices(n_windows)
        local_starts = np.minimum(
            _STRIDE * concat_ranges(0, n_windows), last_starts[self.texts]
        )
        self.starts, self.ends = (
            words.offsets[self.texts] + local_starts,
            words.offsets[self.texts + 1],
        )

    def look_up(self, vocabularies: Sequence[pd.Index]) -> None:
        """Populate ``slots`` with vocabulary indices, using -1 for out-of-vocabulary features."""
        self.slots = [
            vocab.get_indexer(hashes)
            for vocab, hashes in zip(vocabularies, self.features)
        ]

    def words_in(self, window_ids: np.ndarray | slice) -> np.ndarray:
        """Return the word id at each ``(step, window)``, padding short texts."""
        positions = self.starts[window_ids] + np.arange(_WINDOW_WORDS)[:, None]
        tokens = self.tokens.take(positions, mode="clip")
        return np.where(positions < self.ends[window_ids], tokens, _PADDING)

    def grams_of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated vocabulary indices of the given words' character n-grams."""
        return self.slots[1][
            concat_ranges(self.gram_offsets[word_ids], self.n_grams[word_ids])
        ]

    def best_per_text(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window in each text that has words."""
        return np.lexsort((-scores, self.texts))[runs(self.texts)[0]]


@dataclass(frozen=True)
class ToxicityModel:
    """Word and n-gram vocabularies, their embedding tables, and the network weights.

    The last row of each table is shared by all out-of-vocabulary features.
    """

    vocabularies: Sequence[pd.Index]
    word_table: np.ndarray
    gram_table: np.ndarray
    weights: recurrent.Weights

    def embed(self, windows: _Windows, word_ids: np.ndarray) -> np.ndarray:
        """Return one embedding per word id, followed by a row of zeros for padding."""
        starts = lengths_to_offsets(windows.n_grams[word_ids])[:-1]
        ngram_vectors = self.gram_table.take(windows.grams_of(word_ids), axis=0)
        word_vectors = self.word_table.take(windows.slots[0][word_ids], axis=0)
        return np.pad(
            np.hstack((word_vectors, np.maximum.reduceat(ngram_vectors, starts))),
            ((0, 1), (0, 0)),
        )

    def logits(self, windows: _Windows) -> np.ndarray:
        """Compute the logit for each window."""
        embeddings = self.embed(windows, np.arange(len(windows.n_grams)))
        logits = np.empty(len(windows.starts), np.float32)
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            inputs = embeddings.take(windows.words_in(batch), axis=0).transpose(0, 2, 1)
            logits[batch] = recurrent.forward(self.weights, inputs)
        return logits

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window probability, or 0 if it has no words."""
        windows = _Windows(texts)
        scores = np.zeros(len(texts))
        windows.look_up(self.vocabularies)
        np.maximum.at(
            scores, windows.texts, recurrent.sigmoid(self.logits(windows).astype(float))
        )
        return scores


def _count_texts_per_slot(
    windows: _Windows, token_positions: np.ndarray
) -> list[np.ndarray]:
    """Compute word and n-gram document frequencies over the tokens at ``token_positions``."""
    doc_freqs = [np.zeros(slots.max(initial=-1) + 1) for slots in windows.slots]
    offsets = np.searchsorted(token_positions, windows.token_offsets)
    for batch in slice_by_size(np.diff(offsets), 1 << 17):
        word_ids = windows.tokens[
            token_positions[offsets[batch.start] : offsets[batch.stop]]
        ]
        text_keys = parent_indices(np.diff(offsets)[batch]) << 32
        ngram_keys = np.repeat(text_keys, windows.n_grams[word_ids]) | windows.grams_of(
            word_ids
        )
        for doc_freq, keys in zip(
            doc_freqs,
            map(np.sort, (text_keys | windows.slots[0][word_ids], ngram_keys)),
        ):
            doc_freq += np.bincount(
                keys[runs(keys)[0]] & 0xFFFFFFFF, minlength=len(doc_freq)
            )
    return doc_freqs


def _compute_wilson_scores(windows: _Windows, labels: np.ndarray) -> list[np.ndarray]:
    """Score each word and n-gram feature from 0 to 1 by its association with toxic texts.

    The score measures how far the Wilson lower bound on the toxic fraction of texts containing the
    feature exceeds the base rate (the fraction of all tokens that are in toxic texts). Later passes
    count only each toxic text's top-scoring tokens, to discount benign words that co-occur with them.
    """
    text_ids = parent_indices(np.diff(windows.token_offsets))
    candidates = toxic_positions = np.flatnonzero(labels[text_ids])
    base_rate = np.clip(len(toxic_positions) / max(len(text_ids), 1), 0.01, 0.9)
    clean_freqs = _count_texts_per_slot(windows, np.flatnonzero(~labels[text_ids]))

    def score_features(n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
        total = np.maximum(n_toxic + n_clean, 1)
        margin = np.sqrt(_WILSON_Z * n_toxic * n_clean / total + _WILSON_Z**2 / 4)
        lower_bound = (n_toxic + _WILSON_Z / 2 - margin) / (total + _WILSON_Z)
        return np.maximum((lower_bound - base_rate) / (1 - base_rate), 0)

    for _ in range(_EVIDENCE_PASSES):
        feature_scores = list(
            map(score_features, _count_texts_per_slot(windows, candidates), clean_freqs)
        )
        word_scores, ngram_scores = (
            scores[slots] for scores, slots in zip(feature_scores, windows.slots)
        )
        max_scores = np.maximum(
            word_scores, np.maximum.reduceat(ngram_scores, windows.gram_offsets[:-1])
        )
        ranked = toxic_positions[
            np.argsort(
                text_ids[toxic_positions] - max_scores[windows.tokens[toxic_positions]]
            )
        ]
        candidates = np.sort(
            ranked[concat_ranges(0, runs(text_ids[ranked])[1]) < _SUSPECTS_PER_TEXT]
        )
    return feature_scores


def _init_model(
    windows: _Windows, labels: np.ndarray, rng: np.random.Generator
) -> ToxicityModel:
    """Initialise a model from the Wilson scores of features in at least ``_MIN_TEXTS`` texts."""
    windows.slots, features = zip(*map(pd.factorize, windows.features))
    doc_freqs = _count_texts_per_slot(windows, np.arange(len(windows.tokens)))
    vocabularies, tables = [], []
    for hashes, doc_freq, scores in zip(
        features, doc_freqs, _compute_wilson_scores(windows, labels)
    ):
        vocabularies.append(pd.Index(hashes[doc_freq >= _MIN_TEXTS]))
        shape = (len(vocabularies[-1]) + 1, _EMBEDDING_SIZE)
        tables.append(0.01 * rng.standard_normal(shape, np.float32))
        tables[-1][:, 0] = np.append(scores[doc_freq >= _MIN_TEXTS], 0)
    windows.look_up(vocabularies)
    weights = recurrent.init_weights(2 * _EMBEDDING_SIZE, _HIDDEN_SIZE, rng)
    return ToxicityModel(vocabularies, *tables, weights)


def _train_step(
    model: ToxicityModel,
    optimiser: recurrent.Adam,
    windows: _Windows,
    window_ids: np.ndarray,
    targets: np.ndarray,
    embedding_rate: float,
) -> None:
    """Run one gradient descent step on the cross-entropy loss of a mini-batch of windows."""
    tokens = windows.words_in(window_ids)
    word_ids = np.unique(tokens[tokens != _PADDING])
    rows = np.where(tokens == _PADDING, _PADDING, np.searchsorted(word_ids, tokens))
    embeddings = model.embed(windows, word_ids)
    cache = recurrent.ForwardCache()
    inputs = np.ascontiguousarray(embeddings[rows].transpose(0, 2, 1))
    errors = (
        recurrent.sigmoid(recurrent.forward(model.weights, inputs, cache)) - targets
    )
    gradients, d_inputs = recurrent.backward(
        model.weights, inputs, cache, errors / len(window_ids)
    )
    optimiser.step(gradients)

    updates = np.zeros_like(embeddings)
    np.add.at(updates, rows, -embedding_rate * d_inputs.transpose(0, 2, 1))
    np.add.at(
        model.word_table, windows.slots[0][word_ids], updates[:-1, :_EMBEDDING_SIZE]
    )
    ngram_ids = windows.grams_of(word_ids)
    word_rows = parent_indices(windows.n_grams[word_ids])
    pool_mask = model.gram_table[ngram_ids] == embeddings[word_rows, _EMBEDDING_SIZE:]
    np.add.at(
        model.gram_table, ngram_ids, pool_mask * updates[word_rows, _EMBEDDING_SIZE:]
    )


def train(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to whole texts and their boolean toxicity labels.

    The first dimension of each embedding is initialised to the feature's Wilson score, which also
    selects the windows for the first pass. Later passes use each text's highest-scoring window: the
    likely positive in a toxic text, or the hardest negative in a clean one. Hard negatives
    accumulate across passes and are mixed with randomly sampled clean windows.
    """
    windows = _Windows(texts)
    rng = np.random.default_rng(config.seed)
    model = _init_model(windows, labels, rng)
    is_toxic = labels[windows.texts]
    if is_toxic.all() or not is_toxic.any():
        return model

    inputs = model.embed(windows, np.arange(len(windows.n_grams)))
    initial_scores = (
        inputs[:, ::_EMBEDDING_SIZE]
        .sum(axis=1)[windows.words_in(slice(None))]
        .max(axis=0)
    )
    optimiser = recurrent.Adam(model.weights, config.rate)
    hard_negatives = np.zeros(0, np.int64)
    sample_sizes = [config.batch_windows // divisor for divisor in (3, 2, 6)]
    for pass_index in range(config.passes):
        top_windows = windows.best_per_text(
            model.logits(windows) if pass_index else initial_scores
        )
        hard_negatives = np.append(hard_negatives, top_windows[~is_toxic[top_windows]])
        pools = (
            top_windows[is_toxic[top_windows]],
            hard_negatives,
            np.flatnonzero(~is_toxic),
        )
        optimiser.rate = config.rate * (1 - pass_index / config.passes)
        for _ in range(config.steps_per_pass):
            window_ids = np.concatenate(list(map(rng.choice, pools, sample_sizes)))
            targets = is_toxic[window_ids]
            _train_step(
                model, optimiser, windows, window_ids, targets, config.embedding_rate
            )
    return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded, deterministic sample of the documents in ``labels (doc_id, toxic)``.

    Null labels and labels without a matching document are ignored. Conflicting labels resolve to
    toxic, and examples are deduplicated by text. If either class has no words, training is skipped
    and the model returns 0.5 for every text that has words.
    """
    valid_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = union_all(
        valid_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(config.examples_per_label)
        for label in (False, True)
    )
    examples = (
        docs.select("doc_id", to_utf8_bytes("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .where(F.length("text") <= config.example_bytes)
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .toArrow()
        .sort_by("text")
    )
    is_toxic = np.array(examples["toxic"].to_pylist(), bool)
    return train(examples["text"].combine_chunks(), is_toxic, config)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` with the maximum toxicity probability over the windows of ``text``.

    Windows overlap and cover the whole text, regardless of length. Texts that are null, empty or
    have no words score 0. The score depends only on the text, so duplicate rows get the same score.
    """
    return with_arrow_columns(
        docs,
        ["text"],
        lambda texts: [model.scores(texts)],
        f"{output_col} double",
        2 << 20,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``."""
    temp_col = "_" * max(map(len, docs.columns)) + "score"
    return (
        with_toxicity(docs, model, temp_col)
        .where(F.col(temp_col) < threshold)
        .drop(temp_col)
    )
