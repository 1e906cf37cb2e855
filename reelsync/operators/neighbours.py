"""Exact nearest neighbours by cosine similarity.

Vectors are hashed into buckets, and each bucket pair is compared with one matrix multiplication.
This bounds memory per task, although total work is quadratic in the number of vectors.
Random-hyperplane LSH would not reduce that work: a term's nearest neighbours are usually too
distant to share its hash.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.operators.groups import top_n_per_key
from reelsync.session import compute_num_tasks

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKET_SIZE = 2048
# Approximate number of bucket pairs per task when sorting vectors and, later, matches.
PAIRS_PER_TASK = 16


def _normalize_vectors(bucket_pdf: pd.DataFrame, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(bucket_pdf), dimensions))
    row_indices = np.repeat(np.arange(len(bucket_pdf)), bucket_pdf["slots"].map(len))
    matrix[row_indices, np.concatenate(list(bucket_pdf["slots"]))] = np.concatenate(
        list(bucket_pdf["weights"])
    )
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _select_top_k(
    similarities: np.ndarray, ids: pd.Series, candidate_ids: pd.Series, k: int
) -> pd.DataFrame:
    """Select each row's top ``k`` scores. ``candidate_ids`` labels columns and must be ascending."""
    # The offset is below the rounding precision, so it only breaks ties, favouring the lower id.
    sort_keys = np.subtract(
        np.linspace(0, 1e-7, len(candidate_ids)), similarities, order="C"
    )
    top_indices = np.argpartition(sort_keys, max(k - 1, 0), axis=1)[:, :k]
    return pd.DataFrame(
        {
            "id": np.repeat(ids.to_numpy(), k),
            "neighbour": candidate_ids.to_numpy()[top_indices.ravel()],
            "similarity": np.take_along_axis(similarities, top_indices, axis=1).ravel(),
        }
    )


def _find_bucket_pair_neighbours(
    key: tuple, pair_pdf: pd.DataFrame, dimensions: int, limit: int
) -> pd.DataFrame:
    """Find each vector's nearest neighbours in the other bucket of the pair given by ``key``."""
    left, right = (
        pair_pdf[pair_pdf["bucket"] == bucket].sort_values("id") for bucket in key
    )
    if left.empty or right.empty:
        return pd.DataFrame()
    similarities = (
        _normalize_vectors(left, dimensions) @ _normalize_vectors(right, dimensions).T
    )
    similarities.round(6, out=similarities)
    if key[0] == key[1]:
        np.fill_diagonal(similarities, -np.inf)
        return _select_top_k(
            similarities, left["id"], left["id"], min(limit, len(left) - 1)
        )
    left_matches = _select_top_k(
        similarities, left["id"], right["id"], min(limit, len(right))
    )
    right_matches = _select_top_k(
        similarities.T, right["id"], left["id"], min(limit, len(left))
    )
    return pd.concat([left_matches, right_matches], ignore_index=True)


def nearest_neighbours(
    vectors: DataFrame, dimensions: int, limit: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return ``(id, neighbour, similarity, rank)`` for sparse ``vectors`` ``(id, slots, weights)``.

    Cosine similarities are rounded to six decimals, and ties go to the lower id. ``bucket_size`` is
    the mean vector count per bucket; it trades memory for shuffle volume without affecting results.
    """

    def compare_buckets(key: tuple, pair_pdf: pd.DataFrame) -> pd.DataFrame:
        return _find_bucket_pair_neighbours(key, pair_pdf, dimensions, limit)

    num_buckets = max(math.ceil(vectors.count() / bucket_size), 1)
    num_tasks = compute_num_tasks(
        vectors.sparkSession, math.comb(num_buckets + 1, 2), PAIRS_PER_TASK
    )
    matches = (
        vectors.selectExpr(
            "id", "slots", "weights", f"pmod(hash(id), {num_buckets}) AS bucket"
        )
        .withColumn("other", F.expr(f"explode(sequence(0, {num_buckets - 1}))"))
        .withColumns(
            {"low": F.least("bucket", "other"), "high": F.greatest("bucket", "other")}
        )
        .drop("other")
        .repartition(num_tasks, "low", "high")
        .groupBy("low", "high")
        .applyInPandas(
            compare_buckets, "id string, neighbour string, similarity double"
        )
        .repartition(num_tasks, "id")
    )
    return top_n_per_key(matches, ["id"], [F.desc("similarity"), "neighbour"], limit)
