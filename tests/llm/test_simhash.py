"""Test SimHash fingerprints, bit-sliced comparison and grouping against brute force."""

import numpy as np
import pytest

from reelsync.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text, words


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_comparison_finds_pairs_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    bit_flips = np.uint64(1) << rng.choice(
        [0, 1, 7, 31, 32, 50, 62, 63], (6, 300)
    ).astype(np.uint64)
    centres = rng.integers(0, 2**64, 3, np.uint64)
    fingerprints = rng.choice(centres, 300) ^ np.bitwise_or.reduce(bit_flips)
    ends = np.repeat([1, 64, 65, 230, 300], [1, 63, 1, 165, 70])
    actual = [
        pair
        for batch in find_close_pairs(fingerprints, ends, radius)
        for pair in zip(*batch)
    ]
    candidate_pairs = [(i, j) for i in range(300) for j in range(i + 1, ends[i])]
    assert actual
    assert sorted(actual) == [
        (i, j)
        for i, j in candidate_pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def _make_near_duplicates():
    tokens = words(0, 500)
    texts = [
        " ".join([*tokens[:pos], "edit", *tokens[pos + 1 :]])
        for pos in range(0, 500, 4)
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "ÉÉ x",
        "éé x",
        "a\x0bb\x1cc\xa0d",
        generate_text(1, 40_000),
    ]
    return list(
        enumerate(
            [*texts, *edge_cases, *(generate_text(seed, 30) for seed in range(2, 20))],
            -5,
        )
    )


@pytest.mark.parametrize("bucket_size", [4096, 12])
def test_groups_match_brute_force_regardless_of_bucket_size(spark, bucket_size):
    rows = _make_near_duplicates()
    docs_df = documents(spark, rows + rows[:2])
    actual = group_near_duplicates(docs_df, bucket_size=bucket_size).collect()
    expected = brute_force.find_near_duplicate_groups(rows)
    assert len(actual) == len(rows) + 2
    assert {row[0]: (row[1] % 2**64, row[2]) for row in actual} == expected
    assert (
        len(set(expected.values()))
        > len({group for _, group in expected.values()}) + 20
    )


def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_text(1, 50)
    docs_df = documents(
        spark,
        [
            (3, text),
            (2, text.replace("a", "A")),
            (9, "other"),
            (7, None),
            (8, ""),
            (None, "x"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert {row.doc_id for row in deduplicated_df.collect()} == {2, 7, 9, None}


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0
