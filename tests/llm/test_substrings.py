"""Test suffix arrays, anchors and repeated substring removal against brute force."""

import os.path
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsync.llm.anchors import split_runs_by_anchor
from reelsync.llm.arrays import lengths_to_offsets, concat_ranges
from reelsync.llm.substrings import ShardingConfig, remove_repeated_substrings
from reelsync.llm.suffix_arrays import compute_lcp_array, build_suffix_array
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text

_SHORT_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes)
REPETITIVE_BYTES = st.builds(
    lambda pattern, repeats, suffix: pattern * repeats + suffix,
    _SHORT_BYTES,
    st.integers(0, 9),
    _SHORT_BYTES,
)
TINY_SHARDING = ShardingConfig(
    bundle_bytes=3000,
    bucket_bytes=9000,
    group_bytes=8000,
    shard_bytes=400,
    hot_documents=9,
)


@settings(deadline=None, max_examples=200)
@given(REPETITIVE_BYTES | st.binary(), st.sampled_from([1, 8, 50, 1000]))
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [text[start:] for start in suffix_array]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert compute_lcp_array(data, suffix_array, limit).tolist() == [
        min(n, limit) for n in lcp_lengths
    ]


@settings(deadline=None)
@given(
    st.lists(REPETITIVE_BYTES, max_size=4),
    st.sampled_from([1, 9, 21, 50]),
    st.sampled_from([7, 999]),
)
def test_identical_substrings_share_one_anchor(texts, length, max_run_length):
    joined = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    starts, counts, anchors = split_runs_by_anchor(
        np.frombuffer(joined, np.uint8), offsets, length, max_run_length
    )
    positions = concat_ranges(starts, counts).tolist()
    assert positions == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - length + 1)
    ]
    substrings = [joined[pos : pos + length] for pos in positions]
    assert len(set(zip(substrings, np.repeat(anchors, counts)))) == len(set(substrings))


def _make_overlapping_documents():
    rng = random.Random(1)
    source = generate_text(0, 400)
    texts = [
        "".join(
            generate_text(rng.random(), rng.randrange(6))
            + source[pos : pos + rng.choice([30, 49, 50, 120])]
            for pos in rng.choices([0, 0, *range(0, 2000, 37)], k=5)
        )
        for _ in range(80)
    ]
    boundary_texts = [
        "x" * 10 + "0123456789" * 3,
        "abcdefghij" * 3 + "y",
        "0123456789" * 3 + "abcdefghij" * 3,
    ]
    texts += [
        None,
        "",
        texts[0],
        "a" * 49,
        "a" * 50,
        "a" * 900,
        "\0" * 60,
        "\0" * 51,
        *boundary_texts,
    ]
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts)) + [
        (700, generate_text(5, 20) * 3)
    ]


def _collect_results(df):
    return sorted(
        (row[0], row[1], list(map(tuple, row[2])), bytes(row[3]))
        for row in df.collect()
    )


@pytest.mark.parametrize(
    ("length", "sharding"),
    [(50, ShardingConfig()), (50, TINY_SHARDING), (7, TINY_SHARDING)],
)
def test_removal_matches_brute_force_regardless_of_sharding(spark, length, sharding):
    rows = _make_overlapping_documents()
    rows += [rows[3], (rows[4][0], rows[5][1])]
    actual = _collect_results(
        remove_repeated_substrings(documents(spark, rows), length, sharding)
    )
    assert actual == sorted(brute_force.without_repeated_substrings(rows, length))
    assert sum(len(spans) for _, _, spans, _ in actual) > 80


def test_repeats_longer_than_a_shard_are_fully_removed(spark):
    long_text = generate_text(1, 200_000)
    rows = [(2, f"<{long_text}>"), (1, long_text), (None, "z" * 300_000), (3, "z" * 60)]
    actual = remove_repeated_substrings(documents(spark, rows)).collect()
    assert {row.doc_id: bytes(row.kept) for row in actual} == {
        1: long_text.encode(),
        2: b"<>",
        3: b"z" * 60,
        None: b"",
    }


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0
    assert _collect_results(
        remove_repeated_substrings(documents(spark, [(1, None)]))
    ) == [(1, 0, [], b"")]
