"""Test benchmark matching against a brute-force comparison of every item with every window."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsync.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    find_benchmark_matches,
    drop_contaminated,
)
from reelsync.llm.words import split_words
from reelsync.session import create_literal_df
from tests.llm.corpora import documents, generate_text, with_conflicting_columns, words


def _create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "item_id bigint, text string")
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbÉé1語 \n.,_“”—\xa0。")))
def test_words_are_tokenized_and_hashed_by_content(texts):
    actual = split_words(pa.array(texts, pa.string()))
    tokenized = [re.findall(r"[^\W_]+", (text or "").lower()) for text in texts]
    expected = [word.encode() for tokens in tokenized for word in tokens]
    assert actual.strings().to_pylist() == expected
    assert np.diff(actual.offsets).tolist() == list(map(len, tokenized))
    assert (
        len(set(expected))
        == len(set(actual.hashes()))
        == len(set(zip(expected, actual.hashes())))
    )


@pytest.mark.parametrize("radius", [0, 1, 4, 11, MatchConfig().radius])
def test_hamming_index_returns_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 40, np.uint64)
    sizes = rng.integers(5, 7, 40)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 20]) for n in range(900)
    ]
    queries = rng.choice(fingerprints, 900) ^ np.array(flip_masks, np.uint64)
    query_sizes = rng.integers(5, 7, 900)
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    matching_pairs = np.argwhere(
        (distances <= radius) & (query_sizes[:, None] == sizes)
    )
    expected = sorted((distances[i, j], i, j) for i, j in matching_pairs)
    assert (
        HammingIndex(fingerprints, sizes, radius).search(queries, query_sizes)
        == expected
    )
    assert expected[-1][0] == radius


def _brute_force_matches(docs, items, config):
    def count_shingles(tokens):
        width = min(config.shingle_words, len(tokens))
        return Counter(
            tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)
        )

    def simhash(tokens):
        hashes = split_words(pa.array([" ".join(tokens)])).hashes().tolist()
        return sum(
            (2 * sum(h >> bit & 1 for h in hashes) > len(tokens)) << bit
            for bit in range(64)
        )

    items = {item_id: re.findall(r"\w+", text.lower()) for item_id, text in items}
    item_freq = Counter(
        shingle for tokens in items.values() for shingle in count_shingles(tokens)
    )

    def sum_tfidf(counts):
        return sum(
            n * math.log1p(len(items) / max(item_freq[shingle], 1))
            for shingle, n in counts.items()
        )

    matches = {}
    for doc_id, text in docs:
        tokens = re.findall(r"\w+", text.lower())
        for item_id, item in items.items():
            for start in range(max(len(tokens) - len(item), 0) + 1):
                window = tokens[start : start + len(item)]
                item_tf = count_shingles(item)
                window_tf = count_shingles(window)
                similarity = round(
                    sum_tfidf(item_tf & window_tf) / sum_tfidf(item_tf | window_tf), 9
                )
                if similarity >= config.threshold:
                    distance = (simhash(item) ^ simhash(window)).bit_count()
                    if distance <= config.radius:
                        candidate = (similarity, -distance, -start)
                        matches[doc_id, item_id] = max(
                            candidate, matches.get((doc_id, item_id), ())
                        )
    return matches


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(3, 0.5, 14, index_bytes=600)]
)
def test_benchmark_matches_agree_with_brute_force(spark, matching):
    shared_prefix = generate_text(9, 8)
    texts = [
        generate_text(1, 70),
        f"{shared_prefix} {generate_text(2, 25)}",
        f"{shared_prefix} {generate_text(3, 12)}",
        "Two words",
        "ha " * 12,
    ]
    docs = []
    for item_id, text in enumerate(texts):
        tokens = text.split()
        for pos in {0, 1, len(tokens) // 2, len(tokens) - 1}:
            docs.append(
                " ".join(
                    [*words(pos, 9), *tokens[:pos], "edited", *tokens[pos + 1 :], "end"]
                )
            )
        docs += [
            text,
            " ".join(tokens[:-1]),
            " ".join(tokens[-1:] + words(item_id + 20, 30)),
        ]
        docs.append(f"{generate_text(4, 5)} “{', '.join(tokens).upper()}”\n{text}")
    docs = list(enumerate(docs))
    items = list(enumerate(texts))
    rows = find_benchmark_matches(
        documents(spark, docs), _create_benchmark_df(spark, items), matching
    ).collect()
    actual = {
        row[:2]: (round(row.similarity, 9), -row.distance, -row.first_word)
        for row in rows
    }
    assert len(rows) == len(actual)
    assert actual == _brute_force_matches(docs, items, matching)
    assert sum(similarity < 1 for similarity, _, _ in actual.values()) >= 6


def test_matches_documents_containing_most_of_an_item(spark):
    item = words(1, 80)
    excerpts = [item[:-1], item[2:], item[:40] + item[41:], item[:30], item[:3]]
    docs_df = documents(spark, enumerate(map(" ".join, excerpts)))
    rows = find_benchmark_matches(
        docs_df, _create_benchmark_df(spark, [(1, " ".join(item))])
    ).collect()
    assert {row.doc_id: (row.n_words, row.similarity) for row in rows} == {
        0: (79, pytest.approx(75 / 76)),
        1: (78, pytest.approx(74 / 76)),
        2: (79, pytest.approx(71 / 80)),
    }


def test_default_radius_finds_matches_near_similarity_threshold(spark):
    items = {n: words(n, 22 + n % 40) for n in range(1, 61)}
    # An excerpt missing one ninth of the item's shingles has a similarity of 0.8.
    excerpts = {n: tokens[: -((len(tokens) - 5) // 9)] for n, tokens in items.items()}
    docs_df = documents(
        spark,
        [(n, " ".join(tokens + words(n + 100, 12))) for n, tokens in excerpts.items()],
    )
    benchmark_df = _create_benchmark_df(
        spark, [(n, " ".join(tokens)) for n, tokens in items.items()]
    )

    def collect_matches(config):
        return {
            row[:2]
            for row in find_benchmark_matches(docs_df, benchmark_df, config).collect()
        }

    assert (
        collect_matches(MatchConfig(radius=11))
        < collect_matches(MatchConfig())
        == set(zip(items, items))
    )


def test_keeps_edge_case_rows_unless_contaminated(spark):
    item = generate_text(1, 20)
    long_text = f"{generate_text(2, 400_000)} {item}"
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (4, "a"),
            (4, "a"),
            (None, item),
            (5, item),
            (5, item),
        ],
    )
    clean_df = drop_contaminated(
        docs_df,
        _create_benchmark_df(spark, [(None, item), (1, None), (2, "?!"), (None, item)]),
    )
    assert clean_df.schema == docs_df.schema
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 4, 4]


def test_empty_inputs_produce_no_matches(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_benchmark_matches(
            documents(spark, []), _create_benchmark_df(spark, rows)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, rows), _create_benchmark_df(spark, [])
        ).count()
        == 1
    )
