"""Test each job's output on the sample data against brute-force results."""

import base64
import hashlib
import math
import zlib

import pytest

from reelsync.llm import queries
from reelsync.llm.identifiers import IDENTIFIER_TYPES
from tests.llm import brute_force
from tests.support import get_executed_plan, read_rows


@pytest.fixture(scope="module")
def texts(small_dir):
    return [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]


def sha256(value):
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_flags_documents_containing_benchmark_items(spark, sample_dir):
    items, documents = (
        read_rows(sample_dir, name) for name in ("benchmark", "documents")
    )
    expected = {
        d["doc_id"]: {i["item_id"] for i in items if i["text"] in d["text"]}
        for d in documents
    }
    actual = queries.benchmark_contamination(spark, sample_dir).collect()
    assert {
        row.doc_id: {match.item_id for match in row.matches} for row in actual
    } == expected
    assert (
        sum(row.contaminated for row in actual) == sum(map(bool, expected.values())) > 0
    )


def test_token_digests(spark, small_dir, texts, library):
    encoded = [(doc_id, library.encode(text, add_eos=True)) for doc_id, text in texts]
    assert collect_sorted_rows(
        queries.sentencepiece_round_trip(spark, small_dir)
    ) == sorted(
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded
    )


def test_embedding_neighbours(spark, small_dir):
    rows = read_rows(small_dir, "embeddings")
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]] for row in rows
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0
    }
    expected = brute_force.top_inner_products(query_vectors, vectors, 20)
    assert (
        collect_sorted_rows(queries.embedding_neighbours(spark, small_dir)) == expected
    )


def test_toxicity_ranks_held_out_documents(spark, sample_dir):
    scored = queries.toxicity_scores(spark, sample_dir).collect()
    assert len(scored) == len(read_rows(sample_dir, "documents"))
    for row in scored:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    clean, toxic = (
        [
            row.score
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert sum(pos > neg for pos in toxic for neg in clean) > 0.8 * len(toxic) * len(
        clean
    )


def test_archived_pages(spark, small_dir):
    expected, first_page_ids = [], {}
    for page in sorted(read_rows(small_dir, "pages"), key=lambda page: page["page_id"]):
        payload = page["html"].encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids
            else ("response", None)
        )
        expected.append((page["page_id"], len(payload), digest, *record_fields))
        first_page_ids.setdefault(payload, page["page_id"])
    assert collect_sorted_rows(queries.archive_pages(spark, small_dir)) == expected


def test_personal_data(spark, small_dir, texts):
    actual = {
        row.doc_id: row for row in queries.personal_data(spark, small_dir).collect()
    }
    assert len(actual) == len(texts) and any(row.spans for row in actual.values())
    for doc_id, text in texts:
        base_spans = ",".join(
            "{}:{}:{}".format(*span) for span in brute_force.identifiers(text)
        )
        assert actual[doc_id][1:6] == (
            *map(base_spans.count, IDENTIFIER_TYPES),
            sha256(base_spans),
        )
        assert actual[doc_id].spans.startswith(base_spans)


def test_line_deduplication_runs_entirely_in_jvm(spark, small_dir, texts):
    result_df = queries.deduplicated_lines(spark, small_dir)
    actual = {row.doc_id: (row.text, row.n_removed_runs) for row in result_df.collect()}
    assert actual == brute_force.remove_repeated_lines(texts, 1)
    assert not [
        node
        for node in ("Python", "Arrow", "Broadcast")
        if node in get_executed_plan(result_df)
    ]


def test_substring_deduplication_shuffles_texts_once(spark, small_dir, texts):
    result_df = queries.deduplicated_substrings(spark, small_dir)
    assert collect_sorted_rows(result_df) == [
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, size, spans, retained in brute_force.without_repeated_substrings(
            texts, 50
        )
    ]
    plan = get_executed_plan(result_df)
    assert plan.count("FileScan") == 1 and "hashpartitioning" not in plan


def test_near_duplicates(spark, small_dir, texts):
    groups = brute_force.find_near_duplicate_groups(texts)
    expected = [
        (doc_id, f"{simhash:016x}", group_id)
        for doc_id, (simhash, group_id) in groups.items()
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, small_dir)) == sorted(
        expected
    )
