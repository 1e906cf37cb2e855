"""Tests for PII detection and sanitisation of revealing terms. All personal data is synthetic."""

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsync.llm import sanitisation
from reelsync.llm.identifiers import find_identifiers
from reelsync.llm.sanitisation import SanitisationPolicy, abbreviation, sanitise
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text

_FRAGMENTS = [
    *"a@@...+-_ (é٣",
    "b.c",
    "1",
    "255",
    "256",
    "007",
    "4111",
    "1111",
    "0" * 13,
    "1.2.3",
    "+49 30",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_identifiers_match_brute_force(text):
    assert [match[:3] for match in find_identifiers(text)] == brute_force.identifiers(
        text
    )


def test_identifiers_are_canonicalised():
    text = "😀 A@B.example_c@d.example 010.0.0.1,4111-1111-1111-1111 +1 (555) 010-0199"
    assert find_identifiers(text) == [
        ("email", 2, 13, "a@b.example"),
        ("email", 13, 25, "_c@d.example"),
        ("ip", 26, 35, "10.0.0.1"),
        ("card", 36, 55, "4111111111111111"),
        ("phone", 56, 73, "15550100199"),
    ]


def test_revealing_terms_are_generalised_or_removed(spark):
    sensitive_texts = [
        f"the Oncologist of Zwyx wrote to ann@x.example {n}" for n in "abc"
    ]
    other_texts = ["the once of wrote to"] * 40 + ["Zwyx alone"]
    long_text = "a" * 500_000 + " " + "1" * 500_000 + " b@y.example"
    rows = [
        *enumerate([*sensitive_texts, None, "", long_text, *other_texts]),
        (None, "+1.2.3.4 56789 end"),
    ]
    actual = {
        row.doc_id: row
        for row in sanitise(documents(spark, rows), SanitisationPolicy(0.8)).collect()
    }
    assert actual[0].sanitised == "the onc* of  wrote to [EMAIL] a"
    assert [span[:3] for span in actual[0].spans] == [
        ("email", 32, 45),
        ("generalised", 4, 14),
        ("removed", 18, 22),
    ]
    assert [tuple(actual[n][1:]) for n in (3, 4, 45)] == [
        ([], ""),
        ([], ""),
        ([], other_texts[0]),
    ]
    assert tuple(actual[46][1:]) == ([("removed", 0, 4, "")], " alone")
    assert actual[5].sanitised == long_text.replace("b@y.example", "[EMAIL]")
    assert actual[None].sanitised == "[PHONE] end"


@pytest.mark.parametrize("crowded", [False, True])
def test_revealing_terms_are_sanitised_in_documents_without_their_entity(
    spark, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(sanitisation, "_SIEVE_BITS", 64)
    safe_texts = [f"žwya {generate_text(n, 30)}" for n in range(60)]
    texts = [
        "ask ŽWYXQ today",
        "Žwyxq at 10.0.0.1",
        *["Žwyxq ann@x.example"] * 12,
        *safe_texts,
    ]
    actual = sanitise(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    expected = ["ask žwy* today", "žwy* at [IP]", *["žwy* [EMAIL]"] * 12, *safe_texts]
    assert [row.sanitised for row in actual] == expected


@pytest.mark.parametrize("policy", [SanitisationPolicy(), SanitisationPolicy(0.5, 2)])
def test_disclosure_matches_brute_force(spark, as_on_a_cluster, policy):
    rng, texts = random.Random(3), []
    for i in range(150):
        topics = rng.sample(range(25), 2)
        identifiers = [
            f"p{topic}@x.example 10.0.0.{topic}"
            for topic in topics
            if rng.random() < 0.7
        ]
        topic_texts = [generate_text(topic, rng.randint(0, 5)) for topic in topics]
        texts.append(" , ".join([*topic_texts, *identifiers, generate_text(-i, 9)]))
    texts += texts[:3]
    token_sets = [set(re.findall(r"\w+", text)) for text in texts]
    terms = [tokens | set(map(abbreviation, tokens)) for tokens in token_sets]
    entities = [
        {text[start:end] for _, start, end in brute_force.identifiers(text)}
        for text in texts
    ]

    def is_revealing(term):
        entity_sets = [
            entities[doc_id] for doc_id in range(len(texts)) if term in terms[doc_id]
        ]
        for entity in set().union(*entity_sets):
            cooccurrences = sum(entity in doc_entities for doc_entities in entity_sets)
            prior = sum(entity in doc_entities for doc_entities in entities) / len(
                texts
            )
            disclosure = math.log(cooccurrences / len(entity_sets) / prior) / -math.log(
                prior
            )
            if cooccurrences >= policy.min_documents and disclosure >= policy.threshold:
                return True
        return False

    expected = {
        (
            doc_id,
            "removed" if is_revealing(abbreviation(match[0])) else "generalised",
            *match.span(),
        )
        for doc_id, text in enumerate(texts)
        for match in re.finditer(r"(?<!\S)\w+(?!\S)", text)
        if is_revealing(match[0])
    }
    spans_df = sanitise(documents(spark, enumerate(texts)), policy).selectExpr(
        "doc_id", "inline(spans)"
    )
    actual = spans_df.filter("kind IN ('removed', 'generalised')").collect()
    assert {row[:4] for row in actual} == expected
    assert {kind for _, kind, _, _ in expected} == {"removed", "generalised"}


def test_entity_in_all_duplicate_rows_is_only_masked(spark):
    rows = sanitise(documents(spark, [(1, "mail a@x.example")] * 4)).collect()
    assert [row.sanitised for row in rows] == ["mail [EMAIL]"] * 4


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).count() == 0
