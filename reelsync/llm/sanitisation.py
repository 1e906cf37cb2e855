"""Information-theoretic sanitisation of personal data (PII).

Masking an identifier is not enough if it can be inferred from its context. Following Sanchez and
Batet ("C-sanitized: a privacy model for document redaction and sanitization", 2016), the fraction
of an entity's information that a term discloses is their pointwise mutual information divided by
the entity's information content, both estimated from document frequencies:

    disclosure = log(P(entity | term) / P(entity)) / -log P(entity)

A term that reaches the disclosure threshold is called revealing. It is replaced by its
generalisation, or removed if the generalisation is also revealing.
"""

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.llm.arrays import slice_by_size
from reelsync.llm.batches import with_arrow_columns, decode_utf8, value_lengths
from reelsync.llm.identifiers import find_identifiers
from reelsync.operators.groups import skew_join
from reelsync.sources.scratch import materialize

_WORD = re.compile(r"\w+")
_PLACE = "kind: string, start: bigint, end: bigint"
_IDENTIFIERS = f"identifiers array<struct<{_PLACE}, value: string>>"
_SPANS = f"array<struct<{_PLACE}, replacement: string>>"
_TERMS_AT_ONCE = 500_000
_SIEVE_BITS = 1 << 26


def abbreviation(term: str) -> str:
    """Abbreviate a term to at most three characters plus ``*`` (the default generalisation)."""
    return f"{term[:-1][:3]}*"


@dataclass(frozen=True)
class SanitisationPolicy:
    """Thresholds for detecting revealing terms, and the function used to generalise them.

    A term must co-occur with an entity in at least ``min_documents`` documents; otherwise every
    rare word would appear to reveal it. ``generalise`` maps a lower-case term to a broader one, as
    a taxonomy would.
    """

    threshold: float = 0.9
    min_documents: int = 3
    generalise: Callable[[str], str] = abbreviation


def _extract_terms(text: str, policy: SanitisationPolicy) -> set[str]:
    """Return the distinct lower-case words in ``text`` and their generalisations."""
    words = set(map(str.lower, set(_WORD.findall(text))))
    return words.union(map(policy.generalise, words))


def _document_frequencies(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return ``(term, n_term)`` for terms in at least ``policy.min_documents`` documents.

    Counts are pre-aggregated within each task before the shuffle.
    """

    def flush_counts(counts: Counter) -> pa.RecordBatch:
        columns = [
            pa.array(counts.keys(), pa.string()),
            pa.array(counts.values(), pa.int64()),
        ]
        counts.clear()
        return pa.record_batch(columns, ["term", "n"])

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for row_slice in slice_by_size(value_lengths(batch["text"]), 1 << 20):
                for text in decode_utf8(batch["text"][row_slice]).to_pylist():
                    counts.update(_extract_terms(text, policy))
                if len(counts) > _TERMS_AT_ONCE:
                    yield flush_counts(counts)
        yield flush_counts(counts)

    partial_counts = (
        texts.select("text")
        .mapInArrow(count_terms, "term string, n bigint")
        .repartition("term")
    )
    totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n_term"))
    return totals.filter(f"n_term >= {policy.min_documents}")


def _entities_per_document(
    pii_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return ``(row, entities)`` for entities in at least ``policy.min_documents`` documents.

    Entities that occur in exactly the same documents have identical statistics and are
    deduplicated, so a duplicated address list costs no more than a single address.
    """
    mentions = pii_docs.selectExpr(
        "row",
        "explode(array_distinct(transform(identifiers, x -> (x.kind, x.value)))) AS name",
    )
    entities = (
        mentions.groupBy("name")
        .agg(
            F.expr(
                "struct(bit_xor(xxhash64(row)) AS entity, count(*) AS n_entity) AS entity"
            )
        )
        .filter(f"entity.n_entity >= {policy.min_documents}")
    )
    entity_mentions = skew_join(mentions, entities, "name")
    return entity_mentions.groupBy("row").agg(F.collect_set("entity").alias("entities"))


def _find_revealing_terms(
    texts: DataFrame, pii_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each distinct ``term`` that reaches the disclosure threshold for some entity."""
    n_docs = texts.count()

    def build_disclosure_predicate(n_both: str, n_entity: str) -> str:
        """Return the disclosure rule as SQL, expressed as a minimum co-occurrence count."""
        min_count = (
            f"n_term * pow({n_entity} / {n_docs}, {1 - policy.threshold}D) - 1e-9"
        )
        return f"{n_entity} < {n_docs} AND {n_both} >= greatest({min_count}, {policy.min_documents})"

    def extract_batch_terms(text_batch: pa.Array) -> list:
        return [
            [
                sorted(_extract_terms(text, policy))
                for text in decode_utf8(text_batch).to_pylist()
            ]
        ]

    entity_docs = pii_docs.select("row", "text").join(
        _entities_per_document(pii_docs, policy), "row"
    )
    doc_terms = with_arrow_columns(
        entity_docs, ["text"], extract_batch_terms, "terms array<string>"
    )
    doc_terms = doc_terms.selectExpr("entities", "explode(terms) AS term")
    # Prune early: the co-occurrence count cannot exceed the entity's document frequency.
    candidate_entities = f"filter(entities, x -> {build_disclosure_predicate('x.n_entity', 'x.n_entity')})"
    cooccurrences = skew_join(
        doc_terms, _document_frequencies(texts, policy), "term"
    ).selectExpr("term", "n_term", f"inline({candidate_entities})")
    group_keys = ["entity", "n_entity", "term", "n_term"]
    revealing_pairs = (
        cooccurrences.groupBy(*group_keys)
        .count()
        .filter(build_disclosure_predicate("count", "n_entity"))
    )
    return revealing_pairs.select("term").distinct()


def _broadcast_bloom_filter(terms: DataFrame) -> Broadcast:
    """Broadcast a fixed-size Bloom filter of ``terms``, with CRC-32 as its only hash function."""
    bitmap_words = (
        terms.selectExpr(f"crc32(term) % {_SIEVE_BITS} AS bit")
        .groupBy(F.expr("bit DIV 64 AS cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(_SIEVE_BITS // 64, "<i8")
    bitmap[bitmap_words["cell"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return terms.sparkSession.sparkContext.broadcast(bitmap.tobytes())


def _with_candidate_terms(
    texts: DataFrame, bloom_filter: Broadcast | None, policy: SanitisationPolicy
) -> DataFrame:
    """Add ``suspects``: the words that match the Bloom filter, and their generalisations.

    The candidates include every revealing word, plus a few false positives from hash collisions.
    The array is empty if ``bloom_filter`` is None.
    """
    if bloom_filter is None:
        return texts.selectExpr("*", "CAST(array() AS array<string>) AS suspects")

    def find_candidates(text_batch: pa.Array) -> list:
        bitmap, matched_words = bloom_filter.value, set()
        words_by_doc = [
            set(_WORD.findall(text)) for text in decode_utf8(text_batch).to_pylist()
        ]
        for word in set().union(*words_by_doc):
            bit = zlib.crc32(word.lower().encode()) % _SIEVE_BITS
            if bitmap[bit >> 3] >> (bit & 7) & 1:
                matched_words.add(word)
        return [
            [
                sorted(_extract_terms(" ".join(words & matched_words), policy))
                for words in words_by_doc
            ]
        ]

    return with_arrow_columns(
        texts, ["text"], find_candidates, "suspects array<string>"
    )


def _find_redaction_spans(
    text: str,
    identifiers: list[dict],
    revealing_terms: set[str],
    policy: SanitisationPolicy,
) -> list[tuple]:
    spans = [
        (x["kind"], x["start"], x["end"], f"[{x['kind'].upper()}]") for x in identifiers
    ]
    masked = bytearray(len(text))
    generalised = []
    removed = []
    for _, start, end, _ in spans:
        masked[start:end] = b"\1" * (end - start)
    for match in _WORD.finditer(text) if revealing_terms else ():
        if (term := match[0].lower()) in revealing_terms and not all(
            masked[slice(*match.span())]
        ):
            if (generalisation := policy.generalise(term)) in revealing_terms:
                removed.append(("removed", *match.span(), ""))
            else:
                generalised.append(("generalised", *match.span(), generalisation))
    return spans + generalised + removed


def _replace_spans(text: str, spans: list[tuple]) -> str:
    """Replace each span in ``text``; overlapping spans use the first span's replacement."""
    parts, cursor = [], 0
    for _, start, end, replacement in sorted(
        spans, key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Redact personal data and return ``(doc_id, spans, sanitised)`` for every row of ``docs``.

    The protected entities are the direct identifiers found in the corpus. Each is masked, and the
    terms that disclose it are redacted in all documents, including those that do not mention it.
    ``spans`` lists ``(kind, start, end, replacement)`` with code point offsets: identifiers ordered
    by kind and start, then the ``generalised`` and the ``removed`` terms.

    Null text is treated as empty. Every row counts as a document, including duplicates and rows
    with a null id. The disclosure threshold is inclusive. An entity that occurs in every document
    carries no information, so no term discloses it.
    """

    def detect_identifiers(text_batch: pa.Array) -> list:
        return [list(map(find_identifiers, decode_utf8(text_batch).to_pylist()))]

    def redact_batch(
        text_batch: pa.Array, identifiers: pa.Array, revealing_terms: pa.Array
    ) -> list:
        originals = decode_utf8(text_batch).to_pylist()
        rows = zip(
            originals, identifiers.to_pylist(), revealing_terms.to_pylist(), strict=True
        )
        spans = [
            _find_redaction_spans(text, doc_identifiers, set(terms or ()), policy)
            for text, doc_identifiers, terms in rows
        ]
        return [spans, list(map(_replace_spans, originals, spans))]

    texts = docs.selectExpr("doc_id", "coalesce(string(text), '') AS text")
    scanned_docs = with_arrow_columns(texts, ["text"], detect_identifiers, _IDENTIFIERS)
    pii_docs = scanned_docs.filter("size(identifiers) > 0")
    pii_docs = materialize(pii_docs.withColumn("row", F.monotonically_increasing_id()))
    revealing_terms = materialize(_find_revealing_terms(texts, pii_docs, policy))
    bloom_filter = (
        None if revealing_terms.isEmpty() else _broadcast_bloom_filter(revealing_terms)
    )
    non_pii_docs = _with_candidate_terms(
        scanned_docs.filter("size(identifiers) = 0"), bloom_filter, policy
    )
    # Use negative row ids to avoid collisions with the ids in pii_docs.
    candidate_docs = non_pii_docs.filter("size(suspects) > 0")
    candidate_docs = materialize(
        candidate_docs.withColumn("row", -1 - F.monotonically_increasing_id())
    )
    docs_to_check = _with_candidate_terms(pii_docs, bloom_filter, policy).unionByName(
        candidate_docs
    )
    candidate_terms = docs_to_check.selectExpr("row", "explode(suspects) AS term")
    confirmed_terms = skew_join(candidate_terms, revealing_terms, "term", "left_semi")
    terms_by_row = materialize(
        confirmed_terms.groupBy("row").agg(F.collect_set("term").alias("revealing"))
    )
    docs_to_redact = pii_docs.unionByName(candidate_docs.drop("suspects")).join(
        terms_by_row, "row", "left"
    )
    input_cols = ["text", "identifiers", "revealing"]
    output_schema = f"spans {_SPANS}, sanitised string"
    redacted_docs = with_arrow_columns(
        docs_to_redact, input_cols, redact_batch, output_schema
    ).select("doc_id", "spans", "sanitised")
    # Rescanning the remaining documents is cheaper than materialising or shuffling them.
    unchanged_docs = non_pii_docs.filter("size(suspects) = 0")
    return redacted_docs.union(
        unchanged_docs.selectExpr("doc_id", f"CAST(array() AS {_SPANS})", "text")
    )
