"""Brute-force reference implementations of the corpus operators."""

import re
from itertools import combinations

from xxhash import xxh64_intdigest


def fingerprint(text, shingle_words=3):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in columns),
        2,
    )


def find_near_duplicate_groups(rows, radius=2):
    """Map each document id to its SimHash and the smallest id in its connected component."""
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            fingerprints[a] ^ fingerprints[b]
        ).bit_count() <= radius and b not in groups[a]:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return {
        doc_id: (fingerprints[doc_id], min(groups[doc_id])) for doc_id in fingerprints
    }


def without_repeated_substrings(rows, min_length):
    """Remove substrings seen in earlier documents; return ``(doc_id, size, spans, retained)`` rows."""
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in sorted(rows, key=lambda r: r[0])
    ]
    first_doc_ids, results = {}, []
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                first_doc_ids.setdefault(data[start : start + min_length], doc_id)
                < doc_id
            ):
                mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        retained = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", mask)
        )
        results.append((doc_id, len(data), spans, retained))
    return results


def remove_repeated_lines(rows, min_lines, long_line_words=50):
    """Map each document id to its deduplicated text and the number of removed line runs."""
    seen, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        lines = (text or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        mask = bytearray(len(nonblank_indices))
        contents = [lines[i].strip(" \t\r") for i in nonblank_indices]
        n_words = [len(re.findall(r"[^ \t]+", content)) for content in contents]
        spans = [
            (start, min_lines) for start in range(len(nonblank_indices) - min_lines + 1)
        ]
        spans += [
            (start, 1)
            for start, count in enumerate(n_words)
            if count >= long_line_words
        ]
        for start, size in sorted(set(spans)):
            run = tuple(contents[start : start + size])
            if run in seen:
                mask[start : start + size] = b"\1" * size
            seen.add(run)
        runs = list(re.finditer(b"\1+", mask))
        for run in reversed(runs):
            del lines[
                nonblank_indices[run.start()] : nonblank_indices[run.end() - 1] + 1
            ]
        results[doc_id] = (text and "\n".join(lines), len(runs))
    return results


def top_inner_products(queries, vectors, k):
    """Return each query's top-k ``(query_id, rank, vec_id, score)`` from integer vectors keyed by id."""
    rows = []
    for query_id, query in queries.items():
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        rows += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(rows)


def _extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def _is_card_number(text):
    weighted = [
        digit * (1 + i % 2) for i, digit in enumerate(_extract_digits(text)[::-1])
    ]
    return (
        13 <= len(weighted) <= 19 and sum(x - 9 * (x > 9) for x in weighted) % 10 == 0
    )


_PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}


def identifiers(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _PII_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
