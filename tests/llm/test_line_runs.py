"""Test the line suffix array and line-run deduplication against brute-force results."""

import os.path
import random

import pytest

from corpus_pipeline import delete_repeated_lines
from reelsync.llm.line_runs import build_line_suffix_array, remove_repeated_runs
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text
from tests.support import to_records


def _random_texts(seed, lines, count, max_lines):
    rng = random.Random(seed)
    return [
        "\n".join(rng.choices(lines, k=rng.randint(1, max_lines))) for _ in range(count)
    ]


def test_suffix_array_is_sorted_with_correct_lcp(spark, as_on_a_cluster):
    texts = _random_texts(1, "aab", 12, 30) + _random_texts(2, "abcdefg", 12, 30)
    texts += [texts[0], texts[1] + "\nb", "a\n" + texts[2], "\n".join("a" * 29)]
    texts += [max(texts[12:24], key=len)[: 2 * size - 1] for size in (1, 2, 4, 8)]
    suffix_array = to_records(
        build_line_suffix_array(documents(spark, enumerate(texts)), 1).orderBy(
            "_serial"
        )
    )
    positions = [(row["doc"]["id"], row["pos"]) for row in suffix_array]
    lines = {texts.index(text): text.split("\n") for text in texts}
    assert sorted(positions) == [
        (doc, pos) for doc in lines for pos in range(len(lines[doc]))
    ]

    line_ids = {
        lines[doc][pos]: row["line"] for (doc, pos), row in zip(positions, suffix_array)
    }
    suffixes = [[line_ids[line] for line in lines[doc][pos:]] for doc, pos in positions]
    assert suffixes == sorted(suffixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    assert [row["lcp"] for row in suffix_array] == expected_lcp


def test_duplicate_documents_are_indexed_once(spark):
    text = "\n".join(f"line {i}" for i in range(3000))
    docs_df = documents(spark, enumerate([text] * 40))
    assert build_line_suffix_array(docs_df).count() == 3000
    actual = dict(remove_repeated_runs(docs_df).select("doc_id", "text").collect())
    assert actual == {0: text} | dict.fromkeys(range(1, 40), "")


@pytest.mark.parametrize("min_lines", [1, 2, 5])
def test_deduplication_matches_brute_force(spark, as_on_a_cluster, min_lines):
    texts = _random_texts(
        min_lines, ["a", "a\r", " b", "c", "d"[: min_lines < 3], "", " "], 60, 14
    )
    texts += [None, "", "\n\n", "only\nhere", "once\na\nb\ntwice", "x\ny\nx\ny\nx"]
    rows = list(zip(random.Random(2).sample(range(-9, 99), len(texts)), texts))
    deduped_rows = remove_repeated_runs(
        documents(spark, rows + rows[-4:]), min_lines
    ).collect()
    assert len(deduped_rows) == len(rows) + 4
    expected = brute_force.remove_repeated_lines(rows, min_lines)
    assert all(
        (row.text, row.n_removed_runs) == expected[row.doc_id] for row in deduped_rows
    )
    assert {row["dotted.name"] + row.doc for row in deduped_rows} == {"extraextra"}


@pytest.mark.parametrize("min_lines", [2, 4])
def test_long_lines_are_deduplicated_regardless_of_min_lines(spark, min_lines):
    long_line = generate_text(1, 50)
    short_line = generate_text(2, 49).replace(" ", " \t")
    texts = [f"{n}\n{long_line}\n-{n}\n{short_line}" for n in range(3)] + [long_line]
    texts += _random_texts(
        3, [long_line, generate_text(3, 70), short_line, *"abc", ""], 40, 7
    )
    rows = list(enumerate(texts))
    deduped_rows = remove_repeated_runs(documents(spark, rows), min_lines).collect()
    actual = {row.doc_id: (row.text, row.n_removed_runs) for row in deduped_rows}
    assert [actual[n] for n in (0, 2, 3)] == [
        (texts[0], 0),
        (f"2\n-2\n{short_line}", 1),
        ("", 1),
    ]
    assert actual == brute_force.remove_repeated_lines(rows, min_lines)


def test_pipeline_removes_isolated_duplicate_lines(spark, tmp_path):
    texts = [
        f"top {n}\n{generate_text(1, 9)}\nmiddle {n}\nMenu\nend {n}" for n in range(3)
    ]
    deduped_df = delete_repeated_lines(
        spark, documents(spark, enumerate(texts)), str(tmp_path)
    )
    expected = {0: texts[0]} | {n: f"top {n}\nmiddle {n}\nend {n}" for n in (1, 2)}
    assert dict(deduped_df.select("doc_id", "text").collect()) == expected


def test_removes_duplicates_from_long_document_and_keeps_first_occurrence(spark):
    filler = [f"line {i}" for i in range(50_000)]
    long_text = "\n".join(
        [*filler[:30_000], "head", "", "body", "foot", *filler[30_000:], "head"]
    )
    rows = [
        (2, long_text),
        (None, "head\nbody\nfoot"),
        (3, "body\nfoot"),
        (4, None),
        (5, ""),
    ]
    deduped_df = remove_repeated_runs(documents(spark, rows))
    result_df = deduped_df.select(
        "doc_id", "text", "n_lines", "n_removed_lines", "n_removed_runs"
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == {
        None: ("head\nbody\nfoot", 3, 0, 0),
        2: ("\n".join(filler), 50_005, 5, 2),
        3: ("", 2, 2, 1),
        4: (None, 0, 0, 0),
        5: ("", 0, 0, 0),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(documents(spark, [])).count() == 0
