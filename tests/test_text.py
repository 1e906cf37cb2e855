"""Tests for tokenizers, the analyzer chain, cardinality sketches and persisted term tables."""

from collections import defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from reelsync.functions.word_boundaries import unicode_words, classify_word
from reelsync.model import CATALOGUE_CHANGES, FILM_WORK, STOP_WORDS
from reelsync.operators.analyzer import analyze, count_terms, get_film_texts, tokenize
from reelsync.operators.mutations import apply_changes
from reelsync.plans import search, text
from reelsync.plans.text.expected_sql import ANALYZE_RU_EN
from reelsync.plans.text.term_tables import FILM_TERMS
from reelsync.plans.text.tokens import OWN_TEXT_FIELDS
from reelsync.session import create_literal_df
from reelsync.sources.catalogue import read_catalogue
from reelsync.sources.inputs import read_input
from reelsync.sources.table import Table
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_executed_plan,
    read_rows,
    to_records,
    run_sql,
)

ANALYSER_CASES = {
    "The Running Dogs": [(1, "run"), (2, "dog")],
    "Sci-Fi 8.6 1,000": [(0, "sci"), (1, "fi"), (2, "8.6"), (3, "1"), (4, "000")],
    "from me": [(0, "from"), (1, "me")],
    "John's pilot’s": [(0, "john'"), (1, "pilot’")],
    "Книги и фильмы": [(0, "книг"), (2, "фильм")],
    "еще ещё": [(1, "ещ")],
    "": [],
    None: [],
}

SEGMENTATION_CASES = {
    "1,000.5 can't U.S.A. a,b 1:2 a:b": [
        "1,000.5",
        "can't",
        "U.S.A",
        "a",
        "b",
        "1",
        "2",
        "a:b",
    ],
    "Sci-Fi reel_25 ___ _x a.1 3a": ["Sci", "Fi", "reel_25", "_x", "a", "1", "3a"],
    "cafe\N{COMBINING ACUTE ACCENT} «Ёлка»": ["cafe\N{COMBINING ACUTE ACCENT}", "Ёлка"],
    "灯台の4夜 コーヒーabc 영화 제목": [
        "灯",
        "台",
        "の",
        "4",
        "夜",
        "コーヒー",
        "abc",
        "영화",
        "제목",
    ],
    "go🎬🎬 👍🏽 🇫🇷🇩🇪": ["go", "🎬", "🎬", "👍🏽", "🇫🇷", "🇩🇪"],
    "👩\N{ZERO WIDTH JOINER}🚀!": ["👩\N{ZERO WIDTH JOINER}🚀"],
    'ภาพยนตร์ צה"ל Ｎｏ．５': ["ภาพยนตร์", 'צה"ל', "Ｎｏ", "５"],
    "?! —": [],
}


def _iter_catalogue_texts(data_dir):
    for index, table, fields in OWN_TEXT_FIELDS:
        for row in read_rows(data_dir, table.name):
            for field in fields:
                yield index.name, row["id"], field, row[field] or ""


def test_analyzer_examples(spark, sample_dir):
    texts_df = create_literal_df(
        spark, [(item, item) for item in ANALYSER_CASES], "source string, text string"
    )
    actual = {item: [] for item in ANALYSER_CASES}
    for row in analyze(texts_df, read_input(spark, sample_dir, STOP_WORDS)).collect():
        actual[row.source].append((row.pos, row.term))
    assert actual == ANALYSER_CASES


def test_very_long_tokens_are_not_split(spark, sample_dir):
    tokens = ["a." * 50_000 + "b", "ab" * 50_000, "аб" * 50_000]
    texts_df = create_literal_df(spark, [(" ".join(tokens),)], "text string")
    terms_df = analyze(texts_df, read_input(spark, sample_dir, STOP_WORDS))
    assert [row.term for row in terms_df.collect()] == tokens
    assert [row.token for row in tokenize(texts_df, unicode_words).collect()] == tokens


def test_large_input_is_scanned_once_and_yields_same_terms(spark, sample_dir, settings):
    settings({"spark.sql.files.maxPartitionBytes": "16k"})
    terms_df = text.analyze_ru_en(spark, sample_dir)
    plan = get_executed_plan(terms_df)
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "description" in line
    ]
    assert (
        len(scans) == 1 and "Sample" not in plan and "partitioning" not in plan.lower()
    )
    assert_same_rows(terms_df, run_sql(ANALYZE_RU_EN, sample_dir))


def test_word_boundary_examples(spark):
    texts_df = create_literal_df(
        spark, [(item,) for item in SEGMENTATION_CASES], "text string"
    )
    assert (
        dict(texts_df.select("text", unicode_words("text")).collect())
        == SEGMENTATION_CASES
    )


def test_classify_word_returns_token_type(spark):
    expected_types = {
        "r2d2": "alphanumeric",
        "ёлка": "alphanumeric",
        "1,000": "number",
        "🎬": "emoji",
        "灯": "ideograph",
        "の": "hiragana",
        "コーヒー": "katakana",
        "영화": "hangul",
        "ภาพยนตร์": "southeast_asian",
    }
    words_df = create_literal_df(
        spark, [(word,) for word in expected_types], "word string"
    )
    assert (
        dict(words_df.select("word", classify_word(F.col("word"))).collect())
        == expected_types
    )


def test_word_boundaries_match_regex_library(spark, sample_dir):
    is_word = regex.compile(r"[\p{L}\p{Nd}\p{Extended_Pictographic}]").search
    expected = [
        {
            "index_name": index,
            "doc_id": doc_id,
            "field": field,
            "pos": pos,
            "token": word.lower(),
        }
        for index, doc_id, field, value in _iter_catalogue_texts(sample_dir)
        for pos, word in enumerate(filter(is_word, regex.split(r"(?V1w)\b", value)))
    ]
    assert_same_rows(
        text.tokenize_word_boundaries(spark, sample_dir).drop("kind"), expected
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_field_cardinality_is_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    tokens_by_field = defaultdict(list)
    for index, _, field, value in _iter_catalogue_texts(data_dir):
        tokens = regex.findall(r"[\p{L}\p{N}_]+(?:['’.][\p{L}\p{N}_]+)*", value)
        for name in (f"{index}.{field}", "all"):
            tokens_by_field[name] += map(str.lower, tokens)
    rows = text.approx_field_cardinality(spark, data_dir).collect()
    assert len(rows) == 6 and set(tokens_by_field) <= {row.field for row in rows}
    for row in rows:
        assert row.n_tokens == len(tokens_by_field[row.field])
        assert row.distinct_tokens == pytest.approx(
            len(set(tokens_by_field[row.field])), rel=0.03
        )


def test_search_can_use_persisted_postings(spark, awkward_dir, out_dir, written):
    text.positional_term_table(spark, awkward_dir, out_dir)
    for search_fn in (search.search_phrase, search.search_ranked):
        result_df = search_fn(spark, awkward_dir, written("film_postings"))
        assert not any("film_work" in path for path in result_df.inputFiles())
        assert_same_rows(result_df, search_fn(spark, awkward_dir))
    phrase_matches_df = search.search_phrase(
        spark, awkward_dir, written("film_postings")
    )
    assert "PushedFilters: [In(term" in get_executed_plan(phrase_matches_df)


def test_incremental_term_refresh_matches_full_rebuild(spark, awkward_dir, out_dir):
    assert to_records(text.refresh_term_table(spark, awkward_dir, out_dir))
    changes_df = read_input(spark, awkward_dir, CATALOGUE_CHANGES)
    films_df = apply_changes(read_catalogue(spark, awkward_dir), changes_df)[
        FILM_WORK.name
    ]
    rebuilt_df = count_terms(
        analyze(get_film_texts(films_df), read_input(spark, awkward_dir, STOP_WORDS))
    )
    assert_same_rows(Table(spark, out_dir, FILM_TERMS).read(), rebuilt_df)

    files_before = list_data_files(out_dir)
    assert not to_records(text.refresh_term_table(spark, awkward_dir, out_dir))
    assert list_data_files(out_dir) == files_before
