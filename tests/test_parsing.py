"""Tests for strict parsing and timestamp formatting. The malformed values are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelsync.functions.parsing import parse_decimal, parse_uuid
from reelsync.functions.times import iso_utc
from reelsync.operators.json_objects import with_json_object
from reelsync.session import create_literal_df
from tests.support import at

CANONICAL_UUID = "0123abcd-4567-89ef-0123-456789abcdef"


def _apply_to_texts(spark, function, texts):
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", function(F.col("text"))).collect())


def test_parse_uuid_accepts_only_valid_formats(spark):
    hex_id = CANONICAL_UUID.replace("-", "")
    valid = [
        CANONICAL_UUID,
        hex_id,
        hex_id.upper(),
        f"{{{hex_id}}}",
        f"urn:uuid:{{{CANONICAL_UUID}}}",
    ]
    invalid = [
        None,
        "",
        hex_id[1:],
        f"{hex_id}0",
        f"{hex_id}\n",
        f" {hex_id}",
        "z" * 32,
        f"x{hex_id}",
    ]
    expected = dict.fromkeys(valid, CANONICAL_UUID) | dict.fromkeys(invalid)
    assert _apply_to_texts(spark, parse_uuid, expected) == expected


def test_parse_decimal_accepts_only_valid_formats(spark):
    valid = {"7.5": 7.5, "-1": -1.0, ".5": 0.5, "1.0E7": 1e7}
    invalid = [None, "", "7,5", "8/10", "N/A", "NaN", "Infinity", "7f", "0x10", "7\n"]
    expected = valid | dict.fromkeys(invalid)
    assert _apply_to_texts(spark, parse_decimal, expected) == expected


def test_iso_utc_formats_with_microsecond_precision(spark):
    timestamps = [at(0), at(61, 250), at(-60 * 24 * 365 * 60, -1)]
    df = create_literal_df(
        spark, [(ts,) for ts in [*timestamps, None]], "mark timestamp"
    )
    expected = [ts.isoformat(timespec="microseconds") for ts in timestamps]
    assert [text for (text,) in df.select(iso_utc("mark")).collect()] == [
        *expected,
        None,
    ]


_JSON_VALUES = st.recursive(
    st.sampled_from([None, True, False, 0.5, -1e-9])
    | st.integers()
    | st.text("a\"\\{]':\n", max_size=3),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.sampled_from("abc"), inner),
    max_leaves=5,
)


@st.composite
def _mutated_json_objects(draw):
    """Generate a JSON object string plus its prefixes, suffixes and one-character insertions."""
    text = json.dumps(
        draw(st.dictionaries(st.sampled_from("abc"), _JSON_VALUES, min_size=1))
    )
    splits = [(text[:index], text[index:]) for index in range(len(text) + 1)]
    mutations = {
        head + char + tail for head, tail in splits for char in ["", *"{}[],'\"x "]
    }
    return mutations.union(*splits)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(texts=_mutated_json_objects())
def test_json_object_detection_matches_stdlib(spark, texts):
    def parse_keys(text):
        try:
            value = json.loads(text)
        except ValueError:
            return None
        return list(value) if isinstance(value, dict) else None

    expected = {text: parse_keys(text) for text in texts}
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    for typed in (False, True):
        parsed = with_json_object(df, "fields", "text", typed)
        assert dict(parsed.select("text", F.map_keys("fields")).collect()) == expected


def test_json_parsing_preserves_numeric_literals_and_strings(spark):
    numbers = ["3.10", "20.000", "0.0001", "12345678.5", "-1E+2", "1984"]
    quoted = json.dumps('say "a": 1.50, twice\\')
    texts = [f'{{"note": {quoted}, "title" : {number} }}' for number in numbers]
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    parsed = with_json_object(df, "fields", "text").select("fields").collect()
    assert [row.fields for row in parsed] == [
        {"note": json.loads(quoted), "title": number} for number in numbers
    ]
