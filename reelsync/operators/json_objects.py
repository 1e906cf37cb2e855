"""Strict parsing of JSON objects whose schema is not known in advance.

Duplicate keys are allowed at any depth; the first value is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.columns import once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_MARKER = "~"

# The patterns resume at the previous match and consume whole string literals, so they never match
# inside one. Neither rewrite changes whether the input is valid JSON.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_FLOAT_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,}])"
)
_HAS_FLOAT_PATTERN = r'"\s*+:\s*+-?\d++[.eE]'
_NEXT_FLOAT_PATTERN = rf'\G((?:[^":]++|"{_STRING_TAIL_PATTERN}|:(?!\s*+{_FLOAT_PATTERN}))*+:\s*+)({_FLOAT_PATTERN})'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}(?=\s*+:))*+")({_STRING_TAIL_PATTERN})'
)


def _quote_floats(text: Column) -> Column:
    """Quote floats so Spark does not parse them as doubles and turn ``3.10`` into ``3.1``."""
    quoted = F.regexp_replace(text, _NEXT_FLOAT_PATTERN, '$1"$2"')
    return F.when(text.rlike(_HAS_FLOAT_PATTERN), quoted).otherwise(text)


def _mark_string_values(text: Column) -> Column:
    return F.regexp_replace(text, _NEXT_STRING_VALUE_PATTERN, f"$1{_STRING_MARKER}$2")


def with_json_object(
    df: DataFrame, name: str, text: str, typed: bool = False
) -> DataFrame:
    """Parse the top-level fields of ``text`` into a map column called ``name``.

    The map is null unless ``text`` is exactly one JSON object. Missing fields have no entry, JSON
    nulls become null, and nested values remain JSON text. Numbers keep their original formatting.
    If ``typed`` is set, values are only suitable for checking their JSON type with
    :func:`is_string_sql`, :func:`as_array_sql` and :func:`as_object_sql`.

    Spark's JSON functions ignore trailing content after the first value. To detect it, the text is
    parsed as the first element of an array and accepted only if the second element is a sentinel
    derived from the text's hash.
    """
    sentinel = f"hex(xxhash64({text}))"
    preprocessed = (_mark_string_values if typed else _quote_floats)(F.col(text))
    wrapped = F.concat(
        F.lit("["), preprocessed, F.lit(',{"seal":"'), F.expr(sentinel), F.lit('"}]')
    )
    items = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    validated_object = F.expr(
        f"if(get(_items, 1).seal = {sentinel}, get(_items, 0), NULL)"
    )
    parsed = df.withColumn("_items", once(items))
    return parsed.withColumn(name, once(validated_object)).drop("_items")


def is_string_sql(value: str) -> str:
    """Return SQL that checks whether a typed value is a JSON string."""
    return f"startswith({value}, '{_STRING_MARKER}')"


def as_array_sql(value: str) -> str:
    """Return SQL that parses a typed value into typed elements, or null if it is not an array."""
    return f"from_json(if(startswith({value}, '['), {value}, NULL), 'array<string>')"


def as_object_sql(value: str) -> str:
    """Return SQL that parses a typed value into typed fields, or null if it is not an object."""
    return (
        f"from_json(if(startswith({value}, '{{'), {value}, NULL), 'map<string,string>')"
    )
