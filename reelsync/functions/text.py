"""Text tokenisation and normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters, digits and underscores, joined by inner apostrophes or full stops. Possessive
# quantifiers keep Java's matcher from recursing on very long tokens.
_TOKEN = r"[\p{L}\p{N}_]++(?:['’.][\p{L}\p{N}_]++)*+"
_WHITE_SPACE = r"[ \t\r\n]"


def words(text: Column | str) -> Column:
    """Split ``text`` into words, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def strip_possessive(token: Column | str) -> Column:
    """Remove a trailing ``'s`` or ``’s`` from ``token``."""
    return F.regexp_replace(token, r"['’]s\z", "")


def normalize_match_key(text: Column | str) -> Column:
    """Lower-case and trim ``text``, collapsing each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(F.lower(text), f"{_WHITE_SPACE}+", " "))


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or only whitespace."""
    return F.coalesce(text, F.lit("")).rlike(rf"^{_WHITE_SPACE}*+\z")
