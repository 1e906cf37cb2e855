"""Strict parsers for UUIDs and numbers. Invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CANONICAL_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_DECORATION = r"^(?:urn:uuid:)?\{*|\}+\z|-"
_UUID_DIGITS = (
    r"^(\p{XDigit}{8})(\p{XDigit}{4})(\p{XDigit}{4})(\p{XDigit}{4})(\p{XDigit}{12})\z"
)
_DECIMAL = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def parse_uuid(text: Column) -> Column:
    """Normalise a UUID to its lower-case 8-4-4-4-12 form.

    Accepts upper case, a leading ``urn:uuid:``, outer braces and hyphens in any position.
    """
    stripped = F.regexp_replace(text, _UUID_DECORATION, "")
    canonical = F.lower(F.regexp_replace(stripped, _UUID_DIGITS, "$1-$2-$3-$4-$5"))
    return F.when(text.rlike(_CANONICAL_UUID), text).when(
        stripped.rlike(_UUID_DIGITS), canonical
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double. Unlike a cast, rejects ``NaN``, ``7f`` and whitespace."""
    return F.regexp_extract(text, _DECIMAL, 0).try_cast("double")
