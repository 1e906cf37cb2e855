"""Compact, lossless id encoding to reduce shuffle size.

The catalogue's keys are UUIDs, whose string form is more than twice the size of the binary form and
compresses poorly. Other strings are stored verbatim after a padding prefix, so packed ids are equal
if and only if the original ids are.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CANONICAL_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))
# Pad non-UUID ids beyond 16 bytes so they cannot collide with a packed UUID.
_PADDING = bytes(17)


def pack_id(column: str) -> Column:
    """Encode a string id column as binary, using only 16 bytes for a canonical UUID."""
    text = F.col(column)
    as_uuid = F.unhex(F.replace(text, F.lit("-"), F.lit("")))
    as_text = F.concat(F.lit(_PADDING), text.cast("binary"))
    return F.when(text.rlike(_CANONICAL_UUID), as_uuid).otherwise(as_text)


def unpack_id(packed: Column) -> Column:
    """Decode the output of :func:`pack_id` to the original string id."""
    groups = (F.hex(packed.substr(start, length)) for start, length in _UUID_GROUPS)
    as_uuid = F.lower(F.concat_ws("-", *groups))
    as_text = F.substr(packed, F.lit(len(_PADDING) + 1)).cast("string")
    return F.when(F.length(packed) < len(_PADDING), as_uuid).otherwise(as_text)
