"""Batch tokenization of texts into lower-case words, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelsync.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from reelsync.llm.batches import decode_utf8, to_binary_array, flatten_bytes

_IS_LETTER = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# UTF-8 encodings of the Latin-1, general and CJK punctuation blocks:
# (lead byte, maximum second byte, sequence length).
_PUNCTUATION = ((0xC2, 0xBF, 2), (0xE2, 0x81, 3), (0xE3, 0x80, 3))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored in a flat byte buffer.

    Word ``i`` is ``letters[bounds[i]:bounds[i + 1]]``; text ``t`` starts at word ``offsets[t]``.
    """

    letters: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        return to_binary_array(self.letters, self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        lengths = np.diff(self.bounds)
        n_chunks = (lengths + 7) >> 3
        chunk_indices = concat_ranges(0, n_chunks)
        chunks = sliding_uint64(self.letters)[
            np.repeat(self.bounds[:-1], n_chunks) + 8 * chunk_indices
        ]
        chunk_offsets = lengths_to_offsets(n_chunks)
        chunks[chunk_offsets[1:] - 1] <<= (8 * (-lengths & 7)).astype(np.uint64)
        chunks += chunk_indices.view(np.uint64) * 0x9E3779B97F4A7C15
        return np.add.reduceat(splitmix64(chunks), chunk_offsets[:-1])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lower-case the texts and split on whitespace and punctuation. Null texts produce no words."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(decode_utf8(texts)), "", " ")
    )
    is_letter = _IS_LETTER.take(data)
    for lead_byte, max_second_byte, length in _PUNCTUATION:
        positions = np.flatnonzero(data == lead_byte)
        is_letter[
            positions[data[positions + 1] <= max_second_byte, None] + np.arange(length)
        ] = False
    boundaries = np.flatnonzero(np.diff(is_letter, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return TokenizedTexts(
        data[is_letter],
        lengths_to_offsets(ends - starts),
        np.searchsorted(starts, offsets),
    )
