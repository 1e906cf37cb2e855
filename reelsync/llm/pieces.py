"""SentencePiece encoding and decoding using vectorised BPE merge rounds, without a shuffle.

Pieces never cross a word boundary, so each distinct word in a batch of texts is encoded only once.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelsync.llm.arrays import lengths_to_offsets, concat_ranges
from reelsync.llm.batches import (
    with_arrow_columns,
    decode_utf8,
    to_binary_array,
    flatten_bytes,
)
from reelsync.llm.piece_model import NO_RANK, SPACE_MARK, PieceModel

# Merge rounds are quadratic in word length. Longer words use a heap, which gives the same merges.
_LONG_WORD_THRESHOLD = 256
_ENCODE_BATCH_BYTES = 2 << 20
_DECODE_BATCH_IDS = 1 << 19
_MERGED_SLOT = -1


def _to_symbol_ids(model: PieceModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character ids, with byte fallback for unknown characters, and the word offsets."""
    data, offsets = flatten_bytes(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    is_lead_byte = data & 0xC0 != 0x80
    ids = model.char_ids.take(code_points, mode="clip")[np.cumsum(is_lead_byte) - 1]
    keep_mask = is_lead_byte | (ids < 0)
    return (
        np.where(ids < 0, model.byte_ids.take(data), ids)[keep_mask],
        lengths_to_offsets(keep_mask)[offsets],
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _merge_in_rounds(
    model: PieceModel, result: np.ndarray, slots: np.ndarray, lengths: np.ndarray
) -> None:
    """Apply BPE merges in place to the words at ``result[slots]``, whose sizes are ``lengths``.

    Each round merges the leftmost lowest-rank pair of every word at once, then compacts the arrays
    to the words that had a merge. Freed slots are set to ``_MERGED_SLOT``.
    """
    symbols = result[slots]
    pairs = model.pairs.get_indexer(_pair_keys(symbols, np.roll(symbols, -1)))
    offsets = lengths_to_offsets(lengths)
    pairs[offsets[1:] - 1] = -1
    while len(lengths):
        keys = model.pair_ranks[pairs] << 32 | np.arange(len(pairs))
        min_keys = np.minimum.reduceat(keys, offsets[:-1])
        has_merge = min_keys >> 32 != NO_RANK
        merge_idx = min_keys[has_merge] & 0xFFFFFFFF
        result[slots[merge_idx]] = symbols[merge_idx] = model.pair_ids[pairs[merge_idx]]
        result[slots[merge_idx + 1]] = _MERGED_SLOT

        active = np.repeat(has_merge, lengths)
        active[merge_idx + 1] = False
        active = np.flatnonzero(active)
        symbols = symbols[active]
        pairs = pairs[active]
        slots = slots[active]
        pos_in_word = merge_idx - offsets[:-1][has_merge]
        lengths = lengths[has_merge] - 1
        offsets = lengths_to_offsets(lengths)
        merge_idx = offsets[:-1] + pos_in_word
        pairs[merge_idx] = -1
        stale_idx = np.concatenate(
            (merge_idx[pos_in_word > 0] - 1, merge_idx[pos_in_word < lengths - 1])
        )
        pairs[stale_idx] = model.pairs.get_indexer(
            _pair_keys(symbols[stale_idx], symbols[stale_idx + 1])
        )


def _merge_with_heap(model: PieceModel, symbols: list[int]) -> list[int]:
    """Apply all BPE merges to one word using a heap, setting freed slots to ``_MERGED_SLOT``."""
    size, heap = len(symbols), []
    prev_idx = list(range(-1, size))
    next_idx = list(range(1, size + 1))

    def push_candidate(left: int) -> None:
        if left >= 0 and next_idx[left] < size:
            key = symbols[left] << 32 | symbols[next_idx[left]]
            if key in model.pairs:
                pair_idx = model.pairs.get_loc(key)
                heapq.heappush(
                    heap, (model.pair_ranks.item(pair_idx), left, key, pair_idx)
                )

    for left in range(size):
        push_candidate(left)
    while heap:
        _, left, key, pair_idx = heapq.heappop(heap)
        right = next_idx[left]
        if right < size and symbols[left] << 32 | symbols[right] == key:
            symbols[left], symbols[right] = model.pair_ids.item(pair_idx), _MERGED_SLOT
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            push_candidate(prev_idx[left])
            push_candidate(left)
    return symbols


def _encode_words(model: PieceModel, words: pa.Array) -> pa.Array:
    symbols, offsets = _to_symbol_ids(model, words)
    # Split words further at positions no piece can span, which are common in scripts without spaces.
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = (
        model.neighbours.get_indexer(_pair_keys(symbols[:-1], symbols[1:])) < 0
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    is_short = lengths <= _LONG_WORD_THRESHOLD
    _merge_in_rounds(
        model,
        symbols,
        concat_ranges(starts[is_short], lengths[is_short]),
        lengths[is_short],
    )
    for span in map(slice, starts[~is_short], boundaries[1:][~is_short]):
        symbols[span] = _merge_with_heap(model, symbols[span].tolist())
    keep_mask = symbols != _MERGED_SLOT
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], symbols[keep_mask]
    )


def encode(
    model: PieceModel, texts: pa.Array, add_start: bool, add_end: bool
) -> pa.Array:
    """Encode each text as a list of piece ids."""
    texts = pc.replace_substring(decode_utf8(texts), SPACE_MARK, " ")
    if model.dummy_prefix:
        texts = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
    data, offsets = flatten_bytes(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(data, boundaries).dictionary_encode()
    encoded_words = _encode_words(model, words.dictionary).take(words.indices)
    ids = encoded_words.values.to_numpy()
    offsets = encoded_words.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
    shift = np.arange(len(offsets))
    if add_start:
        ids = np.insert(ids, offsets[:-1], model.start_id)
        offsets = offsets + shift
    if add_end:
        ids = np.insert(ids, offsets[1:], model.end_id)
        offsets = offsets + shift
    return pa.ListArray.from_arrays(offsets, ids)


def decode(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    """Decode each list of piece ids to text."""
    ids = id_lists.flatten().fill_null(model.end_id)
    data, piece_offsets = flatten_bytes(model.surfaces.take(ids))
    offsets = piece_offsets[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    # A control id inside a multi-byte character makes that character invalid.
    control_offsets = piece_offsets[:-1][
        (np.diff(piece_offsets) == 0) & (piece_offsets[1:] < len(data))
    ]
    data = data.copy()
    data[control_offsets[data[control_offsets] & 0xC0 == 0x80]] = 0xFF
    if model.dummy_prefix:
        starts = offsets[:-1][np.diff(offsets) > 0]
        first_ids = ids.to_numpy()[np.searchsorted(piece_offsets, starts, "right") - 1]
        prefix_offsets = starts[model.opens_word[first_ids]]
        data = np.delete(data, prefix_offsets)
        offsets = offsets - np.searchsorted(prefix_offsets, offsets)
    return decode_utf8(to_binary_array(data, offsets))


def with_piece_ids(
    docs: DataFrame, model: PieceModel, add_start: bool = False, add_end: bool = True
) -> DataFrame:
    """Add ``ids``, the full ``text`` encoded as the SentencePiece library would without sampling.

    Null and empty texts get only the requested start and end ids. When pairs have equal scores, the
    leftmost merges first. Rows are encoded independently, so duplicate rows get identical ids.
    """
    return with_arrow_columns(
        docs,
        ["text"],
        lambda texts: [encode(model, texts, add_start, add_end)],
        "ids array<int>",
        _ENCODE_BATCH_BYTES,
    )


def with_decoded_text(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text of ``ids`` as the SentencePiece library would decode it.

    Control ids, null ids and null lists produce no text, and invalid UTF-8 bytes decode to U+FFFD.
    An out-of-vocabulary id fails the job.
    """
    return with_arrow_columns(
        df,
        ["ids"],
        lambda ids: [decode(model, ids)],
        "decoded string",
        _DECODE_BATCH_IDS,
    )


def with_round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Combine ``with_piece_ids`` and ``with_decoded_text``, using one Python worker per task."""

    def encode_and_decode(texts: pa.Array) -> list:
        ids = encode(model, texts, add_start=False, add_end=True)
        return [ids, decode(model, ids)]

    return with_arrow_columns(
        docs,
        ["text"],
        encode_and_decode,
        "ids array<int>, decoded string",
        _ENCODE_BATCH_BYTES,
    )
