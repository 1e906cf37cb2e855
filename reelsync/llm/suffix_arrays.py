"""Suffix array and longest common prefix (LCP) array construction for a single byte shard."""

import numpy as np

from reelsync.llm.arrays import sliding_uint64, runs

# Two ranks and a position must fit into one 64-bit sort key.
_BITS = 21
_LOW_BITS = (1 << _BITS) - 1
MAX_SHARD_BYTES = _LOW_BITS - 1
_INITIAL_PREFIX_BYTES = 5
_LANE_BYTES = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix offsets in sorted order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that share their first ``depth`` bytes form a group, ranked by its end position. Each
    iteration sorts every group by the ranks ``depth`` bytes ahead, which doubles the depth.
    Singleton groups are already in their final position and are skipped in later iterations.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes")
    positions = np.arange(size)
    depth = _INITIAL_PREFIX_BYTES
    suffix_array = np.empty(size, np.int32)
    ranks = np.zeros(size + 1, np.int32)
    # Flip the sign bit so that signed integer order matches lexicographic byte order.
    prefixes = (sliding_uint64(data) ^ 0x80).byteswap().view(np.int64) >> (
        64 - 8 * depth
    )
    keys = (prefixes << 3 | np.minimum(size - positions, depth)) << _BITS | positions
    while len(keys):
        keys.sort()
        suffix_array[positions] = suffixes = keys & _LOW_BITS
        starts, lengths = runs(keys >> _BITS)
        ranks[suffixes] = group_ranks = np.repeat(positions[starts] + lengths, lengths)
        unsorted = np.flatnonzero(np.repeat(lengths > 1, lengths))
        positions = positions[unsorted]
        suffixes = suffixes[unsorted]
        keys = (
            group_ranks[unsorted] << _BITS | ranks[suffixes + depth]
        ) << _BITS | suffixes
        depth *= 2
    return suffix_array


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP length with the previous sorted suffix, capped at ``limit`` bytes.

    As in Kasai et al. (2001), suffixes are visited in text order and each comparison resumes from
    the previous LCP minus one. The text is split into lanes that are processed in lockstep.
    """
    size = len(data)
    words = sliding_uint64(data, extra=1)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.zeros(size, np.int32)
    lane_lcp = np.zeros(size // _LANE_BYTES + 1, np.int64)
    for step in range(min(_LANE_BYTES, size)):
        current = np.arange(step, size, _LANE_BYTES)
        previous = predecessors[step::_LANE_BYTES].astype(np.int64)
        max_lcp = np.minimum(size - np.maximum(current, previous), limit)
        lane_lcp = np.clip(lane_lcp[: len(current)] - 1, 0, max_lcp)
        lanes = slice(None)
        while len(lengths := lane_lcp[lanes]):
            diff_bits = (
                words[current[lanes] + lengths] ^ words[previous[lanes] + lengths]
            )
            lengths = lengths + (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3)
            lane_lcp[lanes] = np.minimum(lengths, max_lcp[lanes])
            lanes = np.arange(len(current))[lanes][
                (diff_bits == 0) & (lengths < max_lcp[lanes])
            ]
        lcp[step::_LANE_BYTES] = lane_lcp
    return lcp[suffix_array]
