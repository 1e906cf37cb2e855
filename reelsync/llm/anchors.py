"""Content-defined anchors: identical byte strings get the same anchor regardless of position.

A string's anchor is the minimum hash over its fixed-length n-grams (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Adjacent windows usually share an anchor, so a text has far fewer anchors than
windows, and a window can only be a duplicate if its anchor is also repeated.
"""

import numpy as np

from reelsync.llm.arrays import sliding_uint64, runs, splitmix64

_HASH_BATCH_SIZE = 1 << 15


def hash_substrings(
    data: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes at each position in ``starts``."""
    words = sliding_uint64(data)
    hashes = words[starts] << (8 * max(8 - length, 0))
    for offset in range(length - 8, 0, -8):
        hashes = (hashes ^ (hashes >> 32)) * 0x9E3779B97F4A7C15 + words[offset:][starts]
    return splitmix64(hashes)


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor of every full ``length``-byte sliding window."""
    ngram_size = min(length, max(8, length // 2 - 1))
    hashes = hash_substrings(data, slice(len(data) - ngram_size + 1), ngram_size)
    covered = 1
    while step := min(covered, length - ngram_size + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def split_runs_by_anchor(
    data: np.ndarray, offsets: np.ndarray, length: int, max_run_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text's ``length``-byte sliding windows into runs that share an anchor.

    Returns each run's start offset, window count (at most ``max_run_length``) and anchor.
    """
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    splits = np.sort(np.append(offsets, start_limits))
    step = min(max_run_length, _HASH_BATCH_SIZE)
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for base in range(0, len(data) - length + 1, step):
        min_hashes = _compute_anchors(data[base : base + step + length - 1], length)
        is_split = np.zeros(len(min_hashes), bool)
        is_split[runs(min_hashes)[0]] = True
        is_split[
            splits[slice(*np.searchsorted(splits, (base, base + len(min_hashes))))]
            - base
        ] = True
        starts = np.flatnonzero(is_split)
        results.append(
            (base + starts, np.diff(starts, append=len(min_hashes)), min_hashes[starts])
        )
    starts, counts, anchors = map(np.concatenate, zip(*results))
    in_bounds = starts < start_limits[np.searchsorted(offsets, starts, "right") - 1]
    return starts[in_bounds], counts[in_bounds], splitmix64(anchors[in_bounds])
