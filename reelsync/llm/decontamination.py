"""Detect benchmark contamination in documents using SimHash over sliding windows.

A window with the same word count as a benchmark item is a candidate if their fingerprints are
within a Hamming distance of ``radius``. Multi-index hashing finds every such pair (Norouzi, Punjani
and Fleet, "Fast search in Hamming space with multi-index hashing", 2012). A candidate is a match if
the weighted Jaccard similarity of the two multisets of word shingles meets the threshold.

The index is shipped to the executors, so document text is never shuffled.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.llm.arrays import (
    unpack_bits,
    slice_by_size,
    merge_spans,
    pack_bits,
    concat_ranges,
    runs,
    splitmix64,
)
from reelsync.llm.batches import with_arrow_columns
from reelsync.llm.words import TokenizedTexts, split_words
from reelsync.operators.groups import skew_join, union_all
from reelsync.operators.ordering import partition_by_range, with_preceding_aggregate
from reelsync.sources.scratch import materialize

_MATCH_SCHEMA = "item_id: bigint, similarity: double, distance: int, first_word: bigint, n_words: bigint"
_WINDOW_BATCH_SIZE = 4096
_PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a window to an item, and the byte limit on item text per index.

    A quotation missing a ninth of its item still has a similarity of 0.8. Its fingerprint then
    differs by about nine bits, and the default radius is three standard deviations above that.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 17
    index_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 <= self.radius <= 64
        ):
            raise ValueError(f"{self} is out of range")


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the shingle of ``width`` words starting at each position."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_shingles, np.uint64)
    for shift in range(width):
        hashes = hashes * 0x9E3779B97F4A7C15 + word_hashes[shift : shift + n_shingles]
    return hashes


def compute_window_fingerprints(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each window, sharing cumulative bit counts where windows overlap."""
    span_starts, span_ends = merge_spans(starts, starts + lengths)
    positions = concat_ranges(span_starts, span_ends - span_starts)
    bit_counts = np.zeros((len(positions) + 1, 64), np.int32)
    np.cumsum(
        unpack_bits(word_hashes[positions]), axis=0, dtype=np.int32, out=bit_counts[1:]
    )
    idx = np.searchsorted(positions, starts)
    return pack_bits(
        2 * (bit_counts[idx + lengths] - bit_counts[idx]) > lengths[:, None]
    )


class HammingIndex:
    """Index for finding all fingerprints of a given window size within a Hamming radius.

    The bits are split into ``radius // 2 + 1`` blocks, so a pair within the radius differs by at
    most one bit in some block. Each block is probed unchanged and with each single bit flipped.
    """

    def __init__(
        self, fingerprints: np.ndarray, sizes: np.ndarray, radius: int
    ) -> None:
        n_blocks = radius // 2 + 1
        bit_to_block = np.arange(64) % n_blocks
        self.fingerprints = fingerprints
        self.sizes = sizes
        self.radius = radius
        masks = pack_bits(bit_to_block == np.arange(n_blocks)[:, None])
        self.masks = np.append(masks, masks[bit_to_block])
        self.flips = np.append(np.zeros_like(masks), pack_bits(np.eye(64, dtype=bool)))
        keys = self._keys(fingerprints, sizes)[:, :n_blocks].ravel()
        order = np.argsort(keys)
        self.firsts, self.counts = runs(keys[order])
        self.buckets = pd.Index(keys[order][self.firsts])
        self.entries = order // n_blocks

    def _keys(self, fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        blocks = (fingerprints[:, None] ^ self.flips) & self.masks
        return (
            blocks
            + splitmix64(self.masks)
            + splitmix64(sizes.astype(np.uint64))[:, None]
        )

    def search(
        self, fingerprints: np.ndarray, sizes: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return ``(distance, query index, entry index)`` for every hit, sorted by distance."""
        buckets = self.buckets.get_indexer(self._keys(fingerprints, sizes).ravel())
        probes = np.flatnonzero(buckets >= 0)
        starts = self.firsts[buckets[probes]]
        counts = self.counts[buckets[probes]]
        hits = set()
        for batch in slice_by_size(counts, _PAIR_BATCH_SIZE):
            query_idx = np.repeat(probes[batch] // len(self.masks), counts[batch])
            entry_idx = self.entries[concat_ranges(starts[batch], counts[batch])]
            distance = np.bitwise_count(
                fingerprints[query_idx] ^ self.fingerprints[entry_idx]
            )
            is_hit = (distance <= self.radius) & (
                sizes[query_idx] == self.sizes[entry_idx]
            )
            hits.update(
                zip(
                    *(
                        column[is_hit].tolist()
                        for column in (distance, query_idx, entry_idx)
                    )
                )
            )
        return sorted(hits)


class _ItemIndex:
    """Index of the benchmark items whose shingles have ``width`` words."""

    def __init__(
        self, items: pa.Table, width: int, max_weight: float, matching: MatchConfig
    ) -> None:
        self.width = width
        self.top_weight = max_weight
        self.threshold = matching.threshold
        self.ids = items["item_id"].to_pylist()
        self.weights = items["weights"].combine_chunks()
        self.words = split_words(items["text"].combine_chunks())
        hashes = self.words.hashes()
        starts = self.words.offsets
        sizes = np.diff(self.words.offsets)
        fingerprints = [
            compute_window_fingerprints(hashes, starts[batch], sizes[batch])
            for batch in slice_by_size(sizes, 16 * _WINDOW_BATCH_SIZE)
        ]
        self.hamming = HammingIndex(
            np.concatenate(fingerprints), sizes, matching.radius
        )
        self.sizes = np.unique(sizes).tolist()
        shingles = _hash_shingles(hashes, width)[
            concat_ranges(starts[:-1], sizes - width + 1)
        ]
        self.shift = 64 - max(20, len(shingles).bit_length() + 3)
        self.is_known = np.zeros(1 << (64 - self.shift), bool)
        self.is_known[shingles >> self.shift] = True

    def _windows(self, offsets: np.ndarray, known_pos: np.ndarray) -> np.ndarray:
        """Return the text index, start and size of each item-sized sliding window that could match.

        Unknown shingles have the maximum weight, so a window's similarity to any item is at most
        the fraction of its shingles in ``known_pos``. Pruning on that bound loses no matches.
        """
        min_starts = np.append(0, known_pos[:-1] + 1)
        starts = []
        for size in self.sizes:
            n_shingles = size - self.width + 1
            last_pos = known_pos[
                max(1, math.ceil(self.threshold * n_shingles - 1e-6)) - 1 :
            ]
            first_idx = np.flatnonzero(
                last_pos - known_pos[: len(last_pos)] < n_shingles
            )
            lower_bounds = np.maximum(
                last_pos[first_idx] - n_shingles + 1, min_starts[first_idx]
            )
            starts.append(
                concat_ranges(lower_bounds, known_pos[first_idx] - lower_bounds + 1)
            )
        starts, sizes = np.concatenate(starts), np.repeat(
            self.sizes, list(map(len, starts))
        )
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        return np.stack((text_indices, starts, sizes))[
            :, starts + sizes <= offsets[text_indices + 1]
        ]

    def _short_texts(self, offsets: np.ndarray, known_pos: np.ndarray) -> np.ndarray:
        """Return whole-text candidates in the format of ``_windows``, one per larger item size."""
        n_words = np.diff(offsets)
        n_known = np.diff(np.searchsorted(known_pos, offsets))
        min_known = self.threshold * (n_words - self.width + 1) - 1e-6
        candidates = np.flatnonzero((n_words >= self.width) & (n_known >= min_known))
        idx, size_idx = np.nonzero(n_words[candidates, None] < self.sizes)
        return np.stack(
            (candidates[idx], offsets[candidates[idx]], np.take(self.sizes, size_idx))
        )

    def _shingles(self, words: TokenizedTexts, start: int, size: int) -> list[tuple]:
        tokens = words.strings()[start : start + size].to_pylist()
        return list(zip(*(tokens[shift:] for shift in range(self.width))))

    def _similarity(
        self, words: TokenizedTexts, start: int, size: int, item_idx: int
    ) -> float:
        shingles = self._shingles(
            self.words, self.words.offsets[item_idx], self.hamming.sizes[item_idx]
        )
        weights = dict(zip(shingles, self.weights[item_idx].as_py(), strict=True))
        item_counts = Counter(shingles)
        window_counts = Counter(self._shingles(words, start, size))
        intersection_weight, union_weight = (
            math.fsum(
                n * weights.get(shingle, self.top_weight)
                for shingle, n in counts.items()
            )
            for counts in (item_counts & window_counts, item_counts | window_counts)
        )
        return round(intersection_weight / union_weight, 12)

    def matches(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[tuple[int, tuple]]:
        """Yield ``(text index, best match)`` for each item found in each text."""
        slots = (_hash_shingles(hashes, self.width) >> self.shift).view(np.int64)
        known_pos = np.flatnonzero(self.is_known[slots])
        windows = self._windows(words.offsets, known_pos), self._short_texts(
            words.offsets, known_pos
        )
        text_indices, starts, sizes = np.hstack(windows)
        lengths = np.minimum(sizes, words.offsets[text_indices + 1] - starts)
        best_matches = {}
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            fingerprints = compute_window_fingerprints(
                hashes, starts[batch], lengths[batch]
            )
            for distance, window_idx, item_idx in self.hamming.search(
                fingerprints, sizes[batch]
            ):
                text_idx, start, size = (
                    int(x[batch_start + window_idx])
                    for x in (text_indices, starts, lengths)
                )
                current_best = best_matches.get((text_idx, item_idx), (self.threshold,))
                if current_best[:2] != (1.0, 0):
                    candidate = (
                        self._similarity(words, start, size, item_idx),
                        -distance,
                        -start,
                        size,
                    )
                    if candidate > current_best:
                        best_matches[text_idx, item_idx] = candidate
        for (text_idx, item_idx), (
            similarity,
            neg_distance,
            neg_start,
            size,
        ) in best_matches.items():
            yield text_idx, (
                self.ids[item_idx],
                similarity,
                -neg_distance,
                -neg_start - words.offsets[text_idx],
                size,
            )


def _compute_item_weights(
    benchmark: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, float]:
    """Return distinct items that contain words, with shingle IDF weights, and the maximum weight."""

    def compute_shingles(texts: pa.Array) -> list:
        words = split_words(texts)
        hashes_by_text = np.split(words.hashes(), words.offsets[1:-1])
        widths = [
            min(matching.shingle_words, len(word_hashes))
            for word_hashes in hashes_by_text
        ]
        return [
            widths,
            [
                hashes.view(np.int64)
                for hashes in map(_hash_shingles, hashes_by_text, widths)
            ],
        ]

    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    items = with_arrow_columns(
        items, ["text"], compute_shingles, "width int, shingles array<bigint>"
    )
    items = materialize(
        items.where("width > 0").withColumn("no", F.monotonically_increasing_id())
    )
    n_items = items.count()
    item_shingles = items.selectExpr("no", "posexplode(shingles) AS (place, shingle)")
    weights = item_shingles.groupBy("shingle").agg(
        F.log1p(n_items / F.count_distinct("no")).alias("weight")
    )
    item_weights = (
        skew_join(item_shingles, weights, "shingle")
        .groupBy("no")
        .agg(
            F.expr("sort_array(collect_list(struct(place, weight))).weight AS weights")
        )
    )
    return items.drop("shingles").join(item_weights, "no"), math.log1p(n_items)


def _iter_item_shards(items: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    """Yield the items in shards whose text exceeds ``index_bytes`` by at most one item."""
    partitioned = partition_by_range(
        items.withColumn("every", F.lit(0)), ["every"], ["no"]
    )
    with_offsets = with_preceding_aggregate(
        partitioned, ["every"], "before", F.sum, F.octet_length("text")
    )
    total_bytes = partitioned.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    for shard in range(total_bytes // index_bytes + 1):
        yield with_offsets.where(
            f"coalesce(before, 0) DIV {index_bytes} = {shard}"
        ).toArrow()


def _scan(
    docs: DataFrame, items: pa.Table, max_weight: float, matching: MatchConfig
) -> DataFrame:
    widths = items["width"].to_numpy()
    indexes = [
        _ItemIndex(items.filter(widths == width), width, max_weight, matching)
        for width in np.unique(widths).tolist()
    ]

    def match_batch(texts: pa.Array) -> list:
        words = split_words(texts)
        hashes = words.hashes()
        matches_by_text = [[] for _ in range(len(texts))]
        for index in indexes:
            for text_idx, match in index.matches(words, hashes):
                matches_by_text[text_idx].append(match)
        return [matches_by_text]

    scanned = with_arrow_columns(
        docs, ["text"], match_batch, f"matches array<struct<{_MATCH_SCHEMA}>>"
    )
    return materialize(scanned.selectExpr("doc_id", "inline(matches)"))


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per benchmark item ``(item_id, text)`` found in each row of ``docs``.

    The columns are ``doc_id``, ``item_id``, and the best window's ``similarity``, Hamming
    ``distance``, ``first_word`` and ``n_words``. Ties are broken by smaller distance, then earlier
    window. Case and punctuation are ignored. Shingles have the IDF weight
    ``ln(1 + items / items containing the shingle)``, which downweights common phrases. A shingle
    that appears in no item is weighted as if it appeared in one.

    An item shorter than a shingle must occur in full. A document shorter than an item is treated as
    a single window. Null and empty texts never match, on either side. Duplicate items count once,
    and null ids are reported as null. Documents are scanned once per ``index_bytes`` of benchmark
    text.
    """
    items, max_weight = _compute_item_weights(benchmark, matching)
    texts = docs.select("doc_id", "text")
    return union_all(
        _scan(texts, shard, max_weight, matching)
        for shard in _iter_item_shards(items, matching.index_bytes)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` has a benchmark match; null ids compare equal.

    ``originals`` contains the unedited texts. Matches there also count, because an edit can leave
    a partial quotation that is too short to match.
    """
    versions = [docs] if originals is None else [docs, originals]
    texts = union_all(version.select("doc_id", "text") for version in versions)
    contaminated_ids = (
        find_benchmark_matches(texts, benchmark, matching).select("doc_id").distinct()
    )
    contaminated_ids = materialize(contaminated_ids)
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )
