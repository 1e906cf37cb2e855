"""Near-duplicate document detection using bit-sliced comparison of SimHash fingerprints.

Exact duplicates share a fingerprint and are compared once. Distinct fingerprints are bucketed using
the pigeonhole principle, so no near-duplicate pair is missed. Oversized buckets are split
repeatedly on their remaining bits until they fit the size limit.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelsync.llm.arrays import (
    unpack_bits,
    slice_by_size,
    lengths_to_offsets,
    pack_bits,
    concat_ranges,
)
from reelsync.llm.batches import with_arrow_columns
from reelsync.operators.graphs import connected_components
from reelsync.operators.groups import skew_join, union_all
from reelsync.sources.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 2
BUCKET_SIZE = 4096
_SEED = 42
_BATCH_SIZE = 1 << 16
_ALL_LANES = np.uint64(2**64 - 1)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _BATCH_SIZE]).sum(
            axis=0, dtype=np.uint32
        )
    return pack_bits(bit_counts > len(hashes) // 2).view(np.int64).item()


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``: the bits set in over half of the XXH64 hashes of the word shingles.

    Only A to Z are lower-cased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is a single shingle. Null, empty or blank text has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        encoded_texts = texts.cast(pa.binary()).to_pylist()
        return [
            [_compute_fingerprint(text or b"", shingle_words) for text in encoded_texts]
        ]

    return with_arrow_columns(
        docs, ["text"], compute_fingerprints, "fingerprint bigint"
    )


def _split_buckets(members: DataFrame, radius: int) -> DataFrame:
    """Replicate each member to ``radius + 1`` sub-buckets, one per band of its unmasked bits.

    Two fingerprints within Hamming distance ``radius`` match on at least one band.
    """
    unmasked_bits = "filter(sequence(0, 63), bit -> getbit(mask, bit) = 0)"
    band_bits = f"filter(free, (bit, place) -> place % {radius + 1} = share)"
    refined_masks = (
        members.select("mask")
        .distinct()
        .selectExpr(
            "mask",
            f"{unmasked_bits} AS free",
            f"explode(sequence(0, {radius})) AS share",
        )
        .selectExpr(
            "mask",
            f"aggregate({band_bits}, mask, (m, bit) -> m | shiftleft(1L, bit)) AS new",
        )
    )
    return skew_join(members, refined_masks, "mask").selectExpr(
        "fingerprint", "new AS mask", "fingerprint & new AS bits"
    )


def _build_buckets(fingerprints: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Group fingerprints into ``members`` arrays of size 2 to ``bucket_size``.

    Every pair within Hamming distance ``radius`` shares at least one bucket.
    """
    bands = np.arange(64) % (radius + 1) == np.arange(radius + 1)[:, None]
    masks = [
        F.lit(mask).cast("bigint") for mask in pack_bits(bands).view(np.int64).tolist()
    ]
    members = fingerprints.select(
        "fingerprint", F.explode(F.array(*masks)).alias("mask")
    )
    members = members.selectExpr("*", "fingerprint & mask AS bits")
    bucket_keys = ["mask", "bits"]
    finalised_members = []
    while True:
        oversized = materialize(
            members.groupBy(*bucket_keys).count().filter(f"count > {bucket_size}")
        )
        if oversized.isEmpty():
            break
        finalised_members.append(
            skew_join(members, oversized, bucket_keys, "left_anti")
        )
        members = _split_buckets(
            materialize(skew_join(members, oversized, bucket_keys, "left_semi")), radius
        )
    return (
        union_all([*finalised_members, members])
        .groupBy(*bucket_keys)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
        .select("members")
    )


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return _ALL_LANES << np.clip(lane, 0, 64).astype(np.uint64)


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs ``i < j < ends[i]`` within Hamming distance ``radius``.

    A bit plane holds one bit of every fingerprint, so one machine word compares a fingerprint with
    a block of 64 others. Distances accumulate in bit-sliced counters, two planes at a time, using a
    carry-save adder. The counters are biased to overflow once a distance exceeds the radius, which
    clears that lane. A block is dropped when it has no active lanes.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    bit_planes = pack_bits(unpack_bits(padded).T).reshape(64, -1)
    n_counter_bits = max(1, radius.bit_length())
    bias = 2**n_counter_bits - 1 - radius
    rows = np.flatnonzero(np.arange(1, len(ends) + 1) < ends)
    first_block = (rows + 1) >> 6
    n_blocks = ((ends[rows] - 1) >> 6) - first_block + 1
    for row_slice in slice_by_size(n_blocks, _BATCH_SIZE):
        row = np.repeat(rows[row_slice], n_blocks[row_slice])
        block = concat_ranges(first_block[row_slice], n_blocks[row_slice])
        lanes = _lane_mask_from(row + 1 - 64 * block) & ~_lane_mask_from(
            ends[row] - 64 * block
        )
        counter_bits = [
            np.full(len(row), _ALL_LANES * (bias >> i & 1))
            for i in range(n_counter_bits)
        ]
        for bit in range(0, 64, 2):
            queries = fingerprints[row]
            a, b = (
                bit_planes[plane][block] ^ -(queries >> plane & 1)
                for plane in (bit, bit + 1)
            )
            carry = (a & b) | (counter_bits[0] & (a ^ b))
            counter_bits[0] ^= a ^ b
            for i in range(1, n_counter_bits):
                counter_bits[i], carry = (
                    counter_bits[i] ^ carry,
                    counter_bits[i] & carry,
                )
            lanes &= ~carry
            active = np.flatnonzero(lanes)
            if len(active) < len(row):
                row, block, lanes, *counter_bits = (
                    x[active] for x in (row, block, lanes, *counter_bits)
                )
        match_indices, lane = np.nonzero(unpack_bits(lanes))
        yield row[match_indices], 64 * block[match_indices] + lane


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place, using union-find with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _iter_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each bucket's near-duplicates, at most one edge per member."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for row_slice in slice_by_size(sizes, _BATCH_SIZE):
            members = batch["members"][row_slice].flatten().to_numpy()
            ends = np.repeat(lengths_to_offsets(sizes[row_slice])[1:], sizes[row_slice])
            roots = np.arange(len(members))
            for left, right in find_close_pairs(members.view(np.uint64), ends, radius):
                _union_sets(roots, left, right)
            is_non_root = members != members[roots]
            yield pa.record_batch(
                {"a": members[is_non_root], "b": members[roots][is_non_root]}
            )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Texts without words have fingerprint zero and
    are matched like any other. Duplicate rows are preserved. ``component_id`` is null only if every
    ``doc_id`` in the component is null. Pairwise comparison is limited to buckets of at most
    ``bucket_size`` fingerprints.
    """
    if radius < 0 or 2**radius > bucket_size:
        raise ValueError(
            "radius must not be negative, and bucket_size must be 2 ** radius or more"
        )
    doc_fingerprints = with_fingerprint(docs.select("doc_id", "text"), shingle_words)
    doc_fingerprints = materialize(doc_fingerprints.drop("text"))
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    edges = _build_buckets(distinct_fingerprints, radius, bucket_size).mapInArrow(
        partial(_iter_spanning_edges, radius=radius), "a bigint, b bigint"
    )
    components = connected_components(materialize(edges)).toDF(
        "fingerprint", "component"
    )
    component_members = materialize(
        distinct_fingerprints.join(components, "fingerprint")
    )
    component_ids = component_members.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    labelled_members = skew_join(component_members, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    groups = distinct_fingerprints.join(
        labelled_members, "fingerprint", "left"
    ).selectExpr("fingerprint", "coalesce(component_id, first) AS component_id")
    return skew_join(doc_fingerprints, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Drop near-duplicates, keeping rows whose ``doc_id`` is null or the smallest in its group."""
    groups = group_near_duplicates(docs, shingle_words, radius)
    duplicate_ids = materialize(
        groups.filter("doc_id <> component_id").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
