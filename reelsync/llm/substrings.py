"""Exact substring deduplication across documents, using sharded suffix arrays.

1. Documents are grouped into bundles, and short tags of their anchors are shuffled. Text whose
   anchors occur in no other document cannot be a duplicate and is not processed further.
2. The remaining text is partitioned by anchor, so all occurrences of a substring are in one group.
   Substrings around a hot anchor (one in very many documents) are hash-partitioned individually.
3. Each group is processed shard by shard. A shard's suffix array and LCP array give its distinct
   substrings in sorted order, which are merged by binary search into the index of earlier shards.
4. Every occurrence outside a substring's first document is shuffled back to its bundle and removed.

Hashes are only used for routing; duplicates are confirmed by comparing the actual bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelsync.llm.anchors import split_runs_by_anchor, hash_substrings
from reelsync.llm.arrays import (
    slice_by_size,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)
from reelsync.llm.batches import (
    arrow_schema,
    to_binary_array,
    flatten_bytes,
    to_utf8_bytes,
)
from reelsync.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    compute_lcp_array,
    build_suffix_array,
)

MIN_MATCH_BYTES = 50

_TAGS_SCHEMA = "bucket bigint, bundle bigint, tag array<int>, n_docs array<int>"
_SHARED_ANCHORS_SCHEMA = (
    "bundle bigint, bucket bigint, tag array<int>, is_hot array<boolean>"
)
_PASSAGES_SCHEMA = """group bigint, bundle bigint, doc array<bigint>, start array<bigint>,
    size array<int>, text binary"""
_REMOVALS_SCHEMA = "bundle bigint, start array<bigint>, size array<int>"
_RESULT_SCHEMA = """doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>,
    kept binary"""

# Location of a passage; ``start`` is a byte offset within its bundle.
_LOCATION_DTYPE = np.dtype(
    [("bundle", "i8"), ("doc", "i8"), ("start", "i8"), ("size", "i4")], align=True
)
_MAX_DOC_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class ShardingConfig:
    """Settings that control how much data a task holds at a time. They do not affect results.

    Bundle, bucket and group sizes are measured in the bytes of input corpus that each covers.
    """

    bundle_bytes: int = 4 << 20
    bucket_bytes: int = 16 << 20
    group_bytes: int = 2 << 20
    shard_bytes: int = 256 << 10
    hot_documents: int = 20_000


@dataclass(frozen=True)
class _DedupPlan:
    length: int
    sharding: ShardingConfig
    n_buckets: int
    n_groups: int
    passage_schema: pa.Schema
    result_schema: pa.Schema


def _pack_by_key(
    name: str, keys: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack values into lists, one row per key, which shuffles far cheaper than a row per value."""
    order = np.argsort(keys, kind="stable")
    starts, lengths = runs(keys[order])
    return {name: pa.array(keys[order[starts]])} | {
        column: pa.ListArray.from_arrays(lengths_to_offsets(lengths), values[order])
        for column, values in columns.items()
    }


def _unpack_columns(
    packed: pa.Table | pa.RecordBatch, list_col: str, *names: str
) -> list[np.ndarray]:
    """Explode the named columns to one value per element of ``list_col``, repeating scalars."""
    lengths = np.asarray(pc.list_value_length(packed[list_col]))
    return [
        (
            np.asarray(pc.list_flatten(column))
            if pa.types.is_list(column.type)
            else np.repeat(np.asarray(column), lengths)
        )
        for column in packed.select(list(names)).columns
    ]


class _DocumentBundle:
    """Documents concatenated in a deterministic order, so offsets are the same in every task."""

    def __init__(self, docs: pa.Table) -> None:
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["bundle"][0].cast(pa.int64())
        self.data, self.offsets = flatten_bytes(self.docs["text"].combine_chunks())

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def runs(self, plan: _DedupPlan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's start, substring count and anchor, packed as ``bucket << 32 | tag``."""
        max_run_length = plan.sharding.shard_bytes - plan.length + 1
        starts, counts, anchors = split_runs_by_anchor(
            self.data, self.offsets, plan.length, max_run_length
        )
        return starts, counts, (anchors % (plan.n_buckets << 32)).view(np.int64)


def _count_anchors(plan: _DedupPlan, bundle: _DocumentBundle) -> pa.Table:
    """Count the bundle's documents per distinct anchor, and pack the counts by bucket."""
    starts, _, anchors = bundle.runs(plan)
    order = np.argsort(anchors, kind="stable")
    anchors = anchors[order][runs(anchors[order], bundle.rows_at(starts)[order])[0]]
    run_starts, n_docs = runs(anchors)
    anchors = anchors[run_starts]
    n_docs = n_docs.astype(np.int32)
    packed = _pack_by_key(
        "bucket", anchors >> 32, tag=anchors.astype(np.int32), n_docs=n_docs
    )
    return pa.table(packed | {"bundle": pa.repeat(bundle.number, len(packed["tag"]))})


def _find_shared_anchors(plan: _DedupPlan, bucket: pa.Table) -> pa.Table:
    """Return this bucket's anchors that occur in more than one document, packed by bundle."""
    bundles, tags, n_docs = _unpack_columns(bucket, "tag", "bundle", "tag", "n_docs")
    tag_codes = pa.array(tags).dictionary_encode().indices.to_numpy()
    doc_counts = np.bincount(tag_codes, n_docs)[tag_codes]
    is_shared = doc_counts > 1
    is_hot = doc_counts > plan.sharding.hot_documents
    packed = _pack_by_key(
        "bundle", bundles[is_shared], tag=tags[is_shared], is_hot=is_hot[is_shared]
    )
    bucket_id = bucket["bucket"][0].cast(pa.int64())
    return pa.table(packed | {"bucket": pa.repeat(bucket_id, len(packed["tag"]))})


def _flag_duplicate_passages(passages: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the passages that duplicate one from a document with a smaller id."""
    passage_codes = passages.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(passage_codes), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, passage_codes, doc_ids)
    return doc_ids > min_doc_ids[passage_codes]


def _assign_passage_groups(
    plan: _DedupPlan, bundle: _DocumentBundle, shared_anchors: pa.Table
) -> list[np.ndarray]:
    """Return the group, start and size of each candidate duplicate passage, sorted by group."""
    starts, counts, anchors = bundle.runs(plan)
    buckets, tags, is_hot = _unpack_columns(
        shared_anchors, "tag", "bucket", "tag", "is_hot"
    )
    shared_keys = buckets << 32 | tags.view(np.uint32)
    regular_runs, hot_runs = (
        np.flatnonzero(pc.is_in(anchors, pa.array(shared_keys[mask])))
        for mask in (~is_hot, is_hot)
    )
    hot_starts = concat_ranges(starts[hot_runs], counts[hot_runs])
    hashes = hash_substrings(bundle.data, hot_starts, plan.length)
    keys = np.append(anchors[regular_runs], hashes.view(np.int64))
    sizes = np.append(counts[regular_runs], np.ones_like(hot_starts)) + plan.length - 1
    assignments = (
        keys % plan.n_groups,
        np.append(starts[regular_runs], hot_starts),
        sizes.astype(np.int32),
    )
    order = np.lexsort((keys, assignments[0]))
    return [column[order] for column in assignments]


def _partition_passages(
    plan: _DedupPlan, bundle: _DocumentBundle, shared_anchors: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield the bundle's candidate passages, packed by group.

    Duplicates within the bundle are resolved locally. They are sent without text to a group derived
    from the bundle id, so a very common passage does not skew a single group.
    """
    assignments = _assign_passage_groups(plan, bundle, shared_anchors)
    doc_ids = bundle.docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
    for row_slice in slice_by_size(assignments[2], plan.sharding.bundle_bytes):
        groups, starts, sizes = (column[row_slice] for column in assignments)
        passage_doc_ids = doc_ids[bundle.rows_at(starts)]
        passages = to_binary_array(
            bundle.data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
        )
        is_duplicate = _flag_duplicate_passages(passages, passage_doc_ids)
        groups[is_duplicate] = bundle.number.as_py() % plan.n_groups
        for has_text, mask in ((True, ~is_duplicate), (False, is_duplicate)):
            rows = _pack_by_key(
                "group",
                groups[mask],
                doc=passage_doc_ids[mask],
                start=starts[mask],
                size=sizes[mask],
            )
            rows["bundle"] = pa.repeat(bundle.number, len(rows["group"]))
            rows["text"] = pa.nulls(len(rows["group"]))
            if has_text:
                data, offsets = flatten_bytes(passages.filter(mask))
                rows["text"] = to_binary_array(data, offsets[rows["size"].offsets])
            yield pa.record_batch(rows, plan.passage_schema)


class _SortedStringIndex:
    """Sorted index of the distinct substrings merged so far, with the smallest doc id of each."""

    def __init__(self, length: int) -> None:
        self.strings = np.zeros(0, f"S{length}")
        self.numbers, self.first_docs = np.zeros((2, 0), np.int64)

    def merge(self, strings: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Upsert a shard's sorted substrings and return their stable indices in ``first_docs``."""
        positions = np.searchsorted(self.strings, strings)
        exists = positions < len(self.strings)
        exists[exists] = self.strings[positions[exists]] == strings[exists]
        string_ids = len(self.first_docs) + np.cumsum(~exists) - 1
        string_ids[exists] = self.numbers[positions[exists]]
        self.strings = np.insert(self.strings, positions[~exists], strings[~exists])
        self.numbers = np.insert(self.numbers, positions[~exists], string_ids[~exists])
        self.first_docs = np.append(self.first_docs, doc_ids[~exists])
        self.first_docs[string_ids] = np.minimum(self.first_docs[string_ids], doc_ids)
        return string_ids


def _index_shard(
    data: np.ndarray, locations: np.ndarray, length: int, index: _SortedStringIndex
) -> np.ndarray:
    """Merge a shard's substrings into ``index`` and return each occurrence's id in text order."""
    counts = locations["size"] - length + 1
    starts = concat_ranges(lengths_to_offsets(locations["size"])[:-1], counts)
    occurrence_by_offset = np.full(len(data), -1, np.int32)
    occurrence_by_offset[starts] = np.arange(len(starts))

    suffix_array = build_suffix_array(data)
    prefix_ranks = np.cumsum(compute_lcp_array(data, suffix_array, length) < length)
    occurrences = occurrence_by_offset[suffix_array]
    valid_indices = np.flatnonzero(occurrences >= 0)
    occurrences, (run_starts, run_lengths) = occurrences[valid_indices], runs(
        prefix_ranks[valid_indices]
    )

    strings = sliding_window_view(data, length)[starts[occurrences[run_starts]]].view(
        f"S{length}"
    )
    min_doc_ids = np.minimum.reduceat(
        np.repeat(locations["doc"], counts)[occurrences], run_starts
    )
    string_ids = np.empty(len(starts), np.int64)
    string_ids[occurrences] = np.repeat(
        index.merge(strings.ravel(), min_doc_ids), run_lengths
    )
    return string_ids


def _build_removal_batch(locations: np.ndarray) -> pa.RecordBatch:
    columns = {"start": locations["start"], "size": locations["size"]}
    return pa.record_batch(_pack_by_key("bundle", locations["bundle"], **columns))


def _find_duplicate_spans(
    plan: _DedupPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of a group's passages whose substrings also occur in an earlier document."""
    index = _SortedStringIndex(plan.length)
    shards = []
    for batch in batches:
        locations = np.rec.fromarrays(
            _unpack_columns(batch, "size", *_LOCATION_DTYPE.names),
            dtype=_LOCATION_DTYPE,
        )
        has_text = np.repeat(
            np.asarray(batch["text"].is_valid()), batch["size"].value_lengths()
        )
        known_duplicates = locations[~has_text]
        locations = locations[has_text]
        passages = to_binary_array(
            flatten_bytes(batch["text"])[0], lengths_to_offsets(locations["size"])
        )
        is_duplicate = _flag_duplicate_passages(passages, locations["doc"])
        yield _build_removal_batch(np.append(known_duplicates, locations[is_duplicate]))
        locations, (data, offsets) = locations[~is_duplicate], flatten_bytes(
            passages.filter(~is_duplicate)
        )
        for row_slice in slice_by_size(locations["size"], plan.sharding.shard_bytes):
            shard = data[offsets[row_slice.start] : offsets[row_slice.stop]]
            shards.append(
                (
                    locations[row_slice],
                    _index_shard(shard, locations[row_slice], plan.length, index),
                )
            )
    if shards:
        locations, string_ids = map(np.concatenate, zip(*shards))
        counts = locations["size"] - plan.length + 1
        passage_indices = parent_indices(counts)
        is_duplicate_string = (
            locations["doc"][passage_indices] > index.first_docs[string_ids]
        )
        run_starts, run_lengths = runs(passage_indices, is_duplicate_string)
        spans = locations[passage_indices[run_starts]]
        spans["start"] += (
            run_starts - lengths_to_offsets(counts)[passage_indices[run_starts]]
        )
        spans["size"] = run_lengths + plan.length - 1
        yield _build_removal_batch(spans[is_duplicate_string[run_starts]])


def _apply_removals(
    plan: _DedupPlan, bundle: _DocumentBundle, removals: pa.Table
) -> pa.Table:
    """Apply ``removals`` and return each document's merged removed spans and remaining bytes."""
    starts, sizes = _unpack_columns(removals, "size", "start", "size")
    # A gap of one byte between documents keeps their spans from merging.
    starts = starts + bundle.rows_at(starts)
    padded_offsets = bundle.offsets + np.arange(len(bundle.offsets))
    starts, ends = merge_spans(starts, starts + sizes)
    span_offsets = np.searchsorted(starts, padded_offsets)
    rows = parent_indices(np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[rows], ends - padded_offsets[rows]], ["start", "end"]
    )
    boundaries = np.concatenate(
        ([0], np.ravel([starts - rows, ends - rows], "F"), [len(bundle.data)])
    )
    remaining_bytes = bundle.data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    columns = {
        "doc_id": bundle.docs["doc_id"],
        "n_bytes": np.diff(bundle.offsets),
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": to_binary_array(
            remaining_bytes,
            bundle.offsets - lengths_to_offsets(ends - starts)[span_offsets],
        ),
    }
    return pa.table(columns, plan.result_schema)


def _group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group by the zero-based ``id_col``, assigning groups to partitions round-robin.

    The groups are few and of similar size, so hash partitioning would cause heavy skew.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_df = df.withColumn(id_col, F.col(id_col).cast("int"))
    return keyed_df.repartitionById(n_partitions, id_col).groupBy(id_col)


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = MIN_MATCH_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring found in an earlier document.

    Returns ``(doc_id, n_bytes, spans, kept)`` for every row: the size of the text in UTF-8, its
    maximal removed byte spans, and the remaining bytes, which may begin or end inside a character.
    Substrings are matched against the original input and never cross document boundaries. Earlier
    means a smaller ``doc_id``, so duplicates within a document, or between rows with the same id,
    are kept. A null ``doc_id`` sorts last, and null text is treated as empty.
    """
    if not 0 < length <= sharding.shard_bytes <= MAX_SHARD_BYTES:
        raise ValueError(
            f"length and shard_bytes must rise from 1 to at most {MAX_SHARD_BYTES}"
        )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    n_bundles, n_buckets, n_groups = (
        total_bytes // size + 1
        for size in (sharding.bundle_bytes, sharding.bucket_bytes, sharding.group_bytes)
    )
    plan = _DedupPlan(
        length,
        sharding,
        n_buckets,
        n_groups,
        *map(arrow_schema, (_PASSAGES_SCHEMA, _RESULT_SCHEMA)),
    )

    def partition_bundle(bundle_docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _partition_passages(plan, _DocumentBundle(bundle_docs), shared_anchors),
            plan.passage_schema,
        )

    def find_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_duplicate_spans(plan, batches)

    # The three uses of the bundles share one shuffle.
    bundle_id = F.pmod(F.xxhash64("doc_id", "text"), n_bundles)
    bundles = _group_round_robin(texts.withColumn("bundle", bundle_id), "bundle")
    tags = bundles.applyInArrow(
        lambda bundle_docs: _count_anchors(plan, _DocumentBundle(bundle_docs)),
        _TAGS_SCHEMA,
    )
    shared_anchors = _group_round_robin(tags, "bucket").applyInArrow(
        lambda bucket: _find_shared_anchors(plan, bucket), _SHARED_ANCHORS_SCHEMA
    )
    passages = bundles.cogroup(
        _group_round_robin(shared_anchors, "bundle")
    ).applyInArrow(partition_bundle, _PASSAGES_SCHEMA)
    removals = _group_round_robin(passages, "group").applyInArrow(
        find_removals, _REMOVALS_SCHEMA
    )
    return bundles.cogroup(_group_round_robin(removals, "bundle")).applyInArrow(
        lambda bundle_docs, bundle_removals: _apply_removals(
            plan, _DocumentBundle(bundle_docs), bundle_removals
        ),
        _RESULT_SCHEMA,
    )
