"""Read and write ``.warc.zst`` web archives: a dictionary frame, then one frame per record."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm import zstd_frames
from reelsync.llm.arrays import slice_by_size
from reelsync.llm.batches import arrow_schema, value_lengths, to_utf8_bytes
from reelsync.llm.warc_records import (
    RECORD_SCHEMA,
    encode_base32,
    format_record,
    parse_record,
)
from reelsync.llm.zstd_frames import (
    DICTIONARY_MAGIC,
    PADDING_MAGIC,
    CorruptFrameError,
    skippable_header,
)
from reelsync.operators.groups import skew_join
from reelsync.sources import storage
from reelsync.sources.scratch import materialize

MAX_RECORD_BYTES = 256 << 20
PAGE_ID_FIELD = "Page-ID"

_ARCHIVE_SUFFIX = ".warc.zst"
_ARCHIVE_SCHEMA = f"archive string, offset bigint, {RECORD_SCHEMA}, error string"
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 512
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_DICTIONARY_BYTES = 32 << 10
_SAMPLE_PAGES = 500
_SAMPLE_BYTES = 4096


def read_records(archive: bytes, max_bytes: int = MAX_RECORD_BYTES) -> Iterator[dict]:
    """Yield each parsed record in an archive, or its ``error``, along with the frame ``offset``."""
    decoder = zstandard.ZstdDecompressor()
    for offset, frame in zstd_frames.split_frames(archive):
        try:
            if frame is None:
                raise CorruptFrameError("truncated or unreadable frame")
            if not zstd_frames.is_skippable(frame):
                record = zstd_frames.decompress(frame, decoder, max_bytes)
                yield parse_record(record) | {"offset": offset}
            elif frame[:4] == skippable_header(DICTIONARY_MAGIC, 0)[:4]:
                if offset:
                    raise CorruptFrameError("dictionary frame after the start")
                decoder = zstd_frames.build_dictionary_decoder(frame, max_bytes)
        except CorruptFrameError as error:
            yield {"offset": offset, "error": str(error)}


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    max_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the ``.warc.zst`` files under ``path`` as one row per record. Files are not split.

    Checksums, mandatory headers, lengths and digests are validated. A record that is invalid or
    exceeds ``max_bytes`` produces a row with only ``archive``, ``offset`` and ``error``, and reading
    resumes at the next frame; with ``strict`` the job fails instead. Empty files and directories
    produce no rows. ``headers`` has lower-case keys. Revisit records have a null ``payload`` and
    report their declared size and digest. Records are not deduplicated.
    """
    schema = arrow_schema(_ARCHIVE_SCHEMA)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                for row in read_records(content.as_py(), max_bytes):
                    if strict and "error" in row:
                        raise CorruptFrameError(
                            f"{archive_path} at byte {row['offset']}: {row['error']}"
                        )
                    rows.append(row | {"archive": archive_path})
                    buffered_bytes += _HEADER_BYTES + len(row.get("payload") or b"")
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    reader = spark.read.options(
        pathGlobFilter=f"*{_ARCHIVE_SUFFIX}", recursiveFileLookup=True
    )
    return (
        reader.load(path, "binaryFile")
        .select("path", "content")
        .mapInArrow(parse_archives, _ARCHIVE_SCHEMA)
    )


def _record_id(page_id: int | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest.hex()}').urn}>"


def _format_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or b"about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{encode_base32(page['digest'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_FIELD] = page["page_id"]
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["original"], page["digest"])
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
    return format_record(
        headers, http_header.format(page["size"]).encode() + (page["payload"] or b"")
    )


def _train_dictionary(pages: DataFrame, date: str) -> bytes:
    """Train a zstd dictionary on sampled page prefixes; return ``b""`` if the sample is too small."""
    sample = pages.withColumn("payload", F.substring("payload", 1, _SAMPLE_BYTES))
    rows = sample.limit(_SAMPLE_PAGES).collect()
    records = [
        _format_page_record(row.asDict() | {"original": None}, date) for row in rows
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _iter_archive_chunks(
    batches: Iterator[pa.RecordBatch], dictionary: bytes, date: str
) -> Iterator[pa.RecordBatch]:
    """Yield one compressed archive in chunks for Spark's text writer.

    The text writer commits files atomically under task retries on any file system, but appends a
    newline to each row. Each chunk therefore ends with the header of a one-byte skippable frame,
    so readers ignore the newline.
    """
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    encoder = zstandard.ZstdCompressor(dict_data=compression_dict, write_checksum=True)
    frames = (
        [skippable_header(DICTIONARY_MAGIC, len(dictionary)), dictionary]
        if dictionary
        else []
    )
    for batch in batches:
        for chunk in slice_by_size(
            value_lengths(batch["payload"]) + _HEADER_BYTES, _BATCH_BYTES
        ):
            records = (
                _format_page_record(page, date) for page in batch[chunk].to_pylist()
            )
            frames += [
                *map(encoder.compress, records),
                skippable_header(PADDING_MAGIC, 1),
            ]
            yield pa.record_batch({"piece": [b"".join(frames)]})
            frames = []


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages (page_id, url, html)`` to archives in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    ``page_id`` is written as a response and the others as revisits. Null html becomes an empty
    payload, and a null or empty url becomes ``about:blank``. Pages without an id are always
    responses, and duplicate rows produce duplicate records. ``captured_at`` sets ``WARC-Date`` and
    defaults to the current time.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    dedup_keys = ["digest", "size", "check"]
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        to_utf8_bytes("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
    ).selectExpr(
        "*",
        "unhex(sha1(payload)) AS digest",
        "length(payload) AS size",
        # SHA-1 collisions can be crafted, so include a second hash in the deduplication key.
        "xxhash64(payload) AS check",
    )
    duplicate_groups = materialize(
        pages.filter(f"size >= {min_revisit_bytes}")
        .groupBy(*dedup_keys)
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .filter("first < last")
    )
    records = skew_join(pages, duplicate_groups, dedup_keys, "left").selectExpr(
        "page_id",
        "url",
        "digest",
        "size",
        "if(first < page_id, first, NULL) AS original",
        "if(first < page_id, NULL, payload) AS payload",
    )
    encode_partition = partial(
        _iter_archive_chunks, dictionary=_train_dictionary(pages, date), date=date
    )
    chunks = records.mapInArrow(encode_partition, "piece binary").selectExpr(
        "string(piece)"
    )
    chunks.write.option("maxRecordsPerFile", 0).text(
        path, compression="none", lineSep="\n"
    )

    fs, output_dir = storage.get_fs_and_path(pages.sparkSession, path)
    for status in fs.globStatus(output_dir.suffix("/part-*.txt")):
        name = status.getPath().getName().removesuffix(".txt")
        if not fs.rename(
            status.getPath(), output_dir.suffix(f"/{name}{_ARCHIVE_SUFFIX}")
        ):
            raise OSError(f"Could not name the archive {name} in {path}")


def build_page_index(records: DataFrame) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` per archived page.

    ``refers_to`` is the ``page_id`` of the response that a revisit references. It is null unless
    that response is in ``records`` and matches the declared payload size and digest.
    """
    entries = materialize(
        records.filter("record_type IN ('response', 'revisit')").selectExpr(
            f"try_cast(headers['{PAGE_ID_FIELD.lower()}'] AS bigint) AS page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "if(record_type = 'revisit', refers_to, record_id) AS holder",
        )
    )
    join_keys = ["holder", "payload_bytes", "payload_digest"]
    responses = entries.filter("record_type = 'response'")
    response_lookup = responses.groupBy(*join_keys).agg(
        F.min("page_id").alias("refers_to")
    )
    revisits = skew_join(
        entries.filter("record_type = 'revisit'"), response_lookup, join_keys, "left"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("holder")
