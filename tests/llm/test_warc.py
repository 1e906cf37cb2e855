"""Tests for WARC round trips and corruption reporting. All archives are synthetic."""

import base64
import hashlib
import io
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from reelsync.llm.warc import (
    build_page_index,
    read_archives,
    read_records,
    write_archives,
)
from reelsync.session import create_literal_df
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import to_records

SAMPLE_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n"
    b"WARC-Date: 2024-02-03T04:05:06Z\r\nWARC-Target-URI: <http://a.example/>\r\n"
    b"Note: folded\r\n\tline\r\nContent-Length: 9\r\n\r\nab\r\n\r\ncde\r\n\r\n"
)


def _create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "page_id bigint, url string, html string")
    )


def _compress_zstd_frame(record, **options):
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(record)


def _sha1_base32(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_loads_raw_or_compressed_dictionary(pack):
    dictionary = zstandard.train_dictionary(
        2000, [SAMPLE_RECORD + generate_text(n, 20).encode() for n in range(99)]
    )
    dict_bytes = pack(dictionary.as_bytes())
    frames = (
        _compress_zstd_frame(
            SAMPLE_RECORD, dict_data=dictionary, write_content_size=False
        )
        * 2
    )
    first, second = read_records(
        struct.pack("<II", 0x184D2A5D, len(dict_bytes)) + dict_bytes + frames
    )
    assert (first["payload"], first["url"]) == (b"ab\r\n\r\ncde", "http://a.example/")
    assert first["captured_at"] == datetime(2024, 2, 3, 4, 5, 6, tzinfo=UTC)
    assert (first["headers"]["note"], second["offset"]) == (
        "folded line",
        8 + len(dict_bytes) + len(frames) // 2,
    )
    assert all("error" in row for row in read_records(frames))


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (
            _compress_zstd_frame(SAMPLE_RECORD.replace(b"WARC/1.0", b"HTTP/1.0")),
            "version",
        ),
        (
            _compress_zstd_frame(SAMPLE_RECORD.replace(b"Length: 9", b"Length: 8")),
            "content-length",
        ),
        (_compress_zstd_frame(SAMPLE_RECORD * 2), "content-length"),
        (_compress_zstd_frame(SAMPLE_RECORD[:-2]), "blank lines"),
        (
            _compress_zstd_frame(SAMPLE_RECORD.replace(b"WARC-Record-ID", b"Other")),
            "missing header warc-record-id",
        ),
        (
            _compress_zstd_frame(SAMPLE_RECORD.replace(b"Note", b"WARC-Type")),
            "repeated header",
        ),
        (
            _compress_zstd_frame(SAMPLE_RECORD.replace(b"Note:", b"No te")),
            "malformed header",
        ),
        (_compress_zstd_frame(SAMPLE_RECORD.replace(b"02-03", b"02-30")), "warc-date"),
        (
            _compress_zstd_frame(
                SAMPLE_RECORD.replace(b"Note: ", b"WARC-Block-Digest: sha256:")
            ),
            "block-digest",
        ),
        (
            _compress_zstd_frame(
                SAMPLE_RECORD.replace(b"Note: ", b"WARC-Payload-Digest: sha1:")
            ),
            "payload-digest",
        ),
        (_compress_zstd_frame(SAMPLE_RECORD)[:-4] + b"oops", "checksum"),
        (_compress_zstd_frame(bytes(1_000_000)), "exceeds"),
        (b"stray bytes", "unreadable"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    before, corrupt, after = read_records(
        _compress_zstd_frame(SAMPLE_RECORD)
        + damaged
        + _compress_zstd_frame(SAMPLE_RECORD),
        max_bytes=9999,
    )
    assert error in corrupt["error"]
    assert before["payload"] == after["payload"]


def test_truncated_archive_ends_with_one_error():
    frame = _compress_zstd_frame(SAMPLE_RECORD)
    for size in range(1, len(frame)):
        assert ["error" in row for row in read_records(frame + frame[:size])] == [
            False,
            True,
        ]


def test_strict_mode_raises_on_corrupt_archive(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(_compress_zstd_frame(SAMPLE_RECORD)[:-1])
    assert (
        read_archives(spark, str(tmp_path)).first().error
        == "truncated or unreadable frame"
    )
    with pytest.raises(Exception, match="cut.warc.zst at byte 0"):
        read_archives(spark, str(tmp_path), strict=True).collect()


@pytest.mark.parametrize("revisit_bytes", [0, 5])
def test_pages_round_trip(spark, out_dir, revisit_bytes):
    htmls = [
        None,
        "",
        "same",
        "same",
        "équal",
        "équal",
        "équal",
        SAMPLE_RECORD.decode(),
        generate_text(0, 900_000),
    ]
    htmls += [generate_text(seed, 60) for seed in range(1, 200)]
    rows = [
        (500 - n, [None, "http://a.example/é x\r\nB: c"][n % 2], html)
        for n, html in enumerate(htmls)
    ]
    rows += [rows[6], (None, "", "équal")]
    write_archives(_create_pages_df(spark, rows), out_dir, revisit_bytes)
    records_df = read_archives(spark, out_dir, strict=True)

    def build_expected_entry(page_id, html):
        size = len((html or "").encode())
        original_id = min(
            n for n, _, other_html in rows if n and (other_html or "") == (html or "")
        )
        is_revisit = (
            page_id is not None and original_id < page_id and size >= revisit_bytes
        )
        return (
            page_id,
            size,
            _sha1_base32(html),
            *(("revisit", original_id) if is_revisit else ("response", None)),
        )

    expected = [build_expected_entry(page_id, html) for page_id, _, html in rows]
    assert sorted(
        map(tuple, build_page_index(records_df).collect()), key=str
    ) == sorted(expected, key=str)
    actual = to_records(records_df.select("payload", "url"))
    assert {row["payload"] for row in actual} == {
        None,
        *((html or "").encode() for html in htmls),
    }
    assert {row["url"] for row in actual} == {
        "about:blank",
        "http://a.example/%C3%A9%20x%0D%0AB:%20c",
    }

    archive = min(Path(out_dir).glob("part-*.warc.zst")).read_bytes()
    magic, size = struct.unpack_from("<II", archive)
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    )
    decompressed = decompressor.stream_reader(
        io.BytesIO(archive), read_across_frames=True
    ).read()
    assert (magic, decompressed[:10], decompressed[-4:]) == (
        0x184D2A5D,
        b"WARC/1.1\r\n",
        b"\r\n\r\n",
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_writes_archives_with_too_few_pages_to_train_dictionary(spark, out_dir, rows):
    write_archives(_create_pages_df(spark, rows), out_dir)
    assert build_page_index(read_archives(spark, out_dir, strict=True)).count() == len(
        rows
    )
