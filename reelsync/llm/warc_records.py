"""Formatting, parsing and validation of individual WARC records (ISO 28500)."""

import base64
import hashlib
import re
from datetime import UTC, datetime

from reelsync.llm.zstd_frames import CorruptFrameError

RECORD_SCHEMA = """record_type string, record_id string, url string, captured_at timestamp,
    refers_to string, headers map<string, string>, payload binary, payload_bytes bigint,
    payload_digest string"""

_DOUBLE_CRLF = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_HEADER_FIELD = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):([^\r\n]*)")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_HTTP_LENGTH = re.compile(rb"\ncontent-length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE)

# Headers required on every record, followed by those required for specific record types.
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_MANDATORY_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "conversion": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def encode_base32(digest: bytes) -> str:
    """Encode a digest as unpadded upper-case Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode().rstrip("=")


def format_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialise a WARC record from its headers and content block."""
    headers = headers | {"Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items()]
    return b"".join(
        (
            "\r\n".join([_VERSIONS[-1], *lines]).encode(),
            _DOUBLE_CRLF,
            block,
            _DOUBLE_CRLF,
        )
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = _HEADER_CONTINUATION.sub(
        " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS:
        raise CorruptFrameError("no WARC version line")
    headers = {}
    for line in lines:
        if not (match := _HEADER_FIELD.fullmatch(line)):
            raise CorruptFrameError(f"malformed header line {line[:40]!r}")
        name, value = match[1].lower(), match[2].strip()
        if name in headers and name in _MANDATORY_HEADERS:
            raise CorruptFrameError(f"repeated header {name}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in _MANDATORY_HEADERS + _MANDATORY_HEADERS_BY_TYPE.get(
        headers.get("warc-type"), ()
    ):
        if not headers.get(name):
            raise CorruptFrameError(f"missing header {name}")
    return headers


def _parse_timestamp(text: str) -> datetime:
    try:
        timestamp = datetime.fromisoformat(text)
        return timestamp.replace(tzinfo=timestamp.tzinfo or UTC).astimezone(UTC)
    except (ValueError, OverflowError) as error:
        raise CorruptFrameError("malformed warc-date") from error


def _verify_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    algorithm, _, expected = (
        headers.get(header_name, "").lower().replace("sha-", "sha").partition(":")
    )
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=").upper() != encode_base32(
            digest
        ):
            raise CorruptFrameError(f"wrong {header_name}")


def parse_record(record: bytes) -> dict:
    """Parse and validate exactly one WARC record, returning a dict matching ``RECORD_SCHEMA``."""
    raw_headers, _, rest = record.partition(_DOUBLE_CRLF)
    headers = _parse_headers(raw_headers)
    block = rest[: -len(_DOUBLE_CRLF)]
    if not rest.endswith(_DOUBLE_CRLF):
        raise CorruptFrameError("no blank lines after the block")
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise CorruptFrameError(f"content-length is not the block's {len(block)} bytes")
    _verify_digest(headers, "warc-block-digest", block)

    payload = block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_header_end = _HTTP_HEAD_END.search(block)
        payload = block[http_header_end.end() :] if http_header_end else b""
    if headers["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(block)
        payload = None
        size = length_match and int(length_match[1])
        digest = (
            headers.get("warc-payload-digest", "").partition(":")[2].upper() or None
        )
    else:
        size = len(payload)
        digest = encode_base32(hashlib.sha1(payload).digest())
        is_complete = (
            "warc-truncated" not in headers and "warc-segment-number" not in headers
        )
        if is_complete and headers.get("warc-payload-digest") != f"sha1:{digest}":
            _verify_digest(headers, "warc-payload-digest", payload)
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "captured_at": _parse_timestamp(headers["warc-date"]),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
