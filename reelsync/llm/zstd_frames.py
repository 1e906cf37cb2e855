"""Locate frames in a Zstandard stream (RFC 8878) without decompressing them."""

import struct
from collections.abc import Iterator

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
PADDING_MAGIC = 0x184D2A50

_FRAME_START = struct.pack("<I", zstandard.MAGIC_NUMBER)
_MAX_HEADER_BYTES = 18
_RUN_LENGTH_BLOCK = 1
# One compressed byte can expand to 32 KiB, so each chunk produces at most 128 MiB.
_STEP_BYTES = 4096


class CorruptFrameError(ValueError):
    """Raised when a frame or the record it contains is malformed."""


def skippable_header(magic: int, size: int) -> bytes:
    """Build the header of a skippable frame with a payload of ``size`` bytes."""
    return struct.pack("<II", magic, size)


def is_skippable(frame: memoryview) -> bool:
    """Return whether the frame is skippable (holds metadata rather than compressed content)."""
    return (
        len(frame) >= 8 and struct.unpack_from("<I", frame)[0] & ~0xF == PADDING_MAGIC
    )


def _frame_size(buffer: memoryview) -> int | None:
    """Return the size of the frame at the start of ``buffer``, or None if invalid or truncated."""
    if is_skippable(buffer):
        size = 8 + struct.unpack_from("<I", buffer, 4)[0]
        return size if size <= len(buffer) else None
    try:
        has_checksum = zstandard.get_frame_parameters(
            buffer[:_MAX_HEADER_BYTES]
        ).has_checksum
        size = zstandard.frame_header_size(buffer[:_MAX_HEADER_BYTES])
    except zstandard.ZstdError:
        return None
    while size + 3 <= len(buffer):
        block_header = int.from_bytes(buffer[size : size + 3], "little")
        size += 3 + (
            1 if block_header >> 1 & 3 == _RUN_LENGTH_BLOCK else block_header >> 3
        )
        if block_header & 1:
            size += 4 * has_checksum
            return size if size <= len(buffer) else None
    return None


def split_frames(stream: bytes) -> Iterator[tuple[int, memoryview | None]]:
    """Yield ``(offset, frame)`` pairs. On invalid data, yield a ``None`` frame and resync."""
    view, offset = memoryview(stream), 0
    while 0 <= offset < len(stream):
        size = _frame_size(view[offset:])
        yield offset, size and view[offset : offset + size]
        offset = offset + size if size else stream.find(_FRAME_START, offset + 1)


def decompress(
    frame: memoryview, decoder: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress exactly one frame, validating its declared size and checksum."""
    stream = decoder.decompressobj()
    content = bytearray()
    try:
        for offset in range(0, len(frame), _STEP_BYTES):
            content += stream.decompress(frame[offset : offset + _STEP_BYTES])
            if len(content) > max_bytes:
                raise CorruptFrameError(f"content exceeds {max_bytes} bytes")
    except zstandard.ZstdError as error:
        raise CorruptFrameError(str(error)) from error
    if not stream.eof or stream.unused_data:
        raise CorruptFrameError("not exactly one frame")
    return bytes(content)


def build_dictionary_decoder(
    frame: memoryview, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Build a decoder from the (optionally compressed) dictionary in a skippable frame."""
    content = frame[8:]
    if content[:4] == _FRAME_START:
        content = decompress(content, zstandard.ZstdDecompressor(), max_bytes)
    try:
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(bytes(content)))
    except zstandard.ZstdError as error:
        raise CorruptFrameError(f"unusable dictionary: {error}") from error
