"""Encode and parse WARC 1.1 records, stored as one Zstandard frame per record."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# RFC 8878 magic numbers: a standard frame, the 16 skippable frames, and the one for a dictionary.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_BLANK_LINE = b"\r\n\r\n"
_RUN_LENGTH_BLOCK = 1


class CorruptArchiveError(ValueError):
    """Raised when archive data does not conform to the WARC or Zstandard format."""


def encode_message(
    start_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    """Encode a start line, headers and body in the message format shared by WARC and HTTP."""
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    headers_with_length = {**headers, "Content-Length": len(block)}
    return encode_message("WARC/1.1", headers_with_length, block) + _BLANK_LINE


def encode_dictionary_frame(dictionary: bytes) -> bytes:
    return struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a WARC record and return its headers (with lowercase keys) and payload."""
    version, headers, body = _parse_message(record)
    if version not in VERSIONS:
        raise CorruptArchiveError("the record does not begin with a WARC version")
    for name in REQUIRED_HEADERS:
        if name not in headers:
            raise CorruptArchiveError(f"the record lacks {name}")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or not _matches_content_length(
        headers["content-length"], len(block)
    ):
        raise CorruptArchiveError(
            "the record's block is not as long as content-length says"
        )

    payload = block
    if block and headers.get("content-type", "").startswith("application/http"):
        payload = _parse_message(block)[2]
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def read_records(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, dict, bytes, str | None]]:
    """Yield ``(offset, headers, payload, error)`` for each record frame.

    If a frame fails decompression or validation, yield an error and continue with the next frame.
    If the framing is corrupt or truncated, yield one final error and skip the rest of the file.
    """
    decompressor = zstandard.ZstdDecompressor()
    try:
        while magic := stream.read(4):
            offset = stream.tell() - len(magic)
            if _decode_uint_le(magic) in SKIPPABLE_MAGIC:
                content = _read(stream, _decode_uint_le(_read(stream, 4)), max_bytes)
                if offset == 0 and _decode_uint_le(magic) == DICTIONARY_MAGIC:
                    if _decode_uint_le(content[:4]) == FRAME_MAGIC:
                        content = _decode(decompressor, content, max_bytes)
                    decompressor = zstandard.ZstdDecompressor(
                        zstandard.ZstdCompressionDict(content)
                    )
                continue
            frame = _read_frame_remainder(stream, magic, max_bytes)
            try:
                yield offset, *parse_record(
                    _decode(decompressor, frame, max_bytes)
                ), None
            except (CorruptArchiveError, zstandard.ZstdError) as error:
                yield offset, None, None, str(error)
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        yield offset, None, None, str(error)


def _decode_uint_le(data: bytes) -> int:
    return int.from_bytes(data, "little")


def _matches_content_length(header: str, length: int) -> bool:
    return header.isdigit() and header.lstrip("0") == str(length).lstrip("0")


def _read(stream: BinaryIO, size: int, max_bytes: int = 1 << 21) -> bytes:
    if size > max_bytes:
        raise CorruptArchiveError(f"the frame is larger than {max_bytes} bytes")
    data = stream.read(size)
    if len(data) < size:
        raise CorruptArchiveError("the archive ends inside a frame")
    return data


def _read_frame_remainder(stream: BinaryIO, magic: bytes, max_bytes: int) -> bytearray:
    """Read block by block to the end of the frame, discarding blocks beyond ``max_bytes``."""
    if _decode_uint_le(magic) != FRAME_MAGIC:
        raise CorruptArchiveError("no Zstandard frame begins here")
    frame = bytearray(magic + _read(stream, 1))
    frame += _read(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum, is_last = frame[4] & 4, False
    while not is_last:
        header = _read(stream, 3)
        is_last = header[0] & 1
        block_type = header[0] >> 1 & 3
        block_size = _decode_uint_le(header) >> 3
        content = _read(stream, 1 if block_type == _RUN_LENGTH_BLOCK else block_size)
        if len(frame) <= max_bytes:
            frame += header + content
    return frame + _read(stream, 4 if has_checksum else 0)


def _decode(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if max(len(frame), zstandard.frame_content_size(frame)) > max_bytes:
        raise CorruptArchiveError(f"the frame is larger than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    header_bytes, blank_line, body = message.partition(_BLANK_LINE)
    if not blank_line:
        raise CorruptArchiveError("the headers never end")
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    start_line, *lines = unfolded.split("\r\n")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise CorruptArchiveError("a header has no name")
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        body,
    )


def _check_digest(headers: Mapping[str, str], header_name: str, data: bytes) -> None:
    """Verify ``data`` against a Base32 or hex digest header, skipping unknown algorithms."""
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected != digest.hex() and expected.rstrip("=") != _base32(digest):
            raise CorruptArchiveError(f"the content does not match {header_name}")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
