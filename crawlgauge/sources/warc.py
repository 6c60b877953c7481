"""Low-level parsing of compressed archives that store one WARC record per gzip member."""

import zlib
from collections.abc import Iterator
from typing import BinaryIO

READ_BYTES = 16 << 10
BLOCK_BYTES = 1 << 20
BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(Exception):
    """Raised at the first unreadable gzip member, with a reason code as the message."""


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, payload)`` for each WARC record, with lowercased header names."""
    is_empty = True
    for member in iter_gzip_members(stream):
        is_empty = False
        yield _split_record(member)
    if is_empty:
        raise CorruptArchiveError("empty")


def iter_gzip_members(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the decompressed content of each gzip member after verifying its checksum."""
    chunks = []
    for chunk, is_member_end in _inflate(stream):
        chunks.append(chunk)
        if is_member_end:
            yield b"".join(chunks)
            chunks = []


def iter_unverified_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks before verification. Trailing ones may be from a corrupt member."""
    return (chunk for chunk, _ in _inflate(stream))


def iter_line_blocks(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Regroup chunks into non-empty blocks that never split a line or a CRLF.

    If the archive is corrupt, flush the buffered data before re-raising the error.
    """
    buffer = bytearray()
    search_start = 0
    deferred_error = None
    try:
        for chunk in pieces:
            buffer += chunk
            if len(buffer) >= BLOCK_BYTES:
                end = (
                    max(
                        buffer.rfind(b"\n", search_start),
                        buffer.rfind(b"\r", search_start, -1),
                    )
                    + 1
                )
                if end:
                    yield bytes(buffer[:end])
                    del buffer[:end]
                search_start = max(len(buffer) - 1, 0)
    except CorruptArchiveError as error:
        deferred_error = error
    if buffer:
        yield bytes(buffer)
    if deferred_error:
        raise deferred_error


def count_lines(block: bytes) -> int:
    """Count the lines in a non-empty block. A line ends at CRLF, LF, CR or the end of the block."""
    n_line_endings = block.count(b"\n") + block.count(b"\r") - block.count(b"\r\n")
    return n_line_endings + (not block.endswith((b"\n", b"\r")))


def _inflate(stream: BinaryIO) -> Iterator[tuple[bytes, bool]]:
    """Yield each decompressed chunk and whether it ends a member with a valid checksum."""
    compressed = stream.read(READ_BYTES)
    while compressed:
        decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        while not decompressor.eof:
            if not compressed:
                raise CorruptArchiveError("cut_off")
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error as error:
                raise CorruptArchiveError(_classify_gzip_error(str(error))) from error
            yield chunk, decompressor.eof
            compressed = decompressor.unused_data or stream.read(READ_BYTES)


def _classify_gzip_error(message: str) -> str:
    if "header check" in message:
        return "not_gzip"
    return "bad_checksum" if "check" in message else "corrupt_data"


def _split_record(member: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = member.partition(BLANK_LINE)
    try:
        version, *lines = header_block.decode().split("\r\n")
    except UnicodeDecodeError as error:
        raise CorruptArchiveError("bad_header") from error
    fields = [line.partition(":") for line in lines]
    if not version.startswith("WARC/") or not all(
        name and colon for name, colon, _ in fields
    ):
        raise CorruptArchiveError("bad_header")
    headers = {}
    for name, _, value in fields:
        headers.setdefault(name.lower(), value.strip(" \t"))
    payload = body[: -len(BLANK_LINE)]
    content_length = headers.get("content-length", "")
    if not body.endswith(BLANK_LINE) or content_length != str(len(payload)).zfill(
        len(content_length)
    ):
        raise CorruptArchiveError("bad_length")
    return headers, payload
