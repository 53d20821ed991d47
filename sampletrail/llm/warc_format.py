"""Encode WARC 1.1 records as gzip members, and read them from a stream in bounded memory."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_START = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 20
_LONGEST_HEADER = 1 << 24


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one complete, valid record."""


class Record(NamedTuple):
    """A parsed WARC record with lowercase header names. A corrupt record has ``problem`` set and no content."""

    offset: int
    length: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    problem: str | None = None


def digest(data: bytes) -> str:
    """Return the uppercase base32 SHA-1 digest conventionally used in WARC files."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_long(text: str) -> int | None:
    """Parse a header value as a decimal integer, returning None if it is invalid or does not fit in a long."""
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,64}", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def encode_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a standalone gzip member, adding the block digest and content length headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return gzip.compress(
        b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        mtime=0,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, holding one record in memory at a time.

    Each record is framed by its Content-Length and verified against its gzip checksum and digests. Seeking is
    only needed to find the next member after corruption. A contiguous corrupt byte range is reported once.
    """
    offset, unread, corrupt_record = 0, b"", None
    while unread := unread or stream.read(_READ_BYTES):
        reader = _GzipMemberReader(stream, unread)
        try:
            content = _parse_record(reader)
        except (CorruptRecordError, zlib.error) as error:
            corrupt_record = corrupt_record or Record(
                offset, 0, {}, {}, None, str(error)
            )
            offset, unread = _find_next_member(stream, offset + 1)
            continue
        if corrupt_record:
            yield corrupt_record._replace(length=offset - corrupt_record.offset)
        yield Record(offset, reader.length, *content)
        offset = offset + reader.length
        unread = reader.unread
        corrupt_record = None
    if corrupt_record:
        yield corrupt_record._replace(length=offset - corrupt_record.offset)


class _GzipMemberReader:
    """Reads the next gzip member from a stream, decompressing it on demand."""

    def __init__(self, stream: BinaryIO, unread: bytes) -> None:
        self.unread, self.length = unread, 0
        self._stream = stream
        self._inflater = zlib.decompressobj(wbits=31)
        self._held = bytearray()

    def read_head(self) -> bytes:
        while (header_end := self._held.find(_BLANK_LINE)) < 0:
            if len(self._held) > _LONGEST_HEADER or not self._inflate_more():
                raise CorruptRecordError("the header has no end")
        return self.read(header_end + len(_BLANK_LINE))

    def read(self, size: int) -> bytes:
        while len(self._held) < size and self._inflate_more():
            pass
        data = bytes(self._held[:size])
        del self._held[:size]
        return data

    def _inflate_more(self) -> bool:
        if self._inflater.eof:
            return False
        compressed = self.unread or self._stream.read(_READ_BYTES)
        decompressed = self._inflater.decompress(compressed, _INFLATE_BYTES)
        if not compressed and not decompressed:
            raise CorruptRecordError("the archive ends inside a record")
        self._held += decompressed
        self.unread = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        self.length += len(compressed) - len(self.unread)
        return True


def _parse_record(
    reader: _GzipMemberReader,
) -> tuple[dict[str, str], dict[str, str], bytes]:
    header_bytes = reader.read_head()
    headers = _parse_headers(header_bytes)
    content_length = parse_long(headers.get("content-length", ""))
    if (
        not header_bytes.startswith(b"WARC/")
        or content_length is None
        or content_length < 0
    ):
        raise CorruptRecordError(
            "the header lacks the WARC version or a Content-Length"
        )
    block = reader.read(content_length)
    if reader.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise CorruptRecordError(
            "the member does not end where its Content-Length says"
        )
    _verify_digest(headers, "warc-block-digest", block)

    http_header_bytes, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_header_bytes, _, payload = block.partition(_BLANK_LINE)
    # Skip revisit, truncated and segmented records: their digest covers a payload that is absent or incomplete.
    if (
        headers.get("warc-type") != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, _parse_headers(http_header_bytes), payload


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in fields
        if colon
    }


def _verify_digest(headers: dict[str, str], header_name: str, data: bytes) -> None:
    if header_name not in headers:
        return
    algorithm, _, expected = headers[header_name].lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise CorruptRecordError(
            f"{header_name} uses the unknown algorithm {algorithm!r}"
        )
    actual = hashlib.new(algorithm, data).digest()
    if expected.rstrip("=") not in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    ):
        raise CorruptRecordError(f"{header_name} does not match")


def _find_next_member(stream: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Scan from ``offset`` for the gzip magic bytes, and return their offset and the bytes already read from there."""
    stream.seek(offset)
    window = b""
    while chunk := stream.read(_READ_BYTES):
        overlap = window[1 - len(_GZIP_START) :]
        offset = offset + len(window) - len(overlap)
        window = overlap + chunk
        if (match_index := window.find(_GZIP_START)) >= 0:
            return offset + match_index, window[match_index:]
    return offset + len(window), b""
