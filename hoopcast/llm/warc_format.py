"""Parse and serialize WARC records (ISO 28500) in Zstandard-compressed archives.

An archive may start with a skippable frame containing a dictionary, which may itself be compressed.
Each record is then stored as one frame. Other skippable frames contain no records and are ignored.
"""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import zstandard

FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"
SKIPPABLE_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
SKIPPABLE_HEADER_BYTES = 8
MAX_FRAME_HEADER_BYTES = 18
RLE_BLOCK_TYPE = 1

SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """The parsed record, or the `error`, for the `frame_bytes` bytes starting at `offset`.

    Header names are lowercased. `payload` is the content block without its HTTP header.
    """

    offset: int
    frame_bytes: int
    headers: dict[str, str] | None = None
    http_headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting headers set to `None` and adding `Content-Length`."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header = "\r\n".join(
        [SUPPORTED_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"]
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return DICTIONARY_FRAME_MAGIC + len(compressed).to_bytes(4, "little") + compressed


def read_records(archive: memoryview, max_record_bytes: int) -> Iterator[Record]:
    """Yield every record in an archive, resuming at the next frame after a corrupt one."""
    try:
        decompressor = _create_decompressor(archive, max_record_bytes)
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        yield Record(0, len(archive), error=f"unusable dictionary: {error}")
        return

    offset = 0
    while offset < len(archive):
        remaining = archive[offset:]
        try:
            if SKIPPABLE_MAGIC.match(remaining):
                offset += _skippable_frame_size(remaining)
                continue
            size = _frame_size(remaining)
            content = _decompress(decompressor, remaining[:size], max_record_bytes)
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            next_frame = re.compile(re.escape(FRAME_MAGIC)).search(remaining, 1)
            record = Record(
                offset,
                next_frame.start() if next_frame else len(remaining),
                error=str(error),
            )
        else:
            try:
                record = Record(offset, size, *_parse_record(content))
            except CorruptArchiveError as error:
                record = Record(offset, size, error=str(error))
        yield record
        offset += record.frame_bytes


def _create_decompressor(
    archive: memoryview, max_bytes: int
) -> zstandard.ZstdDecompressor:
    default_decompressor = zstandard.ZstdDecompressor()
    if archive[:4] != DICTIONARY_FRAME_MAGIC:
        return default_decompressor
    dictionary = archive[SKIPPABLE_HEADER_BYTES : _skippable_frame_size(archive)]
    if dictionary[:4] == FRAME_MAGIC:
        dictionary = _decompress(default_decompressor, dictionary, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(bytes(dictionary)))


def _skippable_frame_size(data: memoryview) -> int:
    size = SKIPPABLE_HEADER_BYTES + int.from_bytes(
        data[4:SKIPPABLE_HEADER_BYTES], "little"
    )
    if size > len(data):
        raise CorruptArchiveError("the file ends within a skippable frame")
    return size


def _frame_size(data: memoryview) -> int:
    """Compute a frame's compressed size from its block headers, without decompressing it."""
    if data[:4] != FRAME_MAGIC:
        raise CorruptArchiveError("not a Zstandard frame")
    header = bytes(data[:MAX_FRAME_HEADER_BYTES])
    size = zstandard.frame_header_size(header)
    is_last = False
    while not is_last and size <= len(data):
        block_header = int.from_bytes(data[size : size + 3], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        size += 3 + (1 if block_type == RLE_BLOCK_TYPE else block_size)
    size += 4 * zstandard.get_frame_parameters(header).has_checksum
    if size > len(data):
        raise CorruptArchiveError("the file ends within a frame")
    return size


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: memoryview, max_bytes: int
) -> bytes:
    chunks, size = [], 0
    for chunk in decompressor.read_to_iter(frame):
        chunks.append(chunk)
        size += len(chunk)
        if size > max_bytes:
            raise CorruptArchiveError(f"the frame holds more than {max_bytes} bytes")
    return b"".join(chunks)


def _parse_record(
    content: bytes,
) -> tuple[dict[str, str], dict[str, str] | None, bytes]:
    raw_header, separator, body = content.partition(BLANK_LINE)
    version, *lines = _unfold_header_lines(raw_header)
    if version not in SUPPORTED_VERSIONS or not separator:
        raise CorruptArchiveError("no WARC header")
    if not all(":" in line for line in lines):
        raise CorruptArchiveError("a header line has no colon")
    headers = _parse_header_fields(lines)
    if missing := [name for name in MANDATORY_HEADERS if not headers.get(name)]:
        raise CorruptArchiveError(f"missing {', '.join(missing)}")
    if not DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise CorruptArchiveError("warc-date is no UTC time")

    block = body.removesuffix(BLANK_LINE)
    if len(block) == len(body):
        raise CorruptArchiveError("the record doesn't end with a blank line")
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise CorruptArchiveError(
            f"content-length is {headers['content-length']}, not {len(block)}"
        )
    _check_digest(headers, "warc-block-digest", block)

    http_headers, payload = None, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_header, _, payload = block.partition(BLANK_LINE)
        http_headers = _parse_header_fields(_unfold_header_lines(raw_http_header)[1:])
    # Revisit, truncated and segmented records lack the full payload, so skip its digest check.
    partial_markers = headers.keys() & {"warc-truncated", "warc-segment-number"}
    if headers["warc-type"] != "revisit" and not partial_markers:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, http_headers, payload


def _unfold_header_lines(raw_header: bytes) -> list[str]:
    return re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split("\r\n")


def _parse_header_fields(lines: list[str]) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


def _check_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != _base32(digest):
            raise CorruptArchiveError(f"{name} doesn't match")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
