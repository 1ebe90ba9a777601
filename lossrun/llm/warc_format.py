"""Encode and decode WARC 1.1 archives per the IIPC's "Zstandard Compression for WARC Files".

An archive may begin with a skippable frame containing an optionally compressed dictionary.
Each record is a separate frame, so it can be decoded directly from its offset.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
# Headers required on every record, and additional required headers by record type.
REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
REQUIRED_BY_TYPE = {
    "request": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

DICTIONARY_BYTES = 32 * 2**10
MAX_RECORD_BYTES = 2**30
# Decode in small chunks so that a decompression bomb cannot exceed the size limit by much.
READ_BYTES = 4096

_SKIPPABLE_HEADER = "<II"
_DOUBLE_CRLF = b"\r\n\r\n"
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


class Record(NamedTuple):
    """The parse result at an archive ``offset``: either headers and payload, or an ``error``."""

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def format_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format (``sha1:<base32>``)."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its block digest and length and omitting headers set to None."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF]
    )


def build_skippable_frame(
    content: bytes = b"", magic: int = SKIPPABLE_FRAMES[0]
) -> bytes:
    """Build a Zstandard skippable frame, which decoders ignore."""
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def compress_archive(records: Sequence[bytes], level: int = 3) -> bytes:
    """Compress each record as one frame, prepending a dictionary if there is enough to train on."""
    samples = [record[: 2**14] for record in records[:: len(records) // 256 + 1]]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=8, level=level
        )
        frames = [
            build_skippable_frame(
                zstandard.compress(dictionary.as_bytes()), DICTIONARY_FRAME
            )
        ]
    except zstandard.ZstdError:
        dictionary, frames = None, []
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    return b"".join([*frames, *map(compressor.compress, records)])


def read_archive(
    content: bytes, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Validate and yield each record. After a corrupt frame, resume at the next valid frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    resyncing = False
    while offset < len(content):
        try:
            magic, size = struct.unpack_from(_SKIPPABLE_HEADER, content, offset)
            if magic in SKIPPABLE_FRAMES:
                end = offset + struct.calcsize(_SKIPPABLE_HEADER) + size
                if end > len(content):
                    raise ValueError("the archive ends within a skippable frame")
                if magic == DICTIONARY_FRAME:
                    decompressor = _build_decompressor(
                        content[end - size : end], max_record_bytes
                    )
            else:
                raw, end = _decode_frame(
                    decompressor, content, offset, max_record_bytes
                )
                yield _try_parse_record(offset, raw)
            offset, resyncing = end, False
        except (ValueError, struct.error, zstandard.ZstdError) as error:
            if not resyncing:
                yield Record(offset, error=f"unreadable frame: {error}")
            offset, resyncing = content.find(FRAME_MAGIC, offset + 1), True
            if offset < 0:
                return


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Return the headers (with lowercase names) and payload. Raise ``ValueError`` if invalid."""
    head, _, rest = raw.partition(_DOUBLE_CRLF)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode()).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("no WARC version line")
    headers = {}
    for line in lines:
        if not (field := _FIELD.fullmatch(line)):
            raise ValueError("a header line is malformed")
        name = field[1].lower()
        value = field[2].strip(" \t")
        if name in headers and name in REQUIRED_HEADERS:
            raise ValueError(f"{name} is repeated")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value

    for name in (
        *REQUIRED_HEADERS,
        *REQUIRED_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if name not in headers:
            raise ValueError(f"{name} is missing")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise ValueError("warc-date is malformed")
    block = rest[: -len(_DOUBLE_CRLF)]
    length = headers["content-length"]
    if not (
        rest.endswith(_DOUBLE_CRLF) and length.isdecimal() and int(length) == len(block)
    ):
        raise ValueError("content-length is not the length of the block")

    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_DOUBLE_CRLF)[2] if is_http else block
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _try_parse_record(offset: int, raw: bytes) -> Record:
    try:
        return Record(offset, *parse_record(raw))
    except ValueError as error:
        return Record(offset, error=f"invalid record: {error}")


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        encodings = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        if expected.rstrip("=") not in encodings:
            raise ValueError(f"{name} does not match")


def _build_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(FRAME_MAGIC):
        dictionary, _ = _decode_frame(
            zstandard.ZstdDecompressor(), dictionary, 0, max_bytes
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor,
    content: bytes,
    offset: int,
    max_bytes: int,
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    decoder = decompressor.decompressobj()
    decoded = bytearray()
    while not decoder.eof:
        if not (chunk := content[offset : offset + READ_BYTES]):
            raise ValueError("the archive ends within a frame")
        decoded += decoder.decompress(chunk)
        offset += len(chunk)
        if len(decoded) > max_bytes:
            raise ValueError(f"a frame holds more than {max_bytes} bytes")
    return bytes(decoded), offset - len(decoder.unused_data)
