"""Encode and decode WARC 1.1 records, each compressed separately to allow random access."""

import base64
import gzip
import hashlib
import re
from collections.abc import Mapping
from dataclasses import dataclass

from wakeline.llm.archives.zip_directory import ArchiveError

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HEADER_TERMINATOR = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A parsed WARC record, with lowercase field names and any HTTP headers stripped."""

    fields: Mapping[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, omitting fields whose value is ``None``."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR, level, mtime=0
    )


def decode_record(data: bytes) -> Record:
    """Parse a single gzipped or uncompressed record."""
    if data.startswith(b"\x1f\x8b"):
        data = gzip.decompress(data)
    header, _, body = data.partition(_HEADER_TERMINATOR)
    version, *lines = re.sub("\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    size = fields.get("content-length", "")
    if not version.startswith("WARC/") or not size.isdecimal() or len(body) < int(size):
        raise ArchiveError("not a whole WARC record")
    block = body[: int(size)]
    is_http = fields.get("content-type", "").startswith("application/http")
    return Record(fields, block.partition(_HEADER_TERMINATOR)[2] if is_http else block)
