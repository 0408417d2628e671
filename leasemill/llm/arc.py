"""Reader that converts ARC, the web archive format that preceded WARC, into equivalent WARC records.

An ARC record is a header line followed by a content block whose byte length is the header's last field. Each file
starts with a 'filedesc' record declaring the version, which determines the fields of subsequent header lines.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame

from leasemill.llm.archive_files import (
    DECOMPRESSION_ERRORS,
    Record,
    parse_files,
    read_block,
    sha1_base32,
    split_http,
)

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Old crawlers left spaces in URLs and content types, so the patterns anchor on the date and the end of the line.
_HEADER_PREFIX_PATTERN = (
    rb"(?>(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:-]++) (?P<date>[0-9]{8,14}) )"
)
_HEADER_PATTERNS = {
    b"1": re.compile(
        _HEADER_PREFIX_PATTERN + rb"(?P<type>.*) (?P<length>[0-9]{1,18})\r?\n"
    ),
    # Fields between type and length: result code, checksum, redirect location, offset and file name.
    b"2": re.compile(
        _HEADER_PREFIX_PATTERN
        + rb"(?P<type>.*) \S++ \S++ \S++ [0-9-]++ \S++ (?P<length>[0-9]{1,18})\r?\n"
    ),
}
_FILEDESC_PREFIX = b"filedesc:"
_UNSAFE_URL_BYTE_PATTERN = re.compile(rb"[^!-~]")


def read_arc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Parse ARC version 1 or 2 files, optionally compressed, into records with ``RECORD_SCHEMA``.

    File descriptions map to 'warcinfo', HTTP and DNS responses to 'response', and everything else to 'resource'.
    Record IDs are deterministic, derived from the file path, record index and payload digest. Unparseable dates
    default to ``UNKNOWN_DATE``.

    Corrupt data is flagged in ``damage`` rather than dropped. Bytes between records become a 'metadata' record
    flagged 'unparsed', and a record cut off by the end of the file is flagged 'truncated'. If decompression
    fails, a final record is flagged 'unreadable'.
    """
    return parse_files(files, _parse_records, payloads)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[Record]:
    for index, (header, block, damage) in enumerate(_iter_blocks(stream)):
        record = (
            _build_record(header, block)
            if header
            else _build_unparsed_record(path, block)
        )
        digest = sha1_base32(record["payload"])
        yield record | {
            "record_id": uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{index}:{digest}").urn,
            "payload_bytes": len(record["payload"]),
            "payload_digest": digest,
            "damage": damage,
        }


def _iter_blocks(
    stream: BinaryIO,
) -> Iterator[tuple[re.Match | None, bytes, str | None]]:
    header_pattern = _HEADER_PATTERNS[b"1"]
    unparsed_lines = []
    is_readable = True
    try:
        while line := stream.readline():
            is_filedesc = line.startswith(_FILEDESC_PREFIX)
            if is_filedesc:
                header = _HEADER_PATTERNS[b"2"].fullmatch(line) or _HEADER_PATTERNS[
                    b"1"
                ].fullmatch(line)
            else:
                header = header_pattern.fullmatch(line)
            if not header:
                if unparsed_lines or not line.isspace():
                    unparsed_lines.append(line)
                continue
            if unparsed_lines:
                yield None, b"".join(unparsed_lines), "unparsed"
                unparsed_lines = []
            block = read_block(stream, int(header["length"]))
            if is_filedesc:
                header_pattern = _HEADER_PATTERNS.get(block[:1], header.re)
            yield header, block, (
                "truncated" if len(block) < int(header["length"]) else None
            )
    except DECOMPRESSION_ERRORS:
        is_readable = False
    if unparsed_lines or not is_readable:
        yield None, b"".join(unparsed_lines), (
            "unparsed" if is_readable else "unreadable"
        )


def _build_record(header: re.Match, block: bytes) -> Record:
    url = _UNSAFE_URL_BYTE_PATTERN.sub(
        lambda match: quote(match[0]).encode(), header["url"]
    ).decode()
    http_headers, payload = split_http(block)
    if header["url"].startswith(_FILEDESC_PREFIX):
        record_type = "warcinfo"
        content_type = "text/plain"
    elif http_headers:
        record_type = "response"
        content_type = "application/http; msgtype=response"
    else:
        record_type = "response" if url.startswith("dns:") else "resource"
        content_type = (
            header["type"].decode("latin-1")
            if b"/" in header["type"]
            else "application/octet-stream"
        )
    return {
        "record_type": record_type,
        "url": url,
        "date": _to_iso_date(header["date"].decode()),
        "ip_address": (
            None if header["ip"] in (b"-", b"0", b"0.0.0.0") else header["ip"].decode()
        ),
        "content_type": content_type,
        "http_headers": http_headers,
        "payload": payload,
    }


def _build_unparsed_record(path: str, block: bytes) -> Record:
    return {
        "record_type": "metadata",
        "url": path,
        "date": UNKNOWN_DATE,
        "content_type": "application/octet-stream",
        "http_headers": b"",
        "payload": block,
    }


def _to_iso_date(digits: str) -> str:
    try:
        return (
            datetime.fromisoformat(f"{digits[:8]}T{digits[8:]:0<6}").isoformat() + "Z"
        )
    except ValueError:
        return UNKNOWN_DATE
