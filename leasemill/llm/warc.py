"""Read and write WARC 1.1 files (ISO 28500), and convert legacy ARC files to WARC."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemill.functions.columns import ColumnOrName
from leasemill.llm.arc import read_arc
from leasemill.llm.archive_files import (
    DECOMPRESSION_ERRORS,
    RECORD_SCHEMA,
    Record,
    parse_files,
    read_block,
    scan_files,
    sha1_base32,
    split_http,
    write_files,
)
from leasemill.sources.workspace import materialize_lookup, materialize, scratch_scope

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps each record column to its WARC header name and the value's prefix and suffix.
_HEADER_FIELDS = {
    "record_type": ("WARC-Type", "", ""),
    "record_id": ("WARC-Record-ID", "<", ">"),
    "date": ("WARC-Date", "", ""),
    "url": ("WARC-Target-URI", "", ""),
    "ip_address": ("WARC-IP-Address", "", ""),
    "refers_to": ("WARC-Refers-To", "<", ">"),
    "refers_to_url": ("WARC-Refers-To-Target-URI", "", ""),
    "refers_to_date": ("WARC-Refers-To-Date", "", ""),
    "payload_digest": ("WARC-Payload-Digest", "sha1:", ""),
    "content_type": ("Content-Type", "", ""),
    "damage": ("Source-Damage", "", ""),
}


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    order_by: Sequence[ColumnOrName] = ("date",),
    min_revisit_bytes: int = 0,
) -> None:
    """Convert the ARC files at ``source`` to WARC files in the new directory ``target``, record for record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated across the undamaged responses in all files. The
    first record by ``order_by`` remains a 'response', with nulls last and ties broken by record id. The others
    become 'revisit' records, which refer to it and keep only their HTTP headers, so no record is dropped.
    Empty payloads are deduplicated like any others. Payloads are never truncated, and empty input produces
    an empty archive. See ``read_arc`` for missing fields and damaged files.

    The files are read twice. Payloads are shuffled once if the revisit lookup table is too large to broadcast.
    """
    files = scan_files(spark, source)
    with scratch_scope():
        revisits = materialize_lookup(
            _find_revisits(read_arc(files, payloads=False), order_by, min_revisit_bytes)
        )
        records = read_arc(files).join(revisits, "record_id", "left")
        revisit_exprs = {
            "record_type": "nvl2(original, 'revisit', record_type)",
            "payload": "nvl2(original, NULL, payload)",
            "refers_to": "original.record_id",
            "refers_to_url": "original.url",
            "refers_to_date": "original.date",
        }
        write_warc(
            records.withColumns(
                {name: F.expr(expr) for name, expr in revisit_exprs.items()}
            ),
            target,
        )


def _find_revisits(
    records: DataFrame, order_by: Sequence[ColumnOrName], min_bytes: int
) -> DataFrame:
    """Return the ``record_id`` and ``original`` of each response with a duplicate payload, without shuffling payloads."""
    sort_key = F.struct(
        *[part for column in order_by for part in (F.isnull(column), column)]
    )
    responses = records.filter(
        f"record_type = 'response' AND damage IS NULL AND payload_bytes >= {min_bytes}"
    )
    entry = F.struct(sort_key.alias("rank"), "record_id", "url", "date")
    digest_index = materialize(responses.select("payload_digest", entry.alias("entry")))
    originals = digest_index.groupBy("payload_digest").agg(
        F.min("entry").alias("original"), F.count("*").alias("n_records")
    )
    duplicates = digest_index.join(
        materialize(originals.filter("n_records > 1")), "payload_digest"
    )
    return duplicates.filter("entry.record_id <> original.record_id").select(
        "entry.record_id", "original"
    )


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write only the ``RECORD_SCHEMA`` columns as '.warc.gz' files in a new directory.

    Every row becomes a record, including duplicates. Null fields are omitted, and a null payload is written as empty.
    """
    write_files(
        records.select(*RECORD_SCHEMA.names), _serialize_record, output_dir, ".warc.gz"
    )


def _serialize_record(record: Record) -> bytes:
    block = (record["http_headers"] or b"") + (record["payload"] or b"")
    if record["record_type"] == "warcinfo":
        record = record | {"url": None, "ip_address": None, "payload_digest": None}
    lines = ["WARC/1.1"]
    for column, (name, prefix, suffix) in _HEADER_FIELDS.items():
        if (value := record[column]) is not None:
            lines.append(
                f"{name}: {prefix}{value if value.isprintable() else ' '.join(value.split())}{suffix}"
            )
    if record["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {_REVISIT_PROFILE}")
    if record["damage"] == "truncated":
        lines.append("WARC-Truncated: unspecified")
    lines += [
        f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
        f"Content-Length: {len(block)}",
    ]
    return b"\r\n\r\n".join(["\r\n".join(lines).encode(), block, b""])


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the compressed or uncompressed WARC files at ``path`` into the ``RECORD_SCHEMA`` columns.

    Payload digests are computed from the bytes read, except for revisits, which use the declared digest.
    ``damage`` is 'truncated' if the file ends mid-record, and 'altered' if the declared SHA-1 does not match.
    If a file cannot be parsed further, a final row is marked 'unreadable' and has the file's path as its ``url``.
    """
    return parse_files(scan_files(spark, path), _parse_records, payloads)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[Record]:
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif not line.isspace():
                raise ValueError("not the start of a record")
    except (ValueError, *DECOMPRESSION_ERRORS):
        yield {"url": path, "payload": b"", "damage": "unreadable"}


def _parse_record(stream: BinaryIO) -> Record:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record declares no length")
    block = read_block(stream, int(fields["content-length"]))

    record = {
        column: fields[name.lower()].removeprefix(prefix).removesuffix(suffix)
        for column, (name, prefix, suffix) in _HEADER_FIELDS.items()
        if name.lower() in fields
    }
    is_http = record.get("content_type", "").startswith("application/http")
    http_headers, payload = split_http(block) if is_http else (b"", block)
    if record.get("record_type") != "revisit":
        declared_digest, record["payload_digest"] = record.get(
            "payload_digest", ""
        ), sha1_base32(payload)
        if (
            len(declared_digest) == len(record["payload_digest"])
            and declared_digest.upper() != record["payload_digest"]
        ):
            record["damage"] = "altered"
    if len(block) < int(fields["content-length"]):
        record["damage"] = "truncated"
    return record | {
        "http_headers": http_headers,
        "payload": payload,
        "payload_bytes": len(payload),
    }
