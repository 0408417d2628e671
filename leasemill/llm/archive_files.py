"""Read and write web archive files, with one gzip member per record, on any file system that Spark supports."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from leasemill.sources.files import SharedPath

Record = dict[str, Any]

# A record's content block is its ``http_headers``, if any, followed by its ``payload``.
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "ip_address": pa.string(),
        "content_type": pa.string(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "refers_to_url": pa.string(),
        "refers_to_date": pa.string(),
        "damage": pa.string(),
    }
)
DECOMPRESSION_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
_BATCH_BYTES, _BYTES_PER_RECORD = 4 * 2**20, 512


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used by web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (with the status line) and body. Other blocks are returned as the body."""
    blank_line = (
        _BLANK_LINE_PATTERN.search(block) if block.startswith(b"HTTP/") else None
    )
    return (
        (block[: blank_line.end()], block[blank_line.end() :])
        if blank_line
        else (b"", block)
    )


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, to avoid overallocating if the declared length exceeds the file size."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively load files as ``path`` and ``content``. Each file must fit in task memory and be under 2 GB."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )


def parse_files(
    files: DataFrame, parse: Callable[[BinaryIO, str], Iterator[Record]], payloads: bool
) -> DataFrame:
    """Parse each file into records with ``parse``, decompressing gzip files as they are read."""
    schema = (
        RECORD_SCHEMA
        if payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                data = content.as_py()
                stream = (
                    gzip.open(io.BytesIO(data))
                    if data.startswith(_GZIP_MAGIC)
                    else io.BytesIO(data)
                )
                for record in parse(stream, path):
                    records.append(record)
                    n_bytes += len(record["payload"]) + _BYTES_PER_RECORD
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return files.mapInArrow(parse_batches, from_arrow_schema(schema))


def write_files(
    df: DataFrame,
    serialize: Callable[[Record], bytes],
    output_dir: str,
    suffix: str,
    records_per_file: int = 20_000,
) -> None:
    """Write each row as a separate gzip member to files in ``output_dir``, which must not already exist.

    Spark has no raw binary sink, but its text sink writes bytes unchanged, with a separator after each row.
    A gzip member ends with the most significant byte of its uncompressed size, which is almost always zero, so
    that byte doubles as the separator. The files therefore go through Spark's commit protocol, and task retries
    never leave duplicate output.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty_member = zlib.compress(b"", wbits=_GZIP_FORMAT)
        for batch in batches:
            rows_per_slice = max(len(batch) * _BATCH_BYTES // max(batch.nbytes, 1), 1)
            for start in range(0, len(batch), rows_per_slice):
                records = batch.slice(start, rows_per_slice).to_pylist()
                members = (
                    zlib.compress(serialize(record), zlib.Z_BEST_SPEED, _GZIP_FORMAT)
                    for record in records
                )
                lines = [
                    (member + empty_member if member[-1] else member)[:-1]
                    for member in members
                ]
                yield pa.record_batch({"member": pa.array(lines, pa.binary())})

    lines_df = df.mapInArrow(compress_batches, "member binary").selectExpr(
        "string(member)"
    )
    lines_df.write.options(
        lineSep="\0", compression="none", maxRecordsPerFile=records_per_file
    ).text(output_dir)
    spark = df.sparkSession
    for name in SharedPath(spark, output_dir).names():
        if name.endswith(".txt"):
            final_name = name.removesuffix(".txt") + suffix
            SharedPath(spark, f"{output_dir}/{name}").move_to(
                SharedPath(spark, f"{output_dir}/{final_name}")
            )
