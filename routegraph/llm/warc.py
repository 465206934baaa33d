"""Derive metadata and plain-text records from the responses in web archives (WARC, ISO 28500).

Each derived record references its source response in ``WARC-Refers-To``. Its id is computed from the
response's id and its date is copied from the response, so reruns and task retries write identical bytes.
Deriving records requires no shuffle.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import urlsplit
from uuid import NAMESPACE_URL

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    conv,
    get,
    inline,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    when,
)
from pyspark.sql.types import StructType

from routegraph.llm.responses import (
    RESPONSE_SCHEMA,
    MAX_DECOMPRESSED_BYTES,
    parse_response,
)
from routegraph.llm.tasks import add_columns

_CRLF = "\r\n"
_RECORD_END = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*0*([0-9]{1,9})\b")
# Approximate size of an output batch, and the size limit for a valid record header.
_BATCH_BYTES = _MAX_HEAD_BYTES = 1 << 20
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Base32 alphabets: the one Spark's conv() produces and the standard one from RFC 4648.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_digest(data: Column) -> Column:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    hex_chunks = (substring(sha1(data), pos, 10) for pos in (1, 11, 21, 31))
    digits = concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))
    return concat(lit("sha1:"), translate(digits, _BASE32HEX_DIGITS, _BASE32_DIGITS))


def record_id(name: Column) -> Column:
    """Return the version 5 UUID of ``name`` in the URL namespace, formatted as ``<urn:uuid:...>``."""
    digest = sha1(concat(lit(NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    pattern = "^(.)(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(
        concat(variant, digest), pattern, "<urn:uuid:$2-$3-5$4-$1$5-$6>"
    )


def format_record(headers: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record to bytes, adding the block's digest and length and omitting null headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": octet_length(block),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    header_text = concat_ws(_CRLF, lit("WARC/1.1"), *lines, lit(_CRLF))
    return concat(header_text.cast("binary"), block.cast("binary"), lit(_RECORD_END))


def _get_source_header(name: str) -> Column:
    matches = F.filter(
        "warc_headers", lambda header: lower(header["name"]) == name.lower()
    )
    return get(matches, 0)["value"]


def _build_derived_record(
    warc_type: str | None, content_type: str | None, content: Column
) -> Column:
    type_fields = lit(warc_type).alias("warc_type"), lit(content_type).alias(
        "content_type"
    )
    return struct(*type_fields, content.alias("content"))


def derive_records(
    records: DataFrame, max_decompressed_bytes: int = MAX_DECOMPRESSED_BYTES
) -> DataFrame:
    """Build the derived records for each response in ``records (record)``, given as raw bytes.

    Each response produces a ``metadata`` record: JSON with all WARC and HTTP headers in their original
    order, plus the status, payload digest, title and links. A 2xx response with an HTML or plain-text
    payload, even an empty one, also produces a ``conversion`` record with the full text in UTF-8.

    Returns ``(warc_type, record_id, refers_to, target_uri, payload_digest, digests_match, problem,
    content, record)``. ``payload_digest`` is that of the source response. ``digests_match`` indicates
    whether the response's declared digests are correct, and is null if it declares none. ``content`` is
    the derived record's content block, and ``record`` is the complete serialized record.

    Any loss of text is reported in ``problem``. For ``truncated_payload``, ``corrupt_payload``,
    ``broken_chunks`` and ``unclosed_markup``, the conversion record holds whatever could be recovered. For
    ``truncated_record``, ``not_http``, ``unsupported_coding`` and ``oversized_payload`` (larger than
    ``max_decompressed_bytes`` when decompressed), only the metadata record is produced.

    Valid records of other types are skipped. A null, empty or unparseable record produces one row with
    only ``problem`` set. Duplicate records are not deduplicated, other columns are ignored, and empty
    input produces empty output.
    """
    field_names = StructType.fromDDL(RESPONSE_SCHEMA).names

    def parse_batch(raw_records: pa.Array) -> list[list]:
        responses = [
            parse_response(record, max_decompressed_bytes)
            for record in raw_records.to_pylist()
        ]
        return [[response.get(name) for response in responses] for name in field_names]

    responses = add_columns(
        records.select(col("record").cast("binary")),
        RESPONSE_SCHEMA,
        parse_batch,
        "record",
    )
    metadata_json = to_json(struct(*(name for name in field_names if name != "text")))
    metadata = when(
        col("warc_headers").isNotNull(),
        _build_derived_record("metadata", "application/json", metadata_json),
    )
    metadata = metadata.when(
        col("problem").isNotNull(), _build_derived_record(None, None, lit(None))
    )
    has_text = col("text").isNotNull() & col("status").between(200, 299)
    conversion = when(
        has_text,
        _build_derived_record("conversion", "text/plain; charset=utf-8", col("text")),
    )
    sources = responses.select(
        _get_source_header("WARC-Record-ID").alias("refers_to"),
        _get_source_header("WARC-Target-URI").alias("target_uri"),
        _get_source_header("WARC-Date").alias("date"),
        "payload_digest",
        "digests_match",
        "problem",
        array_compact(array(metadata, conversion)).alias("derivatives"),
    )
    derived_id = record_id(concat("refers_to", lit("#"), "warc_type"))
    derived = sources.select("*", inline("derivatives")).withColumn(
        "record_id", derived_id
    )
    headers = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Refers-To-Payload-Digest": "payload_digest",
        "Content-Type": "content_type",
    }
    record = format_record(
        {name: col(column) for name, column in headers.items()}, col("content")
    )
    metadata_cols = (
        "warc_type",
        "record_id",
        "refers_to",
        "target_uri",
        "payload_digest",
        "digests_match",
    )
    return derived.select(*metadata_cols, "problem", "content", record.alias("record"))


def split_records(file: BinaryIO) -> Iterator[bytes]:
    """Lazily yield the records of a plain or gzipped WARC stream.

    Records are framed by ``Content-Length``, since a content block may itself look like a record.
    """
    stream = io.BufferedReader(file, _BATCH_BYTES)
    header = bytearray()
    stream = gzip.open(stream) if stream.peek(2).startswith(b"\x1f\x8b") else stream
    try:
        while line := stream.readline(_MAX_HEAD_BYTES):
            is_blank = not line.strip(b"\r\n")
            if header or not is_blank:
                header += line
            if header and is_blank or len(header) >= _MAX_HEAD_BYTES:
                length = (
                    int(match[1]) if (match := _CONTENT_LENGTH.search(header)) else 0
                )
                block = stream.read(length)
                yield b"".join(
                    [header, block, _RECORD_END if len(block) == length else b""]
                )
                header.clear()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield bytes(header)
    else:
        if header:
            yield bytes(header)


def _read_record_batches(uri: str) -> Iterator[pa.RecordBatch]:
    parts = urlsplit(uri)
    filesystem, path = FileSystem.from_uri(
        parts._replace(scheme=_ARROW_SCHEMES.get(parts.scheme, parts.scheme)).geturl()
    )
    records, n_bytes = [], 0
    with filesystem.open_input_stream(path, compression=None) as file:
        for record in split_records(file):
            if n_bytes >= _BATCH_BYTES:
                yield pa.record_batch({"record": records})
                records, n_bytes = [], 0
            records.append(record)
            n_bytes += len(record)
    if records:
        yield pa.record_batch({"record": records})


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into one ``(record)`` row per record.

    Spark lists the files, and each is streamed by a single task through Arrow's file system API, so memory
    use scales with the largest record rather than the file size. A corrupt or truncated file ends in one
    incomplete record, which ``derive_records`` reports. Storage errors fail the task so that it is retried.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            yield from _read_record_batches(uri)

    files = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    return files.repartition(max(files.count(), 1)).mapInArrow(
        read_files, "record binary"
    )


def write_records(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write each non-null ``record`` to WARC files under ``path``, which must not exist."""
    # The text writer copies bytes unchanged and restores the record terminator via lineSep.
    unterminated = col("record").substr(
        lit(1), octet_length("record") - len(_RECORD_END)
    )
    lines = records.filter(col("record").isNotNull()).select(
        unterminated.cast("string")
    )
    lines.write.text(path, compression=compression, lineSep=_RECORD_END.decode())
