"""Parse an archived HTTP response into its headers, digests, page text and links."""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from contextlib import suppress
from typing import Any

from routegraph.llm.html_text import extract_page_content

RESPONSE_SCHEMA = """
    problem string, warc_headers array<struct<name: string, value: string>>, status int,
    http_headers array<struct<name: string, value: string>>, payload_length bigint, payload_digest string,
    digests_match boolean, title string, links array<struct<tag: string, url: string>>, text string
"""
# Guards against decompression bombs: by default, a larger payload is flagged and its content is not extracted.
MAX_DECOMPRESSED_BYTES = 256 << 20

Headers = list[tuple[str, str]]

_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_HEADER_PATTERN = re.compile(r"^([^:\s]+):(.*)", re.MULTILINE)
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_STATUS_LINE_PATTERN = re.compile(r"HTTP/[0-9.]+ +([0-9]{3})")
_CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9a-fA-F]{1,15}) *(?:;[^\n]*)?\r?\n")
_CHUNK_END_PATTERN = re.compile(rb"\r?\n")
_LAST_CHUNK_PATTERN = re.compile(rb"0+ *(?:;[^\n]*)?\r?\n(?:[^:\s]+:[^\n]*\n)*+\r?\n?")
_GZIP_START, _ZLIB_START = b"\x1f\x8b", b"\x78"
_DECOMPRESS_CHUNK_BYTES = 1 << 14
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w:.-]+)""", re.IGNORECASE)


def _split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC or HTTP message into its first line, headers and body."""
    head, *body = _HEADER_END_PATTERN.split(message, 1)
    first_line, _, rest = head.decode(errors="replace").partition("\n")
    headers = [
        (name, value.strip())
        for name, value in _HEADER_PATTERN.findall(_HEADER_FOLD_PATTERN.sub(" ", rest))
    ]
    return first_line, headers, b"".join(body)


def _headers_to_dict(headers: Headers) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(headers)}


def _verify_digest(declared_digest: str, data: bytes) -> bool | None:
    """Check a base32 or hex ``algorithm:value`` digest against ``data``; return None if it is absent or unsupported."""
    algorithm, _, value = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


def _decode_chunked_body(body: bytes) -> tuple[bytes, str | None]:
    """Decode chunked transfer encoding and return the payload and any error code.

    Only valid framing is removed: some crawlers store the decoded body but keep the header, and such a body may
    happen to start with what looks like a chunk.
    """
    chunks, offset = [], 0
    while not _LAST_CHUNK_PATTERN.fullmatch(body, offset):
        header = _CHUNK_HEADER_PATTERN.match(body, offset)
        terminator = header and _CHUNK_END_PATTERN.match(
            body, header.end() + int(header[1], 16)
        )
        if not terminator or terminator.start() == header.end():
            is_chunked = chunks and (header or len(chunks) > 1)
            return b"".join([*chunks, body[offset:]]) if is_chunked else body, (
                "broken_chunks" if header or chunks else None
            )
        chunks.append(body[header.end() : terminator.start()])
        offset = terminator.end()
    return b"".join(chunks), None


def _decompress_payload(
    payload: bytes, encoding: str, max_bytes: int
) -> tuple[bytes | None, str | None]:
    """Decompress all members of a payload and return the readable content and any error code."""
    if encoding in ("", "identity") or not payload:
        return payload, None
    if encoding not in ("gzip", "x-gzip", "deflate"):
        return None, "unsupported_coding"
    wbits = (
        32 + zlib.MAX_WBITS
        if payload.startswith((_GZIP_START, _ZLIB_START))
        else -zlib.MAX_WBITS
    )
    content = bytearray()
    offset = 0
    decompressor = zlib.decompressobj(wbits)
    while chunk := payload[offset : offset + _DECOMPRESS_CHUNK_BYTES]:
        if decompressor.eof:
            decompressor = zlib.decompressobj(wbits)
        try:
            content += decompressor.decompress(chunk, max_bytes + 1 - len(content))
        except zlib.error:
            return bytes(content) or None, "corrupt_payload"
        if len(content) > max_bytes:
            return None, "oversized_payload"
        offset += len(chunk) - len(decompressor.unused_data)
    return bytes(content), None if decompressor.eof else "truncated_payload"


def _decode_text(content: bytes, content_type: str) -> str:
    """Decode using, in order of precedence, the byte-order mark, the header charset, the page charset or UTF-8."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    # A page must declare its charset within the first 1024 bytes.
    charset = _CHARSET_PATTERN.search(content_type.encode()) or _CHARSET_PATTERN.search(
        content, 0, 1024
    )
    if (
        charset
        and charset[1].lower() != b"utf-8"
        and not content.startswith(codecs.BOM_UTF8)
    ):
        with suppress(LookupError, UnicodeError):
            return (
                content.decode(charset[1].decode(), "replace")
                .encode(errors="replace")
                .decode()
            )
    return content.decode("utf-8-sig", "replace")


def _extract_payload_content(
    payload: bytes, headers: dict[str, str], max_bytes: int
) -> dict[str, Any]:
    content_type = headers.get("content-type", "").lower()
    if content_type and not content_type.startswith(
        ("text/html", "application/xhtml", "text/plain")
    ):
        return {}
    content, error = _decompress_payload(
        payload, headers.get("content-encoding", "").lower(), max_bytes
    )
    result = {"problem": error} if error else {}
    if content is None:
        return result
    text = _decode_text(content, content_type)
    if content_type.startswith("text/plain"):
        return {"text": text} | result
    return (
        extract_page_content(text) | result
        if content_type or text.lstrip().startswith("<")
        else result
    )


def _extract_payload(
    body: bytes, warc: dict[str, str], http: dict[str, str]
) -> tuple[bytes, str | None]:
    """Return the body without transfer encoding, and an error code if it appears incomplete."""
    if "chunked" in http.get("transfer-encoding", "").lower():
        payload, error = _decode_chunked_body(body)
    else:
        length_match = _CONTENT_LENGTH_PATTERN.fullmatch(http.get("content-length", ""))
        payload = body
        error = (
            "truncated_payload"
            if length_match and 0 < len(body) < int(length_match[0])
            else None
        )
    return payload, "truncated_payload" if "warc-truncated" in warc else error


def parse_response(
    record: bytes | None, max_decompressed_bytes: int = MAX_DECOMPRESSED_BYTES
) -> dict[str, Any]:
    """Return the available ``RESPONSE_SCHEMA`` fields of a WARC record, or ``{}`` for a valid non-response record."""
    version, warc_headers, rest = _split_message((record or b"").lstrip(b"\r\n"))
    warc = _headers_to_dict(warc_headers)
    length = warc.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or "warc-record-id" not in warc
        or not _CONTENT_LENGTH_PATTERN.fullmatch(length)
    ):
        return {"problem": "malformed_record"}
    if warc.get("warc-type", "").lower() != "response":
        return {}
    block = rest[: int(length)]
    result = {"warc_headers": warc_headers}
    status_line, http_headers, body = _split_message(block)
    status = _STATUS_LINE_PATTERN.match(status_line)
    http = _headers_to_dict(http_headers)
    if len(block) < int(length) or not status:
        return result | {
            "problem": "truncated_record" if len(block) < int(length) else "not_http"
        }

    payload, error = _extract_payload(body, warc, http)
    declared_digest = warc.get("warc-payload-digest", "")
    # WARC writers disagree on whether the payload digest is computed before or after chunked decoding.
    payload_matches = _verify_digest(declared_digest, payload) or _verify_digest(
        declared_digest, body
    )
    digest_checks = {
        payload_matches,
        _verify_digest(warc.get("warc-block-digest", ""), block),
    }
    result |= {
        "status": int(status[1]),
        "http_headers": http_headers,
        "payload_length": len(payload),
        "payload_digest": declared_digest
        or f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "digests_match": min(digest_checks - {None}, default=None),
    }
    return (
        result
        | _extract_payload_content(payload, http, max_decompressed_bytes)
        | ({"problem": error} if error else {})
    )
