"""Tests for records derived from WARC responses. All records are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import json
import random
import time
import tracemalloc
import uuid
from html.parser import HTMLParser

import pandas as pd
import pytest
from pyspark.sql.functions import col, length, lit, regexp_extract, when

from routegraph.llm.html_text import extract_page_content
from routegraph.llm.responses import parse_response
from routegraph.llm.warc import (
    derive_records,
    read_records,
    split_records,
    write_records,
)
from tests.support import create_df, to_sorted_tuples, physical_plan

HTML_PAGE = (
    '<!DOCTYPE html><title>A &amp; B</title><script>var t="</p>";</script><!-- <p>no</p> -->'
    '<h1>Café</h1><p title="a>b">One <b>bold</b>\nline<br><a href="/x?a=1&amp;copy=2">1 < 2</a><img src=i.png>'
)


def _digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _build_record(
    body=b"",
    http_headers="Content-Type: text/html",
    status=200,
    warc_type="response",
    payload=None,
    name="1",
):
    block = f"HTTP/1.1 {status} Whatever\r\n{http_headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nwarc-record-id: <urn:test:{name}>\r\n"
        "WARC-Date: 2025-03-03T00:00:00Z\r\nWARC-Target-URI: https://example.org/\r\n"
        f"WARC-Payload-Digest: {_digest(payload or body)}\r\nWARC-Block-Digest: {_digest(block)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def _parse(record: bytes):
    warc_header, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = warc_header.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    block = rest.removesuffix(b"\r\n\r\n")
    assert (version, int(headers["Content-Length"]), len(rest)) == (
        "WARC/1.1",
        len(block),
        len(block) + 4,
    )
    assert headers["WARC-Block-Digest"] == _digest(block)
    return headers, block.decode()


def _create_records_df(spark, records):
    conflicting_columns = dict.fromkeys(
        ["text", "content", "problem", "warc_type"], lit("theirs")
    )
    return create_df(
        spark, [(record,) for record in records], "record binary"
    ).withColumns(conflicting_columns)


def test_derived_records_reference_response_and_preserve_headers_and_digests(spark):
    http_headers = "Content-Type: text/html\r\nVary: a\r\nVary: b,\r\n c"
    derived_df = derive_records(
        _create_records_df(spark, [_build_record(HTML_PAGE.encode(), http_headers)])
    )
    assert "Exchange" not in physical_plan(derived_df)
    parsed = {row.warc_type: _parse(row.record) for row in derived_df.collect()}
    for warc_type, (headers, _) in parsed.items():
        assert headers.items() >= {
            ("WARC-Type", warc_type),
            (
                "WARC-Record-ID",
                f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'<urn:test:1>#{warc_type}').urn}>",
            ),
            ("WARC-Refers-To", "<urn:test:1>"),
            ("WARC-Refers-To-Payload-Digest", _digest(HTML_PAGE.encode())),
            ("WARC-Target-URI", "https://example.org/"),
            ("WARC-Date", "2025-03-03T00:00:00Z"),
        }
    assert parsed["conversion"][1] == "Café\nOne bold line\n1 < 2"
    metadata = json.loads(parsed["metadata"][1])
    assert [header["value"] for header in metadata["http_headers"]] == [
        "text/html",
        "a",
        "b, c",
    ]
    assert len(metadata["warc_headers"]) == 7
    assert (metadata["title"], metadata["status"], metadata["digests_match"]) == (
        "A & B",
        200,
        True,
    )
    assert metadata["links"] == [
        {"tag": "a", "url": "/x?a=1&copy=2"},
        {"tag": "img", "url": "i.png"},
    ]


@pytest.mark.parametrize(
    ("body", "http"),
    [
        ("<p>Café".encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"),
        ('<meta charset="cp1252">Café'.encode("cp1252"), "Server: none"),
        ("Café".encode("utf-16"), "Content-Type: text/plain"),
        ("Café".encode(), "Content-Type: text/html; charset=no-such-thing"),
        (
            gzip.compress("Café".encode(), mtime=0),
            "Content-Type: text/html\r\nContent-Encoding: gzip",
        ),
        (
            b"4\r\nCaf\xc3\r\n1;x\r\n\xa9\r\n0\r\n\r\n",
            "Content-Type: text/html\r\nTransfer-Encoding: chunked",
        ),
    ],
)
def test_payloads_are_decoded(body, http):
    response = parse_response(_build_record(body, http))
    assert (response["text"], response["digests_match"]) == ("Café", True)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a</p><template-card>b</template-card><p>c</p>", "a\nb\nc"),
        ("<p>a</p><style-guide>b</style-guide><title-bar>c", "a\nbc"),
        ('<p>a</p><a title="<!--">b</a><p>c</p>', "a\nb\nc"),
        ("<a title='<script>' href=/x?q=\"1>a</a> b", "a b"),
        (
            "a<pre>\r\n  one\r\n\r\n    <b>two</b>\n</pre>b   c",
            "a\n  one\n\n    two\nb c",
        ),
        ("a<!-->b<!--->c<!-- > -- --!>d<?x y?>e</>f", "abcdef"),
        ("a<script>'</scripted><!--'</SCRIPT >b<script src='x'/>c", "abc"),
        ("a<template><template>x</template><p>y</template>b</template>c", "abc"),
        (
            "<textarea><p>a &amp;\n b</textarea><svg><title>icon</title><text>c</text></svg>",
            "<p>a &\n b\nc",
        ),
        ("<table><tr><td>a<td>b<tr><td>&lt;p&gt; 1 <2", "a b\n<p> 1 <2"),
    ],
)
def test_markup_parsing_is_context_sensitive(html, text):
    content = extract_page_content(html)
    assert (content["text"], content["title"], content.get("problem")) == (
        text,
        None,
        None,
    )


@pytest.mark.parametrize(
    "rest", ["<!-- b", "<script>b", '<a title="b>c', "<template>b", "<title>b", "<p"]
)
def test_unclosed_markup_is_reported(rest):
    assert extract_page_content(f"a{rest}").items() >= {
        ("text", "a"),
        ("problem", "unclosed_markup"),
    }


class _ReferenceTextExtractor(HTMLParser):
    """Reference implementation that extracts visible text with the standard library's HTML parser."""

    text, hidden = "", False

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)
        self.hidden = tag in ("script", "style", "title", "noscript")

    def handle_endtag(self, tag):
        self.hidden = False
        self.text += (
            ""
            if tag in ("a", "b", "i", "em", "span", "img")
            else " " if tag in ("td", "th") else "\n"
        )

    def handle_data(self, data):
        self.text += "" if self.hidden else data.replace("\n", " ")


def test_extracted_text_matches_reference_parser(large_tables):
    for html in pd.read_parquet(f"{large_tables}/pages.parquet").html:
        parser = _ReferenceTextExtractor()
        parser.feed(html)
        parser.close()
        lines = (" ".join(line.split()) for line in parser.text.split("\n"))
        assert extract_page_content(html)["text"] == "\n".join(filter(None, lines))


MULTILINE_TEXT = "".join(f"line {i * i}\n" for i in range(9000))
GZIPPED_TEXT = gzip.compress(MULTILINE_TEXT.encode(), mtime=0)
GZIPPED = "Content-Encoding: gzip"
CHUNKED = "Transfer-Encoding: chunked"


@pytest.mark.parametrize(
    ("body", "http", "text", "problem"),
    [
        (GZIPPED_TEXT * 2, GZIPPED, MULTILINE_TEXT * 2, None),
        (GZIPPED_TEXT[:-4], GZIPPED, MULTILINE_TEXT, "truncated_payload"),
        (GZIPPED_TEXT + b"no member", GZIPPED, MULTILINE_TEXT, "corrupt_payload"),
        (GZIPPED_TEXT, "Content-Encoding: br", None, "unsupported_coding"),
        (MULTILINE_TEXT.encode(), CHUNKED, MULTILINE_TEXT, None),
        (
            f"2025\n{MULTILINE_TEXT}".encode(),
            CHUNKED,
            f"2025\n{MULTILINE_TEXT}",
            "broken_chunks",
        ),
        (b"0\n\nzero", CHUNKED, "0\n\nzero", "broken_chunks"),
        (b"3\nand\nthe rest", CHUNKED, "3\nand\nthe rest", "broken_chunks"),
        (b"1\r\na\r\n1\r\nb\r\nthe rest", CHUNKED, "abthe rest", "broken_chunks"),
        (b"1\r\na\r\n0\r\nExpires: never\r\n\r\n", CHUNKED, "a", None),
        (b"half", "Content-Length: 8", "half", "truncated_payload"),
    ],
    ids=lambda value: str(value)[:12],
)
def test_payload_is_fully_decoded_or_problem_is_reported(body, http, text, problem):
    response = parse_response(
        _build_record(body, f"Content-Type: text/plain\r\n{http}")
    )
    assert (response.get("text"), response.get("problem")) == (text, problem)


def test_truncated_gzip_payload_yields_text_prefix():
    response = parse_response(
        _build_record(
            GZIPPED_TEXT[: len(GZIPPED_TEXT) // 2],
            f"Content-Type: text/plain\r\n{GZIPPED}",
        )
    )
    assert (
        response["problem"] == "truncated_payload"
        and response["text"]
        and MULTILINE_TEXT.startswith(response["text"])
    )


def test_decompressed_size_limit_is_configurable(spark):
    records_df = _create_records_df(
        spark, [_build_record(GZIPPED_TEXT, f"Content-Type: text/plain\r\n{GZIPPED}")]
    )
    over_limit, at_limit = (
        derive_records(records_df, limit).collect()
        for limit in (len(MULTILINE_TEXT) - 1, len(MULTILINE_TEXT))
    )
    assert [(row.warc_type, row.problem) for row in over_limit] == [
        ("metadata", "oversized_payload")
    ]
    assert (at_limit[1].content, at_limit[1].problem) == (MULTILINE_TEXT, None)


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<script>", "<title ", "<a b='", "&#9", "<"]
)
def test_unclosed_markup_takes_linear_time(piece):
    start_time = time.process_time()
    extract_page_content(piece * 100_000 + "9" * 10_000)
    assert time.process_time() - start_time < 2


def test_handles_edge_case_records(spark):
    long_record = _build_record(b"<p>word</p>" * 200_000, name="long")
    records = [
        *(None, b"", b"no archive", _build_record(b"<p>cut off here", name="cut")[:-9]),
        *(
            _build_record(warc_type="request"),
            _build_record(name="empty"),
            _build_record(name="empty"),
            long_record,
        ),
        _build_record(b"gone", status=404, name="missing"),
        _build_record(
            b"\x89PNG", "Content-Type: image/png", payload=b"other", name="altered"
        ),
        _build_record(b"\x1f\x8bbroken", "Content-Encoding: gzip", name="broken"),
    ]
    derived_df = derive_records(_create_records_df(spark, records))
    name = regexp_extract("refers_to", r"test:(\w+)", 1)
    text_length = when(col("warc_type") == "conversion", length("content"))
    assert to_sorted_tuples(
        derived_df.select(name, "warc_type", "problem", "digests_match", text_length)
    ) == to_sorted_tuples(
        [
            *[(None, None, "malformed_record", None, None)] * 3,
            *[
                ("empty", "metadata", None, True, None),
                ("empty", "conversion", None, True, 0),
            ]
            * 2,
            ("cut", "metadata", "truncated_record", None, None),
            ("long", "metadata", None, True, None),
            ("long", "conversion", None, True, 999_999),
            ("missing", "metadata", None, True, None),
            ("altered", "metadata", None, False, None),
            ("broken", "metadata", "corrupt_payload", True, None),
        ]
    )
    assert derive_records(_create_records_df(spark, [])).isEmpty()


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_through_archive(spark, tmp_path, compression):
    records = [
        _build_record(bytes(range(256))),
        _build_record(_build_record(b"an archive within a page")),
        _build_record(),
    ]
    write_records(
        _create_records_df(spark, [*records, None]).coalesce(1),
        str(tmp_path / "out"),
        compression,
    )
    assert sorted(
        row.record for row in read_records(spark, str(tmp_path / "out")).collect()
    ) == sorted(records)


def test_truncated_archive_is_reported(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(_build_record(status=301)) + gzip.compress(_build_record())[:60]
    )
    derived_df = derive_records(read_records(spark, str(tmp_path)))
    assert to_sorted_tuples(derived_df.select("warc_type", "problem")) == [
        ("metadata", None),
        (None, "malformed_record"),
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_archive_is_streamed_with_bounded_memory(spark, tmp_path, pack):
    record = _build_record(random.Random(0).randbytes(100_000))
    path = tmp_path / "large 100%.warc"
    path.write_bytes(pack(record) * 400)
    tracemalloc.start()
    with path.open("rb", buffering=0) as file:
        n_matches = sum(actual == record for actual in split_records(file))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_matches == 400 and peak_bytes < path.stat().st_size / 10
    assert (
        read_records(spark, str(tmp_path)).where(col("record") == record).count() == 400
    )
