"""The edge-list text format: one ``src,dst,weight`` line per edge.

There is no header, quoting or trimming. Ids are taken verbatim and may be empty, the weight is a
signed 32-bit integer, and fields after the third are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    split_part,
    when,
)

# Error codes for malformed lines.
TOO_FEW_FIELDS = "too_few_fields"
WEIGHT_NOT_INTEGER = "weight_not_integer"
WEIGHT_OUT_OF_RANGE = "weight_out_of_range"
# Error code for edges that cannot be exported; WEIGHT_OUT_OF_RANGE also applies to exports.
SEPARATOR_IN_ID = "separator_in_id"

_THREE_FIELDS_PATTERN = r"\A[^,]*,[^,]*,"
_INTEGER_WEIGHT_PATTERN = _THREE_FIELDS_PATTERN + r"([+-]?[0-9]+)(?:,|\z)"
_LINE_ENDING_PATTERN = r"(?:\r\n|\n|\r)"


def parse_edge_weight(line: Column) -> Column:
    """Parse the weight from a line. The result is null if and only if the line is malformed."""
    return regexp_extract(line, _INTEGER_WEIGHT_PATTERN, 1).try_cast("int").cast("long")


def parse_edge_line(line: Column) -> list[Column]:
    """Parse a well-formed line into ``src``, ``dst`` and ``weight`` columns."""
    comma = lit(",")
    return [
        split_part(line, comma, lit(1)).alias("src"),
        split_part(line, comma, lit(2)).alias("dst"),
        parse_edge_weight(line).alias("weight"),
    ]


def get_line_error_code(line: Column) -> Column:
    """Return the error code for a malformed line, or null if the line is well-formed."""
    error_code = (
        when(line.rlike(_INTEGER_WEIGHT_PATTERN), WEIGHT_OUT_OF_RANGE)
        .when(line.rlike(_THREE_FIELDS_PATTERN), WEIGHT_NOT_INTEGER)
        .otherwise(TOO_FEW_FIELDS)
    )
    return when(parse_edge_weight(line).isNull(), error_code)


def format_line_error(line: Column) -> Column:
    """Build an error message that quotes the malformed line."""
    return format_string(
        "Malformed edge-list line (%s): '%s'", get_line_error_code(line), line
    )


def split_lines(text: Column) -> Column:
    """Split a file's contents on LF, CRLF or CR. The trailing line ending is optional."""
    return split(
        regexp_replace(text, _LINE_ENDING_PATTERN + r"\z", ""), _LINE_ENDING_PATTERN
    )


def format_edge_line(src: Column, dst: Column, weight: Column) -> Column:
    """Format an edge as a ``src,dst,weight`` line."""
    return concat_ws(",", src, dst, weight.cast("string"))


def get_export_error_code(src: Column, dst: Column, weight: Column) -> Column:
    """Return an error code if the edge would not round-trip through the text format, otherwise null."""
    return when(concat(src, dst).rlike(r"[,\r\n]"), SEPARATOR_IN_ID).when(
        weight.try_cast("int").isNull(), WEIGHT_OUT_OF_RANGE
    )
